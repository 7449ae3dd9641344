"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns them with
the same columns, but for the last, which returns their tokens and where each piece goes.
Results are kept as tables between stages, so a failed stage starts again from
its own input.

A filtering stage needs no text: documents without any pass through all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fgledger.llm.decontamination import remove_benchmark_text
from fgledger.llm.line_dedup import remove_repeated_lines
from fgledger.llm.near_copies import near_copies
from fgledger.llm.packing import pack_documents
from fgledger.llm.toxicity import TOXIC_SCORE, learn_from, score_documents
from fgledger.session import new_work_dir


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model learnt from the labelled ones."""
    model = learn_from(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, model).where(F.col("toxicity") < TOXIC_SCORE).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go."""
    left = remove_repeated_lines(docs).where("repeated is null or text != ''")
    return _with_length(left.select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies. Others with the id of a copy, but another text, stay."""
    copies = near_copies(docs, size=5, percent=80).where("component_id != doc_id").select("doc_id", "version").distinct()
    # By qualified names, as the documents may have columns of any name.
    same = (docs["doc_id"] == copies["doc_id"]) & (F.xxhash64(docs["text"]) == copies["version"])
    return docs.join(copies, same, "left_anti").dropDuplicates(["doc_id", "text"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; those that are mostly such text go."""
    return _with_length(remove_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each piece of the documents, and where it goes in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2, keep_tokens=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
