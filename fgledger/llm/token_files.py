"""Token files: the ids of all documents in order, word-aligned, in a folder of Parquet files.

A row of the files is a segment, that is some consecutive documents: their ids
and numbers of tokens, the packed words of all their tokens (see
:mod:`fgledger.llm.simple8b`) and each block's first word. Segments are
numbered by shard, and shards and their segments follow the order of the
document ids, so a training job can read any part without the rest.

Documents without text have the end token alone. Documents that share an id
stand beside each other, ordered by text; those without an id come first.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fgledger.llm.encoding import encoder
from fgledger.llm.flat_text import slices
from fgledger.llm.simple8b import pack, unpack
from fgledger.session import new_work_dir

SEGMENT = ("shard int, tokens_before long, n_tokens long, doc_ids array<long>, lengths array<long>, "
           "words binary, blocks binary")
#: Text in a segment; documents beyond it have one of their own.
SEGMENT_BYTES = 4 << 20


def with_end(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Put an end token behind each text's ids."""
    return np.insert(ids, offsets[1:], end), offsets + np.arange(len(offsets))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` of the documents and write it to ``path`` in ascending ``doc_id`` order."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, shard, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, limit=SEGMENT_BYTES):
                ids, offsets = with_end(*code.encode(part["text"]), end_id)
                words, blocks = pack(ids)
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "tokens_before": before, "n_tokens": len(ids),
                    "doc_ids": part["doc_id"], "lengths": np.diff(offsets),
                    "words": words.tobytes(), "blocks": blocks.tobytes(),
                }], schema)
                before += len(ids)

    schema = pa.schema([("shard", pa.int32()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("words", pa.binary()), ("blocks", pa.binary())])
    # The texts are dealt and sorted before they are encoded: Spark reads its
    # input twice to find the ranges, and should not encode twice.
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SEGMENT)
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.
    """
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch[name][row] for name in batch.schema.names}
                n = x["n_tokens"].as_py()
                ids = unpack(np.frombuffer(x["words"].as_buffer(), np.uint64), np.frombuffer(x["blocks"].as_buffer(), np.uint32), n)
                lengths = x["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    x["doc_ids"].values, pa.array(x["base"].as_py() + x["tokens_before"].as_py() + ends - lengths), pa.array(lengths),
                    pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]),
                ], ["doc_id", "start", "n_tokens", "tokens"])

    segments = spark.read.schema(SEGMENT).parquet(path)
    # One row for each shard, so never more than shuffle partitions: one window and a broadcast hold them.
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    base = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))
    return segments.join(F.broadcast(base), "shard").mapInArrow(decode, "doc_id long, start long, n_tokens long, tokens binary")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place and checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
