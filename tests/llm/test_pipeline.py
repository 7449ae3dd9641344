"""The stages one after the other, on small made-up documents."""

import os

import numpy as np
import pytest

import corpus_pipeline

from .rows import ODD, prose
from .test_token_files import TOKENIZERS, needs_tokenizers

SCHEMA = "doc_id long, text string, lang string, n_chars long, _doc string, _version int, hits_before string, component_id int"


def table(spark, texts):
    return spark.createDataFrame([(k, t, None, None if t is None else len(t), "x", k, None, 0) for k, t in texts], SCHEMA)


@needs_tokenizers
def test_cleaned_texts_come_out_as_tokens(spark, work_dir):
    from tokenizers import Tokenizer
    line = lambda seed, n: " ".join(prose(seed, n).split())
    own = [line(k, 120) for k in range(12)]
    exam = line(50, 40)
    near = own[3].split(" ")
    near[60] = "edited"
    texts = [*enumerate(own), (20, own[2]), (21, " ".join(near)), (22, own[5] + "\n" + line(60, 90)), (23, line(61, 70) + "\n" + exam + "\n" + line(62, 70)),
             *((30 + k, line(100 + k, 60) + " grobnik dumblewort wuzzlehead" * 6) for k in range(40)), *((100 + k, t) for k, t in enumerate(ODD)), (None, line(63, 80)), (7, own[7])]
    table(spark, texts).write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([(k, int(30 <= k < 60)) for k in [*range(12), *range(30, 60)]], "doc_id long, toxic int").write.parquet(f"{work_dir}/labels.parquet")
    spark.createDataFrame([("exam", exam), ("nothing", None)], "item_id string, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, work_dir).collect()
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    by_doc = {}
    for r in sorted(rows, key=lambda r: (r.doc_id or -1, r.piece)):
        by_doc.setdefault(r.doc_id, []).extend(np.frombuffer(r.tokens, "<u4").tolist())
    found = {k: tokenizer.decode(ids[:-1], skip_special_tokens=False) for k, ids in by_doc.items()}
    assert all(ids[-1] == 2 for ids in by_doc.values())
    assert {k: found[k] for k in range(12)} == dict(enumerate(own)) and found[None] == line(63, 80)
    assert 20 not in found and 21 not in found  # a copy and a near copy
    assert found[22].strip("\n") == line(60, 90)  # without the repeated line
    assert exam not in found[23] and line(62, 70) in found[23]
    assert not any(k in found for k in range(30, 70))  # toxic ones, labelled or not
    assert {found.get(100 + k) for k, t in enumerate(ODD) if t} <= {*ODD, None}


@needs_tokenizers
def test_an_empty_table_passes_all_stages(spark, work_dir):
    table(spark, [(1, "x")]).where("false").write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{work_dir}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, work_dir).count() == 0
