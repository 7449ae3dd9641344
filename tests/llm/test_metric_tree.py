import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fgledger.llm import metric_tree
from fgledger.llm.metric_tree import Search, Space, first_bounds, highest_products, pages

SCHEMA = "vec_id long, embedding array<float>, label int, score string, row int"


def brute(rows, every, k):
    """The answer by comparing all rows."""
    own = [(i, [math.floor(64 * float(np.float32(c))) for c in v]) for i, v, *_ in rows
           if i is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)]
    out = []
    for a, (i, q) in enumerate(own):
        if i % every == 0:
            best = sorted((-sum(x * y for x, y in zip(q, v)), j) for b, (j, v) in enumerate(own) if b != a)[:k]
            out += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    return sorted(out)


def vectors(seed, n, size=8, groups=5):
    r = np.random.default_rng(seed)
    centres = r.normal(size=(groups, size))
    return [(k, (centres[k % groups] + r.normal(size=size) * 0.2).astype(np.float32).tolist(), k, "x", 0) for k in range(n)]


@pytest.mark.parametrize("small", [False, True])
def test_results_equal_those_of_all_pairs(spark, monkeypatch, small):
    if small:  # many subtrees, pages and blocks of queries
        for name, value in {"SAMPLE": 30, "SUBTREE": 40, "PAGE": 7, "QUERIES": 15}.items():
            monkeypatch.setattr(metric_tree, name, value)
    rows = vectors(1, 400)
    rows += [(400 + k, rows[3][1], 0, "", 0) for k in range(120)]  # a large group of equal vectors
    rows += [(600, None, 0, "", 0), (601, [None] * 8, 0, "", 0), (602, [math.nan] * 8, 0, "", 0), (603, [math.inf] + [0.0] * 7, 0, "", 0),
             (None, [1.0] * 8, 0, "", 0), (605, [], 0, "", 0), (610, [1.0, -2.0], 0, "", 0), (615, [0.0] * 8, 0, "", 0), (620, [1e6] * 8, 0, "", 0)]
    rows += rows[10:12]
    found = highest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=6)
    assert sorted(map(tuple, found.collect())) == brute(rows, 5, 6)


def test_few_rows_and_none(spark):
    rows = vectors(2, 4)
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, highest_products(table, F.col("vec_id") == 0).collect())) == brute(rows, 100, 20)
    assert highest_products(table.where("vec_id = 0"), F.lit(True)).count() == 0
    assert highest_products(table.where("false"), F.lit(True)).count() == 0


def test_vectors_too_long_to_score_take_no_part(spark):
    rows = [(1, [1.0, 0.0], 0, "", 0), (2, [3e30, 0.0], 0, "", 0), (3, [2.0, 1.0], 0, "", 0)]
    assert [tuple(r) for r in highest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1).collect()] == [(1, 1, 3, 64 * 128)]


def test_stored_distances_save_most_of_the_work(monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE", 32)  # several pages for each group of vectors
    r = np.random.default_rng(3)
    own = np.floor(64 * (np.repeat(r.normal(size=(40, 16)) * 4, 100, axis=0) + r.normal(size=(4000, 16)) * 0.1)).astype("<i4")
    own = own[r.permutation(len(own))]
    space = Space(int((own.astype(np.int64) ** 2).sum(1).max()), 16)
    rows = np.arange(len(own))
    found = pages(space, own[0], own)
    search = Search(space, 10, rows[:200], own[:200], own[:1], first_bounds(space, 10, rows[:200], own[:200], rows[:1000], own[:1000]))
    search.look(np.zeros(len(found), int), np.array([p[0] for p in found]), np.array([p[1] for p in found]), np.stack([p[2] for p in found]),
                [(apart, rows[members], rows[members], own[members]) for _, _, _, members, apart in found])
    assert search.computed < 0.4 * 200 * len(own)
    scores = own[:200].astype(np.int64) @ own.T.astype(np.int64)
    scores[np.arange(200), np.arange(200)] = -(1 << 62)
    assert np.array_equal(search.best[1].reshape(200, 10), -np.sort(-scores, axis=1)[:, :10])
