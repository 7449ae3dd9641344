"""Single operators on small rows built by the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fgledger.functions import qualified_quantity, signed_quantity, weighted_quantity
from fgledger.operators.aggregate import carry_attributes, finish_representative, representative_aggs
from fgledger.operators.filters import filter_codes, filter_since, semi_join_registry


def test_carry_attributes_keeps_one_whole_row(spark):
    df = spark.createDataFrame(
        [("k", 1, "b", "x"), ("k", 2, "a", "y"), ("k", 3, None, "z"), ("j", 4, "c", None)],
        "key string, qty int, a string, b string")
    out = {r.key: r for r in carry_attributes(df, ["key"], {"qty": "qty"}, ["a", "b"]).collect()}
    assert (out["k"].qty, out["k"].a, out["k"].b) == (6, None, "z")
    assert (out["j"].qty, out["j"].a, out["j"].b) == (4, "c", None)


def test_representative_pair_is_least_pair(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [("g", t(2026, 1, 9), "out_product"), ("g", t(2026, 1, 5), "trial_product"),
         ("g", t(2026, 1, 5), "out_product"), ("h", t(2026, 2, 1), "trial_product")],
        "g string, plan_begin_date timestamp_ntz, workorder_type string")
    types = ("trial_product", "out_product")
    out = finish_representative(df.groupBy("g").agg(*representative_aggs(types)), types)
    got = {r.g: (r.plan_begin_date, r.workorder_type, r.date) for r in out.collect()}
    assert got["g"] == (t(2026, 1, 5), "out_product", dt.date(2026, 1, 5))
    assert got["h"] == (t(2026, 2, 1), "trial_product", dt.date(2026, 2, 1))


def test_measures_keep_types_and_nulls(spark):
    df = spark.createDataFrame(
        [(Decimal("2.5"), Decimal("0.5"), "0"), (Decimal("1"), None, "1"), (None, Decimal("1"), "0"),
         (Decimal("3"), Decimal("2"), None)],
        "q decimal(18,4), c decimal(10,4), f string")
    out = df.select(signed_quantity("q", True).alias("s"), weighted_quantity("q", "c").alias("w"),
                    qualified_quantity("q", "f").alias("k"))
    assert dict(out.dtypes) == {"s": "decimal(18,4)", "w": "decimal(29,8)", "k": "decimal(18,4)"}
    rows = out.collect()
    assert [r.s for r in rows] == [Decimal("-2.5"), Decimal("-1"), None, Decimal("-3")]
    assert [r.w for r in rows] == [Decimal("1.25"), None, None, Decimal("6")]
    assert [r.k for r in rows] == [Decimal("2.5"), Decimal("0"), None, Decimal("0")]


def test_filters_compare_exactly_and_fail_null(spark):
    df = spark.createDataFrame([("WGRK", dt.datetime(2026, 1, 1)), ("wgrk", dt.datetime(2026, 2, 1)),
                                (None, dt.datetime(2026, 2, 1)), ("WGRK ", None),
                                ("CJ_RK_OTHER", dt.datetime(2025, 12, 31, 23, 59))],
                               "t string, p timestamp_ntz")
    kept = filter_since(filter_codes(df, {"t": ("WGRK", "CJ_RK_OTHER")}), "p", dt.date(2026, 1, 1))
    assert [r.t for r in kept.collect()] == ["WGRK"]


def test_registry_semi_join_never_repeats_rows(spark):
    rows = spark.createDataFrame([("W1",), ("W1",), ("W2",), ("W3",), (None,)], "warehouse_id string")
    reg = spark.createDataFrame([("W1",), ("W1",), (None,), ("W2 ",)], "enterprise_id string")
    assert sorted(r[0] for r in semi_join_registry(rows, reg).collect()) == ["W1", "W1"]


def test_header_fields_join_lines(spark):
    from fgledger.operators.joins import join_header_lines
    header = spark.createDataFrame([(1, "W1", "WGRK"), (2, "W1", "CGRK"), (1, "W2", "WGRK")],
                                   "id long, warehouse_id string, type_id string")
    lines = spark.createDataFrame([(10, 1, "W1"), (11, 2, "W1"), (12, 1, "W3")],
                                  "id long, asn_id long, warehouse_id string")
    out = join_header_lines(header, lines, [("asn_id", "id"), ("warehouse_id", "warehouse_id")],
                            F.col("type_id").isin("WGRK", "CJ_RK_OTHER"))
    assert [(r.id, r.h_type_id) for r in out.collect()] == [(10, "WGRK")]
