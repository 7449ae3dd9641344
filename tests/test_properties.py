"""Properties of the ledger that hold for any input, checked on the given and built tables."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fgledger.config import LedgerConfig
from fgledger.functions import normalize_code, parse_shift_id
from fgledger.jobs import reports
from fgledger.plans.ledger import inbound_ledger, ledger_grain_sums
from fgledger.plans.movements import signed_movements
from fgledger.sources.tables import load_inputs

from support import data_dir, duck, rows_of

CFG = LedgerConfig(run_ts=dt.datetime(2026, 9, 30))


def test_ledger_totals_equal_movement_totals(spark):
    inputs = load_inputs(spark, data_dir("odd"))
    m = signed_movements(inputs, CFG).groupBy("tier").agg(F.sum("quantity"), F.sum("hourly_output"),
                                                          F.sum("c_lot_qty"))
    g = ledger_grain_sums(inputs, CFG).groupBy("tier").agg(F.sum("quantity"), F.sum("hourly_output"),
                                                           F.sum("c_lot_quantity"))
    assert sorted(map(tuple, m.collect())) == sorted(map(tuple, g.collect()))


def test_repartitioned_inputs_give_same_ledger(spark):
    inputs = load_inputs(spark, data_dir("odd"))
    shuffled = inputs.with_tables(asn_receipts=inputs.asn_receipts.repartition(13, "item_code"),
                                  dispatch_lines=inputs.dispatch_lines.repartition(5),
                                  asn_lines=inputs.asn_lines.repartition(3, "id"))
    assert rows_of(inbound_ledger(inputs, CFG)) == rows_of(inbound_ledger(shuffled, CFG))


def test_one_pass_equals_warehouse_by_warehouse(spark):
    inputs = load_inputs(spark, data_dir("odd"))
    whole = rows_of(inbound_ledger(inputs, CFG).where(F.col("tier") == "archive"))
    parts = None
    for (wh,) in inputs.site_registry.where(F.col("enterprise_id").isNotNull()).distinct().collect():
        one = inputs.with_tables(site_registry=inputs.site_registry.where(F.col("enterprise_id") == wh))
        part = rows_of(inbound_ledger(one, CFG).where(F.col("tier") == "archive"))
        parts = part if parts is None else parts + part
    assert parts == whole


def test_approximate_distinct_batches_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r.warehouse_id: r for r in reports.approx_distinct_batches_by_site(spark, root).collect()}
    exact = duck(root).execute(
        "SELECT warehouse_id, count(DISTINCT incoming_batch), count(*) FROM asn_lines GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for wh, n, lines in exact:
        assert got[wh].lines == lines
        assert abs(got[wh].distinct_batches - n) <= 0.05 * n


def test_approximate_quantiles_within_one_percent_rank(spark):
    root = data_dir("sf0.01")
    got = {r.warehouse_id: r for r in reports.approx_receipt_qty_quantiles(spark, root).collect()}
    exact = duck(root).execute(
        "SELECT warehouse_id, count(receive_qty), list_sort(list(CAST(receive_qty AS DOUBLE)) "
        "FILTER (WHERE receive_qty IS NOT NULL)) FROM asn_receipts GROUP BY 1").fetchall()
    for wh, n, values in exact:
        r = got[wh]
        assert r.receipts == n
        if n == 0:
            assert r.p50 is None and r.p90 is None
            continue
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def _python_shift(text):
    if text is None:
        return None
    t = text.strip(" ")
    body = t[1:] if t.startswith("-") else t
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" -+0123456789ax٣", max_size=22),
                          st.integers(-(2 ** 70), 2 ** 70).map(str)), min_size=1, max_size=20))
def test_shift_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_shift_id("t")).collect()]
    assert got == [_python_shift(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" \tabcXYZ-é1", max_size=12), min_size=1, max_size=15))
def test_code_normalisation_matches_python(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(normalize_code("c")).collect()]
    ascii_upper = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    assert got == [c.strip(" \t\n\r\f\v").translate(ascii_upper) for c in codes]
