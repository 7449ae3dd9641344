"""Closed months, versions of the ledger, and reports of teams and delays, on hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fgledger.config import LedgerConfig
from fgledger.plans.closing import close_months, ledger_entries
from fgledger.plans.ledger import TIER_GRAIN
from fgledger.plans.refresh import refresh_ledger
from fgledger.plans.reports import receipt_delays, returns_by_receiver
from fgledger.sinks.ledger_table import read_ledger
from fgledger.sinks.run_log import read_run_log
from fgledger.sinks.versions import roll_back
from handcase import Case, q, standard_case
from support import rows_of

CFG = LedgerConfig(run_ts=dt.datetime(2026, 9, 30))
MARCH, APRIL, MAY = (dt.date(2026, m, 1) for m in (3, 4, 5))


def _ledger(spark, rows):
    """Ledger rows of (batch, date, quantity)."""
    types = {"material_id": "bigint", "team_id": "bigint"}
    df = spark.createDataFrame(rows, "material_batch string, date date, quantity decimal(28,4)")
    fixed = [(F.lit("live") if c == "tier" else F.col(c) if c == "material_batch" else F.lit(None).cast(types.get(c, "string"))).alias(c) for c in TIER_GRAIN]
    return df.select(*fixed, "date", "quantity", F.lit(None).cast("decimal(38,8)").alias("hourly_output"), F.lit(q(0)).alias("c_lot_quantity"))


def _entries(ledger, closed, until):
    return sorted((r.material_batch, r.entry, r.month, r.quantity) for r in ledger_entries(ledger, closed, until).collect())


def test_closed_months_stay_and_changes_are_open(spark, work_dir):
    closed, day = f"{work_dir}/closed", lambda m: dt.date(2026, m, 15)
    close_months(_ledger(spark, [("a", day(3), q(5)), ("b", day(3), q(7)), ("gone", day(3), q(2)), ("c", day(4), q(1))]), closed, APRIL)
    now = _ledger(spark, [("a", day(3), q(5)), ("b", day(3), q(9)), ("c", day(4), q(1)), ("late", day(2), q(4))])
    first = [("a", "closed", MARCH, q(5)), ("b", "closed", MARCH, q(7)), ("gone", "closed", MARCH, q(2))]
    assert _entries(now, closed, APRIL) == sorted([*first, ("b", "open", APRIL, q(2)), ("c", "open", APRIL, q(1)), ("gone", "open", APRIL, q(-2)), ("late", "open", APRIL, q(4))])
    close_months(now, closed, MAY, closed_until=APRIL)
    again = [("b", "closed", APRIL, q(2)), ("c", "closed", APRIL, q(1)), ("gone", "closed", APRIL, q(-2)), ("late", "closed", APRIL, q(4))]
    assert _entries(now, closed, MAY) == sorted(first + again)
    for until, before in ((MAY, MAY), (dt.date(2026, 6, 2), MAY), (dt.date(2026, 6, 1), None)):
        with pytest.raises(ValueError):
            close_months(now, closed, until, before)
    assert _entries(now, closed, MAY) == sorted(first + again)


def test_roll_back_restores_every_month_and_refuses_unknown_runs(spark, work_dir):
    target, log, versions = (f"{work_dir}/{x}" for x in ("ledger", "log", "versions"))
    case, runs, left = standard_case(), [dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1)], []
    for run in runs:
        refresh_ledger(spark, case.inputs(spark), target, log, LedgerConfig(run_ts=run), versions=versions)
        left.append(rows_of(read_ledger(spark, target)))
        case.batches.append(("B8", "WO8", "out_product", dt.datetime(2026, 8, 1), "1", 1, "Line-1"))
        case.receipt("B8", "P1", 10, "GOOD", "1")  # a month that the first run did not have
    assert left[0] != left[1]
    with pytest.raises(ValueError):
        roll_back(spark, target, versions, dt.datetime(2026, 5, 2))
    assert rows_of(read_ledger(spark, target)) == left[1]
    for back_to in (1, 0, 0):
        roll_back(spark, target, versions, runs[back_to])
        assert rows_of(read_ledger(spark, target)) == left[back_to]
    assert read_run_log(spark, log).count() == 2


def _batch(case, name, start=dt.datetime(2026, 2, 1)):
    case.batches.append((name, f"W{name}", "out_product", start, "1", 1, "Line-1"))


def test_returns_go_to_the_teams_that_received_the_goods(spark):
    case = Case()
    for name in ("R1", "R2"):
        _batch(case, name)
    case.receipt("R1", "P1", 30, "GOOD", "1")
    case.receipt("R1", "P1", 10, "GOOD", "x")
    case.ret("R1", "P1", [(8, "GOOD")], "2")
    case.ret("R2", "P1", [(3, "GOOD")], "2")  # nothing of it was received
    case.shifts[1] = (2, 8, "T8", "Team eight", *case.shifts[1][4:])
    found = {r.team: tuple(r)[1:] for r in returns_by_receiver(case.inputs(spark), CFG).collect()}
    assert found == {7: (q(30), q(0), -6.0), None: (q(10), q(0), -2.0), 8: (q(0), q(-11), -3.0)}


def test_delays_are_exact_at_each_percentage(spark):
    case, start = Case(), dt.datetime(2026, 2, 1)
    _batch(case, "D", start)
    minutes = [-90, -5, 0, 1, 2, 2, 3, 59, 61, 60 * 24 * 40]
    for m in minutes:
        case.receipt("D", "P1", 1, "GOOD", "1")
    inputs = case.inputs(spark)
    ids = sorted(r.id for r in inputs.asn_receipts.select("id").collect())
    at = spark.createDataFrame([(i, start + dt.timedelta(minutes=m)) for i, m in zip(ids, minutes)], "id long, at timestamp_ntz")
    receipts = inputs.asn_receipts.join(at, "id").withColumn("receive_time", F.col("at")).select(*inputs.asn_receipts.columns)
    percents = {f"p{p}": p for p in (1, 10, 50, 51, 90, 91, 100)}
    row = receipt_delays(inputs.with_tables(asn_receipts=receipts), CFG, percents).collect()
    assert len(row) == 1 and (row[0].movements, row[0].quantity, row[0].other_month_quantity) == (10, q(10), q(3))
    for name, p in percents.items():
        assert row[0][name] == pytest.approx(minutes[-(-len(minutes) * p // 100) - 1] / 1440)
