"""Ledger table writes: range replacement, appends, rejected rows, layouts and quarantine."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fgledger.config import LedgerConfig
from fgledger.jobs.common import inputs_of
from fgledger.plans.checks import receipt_quarantine_reason
from fgledger.plans.ledger import inbound_ledger
from fgledger.schemas import LEDGER_COLUMNS
from fgledger.sinks.layout import write_clustered
from fgledger.sinks.ledger_table import (
    append_rows, finish_interrupted_publish, read_ledger, read_stored, replace_range, stored_months,
)
from fgledger.sinks.quarantine import accepted_rows, split_quarantine
from fgledger.sinks.run_log import read_run_log, run_log

from support import data_dir, rows_of

CFG = LedgerConfig(run_ts=dt.datetime(2026, 9, 30))


@pytest.fixture(scope="module")
def ledger(spark):
    return inbound_ledger(inputs_of(spark, data_dir("sf0.001")), CFG).cache()


def test_append_keeps_duplicates_and_matches_by_name(spark, ledger, work_dir):
    target = f"{work_dir}/ledger"
    shuffled = ledger.select(*reversed(LEDGER_COLUMNS))
    append_rows(shuffled, target)
    append_rows(shuffled, target)
    back = read_ledger(spark, target)
    assert back.columns == list(LEDGER_COLUMNS)
    expected = rows_of(ledger.select(*LEDGER_COLUMNS))
    assert rows_of(back) == expected + expected


def test_replace_rejects_rows_before_cutoff_and_writes_nothing(spark, ledger, work_dir):
    target = f"{work_dir}/ledger"
    append_rows(ledger, target)
    before = rows_of(read_ledger(spark, target))
    early = ledger.withColumn("date", F.lit(dt.date(2025, 12, 31)))
    with pytest.raises(Exception):
        replace_range(spark, early, target, dt.date(2026, 1, 1))
    assert rows_of(read_ledger(spark, target)) == before


def test_replace_empties_stale_months_and_keeps_undated(spark, ledger, work_dir):
    target = f"{work_dir}/ledger"
    stale = ledger.limit(3).withColumn("date", F.lit(dt.date(2027, 5, 5)))
    undated = ledger.limit(2).withColumn("date", F.lit(None).cast("date"))
    append_rows(stale.unionByName(undated), target)
    assert "2027-05" in stored_months(spark, target)
    replace_range(spark, ledger, target, dt.date(2026, 1, 1))
    back = read_ledger(spark, target)
    assert back.where(F.col("date") == dt.date(2027, 5, 5)).count() == 0
    assert back.where(F.col("date").isNull()).count() == 2
    assert rows_of(back.where(F.col("date").isNotNull())) == rows_of(ledger.select(*LEDGER_COLUMNS))
    first = rows_of(back)
    replace_range(spark, ledger, target, dt.date(2026, 1, 1))
    assert rows_of(read_ledger(spark, target)) == first


def test_stored_tier_is_kept(spark, ledger, work_dir):
    target = f"{work_dir}/ledger"
    replace_range(spark, ledger, target, dt.date(2026, 1, 1))
    tiers = {r.tier for r in read_stored(spark, target).select("tier").distinct().collect()}
    assert tiers <= {"live", "archive"} and "live" in tiers


def test_run_log_records_error_and_reraises(spark, work_dir):
    log = f"{work_dir}/log"
    with pytest.raises(ZeroDivisionError):
        with run_log(spark, log, "ev"):
            1 / 0
    with run_log(spark, log, "ev"):
        pass
    rows = {r.status: r for r in read_run_log(spark, log).collect()}
    assert rows["ERROR"].message.startswith("ZeroDivisionError")
    assert rows["SUCCESS"].message == "Event executed successfully"


def test_long_error_text_is_cut(spark, work_dir):
    log = f"{work_dir}/log"
    with pytest.raises(ValueError):
        with run_log(spark, log, "ev"):
            raise ValueError("x" * 1000)
    assert len(read_run_log(spark, log).collect()[0].message) == 255


def test_bucketed_tables_join_without_shuffle(spark, work_dir):
    lines = inputs_of(spark, data_dir("sf0.001")).dispatch_lines
    keys = ("warehouse_id", "dispatch_order_id")
    a = write_clustered(spark, lines, f"{work_dir}/a", keys, 8)
    b = write_clustered(spark, lines.select(*keys, "qty"), f"{work_dir}/b", keys, 8)
    assert rows_of(a) == rows_of(lines)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = a.join(b.withColumnRenamed("qty", "qty_b"), list(keys))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() >= lines.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_quarantine_split_writes_both_tables(spark, work_dir):
    checked = receipt_quarantine_reason(inputs_of(spark, data_dir("odd")))
    q = split_quarantine(spark, checked, f"{work_dir}/q")
    acc = accepted_rows(spark, checked.schema, f"{work_dir}/q")
    total = checked.count()
    assert q.count() + acc.count() == total
    assert q.where(F.col("reason").isNull()).count() == 0
    assert set(acc.columns) == set(checked.columns) - {"reason"}


def test_command_line_refresh(spark, work_dir):
    from fgledger.cli import main
    root = data_dir("sf0.001")
    main(["refresh", "--exports", root, "--ledger", f"{work_dir}/l", "--log", f"{work_dir}/log",
          "--run-ts", "2026-09-30T00:00:00"])
    main(["incremental", "--exports", root, "--ledger", f"{work_dir}/l", "--log", f"{work_dir}/log",
          "--run-ts", "2026-09-30T00:00:00", "--since", "2026-04-01T00:00:00"])
    expected = rows_of(inbound_ledger(inputs_of(spark, root), CFG).select(*LEDGER_COLUMNS))
    assert rows_of(read_ledger(spark, f"{work_dir}/l")) == expected
    assert [r.status for r in read_run_log(spark, f"{work_dir}/log").collect()] == ["SUCCESS", "SUCCESS"]


class Stopped(Exception):
    """Ends a run at a chosen step."""


def _stop_at(name):
    def step(reached):
        if reached == name:
            raise Stopped
    return step


@pytest.mark.parametrize("next_write", ["replace", "append"])
def test_next_write_finishes_an_interrupted_publish(spark, ledger, work_dir, next_write):
    """A run stopped after it had removed a month's folder; the rows before the cutoff are in its staged copy only."""
    target, cutoff = f"{work_dir}/ledger", dt.date(2026, 1, 3)
    early = ledger.limit(2).withColumn("date", F.lit(dt.date(2026, 1, 2)))
    append_rows(early, target)
    new = ledger.where(F.col("date") >= cutoff)
    with pytest.raises(Stopped):
        replace_range(spark, new, target, cutoff, _stop_at("staged"))
    (Path(target) / "ledger_month=2026-01").rename(f"{work_dir}/removed")
    expected = rows_of(early.select(*LEDGER_COLUMNS).union(new.select(*LEDGER_COLUMNS)))
    if next_write == "replace":
        replace_range(spark, new, target, cutoff)
    else:
        append_rows(early.limit(0), target)
    assert rows_of(read_ledger(spark, target)) == expected


def test_finished_copies_are_not_published_again(spark, ledger, work_dir):
    target, cutoff = f"{work_dir}/ledger", dt.date(2026, 1, 1)
    with pytest.raises(Stopped):
        replace_range(spark, ledger, target, cutoff, _stop_at("published"))
    assert len(finish_interrupted_publish(spark, target)) == 1
    replace_range(spark, ledger.limit(1), target, cutoff)
    assert finish_interrupted_publish(spark, target) == []
    assert read_ledger(spark, target).count() == 1


def test_partly_staged_results_are_ignored(spark, ledger, work_dir):
    target = f"{work_dir}/ledger"
    append_rows(ledger, target)
    ledger.limit(1).write.parquet(f"{target}/_staging/partial/data/ledger_month=2026-01")
    assert finish_interrupted_publish(spark, target) == []
    assert rows_of(read_ledger(spark, target)) == rows_of(ledger.select(*LEDGER_COLUMNS))


def test_files_of_a_month_do_not_grow_with_the_tasks(spark, ledger, work_dir):
    target = f"{work_dir}/ledger"
    append_rows(ledger.repartition(12), target)
    replace_range(spark, ledger.repartition(12), target, dt.date(2026, 1, 1))
    months = list(Path(target).glob("ledger_month=*"))
    assert months and all(len(list(m.glob("*.parquet"))) == 1 for m in months)
