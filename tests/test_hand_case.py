"""The hand-worked ledger case and its variations, asserted exactly."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fgledger.config import LedgerConfig
from fgledger.plans.checks import dropped_reasons
from fgledger.plans.ledger import inbound_ledger, live_ledger
from fgledger.plans.movements import signed_movements
from fgledger.plans.refresh import load_partitioned_inputs, refresh_ledger
from fgledger.schemas import LEDGER_COLUMNS, SHARDED_TABLES
from fgledger.sinks.ledger_table import append_rows, read_ledger
from fgledger.sinks.run_log import read_run_log
from fgledger.sources.shards import MissingShardError, export_by_shard
from fgledger.sources.tables import scan_table

from handcase import EXPECTED, ledger_summary, q, standard_case

RUN = dt.datetime(2026, 1, 10, 12, 0)
CFG = LedgerConfig(run_ts=RUN)


def test_expected_ledger(spark):
    assert ledger_summary(inbound_ledger(standard_case().inputs(spark), CFG)) == EXPECTED


def test_ledger_columns_and_descriptions(spark):
    led = live_ledger(standard_case().inputs(spark), CFG)
    assert tuple(led.columns) == LEDGER_COLUMNS
    row = led.where((F.col("team_id") == 1)).collect()[0]
    assert (row.material_code, row.material_name, row.material_type) == ("P1", "Part one", "FG")
    assert (row.team_code, row.team_name) == ("T7", "Team seven")
    assert (row.org_code, row.org_name, row.company_code) == ("O1", "Org one", "C1")
    assert (row.allow_val_range, row.allow_val_range1) == ("K05", "Assembly")
    assert row.plan_begin_date == dt.datetime(2026, 1, 5, 8) and row.workorder_type == "out_product"
    assert row.create_date == RUN and row.validflag == "1" and row.tenant_id == "root"
    assert row.valid_date is None and row.update_user == "rbac_user_superuser"


def test_movement_totals_equal_ledger_totals(spark):
    inputs = standard_case().inputs(spark)
    m = signed_movements(inputs, CFG).agg(F.sum("quantity"), F.sum("c_lot_qty")).collect()[0]
    led = inbound_ledger(inputs, CFG).agg(F.sum("quantity"), F.sum("c_lot_quantity")).collect()[0]
    assert tuple(m) == tuple(led)


def test_second_work_order_doubles_and_keeps_date(spark):
    c = standard_case()
    c.batches.append(("B1", "WO1b", "out_product", dt.datetime(2026, 1, 9), "1", 1, "Line-1"))
    got = {r[:6]: r[6:] for r in ledger_summary(inbound_ledger(c.inputs(spark), CFG))}
    for r in EXPECTED:
        if r[2] == "B1":
            assert got[r[:6]] == tuple(None if v is None else v * 2 for v in r[6:])


def test_pick_lot_owner_without_areas(spark):
    c = standard_case()
    pick_lot = [lot for lot in c.lots if lot[2] == "GOOD"][0]
    c.lots = [(*lot[:3], "O2", *lot[4:]) if lot == pick_lot else lot for lot in c.lots]
    got = {r[:5]: r for r in ledger_summary(inbound_ledger(c.inputs(spark), CFG))}
    first = got[("live", 100, "B1", "Line-1", 1)]
    assert first[6] == q(111) and first[8] == q(100)


def test_unparseable_shift_joins_null_shift(spark):
    c = standard_case()
    c.receipts = [(*r[:7], "x", *r[8:]) if r[5] == q(40) else r for r in c.receipts]
    got = {r[:5]: r for r in ledger_summary(inbound_ledger(c.inputs(spark), CFG))}
    assert ("live", 100, "B1", "Line-1", 2) not in got
    assert got[("live", 100, "B1", "Line-1", None)][6] == q(37)


def test_registry_listed_twice_changes_nothing(spark):
    c = standard_case()
    c.registry += [("W1",), (None,)]
    assert ledger_summary(inbound_ledger(c.inputs(spark), CFG)) == EXPECTED


def test_dropped_reasons(spark):
    got = {r.reason: (r.receipts, r.quantity) for r in dropped_reasons(standard_case().inputs(spark), CFG).collect()}
    assert got["kept"] == (6, q(180))
    assert got["no_qualifying_batch"] == (3, q(3000))
    assert got["uncounted_type"] == (2, q(2000))
    assert got["offline_warehouse"] == (1, q(1000))
    assert got["unknown_org"] == (1, q(1000))
    assert got["no_fg_item"] == (3, q(3000))
    assert got["no_line"] == (1, q(1000))
    assert got["misplaced_shard"] == (1, q(1000))


def _seed(spark, target, rows):
    base = read_ledger(spark, target).limit(0)
    template = {c: None for c in LEDGER_COLUMNS}
    df = spark.createDataFrame([{**template, **r} for r in rows], base.schema)
    append_rows(df, target)


def test_refresh_keeps_earlier_and_undated_rows(spark, work_dir):
    target, log = f"{work_dir}/ledger", f"{work_dir}/log"
    _seed(spark, target, [
        {"company_id": "old-a", "date": dt.date(2025, 12, 31), "quantity": Decimal(1)},
        {"company_id": "old-b", "date": None, "quantity": Decimal(2)},
        {"company_id": "old-c", "date": dt.date(2026, 3, 1), "quantity": Decimal(3)},
    ])
    refresh_ledger(spark, standard_case().inputs(spark), target, log, CFG)
    companies = [r.company_id for r in read_ledger(spark, target).collect()]
    assert "old-a" in companies and "old-b" in companies and "old-c" not in companies
    assert len(companies) == len(EXPECTED) + 2


def test_refresh_keeps_row_before_cutoff_in_cutoff_month(spark, work_dir):
    target, log = f"{work_dir}/ledger", f"{work_dir}/log"
    _seed(spark, target, [{"company_id": "old", "date": dt.date(2026, 1, 2), "quantity": Decimal(1)}])
    cfg = LedgerConfig(cutoff=dt.date(2026, 1, 3), run_ts=RUN)
    refresh_ledger(spark, standard_case().inputs(spark), target, log, cfg)
    rows = read_ledger(spark, target).collect()
    assert [r.company_id for r in rows if r.date < dt.date(2026, 1, 3)] == ["old"]
    assert all(r.date >= dt.date(2026, 1, 3) for r in rows if r.company_id != "old")


def test_empty_registry_clears_range(spark, work_dir):
    target, log = f"{work_dir}/ledger", f"{work_dir}/log"
    refresh_ledger(spark, standard_case().inputs(spark), target, log, CFG)
    c = standard_case()
    c.registry = []
    refresh_ledger(spark, c.inputs(spark), target, log, CFG)
    assert read_ledger(spark, target).count() == 0
    assert [r.status for r in read_run_log(spark, log).collect()] == ["SUCCESS", "SUCCESS"]


def test_refresh_twice_same_ledger_two_log_rows(spark, work_dir):
    target, log = f"{work_dir}/ledger", f"{work_dir}/log"
    refresh_ledger(spark, standard_case().inputs(spark), target, log, CFG)
    first = sorted(read_ledger(spark, target).collect())
    refresh_ledger(spark, standard_case().inputs(spark), target, log, CFG)
    assert sorted(read_ledger(spark, target).collect()) == first
    log_rows = read_run_log(spark, log).collect()
    assert len(log_rows) == 2 and {r.message for r in log_rows} == {"Event executed successfully"}
    assert all(r.end_execution_time >= r.start_execution_time for r in log_rows)


def _partitioned_export(spark, root, inputs, drop_shard=None):
    for name in inputs.names():
        df = inputs.table(name)
        if name in SHARDED_TABLES:
            if drop_shard:
                df = df.where(F.col("archive_shard").isNull() | (F.col("archive_shard") != drop_shard))
            export_by_shard(df, root, name, shards=[w for w in ("W1", "W2") if w != drop_shard])
        else:
            df.write.parquet(f"{root}/{name}")


def test_partitioned_export_gives_same_ledger(spark, work_dir):
    c = standard_case()
    c.receipt("B1", "P1", 2, "GOOD", "1", wh="W2", shard="W2")   # W2 gets an archive of its own
    _partitioned_export(spark, f"{work_dir}/export", c.inputs(spark))
    got = inbound_ledger(load_partitioned_inputs(spark, f"{work_dir}/export"), CFG)
    assert ledger_summary(got) == ledger_summary(inbound_ledger(c.inputs(spark), CFG))


def test_missing_shard_fails_before_writing(spark, work_dir):
    c = standard_case()
    c.receipt("B1", "P1", 2, "GOOD", "1", wh="W2", shard="W2")
    target, log = f"{work_dir}/ledger", f"{work_dir}/log"
    refresh_ledger(spark, c.inputs(spark), target, log, CFG)
    before = sorted(read_ledger(spark, target).collect())
    _partitioned_export(spark, f"{work_dir}/export", c.inputs(spark), drop_shard="W2")
    with pytest.raises(MissingShardError):
        refresh_ledger(spark, lambda: load_partitioned_inputs(spark, f"{work_dir}/export"), target, log, CFG)
    assert sorted(read_ledger(spark, target).collect()) == before
    last = read_run_log(spark, log).orderBy("start_execution_time").collect()[-1]
    assert last.status == "ERROR" and "W2" in last.message and len(last.message) <= 255
    skipped = load_partitioned_inputs(spark, f"{work_dir}/export", on_missing="skip")
    assert skipped.asn_receipts.where(F.col("archive_shard") == "W2").count() == 0


def test_archive_tables_of_a_year_equal_the_shards(spark, work_dir):
    from fgledger.sources.shards import scan_archive_tables, scan_shards
    c = standard_case()
    c.receipt("B1", "P1", 2, "GOOD", "1", wh="W2", shard="W2")
    c.receipt("B1", "P1", 3, "GOOD", "1", wh="W1", shard="W2")   # misplaced
    receipts = c.inputs(spark).asn_receipts
    export_by_shard(receipts, f"{work_dir}/export", "asn_receipts", shards=["W1", "W2"])
    for w in ("W1", "W2"):
        receipts.where(F.col("archive_shard") == w).drop("archive_shard").write.parquet(f"{work_dir}/asn_receipts2025_{w}")
    got = scan_archive_tables(spark, work_dir, "asn_receipts", ["W1", "W2"], 2025)
    expected = scan_shards(spark, f"{work_dir}/export", "asn_receipts", ["W1", "W2"])
    assert got.columns == expected.columns and sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert {r.archive_shard for r in got.collect()} >= {"W2"}
    with pytest.raises(MissingShardError, match="W2"):
        scan_archive_tables(spark, work_dir, "asn_receipts", ["W2"], 2024)
    assert scan_archive_tables(spark, work_dir, "asn_receipts", ["W2"], 2024, on_missing="skip").count() == 0


def test_reports_take_the_stored_ledger(spark, work_dir):
    from fgledger.plans import reports as R
    from fgledger.sinks.ledger_table import read_stored
    inputs = standard_case().inputs(spark)
    refresh_ledger(spark, inputs, f"{work_dir}/ledger", f"{work_dir}/log", CFG)
    stored, built = read_stored(spark, f"{work_dir}/ledger"), R.ledger_rows(inputs, CFG)
    for report in (R.top_items, R.daily_by_line, R.qualified_share, R.monthly_by_warehouse, R.tier_overlap, R.negative_rows,
                   lambda ledger: R.team_output(ledger, inputs.shift_teams)):
        assert sorted(map(str, report(stored).collect())) == sorted(map(str, report(built).collect()))


def test_shard_ids_are_validated(spark):
    from fgledger.sources.shards import validate_warehouse_ids
    assert validate_warehouse_ids(["W2", "W1", None, "W1"]) == ["W1", "W2"]
    with pytest.raises(ValueError):
        validate_warehouse_ids(["W1", "../etc"])


def test_table_schema_is_fixed(spark, work_dir):
    from pyspark.sql.types import StructType, StructField, LongType
    spark.createDataFrame([("x",)], "id string").write.parquet(f"{work_dir}/bad")
    with pytest.raises(Exception):
        scan_table(spark, f"{work_dir}/bad", StructType([StructField("id", LongType())])).collect()


def test_session_time_zone_does_not_shift_dates(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert ledger_summary(inbound_ledger(standard_case().inputs(spark), CFG)) == EXPECTED
        row = live_ledger(standard_case().inputs(spark), CFG).limit(1).collect()[0]
        assert row.create_date == RUN
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_month_reconciliation_flags_changed_month(spark, work_dir):
    from fgledger.plans.reports import month_reconciliation
    from fgledger.sinks.ledger_table import read_stored
    target, log = f"{work_dir}/ledger", f"{work_dir}/log"
    refresh_ledger(spark, standard_case().inputs(spark), target, log, CFG)
    later = standard_case()
    later.receipt("B1", "P1", 6, "GOOD", "1", shard="W1")   # a late archive receipt
    got = {(r.tier, r.month): r for r in
           month_reconciliation(read_stored(spark, target), inbound_ledger(later.inputs(spark), CFG),
                                CFG.cutoff).collect()}
    jan = dt.date(2026, 1, 1)
    assert got[("live", jan)].in_step and got[("live", jan)].stored_rows == 4
    arch = got[("archive", jan)]
    assert not arch.in_step and (arch.stored_quantity, arch.fresh_quantity) == (q(7), q(13))
