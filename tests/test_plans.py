"""The physical plans have the shape the ledger relies on at scale."""

import datetime as dt

from fgledger.config import LedgerConfig
from fgledger.plans.ledger import inbound_ledger
from fgledger.plans.movements import receipt_movements
from fgledger.sources.tables import load_inputs

from support import data_dir

CFG = LedgerConfig(run_ts=dt.datetime(2026, 9, 30))


def plan_text(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_ledger_plan_has_no_python_and_no_cartesian(spark):
    plan = plan_text(inbound_ledger(load_inputs(spark, data_dir("sf0.001")), CFG))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_ledger_aggregation_is_hash_based(spark):
    plan = plan_text(inbound_ledger(load_inputs(spark, data_dir("sf0.001")), CFG))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_cutoff_and_codes_reach_the_scans(spark):
    plan = plan_text(receipt_movements(load_inputs(spark, data_dir("sf0.001")), CFG))
    assert "GreaterThanOrEqual(plan_begin_date,2026-01-01T00:00)" in plan
    assert "In(workorder_type, [out_product,trial_product])" in plan
    assert "In(type_id, [CJ_RK_OTHER,WGRK])" in plan


def test_receipt_scan_reads_only_needed_columns(spark):
    plan = plan_text(receipt_movements(load_inputs(spark, data_dir("sf0.001")), CFG))
    scan = [line for line in plan.splitlines() if "asn_receipts" in line][0]
    assert "receive_time" not in scan


def test_tier_filter_reaches_document_scans(spark):
    from fgledger.plans.ledger import archive_ledger, live_ledger
    inputs = load_inputs(spark, data_dir("sf0.001"))
    for build, pushed in ((live_ledger, "IsNull(archive_shard)"), (archive_ledger, "IsNotNull(archive_shard)")):
        plan = plan_text(build(inputs, CFG))
        scans = [line for line in plan.splitlines() if "FileScan" in line and "asn_receipts" in line]
        assert scans and all(pushed in line for line in scans)
