"""Traces, repeated documents, restated output and tables laid out otherwise, on the hand-worked case."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fgledger.config import LedgerConfig
from fgledger.plans.checks import compare_area_rules, team_code_changes, unreceived_orders
from fgledger.plans.ledger import TIER_GRAIN, inbound_ledger, ledger_grain_sums
from fgledger.plans.refresh import load_partitioned_inputs, load_yearly_inputs, refresh_ledger
from fgledger.plans.revaluation import revalue_output
from fgledger.plans.trace import document_trace, overcount_by_batch
from fgledger.schemas import INPUT_SCHEMAS, SHARDED_TABLES, SHIFT_EXPORTS_SCHEMA
from fgledger.sinks.layout import add_by_line
from fgledger.sinks.ledger_table import read_ledger, stored_months
from fgledger.sinks.run_log import read_run_log
from fgledger.sources.separate import SeparateTables, asn_lines, batch_workorders, dispatch_lines
from fgledger.sources.shards import export_by_shard
from fgledger.sources.tables import SchemaMismatchError, scan_table
from handcase import EXPECTED, Case, ledger_summary, q, standard_case
from support import rows_of

CFG = LedgerConfig(run_ts=dt.datetime(2026, 9, 30))


def test_traced_documents_add_up_to_the_ledger(spark):
    case = standard_case()
    case.receipts.append(case.receipts[0])  # exported twice
    inputs = case.inputs(spark)
    trace = document_trace(inputs, CFG)
    sums = trace.groupBy(*TIER_GRAIN).agg(*(F.sum(c).alias(c) for c in ("quantity", "hourly_output", "c_lot_quantity")))
    assert rows_of(sums) == rows_of(ledger_grain_sums(inputs, CFG))
    first = trace.where(F.col("document_id") == case.receipts[0][0]).collect()
    assert [(r.source, r.line_id, r.times_counted, r.quantity) for r in first] == [("receipt", case.receipts[0][1], 2, q(200))]


def test_each_kind_of_repeat_is_an_overcount(spark):
    case = Case()
    case.batches += [(f"R{k}", f"R{k}", "out_product", dt.datetime(2026, 2, 1), "1", 1, "Line-1") for k in range(5)]
    case.batches.append(("R1", "R1b", "trial_product", dt.datetime(2026, 2, 2), "1", 1, "Line-1"))  # a second work order
    case.receipt("R0", "P1", 10, "GOOD", "1")
    case.receipt("R0", "P1", None, "GOOD", "1")
    case.receipts.append(case.receipts[0])  # a repeated receipt
    case.receipt("R1", "P1", 3, "GOOD", "1")
    case.ret("R2", "P1", [(4, "GOOD"), (4, "GOOD")], "1")
    case.lots.append((*case.lots[-1][:2], "NG", *case.lots[-1][3:]))  # the second pick's lot is recorded twice
    case.receipt("R3", "P1", 8, "GOOD", "1")  # nothing is repeated
    found = {r.material_batch: tuple(r)[3:] for r in overcount_by_batch(case.inputs(spark), CFG).collect()}
    assert found == {"R0": (3, 2, q(20), q(10), q(10)), "R1": (2, 1, q(6), q(3), q(3)), "R2": (3, 2, q(-12), q(-8), q(-4))}


def test_restated_output_changes_only_later_months_and_only_once(spark, work_dir):
    case = standard_case()
    case.batches.append(("B5", "WO5", "out_product", dt.datetime(2026, 3, 1), "1", 1, "Line-1"))
    case.receipt("B5", "P1", 10, "GOOD", "1")
    inputs, target = case.inputs(spark), f"{work_dir}/ledger"
    refresh_ledger(spark, inputs, target, f"{work_dir}/log", CFG)
    before = rows_of(read_ledger(spark, target))
    assert revalue_output(spark, target, inputs.cost_coefficients, dt.date(2026, 1, 1)) == []
    rates = spark.createDataFrame([("K05", Decimal("0.7500")), ("K05 ", Decimal("9"))], inputs.cost_coefficients.schema)
    assert revalue_output(spark, target, rates, dt.date(2026, 2, 1)) == ["2026-03"]
    after = read_ledger(spark, target)
    assert [r.hourly_output for r in after.where("material_batch = 'B5'").collect()] == [Decimal("7.5")]
    assert rows_of(after.where("material_batch = 'B5'").withColumn("hourly_output", F.lit(5).cast("decimal(38,8)")).union(after.where("material_batch != 'B5'"))) == before
    assert revalue_output(spark, target, rates, dt.date(2026, 2, 1)) == []
    assert stored_months(spark, target) == {"2026-01", "2026-03"}
    with pytest.raises(ValueError, match="several coefficients"):
        revalue_output(spark, target, rates.union(rates), dt.date(2026, 2, 1))


def test_ledger_from_headers_lines_and_picks(spark):
    i = standard_case().inputs(spark)
    doc = ["warehouse_id", "archive_shard"]
    orders = i.batch_workorders
    tables = SeparateTables(
        i.asn_lines.select(F.col("asn_id").alias("id"), *doc, "type_id"),
        i.asn_lines.withColumnRenamed("asn_id", "header_id").drop("type_id").unionByName(
            i.asn_lines.withColumn("header_id", F.lit(-1).cast("long")).drop("asn_id", "type_id")),  # without a header
        i.dispatch_lines.select(F.col("dispatch_order_id").alias("id"), *doc, "receipt_large_category_code", "res_emp_code"),
        i.dispatch_lines.withColumnRenamed("dispatch_order_id", "header_id").drop("receipt_large_category_code", "res_emp_code", "picks"),
        i.dispatch_lines.select(F.col("id").alias("line_id"), *doc, F.inline("picks")),
        orders.select("material_batch", "source_code", "workorder_type", "plan_begin_date"),
        orders.where("source_code != 'WO2'").select(F.col("source_code").alias("number"), "validflag", "product_line"),  # B2's is missing
        orders.where("product_line = 1").select(F.col("product_line").alias("id"), "region_name").distinct())
    inputs = i.with_tables(asn_lines=asn_lines(tables, CFG), dispatch_lines=dispatch_lines(tables, CFG), batch_workorders=batch_workorders(tables))
    assert ledger_summary(inbound_ledger(inputs, CFG)) == EXPECTED


def test_tables_stored_by_line_are_joined_without_an_exchange(spark, work_dir):
    inputs = standard_case().inputs(spark)
    names = {t: f"{t}_{uuid.uuid4().hex[:8]}" for t in ("asn_lines", "asn_receipts")}
    odd = F.col("id") % 2 == 1
    add_by_line(spark, inputs.with_tables(asn_lines=inputs.asn_lines.where(odd), asn_receipts=inputs.asn_receipts.where(~odd)), names, work_dir, 4)
    stored = add_by_line(spark, inputs.with_tables(asn_lines=inputs.asn_lines.where(~odd), asn_receipts=inputs.asn_receipts.where(odd)), names, work_dir, 4)
    for t in names:
        assert rows_of(stored.table(t).select(*INPUT_SCHEMAS[t].names)) == rows_of(inputs.table(t))
    assert ledger_summary(inbound_ledger(stored, CFG)) == EXPECTED
    lines, receipts = stored.asn_lines, stored.asn_receipts
    join = receipts.hint("merge").join(lines, (receipts["asn_detail_id"] == lines["id"]) & (receipts["warehouse_id"] == lines["warehouse_id"])
                                       & receipts["archive_shard"].eqNullSafe(lines["archive_shard"]))
    plan = join._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_return_quantity_under_both_area_rules(spark):
    case = Case()
    case.ret("B1", "P1", [(10, "GOOD"), (4, "NG")], "1", line_area="NG")
    case.ret("B1", "P1", [(3, "NG")], "1", line_area="GOOD")
    case.ret("B1", "P1", [(5, "GOOD")], "1", wh="W2")
    assert {tuple(r) for r in compare_area_rules(case.inputs(spark), CFG).collect()} == {("W1", q(-10), q(-3), q(-7)), ("W2", q(-5), q(0), q(-5))}


def test_team_codes_of_several_teams(spark):
    shifts = spark.createDataFrame([(1, 7, "T7", "x", "day", dt.date(2026, 1, 5)), (2, 8, "t7", "x", "day", dt.date(2026, 1, 5)),
                                    (3, 9, None, "x", "day", dt.date(2026, 1, 5))], INPUT_SCHEMAS["shift_teams"])
    exports = spark.createDataFrame([(1, 6, "T7", "y", dt.date(2025, 1, 1)), (1, 6, "T7", "z", dt.date(2025, 2, 1)), (2, 5, "t7 ", "y", dt.date(2025, 1, 1)),
                                     (3, 4, None, "y", dt.date(2025, 1, 1))], SHIFT_EXPORTS_SCHEMA)
    assert sorted(map(tuple, team_code_changes(shifts, exports).collect())) == [("T7", 1, 6, 2), ("T7", 1, 7, 2)]


def test_orders_whose_batch_brought_nothing_in(spark):
    case = Case()
    case.batches += [(b, f"WO-{b}", "out_product", dt.datetime(2026, 2, 1), "1", 1, "Line-1") for b in ("N1", "N2", "N3")]
    case.receipt("B1", "P1", 1, None, None, wh="W9", shard="W1")  # an offline site and a misplaced archive count too
    case.receipts += case.receipts
    case.receipt("N1", "P1", 0, None, None)
    case.receipt("N2", "P1", 5, None, None, type_id="CGRK")
    case.receipt("N3 ", "P1", 5, None, None)
    found = {(r.source_code, r.production_line) for r in unreceived_orders(case.inputs(spark), CFG).collect()}
    assert found == {("WO2", None), ("WO-N1", "Line-1"), ("WO-N2", "Line-1"), ("WO-N3", "Line-1")}


def _renamed(df, path, column):
    """One more file of the table, with a column under another name."""
    df.limit(3).withColumnRenamed(column, f"{column}_new").coalesce(1).write.mode("append").parquet(path)


def test_one_file_with_another_column_is_an_error(spark, work_dir):
    lines = standard_case().inputs(spark).asn_lines
    lines.write.parquet(f"{work_dir}/asn_lines")
    assert rows_of(scan_table(spark, f"{work_dir}/asn_lines", INPUT_SCHEMAS["asn_lines"])) == rows_of(lines)
    _renamed(lines, f"{work_dir}/asn_lines", "type_id")
    with pytest.raises(SchemaMismatchError, match="type_id"):
        scan_table(spark, f"{work_dir}/asn_lines", INPUT_SCHEMAS["asn_lines"])


@pytest.mark.parametrize("yearly", [False, True])
def test_a_refresh_from_archives_with_another_column_changes_nothing(spark, work_dir, yearly):
    inputs, root, target = standard_case().inputs(spark), f"{work_dir}/export", f"{work_dir}/ledger"
    for t in inputs.names():
        if t not in SHARDED_TABLES:
            inputs.table(t).write.parquet(f"{root}/{t}")
        elif yearly:
            inputs.table(t).where("archive_shard is null").write.parquet(f"{root}/{t}")
            for w in ("W1", "W2"):
                inputs.table(t).where(F.col("archive_shard") == w).drop("archive_shard").write.parquet(f"{root}/{t}2025_{w}")
        else:
            export_by_shard(inputs.table(t), root, t, ["W1", "W2"])
    load = load_yearly_inputs if yearly else load_partitioned_inputs
    refresh_ledger(spark, lambda: load(spark, root), target, f"{work_dir}/log", CFG)
    assert ledger_summary(inbound_ledger(load(spark, root), CFG)) == EXPECTED
    before = rows_of(read_ledger(spark, target))
    _renamed(inputs.asn_lines.drop("archive_shard"), f"{root}/asn_lines2025_W1" if yearly else f"{root}/asn_lines/archive_shard=W1", "type_id")
    with pytest.raises(SchemaMismatchError):
        refresh_ledger(spark, lambda: load(spark, root), target, f"{work_dir}/log", CFG)
    assert rows_of(read_ledger(spark, target)) == before
    assert sorted(r.status for r in read_run_log(spark, f"{work_dir}/log").collect()) == ["ERROR", "SUCCESS"]
