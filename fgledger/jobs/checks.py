"""Jobs of the data-quality checks (see :mod:`fgledger.plans.checks`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fgledger.jobs.common import inputs_of, job_config
from fgledger.plans import checks as C
from fgledger.plans.trace import document_trace, overcount_by_batch
from fgledger.schemas import SHIFT_EXPORTS_SCHEMA
from fgledger.session import new_work_dir
from fgledger.sinks.quarantine import split_quarantine
from fgledger.sources.tables import scan_table


def reconcile_dispatch_picks(spark: SparkSession, root: str) -> DataFrame:
    """Return lines whose picks do not sum to the line quantity."""
    return C.reconcile_picks(inputs_of(spark, root))


def key_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of keys meant to be unique, per table."""
    return C.key_fanout(inputs_of(spark, root))


def compare_return_area_rules(spark: SparkSession, root: str) -> DataFrame:
    """Qualified return quantity per warehouse under the line-area and lot-area rules."""
    return C.compare_area_rules(inputs_of(spark, root), job_config())


def dropped_movement_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Receipts and quantity by the first reason they miss the ledger."""
    return C.dropped_reasons(inputs_of(spark, root), job_config())


def receipts_unplanned_batches(spark: SparkSession, root: str) -> DataFrame:
    """Counted receipt lines whose batch production planning does not know."""
    return C.unplanned_batches(inputs_of(spark, root), job_config())


def workorder_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Work orders per work-order type, with batches, recent and valid orders."""
    return C.workorder_mix(inputs_of(spark, root), job_config())


def item_code_variants(spark: SparkSession, root: str) -> DataFrame:
    """Receipt item codes that only match after trimming and upper-casing."""
    return C.code_variants(inputs_of(spark, root))


def orphan_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Receipt lines without any receipt."""
    return C.orphan_lines(inputs_of(spark, root))


def picks_without_lot(spark: SparkSession, root: str) -> DataFrame:
    """Picks whose lot has no lot record in their warehouse and tier."""
    return C.picks_missing_lot(inputs_of(spark, root))


def unparseable_shift_codes(spark: SparkSession, root: str) -> DataFrame:
    """Shift texts that name no scheduled shift."""
    return C.unparseable_shifts(inputs_of(spark, root))


def misplaced_shard_rows(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows stored in another warehouse's archive."""
    return C.misplaced_shards(inputs_of(spark, root))


def offline_site_movements(spark: SparkSession, root: str) -> DataFrame:
    """Activity of warehouses not in the online registry."""
    return C.offline_movements(inputs_of(spark, root))


def registry_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Registry ids listed twice or NULL."""
    return C.registry_duplicates(inputs_of(spark, root))


def missing_cost_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Cost classes without a coefficient."""
    return C.missing_coefficients(inputs_of(spark, root), job_config())


def items_without_properties(spark: SparkSession, root: str) -> DataFrame:
    """Finished goods lacking a cost class or a process class."""
    return C.items_missing_properties(inputs_of(spark, root), job_config())


def receipts_without_area(spark: SparkSession, root: str) -> DataFrame:
    """Receipts with a missing or unknown storage area, per warehouse."""
    return C.receipts_missing_area(inputs_of(spark, root))


def owner_code_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Movements whose owner code differs between their documents."""
    return C.owner_divergence(inputs_of(spark, root))


def batch_multi_workorder_report(spark: SparkSession, root: str) -> DataFrame:
    """Batches counted once per each of several qualifying work orders."""
    return C.multi_workorder_batches(inputs_of(spark, root), job_config())


def exact_duplicate_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipt rows exported more than once."""
    return C.duplicate_receipts(inputs_of(spark, root))


def quarantine_raw_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Split receipts into accepted and quarantined tables; return the quarantined ones."""
    out = new_work_dir(spark, "quarantine-receipts")
    q = split_quarantine(spark, C.receipt_quarantine_reason(inputs_of(spark, root)), out)
    return q.select("id", "reason")


def quarantine_raw_dispatch_lines(spark: SparkSession, root: str) -> DataFrame:
    """Split return lines into accepted and quarantined tables; return the quarantined ones."""
    out = new_work_dir(spark, "quarantine-dispatch")
    q = split_quarantine(spark, C.dispatch_quarantine_reason(inputs_of(spark, root)), out)
    return q.select("id", "reason")


def receipt_export_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse, receipts exported late and the longest export delay."""
    return C.export_lag(inputs_of(spark, root))


def shift_team_changes(spark: SparkSession, root: str) -> DataFrame:
    """Shifts of team codes that stand for more than one team, now or in earlier exports."""
    exports = scan_table(spark, f"{root}/shift_team_exports.parquet", SHIFT_EXPORTS_SCHEMA)
    return C.team_code_changes(inputs_of(spark, root).shift_teams, exports)


def planned_batches_not_received(spark: SparkSession, root: str) -> DataFrame:
    """Work orders planned since the cutoff whose batch has brought in no goods."""
    return C.unreceived_orders(inputs_of(spark, root), job_config())


def ledger_document_trace(spark: SparkSession, root: str) -> DataFrame:
    """What each receipt and pick adds to each ledger row."""
    return document_trace(inputs_of(spark, root), job_config())


def ledger_overcount_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batches that the ledger misstates because a document counts more than once."""
    return overcount_by_batch(inputs_of(spark, root), job_config())
