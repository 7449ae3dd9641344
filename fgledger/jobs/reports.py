"""Jobs of the ledger reports (see :mod:`fgledger.plans.reports`)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fgledger.jobs.common import inputs_of, job_config
from fgledger.plans import reports as R
from fgledger.plans.closing import close_months, exported_by, ledger_entries
from fgledger.session import new_work_dir

# As-of export time of the late-rows report.
LATE_ROWS_AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return R.ledger_rows(inputs_of(spark, root), job_config())


def top_items_by_net_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse, the ten materials with the largest net inbound quantity."""
    return R.top_items(_ledger(spark, root), 10)


def return_rate_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Per material, how much of the received quantity came back."""
    return R.return_rate(inputs_of(spark, root), job_config())


def batch_net_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, received, returned and net quantity."""
    return R.batch_balance(inputs_of(spark, root), job_config())


def daily_inbound_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Daily inbound per production line with a running total."""
    return R.daily_by_line(_ledger(spark, root))


def team_weighted_output(spark: SparkSession, root: str) -> DataFrame:
    """Net quantity and weighted output per team."""
    inputs = inputs_of(spark, root)
    return R.team_output(R.ledger_rows(inputs, job_config()), inputs.shift_teams)


def qualified_share_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Per material, the share of net quantity in qualified-goods storage."""
    return R.qualified_share(_ledger(spark, root))


def warehouse_monthly_inbound(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net inbound per warehouse."""
    return R.monthly_by_warehouse(_ledger(spark, root))


def ledger_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Control totals per tier tying the ledger to its movements."""
    return R.control_totals(inputs_of(spark, root), job_config())


def ledger_tier_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Grains present in both the live and the archive tier."""
    return R.tier_overlap(_ledger(spark, root))


def negative_net_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ledger grains with a negative net quantity."""
    return R.negative_rows(_ledger(spark, root))


def late_rows_ledger_delta(spark: SparkSession, root: str) -> DataFrame:
    """Grains whose quantity changed through receipts exported after 2026-04-01."""
    return R.late_rows_delta(inputs_of(spark, root), job_config(), LATE_ROWS_AS_OF)


def approx_distinct_batches_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct batches received per warehouse."""
    return R.approx_batches_by_site(inputs_of(spark, root))


def approx_receipt_qty_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of received quantity per warehouse."""
    return R.approx_qty_quantiles(inputs_of(spark, root))


def returns_by_receiving_team(spark: SparkSession, root: str) -> DataFrame:
    """Returns charged to the teams whose goods came back."""
    return R.returns_by_receiver(inputs_of(spark, root), job_config())


def receipt_delay_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Per production line and month, how far arrivals lie from the planned starts that date the ledger."""
    return R.receipt_delays(inputs_of(spark, root), job_config(), {"median_days": 50, "p90_days": 90})


def close_ledger_months(spark: SparkSession, root: str) -> DataFrame:
    """The months before April 2026 closed as they stood then, and what has come since as open entries."""
    inputs, cfg = inputs_of(spark, root), job_config()
    closed = new_work_dir(spark, "closed-months")
    close_months(R.ledger_rows(exported_by(inputs, LATE_ROWS_AS_OF), cfg), closed, LATE_ROWS_AS_OF.date())
    return ledger_entries(R.ledger_rows(inputs, cfg), closed, LATE_ROWS_AS_OF.date())
