"""Jobs that write tables: refresh, range replacement, append, layout and quarantine.

Each writes under a fresh folder of the session's shared scratch root and
returns the written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fgledger.jobs.common import inputs_of, job_config
from fgledger.plans.refresh import refresh_ledger
from fgledger.session import new_work_dir
from fgledger.sinks.layout import write_clustered
from fgledger.sinks.ledger_table import read_ledger
from fgledger.sinks.run_log import read_run_log

# Cutoff of the custom-cutoff refresh job.
CUSTOM_CUTOFF = dt.date(2026, 3, 1)


def refresh_into(spark: SparkSession, root: str, target: str, log_path: str, **cfg_changes) -> DataFrame:
    """Refresh the ledger at ``target`` from the tables of ``root``; return the table."""
    cfg = job_config(**cfg_changes)
    refresh_ledger(spark, lambda: inputs_of(spark, root), target, log_path, cfg)
    return read_ledger(spark, target)


def refresh_inbound_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a new ledger table from the default cutoff and return it."""
    work = new_work_dir(spark, "refresh")
    return refresh_into(spark, root, f"{work}/ledger", f"{work}/event_logs")


def inbound_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Run log of one successful refresh of a new ledger table."""
    work = new_work_dir(spark, "refresh-log")
    refresh_into(spark, root, f"{work}/ledger", f"{work}/event_logs")
    return read_run_log(spark, f"{work}/event_logs")


def refresh_with_custom_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a new ledger table from 2026-03-01 and return it."""
    work = new_work_dir(spark, "refresh-cutoff")
    return refresh_into(spark, root, f"{work}/ledger", f"{work}/event_logs", cutoff=CUSTOM_CUTOFF)


def cluster_dispatch_lines(spark: SparkSession, root: str, buckets: int = 64) -> DataFrame:
    """Write return lines bucketed and sorted by warehouse and dispatch order; read back."""
    work = new_work_dir(spark, "clustered")
    lines = inputs_of(spark, root).dispatch_lines
    return write_clustered(spark, lines, f"{work}/dispatch_lines", ("warehouse_id", "dispatch_order_id"), buckets)
