"""Ledger refreshes: full range replacement and incremental rewrite of touched grains.

A refresh builds both tiers of the ledger for one cutoff and run time,
stages the complete result, publishes it into the ledger table and appends
one row to the run log. Inputs are resolved inside the logged run, so a
missing table or archive shard is logged as an error and raised before
anything is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fgledger.config import LedgerConfig
from fgledger.functions import timestamp_ntz_lit
from fgledger.plans.ledger import TIER_GRAIN, inbound_ledger
from fgledger.plans.movements import signed_movements
from fgledger.session import scratch_root
from fgledger.schemas import INPUT_SCHEMAS, SHARDED_TABLES
from fgledger.sinks.ledger_table import (
    PARTITION, finish_interrupted_publish, read_stored, replace_range, rewrite_months,
)
from fgledger.sinks.run_log import run_log
from fgledger.sinks.versions import keep_version
from fgledger.sources.shards import online_ids, scan_archive_tables, scan_live, scan_shards
from fgledger.sources.tables import LedgerInputs, scan_table

Inputs = LedgerInputs | Callable[[], LedgerInputs]


def load_partitioned_inputs(spark: SparkSession, root: str, on_missing: str = "fail") -> LedgerInputs:
    """Read a partitioned export: ``<root>/<table>/``, document tables by ``archive_shard``.

    Live rows and the archives of the distinct, non-NULL online warehouses
    are read against the fixed schemas; an online warehouse without an
    archive folder raises before anything is written, unless
    ``on_missing="skip"``.
    """
    base = root.rstrip("/")
    dims = {n: scan_table(spark, f"{base}/{n}", INPUT_SCHEMAS[n])
            for n in LedgerInputs.names() if n not in SHARDED_TABLES}
    ids = online_ids(dims["site_registry"])
    docs = {n: scan_live(spark, base, n).unionByName(scan_shards(spark, base, n, ids, on_missing))
            for n in SHARDED_TABLES}
    return LedgerInputs(**dims, **docs)


def load_yearly_inputs(spark: SparkSession, root: str, year: int = 2025, on_missing: str = "fail") -> LedgerInputs:
    """Read live tables ``<root>/<table>`` and the archives of a year, each a table ``<root>/<table><year>_<warehouse>``.

    This is the layout that closing a year leaves (:mod:`fgledger.plans.archiving`).
    Missing archives are treated as by :func:`load_partitioned_inputs`.
    """
    base = root.rstrip("/")
    dims = {n: scan_table(spark, f"{base}/{n}", INPUT_SCHEMAS[n])
            for n in LedgerInputs.names() if n not in SHARDED_TABLES}
    ids = online_ids(dims["site_registry"])
    docs = {n: scan_table(spark, f"{base}/{n}", INPUT_SCHEMAS[n]).unionByName(scan_archive_tables(spark, base, n, ids, year, on_missing))
            for n in SHARDED_TABLES}
    return LedgerInputs(**dims, **docs)


def _resolve(inputs: Inputs) -> LedgerInputs:
    return inputs() if callable(inputs) else inputs


def refresh_ledger(spark: SparkSession, inputs: Inputs, target: str, log_path: str,
                   cfg: LedgerConfig, on_step: Callable[[str], None] | None = None,
                   versions: str | None = None) -> None:
    """Rebuild the ledger from ``cfg.cutoff`` for both tiers and log the run.

    ``inputs`` may be a function that reads them, so reading happens inside
    the logged run. Rows dated before the cutoff and undated rows are kept;
    every other row is replaced by the new ledger, also for warehouses now
    offline. Rerunning with the same cutoff and run time gives the same
    table. With ``versions`` a copy of the table is kept there, to roll back to.
    """
    cfg = cfg if cfg.run_ts is not None else cfg.with_run_ts()
    with run_log(spark, log_path, cfg.event_name):
        new = inbound_ledger(_resolve(inputs), cfg)
        replace_range(spark, new, target, cfg.cutoff, on_step)
        if versions:
            keep_version(spark, target, versions, cfg.run_ts)


def _grain_match(left: DataFrame, right: DataFrame):
    cond = None
    for k in TIER_GRAIN:
        c = left[k].eqNullSafe(right[f"_g_{k}"])
        cond = c if cond is None else cond & c
    return cond


def changed_inputs(inputs: LedgerInputs, since: dt.datetime) -> LedgerInputs:
    """The inputs with only the document rows exported after ``since``.

    Receipts count as exported at ``update_time``, return lines at
    ``create_time``; both filters reach the Parquet scans.
    """
    t = timestamp_ntz_lit(since)
    return inputs.with_tables(asn_receipts=inputs.asn_receipts.where(F.col("update_time") > t),
                              dispatch_lines=inputs.dispatch_lines.where(F.col("create_time") > t))


def touched_grains(inputs: LedgerInputs, cfg: LedgerConfig, since: dt.datetime) -> DataFrame:
    """Tier and grain of every movement made from a row exported after ``since``."""
    m = signed_movements(changed_inputs(inputs, since), cfg)
    return m.select(*[F.col(k).alias(f"_g_{k}") for k in TIER_GRAIN]).distinct()


def batch_scope(inputs: LedgerInputs, batches: DataFrame) -> LedgerInputs:
    """The inputs with only the document lines of the given batches (column ``_batch``)."""
    lines = inputs.asn_lines.join(batches, F.col("incoming_batch") == batches["_batch"], "left_semi")
    dispatch = inputs.dispatch_lines.join(batches, F.col("erp_lot") == batches["_batch"], "left_semi")
    return inputs.with_tables(asn_lines=lines, dispatch_lines=dispatch)


def incremental_refresh(spark: SparkSession, inputs: Inputs, target: str, log_path: str,
                        cfg: LedgerConfig, since: dt.datetime,
                        on_step: Callable[[str], None] | None = None) -> None:
    """Rewrite only the ledger grains touched by rows exported after ``since``.

    Assumes the ledger was fully refreshed for ``cfg.cutoff`` from the rows
    exported up to ``since`` and that master data has not changed.

    Touched grains come from the changed rows alone (a filter on the export
    time at the scan); they are saved to the checkpoint folder, as every
    later step reads them. Each touched grain is rebuilt from all its
    movements, which all share the grain's batch, so only the document
    lines of touched batches are joined. The other rows of the months the
    touched grains lie in are carried unchanged, ``create_date`` included.
    """
    cfg = cfg if cfg.run_ts is not None else cfg.with_run_ts()
    scratch_root(spark)
    with run_log(spark, log_path, cfg.event_name):
        ins = _resolve(inputs)
        grains = touched_grains(ins, cfg, since).checkpoint()
        batches = grains.select(F.col("_g_material_batch").alias("_batch")).where(F.col("_batch").isNotNull()).distinct()
        scoped = batch_scope(ins, batches)
        m = signed_movements(scoped, cfg)
        fresh = inbound_ledger(scoped, cfg, m.join(grains, _grain_match(m, grains), "left_semi"))
        finish_interrupted_publish(spark, target)
        existing = read_stored(spark, target)
        in_range = F.col("date") >= F.lit(cfg.cutoff).cast("date")
        replaced = existing.where(in_range).join(grains, _grain_match(existing, grains), "left_semi")
        old_months = {r[0] for r in replaced.select(PARTITION).distinct().collect() if r[0] is not None}

        def keep(months: set[str]) -> DataFrame:
            rows = existing.where(F.col(PARTITION).isin(sorted(months)))
            return rows.join(grains, _grain_match(rows, grains) & in_range, "left_anti").drop(PARTITION)

        rewrite_months(spark, target, fresh, old_months, on_step, carry=keep)
