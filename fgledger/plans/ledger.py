"""The net inbound ledger: signed movements summed per tier and grain.

One aggregation covers both tiers and all warehouses: ``tier`` is part of the
grouping key, so live and archive rows never merge, and ``company_id`` keeps
warehouses apart, which equals building each warehouse's archive separately.
Descriptive columns (material code and name, team, organisation) are
functions of grain keys and are looked up after the aggregation, on the few
ledger rows instead of on every movement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fgledger.config import LedgerConfig
from fgledger.operators.aggregate import finish_representative, representative_aggs, stamp_audit, sum_by_grain
from fgledger.operators.joins import bounded_broadcast
from fgledger.plans.movements import signed_movements
from fgledger.schemas import GRAIN, LEDGER_COLUMNS, LEDGER_SCHEMA
from fgledger.sources.tables import LedgerInputs

TIER_GRAIN = ("tier", *GRAIN)
MEASURES = {"quantity": "quantity", "hourly_output": "hourly_output", "c_lot_quantity": "c_lot_qty"}


def _run_cfg(cfg: LedgerConfig) -> LedgerConfig:
    return cfg if cfg.run_ts is not None else cfg.with_run_ts()


def grain_sums(movements: DataFrame) -> DataFrame:
    """Quantity, weighted and qualified quantity per tier and grain."""
    return sum_by_grain(movements, TIER_GRAIN, MEASURES)


def ledger_grain_sums(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Net movements per tier and grain; totals equal the movement totals."""
    return grain_sums(signed_movements(inputs, cfg)).select(*TIER_GRAIN, *MEASURES)


def representative_attributes(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Per tier and grain, the least (planned start, work-order type) and its day.

    ``candidate_dates`` counts the distinct planned starts competing for the
    grain's date.
    """
    m = signed_movements(inputs, cfg)
    g = m.groupBy(*TIER_GRAIN).agg(
        *representative_aggs(cfg.workorder_types),
        F.countDistinct("plan_begin_date").alias("candidate_dates"),
    )
    g = finish_representative(g, cfg.workorder_types)
    return g.select(*TIER_GRAIN, "plan_begin_date", "workorder_type", "date", "candidate_dates")


def aggregate_ledger(movements: DataFrame, workorder_types) -> DataFrame:
    """Sums and representative pair per tier and grain, in one hash aggregation."""
    g = sum_by_grain(movements, TIER_GRAIN, MEASURES, representative_aggs(tuple(workorder_types)))
    return finish_representative(g, tuple(workorder_types))


def describe_ledger(grains: DataFrame, inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Attach material, team and organisation descriptions and the audit columns.

    Material columns come from the item row with the ledger's material id,
    the organisation from that item's organisation id, team columns from the
    shift with the ledger's team id. Output keeps ``tier`` in front of the 32
    ledger columns.
    """
    items = inputs.item_master.select(
        F.col("id").alias("_i_id"), F.col("code").alias("material_code"),
        F.col("name").alias("material_name"), F.col("item_type").alias("material_type"),
        F.col("org_id").alias("_i_org"))
    orgs = bounded_broadcast(inputs.inventory_orgs.select(
        F.col("id").alias("_o_id"), F.col("name").alias("org_name"), "company_code", "company_name"),
        cfg.broadcast_max_bytes)
    shifts = bounded_broadcast(inputs.shift_teams.select(
        F.col("id").alias("_s_id"), "team_code", "team_name"), cfg.broadcast_max_bytes)
    d = grains.join(items, grains["material_id"] == items["_i_id"], "left")
    d = d.join(orgs, d["_i_org"] == orgs["_o_id"], "left")
    d = d.join(shifts, d["team_id"] == shifts["_s_id"], "left")
    d = stamp_audit(d, cfg.run_ts, cfg.audit_user, cfg.tenant_id, cfg.audit_flag)
    return d.selectExpr("tier", *[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                                  for f in LEDGER_SCHEMA.fields])


def inbound_ledger(inputs: LedgerInputs, cfg: LedgerConfig, movements: DataFrame | None = None) -> DataFrame:
    """Both tiers of the ledger, with ``tier`` ahead of the 32 ledger columns."""
    cfg = _run_cfg(cfg)
    movements = signed_movements(inputs, cfg) if movements is None else movements
    return describe_ledger(aggregate_ledger(movements, cfg.workorder_types), inputs, cfg)


def live_ledger(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """The net ledger from live tables only (the 32 ledger columns)."""
    return inbound_ledger(inputs, cfg).where(F.col("tier") == "live").select(*LEDGER_COLUMNS)


def archive_ledger(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """The net ledger from the archives of online warehouses (32 columns)."""
    return inbound_ledger(inputs, cfg).where(F.col("tier") == "archive").select(*LEDGER_COLUMNS)


def audit_stamped(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Grain sums with the ten audit columns, stamped with the run time."""
    cfg = _run_cfg(cfg)
    return stamp_audit(ledger_grain_sums(inputs, cfg), cfg.run_ts, cfg.audit_user,
                       cfg.tenant_id, cfg.audit_flag)

