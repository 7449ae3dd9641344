"""Signed finished-goods movements: receipts positive, completion returns negative.

Both directions are first reduced to one narrow shape (warehouse, tier, batch,
work order, item and owner codes, area and owner, shift text, quantity); the
material, shift and area enrichment is then written once and applied to the
union. Live and archive rows are read in the same scan: ``tier`` tells them
apart, and documents only pair with documents of the same tier and archive.

Join order: the cheap filters (counted types, online registry, own shard)
run at the scan; each document line is attributed to its qualifying work
orders before the large receipt join, so receipts of batches planned before
the cutoff never reach that shuffle; the finished-goods material join drops
rows before the optional lookups add columns.

A leg (one direction before enrichment) has: direction, tier, company_id,
material_batch, plan_begin_date, workorder_type, production_line,
item_code, item_owner, org_code, area_code, area_owner, shift_text,
quantity, exported_at (export time of the source row), moved_at (when the
goods were received or picked), line_area (the area typed on the document), and the document it comes from: line_id,
document_id (the receipt's or pick's id) and place (of a pick in its line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fgledger.config import LedgerConfig
from fgledger.functions import qualified_quantity, signed_quantity, tier_of, weighted_quantity
from fgledger.operators.aggregate import project_movement, union_movements
from fgledger.operators.filters import (
    counted_receipt_lines,
    filter_codes,
    own_shard,
    qualifying_batches,
    registry_sites,
    semi_join_registry,
)
from fgledger.operators.joins import (
    bounded_broadcast,
    expand_picks,
    join_batch_orders,
    join_lot_attributes,
    lookup_area,
    lookup_coefficient,
    lookup_properties,
    lookup_shift,
)
from fgledger.schemas import MOVEMENT_SCHEMA
from fgledger.sources.tables import LedgerInputs

# Columns of an enriched movement, in output order.
MOVEMENT_COLUMNS = tuple(f.name for f in MOVEMENT_SCHEMA.fields)


def _shared(inputs: LedgerInputs, cfg: LedgerConfig) -> tuple[DataFrame, DataFrame]:
    """Qualifying work orders and online sites, built once for both legs."""
    return (qualifying_batches(inputs.batch_workorders, cfg.cutoff, cfg.workorder_types),
            registry_sites(inputs.site_registry))


def receipt_legs(inputs: LedgerInputs, cfg: LedgerConfig, receipts: DataFrame | None = None,
                 shared: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Counted receipts of online warehouses with their qualifying work orders.

    The organisation is found by the line's owner, item and area by the
    receipt's owner, as the source systems record them.
    """
    receipts = inputs.asn_receipts if receipts is None else receipts
    batches, sites = shared or _shared(inputs, cfg)
    lines = semi_join_registry(own_shard(counted_receipt_lines(inputs.asn_lines, cfg.receipt_types)),
                               inputs.site_registry, sites=sites)
    lines = join_batch_orders(
        lines.select(F.col("id").alias("line_id"), F.col("warehouse_id").alias("line_wh"),
                     F.col("archive_shard").alias("line_shard"), "incoming_batch",
                     F.col("cargo_owner_code").alias("line_owner")),
        batches, "incoming_batch", cfg.valid_flag)
    r = semi_join_registry(own_shard(receipts), inputs.site_registry, sites=sites).select(
        F.col("id").alias("receipt_id"), "asn_detail_id", "warehouse_id", "archive_shard", "item_code", "cargo_owner_code",
        "receive_qty", "lot_att02", "lot_att23", "receive_time", "update_time")
    cond = ((r["asn_detail_id"] == lines["line_id"]) & (r["warehouse_id"] == lines["line_wh"])
            & r["archive_shard"].eqNullSafe(lines["line_shard"]))
    joined = r.join(lines, cond, "inner")
    return project_movement(joined, {
        "direction": F.lit("receipt"),
        "tier": tier_of("archive_shard"),
        "company_id": "warehouse_id",
        "material_batch": "incoming_batch",
        "plan_begin_date": "plan_begin_date",
        "workorder_type": "workorder_type",
        "production_line": "production_line",
        "item_code": "item_code",
        "item_owner": "cargo_owner_code",
        "org_code": "line_owner",
        "area_code": "lot_att02",
        "area_owner": "cargo_owner_code",
        "shift_text": "lot_att23",
        "quantity": signed_quantity("receive_qty", outbound=False),
        "exported_at": "update_time",
        "moved_at": "receive_time",
        "line_area": "lot_att02",
        "line_id": "line_id",
        "document_id": "receipt_id",
        "place": F.lit(0),
    })


def return_legs(inputs: LedgerInputs, cfg: LedgerConfig, dispatch_lines: DataFrame | None = None,
                shared: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Picked quantities of completion returns, negated, with their work orders.

    The quantity is the pick's, not the line's; the area and its owner come
    from the picked lot. Lines without picks and picks without a lot record
    drop out.
    """
    dispatch_lines = inputs.dispatch_lines if dispatch_lines is None else dispatch_lines
    batches, sites = shared or _shared(inputs, cfg)
    lines = semi_join_registry(
        own_shard(filter_codes(dispatch_lines, {"receipt_large_category_code": cfg.return_categories})),
        inputs.site_registry, sites=sites,
    ).select("id", "warehouse_id", "archive_shard", "erp_lot", "item_code", "cargo_owner_code",
             "res_emp_code", "picks", "create_time", "lot_att02")
    lines = join_batch_orders(lines, batches, "erp_lot", cfg.valid_flag)
    picks = expand_picks(lines, [c for c in lines.columns if c != "picks"], place=True)
    lots = semi_join_registry(own_shard(inputs.stock_lots), inputs.site_registry, sites=sites)
    picked = join_lot_attributes(picks, lots, "inner")
    return project_movement(picked, {
        "direction": F.lit("return"),
        "tier": tier_of("archive_shard"),
        "company_id": "warehouse_id",
        "material_batch": "erp_lot",
        "plan_begin_date": "plan_begin_date",
        "workorder_type": "workorder_type",
        "production_line": "production_line",
        "item_code": "item_code",
        "item_owner": "cargo_owner_code",
        "org_code": "cargo_owner_code",
        "area_code": "lot_area",
        "area_owner": "lot_owner",
        "shift_text": "res_emp_code",
        "quantity": signed_quantity("pick_qty", outbound=True),
        "exported_at": "create_time",
        "moved_at": "pick_time",
        "line_area": "lot_att02",
        "line_id": "id",
        "document_id": "pick_id",
        "place": "pick_place",
    })


def fg_items(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Finished-goods items keyed as movements find them: one row per item.

    Key: warehouse (``factory_id``), item code, item owner and organisation
    code. The item's organisation must be the one the movement's owner names;
    joining items to organisations first turns the two source lookups into
    one join on the dimension side.
    """
    items = inputs.item_master.where(F.col("item_type") == F.lit(cfg.item_type)).select(
        F.col("id").alias("material_id"), "factory_id", "code",
        F.col("cargo_owner_code").alias("m_item_owner"), F.col("org_id").alias("_m_org"))
    orgs = bounded_broadcast(
        inputs.inventory_orgs.select(F.col("id").alias("_o_id"), F.col("inv_org_code").alias("m_org_code")),
        cfg.broadcast_max_bytes)
    return items.join(orgs, items["_m_org"] == orgs["_o_id"], "inner").drop("_m_org", "_o_id")


def fg_materials(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Finished-goods items with their cost class, process class and coefficient.

    A second value of a property repeats the material, as in the source data,
    so every movement of it is counted once per value.
    """
    mat = lookup_properties(fg_items(inputs, cfg), inputs.item_props,
                            {cfg.cost_property: "allow_val_range",
                             cfg.process_property: "allow_val_range1"})
    return lookup_coefficient(mat, inputs.cost_coefficients, "allow_val_range", cfg.broadcast_max_bytes)


def enrich_legs(legs: DataFrame, inputs: LedgerInputs, cfg: LedgerConfig,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Turn legs into movements: material (inner), then shift and area lookups (left).

    ``extra`` names leg columns to carry onto the movements (for example
    ``exported_at``); column pruning removes the others before any shuffle.
    """
    mat = fg_materials(inputs, cfg)
    cond = ((legs["company_id"] == mat["factory_id"]) & (legs["item_code"] == mat["code"])
            & (legs["item_owner"] == mat["m_item_owner"]) & (legs["org_code"] == mat["m_org_code"]))
    m = legs.join(mat, cond, "inner").drop("factory_id", "code", "m_item_owner", "m_org_code")
    m = lookup_shift(m, inputs.shift_teams, "shift_text", "team_id", cfg.broadcast_max_bytes)
    m = lookup_area(m, inputs.storage_areas, "company_id", "area_code", "area_owner",
                    "area_flag", cfg.broadcast_max_bytes)
    return m.select(
        "direction", "tier", "company_id", "material_id", "material_batch", "production_line",
        "team_id", "org_code", "allow_val_range", "allow_val_range1", "quantity",
        weighted_quantity("quantity", "coefficient").alias("hourly_output"),
        qualified_quantity("quantity", "area_flag", cfg.qualified_flag).alias("c_lot_qty"),
        "plan_begin_date", "workorder_type", *extra,
    )


def signed_movements(inputs: LedgerInputs, cfg: LedgerConfig,
                     receipts: DataFrame | None = None,
                     dispatch_lines: DataFrame | None = None,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Receipts and returns as one signed movement set, with ``direction``.

    Nothing is de-duplicated: repeated source rows and work-order fan-out
    count as often as they occur, which the ledger totals depend on.
    """
    shared = _shared(inputs, cfg)
    legs = union_movements(receipt_legs(inputs, cfg, receipts, shared),
                           return_legs(inputs, cfg, dispatch_lines, shared))
    return enrich_legs(legs, inputs, cfg, extra)


def receipt_movements(inputs: LedgerInputs, cfg: LedgerConfig, receipts: DataFrame | None = None) -> DataFrame:
    """Positive movements: counted receipts attributed to qualifying batches, enriched."""
    return enrich_legs(receipt_legs(inputs, cfg, receipts), inputs, cfg).select(*MOVEMENT_COLUMNS)


def return_movements(inputs: LedgerInputs, cfg: LedgerConfig, dispatch_lines: DataFrame | None = None) -> DataFrame:
    """Negative movements: picked quantities of completion returns, enriched."""
    return enrich_legs(return_legs(inputs, cfg, dispatch_lines), inputs, cfg).select(*MOVEMENT_COLUMNS)
