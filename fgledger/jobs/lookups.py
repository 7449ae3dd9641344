"""Jobs exposing single ledger operators on the full input tables.

Each applies one filter, expansion or lookup of the ledger to all rows of
its inputs (both tiers, all warehouses), so the operator can be inspected
and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fgledger.functions import parse_shift_id, qualified_quantity
from fgledger.jobs.common import inputs_of, job_config
from fgledger.operators.filters import counted_receipt_lines as counted_lines
from fgledger.operators.filters import qualifying_batches, semi_join_registry
from fgledger.operators.joins import (
    batch_attribution,
    bounded_broadcast,
    expand_picks,
    expand_receipts,
    join_batch_orders,
    join_lot_attributes,
    lookup_area,
    lookup_coefficient,
    lookup_org,
    lookup_properties,
)
from fgledger.sources.shards import archive_of_all_sites


def receipt_area_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each receipt's storage-area flag and the qualified quantity it gives."""
    i, cfg = inputs_of(spark, root), job_config()
    r = lookup_area(i.asn_receipts, i.storage_areas, "warehouse_id", "lot_att02",
                    "cargo_owner_code", "is_ng_sub_library", cfg.broadcast_max_bytes)
    return r.select(F.col("id").alias("receipt_id"), "is_ng_sub_library",
                    qualified_quantity("receive_qty", "is_ng_sub_library", cfg.qualified_flag)
                    .cast("decimal(18,4)").alias("c_lot_qty"))


def batches_since_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Work orders of counted types planned on or after the cutoff."""
    i, cfg = inputs_of(spark, root), job_config()
    return qualifying_batches(i.batch_workorders, cfg.cutoff, cfg.workorder_types)


def receipt_line_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Receipt lines paired with their receipts; lines without any kept once."""
    i = inputs_of(spark, root)
    e = expand_receipts(i.asn_lines, i.asn_receipts, "left")
    return e.select(F.col("id").alias("line_id"), F.col("r_id").alias("receipt_id"),
                    F.col("r_receive_qty").alias("receive_qty"))


def dispatch_pick_expansion(spark: SparkSession, root: str) -> DataFrame:
    """One row per pick of each return line."""
    i = inputs_of(spark, root)
    p = expand_picks(i.dispatch_lines, ["id"])
    return p.select(F.col("id").alias("line_id"), "pick_id", "lot_code", F.col("pick_qty").alias("qty"))


def batch_workorder_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Counted receipt lines paired with every qualifying work order of their batch."""
    i, cfg = inputs_of(spark, root), job_config()
    lines = counted_lines(i.asn_lines, cfg.receipt_types).select("id", "incoming_batch")
    b = qualifying_batches(i.batch_workorders, cfg.cutoff, cfg.workorder_types)
    j = join_batch_orders(lines, b, "incoming_batch", cfg.valid_flag)
    return j.select(F.col("id").alias("line_id"), "source_code", "plan_begin_date", "workorder_type")


def pick_lot_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Each pick's lot area and lot owner from the lot record of its warehouse and tier."""
    i = inputs_of(spark, root)
    p = expand_picks(i.dispatch_lines, ["id", "warehouse_id", "archive_shard"])
    j = join_lot_attributes(p, i.stock_lots, "inner")
    return j.select(F.col("id").alias("line_id"), "pick_id", "lot_code",
                    F.col("lot_area").alias("area"), "lot_owner")


def receipt_org_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Organisation and company of each receipt line, by its owner code."""
    i = inputs_of(spark, root)
    j = lookup_org(i.asn_lines.select("id", "cargo_owner_code"), i.inventory_orgs, "cargo_owner_code")
    return j.select(F.col("id").alias("line_id"), "org_id", "org_code", "org_name",
                    "company_code", "company_name")


def receipt_item_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The finished-goods material of each receipt, found through its line's owner."""
    i, cfg = inputs_of(spark, root), job_config()
    lines = i.asn_lines.select("id", "warehouse_id", "archive_shard", "cargo_owner_code")
    e = expand_receipts(lines, i.asn_receipts.select("id", "asn_detail_id", "warehouse_id",
                                                     "archive_shard", "item_code", "cargo_owner_code"))
    items = i.item_master.where(F.col("item_type") == cfg.item_type)
    orgs = bounded_broadcast(i.inventory_orgs.select(F.col("id").alias("_o_id"),
                                                     F.col("inv_org_code").alias("_o_code")))
    items = items.join(orgs, items["org_id"] == orgs["_o_id"], "inner")
    cond = ((e["warehouse_id"] == items["factory_id"]) & (e["r_item_code"] == items["code"])
            & (e["r_cargo_owner_code"] == items["cargo_owner_code"])
            & (e["cargo_owner_code"] == items["_o_code"]))
    j = e.join(items, cond, "inner")
    return j.select(F.col("r_id").alias("receipt_id"), items["id"].alias("material_id"),
                    items["code"].alias("material_code"), items["name"].alias("material_name"),
                    items["item_type"].alias("material_type"))


def movement_shift_teams(spark: SparkSession, root: str) -> DataFrame:
    """Shift (the ledger's team id) and team of each receipt, from its typed shift id."""
    i = inputs_of(spark, root)
    s = bounded_broadcast(i.shift_teams.select(F.col("id").alias("team_id"), "team_code", "team_name"))
    r = i.asn_receipts.select("id", parse_shift_id("lot_att23").alias("_shift"))
    j = r.join(s, r["_shift"] == s["team_id"], "left")
    return j.select(F.col("id").alias("receipt_id"), "team_id", "team_code", "team_name")


def item_property_columns(spark: SparkSession, root: str) -> DataFrame:
    """Cost class and process class of every material as two columns."""
    i, cfg = inputs_of(spark, root), job_config()
    m = i.item_master.select(F.col("id").alias("material_id"))
    return lookup_properties(m, i.item_props, {cfg.cost_property: "allow_val_range",
                                               cfg.process_property: "allow_val_range1"})


def item_cost_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Each material's cost coefficient through its cost class."""
    i, cfg = inputs_of(spark, root), job_config()
    m = lookup_properties(i.item_master.select(F.col("id").alias("material_id")), i.item_props,
                          {cfg.cost_property: "allow_val_range"})
    c = lookup_coefficient(m, i.cost_coefficients, "allow_val_range")
    return c.select("material_id", "allow_val_range", F.col("coefficient").alias("hourly_output"))


def batch_production_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each work order's production line, present only for valid work orders."""
    i, cfg = inputs_of(spark, root), job_config()
    b = batch_attribution(i.batch_workorders, cfg.valid_flag)
    return b.select("source_code", F.col("_b_batch").alias("material_batch"), "production_line")


def parse_shift_codes(spark: SparkSession, root: str) -> DataFrame:
    """The shift id typed on each receipt, as a number, and whether it is scheduled."""
    i = inputs_of(spark, root)
    s = bounded_broadcast(i.shift_teams.select(F.col("id").alias("_known")))
    r = i.asn_receipts.select("id", "lot_att23", parse_shift_id("lot_att23").alias("shift_id"))
    j = r.join(s, r["shift_id"] == s["_known"], "left")
    return j.select("id", "lot_att23", "shift_id", F.col("_known").isNotNull().alias("known"))


def online_site_filter(spark: SparkSession, root: str) -> DataFrame:
    """Receipts of warehouses listed as online, each once however often listed."""
    i = inputs_of(spark, root)
    return semi_join_registry(i.asn_receipts, i.site_registry)


def counted_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Receipt lines of the two counted finished-goods receipt types."""
    i, cfg = inputs_of(spark, root), job_config()
    return counted_lines(i.asn_lines, cfg.receipt_types)


def read_archive_shards(spark: SparkSession, root: str, table: str = "asn_lines", on_missing: str = "fail") -> DataFrame:
    """Archive rows of a document table of online warehouses, each from its own shard."""
    i = inputs_of(spark, root)
    return archive_of_all_sites(i.table(table), i.site_registry, on_missing)
