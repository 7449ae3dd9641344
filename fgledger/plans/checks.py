"""Data-quality checks on the exported tables.

The ledger takes its inputs as exported: nothing is de-duplicated or
repaired, and rows that fail a join silently drop out. These checks make
each such effect visible — repeated keys that multiply quantities, documents
that never reach the ledger, codes that differ only in case or spaces — so
that a data team can fix the source or explain a total. All are single-pass
aggregations or anti joins over the full tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fgledger.config import LedgerConfig
from fgledger.functions import in_codes, is_integer_text, normalize_code, parse_shift_id, timestamp_ntz_lit
from fgledger.operators.filters import counted_receipt_lines, qualifying_batches
from fgledger.operators.joins import bounded_broadcast, expand_picks, lookup_area
from fgledger.plans.movements import enrich_legs, fg_items, return_legs
from fgledger.sources.shards import online_sites
from fgledger.sources.tables import LedgerInputs

# Keys the source systems mean to be unique, per table, in reporting order.
FANOUT_KEYS = {
    "batch_workorders": ("material_batch",),
    "stock_lots": ("warehouse_id", "lot_code", "archive_shard"),
    "storage_areas": ("org_id", "warehouse_id", "code", "inv_org_code"),
    "item_props": ("item_id", "ext_prop_name"),
    "inventory_orgs": ("inv_org_code",),
    "item_master": ("factory_id", "code", "cargo_owner_code"),
}


def _line_key_join(receipts: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """Receipts joined to lines on line id, warehouse and shard (NULL-safe)."""
    cond = ((receipts["asn_detail_id"] == lines["_l_id"])
            & (receipts["warehouse_id"] == lines["_l_wh"])
            & receipts["archive_shard"].eqNullSafe(lines["_l_shard"]))
    return receipts.join(lines, cond, how)


def _lines_keyed(lines: DataFrame, *cols: str) -> DataFrame:
    return lines.select(F.col("id").alias("_l_id"), F.col("warehouse_id").alias("_l_wh"),
                        F.col("archive_shard").alias("_l_shard"), *cols)


def picked_quantity(picks_col: str = "picks") -> F.Column:
    """Sum of the non-NULL pick quantities of a line; NULL when there are none."""
    known = F.filter(F.col(picks_col), lambda p: p["qty"].isNotNull())
    total = F.aggregate(known, F.lit(0).cast("decimal(28,4)"),
                        lambda acc, p: (acc + p["qty"]).cast("decimal(28,4)"))
    return F.when(F.size(known) > 0, total).cast("decimal(28,4)")


def reconcile_picks(inputs: LedgerInputs) -> DataFrame:
    """Return lines whose picked quantities do not add up to the line quantity.

    Summed inside each row's pick list, without exploding or shuffling;
    repeated line rows are reported once.
    """
    d = inputs.dispatch_lines.select("id", "warehouse_id", "qty", picked_quantity().alias("picked_qty"))
    d = d.where(~F.col("qty").eqNullSafe(F.col("picked_qty")))
    d = d.withColumn("diff", (F.col("qty") - F.col("picked_qty")).cast("decimal(29,4)"))
    return d.dropDuplicates(["id"])


def key_fanout(inputs: LedgerInputs, keys: dict[str, tuple[str, ...]] = FANOUT_KEYS) -> DataFrame:
    """Key values held by more than one row, per table; NULLs equal each other."""
    parts = []
    for table, cols in keys.items():
        text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        g = inputs.table(table).groupBy(*cols).count().where(F.col("count") > 1)
        parts.append(g.select(F.lit(table).alias("table_name"), text.alias("key_text"),
                              F.col("count").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_area_rules(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Qualified return quantity per warehouse: line's area (old) against lot's area (current)."""
    m = enrich_legs(return_legs(inputs, cfg), inputs, cfg, extra=("line_area",))
    m = lookup_area(m, inputs.storage_areas, "company_id", "line_area", "org_code", "old_flag",
                    cfg.broadcast_max_bytes)
    g = m.groupBy("company_id").agg(
        F.sum("c_lot_qty").cast("decimal(28,4)").alias("current_qualified"),
        F.sum(F.when(F.col("old_flag") == cfg.qualified_flag, F.col("quantity")).otherwise(F.lit(0)))
        .cast("decimal(28,4)").alias("old_qualified"))
    return g.withColumn("difference",
                        (F.col("current_qualified") - F.col("old_qualified")).cast("decimal(29,4)"))


def dropped_reasons(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Receipts and quantity by the first reason they miss the ledger, or 'kept'."""
    lines = _lines_keyed(inputs.asn_lines, F.col("type_id").alias("_l_type"),
                         F.col("incoming_batch").alias("_l_batch"),
                         F.col("cargo_owner_code").alias("_l_owner"), F.lit(True).alias("_has_line"))
    r = _line_key_join(inputs.asn_receipts.select("asn_detail_id", "warehouse_id", "archive_shard",
                                                  "item_code", "cargo_owner_code", "receive_qty"),
                       lines, "left")
    sites = bounded_broadcast(online_sites(inputs.site_registry)
                              .select(F.col("warehouse_id").alias("_site"), F.lit(True).alias("_online")))
    r = r.join(sites, r["_l_wh"] == sites["_site"], "left")
    batches = (qualifying_batches(inputs.batch_workorders, cfg.cutoff, cfg.workorder_types)
               .select(F.col("material_batch").alias("_b"), F.lit(True).alias("_planned")).distinct())
    r = r.join(batches, r["_l_batch"] == batches["_b"], "left")
    orgs = bounded_broadcast(inputs.inventory_orgs.select(F.col("inv_org_code").alias("_o"))
                             .distinct().withColumn("_has_org", F.lit(True)))
    r = r.join(orgs, r["_l_owner"] == orgs["_o"], "left")
    items = fg_items(inputs, cfg).select("factory_id", "code", "m_item_owner", "m_org_code",
                                         F.lit(True).alias("_has_item")).distinct()
    r = r.join(items, (r["_l_wh"] == items["factory_id"]) & (r["item_code"] == items["code"])
               & (r["cargo_owner_code"] == items["m_item_owner"]) & (r["_l_owner"] == items["m_org_code"]),
               "left")
    reason = (F.when(F.col("_has_line").isNull(), "no_line")
              .when(~F.coalesce(in_codes("_l_type", cfg.receipt_types), F.lit(False)), "uncounted_type")
              .when(F.col("_online").isNull(), "offline_warehouse")
              .when(F.col("archive_shard").isNotNull() & (F.col("archive_shard") != F.col("_l_wh")),
                    "misplaced_shard")
              .when(F.col("_planned").isNull(), "no_qualifying_batch")
              .when(F.col("_has_org").isNull(), "unknown_org")
              .when(F.col("_has_item").isNull(), "no_fg_item")
              .otherwise("kept"))
    return (r.groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.sum("receive_qty").cast("decimal(28,4)").alias("quantity")))


def unplanned_batches(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Counted receipt lines whose batch no work order knows, per batch."""
    known = inputs.batch_workorders.select(F.col("material_batch").alias("_b"))
    lines = counted_receipt_lines(inputs.asn_lines, cfg.receipt_types).where(F.col("incoming_batch").isNotNull())
    lines = lines.join(known, lines["incoming_batch"] == known["_b"], "left_anti")
    keyed = _lines_keyed(lines)
    per_line = (_line_key_join(inputs.asn_receipts, keyed, "inner")
                .groupBy("_l_id", "_l_wh", "_l_shard").agg(F.sum("receive_qty").alias("_qty")))
    j = lines.join(per_line, (lines["id"] == per_line["_l_id"]) & (lines["warehouse_id"] == per_line["_l_wh"])
                   & lines["archive_shard"].eqNullSafe(per_line["_l_shard"]), "left")
    return j.groupBy("incoming_batch").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("warehouse_id").alias("warehouses"),
        F.sum("_qty").cast("decimal(28,4)").alias("receipt_qty"))


def workorder_mix(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Work orders, batches, recent and valid orders per work-order type."""
    b = inputs.batch_workorders
    since = F.col("plan_begin_date") >= timestamp_ntz_lit(cfg.cutoff)
    return b.groupBy("workorder_type").agg(
        F.count(F.lit(1)).alias("workorders"),
        F.countDistinct("material_batch").alias("batches"),
        F.count(F.when(since, 1)).alias("since_cutoff"),
        F.count(F.when(F.col("validflag") == cfg.valid_flag, 1)).alias("valid"))


def code_variants(inputs: LedgerInputs) -> DataFrame:
    """Receipt item codes that match an item only after trimming and upper-casing."""
    codes = inputs.item_master.select(F.col("code").alias("_code")).distinct()
    g = inputs.asn_receipts.groupBy("item_code").agg(F.count(F.lit(1)).alias("receipts"))
    g = g.join(codes, g["item_code"] == codes["_code"], "left_anti")
    g = g.withColumn("normalized", normalize_code("item_code"))
    g = g.join(codes, g["normalized"] == codes["_code"], "left_semi")
    return g.select("item_code", "normalized", "receipts")


def orphan_lines(inputs: LedgerInputs) -> DataFrame:
    """Receipt lines with no receipt of the same warehouse and tier."""
    r = inputs.asn_receipts.select(F.col("asn_detail_id").alias("_r_line"),
                                   F.col("warehouse_id").alias("_r_wh"),
                                   F.col("archive_shard").alias("_r_shard"))
    l = inputs.asn_lines
    cond = ((l["id"] == r["_r_line"]) & (l["warehouse_id"] == r["_r_wh"])
            & l["archive_shard"].eqNullSafe(r["_r_shard"]))
    return l.join(r, cond, "left_anti").select("id", "warehouse_id", "type_id", "incoming_batch",
                                               "archive_shard")


def picks_missing_lot(inputs: LedgerInputs) -> DataFrame:
    """Picks whose lot has no lot record in the line's warehouse and tier."""
    p = expand_picks(inputs.dispatch_lines, ["id", "warehouse_id", "archive_shard"])
    s = inputs.stock_lots.select(F.col("warehouse_id").alias("_s_wh"), F.col("lot_code").alias("_s_lot"),
                                 F.col("archive_shard").alias("_s_shard"))
    cond = ((p["warehouse_id"] == s["_s_wh"]) & (p["lot_code"] == s["_s_lot"])
            & p["archive_shard"].eqNullSafe(s["_s_shard"]))
    out = p.join(s, cond, "left_anti").select(F.col("id").alias("line_id"), "pick_id", "lot_code",
                                              F.col("pick_qty").alias("qty"), "warehouse_id")
    return out.dropDuplicates(["pick_id"])


def unparseable_shifts(inputs: LedgerInputs) -> DataFrame:
    """Shift texts naming no scheduled shift, by source and exact text."""
    texts = (inputs.asn_receipts.select(F.lit("receipt").alias("source"), F.col("lot_att23").alias("shift_text"))
             .unionByName(inputs.dispatch_lines.select(F.lit("return").alias("source"),
                                                       F.col("res_emp_code").alias("shift_text")))
             .where(F.col("shift_text").isNotNull())
             .groupBy("source", "shift_text").agg(F.count(F.lit(1)).alias("rows")))
    shifts = bounded_broadcast(inputs.shift_teams.select(F.col("id").alias("_known")))
    t = texts.withColumn("_id", parse_shift_id("shift_text"))
    t = t.join(shifts, t["_id"] == shifts["_known"], "left").where(F.col("_known").isNull())
    reason = F.when(is_integer_text("shift_text"), "unknown_shift").otherwise("not_integer")
    return t.select("source", "shift_text", reason.alias("reason"), "rows")


def misplaced_shards(inputs: LedgerInputs) -> DataFrame:
    """Archive rows stored in another warehouse's archive, per table."""
    parts = []
    for table in ("asn_lines", "asn_receipts", "dispatch_lines", "stock_lots"):
        df = inputs.table(table)
        parts.append(df.where(F.col("archive_shard").isNotNull()
                              & (F.col("archive_shard") != F.col("warehouse_id")))
                     .groupBy("archive_shard", "warehouse_id").count()
                     .select(F.lit(table).alias("table_name"), "archive_shard", "warehouse_id",
                             F.col("count").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def offline_movements(inputs: LedgerInputs) -> DataFrame:
    """Receipt and return activity of warehouses missing from the online registry."""
    sites = bounded_broadcast(online_sites(inputs.site_registry, distinct=False)
                              .withColumnRenamed("warehouse_id", "_site"))
    r = inputs.asn_receipts.join(sites, F.col("warehouse_id") == sites["_site"], "left_anti")
    r = r.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("receipts"),
                                      F.sum("receive_qty").cast("decimal(28,4)").alias("receipt_qty"))
    d = inputs.dispatch_lines.join(sites, F.col("warehouse_id") == sites["_site"], "left_anti")
    d = d.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("return_lines"))
    j = r.join(d, "warehouse_id", "full")
    return j.select("warehouse_id", F.coalesce("receipts", F.lit(0)).alias("receipts"), "receipt_qty",
                    F.coalesce("return_lines", F.lit(0)).alias("return_lines"))


def registry_duplicates(inputs: LedgerInputs) -> DataFrame:
    """Registry ids listed more than once, and the NULL id."""
    g = inputs.site_registry.groupBy("enterprise_id").agg(F.count(F.lit(1)).alias("listed"))
    return g.where((F.col("listed") > 1) | F.col("enterprise_id").isNull())


def missing_coefficients(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Cost classes with no coefficient, and whether trimming spaces would find one."""
    names = bounded_broadcast(inputs.cost_coefficients.select(F.col("share_type_name").alias("_n")).distinct())
    p = inputs.item_props.where((F.col("ext_prop_name") == cfg.cost_property)
                                & F.col("allow_val_range").isNotNull())
    p = p.join(names, p["allow_val_range"] == names["_n"], "left_anti")
    g = p.groupBy("allow_val_range").agg(F.countDistinct("item_id").alias("items"))
    g = g.join(names, F.trim(g["allow_val_range"]) == names["_n"], "left")
    return g.select("allow_val_range", "items", F.col("_n").isNotNull().alias("matches_after_trim"))


def items_missing_properties(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Finished-goods items lacking a cost class or a process class."""
    props = inputs.item_props.where(F.col("allow_val_range").isNotNull())

    def having(name: str, flag: str) -> DataFrame:
        return (props.where(F.col("ext_prop_name") == name)
                .select(F.col("item_id").alias(f"_{flag}")).distinct())

    m = inputs.item_master.where(F.col("item_type") == cfg.item_type).select(F.col("id").alias("material_id"))
    c = having(cfg.cost_property, "cost")
    p = having(cfg.process_property, "proc")
    m = m.join(c, m["material_id"] == c["_cost"], "left").join(p, m["material_id"] == p["_proc"], "left")
    out = m.select("material_id", F.col("_cost").isNull().alias("missing_cost_class"),
                   F.col("_proc").isNull().alias("missing_process_class"))
    return out.where(F.col("missing_cost_class") | F.col("missing_process_class"))


def receipts_missing_area(inputs: LedgerInputs) -> DataFrame:
    """Receipts whose storage area is missing or unknown, per warehouse."""
    a = bounded_broadcast(inputs.storage_areas.select(
        F.col("org_id").alias("_a_org"), F.col("warehouse_id").alias("_a_wh"),
        F.col("code").alias("_a_code"), F.col("inv_org_code").alias("_a_owner")))
    r = inputs.asn_receipts
    cond = ((r["warehouse_id"] == a["_a_org"]) & (r["warehouse_id"] == a["_a_wh"])
            & (r["lot_att02"] == a["_a_code"]) & (r["cargo_owner_code"] == a["_a_owner"]))
    r = r.join(a, cond, "left_anti")
    return r.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("receipts"),
                                         F.sum("receive_qty").cast("decimal(28,4)").alias("quantity"))


def owner_divergence(inputs: LedgerInputs) -> DataFrame:
    """Movements whose owner code differs between the documents that carry it."""
    lines = _lines_keyed(inputs.asn_lines, F.col("cargo_owner_code").alias("_l_owner"))
    r = _line_key_join(inputs.asn_receipts, lines, "inner")
    r = r.where(~r["cargo_owner_code"].eqNullSafe(r["_l_owner"])).select(
        F.lit("receipt").alias("source"), "warehouse_id", F.col("receive_qty").alias("qty"))
    p = expand_picks(inputs.dispatch_lines, ["warehouse_id", "archive_shard", "cargo_owner_code"])
    s = inputs.stock_lots.select(F.col("warehouse_id").alias("_s_wh"), F.col("lot_code").alias("_s_lot"),
                                 F.col("archive_shard").alias("_s_shard"),
                                 F.col("cargo_owner_code").alias("_s_owner"))
    cond = ((p["warehouse_id"] == s["_s_wh"]) & (p["lot_code"] == s["_s_lot"])
            & p["archive_shard"].eqNullSafe(s["_s_shard"]))
    p = p.join(s, cond, "inner").where(~F.col("_s_owner").eqNullSafe(F.col("cargo_owner_code")))
    p = p.select(F.lit("return").alias("source"), "warehouse_id", F.col("pick_qty").alias("qty"))
    return (r.unionByName(p).groupBy("source", "warehouse_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("qty").cast("decimal(28,4)").alias("quantity")))


def multi_workorder_batches(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Batches with two or more qualifying work orders."""
    b = qualifying_batches(inputs.batch_workorders, cfg.cutoff, cfg.workorder_types)
    g = b.groupBy("material_batch").agg(
        F.count(F.lit(1)).alias("workorders"), F.min("plan_begin_date").alias("first_plan"),
        F.max("plan_begin_date").alias("last_plan"),
        F.count(F.when(F.col("validflag") == cfg.valid_flag, 1)).alias("valid_workorders"))
    return g.where(F.col("material_batch").isNotNull() & (F.col("workorders") >= 2))


def duplicate_receipts(inputs: LedgerInputs) -> DataFrame:
    """Receipt ids exported more than once, with the quantity counted extra."""
    g = inputs.asn_receipts.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("warehouse_id").alias("warehouse_id"),
        F.min("receive_qty").alias("receive_qty"))
    g = g.where(F.col("copies") > 1)
    extra = (F.col("receive_qty") * (F.col("copies") - 1).cast("decimal(20,0)")).cast("decimal(38,4)")
    return g.select("id", "copies", "warehouse_id", "receive_qty", extra.alias("extra_qty"))


def receipt_quarantine_reason(inputs: LedgerInputs) -> DataFrame:
    """Receipts with the first reason they cannot be used (NULL when usable)."""
    lines = _lines_keyed(inputs.asn_lines, F.lit(True).alias("_has_line"))
    r = _line_key_join(inputs.asn_receipts, lines, "left")
    items = inputs.item_master.select(F.col("factory_id").alias("_i_wh"), F.col("code").alias("_i_code"),
                                      F.col("cargo_owner_code").alias("_i_owner"),
                                      F.lit(True).alias("_has_item")).distinct()
    r = r.join(items, (r["warehouse_id"] == items["_i_wh"]) & (r["item_code"] == items["_i_code"])
               & (r["cargo_owner_code"] == items["_i_owner"]), "left")
    reason = (F.when(F.col("receive_qty").isNull(), "null_quantity")
              .when(F.col("lot_att23").isNotNull() & ~is_integer_text("lot_att23"), "bad_shift_text")
              .when(F.col("_has_line").isNull(), "no_line")
              .when(F.col("_has_item").isNull(), "unknown_item"))
    return r.select(*inputs.asn_receipts.columns, reason.alias("reason"))


def dispatch_quarantine_reason(inputs: LedgerInputs) -> DataFrame:
    """Return lines with the first reason they cannot be used (NULL when usable)."""
    p = expand_picks(inputs.dispatch_lines, ["id", "warehouse_id", "archive_shard"])
    s = inputs.stock_lots.select(F.col("warehouse_id").alias("_s_wh"), F.col("lot_code").alias("_s_lot"),
                                 F.col("archive_shard").alias("_s_shard"))
    cond = ((p["warehouse_id"] == s["_s_wh"]) & (p["lot_code"] == s["_s_lot"])
            & p["archive_shard"].eqNullSafe(s["_s_shard"]))
    bad = p.join(s, cond, "left_anti").select(F.col("id").alias("_bad_id")).distinct()
    d = inputs.dispatch_lines.join(bad, F.col("id") == bad["_bad_id"], "left")
    reason = (F.when(F.col("qty").isNull(), "null_quantity")
              .when(F.coalesce(F.size("picks"), F.lit(-1)) <= 0, "no_picks")
              .when(F.col("_bad_id").isNotNull(), "pick_without_lot")
              .when(F.col("res_emp_code").isNotNull() & ~is_integer_text("res_emp_code"), "bad_shift_text"))
    return d.select(*inputs.dispatch_lines.columns, reason.alias("reason"))


def export_lag(inputs: LedgerInputs, late_after_days: int = 7) -> DataFrame:
    """Per warehouse, how long receipts took to be exported after they were received.

    ``late_receipts`` counts receipts exported more than ``late_after_days``
    days after receipt; ``max_lag_days`` is the longest delay. An incremental
    refresh must look back at least that far to see every late row.
    """
    r = inputs.asn_receipts
    lag_us = F.timestamp_diff("MICROSECOND", F.col("receive_time"), F.col("update_time"))
    late = F.col("update_time") > F.col("receive_time") + F.make_dt_interval(F.lit(late_after_days))
    return r.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(F.when(late, 1)).alias("late_receipts"),
        (F.max(lag_us).cast("double") / F.lit(86400e6)).alias("max_lag_days"))


def team_code_changes(shifts: DataFrame, exports: DataFrame) -> DataFrame:
    """Shifts of team codes that stand for more than one team, with the number of teams of the code.

    Codes are compared as exact text, so a padded or lower-case code is one of its own.
    """
    named = (shifts.select("team_code", F.col("id").alias("shift_id"), "team_id")
             .union(exports.select("team_code", "shift_id", "team_id")).where("team_code is not null").distinct())
    split = named.groupBy("team_code").agg(F.countDistinct("team_id").alias("teams")).where("teams > 1")
    return named.join(split, "team_code").select("team_code", "shift_id", "team_id", "teams")


def unreceived_orders(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Counted work orders planned since the cutoff whose batch has brought in no goods, at any site and in either tier."""
    orders = qualifying_batches(inputs.batch_workorders, cfg.cutoff, cfg.workorder_types)
    lines = counted_receipt_lines(inputs.asn_lines, cfg.receipt_types)
    # Only lines of these orders' batches can matter, so the others stay out of the join with all receipts.
    lines = lines.join(orders.select(F.col("material_batch").alias("_b")), F.col("incoming_batch") == F.col("_b"), "left_semi")
    received = _line_key_join(inputs.asn_receipts.where("receive_qty > 0"), _lines_keyed(lines, F.col("incoming_batch").alias("_l_batch")), "inner")
    return (orders.join(received.select("_l_batch"), orders["material_batch"] == F.col("_l_batch"), "left_anti")
            .select("source_code", "material_batch", "workorder_type", "plan_begin_date",
                    F.when(F.col("validflag") == cfg.valid_flag, F.col("region_name")).alias("production_line")))
