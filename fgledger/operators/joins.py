"""Joins of the ledger: document expansion, batch attribution and lookups.

Joins that can only drop rows are written as inner joins; optional lookups
are left joins placed after them, so they see the fewest rows. Dimension
sides are broadcast only behind a size check (:func:`bounded_broadcast`);
otherwise Spark's adaptive execution picks the strategy at runtime and splits
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fgledger.functions import parse_shift_id

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a DataFrame's optimized plan, in bytes (None if unavailable)."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return None
    return int(size if isinstance(size, int) else size.toString())


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark a join side for broadcast only when its size estimate is below ``max_bytes``.

    Above the bound the DataFrame is returned unmarked and the join is planned
    as a shuffle join, which adaptive execution may still turn into a
    broadcast once the real size is known.
    """
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df


def expand_receipts(lines: DataFrame, receipts: DataFrame, how: str = "inner") -> DataFrame:
    """Pair receipt lines with their receipts (same line id, warehouse and shard).

    ``how="left"`` keeps lines without receipts. The shard test is NULL-safe, so
    live rows pair with live rows and archive rows with rows of the same
    archive. Receipt columns are prefixed ``r_``.
    """
    r = receipts.select(*[F.col(c).alias(f"r_{c}") for c in receipts.columns])
    cond = ((lines["id"] == r["r_asn_detail_id"])
            & (lines["warehouse_id"] == r["r_warehouse_id"])
            & lines["archive_shard"].eqNullSafe(r["r_archive_shard"]))
    return lines.join(r, cond, how)


def expand_picks(lines: DataFrame, keep: list[str] | None = None, place: bool = False) -> DataFrame:
    """One row per pick of each dispatch line; lines with no picks give none.

    ``keep`` are line columns carried onto each pick; the pick's fields become
    ``pick_id``, ``lot_code``, ``pick_qty`` and ``pick_time``. ``place`` adds
    ``pick_place``, where the pick stands in its line, from 0.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != "picks"]
    exploded = (lines.select(*keep, F.posexplode("picks").alias("pick_place", "_pick")) if place
                else lines.select(*keep, F.explode("picks").alias("_pick")))
    return exploded.select(
        *keep,
        *(["pick_place"] if place else []),
        F.col("_pick.pick_id").alias("pick_id"),
        F.col("_pick.lot_code").alias("lot_code"),
        F.col("_pick.qty").alias("pick_qty"),
        F.col("_pick.pick_time").alias("pick_time"),
    )


def join_lot_attributes(picks: DataFrame, lots: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the picked lot's storage area and owner (``lot_area``, ``lot_owner``).

    Matches warehouse, lot code and shard (NULL-safe). A lot recorded twice
    gives two rows, as the source does.
    """
    s = lots.select(
        F.col("warehouse_id").alias("_s_wh"), F.col("lot_code").alias("_s_lot"),
        F.col("archive_shard").alias("_s_shard"),
        F.col("lot_att02").alias("lot_area"), F.col("cargo_owner_code").alias("lot_owner"),
    )
    cond = ((picks["warehouse_id"] == s["_s_wh"]) & (picks["lot_code"] == s["_s_lot"])
            & picks["archive_shard"].eqNullSafe(s["_s_shard"]))
    return picks.join(s, cond, how).drop("_s_wh", "_s_lot", "_s_shard")


def batch_attribution(batches: DataFrame, valid_flag: str = "1") -> DataFrame:
    """Bridge rows reduced to what a movement takes from its work order.

    ``production_line`` is the work order's line only when the order is valid.
    """
    return batches.select(
        F.col("material_batch").alias("_b_batch"),
        "source_code", "plan_begin_date", "workorder_type",
        F.when(F.col("validflag") == F.lit(valid_flag), F.col("region_name")).alias("production_line"),
    )


def join_batch_orders(df: DataFrame, batches: DataFrame, batch_col: str,
                      valid_flag: str = "1") -> DataFrame:
    """Attribute rows to every work order of their batch (many-to-many).

    A batch with two qualifying work orders doubles its rows: the ledger
    counts a movement once per work order. NULL batches match nothing.
    """
    b = batch_attribution(batches, valid_flag)
    return df.join(b, df[batch_col] == b["_b_batch"], "inner").drop("_b_batch")


def lookup_org(df: DataFrame, orgs: DataFrame, owner_col: str, how: str = "left") -> DataFrame:
    """Attach organisation and company by owner code.

    Adds ``org_id``, ``org_code``, ``org_name``, ``company_code`` and
    ``company_name``; an owner code held by two organisations gives two rows.
    """
    o = orgs.select(
        F.col("id").alias("org_id"), F.col("inv_org_code").alias("org_code"),
        F.col("name").alias("org_name"), "company_code", "company_name",
    )
    return df.join(o, df[owner_col] == o["org_code"], how)


def lookup_properties(items: DataFrame, props: DataFrame, names: dict[str, str],
                      id_col: str = "material_id") -> DataFrame:
    """Turn named property rows into columns: one left join per property.

    ``names`` maps a property name to its output column. A missing property
    gives NULL; two values of one property give two rows (no pivot, which
    would need a unique (item, name) pair).
    """
    out = items
    for prop_name, column in names.items():
        p = (props.where(F.col("ext_prop_name") == F.lit(prop_name))
             .select(F.col("item_id").alias(f"_p_{column}"), F.col("allow_val_range").alias(column)))
        out = out.join(p, out[id_col] == p[f"_p_{column}"], "left").drop(f"_p_{column}")
    return out


def lookup_coefficient(df: DataFrame, coefficients: DataFrame, class_col: str = "allow_val_range",
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Attach ``coefficient`` by exact cost class; NULL when the class has none."""
    c = coefficients.select(F.col("share_type_name").alias("_c_class"),
                            F.col("hourly_output").alias("coefficient"))
    c = bounded_broadcast(c, max_bytes)
    return df.join(c, df[class_col] == c["_c_class"], "left").drop("_c_class")


def lookup_shift(df: DataFrame, shifts: DataFrame, text_col: str, out_col: str = "team_id",
                 max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Resolve a shift id typed as text to a scheduled shift's id (``team_id``).

    The ledger's team key is the shift, not the team, so two shifts of one team
    stay apart; text that is no integer, or no scheduled shift, gives NULL.
    """
    s = bounded_broadcast(shifts.select(F.col("id").alias(out_col)), max_bytes)
    keyed = df.withColumn("_shift_key", parse_shift_id(text_col))
    return keyed.join(s, keyed["_shift_key"] == s[out_col], "left").drop("_shift_key")


def lookup_area(df: DataFrame, areas: DataFrame, warehouse_col: str, area_col: str,
                owner_col: str, out_col: str = "area_flag",
                max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Attach the storage area's quality flag by its four-part key.

    The area's ``org_id`` and ``warehouse_id`` both equal the movement's
    warehouse; code and owner come from the caller's columns. The key is
    unique, so no row is repeated; an unknown area gives a NULL flag.
    """
    a = areas.select(
        F.col("org_id").alias("_a_org"), F.col("warehouse_id").alias("_a_wh"),
        F.col("code").alias("_a_code"), F.col("inv_org_code").alias("_a_owner"),
        F.col("is_ng_sub_library").alias(out_col),
    )
    a = bounded_broadcast(a, max_bytes)
    cond = ((df[warehouse_col] == a["_a_org"]) & (df[warehouse_col] == a["_a_wh"])
            & (df[area_col] == a["_a_code"]) & (df[owner_col] == a["_a_owner"]))
    return df.join(a, cond, "left").drop("_a_org", "_a_wh", "_a_code", "_a_owner")


def join_header_lines(header: DataFrame, lines: DataFrame, keys: list[tuple[str, str]], where=None,
                      null_safe: tuple[str, ...] = ("archive_shard",)) -> DataFrame:
    """Attach document header columns to its lines, keeping headers that pass ``where``.

    For exports that ship headers apart from lines: ``keys`` pairs a line
    column with a header column (for example ``("asn_id", "id")`` and
    ``("warehouse_id", "warehouse_id")``). Line columns in ``null_safe`` match
    NULL with NULL, as live rows do. Header columns are prefixed ``h_``.
    """
    h = header.where(where) if where is not None else header
    h = h.select(*[F.col(c).alias(f"h_{c}") for c in h.columns])
    cond = None
    for line_col, head_col in keys:
        own, other = lines[line_col], h[f"h_{head_col}"]
        c = own.eqNullSafe(other) if line_col in null_safe else own == other
        cond = c if cond is None else cond & c
    return lines.join(h, cond, "inner")
