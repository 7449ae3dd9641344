"""Reports over the ledger and its movements.

Reports of ledger rows take them as a table with ``tier``: either the stored
ledger (:func:`fgledger.sinks.ledger_table.read_stored`), or rows built from the
documents by :func:`ledger_rows`. Each reduces them with one more aggregation;
windows partition by a low-cardinality key (warehouse or production line) and
the per-warehouse top-k uses a window group limit, so each task keeps only its
top rows before the shuffle. Reports that need single movements read the documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fgledger.config import LedgerConfig
from fgledger.functions import timestamp_ntz_lit
from fgledger.operators.joins import bounded_broadcast
from fgledger.plans.ledger import MEASURES, TIER_GRAIN, aggregate_ledger
from fgledger.plans.movements import enrich_legs, receipt_legs, signed_movements
from fgledger.schemas import GRAIN
from fgledger.session import scratch_root
from fgledger.sources.tables import LedgerInputs

D38 = "decimal(38,4)"


def ledger_rows(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Ledger rows of both tiers with grain, date and measures only, built from the documents.

    The descriptive lookups of the full ledger are left out: an unused left
    join is not removed by the optimizer, and these reports need none.
    """
    return aggregate_ledger(signed_movements(inputs, cfg), cfg.workorder_types)


def top_items(ledger: DataFrame, k: int = 10) -> DataFrame:
    """Per warehouse, the ``k`` materials with the largest net quantity."""
    g = (ledger.groupBy("company_id", "material_id")
         .agg(F.sum("quantity").cast(D38).alias("quantity"))
         .where(F.col("quantity").isNotNull()))
    w = Window.partitionBy("company_id").orderBy(F.col("quantity").desc(), F.col("material_id").asc())
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("company_id", "rank", "material_id", "quantity")


def _direction_sums(m: DataFrame, key: str) -> DataFrame:
    received = F.sum(F.when(F.col("direction") == "receipt", F.col("quantity")))
    returned = F.sum(F.when(F.col("direction") == "return", F.col("quantity")))
    return m.groupBy(key).agg(
        F.coalesce(received, F.lit(0)).cast(D38).alias("received"),
        F.coalesce(-returned, F.lit(0)).cast(D38).alias("returned"),
        F.count(F.lit(1)).alias("movements"))


def return_rate(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Per material, received and returned quantity and their ratio."""
    g = _direction_sums(signed_movements(inputs, cfg), "material_id")
    rate = F.when(F.col("received") != 0, F.col("returned").cast("double") / F.col("received").cast("double"))
    return g.select("material_id", "received", "returned", rate.alias("return_rate"))


def batch_balance(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Per batch, received, returned and net quantity and the movement count."""
    g = _direction_sums(signed_movements(inputs, cfg), "material_batch")
    return g.select("material_batch", "received", "returned",
                    (F.col("received") - F.col("returned")).cast(D38).alias("net"), "movements")


def daily_by_line(ledger: DataFrame) -> DataFrame:
    """Daily inbound per production line with a running total per line."""
    g = ledger.groupBy("date", "production_line").agg(
        F.sum("quantity").cast(D38).alias("quantity"),
        F.sum("hourly_output").cast("decimal(38,8)").alias("hourly_output"),
        F.sum("c_lot_quantity").cast(D38).alias("c_lot_quantity"),
        F.count(F.lit(1)).alias("ledger_rows"))
    w = (Window.partitionBy("production_line").orderBy(F.col("date").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return g.select("date", "production_line", "quantity", "hourly_output", "c_lot_quantity",
                    F.sum("quantity").over(w).cast(D38).alias("running_quantity"), "ledger_rows")


def team_output(ledger: DataFrame, shift_teams: DataFrame) -> DataFrame:
    """Per team, net quantity and weighted output over the team's shifts."""
    # A stored ledger has its own team_code, so only the columns needed are joined.
    led = ledger.select(F.col("team_id"), "quantity", "hourly_output")
    s = bounded_broadcast(shift_teams.select(F.col("id").alias("_shift"), F.col("team_id").alias("team"),
                                             F.col("team_code").alias("_code")))
    j = led.join(s, led["team_id"] == s["_shift"], "left")
    return j.groupBy("team").agg(
        F.min("_code").alias("team_code"),
        F.sum("quantity").cast(D38).alias("quantity"),
        F.sum("hourly_output").cast("decimal(38,8)").alias("hourly_output"),
        F.countDistinct("team_id").alias("shifts"))


def qualified_share(ledger: DataFrame) -> DataFrame:
    """Per material, the share of net quantity held in qualified-goods storage."""
    g = ledger.groupBy("material_id").agg(
        F.sum("quantity").cast(D38).alias("quantity"),
        F.sum("c_lot_quantity").cast(D38).alias("c_lot_quantity"))
    share = F.when(F.col("quantity") != 0,
                   F.col("c_lot_quantity").cast("double") / F.col("quantity").cast("double"))
    return g.withColumn("qualified_share", share)


def monthly_by_warehouse(ledger: DataFrame) -> DataFrame:
    """Monthly net inbound per warehouse."""
    led = ledger.withColumn("month", F.trunc("date", "month"))
    return led.groupBy("company_id", "month").agg(
        F.sum("quantity").cast(D38).alias("quantity"),
        F.sum("hourly_output").cast("decimal(38,8)").alias("hourly_output"),
        F.sum("c_lot_quantity").cast(D38).alias("c_lot_quantity"),
        F.count(F.lit(1)).alias("ledger_rows"),
        F.countDistinct("material_id").alias("materials"))


def control_totals(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Per tier: movement and ledger row counts, measure totals and sign mix.

    Movements are counted inside the grain aggregation (a count per grain,
    summed per tier), so the movements are read and aggregated once.
    """
    m = signed_movements(inputs, cfg)
    g = m.groupBy(*TIER_GRAIN).agg(*[F.sum(src).alias(out) for out, src in MEASURES.items()],
                                   F.count(F.lit(1)).alias("_movements"))
    return g.groupBy("tier").agg(
        F.sum("_movements").alias("movements"),
        F.count(F.lit(1)).alias("ledger_rows"),
        F.sum("quantity").cast(D38).alias("quantity"),
        F.sum("hourly_output").cast("decimal(38,8)").alias("hourly_output"),
        F.sum("c_lot_quantity").cast(D38).alias("c_lot_quantity"),
        F.count(F.when(F.col("quantity") < 0, 1)).alias("negative_rows"),
        F.count(F.when(F.col("quantity") == 0, 1)).alias("zero_rows"))


def tier_overlap(ledger: DataFrame) -> DataFrame:
    """Grains present in both tiers, with each tier's quantity and their sum.

    Pivoting the tier inside one aggregation replaces a NULL-safe self join.
    """
    p = ledger.groupBy(*GRAIN).agg(
        F.count(F.when(F.col("tier") == "live", 1)).alias("_live"),
        F.count(F.when(F.col("tier") == "archive", 1)).alias("_archive"),
        F.sum(F.when(F.col("tier") == "live", F.col("quantity"))).cast("decimal(28,4)").alias("live_quantity"),
        F.sum(F.when(F.col("tier") == "archive", F.col("quantity"))).cast("decimal(28,4)").alias("archive_quantity"))
    p = p.where((F.col("_live") > 0) & (F.col("_archive") > 0))
    return p.select(*GRAIN, "live_quantity", "archive_quantity",
                    (F.col("live_quantity") + F.col("archive_quantity")).cast("decimal(29,4)").alias("net_quantity"))


def negative_rows(ledger: DataFrame) -> DataFrame:
    """Ledger grains where returns exceed receipts."""
    return ledger.where(F.col("quantity") < 0).select(*TIER_GRAIN, *MEASURES)


def late_rows_delta(inputs: LedgerInputs, cfg: LedgerConfig, as_of: dt.datetime) -> DataFrame:
    """Grains whose net quantity differs between an as-of export time and now.

    Both states come from one pass: a receipt belongs to the earlier state
    when it was exported by ``as_of``; return lines belong to both. A grain
    with no movement in the earlier state has no earlier quantity.
    """
    m = signed_movements(inputs, cfg, extra=("exported_at",))
    before = (F.col("direction") == "return") | (F.col("exported_at") <= timestamp_ntz_lit(as_of))
    g = m.groupBy(*TIER_GRAIN).agg(
        F.sum(F.when(before, F.col("quantity"))).cast("decimal(28,4)").alias("quantity_before"),
        F.sum("quantity").cast("decimal(28,4)").alias("quantity_after"))
    g = g.where(~F.col("quantity_before").eqNullSafe(F.col("quantity_after")))
    delta = (F.coalesce("quantity_after", F.lit(0)) - F.coalesce("quantity_before", F.lit(0))).cast("decimal(29,4)")
    return g.select(*TIER_GRAIN, "quantity_before", "quantity_after", delta.alias("delta"))


def approx_batches_by_site(inputs: LedgerInputs, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct batches per warehouse (HyperLogLog++), with exact line counts."""
    return inputs.asn_lines.groupBy("warehouse_id").agg(
        F.approx_count_distinct("incoming_batch", rsd).cast("double").alias("distinct_batches"),
        F.count(F.lit(1)).alias("lines"))


def approx_qty_quantiles(inputs: LedgerInputs, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of received quantity per warehouse."""
    q = F.percentile_approx("receive_qty", [0.5, 0.9], accuracy)
    g = inputs.asn_receipts.groupBy("warehouse_id").agg(F.count("receive_qty").alias("receipts"), q.alias("_q"))
    return g.select("warehouse_id", "receipts", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"))


def month_reconciliation(stored: DataFrame, fresh: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per tier and ledger month from the cutoff on: stored ledger rows against a fresh build.

    ``stored`` is the ledger table as read with its tier (see
    :func:`fgledger.sinks.ledger_table.read_stored`), ``fresh`` a ledger built
    now (:func:`fgledger.plans.ledger.inbound_ledger`). ``in_step`` is false
    where row counts or net quantity differ, i.e. where a refresh would
    change the month. Both sides are reduced by one aggregation over their
    union, so no join is needed.
    """
    since = F.col("date") >= F.lit(cutoff).cast("date")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where(since).select("tier", F.trunc("date", "month").alias("month"), "quantity",
                                      F.lit(name).alias("_side"))

    both = side(stored, "stored").unionByName(side(fresh, "fresh"))
    g = both.groupBy("tier", "month").agg(
        F.count(F.when(F.col("_side") == "stored", 1)).alias("stored_rows"),
        F.count(F.when(F.col("_side") == "fresh", 1)).alias("fresh_rows"),
        F.sum(F.when(F.col("_side") == "stored", F.col("quantity"))).cast(D38).alias("stored_quantity"),
        F.sum(F.when(F.col("_side") == "fresh", F.col("quantity"))).cast(D38).alias("fresh_quantity"))
    in_step = (F.col("stored_rows") == F.col("fresh_rows")) & F.col("stored_quantity").eqNullSafe(F.col("fresh_quantity"))
    return g.withColumn("in_step", in_step)


def returns_by_receiver(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Per team, the returns it names and those of goods it had received.

    The returns of the same goods (warehouse, material and batch) are charged
    to the teams in proportion to what each received of them. Where nothing was
    received in total, they stay with the teams they name. Movements without a
    known shift belong to the team NULL.
    """
    goods = ["company_id", "material_id", "material_batch"]
    zero = F.lit(0).cast("decimal(18,4)")

    def total(direction: str):
        return F.sum(F.when(F.col("direction") == direction, F.coalesce("quantity", zero)).otherwise(zero))

    by_shift = signed_movements(inputs, cfg).groupBy(*goods, "team_id").agg(
        total("receipt").alias("received"), total("return").alias("returned_named"))
    teams = bounded_broadcast(inputs.shift_teams.select(F.col("id").alias("_shift"), F.col("team_id").alias("team")))
    by_team = (by_shift.join(teams, by_shift["team_id"] == teams["_shift"], "left").groupBy(*goods, "team")
               .agg(F.sum("received").alias("received"), F.sum("returned_named").alias("returned_named")))
    same = Window.partitionBy(*goods)  # one row for each team that moved the goods
    all_received, all_returned = F.sum("received").over(same), F.sum("returned_named").over(same)
    charged = F.when(all_received > 0, all_returned.cast("double") * F.col("received").cast("double") / all_received.cast("double"))
    return (by_team.withColumn("_charged", F.coalesce(charged, F.col("returned_named").cast("double")))
            .groupBy("team").agg(F.sum("received").cast(D38).alias("received"), F.sum("returned_named").cast(D38).alias("returned_named"),
                                 F.sum("_charged").alias("returned_charged")))


def receipt_delays(inputs: LedgerInputs, cfg: LedgerConfig, percents: dict[str, int]) -> DataFrame:
    """Per production line and ledger month, how long after the planned start goods arrived.

    ``percents`` names columns for the least delay in days that so many percent
    of the movements don't exceed. These are exact: hourly counts first tell in
    which hour each lies, and only the delays of that hour are put in order, so
    a line with much of the data isn't sorted in one task.
    """
    scratch_root(inputs.asn_receipts.sparkSession)
    keys = ["production_line", "month"]
    m = enrich_legs(receipt_legs(inputs, cfg), inputs, cfg, extra=("moved_at",))
    quantity = F.coalesce("quantity", F.lit(0).cast("decimal(18,4)"))
    other = F.coalesce(F.trunc("moved_at", "month") != F.trunc("plan_begin_date", "month"), F.lit(False))
    delays = m.select("production_line", F.trunc("plan_begin_date", "month").alias("month"), quantity.alias("q"), other.alias("other"),
                      F.timestamp_diff("MICROSECOND", F.col("plan_begin_date"), F.col("moved_at")).alias("delay")).groupBy(*keys, "delay").agg(
        F.count("*").alias("n"), F.sum("q").alias("quantity"), F.sum(F.when(F.col("other"), F.col("q"))).alias("other")).checkpoint()
    totals = delays.groupBy(*keys).agg(
        F.sum("n").alias("movements"), F.sum("quantity").cast(D38).alias("quantity"),
        F.coalesce(F.sum("other"), F.lit(0)).cast(D38).alias("other_month_quantity"))

    delays = delays.where("delay is not null").withColumn("hour", F.floor(F.col("delay") / F.lit(3_600_000_000)))
    group = Window.partitionBy(*keys)
    so_far = F.sum("n").over(group.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hours = delays.groupBy(*keys, "hour").agg(F.sum("n").alias("n")).select(*keys, "hour", "n", so_far.alias("upto"), F.sum("n").over(group).alias("all"))
    wanted = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.ceil(F.col("all") * p / 100).alias("nth")) for name, p in percents.items())))
    hours = (hours.select("*", wanted.alias("w")).where((F.col("w.nth") <= F.col("upto")) & (F.col("w.nth") > F.col("upto") - F.col("n")))
             .select(*(F.col(k).alias(f"_{k}") for k in (*keys, "hour")), "w.name", (F.col("w.nth") - F.col("upto") + F.col("n")).alias("nth")))
    inside = delays.join(hours, F.col("production_line").eqNullSafe(F.col("_production_line")) & (F.col("month") == F.col("_month")) & (F.col("hour") == F.col("_hour")))
    place = F.sum("n").over(Window.partitionBy(*keys, "name").orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = inside.withColumn("_place", place).where("_place >= nth").groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(
        *(F.min(F.when(F.col("name") == name, F.col("delay") / F.lit(86_400_000_000.0))).alias(name) for name in percents))
    same = totals["production_line"].eqNullSafe(found["_production_line"]) & (totals["month"] == found["_month"])
    return totals.join(found, same, "left").drop("_production_line", "_month")
