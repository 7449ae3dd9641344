"""Grouping of signed movements into ledger rows, and the audit stamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fgledger.functions import ledger_day, timestamp_ntz_lit

_EPOCH = dt.datetime(1970, 1, 1)


def union_movements(*dfs: DataFrame) -> DataFrame:
    """All movements of all inputs, by column name; duplicates are kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def sum_by_grain(df: DataFrame, keys, measures: dict[str, str], extra: list[Column] | None = None) -> DataFrame:
    """NULL-skipping sums per grain; NULL keys group together.

    ``measures`` maps output column to input column. ``extra`` are further
    aggregate expressions computed in the same pass. Spark plans this as a
    partial aggregate before the shuffle and a final one after it, so a hot
    grain is combined on the map side.
    """
    aggs = [F.sum(src).alias(out) for out, src in measures.items()] + list(extra or [])
    return df.groupBy(*keys).agg(*aggs)


def _order_code(plan_col: str, type_col: str, types: tuple[str, ...]) -> Column:
    """A bigint ordering (planned start, work-order type) pairs like the pair itself.

    Microseconds since 1970 times the number of counted types, plus the type's
    position in sorted order. Its minimum is a hash aggregate, where the
    minimum of a struct would force a sort aggregate.
    """
    ranked = sorted(types)
    rank = F.lit(None).cast("bigint")
    for i, t in enumerate(ranked):
        rank = F.when(F.col(type_col) == F.lit(t), F.lit(i).cast("bigint")).otherwise(rank)
    micros = F.timestamp_diff("MICROSECOND", timestamp_ntz_lit(_EPOCH), F.col(plan_col))
    return micros * F.lit(len(ranked)).cast("bigint") + rank


def representative_aggs(types: tuple[str, ...], plan_col: str = "plan_begin_date",
                        type_col: str = "workorder_type") -> list[Column]:
    """Aggregates giving the least (planned start, type) pair of a group.

    Both values come from one movement; types must be among ``types``.
    """
    return [
        F.min(plan_col).alias("_rep_plan"),
        F.min(_order_code(plan_col, type_col, types)).alias("_rep_code"),
    ]


def finish_representative(df: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Decode the representative pair into ``plan_begin_date``, ``workorder_type``, ``date``."""
    ranked = sorted(types)
    n = len(ranked)
    type_expr = F.element_at(F.array(*[F.lit(t) for t in ranked]),
                             (F.col("_rep_code") % F.lit(n)).cast("int") + F.lit(1))
    return (df.withColumn("plan_begin_date", F.col("_rep_plan"))
            .withColumn("workorder_type", type_expr)
            .withColumn("date", ledger_day("_rep_plan"))
            .drop("_rep_plan", "_rep_code"))


def carry_attributes(df: DataFrame, keys, measures: dict[str, str], attrs: list[str]) -> DataFrame:
    """Group like :func:`sum_by_grain`, keeping one whole row's other columns.

    The row kept is the least by ``attrs`` in order, NULLs first, so the
    attributes never mix values of different rows.
    """
    aggs = [F.sum(src).alias(out) for out, src in measures.items()]
    aggs.append(F.min(F.struct(*attrs)).alias("_carried"))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *measures.keys(), *[F.col(f"_carried.{a}").alias(a) for a in attrs])


def stamp_audit(df: DataFrame, run_ts: dt.datetime, user: str = "rbac_user_superuser",
                tenant: str = "root", flag: str = "1") -> DataFrame:
    """Add the ten audit columns; ``create_date`` is the run time, the same on every row."""
    ts_null = F.lit(None).cast("timestamp_ntz")
    return df.withColumns({
        "validflag": F.lit(flag),
        "valid_user": F.lit(user),
        "valid_date": ts_null,
        "using_user": F.lit(user),
        "using_date": ts_null,
        "tenant_id": F.lit(tenant),
        "create_user": F.lit(user),
        "create_date": timestamp_ntz_lit(run_ts),
        "update_user": F.lit(user),
        "update_date": ts_null,
    })


def project_movement(df: DataFrame, mapping: dict[str, Column | str]) -> DataFrame:
    """Rename and compute a source's columns into the common movement shape, in mapping order."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in mapping.items()])
