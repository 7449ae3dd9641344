"""Restating the ledger's cost-weighted output under new cost coefficients."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fgledger.operators.joins import bounded_broadcast
from fgledger.sinks.ledger_table import PARTITION, finish_interrupted_publish, read_stored, rewrite_months


def revalued(ledger: DataFrame, coefficients: DataFrame, first_day: dt.date) -> DataFrame:
    """``ledger`` with ``hourly_output`` restated from ``first_day`` on, and ``changed`` where that made a difference.

    The output is the row's quantity times the coefficient of its cost class,
    and NULL where the class has none. Classes are compared as exact text.
    """
    rates = bounded_broadcast(coefficients.select(F.col("share_type_name").alias("_class"), F.col("hourly_output").alias("_rate")))
    # One digit less before the point leaves room for all digits behind it.
    output = (F.col("quantity").cast("decimal(27,4)") * F.col("_rate")).cast("decimal(38,8)")
    due = F.coalesce(F.col("date") >= F.lit(first_day), F.lit(False))
    joined = ledger.join(rates, ledger["allow_val_range"] == rates["_class"], "left")
    return (joined.withColumn("_output", F.when(due, output).otherwise(F.col("hourly_output")))
            .withColumn("changed", ~F.col("_output").eqNullSafe(F.col("hourly_output")))
            .withColumn("hourly_output", F.col("_output")).drop("_output", "_class", "_rate"))


def revalue_output(spark: SparkSession, target: str, coefficients: DataFrame, first_day: dt.date,
                   on_step: Callable[[str], None] | None = None) -> list[str]:
    """Restate the stored ledger's output from ``first_day`` on; return the months that were rewritten.

    Only months with a row that changes are rewritten, so doing so again, or
    with the coefficients in use, writes nothing. A class with two
    coefficients is an error, as its output would be ambiguous.
    """
    twice = [r[0] for r in coefficients.groupBy("share_type_name").count().where("count > 1").limit(5).collect()]
    if twice:
        raise ValueError(f"cost classes with several coefficients: {twice}")
    finish_interrupted_publish(spark, target)
    rows = revalued(read_stored(spark, target), coefficients, first_day)
    months = sorted(r[0] for r in rows.where("changed").select(PARTITION).distinct().collect())
    if months:
        rewrite_months(spark, target, rows.where(F.col(PARTITION).isin(months)).drop("changed", PARTITION), set(months), on_step)
    return months
