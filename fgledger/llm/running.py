"""Places and running totals within groups of any size.

A window over a group needs all its rows in one task. Here a large group is
worked on in parts, and each part goes on from the totals of those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fgledger.session import new_work_dir

#: Rows of a group that one part of a running total holds.
PART_ROWS = 4096


def numbered(rows: DataFrame, group: str, order: str, *ties: str, name: str = "place") -> DataFrame:
    """``rows`` with each one's place in its group, from 1, by ``order`` and then by ``ties`` (null first).

    The rows are dealt in ranges, so only those equal in ``group`` and ``order`` have to share a task.
    """
    path = new_work_dir(rows.sparkSession, "ranges")
    rows.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(group, "_part").agg(F.count("*").alias("_n"))
              .select(group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(order, *ties))
    return rows.withColumn(name, own).join(before, [group, "_part"]).withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before")


def _running(rows: DataFrame, group: str, place: str, columns: dict[str, str], total, add) -> DataFrame:
    rows = rows.withColumn("_part", F.expr(f"{place} div {PART_ROWS}"))
    own = Window.partitionBy(group, "_part").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(group, "_part").agg(*(total(column).alias(f"_{name}") for name, column in columns.items()))
              .select(group, "_part", *(F.coalesce(total(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in columns)))
    added = rows.select("*", *(total(column).over(own).alias(name) for name, column in columns.items())).join(before, [group, "_part"])
    return added.withColumns({name: add(F.col(name), F.col(f"_{name}")) for name in columns}).drop("_part", *(f"_{name}" for name in columns))


def running_sums(rows: DataFrame, group: str, place: str, columns: dict[str, str]) -> DataFrame:
    """``rows`` with a running sum by ``place``, the row's own value included, for each (new name, column)."""
    return _running(rows, group, place, columns, F.sum, lambda a, b: a + b)


def running_xors(rows: DataFrame, group: str, place: str, columns: dict[str, str]) -> DataFrame:
    """As :func:`running_sums`, with exclusive or."""
    return _running(rows, group, place, columns, F.bit_xor, Column.bitwiseXOR)
