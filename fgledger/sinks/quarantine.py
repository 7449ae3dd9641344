"""Writing checked rows as an accepted and a quarantined table in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _with_status(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("status", T.StringType(), True)])


def split_quarantine(spark: SparkSession, checked: DataFrame, target: str,
                     reason_col: str = "reason") -> DataFrame:
    """Write rows partitioned into ``status=accepted`` and ``status=quarantined``.

    ``checked`` carries the first failed check in ``reason_col`` (NULL when
    the row is usable). One write job produces both tables; accepted rows are
    written without the reason column's value. Returns the quarantined table
    read back, with its reason.
    """
    status = F.when(F.col(reason_col).isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    checked.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(target)
    back = spark.read.schema(_with_status(checked.schema)).parquet(target)
    return back.where(F.col("status") == "quarantined").drop("status")


def accepted_rows(spark: SparkSession, checked_schema, target: str, reason_col: str = "reason") -> DataFrame:
    """The accepted table written by :func:`split_quarantine`."""
    back = spark.read.schema(_with_status(checked_schema)).parquet(target)
    return back.where(F.col("status") == "accepted").drop("status", reason_col)
