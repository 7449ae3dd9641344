"""The ledger table: Parquet partitioned by month of ``date``.

Layout: ``<target>/ledger_month=yyyy-MM/`` with one folder per month of the
ledger date and ``ledger_month=__HIVE_DEFAULT_PARTITION__`` for undated rows.
Besides the 32 ledger columns each file stores ``tier`` (live or archive;
NULL for rows appended from elsewhere), so a grain that exists in both tiers
can be rewritten one tier at a time.

Writes go through a staged copy under ``<target>/_staging/<run id>/``
(ignored by readers, as Spark skips folders starting with ``_``):

1. the complete new content of every month to rewrite is written there,
   then a ``_MANIFEST`` file naming the months is created;
2. only a staged copy with a manifest is published: months with rows are
   replaced by Spark's dynamic partition overwrite, months left without
   rows are overwritten with an empty file;
3. a ``_PUBLISHED`` file marks the copy as finished, and the staging copy,
   made by this run, is removed.

A run stopped before its manifest changes nothing. One stopped later can leave
a month's folder removed but not yet replaced, with that month's rows in the
staged copy only. So every write first publishes a staged copy that has a
manifest and is not marked as finished (:func:`finish_interrupted_publish`,
which readers can call too); a finished copy is never published again.
Publishing is per month, not atomic across months. A ledger has one writer at
a time.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fgledger.functions import ledger_month
from fgledger.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from fgledger.sinks import files

PARTITION = "ledger_month"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
STORED_SCHEMA = T.StructType(list(LEDGER_SCHEMA.fields) + [T.StructField("tier", T.StringType(), True)])
_FILE_SCHEMA = T.StructType(list(STORED_SCHEMA.fields) + [T.StructField(PARTITION, T.StringType(), True)])

Step = Callable[[str], None]
_log = logging.getLogger(__name__)


def _write_months(df: DataFrame, path: str, mode: str) -> None:
    """Write ledger rows by month; rows of a month come together first, so its files follow its size, not the tasks."""
    (df.hint("rebalance", PARTITION).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))


def _conform(df: DataFrame) -> DataFrame:
    """Ledger columns by name, cast to their ledger types, plus ``tier`` (NULL if absent)."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields]
    tier = F.col("tier").cast("string") if "tier" in df.columns else F.lit(None).cast("string")
    return df.select(*cols, tier.alias("tier"))


def read_stored(spark: SparkSession, target: str) -> DataFrame:
    """The stored rows (32 ledger columns, ``tier`` and ``ledger_month``); empty if no table yet."""
    if not files.exists(spark, target):
        return spark.createDataFrame([], _FILE_SCHEMA)
    return spark.read.schema(_FILE_SCHEMA).parquet(target)


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The ledger table's 32 columns, in ledger order."""
    return read_stored(spark, target).select(*LEDGER_COLUMNS)


def append_rows(df: DataFrame, target: str, columns=LEDGER_COLUMNS) -> None:
    """Append rows by explicit column names; nothing is de-duplicated."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack ledger columns {missing}")
    out = _conform(df.select(*columns, *(["tier"] if "tier" in df.columns else [])))
    finish_interrupted_publish(df.sparkSession, target)
    _write_months(out.withColumn(PARTITION, ledger_month("date")), target, "append")


def stored_months(spark: SparkSession, path: str) -> set[str]:
    """Dated month partitions present under a ledger folder (a directory listing)."""
    prefix = f"{PARTITION}="
    return {d[len(prefix):] for d in files.child_dirs(spark, path)
            if d.startswith(prefix) and d[len(prefix):] != NULL_PARTITION}


def _manifest(spark: SparkSession, staging: str) -> dict | None:
    """The months of a staged copy; None if the run stopped before it had written them in full."""
    text = files.read_text(spark, f"{staging}/_MANIFEST")
    return json.loads(text) if text and text.endswith("}") else None


def _publish(spark: SparkSession, target: str, staging: str, step: Step) -> None:
    """Put a complete staged copy in place of the months it names; doing so again gives the same table."""
    months = _manifest(spark, staging)
    if months["filled"]:
        _write_months(spark.read.schema(_FILE_SCHEMA).parquet(f"{staging}/data"), target, "overwrite")
    step("published")
    stored = T.StructType(STORED_SCHEMA.fields)
    for month in months["empty"]:
        if files.exists(spark, f"{target}/{PARTITION}={month}"):
            spark.createDataFrame([], stored).write.mode("overwrite").parquet(f"{target}/{PARTITION}={month}")
        step(f"cleared:{month}")
    files.write_text(spark, f"{staging}/_PUBLISHED", "")


def finish_interrupted_publish(spark: SparkSession, target: str) -> list[str]:
    """Publish complete staged copies of runs that stopped before they had finished; return their ids.

    The copies were made by other runs, so they are marked as finished and left in place.
    """
    root = f"{target.rstrip('/')}/_staging"
    unfinished = [d for d in files.child_dirs(spark, root)
                  if _manifest(spark, f"{root}/{d}") and not files.exists(spark, f"{root}/{d}/_PUBLISHED")]
    for d in unfinished:
        _log.warning("ledger %s: publishing the staged result %s of a run that stopped", target, d)
        _publish(spark, target, f"{root}/{d}", lambda name: None)
    return unfinished


def rewrite_months(spark: SparkSession, target: str, content: DataFrame, also_clear: set[str],
                   on_step: Step | None = None,
                   carry: Callable[[set[str]], DataFrame] | None = None) -> None:
    """Replace the months ``content`` has rows in, and empty the months of ``also_clear`` it has none in.

    ``content`` holds new rows; it is computed once, by the staging write.
    ``carry``, when given, is called with the months being rewritten (those
    staged plus ``also_clear``) and returns the existing rows of those months
    to keep; they are staged next to the new rows. See the module notes for
    the staging protocol. A caller that reads the ledger for this first calls
    :func:`finish_interrupted_publish`. ``on_step`` is called after each step (``staged``,
    ``published``, ``cleared:<month>``, ``done``).
    """
    step = on_step or (lambda name: None)
    staging = f"{target.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    data = f"{staging}/data"

    def stage(df: DataFrame, mode: str) -> None:
        _write_months(_conform(df).withColumn(PARTITION, ledger_month("date")), data, mode)

    stage(content, "errorifexists")
    if carry is not None:
        stage(carry(stored_months(spark, data) | set(also_clear)), "append")
    filled = stored_months(spark, data)
    if files.exists(spark, f"{data}/{PARTITION}={NULL_PARTITION}"):
        raise ValueError("ledger rewrite: undated rows cannot replace the undated partition")
    empty = sorted(set(also_clear) - filled)
    files.write_text(spark, f"{staging}/_MANIFEST", json.dumps({"filled": sorted(filled), "empty": empty}))
    step("staged")
    _publish(spark, target, staging, step)
    # Without its manifest first, so that a half removed copy is never taken for a complete one.
    files.remove_own_folder(spark, f"{staging}/_MANIFEST")
    files.remove_own_folder(spark, staging)
    step("done")


def replace_range(spark: SparkSession, new_rows: DataFrame, target: str, cutoff: dt.date,
                  on_step: Step | None = None) -> None:
    """Replace every ledger row dated on or after ``cutoff`` with ``new_rows``.

    Rows dated before the cutoff, and undated rows, stay unchanged, also
    where they share the cutoff's month. Months from the cutoff's onwards
    that the new rows do not reach are emptied. A new row dated before the
    cutoff, or undated, fails the staging write, so nothing is published.
    """
    cutoff_month = cutoff.strftime("%Y-%m")
    cutoff_lit = F.lit(cutoff).cast("date")
    bad = F.col("date").isNull() | (F.col("date") < cutoff_lit)
    new = _conform(new_rows)
    new = new.withColumn("date", F.when(bad, F.raise_error(
        F.lit(f"ledger rows dated before the cutoff {cutoff.isoformat()} or undated"))).otherwise(F.col("date")))
    finish_interrupted_publish(spark, target)
    existing = read_stored(spark, target)
    carried = existing.where((F.col(PARTITION) == cutoff_month) & (F.col("date") < cutoff_lit))
    old_months = {m for m in stored_months(spark, target) if m >= cutoff_month}
    rewrite_months(spark, target, new.unionByName(_conform(carried)), old_months, on_step)
