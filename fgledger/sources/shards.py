"""Archive shards: each warehouse's archive rows of a document table.

The source systems archive each warehouse's 2025 documents into tables of its
own. Three export layouts carry them:

* a combined table, where ``archive_shard`` names the archive a row came from
  (NULL for live rows);
* a partitioned export, ``<root>/<table>/archive_shard=<warehouse>/``, where
  each archive is a directory, so a missing archive can be detected from the
  directory listing and a scan reads only the online warehouses' folders; and
* the archive tables exported one by one, under their own names with the year.

In all, a shard contributes only rows of its own warehouse, and only online
warehouses (the registry) are read. All shards are read as one relation, so
one plan covers every warehouse instead of one query per warehouse.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fgledger.schemas import INPUT_SCHEMAS
from fgledger.sinks import files
from fgledger.sources.tables import check_columns

# Warehouse ids become folder names; only plain codes are accepted.
_WAREHOUSE_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]{0,63}")
LIVE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingShardError(RuntimeError):
    """An online warehouse has no archive for a document table."""


def validate_warehouse_ids(ids) -> list[str]:
    """Return the ids, distinct and sorted, after checking each is a plain code."""
    clean = sorted({i for i in ids if i is not None})
    bad = [i for i in clean if not _WAREHOUSE_ID.fullmatch(i)]
    if bad:
        raise ValueError(f"warehouse ids not usable in a path: {bad!r}")
    return clean


def online_sites(registry: DataFrame, distinct: bool = True) -> DataFrame:
    """Non-NULL online warehouse ids, as column ``warehouse_id``.

    ``distinct=False`` skips de-duplication (and its shuffle) where the ids
    only feed a semi join, which never repeats rows.
    """
    sites = (registry.where(F.col("enterprise_id").isNotNull())
             .select(F.col("enterprise_id").alias("warehouse_id")))
    return sites.distinct() if distinct else sites


def online_ids(registry: DataFrame) -> list[str]:
    """The online warehouse ids, collected and validated.

    The registry holds one row per warehouse, so the list is bounded by the
    number of warehouses; it is needed only to name archive folders.
    """
    return validate_warehouse_ids(r[0] for r in online_sites(registry).collect())


def archive_rows(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Archive rows of online warehouses, each from its own warehouse's shard.

    For a combined table: keeps rows whose ``archive_shard`` equals their
    ``warehouse_id`` and names an online warehouse. A warehouse listed twice in
    the registry does not duplicate rows (semi join).
    """
    from fgledger.operators.joins import bounded_broadcast

    own = df.where(F.col("archive_shard") == F.col("warehouse_id"))
    sites = online_sites(registry, distinct=False).withColumnRenamed("warehouse_id", "_site")
    return own.join(bounded_broadcast(sites), own["archive_shard"] == sites["_site"], "left_semi")


def archive_of_all_sites(df: DataFrame, registry: DataFrame, on_missing: str = "fail") -> DataFrame:
    """:func:`archive_rows` of a combined table, after checking that every online warehouse has an archive there.

    A missing archive raises :class:`MissingShardError` unless ``on_missing="skip"``.
    """
    if on_missing not in ("fail", "skip"):
        raise ValueError("on_missing must be 'fail' or 'skip'")
    wanted = online_ids(registry)
    if on_missing == "fail":
        # One row for each warehouse at most.
        present = {r[0] for r in df.select("archive_shard").distinct().collect()}
        missing = [i for i in wanted if i not in present]
        if missing:
            raise MissingShardError(f"no archive for online warehouses {missing}")
    return archive_rows(df, registry)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def shard_folders(spark: SparkSession, table_root: str) -> set[str]:
    """Warehouse ids that have an ``archive_shard=<id>`` folder under the table."""
    fs, root = _hadoop_fs(spark, table_root)
    if not fs.exists(root):
        return set()
    found = set()
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("archive_shard="):
            value = name.split("=", 1)[1]
            if value != LIVE_PARTITION:
                found.add(value)
    return found


def scan_shards(spark: SparkSession, root: str, table: str, ids,
                on_missing: str = "fail") -> DataFrame:
    """Read the archives of warehouses ``ids`` of a partitioned export as one relation.

    ``ids`` are validated before any path is built. A warehouse without an
    archive folder raises :class:`MissingShardError` before anything is read,
    unless ``on_missing="skip"``, in which case it contributes nothing. Rows
    stored in another warehouse's archive are dropped.
    """
    table_root = f"{root.rstrip('/')}/{table}"
    found = _archives_found(table, ids, shard_folders(spark, table_root), on_missing)
    schema = INPUT_SCHEMAS[table]
    if not found:
        return spark.createDataFrame([], schema)
    df = (spark.read.schema(schema).option("basePath", table_root)
          .parquet(*[f"{table_root}/archive_shard={i}" for i in found]))
    df = check_columns(spark, df, _stored(schema)).select(*schema.names)
    return df.where(F.col("archive_shard") == F.col("warehouse_id"))


def _stored(schema: StructType) -> StructType:
    """The columns that the files of an archive hold; which archive it is follows from their folder."""
    return StructType([f for f in schema.fields if f.name != "archive_shard"])


def _archives_found(table: str, ids, present: set[str], on_missing: str) -> list[str]:
    """Those of the warehouses ``ids`` that have an archive; one without any is an error unless skipped."""
    if on_missing not in ("fail", "skip"):
        raise ValueError("on_missing must be 'fail' or 'skip'")
    wanted = validate_warehouse_ids(ids)
    missing = [i for i in wanted if i not in present]
    if missing and on_missing == "fail":
        raise MissingShardError(f"{table}: no archive for online warehouses {missing}")
    return [i for i in wanted if i in present]


def scan_archive_tables(spark: SparkSession, root: str, table: str, ids, year: int,
                        on_missing: str = "fail") -> DataFrame:
    """Read one year's archives of warehouses ``ids``, each exported as the table ``<root>/<table><year>_<warehouse>``.

    The result equals that of :func:`scan_shards`: ``archive_shard`` names the
    archive that a row came from, and missing archives and misplaced rows are
    treated alike.
    """
    prefix = f"{table}{int(year)}_"
    present = {d.removeprefix(prefix) for d in files.child_dirs(spark, root) if d.startswith(prefix)}
    found = _archives_found(table, ids, present, on_missing)
    schema = INPUT_SCHEMAS[table]
    if not found:
        return spark.createDataFrame([], schema)
    # An archive may hold folders, one for each time that documents were archived.
    df = (spark.read.schema(_stored(schema)).option("recursiveFileLookup", "true")
          .parquet(*[f"{root.rstrip('/')}/{prefix}{i}" for i in found]))
    df = check_columns(spark, df, _stored(schema))
    df = df.withColumn("archive_shard", F.regexp_extract("_metadata.file_path", f"/{prefix}([^/]+)/", 1))
    return df.where(F.col("archive_shard") == F.col("warehouse_id")).select(*schema.names)


def scan_live(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the live rows of a partitioned export (``archive_shard`` NULL)."""
    schema = INPUT_SCHEMAS[table]
    table_root = f"{root.rstrip('/')}/{table}"
    df = spark.read.schema(schema).option("basePath", table_root).parquet(f"{table_root}/archive_shard={LIVE_PARTITION}")
    return check_columns(spark, df, _stored(schema)).select(*schema.names)


def export_by_shard(df: DataFrame, root: str, table: str, shards=()) -> None:
    """Write a combined document table as a partitioned export, one folder per archive.

    Warehouses in ``shards`` get an archive folder even when they have no
    archive rows, so that an empty archive is told apart from a missing one.
    """
    table_root = f"{root.rstrip('/')}/{table}"
    df.write.mode("errorifexists").partitionBy("archive_shard").parquet(table_root)
    spark = df.sparkSession
    present = shard_folders(spark, table_root)
    data_schema = df.drop("archive_shard").schema
    for shard in validate_warehouse_ids(shards):
        if shard not in present:
            spark.createDataFrame([], data_schema).write.parquet(f"{table_root}/archive_shard={shard}")
