"""Closing a year: its documents move from the live tables to archive tables of each warehouse.

The live tables are ``<root>/<table>``, the archives ``<root>/<table><year>_<warehouse>``,
where a ledger refresh finds them. A document is moved whole, with its receipts, if its
latest line was created in the year. Lot records that its picks name are copied,
as live documents can still need them.

A run goes through these steps:

1. what moves, and what stays of each live table that loses rows, is written
   to ``<root>/_archiving/<run id>/``, and then a ``_MANIFEST`` file;
2. the rows that move are put into the archives, a folder of its own for each
   run, so rows archived earlier aren't touched;
3. only when all archives are complete, the live tables are overwritten with
   what stays;
4. a ``_DONE`` file marks the run as finished.

A run stopped before its manifest changes nothing. One stopped later is finished
by the next run, and each step gives the same if it is done again, so no row is
lost or repeated. Until then some moved rows can stand in both places. The
tables have one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fgledger.schemas import INPUT_SCHEMAS, SHARDED_TABLES
from fgledger.sinks import files
from fgledger.sources.shards import scan_archive_tables
from fgledger.sources.tables import scan_table

#: The column that the lines of a document share, with their warehouse.
DOCUMENT_ID = {"asn_lines": "asn_id", "dispatch_lines": "dispatch_order_id"}
ROW_KEY = {"asn_lines": "id", "asn_receipts": "id", "dispatch_lines": "id", "stock_lots": "lot_code"}

Step = Callable[[str], None]


def closed_documents(lines: DataFrame, document: str, year: int) -> DataFrame:
    """Warehouse and id of the documents whose latest line was created in the year."""
    return (lines.groupBy("warehouse_id", document).agg(F.max("create_time").alias("latest"))
            .where(F.year("latest") == year).select("warehouse_id", document))


def _lines_of(moved_lines: DataFrame) -> DataFrame:
    return moved_lines.select("warehouse_id", F.col("id").alias("asn_detail_id"))


def copied_lots(lots: DataFrame, moved_lines: DataFrame, archived: DataFrame) -> DataFrame:
    """Lot records that picks of these lines name and that their warehouse's archive doesn't hold yet."""
    picked = moved_lines.select("warehouse_id", F.explode("picks.lot_code").alias("lot_code"))
    key = ["warehouse_id", "lot_code"]
    return lots.join(picked, key, "left_semi").join(archived.select(*key), key, "left_anti")


def _publish(spark: SparkSession, root: str, run: str, step: Step) -> None:
    """Put staged rows in place; doing so again gives the same tables."""
    staging = f"{root}/_archiving/{run}"
    manifest = json.loads(files.read_text(spark, f"{staging}/_MANIFEST"))
    for table, warehouses in manifest["moved"].items():
        for w in warehouses:
            files.move_folder(spark, f"{staging}/moved/{table}/archive={w}", f"{root}/{table}{manifest['year']}_{w}/{run}")
        step(f"archived:{table}")
    for table in manifest["kept"]:
        kept = spark.read.schema(INPUT_SCHEMAS[table]).parquet(f"{staging}/kept/{table}")
        kept.write.mode("overwrite").parquet(f"{root}/{table}")
        step(f"removed:{table}")
    files.write_text(spark, f"{staging}/_DONE", "")


def finish_interrupted_archiving(spark: SparkSession, root: str) -> list[str]:
    """Finish runs that stopped after their manifest; return their ids."""
    root = root.rstrip("/")
    unfinished = [r for r in files.child_dirs(spark, f"{root}/_archiving")
                  if (files.read_text(spark, f"{root}/_archiving/{r}/_MANIFEST") or "").endswith("}")
                  and not files.exists(spark, f"{root}/_archiving/{r}/_DONE")]
    for run in unfinished:
        _publish(spark, root, run, lambda name: None)
    return unfinished


def archive_year(spark: SparkSession, root: str, year: int, on_step: Step | None = None) -> DataFrame:
    """Move the year's documents to the archives; return ``archive_table`` and ``row_key`` of each row moved or copied.

    A run that was stopped is finished first; its rows are not returned again. ``on_step`` is called after each step.
    """
    root, run, step = root.rstrip("/"), uuid.uuid4().hex, on_step or (lambda name: None)
    finish_interrupted_archiving(spark, root)
    staging = f"{root}/_archiving/{run}"
    live = {t: scan_table(spark, f"{root}/{t}", INPUT_SCHEMAS[t]) for t in SHARDED_TABLES}

    def stage(table: str, rows: DataFrame) -> DataFrame:
        path = f"{staging}/moved/{table}"
        (rows.withColumn("archive", F.col("warehouse_id")).drop("archive_shard").hint("rebalance", "archive")
         .write.partitionBy("archive").parquet(path))
        return spark.read.schema(T.StructType([*rows.drop("archive_shard").schema, T.StructField("archive", T.StringType())])).parquet(path)

    moved = {t: stage(t, live[t].join(closed_documents(live[t], d, year), ["warehouse_id", d], "left_semi")) for t, d in DOCUMENT_ID.items()}
    moved["asn_receipts"] = stage("asn_receipts", live["asn_receipts"].join(_lines_of(moved["asn_lines"]), ["warehouse_id", "asn_detail_id"], "left_semi"))
    prefix = f"stock_lots{year}_"
    known = [d.removeprefix(prefix) for d in files.child_dirs(spark, root) if d.startswith(prefix)]
    archived = scan_archive_tables(spark, root, "stock_lots", known, year)
    moved["stock_lots"] = stage("stock_lots", copied_lots(live["stock_lots"], moved["dispatch_lines"], archived))

    # One row for each warehouse at most.
    found = {t: sorted(r[0] for r in rows.select("archive").distinct().collect()) for t, rows in moved.items()}
    report = None
    for t, rows in moved.items():
        own = rows.select(F.concat(F.lit(f"{t}{year}_"), "archive").alias("archive_table"), F.col(ROW_KEY[t]).cast("string").alias("row_key"))
        report = own if report is None else report.unionByName(own)
    report.write.parquet(f"{staging}/report")
    kept = {t: live[t].join(moved[t].select("warehouse_id", d).distinct(), ["warehouse_id", d], "left_anti") for t, d in DOCUMENT_ID.items()}
    kept["asn_receipts"] = live["asn_receipts"].join(_lines_of(moved["asn_lines"]), ["warehouse_id", "asn_detail_id"], "left_anti")
    losing = [t for t in kept if found[t]]
    for t in losing:
        kept[t].select(*INPUT_SCHEMAS[t].names).write.parquet(f"{staging}/kept/{t}")
    files.write_text(spark, f"{staging}/_MANIFEST", json.dumps({"moved": found, "kept": losing, "year": year}))
    step("staged")
    _publish(spark, root, run, step)
    for t in losing:
        files.remove_own_folder(spark, f"{staging}/kept/{t}")
    return spark.read.schema("archive_table string, row_key string").parquet(f"{staging}/report")
