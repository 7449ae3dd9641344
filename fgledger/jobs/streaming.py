"""Streaming jobs: each streams the document tables of ``root`` to completion and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fgledger.jobs.common import inputs_of, job_config
from fgledger.session import new_work_dir
from fgledger.sinks import files
from fgledger.streaming import ledger as S


def _arrivals(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stream of the files of a table.

    Spark streams folders only, so a table in a single file is picked from its parent folder by name.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    if files.is_folder(spark, path):
        return S.read_stream(spark, path, table)
    return S.read_stream(spark, root, table, f"{table}.parquet")


def streaming_receipt_movements(spark: SparkSession, root: str) -> DataFrame:
    """Enriched receipt movements produced by streaming the receipts table."""
    work = new_work_dir(spark, "stream-movements")
    S.start_movements(_arrivals(spark, root, "asn_receipts"), inputs_of(spark, root), job_config(),
                      f"{work}/movements", f"{work}/checkpoint").awaitTermination()
    return S.streamed_movements(spark, f"{work}/movements")


def streaming_inbound_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Grain totals produced by streaming the receipts and return-line tables."""
    work = new_work_dir(spark, "stream-ledger")
    for query in S.start_totals(_arrivals(spark, root, "asn_receipts"), _arrivals(spark, root, "dispatch_lines"),
                                inputs_of(spark, root), job_config(), f"{work}/totals", f"{work}/checkpoint"):
        query.awaitTermination()
    return S.current_totals(spark, f"{work}/totals")
