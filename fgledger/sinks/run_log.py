"""The append-only run log of ledger refreshes."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fgledger.schemas import RUN_LOG_SCHEMA
from fgledger.sinks import files

SUCCESS_MESSAGE = "Event executed successfully"
MESSAGE_LIMIT = 255


def _now() -> dt.datetime:
    return dt.datetime.now()


def append_log_row(spark: SparkSession, log_path: str, event_name: str, start: dt.datetime,
                   end: dt.datetime, status: str, message: str) -> None:
    row = (event_name, start, max(end, start), status, (message or "")[:MESSAGE_LIMIT])
    spark.createDataFrame([row], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


@contextmanager
def run_log(spark: SparkSession, log_path: str, event_name: str, clock=_now):
    """Log one row for the enclosed run: SUCCESS, or ERROR with the error text.

    The start time is taken on entry and the end time on exit. An error is
    logged (its text cut to 255 characters) and then raised to the caller.
    """
    start = clock()
    try:
        yield
    except BaseException as exc:
        text = f"{type(exc).__name__}: {exc}"
        append_log_row(spark, log_path, event_name, start, clock(), "ERROR", text)
        raise
    append_log_row(spark, log_path, event_name, start, clock(), "SUCCESS", SUCCESS_MESSAGE)


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    if not files.exists(spark, log_path):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path)
