"""Copies of the ledger as each refresh left it, and the way back to one of them.

A copy lies in ``<versions>/<run time>/<number>``. A number is taken anew for each
attempt, so a copy that stopped while being written is left alone and never read.
The library deletes no copies; each is as large as the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fgledger.sinks import files
from fgledger.sinks.ledger_table import PARTITION, finish_interrupted_publish, read_stored, rewrite_months, stored_months


def _folder(versions: str, run_ts: dt.datetime) -> str:
    return f"{versions.rstrip('/')}/{run_ts:%Y%m%dT%H%M%S%f}"


def keep_version(spark: SparkSession, target: str, versions: str, run_ts: dt.datetime) -> None:
    """Copy the ledger table as the run at ``run_ts`` left it."""
    finish_interrupted_publish(spark, target)
    folder = _folder(versions, run_ts)
    number = len(files.child_dirs(spark, folder))
    read_stored(spark, target).write.partitionBy(PARTITION).parquet(f"{folder}/{number:06d}")


def roll_back(spark: SparkSession, target: str, versions: str, run_ts: dt.datetime) -> None:
    """Give every month of the ledger table the rows that the run at ``run_ts`` left in it.

    A run without a complete copy raises ``ValueError`` before anything is
    written. Undated rows, which no refresh writes, stay as they are.
    """
    folder = _folder(versions, run_ts)
    copies = [f"{folder}/{d}" for d in files.child_dirs(spark, folder) if files.exists(spark, f"{folder}/{d}/_SUCCESS")]
    if not copies:
        raise ValueError(f"no refresh at {run_ts.isoformat(sep=' ')} has left a copy in {versions}")
    finish_interrupted_publish(spark, target)
    rows = read_stored(spark, copies[-1]).where(F.col(PARTITION).isNotNull()).drop(PARTITION)
    rewrite_months(spark, target, rows, stored_months(spark, target))
