"""Spark session settings the ledger jobs are tuned for, and a scratch root."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the ledger plans: adaptive execution re-plans joins
# and coalesces partitions at runtime and splits skewed join partitions (one
# item can hold a tenth of all receipts); runtime Bloom filters cut the large
# document scans down to keys that survive the small filtered dimensions.
LEDGER_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.ansi.enabled": "true",
    # Tables stored by receipt line are joined as they lie, though the join has more keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def build_session(master: str | None = None, app_name: str = "fgledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the ledger's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**LEDGER_SPARK_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables of this application.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``), which on a
    cluster names shared storage that survives the loss of an executor. Only a
    local-mode session without one (a test session) gets a fresh local folder
    registered as its checkpoint folder; on a cluster a missing setting is an
    error, since a machine-local folder would not survive an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fgledger-checkpoints-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the scratch root for one job run."""
    return f"{scratch_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
