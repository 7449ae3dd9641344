"""Streaming movements and streaming ledger totals.

Receipts and return lines arrive as append-only streams. Each micro-batch runs
the plan of the batch jobs on its own rows, so a stream and a batch run give the
same movements, and adaptive execution splits the movements of a hot item here
too. Of the receipt lines and lots, a micro-batch reads those that it names.

A receipt exported months late still belongs to its grain, so no total is ever
final. The measures are plain sums: each micro-batch writes its own sums per
grain, and readers add them up. No state is kept between micro-batches.

Every result lies under the id of its micro-batch. One that is run again after a
restart replaces its own result, so no row is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from fgledger.config import LedgerConfig
from fgledger.operators.aggregate import sum_by_grain
from fgledger.plans.ledger import MEASURES, TIER_GRAIN, grain_sums
from fgledger.plans.movements import receipt_movements, return_movements
from fgledger.schemas import GRAIN, INPUT_SCHEMAS, LEDGER_SCHEMA, MOVEMENT_SCHEMA
from fgledger.sinks import files
from fgledger.sources.tables import LedgerInputs

TOTALS_SCHEMA = StructType([StructField("tier", StringType()), *(LEDGER_SCHEMA[c] for c in (*GRAIN, *MEASURES))])
#: Folders of the sums of each direction.
RECEIPTS, RETURNS = "receipts", "returns"


def read_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only stream of the Parquet files of an input table arriving in ``folder``.

    ``file_glob`` restricts the stream to matching file names (for a folder
    holding several tables).
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def named_rows(table: DataFrame, key: str, wanted: DataFrame, max_bytes: int) -> DataFrame:
    """The rows of ``table`` whose ``key`` is in ``wanted``, a table of one column.

    The range of the wanted keys reaches the scan, so of a table laid out by
    ``key`` only the files with keys in that range are read.
    """
    wanted = wanted.toDF("_wanted")
    size = F.sum(F.octet_length(F.col("_wanted").cast("string")) + F.lit(16))
    span = wanted.agg(F.min("_wanted").alias("least"), F.max("_wanted").alias("most"), size.alias("bytes")).first()
    if span["least"] is None:
        return table.where(F.lit(False))
    if span["bytes"] <= max_bytes:
        wanted = F.broadcast(wanted)
    return table.where(F.col(key).between(span["least"], span["most"])).join(
        wanted, F.col(key) == F.col("_wanted"), "left_semi")


def movements_of_receipts(receipts: DataFrame, inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Movements of a micro-batch of receipts."""
    lines = named_rows(inputs.asn_lines, "id", receipts.select("asn_detail_id"), cfg.broadcast_max_bytes)
    return receipt_movements(inputs.with_tables(asn_lines=lines), cfg, receipts)


def movements_of_returns(dispatch_lines: DataFrame, inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Movements of a micro-batch of return lines."""
    picked = dispatch_lines.select(F.explode("picks.lot_code"))
    lots = named_rows(inputs.stock_lots, "lot_code", picked, cfg.broadcast_max_bytes)
    return return_movements(inputs.with_tables(stock_lots=lots), cfg, dispatch_lines)


def _start(stream: DataFrame, result: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
           available_now: bool) -> StreamingQuery:
    """Write the result of each micro-batch to ``<path>/batch_id=<n>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_movements(receipts: DataFrame, inputs: LedgerInputs, cfg: LedgerConfig, path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Write the movements of a receipt stream; :func:`streamed_movements` reads them."""
    return _start(receipts, lambda batch: movements_of_receipts(batch, inputs, cfg), path, checkpoint, available_now)


def start_totals(receipts: DataFrame, dispatch_lines: DataFrame, inputs: LedgerInputs, cfg: LedgerConfig,
                 path: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Write the sums per grain of a receipt and a return-line stream; :func:`current_totals` adds them up.

    The two are separate queries, so neither waits for the other.
    """
    return [
        _start(receipts, lambda batch: grain_sums(movements_of_receipts(batch, inputs, cfg)),
               f"{path}/{RECEIPTS}", f"{checkpoint}/{RECEIPTS}", available_now),
        _start(dispatch_lines, lambda batch: grain_sums(movements_of_returns(batch, inputs, cfg)),
               f"{path}/{RETURNS}", f"{checkpoint}/{RETURNS}", available_now),
    ]


def _numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers ``n`` of the folders ``<name>=<n>`` in ``path``, in order."""
    return sorted(int(d.split("=", 1)[1]) for d in files.child_dirs(spark, path) if d.startswith(f"{name}="))


def _read(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    return spark.read.parquet(*paths) if paths else spark.createDataFrame([], schema)


def streamed_movements(spark: SparkSession, path: str) -> DataFrame:
    """All movements written by :func:`start_movements` so far."""
    return _read(spark, [f"{path}/batch_id={n}" for n in _numbers(spark, path, "batch_id")], MOVEMENT_SCHEMA)


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    """The numbers of complete snapshots; one that stopped while writing has no ``_SUCCESS`` file."""
    return [n for n in _numbers(spark, path, "upto") if files.exists(spark, f"{path}/upto={n}/_SUCCESS")]


def _sums(spark: SparkSession, path: str, snapshots: str | None, last: int | None = None) -> list[str]:
    """The newest snapshot of one direction and the micro-batches after it, up to ``last``."""
    upto = _snapshots(spark, snapshots)[-1:] if snapshots else []
    return [f"{snapshots}/upto={n}" for n in upto] + [
        f"{path}/batch_id={n}" for n in _numbers(spark, path, "batch_id")
        if n > max(upto, default=-1) and (last is None or n <= last)]


def _added_up(spark: SparkSession, paths: list[str]) -> DataFrame:
    total = sum_by_grain(_read(spark, paths, TOTALS_SCHEMA), TIER_GRAIN, {m: m for m in MEASURES})
    return total.select(*TIER_GRAIN, *(F.col(m).cast(TOTALS_SCHEMA[m].dataType).alias(m) for m in MEASURES))


def current_totals(spark: SparkSession, path: str, snapshots: str | None = None) -> DataFrame:
    """The total of each grain over all micro-batches written by :func:`start_totals`.

    With ``snapshots`` (written by :func:`snapshot_totals`), only the newest
    snapshot and the micro-batches after it are read.
    """
    return _added_up(spark, [p for d in (RECEIPTS, RETURNS)
                             for p in _sums(spark, f"{path}/{d}", snapshots and f"{snapshots}/{d}")])


def snapshot_totals(spark: SparkSession, path: str, snapshots: str) -> dict[str, int]:
    """Add up the micro-batches of each direction into ``<snapshots>/<direction>/upto=<n>``; returns each ``n``.

    Run it now and then beside a long-running stream. The newest micro-batch
    may still be in writing, so it is left for the next snapshot.
    """
    done = {}
    for d in (RECEIPTS, RETURNS):
        complete = _numbers(spark, f"{path}/{d}", "batch_id")[:-1]
        if not complete:
            continue
        done[d] = complete[-1]
        if done[d] not in _snapshots(spark, f"{snapshots}/{d}"):
            # What a stopped snapshot left is written over.
            _added_up(spark, _sums(spark, f"{path}/{d}", f"{snapshots}/{d}", done[d])).write.mode("overwrite").parquet(
                f"{snapshots}/{d}/upto={done[d]}")
    return done
