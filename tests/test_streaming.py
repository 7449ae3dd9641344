"""Streaming forms give the batch results whatever the arrival order, batch sizes and restarts."""

import datetime as dt
import os
import random
from pathlib import Path

from pyspark.sql import functions as F

from fgledger.config import LedgerConfig
from fgledger.jobs.common import inputs_of
from fgledger.plans.ledger import ledger_grain_sums
from fgledger.plans.movements import receipt_movements
from fgledger.streaming import ledger as S

from support import data_dir, rows_of

CFG = LedgerConfig(run_ts=dt.datetime(2026, 9, 30))


def _chunks(spark, df, folder, n, seed):
    """Write ``df`` as ``n`` files in shuffled order of receive or create time."""
    parts = df.withColumn("_chunk", (F.abs(F.hash("id")) % n)).cache()
    order = list(range(n))
    random.Random(seed).shuffle(order)
    paths = []
    for i, k in enumerate(order):
        path = f"{folder}/part-{i:03d}"
        parts.where(F.col("_chunk") == k).drop("_chunk").coalesce(1).write.parquet(path)
        paths.append(path)
    parts.unpersist()
    return paths


def _move(spark, src_dirs, dest):
    for i, src in enumerate(src_dirs):
        spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dest)


def test_receipt_stream_in_many_batches_with_restart(spark, work_dir):
    root = data_dir("odd")
    inputs = inputs_of(spark, root)
    chunks = _chunks(spark, inputs.asn_receipts, f"{work_dir}/chunks", 6, seed=3)
    incoming = f"{work_dir}/incoming"
    _move(spark, chunks[:3], incoming)
    out, ckpt = f"{work_dir}/out", f"{work_dir}/ckpt"
    stream = S.read_stream(spark, incoming, "asn_receipts", max_files_per_trigger=1)
    S.start_movements(stream, inputs, CFG, out, ckpt).awaitTermination()
    _move(spark, chunks[3:], incoming)
    stream = S.read_stream(spark, incoming, "asn_receipts", max_files_per_trigger=2)
    S.start_movements(stream, inputs, CFG, out, ckpt).awaitTermination()
    assert rows_of(S.streamed_movements(spark, out)) == rows_of(receipt_movements(inputs, CFG))


def test_ledger_totals_stream_with_restart(spark, work_dir):
    root = data_dir("odd")
    inputs = inputs_of(spark, root)
    r_chunks = _chunks(spark, inputs.asn_receipts, f"{work_dir}/rc", 4, seed=1)
    d_chunks = _chunks(spark, inputs.dispatch_lines, f"{work_dir}/dc", 3, seed=2)
    rin, din = f"{work_dir}/rin", f"{work_dir}/din"
    _move(spark, r_chunks[:2], rin)
    _move(spark, d_chunks[:1], din)
    out, ckpt = f"{work_dir}/totals", f"{work_dir}/ckpt"

    def run():
        r = S.read_stream(spark, rin, "asn_receipts", max_files_per_trigger=1)
        d = S.read_stream(spark, din, "dispatch_lines", max_files_per_trigger=1)
        for query in S.start_totals(r, d, inputs, CFG, out, ckpt):
            query.awaitTermination()

    run()
    snaps = f"{work_dir}/snapshots"
    assert S.snapshot_totals(spark, out, snaps) == {"receipts": 0}
    _move(spark, r_chunks[2:], rin)
    _move(spark, d_chunks[1:], din)
    run()
    expected = rows_of(ledger_grain_sums(inputs, CFG))
    assert rows_of(S.current_totals(spark, out)) == expected
    assert rows_of(S.current_totals(spark, out, snaps)) == expected
    Path(f"{snaps}/receipts/upto=2").mkdir()  # as a snapshot leaves that stopped while writing
    assert rows_of(S.current_totals(spark, out, snaps)) == expected
    assert S.snapshot_totals(spark, out, snaps) == {"receipts": 2, "returns": 1}
    assert (Path(snaps) / "receipts/upto=2/_SUCCESS").exists()
    assert rows_of(S.current_totals(spark, out, snaps)) == expected


def test_a_micro_batch_run_again_replaces_its_result(spark, work_dir):
    inputs = inputs_of(spark, data_dir("odd"))
    incoming, out, ckpt = (f"{work_dir}/{x}" for x in ("incoming", "out", "ckpt"))
    inputs.asn_receipts.coalesce(1).write.parquet(incoming)
    for _ in range(2):
        S.start_movements(S.read_stream(spark, incoming, "asn_receipts"), inputs, CFG, out, ckpt).awaitTermination()
        assert rows_of(S.streamed_movements(spark, out)) == rows_of(receipt_movements(inputs, CFG))
        # Without its commit, the micro-batch counts as unfinished.
        for name in ("0", ".0.crc"):
            if os.path.exists(f"{ckpt}/commits/{name}"):
                os.remove(f"{ckpt}/commits/{name}")


def test_empty_streams_give_empty_results(spark, work_dir):
    inputs = inputs_of(spark, data_dir("odd"))
    incoming = f"{work_dir}/incoming"
    os.mkdir(incoming)
    receipts, lines = (S.read_stream(spark, incoming, t) for t in ("asn_receipts", "dispatch_lines"))
    for query in (S.start_movements(receipts, inputs, CFG, f"{work_dir}/m", f"{work_dir}/cm"),
                  *S.start_totals(receipts, lines, inputs, CFG, f"{work_dir}/t", f"{work_dir}/ct")):
        query.awaitTermination()
    assert S.streamed_movements(spark, f"{work_dir}/m").collect() == []
    totals = S.current_totals(spark, f"{work_dir}/t")
    assert totals.columns == ledger_grain_sums(inputs, CFG).columns and totals.collect() == []


def test_a_micro_batch_reads_only_the_lines_it_names(spark):
    inputs = inputs_of(spark, data_dir("odd"))
    some = inputs.asn_receipts.where("asn_detail_id is not null").orderBy("id").limit(5)
    wanted = {r.asn_detail_id for r in some.collect()}
    lines = S.named_rows(inputs.asn_lines, "id", some.select("asn_detail_id"), CFG.broadcast_max_bytes)
    expected = inputs.asn_lines.where(F.col("id").isin(*wanted))
    assert rows_of(lines) == rows_of(expected)
    scan = lines._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id" in scan and "LessThanOrEqual(id" in scan and "BroadcastHashJoin" in scan
