"""Pack documents into as few training sequences of a fixed length as possible.

Documents longer than a sequence are cut into whole sequences, with the
remainder first; all others stay in one piece. Where pieces go is worked out
on the histogram of their lengths (:mod:`fgledger.llm.bins`), whose size
depends on the sequence length alone. Each piece then finds its place from its
number among the pieces of its length, so no group of equal lengths has to come
together in one task.

Documents without text hold just the end token. Repeated rows are packed each
for itself.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fgledger.llm.bins import Configuration, fill_bins
from fgledger.llm.encoding import encoder
from fgledger.llm.flat_text import slices
from fgledger.llm.token_files import with_end
from fgledger.session import new_work_dir


#: Numbers of pieces by length and task that are sent to all tasks, at most (about 30 MB); more of them are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def cut(total: int, capacity: int) -> np.ndarray:
    """Where the pieces of a document of ``total`` tokens begin, and its end."""
    first = total % capacity or capacity
    return np.append(0, np.arange(first, total + 1, capacity)) if total else np.zeros(1, np.int64)


def places(bins: list[tuple[Configuration, int]]) -> dict[str, np.ndarray]:
    """Stretches of equal pieces that go to bins of one kind, by length and number among the pieces of that length.

    ``each`` pieces of the length go into every bin from ``bin`` on, the first of them at ``offset``.
    """
    rows, seen, begun = [], {}, 0
    for config, n in bins:
        offset = 0
        for length, each in config:
            rows.append((length, seen.get(length, 0), begun, each, offset))
            seen[length] = seen.get(length, 0) + n * each
            offset += length * each
        begun += n
    rows.sort()
    return dict(zip(("length", "number", "bin", "each", "offset"), np.array(rows, np.int64).reshape(-1, 5).T.copy())) | {"bins": np.int64(begun)}


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_tokens: bool) -> DataFrame:
    """All pieces, each with its task's number and its number among the task's pieces of the same length."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, task, seen = encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch):
                ids, offsets = with_end(*code.encode(part["text"]), end_id)
                ids = ids.astype("<u4")
                begin = [cut(n, capacity) for n in np.diff(offsets)]
                count = np.array([len(x) - 1 for x in begin])
                start = np.concatenate([x[:-1] for x in begin])
                length = np.concatenate([np.diff(x) for x in begin])
                at = np.repeat(offsets[:-1], count) + start
                chunks = [ids[a:b].tobytes() for a, b in zip(at, at + length)]
                number = np.empty(len(length), np.int64)
                order = np.argsort(length, kind="stable")
                values, first, n = np.unique(length[order], return_index=True, return_counts=True)
                number[order] = np.arange(len(order)) - np.repeat(first - seen[values], n)
                seen[values] += n
                which = np.repeat(np.arange(len(count)), count)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].take(pa.array(which)), pa.array(np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count), pa.int32()),
                    pa.array(start), pa.array(length), pa.array([zlib.crc32(x) for x in chunks], pa.int64()),
                    pa.array(np.full(len(which), task, np.int32)), pa.array(number), *([pa.array(chunks, pa.binary())] * keep_tokens),
                ], names)

    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
              + ", tokens binary" * keep_tokens)
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, keep_tokens: bool = False) -> DataFrame:
    """Each piece of the documents with its sequence and its offset there.

    ``keep_tokens`` adds the piece's ids as little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "pieces")
    _pieces(docs, tokenizer, end_id, capacity, keep_tokens).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # At most one row for each length, whatever the input.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    histogram.pop(capacity, 0)  # pieces that fill a sequence follow after the others
    plan = places(fill_bins(histogram, capacity)) if histogram else places([])
    shared = spark.sparkContext.broadcast(plan)  # bounded by the sequence length, not by the input

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = shared.value
        span = np.int64(1) << 44
        keys = p["length"] * span + p["number"]
        for batch in batches:
            length, number = (batch[x].to_numpy() for x in ("length", "all_number"))
            sequence, offset = p["bins"] + number, np.zeros(len(number), np.int64)
            short = np.flatnonzero(length < capacity)
            k = np.searchsorted(keys, length[short] * span + number[short], side="right") - 1
            nth = number[short] - p["number"][k]
            sequence[short] = p["bin"][k] + nth // p["each"][k]
            offset[short] = p["offset"][k] + nth % p["each"][k] * length[short]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("task", "number")]
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbers = counts.select("length", "task", before.alias("before"))
    if counts.count() <= BROADCAST_ROWS:
        numbers = F.broadcast(numbers)  # so that the pieces, with their tokens, stay where they are
    placed = (pieces.join(numbers, ["length", "task"])
              .select(*kept, (F.col("number") + F.col("before")).alias("all_number")))
    schema = ", ".join(f"{n} {t}" for n, t in pieces.select(*kept).dtypes) + ", sequence_id long, offset long"
    return placed.mapInArrow(place, schema)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of all documents goes in sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
