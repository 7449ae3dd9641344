"""Find and remove benchmark text in training documents.

Words are compared without case and punctuation. A benchmark item matches
where ``size`` of its words in a row stand in a document; an item with fewer
words matches as a whole. The items' word sequences go to every task as a set
of hashes. The set is built for blocks of items of bounded size, one scan for
each block, so its memory doesn't grow with the benchmark.
Each hit by hash is confirmed on the words themselves.

Documents without text or words have no hits. Items without words match nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fgledger.llm.columns import unused
from fgledger.llm.flat_text import ALPHANUMERIC, LOWER, Words, by_slices, sequences, utf8, words
from fgledger.session import new_work_dir

#: Text of the items whose word sequences are sent to all tasks at once.
BLOCK_BYTES = 16 << 20
#: First bits of a hash by which most sequences that no item has are ruled out.
MAYBE_BITS = 24
HITS = "n_words long, hits array<struct<first:long, last:long, start:long, end:long>>, items array<string>"


def _spaced(data: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words in small letters with one space behind each, and the places of these spaces after a -1."""
    space = np.cumsum(found.end - found.start + 1) - 1
    out = np.full(int(space[-1]) + 1 if len(space) else 0, 32, np.uint8)
    letter = np.ones(len(out), bool)
    letter[space] = False
    data = LOWER[data]
    out[letter] = data[ALPHANUMERIC[data]]
    return out, np.append(-1, space)


class ItemIndex:
    """Word sequences of benchmark items, to look up in documents.

    Sorted hashes lead to the places of the sequences in the items' text. It is
    all held in a few arrays, about five times the size of the text.
    """

    def __init__(self, items: list[tuple[str, str]], size: int):
        texts = pa.array([text for _, text in items], pa.string())
        self.ids = pa.array([item for item, _ in items], pa.string())
        found = words(texts, ALPHANUMERIC, lower=True)
        self.data, space = _spaced(utf8(texts)[0], found)
        self.space, self.first = space.astype(np.int32), found.first
        held = np.minimum(np.diff(found.first), size)
        self.sequences: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for n in np.unique(held[held > 0]).tolist():
            seq = sequences(found.hash, n)
            at = np.flatnonzero((found.text[:len(seq)] == found.text[n - 1:]) & (held[found.text[:len(seq)]] == n))
            at = at[np.argsort(seq[at])]
            maybe = np.zeros(1 << MAYBE_BITS, bool)
            maybe[seq[at] >> np.uint64(64 - MAYBE_BITS)] = True
            self.sequences[n] = seq[at], at.astype(np.int32), np.packbits(maybe)

    def _owners(self, places: np.ndarray, n: int, text: bytes) -> set[str]:
        """Items that hold exactly these words at one of the places."""
        begin = self.space[places] + 1
        same = self.space[places + n] - begin == len(text)
        places, begin, own = places[same], begin[same], np.frombuffer(text, np.uint8)
        step = max(1, (1 << 22) // len(text))
        equal = [(self.data[begin[k:k + step, None] + np.arange(len(text))] == own).all(axis=1) for k in range(0, len(begin), step)]
        if not equal:
            return set()
        items = np.unique(np.searchsorted(self.first, places[np.concatenate(equal)], side="right") - 1)
        return set(self.ids.take(pa.array(items)).to_pylist())

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]], list[list[str]]]:
        """For each text its number of words, stretches of hit words and items hit."""
        found = words(texts, ALPHANUMERIC, lower=True)
        stretches: list[list[dict]] = [[] for _ in range(len(texts))]
        items: list[set[str]] = [set() for _ in range(len(texts))]
        change = np.zeros(len(found.hash) + 1, np.int64)
        raw, offsets = utf8(texts)
        data = space = None
        known: dict[bytes, set[str]] = {}
        for n, (own, places, maybe) in self.sequences.items():
            seq = sequences(found.hash, n)
            slot = seq >> np.uint64(64 - MAYBE_BITS)
            at = np.flatnonzero(maybe[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7))).astype(np.uint8) & 1)
            at = at[found.text[at] == found.text[at + n - 1]]
            low, high = (np.searchsorted(own, seq[at], side) for side in ("left", "right"))
            if data is None and (low < high).any():
                data, space = _spaced(raw, found)
            for k in np.flatnonzero(low < high):
                i = at[k]
                text = data[space[i] + 1:space[i + n]].tobytes()
                if text not in known:
                    known[text] = self._owners(places[low[k]:high[k]], n, text)
                if known[text]:
                    items[found.text[i]] |= known[text]
                    change[i] += 1
                    change[i + n] -= 1
        hit = np.cumsum(change[:-1]) > 0
        begins = hit & np.append(True, ~hit[:-1] | (found.text[1:] != found.text[:-1]))[:len(hit)]
        ends = hit & np.append(~hit[1:] | (found.text[1:] != found.text[:-1]), True)[:len(hit)]
        for a, b in zip(np.flatnonzero(begins), np.flatnonzero(ends)):
            t = found.text[a]
            start = len(raw[offsets[t]:found.start[a]].tobytes().decode())
            stretches[t].append({"first": a - found.first[t], "last": b - found.first[t], "start": start,
                                 "end": start + len(raw[found.start[a]:found.end[b]].tobytes().decode())})
        return np.diff(found.first), stretches, [sorted(x) for x in items]


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks that hold at most about ``limit`` bytes of text."""
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-2 * total // limit) if total > limit else 1
    for k in range(n):
        yield [(r["item"], r["text"]) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the number of words, the stretches of hit words and the ids of items hit.

    A stretch gives its first and last word and its place in the text in code points.
    Columns of ``docs`` named ``n_words``, ``hits`` or ``items`` are replaced.
    """
    spark, base = docs.sparkSession, docs.drop("n_words", "hits", "items")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema]
    found = None
    for block in _blocks(benchmark, block_bytes):
        shared = spark.sparkContext.broadcast(ItemIndex(block, size))

        def scan(part: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            n, hits, items = shared.value.hits(part["text"])
            more = [pa.array(n, pa.int64()), pa.array(hits, HIT_TYPE), pa.array(items, pa.list_(pa.string()))]
            return pa.RecordBatch.from_arrays([*part.columns, *more], [*part.schema.names, "n_words", "hits", "items"])

        if found is None:
            found = base.mapInArrow(by_slices(scan), ", ".join([*kept, HITS]))
            continue
        # Another block: keep what was found so far in a table, then scan again.
        path = new_work_dir(spark, "benchmark-hits")
        hits_before, items_before = unused(base, "hits_before", "items_before")
        found.withColumnsRenamed({"hits": hits_before, "items": items_before}).drop("n_words").write.parquet(path)
        before = spark.read.parquet(path)
        again = before.mapInArrow(by_slices(scan), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in before.schema) + ", " + HITS)
        found = (again.withColumn("hits", _merged(F.concat(hits_before, "hits")))
                 .withColumn("items", F.array_union(items_before, "items")).select(*base.columns, "n_words", "hits", "items"))
    return found


HIT_TYPE = pa.list_(pa.struct([(x, pa.int64()) for x in ("first", "last", "start", "end")]))


def _merged(hits: Column) -> Column:
    """Stretches of several scans, in order and without overlaps."""
    def add(done: Column, x: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.when(x["last"] > last["last"], F.struct(last["first"].alias("first"), x["last"].alias("last"), last["start"].alias("start"), x["end"].alias("end"))).otherwise(last)
        return (F.when((F.size(done) > 0) & (x["first"] <= F.try_element_at(done, F.lit(-1))["last"]),
                       F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer)))
                .otherwise(F.concat(done, F.array(x))))
    return F.aggregate(F.array_sort(hits), F.slice(hits, 1, 0), add)


def n_hit() -> Column:
    """Number of words in hit stretches."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = 10, most: float = 0.5) -> DataFrame:
    """``docs`` without the stretches that benchmark items share, and without documents of which more than ``most`` is such text."""
    found = find_benchmark_text(docs, benchmark, size).where(n_hit() <= F.lit(most) * F.col("n_words"))
    begin = F.concat(F.array(F.lit(0).cast("long")), F.transform("hits", lambda x: x["end"]))
    end = F.concat(F.transform("hits", lambda x: x["start"]), F.array(F.char_length("text").cast("long")))
    rest = F.array_join(F.zip_with(begin, end, lambda a, b: F.substring("text", (a + 1).cast("int"), (b - a).cast("int"))), "")
    return found.withColumn("text", F.when(F.size("hits") > 0, rest).otherwise(F.col("text"))).select(*docs.columns)


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_benchmark_text(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"),
                                spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (n_hit() > 0).alias("contaminated"))
