"""Tell toxic text by how well two zstandard dictionaries compress it.

One dictionary is trained on ordinary text, the other on toxic text. Most words
of toxic text are ordinary ones, which would fill its dictionary, so it is
trained on the others: each place of a word with byte sequences that are much
more frequent in toxic text. Sequences are counted once for each different
passage before them, so copies of a document count once.

The texts are cut into overlapping windows. Each is compressed with the ordinary
dictionary, and with the toxic one before it, so that both treat ordinary
passages alike. The bytes saved in the best windows and on average give the
score, calibrated on labelled documents by logistic regression.

Documents without text save nothing, and get the score that goes with that.
A class with too little text to train on has no dictionary.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fgledger.llm.flat_text import LOWER, NOT_SPACE, by_slices, mix, slices, utf8, words

#: Bytes of labelled text of each class to learn from, at most (about; drawn by the hash of the document id).
SAMPLE_BYTES = 10 << 20
WINDOW, STEP = 64, 48
#: Sizes of the ordinary and the toxic dictionary, at most.
DICTIONARY_BYTES, TOXIC_BYTES = 30_000, 8192
LEVEL = 9
#: Length of the sequences that are counted, and of the passages before them.
SEQUENCE, BEFORE = 6, 16
#: A sequence is toxic if it has at least so many different passages before it,
#: in all and for each megabyte of toxic text, and is so many times as frequent as in ordinary text.
LEAST_SEEN, LEAST_IN_MB, TIMES = 3, 3, 8
TOXIC_SCORE = 0.7

_PARAMETERS = {"write_content_size": False, "write_checksum": False, "write_dict_id": False, "format": zstandard.FORMAT_ZSTD1_MAGICLESS}


def _rolling(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on."""
    n = max(0, len(data) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + data[k:k + n] + np.uint64(1)
    return mix(out)


def _sequences(data: np.ndarray, step: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Different sequences in the bytes, and the number of different passages before each."""
    both = [np.zeros(0, np.uint64)]
    for at in range(0, len(data), step):  # a part at a time, since each step below needs many times its memory
        part = data[at:at + step + BEFORE + SEQUENCE - 1]
        seq = _rolling(part[BEFORE:], SEQUENCE)
        both.append((seq & ~np.uint64(0xFFFFFF)) | (_rolling(part, BEFORE)[:len(seq)] & np.uint64(0xFFFFFF)))
    pairs = np.concatenate(both)
    del both
    pairs.sort()
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]] >> np.uint64(24)
    begin = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
    return pairs[begin], np.diff(np.append(begin, len(pairs)))


def telling_words(toxic: pa.Array, ordinary: pa.Array) -> list[bytes]:
    """All places of words in the toxic texts with sequences that are rare in ordinary ones, in order, each with a blank."""
    texts, others = LOWER[utf8(toxic)[0]], LOWER[utf8(ordinary)[0]]
    own, seen = _sequences(texts)
    other, times = _sequences(others)
    at = np.minimum(np.searchsorted(other, own), max(0, len(other) - 1))
    elsewhere = np.where(other[at] == own, times[at], 0) if len(other) else np.zeros(len(own), int)
    least = max(LEAST_SEEN, LEAST_IN_MB * len(texts) / 1e6)
    high = own[(seen >= least) & (seen * max(1, len(others)) >= TIMES * (elsewhere + 1) * len(texts))]
    found_words: list[bytes] = []
    for part in slices(pa.RecordBatch.from_arrays([toxic], ["text"])):
        data = LOWER[utf8(part["text"])[0]]
        places = np.flatnonzero(np.isin(_rolling(data, SEQUENCE) >> np.uint64(24), high))
        found = words(part["text"], NOT_SPACE, lower=True)
        # A sequence may hold the blank before or after its word, but nothing of its neighbours.
        which = np.minimum(np.searchsorted(found.end, places + 1, side="right"), max(0, len(found.end) - 1))
        which = np.unique(which[(found.start[which] <= places + 1) & (places + SEQUENCE <= found.end[which] + 1)])
        found_words += [data[a:b].tobytes() for a, b in zip(found.start[which], found.end[which])]
    count = Counter(found_words)
    return [w + b" " for w in found_words if count[w] >= LEAST_SEEN]


def trained(samples: list[bytes], size: int, segment: int) -> bytes:
    """A dictionary of a tenth of the samples' size, ``size`` at most; empty if there are too few to train on."""
    try:
        return zstandard.train_dictionary(min(size, max(256, sum(map(len, samples)) // 10)), samples, k=segment, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""




@dataclass
class ToxicityModel:
    """Both dictionaries and the weights of the bytes they save."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))
    _ready: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_ready": []}  # compressors can't be sent

    def features(self, texts: pa.Array) -> np.ndarray:
        """Bytes saved by the toxic dictionary: in the best window, the best three, on average; and how often at all."""
        if not self._ready:
            parameters = zstandard.ZstdCompressionParameters.from_level(LEVEL, **_PARAMETERS)
            self._ready.extend(zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=parameters,
            ) for x in (self.ordinary, self.toxic + self.ordinary))
        data, offsets = utf8(texts)
        size = np.diff(offsets)
        count = np.where(size > 0, np.maximum(1, -(-(size - (WINDOW - STEP)) // STEP)), 0)
        out = np.zeros((len(texts), 4))
        if not count.sum():
            return out
        text = np.repeat(np.arange(len(texts)), count)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        start = offsets[text] + nth * STEP
        segments = np.stack([start, np.minimum(WINDOW, offsets[text + 1] - start)], 1).astype(np.uint64)
        source = zstandard.BufferWithSegments(LOWER[data].tobytes(), segments.tobytes())
        plain, special = (np.fromiter(map(len, c.multi_compress_to_buffer(source, threads=0)), np.int64, len(text)) for c in self._ready)
        saved = plain - special
        order = np.lexsort((-saved, text))
        full = np.flatnonzero(count)
        first = (np.cumsum(count) - count)[full]
        best = saved[order]
        out[full, 0] = best[first]
        out[full, 1] = sum(np.where(count[full] > k, best[np.minimum(first + k, len(best) - 1)], 0) for k in range(3)) / 3
        out[full, 2] = np.add.reduceat(saved, first) / count[full]
        out[full, 3] = np.log1p(np.add.reduceat((saved > 2).astype(np.int64), first))
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; higher is more likely toxic."""
        return _logistic(self.features(texts), self.weights)


def _logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[1:] + weights[0], -30, 30)))


def _calibrated(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    full, weights = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    ridge = np.diag([1e-6] + [penalty] * x.shape[1])
    for _ in range(steps):
        p = _logistic(x, weights)
        weights -= np.linalg.solve(full.T * (p * (1 - p) + 1e-9) @ full + ridge, full.T @ (p - y) + ridge @ weights)
    return weights


def learn(toxic: pa.Array, ordinary: pa.Array) -> ToxicityModel:
    """A model from toxic and ordinary texts."""
    data = LOWER[utf8(ordinary)[0]].tobytes()
    windows = [data[k:k + WINDOW] for k in range(0, len(data), STEP)]
    model = ToxicityModel(trained(windows, DICTIONARY_BYTES, 32) or b" ", trained(telling_words(toxic, ordinary), TOXIC_BYTES, 96))
    x = np.concatenate([np.zeros((0, 4)), *(model.features(part["text"]) for own in (toxic, ordinary)
                                            for part in slices(pa.RecordBatch.from_arrays([own], ["text"])))])
    model.weights = _calibrated(x, np.repeat([1.0, 0.0], [len(toxic), len(ordinary)]))
    return model


def learn_from(docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> ToxicityModel:
    """A model from labelled documents, at most about ``sample_bytes`` of each class."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = docs.select("doc_id", F.octet_length("text").alias("n")).join(known, "doc_id").groupBy("toxic").agg(F.sum("n").alias("n")).collect()
    share = {r["toxic"]: min(1.0, sample_bytes / max(1, r["n"] or 0)) for r in sizes}
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = docs.select("doc_id", "text").where(chance < max(share.values(), default=0)).join(known, "doc_id")
    texts = {k: drawn.where((F.col("toxic") == k) & (chance < share.get(k, 0.0))).orderBy("doc_id").select("text").toArrow()["text"].combine_chunks()
             for k in (0, 1)}
    return learn(texts[1], texts[0])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the column ``toxicity``, which replaces any of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of bounded size
    base = docs.drop("toxicity")

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.scores(part["text"]))], [*part.schema.names, "toxicity"])

    return base.mapInArrow(by_slices(run), ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema), "toxicity double"]))


def held_out() -> Column:
    """Whether a document is kept from learning, for measuring."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of all documents, learnt from labels of two thirds of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = learn_from(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))
    return score_documents(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))
