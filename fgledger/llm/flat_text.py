"""Words of many texts at once, as positions and hashes over their UTF-8 bytes.

An Arrow string column is one buffer of bytes with offsets. Finding and hashing
words on that buffer takes a few numpy passes for thousands of texts, instead
of a Python loop over words. Callers cut their batches with :func:`slices`, so
the memory a task needs doesn't depend on how many long texts it gets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Bytes that end a word: blank characters only, or everything but letters,
# digits and non-ASCII characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _multipliers(n: int) -> np.ndarray:
    """One fixed odd multiplier for each position in a word."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


@dataclass
class Words:
    """All words of a slice: their text's index, byte range and hash; text ``t`` has words ``first[t]:first[t + 1]``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with at most ``limit`` bytes of text, or one row."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def by_slices(work: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text",
              limit: int = SLICE_BYTES) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``work`` to each slice."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, limit):
                yield work(part)
    return run


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and ends. Null counts as empty."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words(texts: pa.Array, kind: np.ndarray, lower: bool) -> Words:
    """Words of the texts: longest runs of bytes of this kind, A-Z as a-z if asked for."""
    data, offsets = utf8(texts)
    if lower:
        data = LOWER[data]
    inside = np.append(kind[data], False)
    before = np.concatenate([[False], inside[:-1]])
    before[offsets] = False
    start = np.flatnonzero(inside & ~before)
    after = np.append(inside[1:], False)
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(start, offsets)
    length = end - start
    hashes = np.zeros(0, np.uint64)
    if len(start):
        at = np.flatnonzero(inside)
        place = at - np.repeat(start, length)
        terms = (data[at].astype(np.uint64) + np.uint64(1)) * _multipliers(int(length.max()))[place]
        hashes = mix(np.add.reduceat(terms, np.cumsum(length) - length) + length.astype(np.uint64))
    return Words(np.repeat(np.arange(len(texts)), np.diff(first)), start, end, hashes, first)


def sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; shorter by ``size - 1``. Callers leave out those that span two texts."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n])
    return out
