"""Token ids in 64-bit words: a 4-bit selector says how many ids a word holds.

The other 60 bits hold equal fields, from 60 ids of one bit to two of 30 bits.
The last selector is the escape: one id that needs more than 30 bits. Ids are
cut into blocks of :data:`BLOCK`, each with the place of its first word, so all
blocks are packed at the same time, and any of them can be read alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
#: Ids in a word and bits for each, by selector; the last one is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words (uint64) of the ids, and each block's first word (uint32)."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    values = np.zeros((blocks, BLOCK + COUNTS[0]), np.uint64)  # what stands after a block's end fits any field
    values[:, :BLOCK].flat[:n] = ids
    widest = values[:, :BLOCK]
    choice = np.full((blocks, BLOCK), len(COUNTS) - 1, np.int8)
    # The largest count whose ids all fit: go from small counts to large ones,
    # widening the stretch over which the largest id is known.
    known = 1
    for k in range(len(COUNTS) - 2, -1, -1):
        while known < COUNTS[k]:
            step = min(known, COUNTS[k] - known)
            longer = np.zeros_like(widest)
            longer[:, :BLOCK - step] = widest[:, step:]
            widest, known = np.maximum(widest, longer), known + step
        choice[widest < np.uint64(1 << int(BITS[k]))] = k
    size = np.minimum(BLOCK, n - np.arange(blocks) * BLOCK)
    at, rows = np.zeros(blocks, np.int64), np.arange(blocks)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(rows):
        k = choice[rows, at[rows]]
        found.append((rows, at[rows], k))
        at[rows] += COUNTS[k]
        rows = rows[at[rows] < size[rows]]
    row, begin, selector = map(np.concatenate, zip(*found))
    order = np.lexsort((begin, row))
    row, begin, selector = row[order], begin[order], selector[order]
    out = selector.astype(np.uint64) << np.uint64(60)
    for k in np.unique(selector):
        own = np.flatnonzero(selector == k)
        for j in range(COUNTS[k]):
            out[own] |= values[row[own], begin[own] + j] << np.uint64(j * BITS[k])
    return out, np.searchsorted(row, np.arange(blocks)).astype(np.uint32)


def unpack(packed: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids (uint32) that :func:`pack` was given."""
    selector = (packed >> np.uint64(60)).astype(np.int64)
    count = COUNTS[selector]
    end = np.cumsum(count)
    field = np.arange(end[-1] if len(end) else 0) - np.repeat(end - count, count)
    bits = np.repeat(BITS[selector], count)
    mask = (np.uint64(1) << bits.astype(np.uint64)) - np.uint64(1)
    values = (np.repeat(packed, count) >> (field * bits).astype(np.uint64)) & mask
    begin = np.append(0, end)[offsets.astype(np.int64)]  # where a block's fields begin; its last word may have spare ones
    size = np.minimum(BLOCK, n - np.arange(len(offsets)) * BLOCK)
    return values[np.repeat(begin - np.arange(len(offsets)) * BLOCK, size) + np.arange(n)].astype(np.uint32)
