"""Find licence statements in documents by the word pairs they share with templates.

Passages are compared with the templates in ``licences.txt`` (or the caller's)
by the Dice coefficient of their neighbouring word pairs, without case and
punctuation. Passages are all lines, all blocks of lines between blank ones, and
wherever a text holds enough pairs of a template close together, the windows
that begin and end with one. A window shorter than the template counts as
long as it, or a statement cut off before its version number would
match any version.

Where passages overlap, the one with most in common with its template is kept.

Documents without text, or with one word, hold no licence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fgledger.llm.flat_text import ALPHANUMERIC, by_slices, sequences, utf8, words

LEAST_DICE = 0.8
FOUND = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))


def templates() -> list[tuple[str, str]]:
    """Licence ids and statements that come with the library."""
    entries = (Path(__file__).with_name("licences.txt").read_text(encoding="utf-8")).split("== ")[1:]
    return [tuple(x.split("\n", 1)) for x in entries]


class Templates:
    """Word pairs of licence statements, each as often as it stands there."""

    def __init__(self, texts: list[tuple[str, str]], least: float):
        found = words(pa.array([t for _, t in texts]), ALPHANUMERIC, lower=True)
        self.least = least
        self.pairs = [(name, Counter(sequences(found.hash[a:b], 2).tolist()))
                      for (name, _), a, b in zip(texts, found.first, found.first[1:]) if b - a > 1]
        self.all = np.array(sorted(set().union(*(p for _, p in self.pairs))), np.uint64)
        # How often each of all pairs stands in each template.
        self.counts = np.zeros((len(self.pairs), len(self.all)), np.int32)
        for own, (_, p) in zip(self.counts, self.pairs):
            own[np.searchsorted(self.all, np.array(list(p), np.uint64))] = list(p.values())

    def best(self, pairs: list[int]) -> tuple[float, str, int]:
        """The closest template among those whose size allows enough in common, and the number of common pairs."""
        bound, n, own = self.least / (2 - self.least), len(pairs), Counter(pairs)
        near = [(name, (own & p).total(), p.total()) for name, p in self.pairs if bound * n <= p.total() <= n / bound]
        return max(((2 * common / (n + size), name, common) for name, common, size in near), default=(0.0, "", 0))

    def _windows(self, spots: np.ndarray, pair: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, float, str, int, int]]:
        """For each place where a statement can begin, the best window from there: common pairs, coefficient, licence, first and last pair.

        ``spots`` are the places of pairs that stand in any template, ``pair`` which of all they are, and ``text`` their texts.
        """
        for (name, own), counts in zip(self.pairs, self.counts):
            size = own.total()
            need, longest = math.ceil(self.least * size - 1e-9), int(size * (2 - self.least) / self.least + 1e-9)
            held = np.flatnonzero(counts[pair])
            at, of = spots[held], text[held]
            last = np.arange(need - 1, len(held))
            starts = np.flatnonzero((at[last] - at[last - need + 1] < longest) & (of[last] == of[last - need + 1]))
            if not len(starts):
                continue
            # A pair counts as often as it stands in the template: not if that many equal ones stand in the window before it.
            which = pair[held]
            order = np.argsort(which, kind="stable")
            back = np.arange(len(held)) - counts[which[order]]
            before = np.full(len(held), -1)
            before[order] = np.where((back >= 0) & (which[order[back]] == which[order]), order[back], -1)
            ends = np.minimum(np.searchsorted(at, at[starts] + longest), np.searchsorted(of, of[starts], side="right"))
            for i, j in zip(starts.tolist(), ends.tolist()):
                common = np.cumsum(before[i:j] < i)
                dice = 2 * common / (size + np.maximum(at[i:j] - at[i] + 1, size))
                k = int(np.argmax(dice))
                if dice[k] >= self.least:
                    yield int(common[k]), float(dice[k]), name, int(at[i]), int(at[i + k])

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """Statements in each text, with their place in code points."""
        data, offsets = utf8(texts)
        found = words(texts, ALPHANUMERIC, lower=True)
        pairs = sequences(found.hash, 2)
        same = found.text[1:] == found.text[:-1]
        breaks = np.append(0, np.cumsum(data == 10))
        line = breaks[found.start]
        # A block ends at a line without words.
        block = np.cumsum(np.append(0, (np.diff(line) > 1) | ~same)) if len(line) else line
        which = np.minimum(np.searchsorted(self.all, pairs), len(self.all) - 1)
        known = (self.all[which] == pairs) & same[:len(pairs)]
        spots = np.flatnonzero(known)
        passages = list(self._windows(spots, which[spots], found.text[spots]))
        for unit in (line + found.text, block):
            inside = same & (unit[1:] == unit[:-1])
            values, first, size = np.unique(unit, return_index=True, return_counts=True)
            shared = np.bincount(np.searchsorted(values, unit[:-1][known & inside]), minlength=len(values))
            for k in np.flatnonzero((shared > 0) & ((2 - self.least) * shared >= self.least * (size - 1))):
                a, b = int(first[k]), int(first[k] + size[k])
                dice, name, common = self.best(pairs[a:b - 1].tolist())
                if dice >= self.least:
                    passages.append((common, dice, name, a, b - 2))
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        taken = np.zeros(len(found.text), bool)
        for _, dice, name, a, b in sorted(passages, key=lambda x: (-x[0] * x[1], x[3], x[2])):
            if taken[a:b + 2].any():
                continue
            taken[a:b + 2] = True
            t = found.text[a]
            start = len(data[offsets[t]:found.start[a]].tobytes().decode())
            out[t].append({"licence": name, "dice": dice, "start": start, "end": start + len(data[found.start[a]:found.end[b + 1]].tobytes().decode())})
        return [sorted(own, key=lambda x: x["start"]) for own in out]


def find_licences(docs: DataFrame, texts: list[tuple[str, str]] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """Each document's ``doc_id`` and the licence statements in it."""
    known = Templates(texts or templates(), least)

    def scan(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([part["doc_id"], pa.array(known.find(part["text"]), FOUND)], ["doc_id", "licences"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        by_slices(scan), "doc_id long, licences array<struct<licence:string, dice:double, start:long, end:long>>")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The closest licence statement of each document, if any, and all that it holds."""
    found = find_licences(spark.read.parquet(f"{root}/documents.parquet"))
    best = F.array_max(F.transform("licences", lambda x: F.struct(x["dice"], x["licence"])))
    return found.select("doc_id", best["licence"].alias("licence"), best["dice"].alias("dice"), "licences")
