"""Which tokens of two tokenizers cover the same text, and how regularly.

Both tokenizers cut a text where a blank follows a visible character. So texts
are aligned word by word, and each distinct word once. Groups are the smallest
parts of a text that both tokenizers cut out. They are found by pointer
jumping over all words at the same time: every token points to the token of
the other side that overlaps it and ends last, pointers are followed by
doubling until they stay, and then all tokens of a group have come to the token
that ends it.

Overlapping tokens are linked. In how many documents two token ids are linked is
counted over the whole corpus; these counts go to every task in blocks of
bounded size, one pass over the links of the documents for each block. The
number of different pairs is bounded by the vocabularies.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fgledger.llm.flat_text import slices, utf8
from fgledger.session import new_work_dir

#: Words that a task remembers before it forgets the rarer half.
REMEMBERED = 400_000
#: Pairs of token ids whose counts are sent to all tasks at once (about 50 MB).
PAIRS = 4_000_000

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string, pairs binary, times binary"


def byte_values() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: itself if printable, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


class Vocabulary:
    """The bytes of every token id."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._begin = np.cumsum(self.length) - self.length
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def __len__(self) -> int:
        return len(self.length)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of these tokens in a row."""
        return self._data[_stretches(self._begin[ids], self.length[ids])]


def _stretches(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places of stretches with these beginnings and lengths."""
    end = np.cumsum(length)
    return np.repeat(begin - (end - length), length) + np.arange(end[-1] if len(end) else 0)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """A blank and each text, cut at blanks behind visible characters, and for each text the number of words before it (one more at the end).

    Behind characters that could be unusual white space, texts aren't cut.
    """
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), pc.fill_null(texts, "").cast(pa.large_string()), pa.scalar(" ", pa.large_string()))
    data, offsets = utf8(spaced)
    visible = (data > 0x20) & (data < 0x7F)
    # Of the others, the last byte of letters such as é counts: those begin with C3 to DF, or with E4 and more three bytes before.
    visible[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    visible[2:] |= (data[2:] >= 0x80) & (data[1:-1] >= 0x80) & (data[1:-1] < 0xC0) & (data[:-2] >= 0xE4) & (data[:-2] < 0xF0)
    mark = np.zeros(len(data) + 1, bool)
    mark[1:-1] = (data[1:] == 0x20) & visible[:-1]
    mark[offsets[1:] - 1] = False  # a blank at the end is no word
    mark[offsets] = True
    at = np.flatnonzero(mark)
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))), np.searchsorted(at, offsets)


def group_ends(end_a: np.ndarray, end_b: np.ndarray) -> np.ndarray:
    """For each token of A and then of B the token of A that ends its group, by pointer jumping.

    Both sides cover the same bytes, given by where their tokens end, and end together.
    """
    # The token of the other side over a token's last byte overlaps it and ends last of those that do.
    next_a = len(end_a) + np.searchsorted(end_b, end_a)
    next_b = np.searchsorted(end_a, end_b)
    # Where both end together, the token of A is the one to stay at.
    next_a = np.where(end_b[next_a - len(end_a)] == end_a, np.arange(len(end_a)), next_a)
    to = np.concatenate([next_a, next_b])
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return to
        to = further


@dataclass
class Aligned:
    """Aligned words, by number: tokens of each side, groups, links, whether both sides spell the word, and their groups as text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    right: np.ndarray
    groups: np.ndarray
    pairs: np.ndarray

    def take(self, k: np.ndarray) -> Aligned:
        begin = (np.cumsum(self.n_links) - self.n_links)[k]
        return Aligned(*(x[k] for x in (self.n_a, self.n_b, self.n_groups, self.n_links, self.right, self.groups)), self.pairs[_stretches(begin, self.n_links[k])])

    def __add__(self, other: Aligned) -> Aligned:
        return Aligned(*(np.concatenate([getattr(self, x), getattr(other, x)]) for x in self.__dataclass_fields__))


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a sentencepiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self._a = Tokenizer.from_file(path_a)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        values = byte_values()
        spelt = {k: bytes(values.get(c, 0) for c in token) for token, k in self._a.get_vocab(with_added_tokens=False).items()}
        self.a = Vocabulary([spelt.get(k, b"") for k in range(max(spelt) + 1)])
        self.b = Vocabulary([bytes([int(p[3:5], 16)]) if self._b.is_byte(k) else b"" if self._b.is_unknown(k) else p.replace("▁", " ").encode()
                             for k, p in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))])
        self._known: dict[str, int] = {}
        self._seen = np.zeros(0, np.int64)
        self._words = self._align([])

    def _align(self, words: list[str]) -> Aligned:
        """Align words that begin with a blank each."""
        ids_a = [e.ids for e in self._a.encode_batch_fast(words, add_special_tokens=False)] if words else []
        ids_b = self._b.encode([w[1:] for w in words], num_threads=1) if words else []  # it puts a blank before each
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
        given, offsets = utf8(pa.array(words, pa.large_string()))
        right = np.ones(len(words), bool)
        for ids, n, side in ((a, n_a, self.a), (b, n_b, self.b)):
            size = np.diff(np.append(0, np.cumsum(side.length[ids]))[np.append(0, np.cumsum(n))])
            right &= size == np.diff(offsets)
            # Compare the spelling of words of the right length.
            own = np.repeat(right, n)
            differs = side.spell(ids[own]) != given[_stretches(offsets[:-1][right], np.diff(offsets)[right])]
            wrong = np.add.reduceat(differs, (np.cumsum(np.diff(offsets)[right]) - np.diff(offsets)[right])) > 0 if right.any() else differs
            right[np.flatnonzero(right)[wrong]] = False
        a, b = a[np.repeat(right, n_a)], b[np.repeat(right, n_b)]
        n_a, n_b = n_a * right, n_b * right
        end_a, end_b = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        to = group_ends(end_a, end_b)
        last = np.flatnonzero(to[:len(a)] == np.arange(len(a)))  # the tokens of A that end groups
        cut_a, cut_b = np.append(0, last + 1), np.append(0, np.searchsorted(end_b, end_a[last]) + 1)
        word_a = np.repeat(np.arange(len(words)), n_a)
        n_groups = np.bincount(word_a[last], minlength=len(words))
        text = pc.binary_join_element_wise(*(pc.binary_join(pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(ids).cast(pa.string())), ",")
                                             for cut, ids in ((cut_a, a), (cut_b, b))), "|")
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_groups)), pa.int32()), text), ";")
        # Two tokens overlap in one stretch between ends of either side.
        ends = np.sort(np.concatenate([end_a, end_b]), kind="stable")  # two sorted runs
        ends = ends[np.append(True, ends[1:] != ends[:-1])[:len(ends)]]
        link_a = np.searchsorted(end_a, ends)
        pairs = a[link_a] * len(self.b) + b[np.searchsorted(end_b, ends)]
        return Aligned(n_a, n_b, n_groups, np.bincount(word_a[link_a], minlength=len(words)), right, np.array(text.to_pylist(), object), pairs)

    def align(self, texts: pa.Array) -> tuple[Aligned, np.ndarray]:
        """The words of all texts in a row, and for each text the number of words before it (one more at the end)."""
        parts, first = words_of(texts)
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > REMEMBERED:
            kept = np.sort(np.argsort(-self._seen, kind="stable")[:REMEMBERED // 2])
            names = list(self._known)
            self._known = {names[k]: n for n, k in enumerate(kept.tolist())}
            self._seen, self._words = self._seen[kept] // 2, self._words.take(kept)
        new = [x for x in distinct if x not in self._known]
        if new:
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._seen = np.concatenate([self._seen, np.zeros(len(new), np.int64)])
            self._words = self._words + self._align(new)
        place = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))
        self._seen[place] += 1
        return self._words.take(place[coded.indices.to_numpy()]), first


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(path_a: str, path_b: str) -> Aligner:
    """This Python worker's aligner for the two files, kept between tasks."""
    if (path_a, path_b) not in _aligners:
        _aligners[path_a, path_b] = Aligner(path_a, path_b)
    return _aligners[path_a, path_b]


def _table(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbers(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of bytes in a row, and how many each value holds."""
    size = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.frombuffer(b"".join(column.to_pylist()), kind), size // np.dtype(kind).itemsize


def _parts(numbers: np.ndarray, count: np.ndarray) -> pa.Array:
    """A column of bytes, each value with its next ``count`` numbers."""
    ends = np.append(0, np.cumsum(count)) * numbers.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(numbers))])


def align_documents(docs: DataFrame, path_a: str, path_b: str, keep_groups: bool = False) -> DataFrame:
    """Each document's tokens, groups and links, written to a table.

    A blank is put before each text. Texts that are null or empty, or that one of the tokenizers can't spell, have no tokens.
    Repeated rows are documents of their own; columns but ``doc_id`` and ``text`` don't matter.
    ``pairs`` holds the different pairs of linked ids, as (id of A) * (size of B) + (id of B) in 8 bytes each, and
    ``times`` how often each occurs, in 4 bytes. ``keep_groups`` gives the groups too, as in ``1,2|3;4|5,6``.
    """
    names = [x.split()[0] for x in ALIGNED.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(path_a, path_b)
        span = len(both.a) * len(both.b)
        for batch in batches:
            for part in slices(batch):
                words, first = both.align(part["text"])
                n_words = np.diff(first)

                def total(x: np.ndarray, first: np.ndarray = first) -> np.ndarray:
                    return np.diff(np.append(0, np.cumsum(x))[first])

                good = total(~words.right) == 0
                groups = [";".join(words.groups[a:b]) if ok else "" for a, b, ok in zip(first, first[1:], good)]
                doc = np.repeat(np.repeat(np.arange(len(good)), n_words), words.n_links)
                keys, times = np.unique((doc * span + words.pairs)[good[doc]], return_counts=True)
                each = np.bincount(keys // span, minlength=len(good))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], *(pa.array(total(x) * good) for x in (words.n_a, words.n_b, words.n_groups, words.n_links)),
                    pa.array(groups if keep_groups else [None] * len(good), pa.string()),
                    pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]),
                    _parts(keys % span, each), _parts(times.astype("<u4"), each),
                ], names)

    return _table(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED), "aligned-documents")


def linked_ids(aligned: DataFrame, size_b: int) -> DataFrame:
    """Each ``pair`` of linked ids with its number of ``documents``, and whether no other pair of that id of A has more (``best``)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, held, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate([pairs, *held])
            weight = np.concatenate([documents, np.ones(len(every) - len(pairs), np.int64)])
            order = np.argsort(every, kind="stable")
            begin = np.flatnonzero(np.append(True, np.diff(every[order]) > 0)[:len(every)])
            return every[order][begin], np.add.reduceat(weight[order], begin) if len(begin) else weight

        for batch in batches:
            for part in slices(batch, "pairs", 8 * PAIRS):
                held.append(_numbers(part["pairs"], "<i8")[0])
                size += len(held[-1])
                if size > PAIRS:
                    (pairs, documents), held, size = merged(), [], 0
                    if len(pairs) > PAIRS:
                        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], ["pair", "documents"])
                        pairs = documents = np.zeros(0, np.int64)
        pairs, documents = merged()
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], ["pair", "documents"])

    most = F.max("documents").over(Window.partitionBy(F.expr(f"pair div {size_b}")))
    counted = aligned.select("pairs").mapInArrow(count, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))
    return _table(counted.withColumn("best", F.col("documents") == most), "linked-ids")


def link_totals(aligned: DataFrame, linked: DataFrame) -> DataFrame:
    """``aligned`` with ``count_sum``, the documents of each link's pair added up, and ``n_best``, the number of links whose pair is best."""
    found = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    blocks = max(1, -(-linked.count() // PAIRS))
    for block in range(blocks):
        own = linked.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).toArrow().sort_by("pair").combine_chunks()
        shared = aligned.sparkSession.sparkContext.broadcast([own[c].to_numpy() for c in ("pair", "documents", "best")])

        def add(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known, documents, best = shared.value
            for batch in batches:
                for part in slices(batch, "pairs"):
                    pairs, each = _numbers(part["pairs"], "<i8")
                    times = _numbers(part["times"], "<u4")[0].astype(np.int64)
                    at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                    times = times * (known[at] == pairs) if len(known) else times[:0]
                    ends = np.append(0, np.cumsum(each))
                    more = {"n_best": times * best[at], "count_sum": times * documents[at]} if len(known) else {}
                    yield pa.RecordBatch.from_arrays([
                        pa.array(part[c].to_numpy() + np.diff(np.append(0, np.cumsum(more[c]))[ends])) if c in more else part[c] for c in part.schema.names
                    ], part.schema.names)

        found = found.mapInArrow(add, found.schema)
        if block + 1 < blocks:
            found = _table(found, "link-totals")
    return found


def token_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer align in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    path_a, path_b = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = align_documents(spark.read.parquet(f"{root}/documents.parquet"), path_a, path_b)
    return (link_totals(aligned, linked_ids(aligned, sentencepiece.SentencePieceProcessor(model_file=path_b).get_piece_size()))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
