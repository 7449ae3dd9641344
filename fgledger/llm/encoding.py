"""Token ids of many texts, each distinct piece of text encoded once.

Natural text repeats its words, and a tokenizer's result for a piece of text
doesn't depend on what stands beyond a blank or a mark that always parts
tokens. So the texts are cut at such places, the distinct pieces go to the
tokenizer, and the ids are put together again. The result equals encoding
every text by itself.
"""

from __future__ import annotations

import json
import os
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, normalizers

from fgledger.llm.flat_text import LOWER, utf8

#: Pieces that an encoder remembers before it forgets the rarer half (about 100 MB).
REMEMBERED = 400_000


#: Whether a piece is one lower-case word in ASCII.
PLAIN = re.compile(" ?[a-z]+").fullmatch
MARKS = [ord(c) for c in string.punctuation if c not in "'|"]


def _cuts() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pair of bytes, whether a token always begins at the first of them, whether at the second, and whether at the second if no white space stands before the first.

    A blank before a visible character begins a token; letters and digits never
    share one with marks after them, but for the apostrophe of "it's" and the bar
    in names of special tokens, nor a line break with visible characters. Of several line breaks, the last one can be a token of its own
    before a visible character only, so there they stay with what follows.
    Only bytes that can't begin an unusual blank count as visible.
    """
    alnum = [ord(c) for c in string.ascii_letters + string.digits]
    visible = list(range(0x21, 0x7F))
    lead = [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    first, second, lone = np.zeros((3, 256, 256), bool)
    first[32, visible + lead] = True
    second[np.ix_(alnum, MARKS)] = True
    second[visible, 10] = True
    lone[10, alnum] = True
    return first.ravel(), second.ravel(), lone.ravel()


AT_FIRST, AT_SECOND, AT_SECOND_IF_LONE = _cuts()
IS_MARK = np.isin(np.arange(256), MARKS)


def pieces(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in a row, and for each text the number of pieces before it (one more at the end).

    ``lower`` gives A-Z as a-z, but for pieces with a bar, which can name special tokens.
    """
    data, offsets = utf8(texts)
    mark = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        pair = (data[:-1].astype(np.uint16) << 8) | data[1:]
        mark[:-2] = AT_FIRST[pair]
        mark[1:-1] |= AT_SECOND[pair]
        mark[2:-1] |= AT_SECOND_IF_LONE[pair[1:]] & (data[:-2] > 0x20) & (data[:-2] < 0x7F)
        # The two-byte characters from C3 80 on are letters, but for the signs × and ÷.
        mark[2:-1] |= IS_MARK[data[2:]] & (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
    mark[offsets] = True
    at = np.flatnonzero(mark)
    if lower and len(data):
        barred = np.logical_or.reduceat(data == ord("|"), at[:-1]) if len(at) > 1 else np.zeros(0, bool)
        data = np.where(np.repeat(barred, np.diff(at)), data, LOWER[data])
    parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
    return parts, np.searchsorted(at, offsets)


def _normalizers(path: str) -> set[str]:
    """Kinds of changes that a tokenizer makes to a text at first."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)["normalizer"] or {"type": "Sequence", "normalizers": []}
    return {"one blank" if x.get("pattern") == {"Regex": r"\s+"} and x.get("content") == " " else x["type"] for x in spec.get("normalizers", [spec])}


class Encoder:
    """Encodes texts with a tokenizer file, without adding special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self._tokenizer = Tokenizer.from_file(path)
        names = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        if any("|" not in x or len(pieces(pa.array([x]))[0]) > 1 for x in names):
            raise ValueError(f"texts can't be cut for a tokenizer with the special tokens {names}")
        # Case and composed characters don't matter to some tokenizers. They need not look for them in plain lower-case text.
        changes = _normalizers(path)
        self._lower = "Lowercase" in changes
        self._plain = None
        if changes and changes <= {"Lowercase", "NFC", "NFD", "NFKC", "NFKD", "one blank"}:
            self._plain = Tokenizer.from_file(path)
            self._plain.normalizer = normalizers.Sequence([])
        self._known: dict[str, int] = {}
        self._ids, self._lengths, self._seen = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep the half that was in most calls, so words that many texts share are encoded once."""
        kept = np.sort(np.argsort(-self._seen, kind="stable")[:REMEMBERED // 2])
        self._ids = self._ids_of(kept)[0]
        pieces = list(self._known)
        self._known = {pieces[k]: n for n, k in enumerate(kept.tolist())}
        self._lengths, self._seen = self._lengths[kept], self._seen[kept] // 2

    def _ids_of(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of these pieces in a row, and where each one's end."""
        length, begin = self._lengths[known], (np.cumsum(self._lengths) - self._lengths)[known]
        end = np.cumsum(length)
        return self._ids[np.repeat(begin - (end - length), length) + np.arange(end[-1] if len(end) else 0)], end

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (uint32), and where each text's ids begin and end. Null counts as empty."""
        parts, first = pieces(texts, self._lower)
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > REMEMBERED:
            self._forget_rare()
        new = [x for x in distinct if x not in self._known]
        if new:
            plain = [x for x in new if PLAIN(x)] if self._plain else []
            others = [x for x in new if not PLAIN(x)] if plain else new
            ids = [e.ids for e in self._plain.encode_batch_fast(plain, add_special_tokens=False)] if plain else []
            ids += [e.ids for e in self._tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            new = plain + others
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32, lengths.sum())])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._seen = np.concatenate([self._seen, np.zeros(len(new), np.int64)])
        place = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))
        self._seen[place] += 1
        ids, end = self._ids_of(place[coded.indices.to_numpy()])
        return ids, np.concatenate([[0], end])[first]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This Python worker's encoder for the file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
