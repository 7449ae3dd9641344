"""Clean documents line by line, then keep those that keep most of their text.

A line fails if it is mostly marks, navigation, shouting or one word over and
over, repeats an earlier line, is a known phrase of web pages, or is a short
scrap without an end mark. A document is kept if the lines that pass hold at
least :data:`LEAST_LEFT` of its words' characters. Documents that are too short
or repeat themselves too much are never kept.

Documents without text have no words and aren't kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fgledger.llm.flat_text import NOT_SPACE, by_slices, mix, sequences, utf8, words

LEAST_LEFT = 0.5
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Words of a line without an end mark under which it counts as a scrap.
SCRAP_WORDS = 5
#: Marks, exclamation marks and repeated neighbours for each word of a line, above which it fails.
MOST_MARKS, MOST_SHOUTS, MOST_NEIGHBOURS = 0.3, 0.3, 0.3
BOILERPLATE = ("all rights reserved|cookie policy|privacy policy|terms of (use|service)|enable javascript|"
               "subscribe to our newsletter|click here|skip to (main )?content|add to cart|log ?in to (comment|reply)")

NOT_BREAK = np.ones(256, bool)
NOT_BREAK[10] = False


def _among(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


SYMBOLS, SHOUT = _among(b"#*$%&|<>"), _among(b"!")
END_MARKS = _among(b".!?:;\"')]}" + bytes(range(0x80, 0x100)))  # other scripts have their own end marks
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, clean_text string")


def _between(marks: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Number of marked places in each range."""
    total = np.append(0, np.cumsum(marks, dtype=np.int64))
    return total[end] - total[start]


def _seen_before(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether an equal hash stands earlier in the same text."""
    key = mix(hashes + mix(text.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    out = np.zeros(len(key), bool)
    out[order[1:]] = key[order[1:]] == key[order[:-1]]
    return out


def _repeated_words(found) -> np.ndarray:
    """Whether each word stands in three words that the text has twice or more."""
    seq = sequences(found.hash, 3)
    at = np.flatnonzero(found.text[:len(seq)] == found.text[2:]) if len(seq) else np.zeros(0, np.int64)
    key = mix(seq[at] + mix(found.text[at].astype(np.uint64)))
    ordered = np.sort(key)
    again = at[np.isin(key, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))]
    out = np.zeros(len(found.hash), bool)
    for k in range(3):
        out[again + k] = True
    return out


def _judge(part: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = utf8(part["text"])
    found = words(part["text"], NOT_SPACE, lower=False)
    lines = words(part["text"], NOT_BREAK, lower=False)
    per_text = lambda each, first: np.diff(np.append(0, np.cumsum(each, dtype=np.int64))[first])
    n_words = np.diff(found.first)
    in_words = NOT_SPACE[data] & ((data & 0xC0) != 0x80)
    word_chars = _between(in_words, offsets[:-1], offsets[1:])

    begin, end = np.searchsorted(found.start, lines.start), np.searchsorted(found.start, lines.end)
    each = end - begin
    again = np.zeros(len(each), bool)
    full = np.flatnonzero(each)
    again[full] = _seen_before(lines.text[full], lines.hash[full])
    neighbours = np.append(False, found.hash[1:] == found.hash[:-1])[:len(found.hash)]
    last = found.end[np.maximum(end, 1) - 1] - 1 if len(found.end) else np.zeros(len(each), np.int64)
    scrap = (each < SCRAP_WORDS) & ~END_MARKS[data[last]] if len(data) else np.zeros(0, bool)
    phrase = np.zeros(len(each), bool)
    likely = pc.fill_null(pc.match_substring_regex(part["text"], BOILERPLATE, ignore_case=True), False).to_numpy(zero_copy_only=False)
    for k in np.flatnonzero(likely[lines.text]):
        phrase[k] = each[k] < 40 and pc.match_substring_regex(pa.scalar(data[lines.start[k]:lines.end[k]].tobytes().decode()), BOILERPLATE, ignore_case=True).as_py()
    fails = (again | scrap | phrase
             | (_between(SYMBOLS[data], lines.start, lines.end) > MOST_MARKS * each)
             | (_between(SHOUT[data], lines.start, lines.end) > np.maximum(1, MOST_SHOUTS * each))
             | (_between(neighbours, begin, end) > np.maximum(1, MOST_NEIGHBOURS * each))) & (each > 0)
    left = per_text(np.where(fails, 0, _between(in_words, lines.start, lines.end)), lines.first)

    repeated = per_text(_repeated_words(found), found.first)
    base_failed = (n_words < LEAST_WORDS) | (100 * repeated > 100 * MOST_REPEATED * n_words)
    kept = ~base_failed & (left >= LEAST_LEFT * word_chars)
    clean = part["text"].to_pylist()
    for t in np.unique(lines.text[fails]):
        a, b = lines.first[t:t + 2]
        clean[t] = "\n".join(data[i:j].tobytes().decode() for i, j, bad in zip(lines.start[a:b], lines.end[a:b], fails[a:b]) if not bad)
    results = [n_words, word_chars, _between(SYMBOLS[data], offsets[:-1], offsets[1:]), per_text(again, lines.first), repeated]
    return pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(x, pa.int64()) for x in results), pa.array(base_failed), pa.array(kept), pa.array(clean, pa.string())],
                                      ["doc_id", *(x.split()[0] for x in RESULT.split(", "))])


def judge_documents(docs: DataFrame) -> DataFrame:
    """Each document's counts, verdict and text without the lines that fail."""
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(by_slices(_judge), "doc_id long, " + RESULT)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Line and repetition counts of all documents, and which of them to keep."""
    return judge_documents(spark.read.parquet(f"{root}/documents.parquet")).drop("clean_text")
