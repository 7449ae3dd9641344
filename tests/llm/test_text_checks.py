import re
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from fgledger.llm import decontamination, licences, quality, token_counts

from .rows import documents, prose, texts


def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_benchmark_hits_equal_a_plain_search(spark, block_bytes):
    quoted = " ".join(prose(50, 60).split())
    docs = [*texts(), "Before. " + quoted.upper() + " after", quoted[60:200], "ü " + quoted + " ü " + quoted, "so short an item", "SO short, an item! twice so short an item"]
    items = [("a", quoted), ("b", prose(51, 40)), ("c", "So short -- an item"), ("d", None), ("e", "..."), (None, quoted[:150]), ("a", quoted[100:])]
    bench = spark.createDataFrame(items, "item_id string, text string")
    rows = {r.doc_id: r for r in decontamination.find_benchmark_text(documents(spark, docs), bench, block_bytes=block_bytes).collect()}
    assert len(rows) == len(docs)
    for k, text in enumerate(docs):
        words, hit, found = item_words(text), set(), set()
        for item, own in items:
            own = item_words(own)
            n = min(10, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item or "")
        row = rows[k]
        assert row.n_words == len(words)
        assert {i for x in row.hits for i in range(x["first"], x["last"] + 1)} == hit
        assert sorted(row["items"]) == sorted(found)
        for x in row.hits:
            assert item_words(text[x["start"]:x["end"]]) == words[x["first"]:x["last"] + 1]


def test_benchmark_text_is_removed(spark):
    quoted = " ".join(prose(50, 60).split())
    own = prose(52, 200)
    docs = documents(spark, [own, own[:500] + " " + quoted + " " + own[500:], quoted, None, ""])
    bench = spark.createDataFrame([(1, quoted)], "item_id long, text string")
    left = decontamination.remove_benchmark_text(docs, bench)
    assert left.columns == docs.columns
    rows = {r.doc_id: r.text for r in left.collect()}
    assert set(rows) == {0, 1, 3, 4} and rows[0] == own and rows[3] is None and rows[4] == ""
    assert item_words(rows[1]) == item_words(own[:500] + " " + own[500:])


def test_quality_counts_equal_plain_ones(spark):
    line = "The same line of eight words stands here.\n"
    docs = [*texts(), line * 9, prose(7, 300) + "\nhome | about | news | shop\nhome | about | news | shop\n" + prose(8, 100),
            "\n".join(f"word{k}&&& more### text$$$" for k in range(60)), " \n \na b c a b c\na b c a b c"]
    rows = {r.doc_id: r for r in quality.judge_documents(documents(spark, docs)).collect()}
    assert len(rows) == len(docs)
    for k, text in enumerate(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = rows[k]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    n = len(texts())
    assert not rows[n].kept and rows[n + 1].kept and not rows[n + 2].kept
    assert "home | about" not in rows[n + 1].clean_text


def test_licences_are_found_in_lines_and_blocks(spark):
    mit = dict(reversed(licences.templates()))["MIT"]
    long_mit = max((t for name, t in licences.templates() if name == "MIT"), key=len)
    docs = [*texts(), prose(1, 50) + "\nlicensed under the APACHE license version 2.0\n" + prose(2, 50),
            prose(1, 50) + "\n\n" + long_mit.replace(", ", ",\n") + "\n\n" + prose(2, 50), "It is licensed, he said, under the old rules of the house."]
    rows = {r.doc_id: r.licences for r in licences.find_licences(documents(spark, docs)).collect()}
    n = len(texts())
    assert mit and len(rows) == len(docs) and not any(rows[k] for k in range(n)) and not rows[n + 2]
    assert [x["licence"] for x in rows[n]] == ["Apache-2.0"]
    assert docs[n][rows[n][0]["start"]:rows[n][0]["end"]] == "licensed under the APACHE license version 2.0"
    assert "MIT" in [x["licence"] for x in rows[n + 1]]


def test_licences_are_found_inside_longer_passages():
    known = licences.Templates(licences.templates(), licences.LEAST_DICE)
    find = lambda text: [(x["licence"], text[x["start"]:x["end"]]) for x in known.find(pa.array([text]))[0]]
    inside = "Copyright 2021 Example Ltd. Released under the MIT License. See the LICENSE file for details."
    assert find(inside) == [("MIT", "Released under the MIT License")]
    wrapped = prose(1, 40) + "\nsome words é licensed under the Apache\nLicense, Version 2.0. More words follow\n" + prose(2, 40)
    assert find(wrapped) == [("Apache-2.0", "licensed under the Apache\nLicense, Version 2.0")]
    assert find("It is licensed under the Apache License, Version 1.1, as ever, by all of its authors.") == []
    twice = "Released under the MIT License. " * 2 + "Then some more."
    assert find(twice) == 2 * [("MIT", "Released under the MIT License")]
    for name, text in licences.templates():
        assert [x for x, _ in find(f"{prose(3, 30)} {text} {prose(4, 30)}")] == [name]
    assert {"GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "Unlicense"} <= {name for name, _ in licences.templates()}


def test_token_counts_equal_the_best_cut_of_every_word(spark):
    pieces = {"▁": -4.0, "▁t": -5.1, "▁th": -6.2, "▁the": -3.3, "e": -4.4, "n": -4.5, "en": -5.05, "s": -4.7, "st": -5.3, "t": -4.9, "o": -5.0,
              "a": -5.2, "an": -5.45, "or": -5.6, "r": -5.5, "i": -5.7, "in": -5.9, "l": -6.0, "d": -6.1, "g": -6.3, "b": -6.45, "日本": -7.0}
    unigram = Tokenizer(Unigram([("<unk>", -99.0), *pieces.items()], 0, False))
    lowest = min(pieces.values()) - token_counts.UNKNOWN

    def plain(word):
        best = [(0.0, 0)] + [(-1e9, 0)] * len(word)
        for i in range(1, len(word) + 1):
            size = len(word[i - 1].encode())
            best[i] = (best[i - 1][0] + size * lowest, best[i - 1][1] + size)
            for j in range(max(0, i - 4), i):
                if word[j:i] in pieces and best[j][0] + pieces[word[j:i]] > best[i][0]:
                    best[i] = (best[j][0] + pieces[word[j:i]], best[j][1] + 1)
        return best[-1][1]

    rows = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, texts()), pieces).collect()}
    for k, text in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (rows[k].n_words, rows[k].n_tokens) == (len(words), sum(plain("▁" + w) for w in words))
    for word in ("then", "antorin", "sten", "the"):
        assert plain("▁" + word) == len(unigram.encode("▁" + word).ids)
