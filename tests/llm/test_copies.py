import random
import re

import pytest

import corpus_pipeline
from fgledger.llm import line_dedup, near_copies
from fgledger.llm.components import components

from .rows import documents, prose, texts


def members(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} if words else set()


def edited(text, n, seed):
    """The text with ``n`` of its words replaced."""
    r, words = random.Random(seed), text.split(" ")
    for k in range(n):
        words[r.randrange(len(words))] = f"edit{seed}x{k}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark):
    docs = [*texts(), "One two", "ONE  two", "one two three"]
    for k, n in enumerate((8, 12, 14, 20, 30, 60, 150, 152, 400)):
        own = prose(100 + k, n)
        docs += [own, own.upper(), own + " tail", *(edited(own, e, k * 50 + e) for e in range(1, 7))]
    shared = prose(200, 120)
    docs += [shared + " " + prose(300 + k, 60) for k in range(12)]  # a common passage, but no copies
    sets = [members(t) for t in docs]
    group = list(range(len(docs)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    rows = {r.doc_id: r for r in near_copies.near_copies(documents(spark, docs)).collect()}
    assert len(rows) == len(docs)
    assert [rows[k].n_shingles for k in range(len(docs))] == [len(s) for s in sets]
    assert [rows[k].component_id for k in range(len(docs))] == [root(k) for k in range(len(docs))]


def test_near_copies_of_repeated_rows_and_of_nothing(spark):
    docs = documents(spark, [None, "", "a b c d", "a b c d"])
    rows = near_copies.near_copies(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == sorted(2 * [(0, 0), (1, 1), (2, 2), (3, 2)])
    assert near_copies.near_copies(docs.where("false")).count() == 0


def test_near_copies_of_documents_without_an_id(spark):
    own = " ".join(prose(1, 200).split())
    rows = [(None, own), (7, own), (5, own + " tail"), (None, own + " end"), (9, prose(2, 50))]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 5), (0, 5), (5, 5), (7, 5), (9, 9)]


def test_a_document_with_the_id_of_a_near_copy_stays(spark):
    own, other = " ".join(prose(1, 200).split()), prose(2, 90)
    docs = spark.createDataFrame([(1, own), (2, own + " tail"), (2, other)], "doc_id long, text string")
    assert sorted(corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [(1, own), (2, other)]


@pytest.mark.parametrize("n", [2, 40])
def test_components_of_a_chain_and_a_star(spark, n):
    chain = [(k, k + 1) for k in range(n)]
    star = [(1000, 1000 + k) for k in range(1, n)]
    random.Random(1).shuffle(chain)
    rows = components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert sorted(rows) == sorted([(k, 0) for k in range(n + 1)] + [(1000 + k, 1000) for k in range(n)])


def test_repeated_passages_are_removed_after_the_first(spark):
    line = lambda seed, n: " ".join(prose(seed, n).split()).replace("\n", " ")
    passage = line(1, 60)
    parts = [line(2, 20), line(3, 30), line(4, 25)]
    docs = [line(10, 30) + "\n" + passage + "\n" + line(11, 30),
            line(12, 45) + "\n\n" + passage,
            "\n".join([line(13, 9), *parts, line(14, 50)]),
            "\n".join([line(15, 41), *parts, line(16, 12)]),
            line(17, 10) + "\n" + line(18, 80), line(17, 10) + "\n" + line(19, 80),  # a short line in common
            passage, None, "", "\n \n", passage + "\n" + line(20, 5) + "\n" + passage]
    table = documents(spark, docs)
    found = line_dedup.remove_repeated_lines(table)
    assert found.columns == [*table.columns, "repeated"]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(docs)
    for k in (0, 2, 4, 5, 7, 8, 9):
        assert rows[k].text == docs[k] and rows[k].repeated is None
    assert rows[1].text == docs[1].split("\n")[0] + "\n"
    assert rows[3].text == docs[3].split("\n")[0] + "\n" + docs[3].split("\n")[-1]
    assert rows[6].text == "" and rows[10].repeated == [0, 2]


@pytest.mark.parametrize("sizes", [[4, 12, 25, 45, 70], [3, 7, 20, 100, 250, 400]])
def test_line_removal_finds_every_long_repeat_and_no_short_one(spark, sizes):
    r = random.Random(5)
    pool = [prose(k, r.choice(sizes)).replace("\n", " ").strip() for k in range(60)]
    docs = ["\n".join(r.choice(pool) for _ in range(r.randint(1, 12))) for _ in range(40)]
    rows = {x.doc_id: set(x.repeated or []) for x in line_dedup.remove_repeated_lines(documents(spark, docs)).collect()}
    lines = [[" ".join(x.split()) for x in d.split("\n")] for d in docs]
    for k, own in enumerate(lines):
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                size = sum(len(x.split()) for x in own[a:b])
                earlier = any(lines[j][i:i + b - a] == own[a:b] for j in range(k + 1) for i in range(len(lines[j])) if (j, i) < (k, a))
                if size >= line_dedup.LONGEST and earlier:
                    assert set(range(a, b)) <= rows[k]
        for x in rows[k]:  # each removed line lies in an earlier run that is long enough
            assert any(a <= x < b and sum(len(y.split()) for y in own[a:b]) >= line_dedup.SHORTEST
                       and any(lines[j][i:i + b - a] == own[a:b] for j in range(k + 1) for i in range(len(lines[j])) if (j, i) < (k, a))
                       for a in range(len(own)) for b in range(a + 1, len(own) + 1))


def test_short_lines_behind_a_long_repeated_one_are_removed(spark):
    line = lambda seed, n: prose(seed, n).replace("\n", " ").strip()
    copied = "\n".join([line(1, 360), line(2, 7), line(3, 30)])
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(documents(spark, [copied + "\n" + line(4, 20), copied + "\n" + line(5, 20)])).collect()}
    assert rows[0].repeated is None and rows[1].repeated == [0, 1, 2]


def test_line_removal_of_repeated_rows_and_of_nothing(spark):
    docs = documents(spark, [prose(1, 80), prose(1, 80), None])
    rows = line_dedup.remove_repeated_lines(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted(2 * [(0, prose(1, 80)), (1, ""), (2, "")])
    assert line_dedup.remove_repeated_lines(docs.where("false")).count() == 0
