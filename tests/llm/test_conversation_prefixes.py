"""Conversations here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from fgledger.llm import conversation_prefixes, running
from fgledger.llm.conversation_prefixes import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, x string"


def brute(turns, conversations=()):
    """Every node of the trie, worked out turn by turn."""
    own = defaultdict(list)
    for c in conversations:
        own[c] = []
    for c, turn, role, text, *_ in turns:
        if c is not None:
            own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: tuple(x[2:] for x in sorted(t)) for c, t in own.items()}
    members = defaultdict(list)
    for c, t in own.items():
        for d in range(len(t) + 1):
            members[t[:d]].append(c)
    rows = []
    for node, who in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        ends = ",".join(map(str, sorted(c for c in who if own[c] == node)))
        rows.append((min(who), len(node), min(members[node[:-1]]) if node else None, len(who), len(children),
                     sum(all(y[:len(x)] != x or y == x for y in below) for x in below),
                     sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed, n, longest=7):
    r = random.Random(seed)
    return [(c, t if r.random() < 0.97 else None, r.choice(["user", "assistant", None]), r.choice(["", "yes", "no", "señor 日", None]), t, "x")
            for c in range(n) for t in range(r.randint(0, longest))]


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_those_of_plain_code(spark, seed, monkeypatch):
    monkeypatch.setattr(running, "PART_ROWS", 3)
    monkeypatch.setattr(conversation_prefixes, "IDS_SPANNED_LOG2", 3)
    turns = made_up(seed, 60)
    turns += [(100 + k, t, "user", f"turn {t}", 0, "") for k in range(40) for t in range(12 if k else 30)]  # many equal ones, beginning a longer one
    turns += turns[:5] + [(None, 1, "user", "nobody's", 0, "")]
    ids = [*range(62), 500]
    found = prefix_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(i,) for i in ids * 2], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == brute(turns, ids)


def test_conversations_without_turns_and_none_at_all(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hello", 0, "")], SCHEMA)
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == brute([(1, 0, "user", "hello")])
    assert prefix_trie(turns.where("false")).count() == 0
    lone = prefix_trie(turns.where("false"), turns.select("conv_id")).collect()
    assert [tuple(r) for r in lone] == brute([], [1])


def test_places_in_a_group_that_fills_many_ranges(spark):
    rows = spark.createDataFrame([(7, k % 500, f"{k:04}") for k in random.Random(1).sample(range(2000), 2000)], "g long, o long, t string")
    found = sorted(running.numbered(rows, "g", "o", "t").collect(), key=lambda r: r.place)
    assert [r.place for r in found] == list(range(1, 2001))
    assert [(r.o, r.t) for r in found] == sorted((k % 500, f"{k:04}") for k in range(2000))
