import hashlib
import os
import random
from bisect import bisect_right
from collections import Counter

import numpy as np
import pytest

from fgledger.llm import alignment

from .rows import documents, texts
from .test_token_files import TOKENIZERS, needs_tokenizers

A, B = (os.path.join(TOKENIZERS, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def brute(docs):
    """The result by encoding whole texts and comparing the ranges of all tokens."""
    import sentencepiece
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    to_byte = alignment.byte_values()
    rows, linked = [], []
    for text in docs:
        if not text:
            rows.append((0, 0, 0, 0, ""))
            linked.append([])
            continue
        spelt_a = [(i, bytes(to_byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        spelt_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
        if {b"".join(x for _, x in side) for side in (spelt_a, spelt_b)} != {(" " + text).encode()}:
            rows.append((0, 0, 0, 0, ""))
            linked.append([])
            continue
        at_a, at_b = (np.cumsum([0, *(len(x) for _, x in side)]).tolist() for side in (spelt_a, spelt_b))
        both = sorted(set(at_a) & set(at_b))
        own = [([], []) for _ in both[1:]]
        for n, (side, at) in enumerate(((spelt_a, at_a), (spelt_b, at_b))):
            for (i, _), begin in zip(side, at):
                own[bisect_right(both, begin) - 1][n].append(str(i))
        groups = [",".join(x) + "|" + ",".join(y) for x, y in own]
        pairs, k = [], 0
        for (i, _), s, e in zip(spelt_a, at_a, at_a[1:]):
            while at_b[k + 1] <= s:
                k += 1
            n = k
            while n < len(spelt_b) and at_b[n] < e:
                pairs.append((i, spelt_b[n][0]))
                n += 1
        rows.append((len(spelt_a), len(spelt_b), len(groups), len(pairs), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        linked.append(pairs)
    count = Counter(p for own in linked for p in set(own))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return [(*r[:4], sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own), r[4]) for r, own in zip(rows, linked)]


def found(spark, docs):
    aligned = alignment.align_documents(docs, A, B)
    rows = alignment.link_totals(aligned, alignment.linked_ids(aligned, 32_000)).orderBy("doc_id").collect()
    return [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows]


@needs_tokenizers
@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_that_of_whole_texts(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(alignment, "PAIRS", 300)
    r = random.Random(4)
    parts = ["\n", "\n\n", " ", " ", "  ", "\t", "\r\n", "　", "\xa0", "\x85", " ", "a", "The", "strength", "2024", ".", "'s", '"', "é", "Ünï", "日本", "🎉", "<s>", "<|endoftext|>", "\0"]
    docs = [*texts(), "a ▁ b", *("".join(r.choice(parts) for _ in range(r.randint(1, 12))) for _ in range(100 if small else 3000))]
    docs += docs[5:8]
    assert found(spark, documents(spark, docs)) == brute(docs)


@needs_tokenizers
def test_groups_are_kept_if_asked_for_and_an_empty_table_has_none(spark):
    docs = documents(spark, ["the end", None])
    rows = alignment.align_documents(docs, A, B, keep_groups=True).orderBy("doc_id").collect()
    assert hashlib.sha256(rows[0].groups.encode()).hexdigest() == rows[0].groups_sha256 and rows[1].groups == ""
    assert found(spark, docs.where("false")) == []


def test_pointers_come_to_the_end_of_each_group():
    a, b = np.array([1, 3, 4, 6, 9]), np.array([2, 4, 5, 6, 7, 8, 9])
    assert alignment.group_ends(a, b).tolist() == [2, 2, 2, 3, 4, 2, 2, 3, 3, 4, 4, 4]
