import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fgledger.llm import bins, encoding, packing, simple8b, token_files
from fgledger.session import new_work_dir

from .rows import documents, texts

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def expected(name, end):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts()]


@pytest.mark.parametrize("n", [0, 1, 59, 127, 128, 129, 1000, 4097])
@pytest.mark.parametrize("high", [1, 2, 9, 300, 50_000, 2**30, 2**32])
def test_packed_words_give_the_ids_back(n, high):
    ids = np.random.default_rng(n).integers(0, high, n, dtype=np.uint64).astype(np.uint32)
    words, blocks = simple8b.pack(ids)
    assert np.array_equal(simple8b.unpack(words, blocks, n), ids)


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name, monkeypatch):
    r = random.Random(2)
    parts = ["\n", "\n\n", "\n\n\n\n", " ", "  ", "\t", "\r\n", "\u3000", "\xa0", "\x85", "a", "The", "end", "7", "2024", ".", ",", "(", "'s", '"', "#", "é", "日本", "🎉", "$$$", "×", "÷", "=", "\u0338", "|", "<|endoftext|>", "<", ">", "_", "ß", "Ç", "-"]
    docs = [f"x{gap}{after}" for gap in ("\n", "\n\n", "\n\n\n\n", " \n", "\r\n") for after in ("a", "Then", "7")]
    docs += ["".join(r.choice(parts) for _ in range(r.randint(1, 12))) for _ in range(20_000)]
    path = os.path.join(TOKENIZERS, name)
    monkeypatch.setattr(encoding, "REMEMBERED", 2000)  # some are forgotten on the way
    encoder, parts = encoding.Encoder(path), []
    for at in range(0, len(docs), 4000):
        ids, offsets = encoder.encode(pa.array(docs[at:at + 4000]))
        parts += [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(docs, add_special_tokens=False)]
    wrong = [d for d, own, ids in zip(docs, want, parts, strict=True) if ids != own]
    assert not wrong, wrong[:5]


@needs_tokenizers
def test_token_files_hold_all_documents_in_order(spark):
    path = new_work_dir(spark, "test-token-files")
    token_files.write_token_files(documents(spark, texts()).repartition(5), path, os.path.join(TOKENIZERS, "word_bpe_49k.json"), 1)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    want, start = expected("word_bpe_49k.json", 1), 0
    assert len(rows) == len(want)
    for row, ids in zip(rows, want):
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        start += len(ids)


@needs_tokenizers
def test_packing_puts_every_token_in_one_place(spark):
    docs = documents(spark, texts())
    docs = docs.union(docs.where("doc_id = 20"))  # a repeated row
    rows = packing.pack_documents(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), 2, capacity=64, keep_tokens=True).collect()
    want = expected("byte_bpe_50k.json", 2)
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert len(r.tokens) == 4 * r.length and zlib.crc32(r.tokens) == r.ids_crc32
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for k, ids in enumerate(want):
        own = sorted(by_doc[k], key=lambda r: (r.piece, r.sequence_id))[::2 if k == 20 else 1]
        assert [r.piece for r in own] == list(range(len(own)))
        assert np.frombuffer(b"".join(r.tokens for r in own), "<u4").tolist() == ids
        assert len(own) == -(-len(ids) // 64)
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_packing_an_empty_table_gives_no_rows(spark):
    if TOKENIZERS:
        empty = documents(spark, [""]).where("false")
        assert packing.pack_documents(empty, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), 2).count() == 0


def test_bins_hold_all_items_and_few_are_spare():
    r = np.random.default_rng(4)
    for top, n in ((100, 5000), (60, 900), (7, 50)):
        lengths, counts = np.unique(r.integers(1, top, n), return_counts=True)
        histogram = dict(zip(lengths.tolist(), counts.tolist()))
        got = {}
        plan = bins.fill_bins(histogram, 100, rounds=12)
        for config, times in plan:
            assert sum(k * v for k, v in config) <= 100
            for k, v in config:
                got[k] = got.get(k, 0) + v * times
        assert got == histogram
        least = -(-sum(k * v for k, v in histogram.items()) // 100)
        assert sum(times for _, times in plan) <= 1.01 * least + 1
