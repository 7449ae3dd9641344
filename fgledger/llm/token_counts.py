"""Count the tokens that a unigram vocabulary cuts each document into.

The most likely cut of a word is found by going forward over its characters,
and the result up to a character holds for all words that begin alike. So the
distinct words of a slice are put in a trie, each of its nodes is worked out
once, and a word's count is read off at the node where it ends. All nodes of
one depth are worked out at the same time.

Words are what stands between blanks, with the vocabulary's word mark in front.
Characters that the vocabulary lacks count one token for each byte. Documents
without text have no tokens.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from fgledger.llm.flat_text import NOT_SPACE, by_slices, utf8, words

WORD_MARK = "▁"
#: How much less likely than the rarest piece a byte of an unknown character is.
UNKNOWN = 10.0
CHARACTERS = np.int64(1) << 21
SLICE_BYTES = 4 << 20


def ranked_vocabulary(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with log-probabilities by Zipf's law.

    The file gives the order in which pieces were merged, which is roughly that
    of their frequency, but no probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    total = np.log(np.sum(1 / np.arange(1, len(pieces) + 1)))
    return {piece: float(-np.log(k) - total) for k, piece in enumerate(pieces, 1)}


class TokenCounter:
    """A vocabulary as a table of steps: a state is the start of some piece."""

    def __init__(self, vocabulary: dict[str, float]):
        states, steps = {"": 0}, {}
        for piece in vocabulary:
            for k in range(1, len(piece) + 1):
                if piece[:k] not in states:
                    states[piece[:k]] = len(states)
                    steps[states[piece[:k - 1]] * int(CHARACTERS) + ord(piece[k - 1])] = states[piece[:k]]
        self.keys = np.array(sorted(steps), np.int64)
        self.to = np.array([steps[k] for k in self.keys.tolist()], np.int64)
        self.score = np.full(len(states), -np.inf)
        for piece, score in vocabulary.items():
            self.score[states[piece]] = score
        self.unknown = min(vocabulary.values()) - UNKNOWN

    def count(self, distinct: list[str]) -> np.ndarray:
        """Tokens in each of these words, which are in order and all different."""
        n = len(distinct)
        length = np.fromiter(map(len, distinct), np.int64, n)
        letters = np.frombuffer("".join(distinct).encode("utf-32-le"), np.uint32).astype(np.int64)
        begin = np.cumsum(length) - length
        result = np.zeros(n, np.int64)
        # Of every node: the score and number of tokens of its best cut. Node 0 is the root.
        words_left, node_of = np.flatnonzero(length > 0), np.zeros(n, np.int64)
        nodes, depth = 1, 0
        # Pieces under way: the node at which each began, the node it has reached and its state.
        origin, reached, state = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        score, number = np.zeros(1), np.zeros(1, np.int64)
        while len(words_left):
            letter, parent = letters[begin[words_left] + depth], node_of[words_left]
            new = np.append(True, (letter[1:] != letter[:-1]) | (parent[1:] != parent[:-1]))
            node_of[words_left] = nodes + np.cumsum(new) - 1
            letter, parent = letter[new], parent[new]
            count = len(letter)
            # Each piece under way, and one that begins at the parent, tries the step to each child.
            parents = np.unique(parent)
            origin, reached, state = (np.concatenate(x) for x in ((origin, parents), (reached, parents), (state, np.zeros(len(parents), np.int64))))
            order = np.argsort(reached, kind="stable")
            origin, reached, state = origin[order], reached[order], state[order]
            low, high = np.searchsorted(reached, parent), np.searchsorted(reached, parent, side="right")
            child = np.repeat(np.arange(count), high - low)
            at = np.arange(len(child)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[child]
            key = state[at] * CHARACTERS + letter[child]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            good = self.keys[place] == key
            origin, reached, state, child = origin[at][good], child[good] + nodes, self.to[place[good]], child[good]
            # The best cut of a child: an unknown character after its parent's, or a piece that ends here.
            size = 1 + (letter > 0x7F) + (letter > 0x7FF) + (letter > 0xFFFF)
            value, total = score[parent] + size * self.unknown, number[parent] + size
            ends = np.flatnonzero(np.isfinite(self.score[state]))
            if len(ends):
                worth, which = score[origin[ends]] + self.score[state[ends]], child[ends]
                order = np.lexsort((-worth, which))
                first = order[np.append(True, which[order][1:] != which[order][:-1])]
                first = first[worth[first] > value[which[first]]]
                value[which[first]], total[which[first]] = worth[first], number[origin[ends][first]] + 1
            if nodes + count > len(score):
                score, number = (np.concatenate([x, np.zeros(max(len(x), count), x.dtype)]) for x in (score, number))
            score[nodes:nodes + count], number[nodes:nodes + count] = value, total
            nodes, depth = nodes + count, depth + 1
            over = length[words_left] == depth
            result[words_left[over]] = number[node_of[words_left[over]]]
            words_left = words_left[~over]
        return result


def count_tokens(docs: DataFrame, vocabulary: dict[str, float]) -> DataFrame:
    """Each document's ``doc_id`` and its numbers of words and tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(vocabulary))  # as large as the vocabulary

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        found = words(part["text"], NOT_SPACE, lower=False)
        _, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
        data = utf8(part["text"])[0].tobytes()
        distinct = [WORD_MARK + data[a:b].decode() for a, b in zip(found.start[first], found.end[first])]
        order = sorted(range(len(distinct)), key=distinct.__getitem__)
        counts = np.zeros(len(distinct), np.int64)
        counts[order] = shared.value.count([distinct[k] for k in order])
        total = np.append(0, np.cumsum(counts[which]))[found.first]
        return pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(found.first), pa.int64()), pa.array(np.diff(total), pa.int64())],
                                          ["doc_id", "n_words", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        by_slices(run, limit=SLICE_BYTES), "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of words and tokens of all documents."""
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
