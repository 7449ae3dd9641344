import random

import pyarrow as pa

from fgledger.llm import toxicity

from .rows import ODD, documents, prose


def corpus(first, n):
    """Made-up documents; every third holds words that stand for insults."""
    r, out = random.Random(first), []
    for k in range(first, first + n):
        words = prose(k, 150, vocabulary=3000).split(" ")
        if k % 3 == 0:
            for _ in range(8):
                words.insert(r.randrange(len(words)), r.choice(["grobnik", "Schmarfel", "dumblewort", "wuzzlehead"]))
        out.append(" ".join(words))
    return out


def test_unseen_toxic_documents_score_higher(spark):
    seen, unseen = corpus(0, 240), corpus(3000, 90)
    docs = documents(spark, seen)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 = 0 as int) toxic").union(spark.createDataFrame([(5, None)], "doc_id long, toxic int"))
    model = toxicity.learn_from(docs, labels)
    scores = model.scores(pa.array(unseen))
    right = [(s >= toxicity.TOXIC_SCORE) == (k % 3 == 0) for k, s in enumerate(scores)]
    assert sum(right) >= 0.95 * len(right)
    rows = toxicity.score_documents(documents(spark, ODD), model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.toxicity < toxicity.TOXIC_SCORE for r in rows)
    assert toxicity.score_documents(docs.where("false"), model).count() == 0


def test_learning_without_labels_gives_a_neutral_model(spark):
    docs = documents(spark, ODD)
    model = toxicity.learn_from(docs, docs.selectExpr("doc_id", "cast(null as int) toxic"))
    assert all(0 <= s <= 1 for s in model.scores(pa.array(ODD, pa.string())))
