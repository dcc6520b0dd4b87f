"""Toxicity scores on texts made up for the tests, with insults in two invented languages."""

import random

from mrrkit.llm.toxicity import toxicity

DOCS, LABELS = "doc_id long, text string, score double, toxic int", "doc_id long, toxic int"


def made_up(n):
    pick = random.Random(1)
    texts, labels = [], []
    for i in range(n):
        words = [pick.choice(["stone", "river", "tall", "and", "you", "house", "grün"]) for _ in range(60)]
        toxic = int(i % 5 == 0)
        if toxic:
            for _ in range(3):
                words[pick.randrange(60)] = pick.choice(["grumblo", "vexxi"]) + pick.choice(["", "so", "ta", "rum"])
        texts.append((i, " ".join(words), 9.0, 7))
        labels.append((i, toxic))
    return texts, labels


def test_held_out_texts_are_told_apart(spark):
    texts, labels = made_up(800)
    odd = [(900, None, 0.0, 0), (901, "", 0.0, 0), (None, "you grumbloso", 0.0, 0), (902, "long " * 50_000, 0.0, 0),
           (902, "long " * 50_000, 0.0, 0)]
    docs = spark.createDataFrame(texts + odd, DOCS)
    known = spark.createDataFrame(labels + [(None, 1), (3, None), (5000, 1), (3, 0)], LABELS)
    rows = toxicity(docs, known).collect()
    assert len(rows) == 805 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    truth = dict(labels)
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(held) > 100
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.97 * len(held)


def test_without_labels_and_without_documents(spark):
    docs, none = spark.createDataFrame([(1, "x", 0.0, 0), (None, None, 0.0, 0)], DOCS), spark.createDataFrame([], LABELS)
    assert [(r.score, r.predicted) for r in toxicity(docs, none).collect()] == [(0.0, 0)] * 2
    assert toxicity(spark.createDataFrame([], DOCS), none).count() == 0
