"""Held-out accuracy, with insults that training never saw in that form."""

from __future__ import annotations

import random

from vitrine.llm.toxicity import Scorer, fit, score_toxicity

# Made-up words stand for insults.
STEMS = ["blorgh", "vrankul", "skezzit"]


def corpus(n: int):
    rng = random.Random(2)
    plain = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 9))) for _ in range(800)]
    rows = []
    for k in range(n):
        words = [rng.choice(plain) for _ in range(rng.randint(20, 150))]
        toxic = int(k % 4 == 0)
        for _ in range(3 * toxic):
            # Endings differ between the texts for training and the others.
            words[rng.randrange(len(words))] = rng.choice(STEMS) + rng.choice(["a", "er", "os"] if k < n // 2 else ["ix", "um", "!"])
        rows.append((k, " ".join(words), toxic))
    return rows


def test_unseen_forms_are_found(spark):
    rows = corpus(1200)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, t) for k, _, t in rows[:600]] + [(9999, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    held_out = rows[600:]
    assert sum((scores[k] >= 0.5) == bool(t) for k, _, t in held_out) > 0.95 * len(held_out)


def test_a_word_in_front_changes_no_verdict():
    rows = corpus(600)
    scorer = Scorer(fit([t.encode() for _, t, _ in rows[:400]], [toxic for *_, toxic in rows[:400]]))
    texts = [t.encode() for _, t, _ in rows[400:]]
    assert ((scorer(texts) >= 0.5) == (scorer([b"table " + t for t in texts]) >= 0.5)).all()


def test_odd_rows_and_nothing(spark, odd_docs, odd_rows, no_docs):
    labels = spark.createDataFrame([(k, k % 2) for k in range(27)], "doc_id long, toxic int")
    scores = [r.score for r in score_toxicity(odd_docs, labels).collect()]
    assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
    assert score_toxicity(no_docs, labels).count() == 0
    assert max(r.score for r in score_toxicity(odd_docs, labels.where("toxic = 0")).collect()) < 0.5
