"""Targets against a loop that reshares the excess, and the words that the mix takes."""

from __future__ import annotations

from collections import Counter

import pytest

from vitrine.llm.mixing import mix_counts, mix_documents, source_targets


def reshared(sizes: list[int], weights: tuple[int, ...], most: float) -> list[float]:
    w = [weights[k % len(weights)] for k in range(len(sizes))]
    target, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        share = {k: left * w[k] / sum(w[j] for j in free) for k in free}
        over = {k for k in free if share[k] > most * sizes[k]}
        if not over:
            for k in free:
                target[k] = share[k]
            break
        for k in over:
            target[k] = most * sizes[k]
            left -= target[k]
        free -= over
    return target


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1, 100, 1000, 5], [7], [0, 5, 9], [1, 1, 1, 1, 5000], [300, 2, 2, 2, 2, 2]])
def test_targets(spark, sizes):
    rows = [(f"s{k}" if k else "a", n) for k, n in enumerate(sizes)]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, size long"), (1, 2, 3), 3.0).collect()}
    for (source, _), want in zip(rows, reshared(sizes, (1, 2, 3), 3.0)):
        assert got[source] == pytest.approx(want)


def test_taken_words_come_near_targets(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "repeat('w ', cast(1 + pow(id % 97, 2) / 50 AS int)) AS text",
                                         "concat('s', id * id % 5) AS source")
    rows = mix_counts(docs).collect()
    for target in {r.target for r in rows}:
        taken = sum(r["size"] * r.copies for r in rows if r.target == target)
        assert taken == pytest.approx(target, rel=0.01)
    assert max(r.copies for r in rows) <= 3
    assert {(r.doc_id, r.copies) for r in mix_counts(docs.repartition(7)).collect()} == {(r.doc_id, r.copies) for r in rows}


def test_odd_rows_and_the_mix_itself(odd_docs, odd_rows):
    counts = mix_counts(odd_docs).collect()
    assert len(counts) == len(odd_rows)
    assert {r["size"] for r in counts if r.doc_id in (22, 23, 24)} == {0}
    assert {r["size"] for r in counts if r.doc_id == 26} == {3}
    want = Counter()
    for r in counts:
        want[r.doc_id] += r.copies
    mixed = mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +want


def test_nothing(no_docs):
    assert mix_counts(no_docs).count() == 0 and mix_documents(no_docs).count() == 0
