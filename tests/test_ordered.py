"""Range-partitioned operators agree with a brute-force computation, also with one hot group."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vitrine.operators.ordered import exact_quantiles, previous_in_order


def test_previous_in_order_with_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        person = "hot" if i % 3 == 0 else f"p{rnd.randrange(200)}"
        rows.append((person, rnd.randrange(500), f"o{i:05d}"))
    df = spark.createDataFrame(rows, "person string, t int, id string")
    got = {r.id: r.previous_id for r in
           previous_in_order(df, "person", ["t", "id"], ["id"], partitions=16).collect()}
    expected = {}
    by_person: dict[str, list] = {}
    for p, t, i in rows:
        by_person.setdefault(p, []).append((t, i))
    for items in by_person.values():
        items.sort()
        prev = None
        for _, i in items:
            expected[i] = prev
            prev = i
    assert got == expected


@pytest.mark.parametrize("values", [
    [1.0, 2.0, 3.0, 10.0],
    [5.0],
    [7.0] * 400 + [1.0, 2.0, 50.0],
    [float(x) for x in range(1, 1001)] + [3.0] * 500,
])
def test_exact_quantiles_match_numpy(spark, values):
    rows = [("a", v) for v in values] + [("b", v * 2) for v in values] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.prob): r.quantile for r in
           exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], partitions=8).collect()}
    for g, scale in (("a", 1), ("b", 2)):
        arr = np.array(values) * scale
        for q in (0.25, 0.5, 0.75):
            assert got[(g, q)] == pytest.approx(float(np.quantile(arr, q)), rel=1e-12)
