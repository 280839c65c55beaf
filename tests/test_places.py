"""Nearest places and city spellings, against comparing all pairs. All places are made up."""

from __future__ import annotations

import math
import random

import pytest

from vitrine.operators.places import city_spellings, nearest_distance


def km(a, b) -> float:
    (la, na), (lb, nb) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((nb - na) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    anywhere = lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))
    nearby = lambda: (rng.gauss(-23.5, 0.3), rng.gauss(-46.6, 0.3))
    goals = [("art", *anywhere()) for _ in range(30)] + [("toys", *nearby()) for _ in range(60)] + [("toys", -17.0, 179.98), ("lone", 10.0, 10.0)]
    places = [("art", *anywhere()) for _ in range(60)] + [("toys", *nearby()) for _ in range(80)]
    # Across the date line, near both poles, at a goal itself, and of a kind that nobody sells.
    places += [("toys", -17.0, -179.97), ("art", 89.9, 0.0), ("art", -90.0, 12.0), ("lone", 10.0, 10.0), ("lone", -10.0, -170.0), ("none", 1.0, 1.0)]
    schema = "kind string, lat double, lng double"
    got = {tuple(r)[:3]: r.nearest_km for r in nearest_distance(
        spark.createDataFrame(places * 2, schema), spark.createDataFrame(goals, schema), "kind").collect()}
    expected = {p: min(km(p[1:], g[1:]) for g in goals if g[0] == p[0]) for p in places if p[0] != "none"}
    assert got.keys() == expected.keys()
    assert all(got[p] == pytest.approx(expected[p], abs=1e-6) for p in expected)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_spellings_equal_comparing_all_pairs(spark):
    rng = random.Random(7)
    cities = ["são paulo", "rio", "", "a", "ab", "são  paulo", "Sao Paulo", "embu-guaçu", "embu guacu", "😀x", "x"]
    for _ in range(150):
        text = list(rng.choice(cities))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randrange(2)] = rng.choice(["", "a", "ã", "😀", " "])
        cities.append("".join(text))
    rows = [(c, rng.choice(["SP", "RJ"]), rng.choice(["01000", "02000", None])) for c in cities * 2] + [(None, "SP", "1"), ("rio", None, "1")]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in city_spellings(spark.createDataFrame(rows, "city string, state string, postcode string")).collect()}
    known = {}
    for city, state, postcode in rows:
        if city is not None and state is not None:
            known.setdefault((state, city.lower()), []).append(postcode)
    expected = {}
    for (state, a), in_a in known.items():
        for (other, b), in_b in known.items():
            if state == other and a < b and edits(a, b) <= 2:
                expected[state, a, b] = edits(a, b), len(in_a), len(in_b), len((set(in_a) & set(in_b)) - {None})
    assert got == expected and len(expected) > 100
