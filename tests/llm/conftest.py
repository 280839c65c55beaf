"""Small documents tables made up for these tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, shard string"
WORDS = "the of and water river stone light under over green house morning paper window table".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "ing", "ed", "er", ","]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Prose, copies, a near copy, NULLs in every column, blank and very long texts, a repeated row."""
    long = prose(99, 9000)
    rows = [(k, prose(k, 40 + 17 * k), "en", f"s{k % 3}") for k in range(20)]
    rows += [(20, rows[3][1], "en", "s0"), (21, rows[9][1] + " stone.", "en", None), (22, None, None, "s1"),
             (23, "", "en", "s1"), (24, " \n\t ", "en", "s2"), (25, long, "en", "s2"), (26, "Über\u00a0Straße 😀 \u0301x", "de", "s0"),
             (None, "no id here", "en", "s0"), (27, rows[5][1], None, None), (27, rows[5][1], None, None)]
    return [(*r, None, "extra", None) for r in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
