"""Repeated passages against brute force over all windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vitrine.llm.repeats import KEY, Run, candidates, front_coded, merged, remove_repeats

LENGTH = 100


def brute_force(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    seen: dict[bytes, int] = {}
    for t in texts:
        for s in range(len(t) - length + 1):
            seen[t[s:s + length]] = seen.get(t[s:s + length], 0) + 1
    out = []
    for t in texts:
        spans: list[tuple[int, int]] = []
        for s in range(len(t) - length + 1):
            if seen[t[s:s + length]] > 1:
                if spans and s <= spans[-1][1]:
                    spans[-1] = spans[-1][0], s + length
                else:
                    spans.append((s, s + length))
        out.append(spans)
    return out


def check(df, texts: list[bytes], length: int = LENGTH) -> None:
    want = sorted(zip(texts, brute_force(texts, length)))
    got = []
    for r in df.collect():
        spans = [(s.start, s.end) for s in r.spans]
        assert r.n_removed == sum(b - a for a, b in spans) == r.n_bytes - len(r.kept)
        got.append((r.document.doc_id, spans, r.kept))
    assert len(got) == len(texts)
    by_spans = sorted((spans, len(kept)) for _, spans, kept in got)
    assert by_spans == sorted((spans, len(t) - sum(b - a for a, b in spans)) for t, spans in want)


def test_shared_passages_in_many_contexts(spark):
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [noise(n) for n in (95, 101, 130, 260, 700)]
    texts = [noise(rng.randrange(300)) + rng.choice(passages)[rng.randrange(40):] + noise(rng.randrange(200))
             + rng.choice(passages) + noise(rng.randrange(50)) for _ in range(60)]
    texts += ["x" * 350, "ab" * 200, texts[0], texts[0], texts[1] + texts[2]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    check(remove_repeats(df, LENGTH), [t.encode() for t in texts])


@pytest.mark.parametrize("most_sorted, most_gathered", [(1, 1000), (8, 1000), (2000, 1000), (2000, 20), (8, 3)])
def test_a_common_line_in_many_contexts(spark, most_sorted, most_gathered):
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    line, long = noise(80), noise(115)
    texts = [noise(rng.randrange(150)) + rng.choice([line, line, long]) + noise(rng.randrange(150)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1], texts[2][5:] + noise(20), line + "." + line]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    check(remove_repeats(df, LENGTH, most_sorted=most_sorted, most_gathered=most_gathered), [t.encode() for t in texts])


@pytest.mark.parametrize("most_gathered", [100, 1_000_000])
def test_rows_that_repeat_in_full_share_few_places(spark, most_gathered):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    text = noise(900)
    texts = [text] * 1000 + [noise(50) + text[300:500] + noise(50), noise(400)]
    rows = [(None if t == text else k, t) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    check(remove_repeats(df, LENGTH, most_gathered=most_gathered), [t.encode() for t in texts])
    keyed = df.select(F.coalesce("doc_id", F.lit(-1)).alias(KEY[0]), F.xxhash64("text").alias(KEY[1]), "text")
    places = candidates(keyed, LENGTH, 4, 2000, most_gathered).agg(F.max(F.size("_spots"))).first()[0]
    assert places <= 4 * len(text.encode()) / 10


def test_odd_rows(odd_docs, odd_rows):
    cut = remove_repeats(odd_docs)
    check(cut, [(r[1] or "").encode() for r in odd_rows], 200)
    assert cut.select("document.*").columns == [c for c in odd_docs.columns if c != "text"]


def test_whole_characters(spark):
    shared = "é" * 120
    df = spark.createDataFrame([(1, "a" + shared + "ü"), (2, "ß" + shared + "x")], "doc_id long, text string")
    for r in remove_repeats(df, 101, whole_characters=True).collect():
        r.kept.decode()


def test_texts_without_ids_keep_their_own_places(spark):
    # Spark's 32-bit hash is the same for the first two texts.
    apples, pears = ("".join(f"{k} {fruit}, " for k in range(30)) for fruit in ("apples", "pears"))
    texts = [apples + "31984", pears + "44525", apples + "again"]
    df = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    check(remove_repeats(df), [t.encode() for t in texts], 200)


def test_nothing(no_docs):
    assert remove_repeats(no_docs).count() == 0


def test_length_has_bounds(no_docs):
    with pytest.raises(ValueError, match="length"):
        remove_repeats(no_docs, 20)


@pytest.mark.parametrize("n_runs", [0, 1, 2, 5, 8])
def test_merge_orders_and_counts_shared_prefixes(n_runs):
    rng = random.Random(n_runs)
    words = ["".join(rng.choice("ab") for _ in range(rng.randrange(9))).encode() for _ in range(300)]
    parts = [words[k::n_runs] for k in range(n_runs)]
    runs = [Run(*front_coded([(w, (w,)) for w in p])) for p in parts]
    got = list(merged(runs))
    assert [t for _, t, _ in got] == sorted(words if n_runs else [])
    last = b""
    for shared, text, item in got:
        same = 0
        while same < min(len(last), len(text)) and last[same] == text[same]:
            same += 1
        assert shared == same and item == (text,)
        last = text
