"""Counts against plain Python, and a verdict that follows the rules' agreement."""

from __future__ import annotations

import random
import re
from collections import Counter

from vitrine.llm.quality import judge_quality


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    n = Counter(runs)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({k + j for k, run in enumerate(runs) if n[run] > 1 for j in range(5)}))


def test_counts(spark, odd_docs, odd_rows, no_docs):
    odd = ["a b c d e a b c d e", "x " * 30, "one two\none two\n\n \n one two\n", "a b c d", "#a *b* |", "p q r s t u p q r s t v q r s t u"]
    texts = [r[1] for r in odd_rows] + odd
    df = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([(k, t) for k, t in enumerate(odd)], "doc_id long, text string"))
    got = judge_quality(df).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(tuple(r[c] for c in names) for r in got) == sorted(map(counts, texts))
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert judge_quality(no_docs).count() == 0


def test_verdict(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 8)))
    good = [" ".join(word() + ("." if k % 9 == 8 else "") for k in range(80)) for _ in range(300)]
    junk = [" ".join(word() + rng.choice(["###", "$$$", "|"]) for _ in range(80)) for _ in range(40)]
    rows = [(k, t) for k, t in enumerate(good + junk)]
    kept = {r.doc_id for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()}
    assert kept == set(range(300))
