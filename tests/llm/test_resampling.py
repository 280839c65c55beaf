"""Importance resampling, against counting every word run of every text in turn."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from vitrine.llm import resampling
from vitrine.llm.resampling import resample


def runs(text: str | None) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def one_by_one(rows: list[tuple], target: list[str]) -> dict:
    """n_features, weight, score by row, and the drawn rows in order."""
    s, t = (Counter(b for text in texts for b in runs(text)) for texts in ([r[1] for r in rows], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
    out = []
    for doc_id, text, *_ in rows:
        found = runs(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((doc_id, len(found), weight, score))
    return out


def test_scores_and_draw_equal_counting_one_by_one(spark, odd_docs, odd_rows):
    # Made-up target texts.
    target = ["River stone and river water", "the MORNING paper, the morning light", "", None]
    got = resample(odd_docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()
    expected = one_by_one(odd_rows, target)
    assert sorted((tuple(r)[:4] for r in got), key=repr) == sorted(expected, key=repr)
    # 57 runs make 20 words.
    longer = sorted((r for r in expected if r[1] >= 57), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = sorted((r for r in got if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(longer) * 30 // 100 + 1)) and drawn
    assert [r.doc_id for r in drawn] == [r[0] for r in longer[:len(drawn)]]


@pytest.mark.parametrize("slice_bytes", [1 << 22, 1, 3])
def test_runs_do_not_cross_documents(monkeypatch, slice_bytes):
    monkeypatch.setattr(resampling, "CHUNK_BYTES", slice_bytes)
    hasher = resampling.RunHasher(10_000)
    texts = [b"a b", None, b"", b"c", "É x\x00y z".encode(), b"\xc3\x89"]
    found = sorted((int(d), int(b)) for buckets, docs in hasher.runs(texts) for b, d in zip(buckets, docs))
    assert found == sorted((i, b) for i, t in enumerate(texts) for b in runs((t or b"").decode()))


def test_empty_tables(spark, no_docs, odd_docs):
    assert resample(no_docs, odd_docs).count() == 0
    assert resample(odd_docs, no_docs).where("rank IS NOT NULL").count() == 1
