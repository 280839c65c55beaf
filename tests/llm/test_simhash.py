"""Fingerprints and components against brute force."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from vitrine.llm.components import connected_components
from vitrine.llm.simhash import index_positions, links_in_list, near_duplicates, simhash


def plain(text: str | None, n: int = 4) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked) -> dict:
    """Smallest node reached from each, by repeated passes."""
    low = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_every_row_against_brute_force(odd_docs, odd_rows):
    got = near_duplicates(odd_docs).collect()
    assert len(got) == len(odd_rows)
    prints = {r[0]: plain(r[1]) for r in odd_rows}
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in got} == prints
    ids = [i for i in prints if i is not None]
    low = components(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == low
    assert low[20] == 3 and low[23] == 22


def test_nothing(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_index_never_misses_equal_bytes():
    from itertools import combinations
    chosen = index_positions(4, 3)
    assert all(any(set(c) <= set(s) for c in chosen) for s in combinations(range(8), 4))


def test_links_connect_what_brute_force_connects():
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(4)]
    prints = {s for s in seeds}
    for _ in range(150):  # chains of small changes around the seeds
        x = rng.choice(sorted(prints))
        for _ in range(rng.randint(1, 6)):
            x ^= 1 << rng.randrange(64)
        prints.add(x)
    near = lambda a, b: (a ^ b).bit_count() <= 4
    found = {(int(a), int(b)) for x, y in links_in_list(np.array(sorted(prints), np.uint64), 4, 4) for a, b in zip(x, y)}
    assert all(near(a, b) for a, b in found) and len(found) < len(prints)
    assert components(prints, lambda a, b: (a, b) in found or (b, a) in found) == components(prints, near)


def test_fingerprints_of_many_shingles():
    text = " ".join(str(k % 1000) for k in range(60_000))
    assert [int(x) for x in simhash([None, text.encode(), b"one two"], 4)] == [0, plain(text), plain("one two")]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 60)] + [(3, 3)]
    random.Random(1).shuffle(chain)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 60)}
