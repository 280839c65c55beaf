"""Near-duplicate documents by SimHash, found through an index on fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``distance`` bits agree in at least
8 - ``distance`` of their eight bytes. The index lists fingerprints by the values of a
few byte positions, chosen so that any two with enough equal bytes meet in some list.
There their equal positional bytes are tallied, pairs below the guaranteed number are
left out, and the rest are verified bit by bit.

Equal fingerprints are one entry of the index, and a list yields links that connect its
groups, not all pairs, so thousands of copies cost no more than a few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.shared import ROW_KEY, row_key, saved

# Shingles whose bits are counted at once.
CHUNK = 50_000


def simhash(texts: list[bytes | None], words: int) -> np.ndarray:
    """Fingerprints of texts: bits set in over half of the hashes of their ``words``-word shingles."""
    from xxhash import xxh64_intdigest

    hashes, sizes = [], []
    for text in texts:
        found = (text or b"").lower().split()
        joined = b" ".join(found)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        if len(found) > words:
            starts = [0, *(ends[:-words] + 1).tolist()]
            hashes += [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[words - 1:].tolist())]
            sizes.append(len(starts))
        else:
            hashes += [xxh64_intdigest(joined, 42)] * bool(found)
            sizes.append(int(bool(found)))
    counts = np.array(sizes, np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)
    values = np.array(hashes, np.uint64)
    ones = np.zeros((len(texts), 64), np.int64)
    for k in range(0, len(values), CHUNK):
        part, own = values[k:k + CHUNK], owner[k:k + CHUNK]
        first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        bits = np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones[own[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > counts[:, None]).view(">u8").astype(np.uint64)


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """The key, ``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every row."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                prints = simhash(part.column(3).to_pylist(), words).view(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(prints)], names=[*ROW_KEY, "doc_id", "fingerprint"])

    rows = docs.select(*row_key(), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(make, f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, doc_id long, fingerprint long")


def index_positions(equal: int, listed: int) -> list[tuple[int, ...]]:
    """Sets of ``listed`` byte positions of which any ``equal`` positions hold at least one."""
    chosen: list[tuple[int, ...]] = []
    open_sets = set(combinations(range(8), equal))
    while open_sets:
        best = max(combinations(range(8), listed), key=lambda c: sum(set(c) <= set(s) for s in open_sets))
        chosen.append(best)
        open_sets = {s for s in open_sets if not set(best) <= set(s)}
    return chosen


def links_in_list(prints: np.ndarray, equal: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``prints`` which reach each other within the list.

    Starting from one fingerprint, the ones not reached yet are compared with it and leave
    the list when they link, so that each is compared once per step of its group.
    """
    left = np.sort(prints)
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            one = front.pop()
            other = left ^ one
            tally = (other.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = tally >= equal
            near[near] = np.bitwise_count(other[near]) <= distance
            if near.any():
                reached, left = left[near], left[~near]
                yield np.full(len(reached), one), reached
                front += reached.tolist()
                front = [np.uint64(x) for x in front]


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its fingerprint and component.

    Texts are lower-cased (A to Z) and cut at ASCII white space into shingles of ``words``
    words, repeats included; fewer words are one shingle. Rows link when their fingerprints
    differ in at most ``distance`` bits. Returns the row's key, ``doc_id``, ``fingerprint``,
    ``component``, the fingerprint that stands for all that it reaches, and ``component_id``,
    the smallest doc_id among them, itself included. Only ``component`` tells components apart
    where ids are missing or repeat.

    NULL, empty and blank texts have fingerprint zero and link like any other. Rows without
    an id belong to a component but don't name it, unless it has no other. Identical rows
    share their component. An empty table gives no rows.
    """
    equal = 8 - distance
    if equal < 1:
        raise ValueError("a distance of 8 bits or more leaves no byte sure to be equal")
    rows = saved(fingerprints(docs, words))
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    positions = index_positions(equal, max(1, equal - 1))

    def byte(k: int):
        return F.shiftrightunsigned("fingerprint", 8 * k).bitwiseAND(255)

    lists = [F.struct(F.lit(n).alias("list"),
                      sum((F.shiftleft(byte(p), 8 * i) for i, p in enumerate(c)), F.lit(0).cast("long")).alias("bytes"))
             for n, c in enumerate(positions)]
    entries = distinct.select(F.explode(F.array(*lists)).alias("at"), "fingerprint").select("at.*", "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, prints in _sorted_groups(batches):
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(keys)]
            for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                for x, y in links_in_list(prints[a:b], equal, distance):
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)), pa.array(y.view(np.int64))], names=["a", "b"])

    links = (entries.repartition("list", "bytes").sortWithinPartitions("list", "bytes")
             .mapInArrow(link, "a long, b long"))
    parts = connected_components(links)
    # Rows whose fingerprint links to no other are a component by themselves.
    named = (distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    classes = named.join(smallest, "component").select("fingerprint", "component", "component_id")
    return rows.join(classes, "fingerprint").select(*ROW_KEY, "doc_id", "fingerprint", "component", "component_id")


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and fingerprints of sorted batches, such that no key is split between two yields."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        key = batch.column(0).to_numpy().astype(np.int64) << 56 | batch.column(1).to_numpy()
        keys = np.concatenate([keys, key])
        prints = np.concatenate([prints, batch.column(2).to_numpy().view(np.uint64)])
        if len(keys) and keys[0] != keys[-1]:
            cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            yield keys[:cut], prints[:cut]
            keys, prints = keys[cut:], prints[cut:]
    if len(keys):
        yield keys, prints
