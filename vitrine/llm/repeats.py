"""Removing long passages that occur more than once anywhere in a corpus.

Every byte goes that lies in a string of ``length`` bytes which also starts somewhere else.
Sorting all suffixes of a corpus would show these strings side by side, but there are as many
suffixes as bytes. So only some are sorted, picked by content: every window of ``length``
bytes has an anchor, the place in it where ANCHOR bytes have the smallest hash. Equal windows
have equal anchors, so the suffixes that start at anchors, each with the text before it back
to the first window of that anchor, show all repeats.

1. Anchors whose ANCHOR bytes occur only once are left out, by their hashes.
2. Tasks sort the remaining suffixes into runs, front-coded: each entry has the length of the
   prefix shared with the one before and the rest. Equal anchors go to the same partition.
3. Partitions merge their runs with a loser tree that keeps what is known of shared prefixes,
   so no byte known to be equal is compared again. Neighbours in the merged order show how
   far each suffix agrees with others, and with it which windows repeat.
4. The documents lose the bytes that repeated windows cover.

Of a run of windows that occurs more than twice, the first two occurrences are sorted, and
the others follow them.

A line that many documents have gives its anchor a different suffix in each of them. Where an
anchor has more than ``most_sorted`` different runs of windows, they aren't sorted: the hashes
of their windows are counted over the whole cluster, and the windows that occur once stay.
The same goes for anchors that occur more than ``most_gathered`` times. They are found
beforehand by counts that each task sums up, so that their places never meet in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.llm.shared import NO_ID, saved

ANCHOR = 64
SEGMENT = 1 << 20        # bytes whose hashes are worked out at once
RUN = 100_000            # suffixes that a task sorts at once
MOST_SORTED = 2000       # different runs of windows of one anchor that a task compares; some 10 KB each
MOST_GATHERED = 1_000_000  # places of one anchor that a task looks through; 39 bytes each
LEAST_COUNTED = 4        # places of one anchor among BATCH others from which a task reports their number
BATCH = 500_000          # runs of windows that a task holds before it passes them on
KEY = ["_doc", "_check"]
# What becomes of a run of windows: sorted, removed like the two equal ones before it, counted, or not known yet.
SORTED, FOLLOWS, COUNTED, OPEN = range(4)
SPOT = np.dtype([("anchor", "<u8"), ("block", "<u8"), ("doc", "<i8"), ("check", "<i8"), ("at", "<u4"), ("windows", "u1"), ("before", "u1"), ("fate", "u1")])


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, and a random number for each byte."""
    base, size = 0x9E3779B97F4A7C15, SEGMENT + 4096
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down), np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def blocks(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, in texts laid end to end.

    Returns the hash of each anchor, that of the run's bytes, its first window's start, its
    number of windows, and the bytes between that start and the anchor.
    """
    up, down, values = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    hashes = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(data) - ANCHOR + 1])
    # The smallest hash of each window, with its place in the low bits.
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    width, size = length - ANCHOR + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:len(data) - length + 1], least[width - size:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.ones(len(place), bool)
    for end in ends.tolist():
        whole[max(0, end - length + 1):end] = False
    first = whole.copy()
    first[1:] &= (place[1:] != place[:-1]) | ~whole[:-1]
    at = np.flatnonzero(first)
    seen = np.cumsum(whole)
    windows = np.diff(np.append(seen[at], seen[-1] + 1))
    until = at + windows - 1 + length
    return hashes[place[at]], _mixed((sums[until] - sums[at]) * down[at]), at, windows, place[at] - at


def spots(docs: list[tuple[int, int, bytes]], length: int) -> Iterator[np.ndarray]:
    """The ``blocks`` of documents (id, check, text), texts longer than a segment cut with overlap."""
    waiting, size = [], 0

    def work() -> np.ndarray:
        ends = np.cumsum([len(p[3]) for p in waiting])
        anchor, block, at, windows, before = blocks(np.frombuffer(b"".join(p[3] for p in waiting), np.uint8), ends, length)
        own = np.searchsorted(ends, at, side="right")
        out = np.empty(len(at), SPOT)
        out["anchor"], out["block"], out["windows"], out["before"], out["fate"] = anchor, block, windows, before, OPEN
        out["doc"], out["check"] = np.array([p[0] for p in waiting])[own], np.array([p[1] for p in waiting])[own]
        shift = np.array([p[2] - end + len(p[3]) for p, end in zip(waiting, ends.tolist())])
        out["at"] = at + shift[own]
        return out

    step = SEGMENT - length
    for doc, check, text in docs:
        for start in range(0, len(text) - length + 1, step):
            piece = text[start:start + step + length - 1]
            if size + len(piece) > SEGMENT:
                yield work()
                waiting, size = [], 0
            waiting.append((doc, check, start, piece))
            size += len(piece)
    if waiting:
        yield work()


def _packed(spot: np.ndarray) -> np.ndarray:
    """A spot's place in its document and its fate (SORTED, FOLLOWS or COUNTED) as one number."""
    return spot["at"].astype(np.int64) << 18 | spot["windows"].astype(np.int64) << 10 | spot["before"].astype(np.int64) << 2 | spot["fate"]


def _unpacked(x: int) -> tuple[int, int, int, int]:
    return x >> 18, x >> 10 & 255, x >> 2 & 255, x & 3


def batched_spots(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    """The ``spots`` of a task's documents (id, check, text), about BATCH at a time."""
    found, n = [], 0
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            for spot in spots(list(zip(*(c.to_pylist() for c in batch.slice(k, 500).columns))), length):
                found.append(spot)
                n += len(spot)
            if n > BATCH:
                yield np.concatenate(found)
                found, n = [], 0
    if n:
        yield np.concatenate(found)


def settled(spot: np.ndarray, most_sorted: int) -> np.ndarray:
    """Spots in order of anchor and text, each with its fate; a row that occurs over twice counts as two."""
    spot = spot[np.lexsort((spot["at"], spot["check"], spot["doc"], spot["block"], spot["anchor"]))]
    same = (spot["anchor"][1:] == spot["anchor"][:-1]) & (spot["block"][1:] == spot["block"][:-1])
    starts = np.flatnonzero(np.r_[True, spot["anchor"][1:] != spot["anchor"][:-1]])
    different = np.add.reduceat(np.r_[True, ~same], starts, dtype=np.int64)
    spot["fate"] = np.repeat(np.where(different > most_sorted, COUNTED, SORTED), np.diff(np.r_[starts, len(spot)]))
    spot["fate"][2:][same[1:] & same[:-1]] = FOLLOWS
    for column in ("doc", "check", "at"):
        same &= spot[column][1:] == spot[column][:-1]
    return spot[~np.r_[False, False, same[1:] & same[:-1]][:len(spot)]]


def common_anchors(texts: DataFrame, length: int, most_gathered: int) -> np.ndarray:
    """Hashes of the anchors with more than ``most_gathered`` places, of which a corpus has few."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spot in batched_spots(batches, length):
            anchors, n = np.unique(spot["anchor"], return_counts=True)
            often = n >= LEAST_COUNTED
            yield pa.RecordBatch.from_arrays([pa.array(anchors[often].view(np.int64)), pa.array(n[often])], names=["anchor", "n"])

    counts = texts.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return np.array([r[0] for r in counts.where(F.col("n") > most_gathered).collect()], np.int64).view(np.uint64)


def candidates(keyed: DataFrame, length: int, parts: int, most_sorted: int, most_gathered: int) -> DataFrame:
    """Per document key the ``spots`` whose anchors occur again, packed as numbers."""
    texts = keyed.select(*KEY, F.col("text").cast("binary").alias("text")).where(F.octet_length("text") >= length)
    common = common_anchors(texts, length, most_gathered)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spot in batched_spots(batches, length):
            often = np.isin(spot["anchor"], common)
            if often.any():
                spot = np.concatenate([spot[~often], settled(spot[often], 0)])
            # Spots that are settled can go anywhere.
            part = (np.where(spot["fate"] == OPEN, spot["anchor"], spot["block"]) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            spot, part = spot[order], part[order]
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            pieces = [spot[a:b] for a, b in zip(starts, np.r_[starts[1:], len(spot)])]
            # Column by column, ids and places compress well.
            data = [pa.compress(b"".join(np.ascontiguousarray(p[c]).tobytes() for c in SPOT.names), "zstd", asbytes=True) for p in pieces]
            yield pa.RecordBatch.from_arrays([pa.array(part[starts]), pa.array([len(p) for p in pieces], pa.int32()), pa.array(data, pa.binary())],
                                             names=["part", "n", "spots"])

    def out(spot: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(spot), 50_000):
            part = spot[k:k + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part["doc"]), pa.array(part["check"]), pa.array(_packed(part))], names=[*KEY, "spot"])

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for n, data in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                spot, at = np.empty(n, SPOT), 0
                data = pa.decompress(data, n * SPOT.itemsize, "zstd", asbytes=True)
                for c in SPOT.names:
                    spot[c] = np.frombuffer(data, SPOT[c], n, at)
                    at += n * SPOT[c].itemsize
                is_open = spot["fate"] == OPEN
                yield from out(spot[~is_open])
                found.append(spot[is_open])
        if not found:
            return
        spot = np.concatenate(found)
        anchors = np.sort(spot["anchor"])
        repeated = np.unique(anchors[1:][anchors[1:] == anchors[:-1]])
        if not len(repeated):
            return
        near = np.minimum(np.searchsorted(repeated, spot["anchor"]), len(repeated) - 1)
        yield from out(settled(spot[repeated[near] == spot["anchor"]], most_sorted))

    found = (texts.mapInArrow(find, "part int, n int, spots binary").repartition(parts, "part")
             .mapInArrow(again, f"{KEY[0]} long, {KEY[1]} long, spot long"))
    spots_ = found.groupBy(*KEY).agg(F.sort_array(F.collect_list("spot")).alias("_all"))
    # Of rows that repeat in full, tasks may have found the same place many times; two show that it repeats.
    return saved(spots_.select(*KEY, F.filter("_all", lambda s, i: (i < 2) | (s != F.get("_all", i - 2))).alias("_spots")))


def different_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows that start with a document's key, without those that repeat the one before."""
    last = None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:2] != last:
                yield row
            last = row[:2]


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known to be equal."""
    size = min(len(a), len(b))
    other = int.from_bytes(a[known:size], "big") ^ int.from_bytes(b[known:size], "big")
    return size - (other.bit_length() + 7) // 8


class Run:
    """A front-coded sorted run, read entry by entry."""

    def __init__(self, shared: list[int], rests: list[bytes], items: list):
        self.shared, self.rests, self.items = shared, rests, items
        self.at, self.text, self.item = -1, b"", None

    def step(self) -> int:
        """Go on; returns the prefix length shared with the entry before, or -1 at the end."""
        self.at += 1
        if self.at == len(self.rests):
            self.text = None
            return -1
        shared = self.shared[self.at]
        self.text, self.item = self.text[:shared] + self.rests[self.at], self.items[self.at]
        return shared


def merged(runs: list[Run]) -> Iterator[tuple[int, bytes, object]]:
    """All entries in order, each with the prefix length that it shares with the one before.

    A loser tree: every inner node keeps the run that lost there and how far its entry agrees
    with the winner. The run that agrees further with the last entry has the smaller entry;
    only runs that agree equally far are compared, from there on.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    runs = runs + [Run([], [], []) for _ in range(width - len(runs))]
    known = [run.step() for run in runs]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's agreement becomes that with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = runs[a].text, runs[b].text
        shared = shared_prefix(x, y, known[a])
        if shared == len(x) or shared < len(y) and x[shared] < y[shared]:
            known[b] = shared
            return a, b
        known[a] = shared
        return b, a

    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if width > 1 else 0
    while known[best] >= 0:
        run = runs[best]
        yield known[best], run.text, run.item
        known[best] = run.step()
        node = best + width >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def front_coded(entries: list[tuple[bytes, tuple]]) -> tuple[list[int], list[bytes], list[tuple]]:
    """A sorted run of (text, item): shared prefix lengths, rests and items."""
    entries.sort(key=lambda e: e[0])
    shared, rests, last = [], [], b""
    for text, _ in entries:
        n = shared_prefix(last, text, 0)
        shared.append(n)
        rests.append(text[n:])
        last = text
    return shared, rests, [item for _, item in entries]


def repeated_windows(group: list[tuple[int, bytes, int, int]], length: int) -> Iterator[tuple[int, int, int]]:
    """Of suffixes that share an anchor, in order: (entry, first, last) repeated windows.

    An entry is (prefix shared with the one before, text, windows, bytes before the anchor).
    The text has what follows the anchor up to the end of the last window, then what is before
    it, backwards. Neighbours that agree to their ends are copies, whose windows all repeat.
    Two different texts share the windows that lie within what they have in common around the
    anchor. Among more texts, windows are counted, so that the work grows with their number
    and not with that of their pairs.
    """
    different: list[list[int]] = []
    for k, (shared, text, windows, before) in enumerate(group):
        if k and shared == len(text) == len(group[k - 1][1]) and (windows, before) == group[k - 1][2:]:
            different[-1].append(k)
        else:
            different.append([k])
    for same in different:
        if len(same) > 1:
            for k in same:
                yield k, 0, group[k][2] - 1
    if len(different) == 2:
        (_, one, _, before), (shared, other, _, before_other) = (group[same[0]] for same in different)
        right, right_other = len(one) - before, len(other) - before_other
        after = min(shared, right, right_other)
        back = shared_prefix(one[right:], other[right_other:], 0)
        for same in different:
            _, _, windows, before = group[same[0]]
            # Windows that start x bytes before the anchor, x from `length - after` to `back`.
            first, last = max(0, before - back), min(windows - 1, before - length + after)
            if len(same) == 1 and first <= last:
                yield same[0], first, last
    elif len(different) > 2:
        found: list[list[int]] = []
        for same in different:
            _, text, windows, before = group[same[0]]
            right = len(text) - before
            block = text[right:][::-1] + text[:right]
            found.append([hash(block[k:k + length]) for k in range(windows)])
        times = Counter(chain.from_iterable(found))
        for same, own in zip(different, found):
            if len(same) == 1:
                for k, window in enumerate(own):
                    if times[window] > 1:
                        yield same[0], k, k


def single_windows(located: DataFrame, length: int) -> DataFrame:
    """Document key and start (as ``span``, -1 - start) of the COUNTED windows that occur once.

    Counts are summed up where the windows are before they are dealt out, so a window that
    most documents have is one row from each task.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        def out() -> pa.RecordBatch:
            columns = [np.array(c, t).view(np.int64) for c, t in zip(zip(*rows), (np.uint64, *[np.int64] * 4))]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["window", "anchor", "doc", "check", "at"])

        rows: list[tuple] = []
        for doc, check, text, found in different_rows(batches):
            for at, windows, before, fate in map(_unpacked, found):
                if fate == COUNTED:
                    anchor = crc32(text[at + before:at + before + ANCHOR])
                    rows += [(xxh64_intdigest(text[k:k + length]), anchor, doc, check, k) for k in range(at, at + windows)]
                    if len(rows) > 50_000:
                        yield out()
        if rows:
            yield out()

    windows = located.mapInArrow(hashed, "window long, anchor long, doc long, check long, at long")
    # Of a window that occurs once, the smallest values are its own.
    once = windows.groupBy("window", "anchor").agg(F.count(F.lit(1)).alias("n"), *[F.min(c).alias(c) for c in ("doc", "check", "at")]).where("n = 1")
    return once.select(F.col("doc").alias(KEY[0]), F.col("check").alias(KEY[1]), (-1 - F.col("at")).alias("span"))


def repeated_spans(located: DataFrame, length: int, parts: int) -> DataFrame:
    """Document key and ``span`` (start << 32 | end) of what repeated SORTED windows cover."""
    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt: dict[int, list] = {}
        n = 0

        def close() -> pa.RecordBatch:
            rows = []
            for part, entries in dealt.items():
                shared, rests, items = front_coded(entries)
                origins = np.array(items, [("doc", "<i8"), ("check", "<i8"), ("spot", "<i8")])
                lengths = np.array([shared, [len(r) for r in rests]], "<u2")
                rows.append((part, len(items), lengths.tobytes(), pa.compress(b"".join(rests), "zstd", asbytes=True), origins.tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), *[pa.binary()] * 3))],
                                              names=["part", "n", "lengths", "rests", "origins"])

        for doc, check, text, found in different_rows(batches):
            for spot in found:
                at, windows, before, fate = _unpacked(spot)
                if fate == SORTED:
                    anchor = at + before
                    part = crc32(text[anchor:anchor + ANCHOR]) % parts
                    entry = text[anchor:at + windows - 1 + length] + text[at:anchor][::-1]
                    dealt.setdefault(part, []).append((entry, (doc, check, spot)))
                    n += 1
            if n >= RUN:
                yield close()
                dealt.clear()
                n = 0
        if n:
            yield close()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = []
        for batch in batches:
            for _, n, lengths, rests, origins in zip(*(c.to_pylist() for c in batch.columns)):
                shared, sizes = np.frombuffer(lengths, "<u2").reshape(2, n)
                data = pa.decompress(rests, int(sizes.sum()), "zstd", asbytes=True)
                ends = np.cumsum(sizes.astype(np.int64)).tolist()
                items = np.frombuffer(origins, [("doc", "<i8"), ("check", "<i8"), ("spot", "<i8")]).tolist()
                runs.append(Run(shared.tolist(), [data[a:b] for a, b in zip([0, *ends], ends)], items))
        group, items, spans = [], [], []

        def judge() -> None:
            last_k = until = -1
            for k, first, last in repeated_windows(group, length) if len(group) > 1 else ():
                doc, check, spot = items[k]
                start = _unpacked(spot)[0]
                if k == last_k and first == until + 1:
                    spans[-1] = doc, check, spans[-1][2] + last - until
                else:
                    spans.append((doc, check, start + first << 32 | start + last + length))
                last_k, until = k, last

        def out() -> pa.RecordBatch:
            columns = list(zip(*spans)) or [[]] * 3
            spans.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64()))], names=[*KEY, "span"])

        for shared, text, item in merged(runs):
            if shared < ANCHOR:
                judge()
                group.clear()
                items.clear()
                if len(spans) > 50_000:
                    yield out()
            _, windows, before, _ = _unpacked(item[2])
            group.append((shared, text, windows, before))
            items.append(item)
        judge()
        yield out()

    runs = located.mapInArrow(sort_runs, "part int, n int, lengths binary, rests binary, origins binary")
    return runs.repartition(parts, "part").mapInArrow(merge, f"{KEY[0]} long, {KEY[1]} long, span long")


def covered(spots_: list[int] | None, spans: list[int] | None, length: int) -> list[tuple[int, int]]:
    """Maximal runs of removed bytes."""
    found = [(s >> 32, s & 0xFFFFFFFF) for s in spans or () if s >= 0]
    single = {-1 - s for s in spans or () if s < 0}
    for at, windows, _, fate in map(_unpacked, spots_ or ()):
        if fate == FOLLOWS:
            found.append((at, at + windows - 1 + length))
        elif fate == COUNTED:
            found += [(k, k + length) for k in range(at, at + windows) if k not in single]
    out: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, length: int = 200, whole_characters: bool = False,
                   most_sorted: int = MOST_SORTED, most_gathered: int = MOST_GATHERED) -> DataFrame:
    """Every row of ``docs`` (doc_id, text and others) without the bytes of repeated strings.

    Texts are taken as UTF-8. A byte goes if a string of ``length`` bytes that covers it also
    starts anywhere else, in the same text or another; overlapping occurrences count, and
    strings are judged on the input. Returns ``document``, a struct of the row's columns but
    ``text``, with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``spans`` (start
    and end of each run of removed bytes). With ``whole_characters``, runs shrink to character
    borders, so that ``kept`` stays text. ``most_sorted`` and ``most_gathered`` don't change the result,
    only how much of what surrounds a common line one task holds.

    NULL and empty texts, and any under ``length`` bytes, stay as they are. Identical rows
    are repeats of each other. An empty table gives no rows.
    """
    if not ANCHOR < length <= ANCHOR + 254:
        raise ValueError(f"the length must be {ANCHOR + 1} to {ANCHOR + 254} bytes")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias(KEY[0]), F.xxhash64("text").alias(KEY[1]),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = candidates(keyed, length, parts, most_sorted, most_gathered)
    # The same shuffle of the texts serves both joins.
    located = keyed.join(found, KEY, "left")
    texts = located.select(*KEY, "text", "_spots")
    spans = repeated_spans(texts.where("_spots IS NOT NULL"), length, parts)
    counted = F.exists("_spots", lambda s: s.bitwiseAND(3) == COUNTED)
    if not found.where(counted).isEmpty():
        spans = spans.unionByName(single_windows(texts.where(counted), length))
    spans = spans.groupBy(*KEY).agg(F.collect_list("span").alias("_spans"))
    rows = located.join(spans, KEY, "left").select("document", "text", "_spots", "_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                kept, sizes, removed, runs = [], [], [], []
                for text, own, more in zip(*(c.to_pylist() for c in part.columns[1:])):
                    gone = covered(own, more, length)
                    if whole_characters:
                        gone = [s for s in (_whole(text, *s) for s in gone) if s[0] < s[1]]
                    borders = [0, *(x for s in gone for x in s), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
                    sizes.append(len(text))
                    removed.append(len(text) - len(kept[-1]))
                    runs.append([{"start": a, "end": b} for a, b in gone])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["document", "kept", "n_bytes", "n_removed", "spans"])

    result = StructType.fromDDL("kept binary, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>")
    return rows.mapInArrow(cut, StructType([*rows.select("document").schema, *result]))


def _whole(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The characters that lie wholly between two places of a UTF-8 text."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
