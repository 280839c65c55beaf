"""Drawing the documents that look most like a target text collection, by importance resampling.

A document's features are its runs of one to three words, hashed into buckets. The gain
of a bucket tells how much more frequent it is in the target than in the documents. A
document weighs the sum of its features' gains; with random noise added to the weights, the
highest scores are a sample drawn in proportion to how likely the target is to hold them.

Texts are hashed many at a time. They are joined with separators, and one regular
expression finds the words of all. Runs that would cross from one document into the next
are masked out. The hash of a run follows from the CRC-32 sums of its words by table
look-ups in numpy, without building the run's text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.shared import saved

BUCKETS = 10_000
LONGEST_RUN = 3

SEPARATOR = b"\xff"           # occurs in no UTF-8 text
CHUNK_BYTES = 1 << 22         # of text hashed at a time
KNOWN_WORDS = 1_000_000       # beyond this many, known words are forgotten

# ASCII digits and small letters, and all bytes of other characters.
_WORDS = re.compile(rb"\xff|[0-9a-z\x80-\xfe]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xfe]")


class WordSums(dict):
    """Numbers of words by their text, with what it takes to append each word to a run."""

    def __init__(self):
        super().__init__()
        self.forget()

    def forget(self) -> None:
        self.clear()
        self[SEPARATOR] = 0
        self.alone, self.appended, self.shift_of = [0], [0], [0]
        self.shifts, self.tables = {0: 0}, [np.zeros(1024, np.uint32)]

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.alone)
        added = b" " + word
        self.alone.append(zlib.crc32(word))
        self.appended.append(zlib.crc32(added))
        if len(added) not in self.shifts:
            self.shifts[len(added)] = len(self.tables)
            self.tables.append(self._shift(len(added)))
        self.shift_of.append(self.shifts[len(added)])
        return number

    @staticmethod
    def _shift(length: int) -> np.ndarray:
        """What ``length`` more bytes make of each byte of a sum; sums are linear in their start value."""
        zeros = bytes(length)
        nothing = zlib.crc32(zeros)
        return np.array([zlib.crc32(zeros, byte << place) ^ nothing for place in (0, 8, 16, 24) for byte in range(256)], np.uint32)


class RunHasher:
    """Buckets of all word runs of many texts."""

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.known = WordSums()

    def _word_numbers(self, joined: bytes) -> np.ndarray:
        """The words in order, 0 at separators. Works in slices, so that a very long text needs no long list."""
        found, start = [np.zeros(0, np.int64)], 0
        while start < len(joined):
            gap = _GAP.search(joined, start + CHUNK_BYTES)
            stop = gap.start() if gap else len(joined)
            words = _WORDS.findall(joined, start, stop)
            found.append(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
            start = stop
        return np.concatenate(found)

    def runs(self, texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each run length: the runs' buckets and the positions in ``texts`` of their documents."""
        if len(self.known) > KNOWN_WORDS:
            self.known.forget()
        numbers = self._word_numbers(SEPARATOR.join([t or b"" for t in texts]).lower())
        borders = np.flatnonzero(numbers == 0)
        borders -= np.arange(len(borders))
        words = numbers[numbers != 0]
        document = np.searchsorted(borders, np.arange(len(words)), side="right")
        known = self.known
        appended, shift_of = np.array(known.appended, np.uint32), np.array(known.shift_of, np.int64)
        tables = np.concatenate(known.tables)
        sums = np.array(known.alone, np.uint32)[words]
        yield sums % self.buckets, document
        for length in range(2, LONGEST_RUN + 1):
            last = words[length - 1:]
            sums, table = sums[:len(last)], shift_of[last] * 1024
            sums = (tables[table + (sums & 255)] ^ tables[table + 256 + (sums >> 8 & 255)]
                    ^ tables[table + 512 + (sums >> 16 & 255)] ^ tables[table + 768 + (sums >> 24)] ^ appended[last])
            within = document[:len(last)] == document[length - 1:]
            yield sums[within] % self.buckets, document[length - 1:][within]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes | None]]]:
    """Ids and texts of consecutive rows, with some CHUNK_BYTES of text at a time."""
    for batch in batches:
        ids, texts, waiting = [], [], 0
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            waiting += len(texts[-1] or b"")
            if waiting >= CHUNK_BYTES:
                yield ids, texts
                ids, texts, waiting = [], [], 0
        if ids:
            yield ids, texts


def _with_bytes(df: DataFrame, id_column: Column) -> DataFrame:
    return df.select(id_column.cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def bucket_counts(df: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts of ``df``; at most one row per bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = RunHasher(buckets), np.zeros(buckets, np.int64)
        for _, texts in _chunks(batches):
            for found, _ in hasher.runs(texts):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = _with_bytes(df, F.lit(None)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the documents, rounded down.

    Every bucket counts as seen once more than it was.
    """
    n = len(documents)
    all_documents, all_target = float(documents.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.float64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    buckets = len(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher(buckets)
        for ids, texts in _chunks(batches):
            features, weight, words = np.zeros(len(ids), np.int64), np.zeros(len(ids)), None
            for found, document in hasher.runs(texts):
                features += np.bincount(document, minlength=len(ids))
                # Gains are whole numbers, so these sums are exact.
                weight += np.bincount(document, gains[found], minlength=len(ids))
                words = features.copy() if words is None else words
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(words), pa.array(features), pa.array(weight.astype(np.int64))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return _with_bytes(docs, F.col("doc_id")).mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with each row's place in ``order`` as ``place``, from 1; no task sees more than its range of rows."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id holds the number of the partition above the row's place within it.
    ranged = saved(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                   .withColumn("_at", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    starts = (ranged.groupBy("_part").agg(F.count("*").alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (ranged.join(F.broadcast(starts), "_part")
            .withColumn("place", F.col("_before") + within + 1).drop("_part", "_at", "_before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Score all ``docs`` (doc_id, text) by likeness to ``target`` (text) and draw ``percent`` of the longer ones.

    Returns every document with its ``n_features``, ``weight``, ``score`` and, if drawn, its ``rank``.
    Documents of fewer than ``least_words`` words are scored but neither drawn nor counted for the
    share. Equal scores go by doc_id, rows without an id last. The noise depends on ``seed`` and the
    id, so a rerun draws the same documents; rows without an id share theirs, and so do rows that
    repeat one. NULL texts count as empty. An empty target is allowed, as are empty tables.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.log(-F.log((drawn + 0.5) / 4294967296.0)) * -1000.0)
    scored = saved(weigh_documents(docs, gains).withColumn("score", F.col("weight") + noise)
                   .withColumn("long_enough", F.col("n_words") >= least_words))
    draw = scored.where("long_enough").count() * percent // 100
    placed = ranked(scored, F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id"))
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= draw, F.col("place")).alias("rank"))
