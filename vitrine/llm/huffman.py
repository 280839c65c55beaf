"""Token ids as compact files: canonical, length-limited Huffman codes in independent blocks.

The ids of a corpus are very uneven in frequency, so a code fitted to their counts
takes far fewer bits than fixed-width integers. One code serves all files. It is
canonical: the lengths of the codes define it, and they are stored with the files.

A folder of encoded tokens holds two Parquet tables:

* ``code``: ``id``, ``bits`` - the length of each id's code;
* ``pages``: per page of whole documents its ``part`` and ``page`` number, the
  ``first`` id's position within the part, the ``docs`` (doc ids as 64-bit
  integers), their ``sizes``, the ``bits``, and the ``checkpoints``: the bit
  offset of every block of BLOCK ids. Blocks decode independently.

Parts and pages follow ascending doc ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.shared import NO_ID, written
from vitrine.llm.tokens import text_encoder

BLOCK = 128              # ids between two checkpoints
PAGE = 1 << 18           # ids after which a page is closed
PAGES = ("part int, page int, first long, n_tokens long, docs binary, sizes binary, "
         "checkpoints binary, bits binary")


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits, by merging packages; 0 where the count is 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of over {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, levels = np.empty(0), []
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * (len(used) - 1)
    for single in reversed(levels):
        n = int(single[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Code:
    """The canonical code of given lengths: codes ascend by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.width = max(1, int(lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = np.int64(1) << (self.width - self.lengths[order])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (starts >> (self.width - self.lengths[order])).astype(np.uint64)
        # The next `width` bits of a stream tell the id.
        self.table = np.zeros(1 << self.width, np.uint32)
        self.table[:int(spans.sum())] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits of ``ids`` and the bit offset of every block."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        # Each code lies within one 64-bit word or runs over into the next.
        word, room = starts >> 6, 64 - (starts & 63) - sizes
        codes = self.codes[ids]
        out = np.zeros((int(ends[-1]) >> 6) + 2 if len(ids) else 1, np.uint64)
        here = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64),
                        codes >> np.maximum(-room, 0).astype(np.uint64))
        if len(ids):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            out[word[first]] = np.bitwise_or.reduceat(here, first)
            over = np.flatnonzero(room < 0)
            out[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        return out.astype(">u8").tobytes(), starts[::BLOCK].astype("<u8").tobytes()

    def decode(self, bits: bytes, checkpoints: bytes, n: int) -> np.ndarray:
        """``n`` ids; all blocks advance together, one id at a time."""
        data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint64)
        at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
        out = np.zeros((len(at), BLOCK), np.uint32)
        shift, mask = 32 - self.width, (1 << self.width) - 1
        last = n - (len(at) - 1) * BLOCK
        for k in range(BLOCK if len(at) > 1 else n):
            if k == last:
                at = at[:-1]
            byte = at >> 3
            window = data[byte] << np.uint64(32) | data[byte + 1] << np.uint64(24) \
                | data[byte + 2] << np.uint64(16) | data[byte + 3] << np.uint64(8) | data[byte + 4]
            key = (window >> (8 + shift - (at & 7)).astype(np.uint64)).astype(np.int64) & mask
            ids = self.table[key]
            out[:len(at), k] = ids
            at = at + self.lengths[ids]
        return out.reshape(-1)[:n]


def token_table(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, ``end_id`` last, saved in the shared folder.

    Ids take two bytes each where the vocabulary allows it, else four.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        kind = id_type(max(encoder.vocabulary, end_id + 1))
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                ids = [np.frombuffer(encoder(text.as_py()) + end, "<u4").astype(kind).tobytes()
                       for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    ids = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return written(ids.mapInArrow(encode, "doc_id long, ids binary"), "tokens")


def id_type(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str, limit: int = 18) -> None:
    """Encode all texts of ``docs`` (doc_id, text) into ``folder``, in ascending doc_id order.

    A NULL or empty text has ``end_id`` alone. Rows without an id come first; rows that
    repeat an id stay next to each other. An empty table makes empty files. Counts are
    taken over all ids, and codes have at most ``limit`` bits.
    """
    spark = docs.sparkSession
    size = max(text_encoder(tokenizer).vocabulary, end_id + 1)
    kind = id_type(size)
    tokens = token_table(docs, tokenizer, end_id)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                ids = b"".join(batch.column(0).slice(k, 500).to_pylist())
                total += np.bincount(np.frombuffer(ids, kind), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = np.zeros(size, np.int64)
    # At most one row for each id of the vocabulary.
    for row in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row.id] = row.n
    lengths = code_lengths(counts, limit)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id int, bits int") \
        .coalesce(1).write.parquet(f"{folder}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, page, first = Code(lengths), TaskContext.get().partitionId(), 0, 0
        docs, ids, waiting = [], [], 0

        def close():
            sizes = np.array([len(x) for x in ids]) // np.dtype(kind).itemsize
            bits, checkpoints = code.encode(np.frombuffer(b"".join(ids), kind))
            row = [part, page, first, waiting, np.array(docs, "<i8").tobytes(), sizes.astype("<u8").tobytes(), checkpoints, bits]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _PAGE_SCHEMA)], schema=_PAGE_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc_id)
                ids.append(text.as_py())
                waiting += len(ids[-1]) // np.dtype(kind).itemsize
                if waiting >= PAGE:
                    yield close()
                    page, first, waiting = page + 1, first + waiting, 0
                    docs, ids = [], []
        if docs:
            yield close()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(encode, PAGES).write.option("compression", "none").parquet(f"{folder}/pages"))


_PAGE_SCHEMA = pa.schema([("part", pa.int32()), ("page", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
                          ("docs", pa.binary()), ("sizes", pa.binary()), ("checkpoints", pa.binary()), ("bits", pa.binary())])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``folder``: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    Ids come back as little-endian unsigned 32-bit integers.
    """
    pages = spark.read.schema(PAGES).parquet(f"{folder}/pages")
    sizes = {r.id: r.bits for r in spark.read.schema("id int, bits int").parquet(f"{folder}/code").toLocalIterator()}
    lengths = np.zeros(max(sizes, default=0) + 1, np.uint8)
    lengths[list(sizes)] = list(sizes.values())
    # One row for each part; their number is that of the writing job's partitions.
    before, total = {}, 0
    for row in pages.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        before[row.part] = total
        total += row.n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                page = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                ids = code.decode(page["bits"], page["checkpoints"], page["n_tokens"]).astype("<u4").tobytes()
                n = np.frombuffer(page["sizes"], "<u8").astype(np.int64)
                ends = np.cumsum(n)
                docs = np.frombuffer(page["docs"], "<i8")
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs, mask=docs == NO_ID), pa.array(before[page["part"]] + page["first"] + ends - n), pa.array(n),
                    pa.array([ids[4 * (e - m):4 * e] for e, m in zip(ends.tolist(), n.tolist())], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return pages.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
