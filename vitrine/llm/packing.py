"""Packing documents into training sequences by harmonic classes.

A document belongs to class k if k documents of its length, but not k + 1, fit in a
sequence. Each sequence of class k takes k documents whole, which fill more than k / (k + 1)
of it. No bin search is needed, so each task packs its own documents without asking others.

The gaps that are left take pieces of a few documents that are cut for it: first the ends of
documents longer than a sequence, then the longest one that waits. What a task has left over
at its end is cut into whole sequences and smaller powers of two, which need no padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from vitrine.llm.tokens import text_encoder

PACKED = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
_NAMES = [c.split()[0] for c in PACKED.split(", ")]

# Smaller gaps stay empty: fewer ids than this teach nothing.
LEAST_PIECE = 16


class HarmonicPacker:
    """Sequences of one task: documents wait by class until a sequence has its number of them."""

    def __init__(self, capacity: int, first_sequence: int):
        if capacity < 1 or capacity & capacity - 1:
            raise ValueError("the sequence length must be a power of two")
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        # Documents to cut, as [doc_id, ids, ids placed so far]; and sequences with a gap, as [sequence, length so far].
        self.cut: deque[list] = deque()
        self.cut_ids = 0
        self.gaps: list[list[int]] = []
        self.packed: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total = len(ids) // 4
        if total > self.capacity:
            whole = total // self.capacity * self.capacity
            for start in range(0, whole, self.capacity):
                self._place(doc_id, ids, start, self.capacity, self._begin(), 0)
            self._cut(doc_id, ids, whole)
        else:
            group = self.waiting.setdefault(self.capacity // total, [])
            group.append((doc_id, ids))
            if len(group) == self.capacity // total:
                self._close(group)
                group.clear()
        self._fill_gaps()
        while self.cut_ids >= self.capacity:
            self._take_from_cut(self._begin(), 0, self.capacity)

    def finish(self) -> None:
        """Place all that still waits: in gaps, then in sequences that are full or a power of two."""
        for group in self.waiting.values():
            for doc_id, ids in group:
                self._cut(doc_id, ids, 0)
        self.waiting.clear()
        self._fill_gaps()
        # Small ones first: a document's last ids then lie in a longer sequence.
        for power in range(self.capacity.bit_length() - 1):
            if self.cut_ids >> power & 1:
                self._take_from_cut(self._begin(), 0, 1 << power)
        while self.cut_ids:
            self._take_from_cut(self._begin(), 0, self.capacity)

    def _begin(self) -> int:
        self.next_sequence += 1
        return self.next_sequence - 1

    def _place(self, doc_id, ids: bytes, start: int, length: int, sequence: int, offset: int) -> None:
        self.packed.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, sequence, offset))

    def _close(self, group: list[tuple]) -> None:
        sequence, offset = self._begin(), 0
        for doc_id, ids in group:
            self._place(doc_id, ids, 0, len(ids) // 4, sequence, offset)
            offset += len(ids) // 4
        if self.capacity - offset >= LEAST_PIECE:
            self.gaps.append([sequence, offset])

    def _cut(self, doc_id, ids: bytes, start: int) -> None:
        if start < len(ids) // 4:
            self.cut.append([doc_id, ids, start])
            self.cut_ids += len(ids) // 4 - start

    def _fill_gaps(self) -> None:
        while self.gaps:
            if not self.cut:
                longest = min((k for k, group in self.waiting.items() if group), default=None)
                if longest is None:
                    return
                self._cut(*self.waiting[longest].pop(), 0)
            sequence, offset = self.gaps.pop()
            taken = self._take_from_cut(sequence, offset, self.capacity - offset)
            if self.capacity - offset - taken >= LEAST_PIECE:
                self.gaps.append([sequence, offset + taken])

    def _take_from_cut(self, sequence: int, offset: int, room: int) -> int:
        """Put up to ``room`` ids of the documents to cut into a sequence; returns how many there were."""
        taken = 0
        while taken < room and self.cut:
            doc_id, ids, start = self.cut[0]
            length = min(room - taken, len(ids) // 4 - start)
            self._place(doc_id, ids, start, length, sequence, offset + taken)
            taken += length
            self.cut[0][2] += length
            if self.cut[0][2] == len(ids) // 4:
                self.cut.popleft()
        self.cut_ids -= taken
        return taken

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.packed)) or [[]] * len(_TYPES)
        self.packed = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], names=_NAMES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pieces of all documents of ``docs`` (doc_id, text) placed in sequences of ``capacity`` ids.

    Returns per piece: ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (all ids of
    the document, ``end_id`` included), ``sequence_id`` and ``offset`` in the sequence.

    A NULL or empty text is a document of ``end_id`` alone. NULL and repeated ids
    are packed as they come, each row by itself; an empty table gives no rows.
    Texts longer than a sequence are cut, never shortened, and so are the few that fill gaps. Sequence ids are unique but leave
    gaps between tasks. One pass over the input, no shuffle.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, encode(text.as_py()) + end)
                if len(packer.packed) >= 10_000:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(pack, PACKED)
