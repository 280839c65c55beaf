"""Fill-in-the-middle examples, cut from texts kept as seekable compressed frames.

``store_texts`` keeps every text as Zstandard frames that unpack independently, with
the lines, characters and compressed bytes up to each frame's end. So the place of a cut
is found by unpacking only the frame that it falls into, and an example is put together
from compressed frames: whole ones are taken over as they are, and only a cut frame is
packed anew. Reading an example unpacks its frames one after the other.

A text's cuts depend on its id alone, so a rerun makes the same examples.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 16    # of text in a frame
LEVEL = 3                # of compression

# What an example puts in front of its prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

STORED = "doc_id long, has_marker boolean, index binary, frames binary"
EXAMPLES = "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, example binary"


def _mapped(df: DataFrame, schema: str, make_row: Callable[[], Callable[[dict], tuple]]) -> DataFrame:
    """One output row for every row of ``df``; ``make_row`` runs once in each task."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = make_row()
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows = [row(r) for r in batch.slice(k, 500).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
    types = [kinds[column.split()[1]] for column in schema.split(", ")]
    return df.mapInArrow(run, schema)


def _characters(text: bytes) -> int:
    """Code points that start in ``text``: all bytes but those that continue one."""
    return int(np.count_nonzero(np.frombuffer(text, np.int8) >= -64))


class FramedText:
    """A text in frames; ``index`` has the lines, characters and packed bytes up to each frame's end."""

    def __init__(self, index: bytes, frames: bytes):
        self.lines, self.chars, self.ends = np.frombuffer(index, "<i8").reshape(-1, 3).T
        self.frames = frames
        self.unpacked: dict[int, bytes] = {}

    @staticmethod
    def pack(text: bytes, pack: Callable[[bytes], bytes]) -> tuple[bytes, bytes]:
        """The index and the frames of ``text``; a last line without its line break counts too."""
        index, frames, lines, chars, end = [], [], 0, 0, 0
        for start in range(0, len(text), FRAME_BYTES):
            part = text[start:start + FRAME_BYTES]
            frames.append(pack(part))
            lines += part.count(b"\n") + (start + FRAME_BYTES >= len(text) and not text.endswith(b"\n"))
            chars += _characters(part)
            end += len(frames[-1])
            index.append((lines, chars, end))
        return np.array(index, "<i8").tobytes(), b"".join(frames)

    def packed(self, frame: int) -> bytes:
        return self.frames[self.ends[frame - 1] if frame else 0:self.ends[frame]]

    def frame(self, number: int, unpack: Callable[[bytes], bytes]) -> bytes:
        if number not in self.unpacked:
            self.unpacked[number] = unpack(self.packed(number))
        return self.unpacked[number]

    def place(self, lines: int, unpack: Callable[[bytes], bytes]) -> tuple[int, int, int]:
        """Where the first ``lines`` lines end: frame, byte within it, characters up to there."""
        if lines == 0:
            return 0, 0, 0
        number = int(np.searchsorted(self.lines, lines))
        frame = self.frame(number, unpack)
        before_lines, before_chars = (self.lines[number - 1], self.chars[number - 1]) if number else (0, 0)
        breaks = np.flatnonzero(np.frombuffer(frame, np.uint8) == 10)
        nth = int(lines - before_lines) - 1
        end = int(breaks[nth]) + 1 if nth < len(breaks) else len(frame)
        return number, end, int(before_chars) + _characters(frame[:end])

    def between(self, start: tuple, end: tuple, pack, unpack) -> Iterator[bytes]:
        """The text between two places as frames; only frames that a place cuts are packed anew."""
        for number in range(start[0], min(end[0] + 1, len(self.ends))):
            first = start[1] if number == start[0] else 0
            last = end[1] if number == end[0] else None
            if not first and last is None:
                yield self.packed(number)
            elif part := self.frame(number, unpack)[first:last]:
                yield pack(part)


def store_texts(docs: DataFrame, folder: str) -> None:
    """Write the texts of ``docs`` (doc_id, text) to ``folder`` as seekable frames, one row each.

    A NULL text is stored like an empty one, which has no frames. Repeated rows and rows
    without an id are stored like any other; further columns are left out.
    """
    def make_row():
        pack = zstandard.ZstdCompressor(level=LEVEL).compress

        def row(r: dict) -> tuple:
            text = r["text"] or b""
            return r["doc_id"], any(m in text for m in (PREFIX, SUFFIX, MIDDLE)), *FramedText.pack(text, pack)
        return row

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    _mapped(texts, STORED, make_row).write.option("compression", "none").parquet(folder)


def fill_in_middle(stored: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """An example for every text written by ``store_texts``: its prefix, suffix and, last, its middle.

    The text is cut between lines at two places drawn from a hash of ``seed`` and the id. ``rate``
    percent of the texts are rearranged; of these, ``suffix_first`` percent begin with the suffix
    (form 'spm') and the others with the prefix ('psm'). An empty text, and one that contains a
    marker itself, stays as it is ('plain'), with NULL lengths. ``example`` holds Zstandard frames;
    ``read_examples`` gives their text. Rows without an id draw as if their id were an empty text.
    """
    def make_row():
        pack = zstandard.ZstdCompressor(level=LEVEL).compress
        unpack = zstandard.ZstdDecompressor().decompress
        prefix_mark, suffix_mark, middle_mark = map(pack, (PREFIX, SUFFIX, MIDDLE))

        def row(r: dict) -> tuple:
            text = FramedText(r["index"], r["frames"])
            n = int(text.lines[-1]) if len(text.lines) else 0
            name = "" if r["doc_id"] is None else r["doc_id"]
            digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
            first, second, arrange, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
            if n == 0 or r["has_marker"] or arrange % 100 >= rate:
                return r["doc_id"], n, "plain", None, None, r["frames"]
            a, b = (text.place(cut, unpack) for cut in sorted((first % (n + 1), second % (n + 1))))
            whole = (len(text.ends), 0, int(text.chars[-1]))
            prefix, middle, suffix = (b"".join(text.between(*ends, pack, unpack)) for ends in (((0, 0, 0), a), (a, b), (b, whole)))
            form = "spm" if order % 100 < suffix_first else "psm"
            parts = [prefix_mark, prefix, suffix_mark, suffix] if form == "psm" else [suffix_mark, suffix, prefix_mark, prefix]
            return r["doc_id"], n, form, a[2], b[2] - a[2], b"".join([*parts, middle_mark, middle])
        return row

    return _mapped(stored, EXAMPLES, make_row)


def unpacked_frames(frames: bytes) -> Iterator[bytes]:
    """The text of consecutive frames, piece by piece."""
    with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(frames), read_across_frames=True) as reader:
        while part := reader.read(FRAME_BYTES):
            yield part


def restored(example: bytes, form: str) -> list[bytes]:
    """The pieces of the original text, in order, from an example's text and its form alone.

    No text that was rearranged contains a marker, so each marker's first place is the right one.
    """
    if form == "plain":
        return [example]
    rest, middle = example.split(MIDDLE)
    if form == "psm":
        prefix, suffix = rest[len(PREFIX):].split(SUFFIX)
    else:
        suffix, prefix = rest[len(SUFFIX):].split(PREFIX)
    return [prefix, middle, suffix]


def read_examples(examples: DataFrame) -> DataFrame:
    """``doc_id``, ``form`` and the ``text`` of every example."""
    return _mapped(examples.select("doc_id", "form", "example"), "doc_id long, form string, text string",
                   lambda: lambda r: (r["doc_id"], r["form"], b"".join(unpacked_frames(r["example"])).decode()))


def digest_examples(examples: DataFrame) -> DataFrame:
    """The examples' measures with SHA-256 digests of their text and of the text restored from it."""
    def row(r: dict) -> tuple:
        digest, parts = hashlib.sha256(), []
        for part in unpacked_frames(r["example"]):
            digest.update(part)
            parts.append(part)
        original = hashlib.sha256()
        for part in restored(b"".join(parts), r["form"]):
            original.update(part)
        return (r["doc_id"], r["n_lines"], r["form"], r["prefix_chars"], r["middle_chars"], digest.hexdigest(), original.hexdigest())

    return _mapped(examples, "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, "
                             "output_sha256 string, restored_sha256 string", lambda: row)
