"""CSV exports and zip archives of CSV exports.

``read_csv`` uses Spark's CSV reader: header row, comma separator, doubled
quotes inside quoted fields and line breaks inside quoted fields. Every column
is read as text unless a schema is given; empty fields become NULL. That reader takes
one task for a whole file whose fields may hold line breaks, so tasks first cut large
ones between records.

``read_archive`` loads each ``.csv`` member of zip archives. Spark has no reader for
these, so tasks unpack the members into CSV files of moderate size first, and the CSV
reader does the rest. Land the tables to Parquet once and query those.

``read_export`` reads one raw table: columns matched by header, missing-value
markers as NULL, and the order of the rows kept in a column where one is wanted.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import uuid
import zipfile
from collections.abc import Iterator
from functools import reduce
from typing import IO
from urllib.parse import quote

import numpy as np
from pyarrow import ArrowInvalid, fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.storage import new_run_dir

# Members are unpacked in Python workers; shipping the functions by value means the
# workers need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Size of the files into which archived CSV members are unpacked and large CSV files are cut.
PIECE_BYTES = 64 << 20

# Size of the blocks in which tasks unpack members.
BLOCK_BYTES = 1 << 20

# Names of compressed files, which can't be cut.
COMPRESSED = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|xz)$"


# Fields that stand for a missing value in exports, besides the empty one.
MISSING_MARKERS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                   "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None, multi_line: bool = True,
             mode: str = "FAILFAST", piece_bytes: int | None = PIECE_BYTES) -> DataFrame:
    """A CSV export with a header; quoted fields may hold commas, quotes and line breaks.

    With ``multi_line``, files over ``piece_bytes`` are first copied to the shared folder in pieces of
    about that size, which many tasks read. Files stay whole, and take one task each, if they are compressed,
    in a store that pyarrow can't open, or have quotes elsewhere than around fields and doubled within,
    or if ``piece_bytes`` is None. Without ``multi_line``, fields can't hold line breaks, and no copy is needed.
    """
    reader = (spark.read.option("header", True).option("multiLine", multi_line)
              .option("quote", '"').option("escape", '"').option("mode", mode)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    whole = reader.csv(path)
    files = _cut_files(spark, path, piece_bytes) if multi_line and piece_bytes else None
    return reader.schema(whole.schema).csv(files) if files else whole


def _cut_files(spark: SparkSession, path: str | list[str], piece_bytes: int) -> list[str] | None:
    """The files at ``path`` in order, large ones replaced by their pieces; None if there is nothing to cut."""
    found = spark.read.format("binaryFile").load(path).select("path", "length").orderBy("path").collect()
    # Folders named column=value add columns, which pieces elsewhere would lack.
    large = {r.path: r.length for r in found if r.length > piece_bytes and "=" not in r.path
             and not re.search(COMPRESSED, r.path) and _can_open(r.path)}
    if not large:
        return None
    run, folder = spark.sparkContext.parallelize, new_run_dir(spark, "cut_files")
    ranges = [(file, start, min(start + piece_bytes, size)) for file, size in large.items() for start in range(0, size, piece_bytes)]
    # Whether a quoted field is open at the start of a range follows from all quotes before it.
    inside, irregular = {(file, 0): False for file in large}, set()
    for (file, start, end), (quotes, regular) in zip(ranges, run(ranges, len(ranges)).map(_quotes).collect()):
        inside[file, end] = inside[file, start] ^ bool(quotes % 2)
        if not regular[inside[file, start]]:
            irregular.add(file)
    numbers = {r.path: n for n, r in enumerate(found)}
    cuts = [(file, (start, inside[file, start]), (end, inside[file, end]), f"{folder}/{numbers[file]:06d}-{start // piece_bytes:06d}.csv")
            for file, start, end in ranges if file not in irregular]
    if not cuts:
        return None
    store, name = _located(folder)
    store.create_dir(name)
    pieces: dict[str, list[str]] = {}
    for (file, *_, piece), has_records in zip(cuts, run(cuts, len(cuts)).map(_copy_records).collect()):
        if has_records:
            pieces.setdefault(file, []).append(piece)
    return [f for r in found for f in pieces.get(r.path, [r.path])]


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path, safe=":/"))


def _can_open(path: str) -> bool:
    try:
        return bool(_located(path))
    except (ArrowInvalid, OSError):
        return False


def _quotes(part: tuple[str, int, int]) -> tuple[int, list[bool]]:
    """The number of quotes in a range of a file, and whether each stands at an end of a field or beside another quote.

    The latter is told for a range that starts outside of quotes and for one that starts inside.
    """
    file, start, end = part
    store, name = _located(file)
    with store.open_input_file(name) as source:
        source.seek(max(start - 1, 0))
        text = source.read(end + 1 - source.tell())
        at_end = source.size() == end
    if start == 0:
        text = b"\n" + (b"\n\n\n" + text[3:] if text.startswith(b"\xef\xbb\xbf") else text)
    data = np.frombuffer(text + b"\n" * at_end, np.uint8)
    at = np.flatnonzero(data[1:-1] == ord('"')) + 1
    opens, closes = (np.isin(data[at + side], list(b',\n\r"')) for side in (-1, 1))
    return len(at), [bool(opens[first::2].all() and closes[1 - first::2].all()) for first in (0, 1)]


def _copy_records(cut: tuple[str, tuple[int, bool], tuple[int, bool], str]) -> bool:
    """Copy the header and the records that follow line ends within a range; tells whether there are any."""
    file, start, end, piece = cut
    store, name = _located(file)
    with store.open_input_file(name) as raw, io.BufferedReader(raw, 1 << 20) as source:
        header = _header_record(source)
        body = source.tell()

        def next_record(place: int, inside: bool) -> int:
            if place < body:
                return body
            source.seek(place)
            while line := source.readline():
                inside ^= bool(line.count(b'"') % 2)
                if not inside:
                    break
            return source.tell()

        first, last = next_record(*start), next_record(*end)
        if first < last:
            source.seek(first)
            target, name = _located(piece)
            with target.open_output_stream(name, compression=None) as out:
                out.write(header)
                out.write(source.read(last - first))
    return first < last


def read_export(spark: SparkSession, path: str, schema: T.StructType, order_column: str | None = None,
                multi_line: bool = False, missing: tuple[str, ...] = MISSING_MARKERS) -> DataFrame:
    """One raw table from a CSV file or a folder of them, with the columns and types of ``schema``.

    Columns are matched by header, and one that the export lacks is an error. Empty fields and
    those that equal a ``missing`` marker are NULL. ``order_column`` isn't read: it becomes a value
    that ascends with the rows, file by file in order of their names.
    """
    texts = read_csv(spark, path, multi_line=multi_line)
    absent = sorted(set(schema.names) - {order_column} - set(texts.columns))
    if absent:
        raise ValueError(f"the export {path} lacks the columns {', '.join(absent)}")
    place = F.struct("_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))

    def value(field: T.StructField):
        if field.name == order_column:
            return place.alias(order_column)
        text = F.col(f"`{field.name}`")
        return F.when(~text.isin("", *missing), text).cast(field.dataType).alias(field.name)

    return texts.select(*map(value, schema.fields))


def write_csv(df: DataFrame, path: str, missing: str = "") -> None:
    """Write ``df`` to a new folder as CSV with a header, every text field quoted, NULL as ``missing``.

    Text is written as it is: surrounding spaces and line breaks are kept.
    """
    (df.write.option("header", True).option("quoteAll", True)
     .option("escape", '"').option("nullValue", missing).option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n").csv(path))


def is_csv_member(name: str) -> bool:
    """Archive members loaded as tables: names ending in '.csv' (case-sensitive)."""
    return name.endswith(".csv")


def _piece(member: IO[bytes], block: bytes, piece_bytes: int) -> Iterator[bytes]:
    """The text from ``block`` on, in blocks, up to the first record's end after ``piece_bytes``: a line break outside quotes."""
    size = quotes = 0
    while block:
        yield block
        size += len(block)
        quotes += np.count_nonzero(np.frombuffer(block, np.uint8) == ord('"'))
        if size < piece_bytes:
            block = member.read(min(BLOCK_BYTES, piece_bytes - size))
        elif quotes % 2 or not block.endswith(b"\n"):
            block = member.readline()
        else:
            break


def _header_record(member: IO[bytes]) -> bytes:
    record = line = member.readline()
    while line and record.count(b'"') % 2:
        line = member.readline()
        record += line
    return record


def _csv_members(archive: str) -> list[tuple[int, str, str]]:
    """The text size, archive and name of each CSV member."""
    files, name = fs.FileSystem.from_uri(archive)
    with files.open_input_file(name) as source, zipfile.ZipFile(source) as zf:
        return [(zf.getinfo(m).file_size, archive, m) for m in zf.namelist() if is_csv_member(m)]


def _unpacked(archive: str, member: str, folder: str, piece_bytes: int) -> tuple[str, str, tuple[str, ...], list[str]]:
    """Unpack a member into files in ``folder``: its name, archive, columns and those files."""
    files, name = fs.FileSystem.from_uri(archive)
    target, root = fs.FileSystem.from_uri(folder)
    with files.open_input_file(name) as source, zipfile.ZipFile(source) as zf, zf.open(member) as raw:
        header = _header_record(raw)
        columns = next(csv.reader([header.decode("utf-8-sig")]), [])
        # Each attempt writes files of its own, so those of a lost task are in nobody's way.
        attempt, found = uuid.uuid4().hex, []
        target.create_dir(f"{root}/{attempt}")
        while block := raw.read(min(BLOCK_BYTES, piece_bytes)):
            found.append(f"{folder}/{attempt}/{len(found):06d}.csv")
            with target.open_output_stream(f"{root}/{attempt}/{len(found) - 1:06d}.csv", compression=None) as out:
                out.write(header if header.endswith(b"\n") else header + b"\n")
                for text in _piece(raw, block, piece_bytes):
                    out.write(text)
    return member, archive, tuple(columns), found


def read_archive(spark: SparkSession, path: str, piece_bytes: int = PIECE_BYTES) -> dict[str, DataFrame]:
    """One all-text DataFrame per '.csv' member of the zip archives at ``path``, by member name.

    Tasks unpack the members to the shared folder first, one each and as a stream, so neither archives nor
    members need to fit in memory. They are cut between records into files of some
    ``piece_bytes``, which Spark's CSV reader then reads in parallel. Columns are matched by the header
    of each archive's member; empty fields are NULL. Members whose names do not end in '.csv'
    (such as 'notes.txt' or 'x.CSV') are ignored. Quotes must stand around fields, and doubled within.
    """
    folder, run = new_run_dir(spark, "unpacked_archives"), spark.sparkContext.parallelize
    # Only paths are read here, not the files' content.
    archives = [r.path for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    members = run(archives, max(len(archives), 1)).flatMap(_csv_members).collect()
    # A member's stream can only be read from its start, so each has a task of its own, and the longest start first.
    members.sort(reverse=True)
    unpacked = run(members, max(len(members), 1)).map(lambda m: _unpacked(*m[1:], folder, piece_bytes)).collect()

    by_header: dict[str, dict[tuple, list[str]]] = {}
    for member, _, header, found in sorted(unpacked):
        by_header.setdefault(member, {}).setdefault(header, []).extend(found)
    return {member: reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                           [_texts(spark, files, header) for header, files in found.items()])
            for member, found in by_header.items()}


def _texts(spark: SparkSession, files: list[str], header: tuple[str, ...]) -> DataFrame:
    """The unpacked files of one header; short records end in NULLs."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
    return read_csv(spark, files, schema, mode="PERMISSIVE", piece_bytes=None) if files else spark.createDataFrame([], schema)
