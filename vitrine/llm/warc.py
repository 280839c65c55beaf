"""Web archives: WARC files whose records are compressed one by one with a shared dictionary.

Raw pages of one site, and of many, repeat much markup. A Zstandard dictionary built from
the records of an archive holds what they share, so that each record stays small although
it is compressed by itself and can be read by itself. The dictionary leads the archive in a
skippable frame, as the ``.warc.zst`` format has it.

Spark deals the pages out, and each task streams its own archives to the shared folder.
``<folder>/archives`` lists the finished ones. A task that is lost and run again writes new
files, and those of the lost attempt aren't listed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import os
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_BYTES = 1 << 30        # compressed, after which a task begins another archive
DICTIONARY_BYTES = 112_640
SAMPLE_BYTES = 1 << 22         # of an archive's first records, from which its dictionary is built
LEVEL = 3
LEAST_REPEAT = 100             # bytes from which a repeated payload is stored once

_DICTIONARY_FRAME = 0x184D2A5D
_FRAME_START = b"\x28\xb5\x2f\xfd"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"

ARCHIVES = "archive string, records long, bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload binary, "
           "payload_bytes long, payload_digest string")
_RECORD_FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def _record(kind: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *[f"{name}: {value}" for name, value in headers], f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page_uri(page_id: int | None) -> str:
    return f"<{_PAGE}{'' if page_id is None else page_id}>"


def _page_number(uri: str | None) -> int | None:
    number = (uri or "").removeprefix(f"<{_PAGE}").removesuffix(">")
    return int(number) if number else None


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """The response record of a page, or a revisit of page ``first``, which has the same payload.

    Both hold the HTTP headers with the payload's length; only the response has the payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Record-ID", _page_uri(page_id)), ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"),
               ("Content-Type", "application/http; msgtype=response")]
    if url is not None:
        # Addresses stay readable; blanks, control characters and '%' are escaped.
        headers.append(("WARC-Target-URI", quote(url, safe="".join(c for c in map(chr, range(33, 127)) if c != "%"))))
    if first is None:
        return _record("response", headers, http + payload)
    return _record("revisit", [*headers, ("WARC-Refers-To", _page_uri(first)), ("WARC-Profile", _SAME_PAYLOAD)], http)


class ArchiveWriter:
    """One archive. Its first records wait until there are enough to build the dictionary from."""

    def __init__(self, path: str, date: str):
        files, self.path = fs.FileSystem.from_uri(path)
        files.create_dir(os.path.dirname(self.path))
        self.out = files.open_output_stream(self.path, compression=None)
        self.compress = None
        self.waiting: list[bytes] = []
        self.waiting_bytes = self.records = 0
        self.info = _record("warcinfo", [("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", date),
                                         ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")

    def add(self, record: bytes) -> None:
        self.records += 1
        if self.compress:
            self.out.write(self.compress(record))
            return
        self.waiting.append(record)
        self.waiting_bytes += len(record)
        if self.waiting_bytes >= SAMPLE_BYTES:
            self._begin()

    def _begin(self) -> None:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting, k=256, d=8)
        except zstandard.ZstdError:
            # A few records don't make a dictionary; the archive does without.
            dictionary = None
        if dictionary:
            packed = zstandard.compress(dictionary.as_bytes())
            self.out.write(struct.pack("<II", _DICTIONARY_FRAME, len(packed)) + packed)
        self.compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary).compress
        for record in [self.info, *self.waiting]:
            self.out.write(self.compress(record))
        self.waiting = []

    def size(self) -> int:
        return self.out.tell()

    def close(self) -> int:
        if not self.compress:
            self._begin()
        size = self.size()
        self.out.close()
        return size


def write_archives(pages: DataFrame, folder: str, date: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as WARC records to archives in ``folder``.

    The payload is the page's html in UTF-8, nothing for a NULL. Of pages with equal payloads of
    at least LEAST_REPEAT bytes, that with the smallest page_id is stored in full, and the others
    refer to it. Rows that repeat that page's id are stored in full too; a page without an id is
    never referred to. ``date`` is the time of capture (ISO 8601, by default now). An empty table
    gives no archive. Further columns are left out.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    repeated = (rows.where(F.length("payload") >= LEAST_REPEAT).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    # Copies of one page may be a third of all rows, so every digest is spread over several tasks.
    salts = 64
    spread = repeated.select(F.col("digest").alias("_digest"), "first", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(salts)).cast("int"))
    known = salted.join(spread, (F.col("digest") == F.col("_digest")) & (F.col("salt") == F.col("_salt")), "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, name = None, ""

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([writer.records]), pa.array([writer.close()])],
                                              names=["archive", "records", "bytes"])

        for batch in batches:
            for columns in zip(*batch.columns):
                page_id, url, html, digest, first = (c.as_py() for c in columns)
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = ArchiveWriter(f"{folder}/data/{name}", date)
                writer.add(page_record(page_id, url, html, digest, first, date))
                if writer.size() >= archive_bytes:
                    yield closed()
                    writer = None
        if writer:
            yield closed()

    (known.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
     .mapInArrow(write, ARCHIVES).write.parquet(f"{folder}/archives"))


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one archive, one after the other."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as source:
        dictionary = None
        start = source.read(8)
        if start[:4] == struct.pack("<I", _DICTIONARY_FRAME):
            content = source.read(struct.unpack("<I", start[4:])[0])
            if content.startswith(_FRAME_START):
                content = zstandard.decompress(content)
            dictionary = zstandard.ZstdCompressionDict(content)
        else:
            source.seek(0)
        unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
        records = io.BufferedReader(unpacker.stream_reader(source, read_across_frames=True, closefd=False), 1 << 17)
        while records.readline():
            headers = {}
            while line := records.readline().rstrip(b"\r\n"):
                key, value = line.decode().split(": ", 1)
                headers[key] = value
            block = records.read(int(headers["Content-Length"]))
            if records.read(4) != b"\r\n\r\n":
                raise ValueError(f"{path}: a record doesn't end where its length says")
            yield headers, block


def _page_row(headers: dict[str, str], block: bytes) -> tuple:
    http, payload = block.split(b"\r\n\r\n", 1)
    length = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    page_id, kind = _page_number(headers["WARC-Record-ID"]), headers["WARC-Type"]
    if kind == "revisit":
        payload = None
    elif len(payload) != length or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page_id} isn't what was archived")
    return page_id, headers.get("WARC-Target-URI"), kind, _page_number(headers.get("WARC-Refers-To")), payload, length, digest


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All page records of the archives that ``write_archives`` finished in ``folder``.

    A revisit has the length and digest of the whole payload, which is NULL there: page
    ``refers_to`` has it. Addresses come back escaped as in the archive.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _RECORD_FIELDS.types)], schema=_RECORD_FIELDS)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                found, waiting = [], 0
                for headers, block in read_archive(f"{folder}/data/{name}"):
                    if headers["WARC-Type"] == "warcinfo":
                        continue
                    found.append(_page_row(headers, block))
                    waiting += len(block)
                    if len(found) >= 1000 or waiting >= SAMPLE_BYTES:
                        yield rows(found)
                        found, waiting = [], 0
                if found:
                    yield rows(found)

    archives = spark.read.schema(ARCHIVES).parquet(f"{folder}/archives").select("archive")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartitionByRange(parts, "archive").mapInArrow(read, RECORDS)
