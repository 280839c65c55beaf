"""Pages come back from their archives as they went in. All pages are made up."""

from __future__ import annotations

import glob
import hashlib

import zstandard

from vitrine.llm.warc import read_archive, read_archives, write_archives

PAGE = "<html><head><title>{0}</title></head><body class='main'><p>{0} über alles\r\n\r\nWARC/1.1\r\n</p></body></html>"


def page_rows() -> list[tuple]:
    same, short = PAGE.format("same") * 2, "short"
    rows = [(k, f"https://shop.example/{k}?q=a b%20ü\n", PAGE.format(f"page {k}") * (k % 7 + 1)) for k in range(300)]
    rows += [(k, None, same) for k in (907, 905, 911, 905)] + [(None, "https://x.example", same)]
    rows += [(k, "u", short) for k in (920, 921)] + [(930, "u", None), (931, "u", ""), (932, "u", "long " * 400_000)]
    return [(*r, "extra", 7) for r in rows]


def test_round_trip(spark, scratch):
    rows = page_rows()
    # The further columns have names that the operator uses itself.
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string, salt int").repartition(3)
    write_archives(pages, scratch + "/a", date="2024-01-02T03:04:05Z")
    got = read_archives(spark, scratch + "/a").collect()
    assert len(got) == len(rows)
    payload = lambda html: (html or "").encode()
    expected = []
    for page_id, _, html, *_ in rows:
        repeat = html == PAGE.format("same") * 2 and page_id != 905
        expected.append((page_id, "revisit" if repeat else "response", 905 if repeat else None, None if repeat else payload(html),
                         len(payload(html)), hashlib.sha256(payload(html)).hexdigest()))
    found = [(r.page_id, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload), r.payload_bytes, r.payload_digest) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    urls = {r.page_id: r.url for r in got}
    assert urls[7] == "https://shop.example/7?q=a%20b%2520%C3%BC%0A" and urls[905] is None


def test_records_unpack_one_by_one_with_the_dictionary(spark, scratch):
    pages = spark.createDataFrame(page_rows()[:300], "page_id long, url string, html string, a string, b int").coalesce(1)
    write_archives(pages, scratch + "/a")
    (path,) = glob.glob(scratch + "/a/data/*.warc.zst")
    with open(path, "rb") as f:
        content = f.read()
    assert content[:4] == b"\x5d\x2a\x4d\x18"
    size = int.from_bytes(content[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(content[8:8 + size]))
    rest, records = content[8 + size:], 0
    while rest:
        one = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        assert one.decompress(rest).startswith(b"WARC/1.1\r\n")
        rest, records = one.unused_data, records + 1
    assert records == 301 == len(list(read_archive(path)))


def test_a_full_archive_is_followed_by_another(spark, scratch):
    pages = spark.range(7).selectExpr("id AS page_id", "'u' AS url", "repeat(concat('page ', id), 400000) AS html").coalesce(1)
    write_archives(pages, scratch + "/a", archive_bytes=1)
    archives = spark.read.parquet(scratch + "/a/archives").collect()
    assert len(archives) > 1 and sum(r.records for r in archives) == 7
    assert {r.page_id for r in read_archives(spark, scratch + "/a").collect()} == set(range(7))


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/a")
    assert read_archives(spark, scratch + "/a").count() == 0
