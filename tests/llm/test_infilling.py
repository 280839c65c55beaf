"""Fill-in-the-middle examples, against the same cuts made on plain strings."""

from __future__ import annotations

import hashlib
import re

import pytest
import zstandard

from vitrine.llm import infilling
from vitrine.llm.infilling import STORED, FramedText, digest_examples, fill_in_middle, read_examples, store_texts

# Made-up texts: line breaks of all kinds, one line over several frames, markers inside the text.
LONG_LINE = "ü€😀x" * 40_000
TEXTS = ["a\nb\nc\n", "a\nb\nc", "\n", "\n\n\n", "one line", "x\r\ny\rz", f"first\n{LONG_LINE}\nlast\n", "line\n" * 60_000,
         "ends with <", "has <S> inside\nand more\n", "P>\n<P\n>S>\n", "", None]


def plainly(doc_id, text: str, rate: int = 100) -> tuple:
    """n, form, lengths and example text, by string operations alone."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(lines)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [(k * len(TEXTS) + i, t, "x", "y") for k in range(12) for i, t in enumerate(TEXTS)]
    rows += [(None, "no id\nat all\n", None, None), (5, "a\nb\n", None, None), (5, "a\nb\n", None, None)]
    folder = str(tmp_path_factory.mktemp("framed")) + "/t"
    # The further columns have names that the operator uses itself.
    store_texts(spark.createDataFrame(rows, "doc_id long, text string, frames string, `index` string").repartition(4), folder)
    return rows, spark.read.schema(STORED).parquet(folder)


@pytest.mark.parametrize("rate", [100, 60])
def test_examples_equal_string_operations(stored, rate):
    rows, store = stored
    examples = fill_in_middle(store, rate=rate).cache()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = []
    for doc_id, text, *_ in rows:
        n, form, prefix, middle, example = plainly(doc_id, text, rate)
        expected.append((doc_id, n, form, prefix, middle, sha(example), sha(text or "")))
    got = [tuple(r) for r in digest_examples(examples).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    texts = {(r.doc_id, r.form): r.text for r in read_examples(examples).collect()}
    assert texts[rows[6][0], plainly(*rows[6][:2], rate)[1]] == plainly(*rows[6][:2], rate)[4]
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_only_cut_frames_are_unpacked(monkeypatch):
    monkeypatch.setattr(infilling, "FRAME_BYTES", 100)
    text = b"".join(b"%04d\n" % k for k in range(1000))
    framed, opened = FramedText(*FramedText.pack(text, zstandard.compress)), []

    def unpack(frame: bytes) -> bytes:
        opened.append(frame)
        return zstandard.decompress(frame)

    a, b = framed.place(333, unpack), framed.place(777, unpack)
    middle = b"".join(zstandard.decompress(f) for f in framed.between(a, b, zstandard.compress, unpack))
    assert middle == text[5 * 333:5 * 777] and (a[2], b[2]) == (5 * 333, 5 * 777)
    assert len(framed.ends) == 50 and len(opened) == 2


def test_no_documents(spark, no_docs, scratch):
    store_texts(no_docs, scratch + "/t")
    assert digest_examples(fill_in_middle(spark.read.schema(STORED).parquet(scratch + "/t"))).count() == 0
