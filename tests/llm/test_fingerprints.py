"""Merkle fingerprints: equality, edits, and the document that comes next."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from vitrine.llm.fingerprints import changed_sections, fingerprint, fingerprint_edits, passages, with_next


def test_edits_follow_the_order_of_ids(odd_docs, odd_rows):
    got = fingerprint_edits(odd_docs).collect()
    assert len(got) == len(odd_rows)
    rows = sorted(((r[0], r[1] or "") for r in odd_rows if r[0] is not None))
    rows.insert(0, (None, "no id here"))
    hashes = {}
    for k, (doc_id, text) in enumerate(rows):
        half = len(text) // 2
        edited = text[:len(text) - half] + rows[(k + 1) % len(rows)][1][:half]
        hashes.setdefault(doc_id, set()).add((len(text), hashlib.sha256(edited.encode()).hexdigest()))
    for r in got:
        assert (r.n_chars, r.edited_sha256) in hashes[r.doc_id]
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    texts = dict(rows)
    assert len({r.fingerprint for r in got}) == len({texts[r.doc_id] for r in got})
    long = next(r for r in got if r.doc_id == 25)
    # Its next document is short, so the edited text is half as long.
    assert 0.6 < long.near_edited < 0.7 and long.near_next < 0.1


def test_passages_with_equal_short_hashes_differ_in_the_root(spark):
    # The last 32 bits of these two passages' hashes are the same.
    docs = spark.createDataFrame([(1, "Order 36402 has shipped."), (2, "Order 60074 has shipped.")], "doc_id long, text string")
    one, other = (r.fingerprint.split("/") for r in fingerprint_edits(docs).collect())
    assert one[1].split(":")[1] == other[1].split(":")[1]
    assert one[0] != other[0] and one[1] != other[1]


def test_next_across_groups(spark):
    docs = spark.range(0, 3000, 3).selectExpr("id AS doc_id", "cast(id AS string) AS text").repartition(7)
    got = {r.doc_id: int(r.next_text) for r in with_next(docs, ["text"], rows_per_group=50).collect()}
    assert got == {k: (k + 3) % 3000 for k in range(0, 3000, 3)}


def test_nothing_and_a_single_row(no_docs, spark):
    assert fingerprint_edits(no_docs).count() == 0
    one = fingerprint_edits(spark.createDataFrame([(5, "abcd")], "doc_id long, text string")).first()
    assert one.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and one.near_next == 1


def test_differing_sections_hold_the_edit(spark):
    lines = [f"This is sentence number {k}." for k in range(200)]
    edited = [*lines[:120], "Something else.", *lines[121:]]
    df = spark.createDataFrame([("\n".join(lines), "\n".join(edited))], "a string, b string")
    hashed = df.select(passages(F.col("a")).alias("a"), passages(F.col("b")).alias("b"))
    prints = hashed.select("a", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
    row = prints.select("x", changed_sections(F.col("x"), F.col("y")).alias("changed"), changed_sections(F.col("x"), F.col("x")).alias("none")).first()
    assert row.none == [] and 1 <= len(row.changed) <= 2
    sections = row.x.split("/")[1:]
    first = sum(len(s.split(":")[1].split(",")) for s in sections[:row.changed[0]])
    # A sentence with its line break is one passage.
    assert first <= 120 * (len(",".join(s.split(":")[1] for s in sections).split(",")) / 200) + 1
