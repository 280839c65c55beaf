"""Fingerprints of documents as Merkle trees, which tell equality and locate edits.

Paragraphs are cut into passages at sentence ends, or after PASSAGE characters where a
sentence is longer. Runs of passages form sections, which end at passages picked by their
content, so that an insertion doesn't move all later borders. A section's digest is made of
its passages' 64-bit hashes, the root of the sections' digests. Equal texts have equal roots; where roots differ,
only sections with other digests can hold the edit.

A fingerprint is text: the root, then each section as its digest and its passages, such as
``root/digest:passage,passage/digest:passage``. Passages are printed as the last 32 bits of
their hashes, enough to find an edit within a section.

Everything is built from DataFrame functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.shared import NO_ID

PASSAGE = 80
SECTION = 8              # passages in a section, on average
PIECES = r"[^.!?\n]{1,%d}[.!?]*\s?|[.!?]+\s?|\n" % PASSAGE


def passages(text: Column) -> Column:
    """Hashes of a text's passages, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(PIECES), F.lit(0)), lambda p: F.xxhash64(p))


def fingerprint(hashes: Column) -> Column:
    """The Merkle tree of a text's passages, given as their hashes; pass a column, not an expression."""
    n = F.size(hashes)
    ends = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: (i == n) | (F.get(hashes, i - 1) % SECTION == 0))
    starts = F.concat(F.array(F.lit(0)), ends)
    leaves = F.zip_with(F.slice(starts, 1, F.size(ends)), ends, lambda a, b: F.slice(hashes, a + 1, b - a))

    def section(own: Column) -> Column:
        digest = F.md5(F.array_join(own.cast("array<string>"), ",").cast("binary"))
        printed = F.transform(own, lambda h: F.lower(F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0")))
        return F.concat(F.substring(digest, 1, 16), F.lit(":"), F.array_join(printed, ","))

    sections = F.when(n > 0, F.transform(leaves, section)).otherwise(F.array().cast("array<string>"))
    body = F.array_join(sections, "/")
    return F.concat(F.md5(body.cast("binary")), F.lit("/"), body)


def likeness(a: Column, b: Column) -> Column:
    """Share of different passages that two texts, given by their hashes, have in common: 0 to 1."""
    mine, other = F.size(F.array_distinct(a)), F.size(F.array_distinct(b))
    return F.when(a == b, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / F.greatest(mine + other, F.lit(1)))


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the sections of fingerprint ``a`` that ``b`` lacks; none where the roots are equal."""
    def sections(print_: Column) -> Column:
        return F.slice(F.split(print_, "/"), 2, 1 << 30)

    changed = F.filter(F.transform(sections(a), lambda s, i: F.when(~F.array_contains(sections(b), s), i)), lambda i: i.isNotNull())
    return F.when(F.substring(a, 1, 32) == F.substring(b, 1, 32), F.array().cast("array<int>")).otherwise(changed)


def with_next(docs: DataFrame, carried: list[str], rows_per_group: int = 2000, most_groups: int = 20_000) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row with the next higher ``doc_id``; the last row gets the first one's.

    Rows are grouped by ranges of ids that hold about equal numbers of rows. The first row of
    each range also goes to the range before, where it follows the last one. Rows that share
    an id are ordered by the hash of their text.
    """
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"))
    n = ids.count()
    groups = max(1, min(most_groups, n // rows_per_group))
    shares = [k / groups for k in range(groups)]
    found = ids.agg(F.min("id"), F.percentile_approx("id", shares, 10 * groups)).first()
    starts = sorted({found[0] or 0, *(found[1] or [])})
    table = F.lit(starts).cast("array<long>")
    steps = [1 << k for k in range(len(starts).bit_length() - 1, -1, -1)]
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    placed = docs.withColumn("_id", row_id).withColumn("_group", F.aggregate(  # binary search
        F.lit(steps), F.lit(0), lambda at, step: F.when(
            (at + step < len(starts)) & (F.get(table, at + step) <= F.col("_id")), at + step).otherwise(at)))
    before = F.pmod(F.col("_group") - 1, F.lit(len(starts)))
    places = F.when(F.get(table, F.col("_group")) == F.col("_id"), F.array(
        F.struct(F.col("_group").alias("group"), F.lit(False).alias("copy")), F.struct(before.alias("group"), F.lit(True).alias("copy")))
    ).otherwise(F.array(F.struct(F.col("_group").alias("group"), F.lit(False).alias("copy"))))
    order = Window.partitionBy("_at.group").orderBy("_at.copy", "_id", F.xxhash64("text"))
    return (placed.withColumn("_at", F.explode(places))
            .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in carried])
            .where("NOT _at.copy").drop("_id", "_group", "_at"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``docs`` (doc_id, text) and of the same text after an edit.

    The edit replaces the last half of the characters by the first as many of the next
    document, or all of it if it is shorter. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``: how alike the
    text's tree is to the edited text's and to the next document's.

    NULL texts count as empty; two empty texts are alike, an empty and another one aren't.
    Rows without an id come first. A single row is its own next one, and an empty table
    gives no rows. One shuffle of the texts.
    """
    text = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).withColumn("leaves", passages(F.col("text")))
    pairs = with_next(text, ["text", "leaves"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    trees = pairs.select("doc_id", n.cast("long").alias("n_chars"), "leaves", "next_leaves", edited.alias("edited")).select(
        "doc_id", "n_chars", "leaves", "next_leaves", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        passages(F.col("edited")).alias("edited_leaves"))
    return trees.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("leaves")).alias("fingerprint"),
                        fingerprint(F.col("edited_leaves")).alias("edited_fingerprint"),
                        likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
                        likeness(F.col("leaves"), F.col("next_leaves")).alias("near_next"))
