"""Language identification that fuses the text with what is declared around it.

Four kinds of evidence are combined by Bayes' rule, as sums of log odds:

* the text: hashed byte trigrams under a model of each language;
* the language that the markup (or the table) declares;
* the suffix of the address, such as ``.de``;
* the host: how often its documents read as each language, smoothed towards its address
  suffix's shares and those towards the whole corpus's, so that a host with few
  documents says little and a host with many says much.

One more candidate, UNKNOWN, has every trigram equally likely. It wins where a text reads
like none of the languages, and such documents are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import ROW_KEY, join_lookup, row_key, saved

LANGUAGES = ("en", "de", "fr", "es")
UNKNOWN = "und"
# Address suffixes that speak for a language; others say nothing.
SUFFIX_LANGUAGE = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "uk": "en", "us": "en"}

BUCKETS = 1 << 14        # of hashed trigrams
EVEN = 0.1               # part of a language's model with all trigrams equally likely
DECLARED_TRUST = 0.9     # probability that a declared language is right
SUFFIX_TRUST = 0.7
PSEUDO_DOCS = 20.0       # weight of the level above in a host's and a suffix's shares
UNKNOWN_ODDS = -14.0     # log odds of UNKNOWN before any evidence: a few odd words don't make it
TRIGRAMS_AT_MOST = 60.0  # neighbouring trigrams aren't independent: a text counts as so many at most


def _trigrams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the texts' byte trigrams, and how many each text has."""
    texts = [b" %b " % (t or b"") for t in texts]
    data = np.frombuffer(b"".join(texts) + b"  ", np.uint8).astype(np.uint32)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    lower = np.where(lower < 65, 32, lower)  # digits, punctuation and white space alike
    found = (lower[:-2] * 961 + lower[1:-1] * 31 + lower[2:]) * np.uint32(2654435761) >> np.uint32(18)
    blank = (lower[1:-1] == 32) & ((lower[:-2] == 32) | (lower[2:] == 32))
    sizes = np.array([len(t) for t in texts], np.int64)
    keep = ~blank
    ends = np.cumsum(sizes)
    for back in (1, 2):  # a trigram doesn't run into the next text
        at = ends[sizes >= back] - back
        keep[at] = False
    owner = np.repeat(np.arange(len(texts)), sizes)[keep]
    return found[keep], np.bincount(owner, minlength=len(texts))


def _chunks(batch: pa.RecordBatch, rows: int = 300) -> Iterator[pa.RecordBatch]:
    for k in range(0, batch.num_rows, rows):
        yield batch.slice(k, rows)


def text_model(docs: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log probability of every trigram bucket per language, then for UNKNOWN.

    Counted over all rows that declare one of ``languages``, within the tasks first, so
    that each sends one row per language and the driver gets one per language in all.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for part in _chunks(batch):
                declared = part.column(0).to_pylist()
                for k, language in enumerate(languages):
                    found, _ = _trigrams([t for t, d in zip(part.column(1).to_pylist(), declared) if d == language])
                    total[k] += np.bincount(found, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(languages), pa.array([t.tobytes() for t in total], pa.binary())], names=["language", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, counts in zip(*map(pa.Array.to_pylist, batch.columns)):
                total[language] = total.get(language, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([t.tobytes() for t in total.values()], pa.binary())],
                                         names=["language", "counts"])

    labelled = docs.where(F.col("declared").isin(*languages)).select("declared", F.col("text").cast("binary").alias("text"))
    schema = "language string, counts binary"
    sums = labelled.mapInArrow(count, schema).repartition(len(languages), "language").mapInArrow(add, schema)
    model = np.zeros((len(languages) + 1, BUCKETS))
    for row in sums.collect():
        model[languages.index(row.language)] += np.frombuffer(row.counts, np.int64)
    model /= np.maximum(model.sum(axis=1, keepdims=True), 1)
    # Real texts also have names and loan words: a part of each model is even.
    model = (1 - EVEN) * model + EVEN / BUCKETS
    model[-1] = 1 / BUCKETS
    return np.log(model).astype(np.float32)


def trusted(declared: Column, languages: tuple[str, ...], trust: float) -> Column:
    """Log likelihoods of a declared language; equal for all if it is none of ``languages``."""
    wrong = (1 - trust) / len(languages)
    return F.array(*[F.when(declared.isin(*languages), F.when(declared == x, F.lit(float(np.log(trust)))).otherwise(F.lit(float(np.log(wrong)))))
                     .otherwise(F.lit(0.0)) for x in (*languages, UNKNOWN)])


def identify_languages(docs: DataFrame, declared: Column, host: Column, languages: tuple[str, ...] = LANGUAGES,
                       least: float = 0.5) -> DataFrame:
    """Language of every row of ``docs`` (doc_id, text), with its probability.

    ``declared`` is the language stated with a text, ``host`` where it comes from; an address
    suffix is taken from the host's last dot. Returns the row's key, ``doc_id``,
    ``language``, ``probability`` and ``kept``: false where UNKNOWN wins or no language
    reaches ``least``.

    NULL declarations and hosts say nothing (hosts that are NULL count as one). A NULL, empty
    or letterless text is judged by its declaration and host alone, and rejected, as there is
    nothing to read. Identical rows get the same result; an empty table gives no rows.
    """
    names = (*languages, UNKNOWN)
    rows = docs.select(*row_key(), F.col("doc_id").cast("long").alias("doc_id"), F.lower(declared).alias("declared"),
                       F.lower(host).alias("host"), F.col("text").cast("binary").alias("text"))
    model = text_model(rows, languages)
    broadcast = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers per language

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = broadcast.value
        for batch in batches:
            for part in _chunks(batch):
                found, sizes = _trigrams(part.column(5).to_pylist())
                ends = np.cumsum(sizes)
                sums = np.zeros((part.num_rows, len(names)))
                for k in range(len(names)):
                    running = np.r_[0.0, np.cumsum(table[k][found], dtype=np.float64)]
                    sums[:, k] = running[ends] - running[ends - sizes]
                sums *= np.minimum(1.0, TRIGRAMS_AT_MOST / np.maximum(sizes, 1))[:, None]
                sums[:, -1] += UNKNOWN_ODDS
                yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(sizes), pa.array(list(sums), pa.list_(pa.float64()))],
                                                 names=[*ROW_KEY, "doc_id", "declared", "host", "trigrams", "text_odds"])

    read_rows = saved(rows.mapInArrow(read, f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, doc_id long, declared string, host string, "
                                            "trigrams long, text_odds array<double>"))
    suffix = F.regexp_extract("host", r"\.([a-z]+)$", 1)
    best = F.array_position("text_odds", F.array_max("text_odds")).cast("int") - 1
    seen = [F.sum((best == k).cast("double")).alias(f"n{k}") for k in range(len(names))]
    hosts = read_rows.where("trigrams > 0").groupBy("host").agg(*seen).withColumn("suffix", suffix)

    def shares(counts: list[Column], above: list[Column]) -> list[Column]:
        total = sum(counts, F.lit(PSEUDO_DOCS))
        return [(n + PSEUDO_DOCS * p) / total for n, p in zip(counts, above)]

    k_names = range(len(names))
    everywhere = hosts.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0.0)).alias(f"a{k}") for k in k_names]).first()
    total = sum(everywhere) + len(names)
    by_suffix = hosts.groupBy("suffix").agg(*[F.sum(f"n{k}").alias(f"s{k}") for k in k_names])
    by_suffix = by_suffix.select("suffix", *[c.alias(f"p{k}") for k, c in enumerate(
        shares([F.col(f"s{k}") for k in k_names], [F.lit((n + 1) / total) for n in everywhere]))])
    priors = saved(hosts.join(by_suffix, "suffix", "left")
                   .select("host", F.array(*[F.log(c) for c in shares(
                       [F.col(f"n{k}") for k in k_names],
                       [F.coalesce(F.col(f"p{k}"), F.lit((n + 1) / total)) for k, n in enumerate(everywhere)])]).alias("host_odds")))

    letterless = read_rows.where("trigrams = 0")
    readable = join_lookup(read_rows.where("trigrams > 0"), priors, "host")
    by_address = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGE.items() for x in pair])[suffix]
    evidence = readable.select(
        *ROW_KEY, "doc_id", "text_odds", "host_odds", trusted(F.coalesce("declared", F.lit("")), languages, DECLARED_TRUST).alias("declared_odds"),
        trusted(F.coalesce(by_address, F.lit("")), languages, SUFFIX_TRUST).alias("suffix_odds"))
    odds = F.transform(F.arrays_zip("text_odds", "host_odds", "declared_odds", "suffix_odds"),
                       lambda e: e["text_odds"] + e["host_odds"] + e["declared_odds"] + e["suffix_odds"])
    summed = evidence.select(*ROW_KEY, "doc_id", odds.alias("odds")).withColumn("top", F.array_max("odds"))
    language = F.element_at(F.array(*map(F.lit, names)), F.array_position("odds", F.col("top")).cast("int"))
    probability = 1 / F.aggregate("odds", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    judged = summed.select(*ROW_KEY, "doc_id", language.alias("language"), probability.alias("probability"))
    judged = judged.withColumn("kept", (F.col("language") != UNKNOWN) & (F.col("probability") >= least))
    return judged.unionByName(letterless.select(*ROW_KEY, "doc_id", F.lit(UNKNOWN).alias("language"), F.lit(1.0).alias("probability"),
                                                F.lit(False).alias("kept")))


def page_documents(pages: DataFrame) -> DataFrame:
    """Raw pages as documents: ``doc_id``, ``text`` without markup, ``declared`` language and ``host``."""
    html = F.coalesce("html", F.lit(""))
    body = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    return pages.select(
        F.col("page_id").alias("doc_id"), body.alias("text"),
        F.lower(F.substring(F.regexp_extract(html, r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2})", 1), 1, 2)).alias("declared"),
        F.lower(F.regexp_extract("url", r"(?i)^[a-z]+://([^/:?#]+)", 1)).alias("host"))
