"""Stages of the corpus pipeline: each applies one operator to the documents it is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.language import identify_languages
from vitrine.llm.mixing import mix_documents
from vitrine.llm.packing import pack_documents
from vitrine.llm.repeats import remove_repeats
from vitrine.llm.shared import ROW_KEY, keep_rows, saved
from vitrine.llm.simhash import near_duplicates
from vitrine.llm.tokens import word_bpe_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read like none of the languages, or that have nothing to read."""
    found = identify_languages(docs, declared=F.col("lang"), host=F.col("source"))
    return keep_rows(docs, found.where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate component: the one with the smallest id.

    Where several rows have that id, the one with the smallest text hash stays; of rows that
    repeat both id and text, one stays.
    """
    rows = near_duplicates(docs).groupBy("component", *ROW_KEY).agg(F.count("*").alias("times"))
    kept = saved(rows.groupBy("component").agg(F.min(F.struct(*ROW_KEY, "times")).alias("k")).select("k.*"))
    repeated = keep_rows(docs, kept.where("times > 1")).dropDuplicates(["doc_id", "text"])
    return keep_rows(docs, kept.where("times = 1")).unionByName(repeated)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 200 bytes that occur again out of the texts; every document stays."""
    cut = remove_repeats(docs, whole_characters=True)
    text = F.when(F.col("n_bytes") > 0, F.col("kept").cast("string"))
    columns = {c: F.col(f"document.`{c}`") for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents until the sources have their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut all documents into training sequences of 4096 ids."""
    return pack_documents(docs, word_bpe_path(), end_id=2)
