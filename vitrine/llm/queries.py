"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.fingerprints import fingerprint_edits
from vitrine.llm.huffman import read_tokens, write_tokens
from vitrine.llm.infilling import STORED, digest_examples, fill_in_middle, store_texts
from vitrine.llm.language import identify_languages, page_documents
from vitrine.llm.mixing import mix_counts
from vitrine.llm.packing import pack_documents
from vitrine.llm.quality import judge_quality
from vitrine.llm.repeats import remove_repeats
from vitrine.llm.resampling import resample
from vitrine.llm.sharding import shard_documents
from vitrine.llm.shared import documents
from vitrine.llm.simhash import near_duplicates
from vitrine.llm.tokens import word_bpe_path
from vitrine.llm.toxicity import score_toxicity
from vitrine.llm.warc import read_archives, write_archives
from vitrine.sources.storage import new_run_dir


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into Huffman-coded files, read them back and sum up each document."""
    out = new_run_dir(spark, "token_files")
    write_tokens(documents(spark, folder), word_bpe_path(), end_id=1, folder=out)
    return read_tokens(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents' tokens in training sequences of 4096."""
    pieces = pack_documents(documents(spark, folder), word_bpe_path(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents out to 16 shards of nearly equal bytes; the slot map is saved as version 1."""
    return shard_documents(documents(spark, folder), folder=new_run_dir(spark, "slot_map")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return mix_counts(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source's habits."""
    found = identify_languages(documents(spark, folder), declared=F.col("lang"), host=F.col("source"))
    return found.select("doc_id", "language", "probability", "kept")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every raw page, from its text, markup, address suffix and host."""
    pages = page_documents(spark.read.parquet(f"{folder}/pages.parquet"))
    found = identify_languages(pages, declared=F.col("declared"), host=F.col("host"))
    return found.select(F.col("doc_id").alias("page_id"), "language", "probability", "kept")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = score_toxicity(documents(spark, folder), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base checks and the rules' common verdict for every document."""
    return judge_quality(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of all documents, before and after an edit of their second half."""
    return fingerprint_edits(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur again anywhere."""
    cut = remove_repeats(documents(spark, folder))
    return cut.select("document.doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, and restore its text from the example."""
    store = new_run_dir(spark, "framed_texts")
    store_texts(documents(spark, folder), store)
    examples = fill_in_middle(spark.read.schema(STORED).parquet(store))
    return digest_examples(examples).withColumnRenamed("n_lines", "n")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of the documents that is most like the benchmark's texts."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all raw pages as WARC records, repeated ones once, and read the archives back."""
    out = new_run_dir(spark, "page_archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), out)
    return read_archives(spark, out).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
