"""Mixing sources to target weights by repeating or thinning their documents.

Every source gets a share of all words by its weight, up to a fixed number of
repetitions of what it has. A document is then taken as often as the whole part of
its source's repetition rate, and once more with the fractional part as probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.shared import ASCII_SPACE, ROW_KEY, join_lookup, row_key, saved, with_key

# Documents that share one draw; larger sources are cut into groups of about this size.
GROUP = 1000


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; NULL has none."""
    return F.coalesce(F.size(F.filter(F.split(F.col(text), ASCII_SPACE), lambda w: w != "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Per source its ``source_size``, ``source_docs``, ``target`` and repetition ``rate``.

    Sources take ``weights`` in turn, in code point order with NULL last. A target stops at
    ``most`` times its source's size, and what is cut goes to the others by weight. That ends
    at one common level: each target is the smaller of its cap and its weight times the level.
    Sources sorted by cap over weight reach their caps in that order, which gives the level
    from running sums. One row per source takes part.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    ranked = per_source.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * float(most))
    fill = Window.orderBy(F.col("_cap") / F.col("_weight"), "_weight", F.col("source").isNull(), "source")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    # The level if this source is the first not to reach its cap.
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    levels = ranked.withColumn("_level", level).withColumn("_order", F.row_number().over(fill))
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.struct("_order", "_level"))
    common = levels.withColumn("_common", F.min(fits).over(everything)["_level"])
    target = F.least("_cap", F.coalesce(F.col("_common") * F.col("_weight"), F.col("_cap")))
    return common.select("source", "source_size", "source_docs", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most))))
        .otherwise(F.lit(1.0)))


def mix_counts(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 42) -> DataFrame:
    """How often the mix takes every row of ``docs`` (doc_id, text, source).

    Returns the row's key, ``doc_id``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``. The extra copy is a draw seeded by a hash, with the fraction of the rate as
    its probability. Documents of a source are drawn in groups, in order of size, from one
    number each: a document gets the copy if the running sum of fractions passes a whole
    number there. So long documents don't decide by chance how full a source gets, and a
    rerun gives the same mix.

    Rows without text or words have size 0, and those of a source without words are taken
    once. NULL is a source of its own. Identical rows are drawn one by one. An empty table
    gives no rows.
    """
    sizes = saved(docs.select(*row_key(), "doc_id", word_count().alias("size"), F.col("source").cast("string").alias("source")))
    rates = saved(source_targets(sizes, weights, most))
    placed = join_lookup(sizes, rates, "source")
    group = F.pmod(F.xxhash64(*ROW_KEY, F.lit(seed)), F.ceil(F.col("source_docs") / GROUP))
    whole, fraction = F.floor("rate"), F.col("rate") - F.floor("rate")
    draw = F.pmod(F.xxhash64("source", "_group", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    place = F.row_number().over(Window.partitionBy("source", "_group").orderBy("size", *ROW_KEY))
    extra = F.floor(draw + fraction * place) - F.floor(draw + fraction * (place - 1))
    return placed.withColumn("_group", group).select(
        *ROW_KEY, "doc_id", "size", "source_size", "target", (whole + extra).cast("int").alias("copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 42) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as ``mix_counts`` says, all columns unchanged."""
    # Identical rows hand out their copies together.
    copies = mix_counts(docs, weights, most, seed).groupBy(*ROW_KEY).agg(F.collect_list("copies").alias("_copies"))
    turn = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(F.lit(1)))
    rows = with_key(docs).withColumn("_turn", turn).join(copies, ROW_KEY)
    times = F.element_at("_copies", F.col("_turn"))
    return (rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times)))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
