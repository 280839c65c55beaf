"""Order-dependent operators that stay balanced when one group holds a large share of rows.

A ``Window.partitionBy(group)`` sends each group to one task. When a single
person or column holds a third of all rows, that task does a third of the work.
The operators here range-partition on the full sort key instead: Spark samples
the key to cut partitions of even size, so a large group is spread over many
consecutive partitions. Each partition is processed on its own, and the few
values that cross partition borders are fixed up through a table with one row
per partition, whose size is bounded by the partition count.

The range-partitioned data is checkpointed (reliably, in the shared checkpoint
folder) so that partition numbers stay fixed between the two passes and after
executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.sources.storage import checkpoint_dir

PART = "_part"


def _range_partitioned(df: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(PART, F.spark_partition_id()))
    return ranged.checkpoint(eager=True)


def previous_in_order(df: DataFrame, group: str, order: list[str], carry: list[str],
                      partitions: int | None = None) -> DataFrame:
    """Each row of ``df`` with the ``carry`` columns of the previous row of its group.

    Rows are ordered within ``group`` by ``order`` (which must make them
    unique); the previous row's columns come back as ``previous_<name>`` and
    are NULL on a group's first row.
    """
    keys = [group, *order]
    ranged = _range_partitioned(df, keys, partitions)
    w = Window.partitionBy(PART, group).orderBy(*order)
    within = ranged.select("*", *[F.lag(c).over(w).alias(f"previous_{c}") for c in carry],
                           F.row_number().over(w).alias("_pos"))
    # The last row of every non-empty partition, and the previous such row.
    fields = list(dict.fromkeys([*keys, *carry]))
    last = ranged.groupBy(PART).agg(F.max(F.struct(*fields)).alias("_last"))
    prev_last = last.select(PART, F.lag("_last").over(Window.orderBy(PART)).alias("_before"))
    # One row per partition: small enough to broadcast whatever the data size.
    fixed = within.join(F.broadcast(prev_last), PART, "left")
    crosses = (F.col("_pos") == 1) & (F.col("_before").getField(group) == F.col(group))
    out = fixed.select(
        *[c for c in df.columns],
        *[F.when(crosses, F.col("_before").getField(c)).otherwise(F.col(f"previous_{c}"))
          .alias(f"previous_{c}") for c in carry],
    )
    return out


def value_counts_in_order(values: DataFrame, group: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """The distinct non-NULL values of each group with their number ``_n``, range-partitioned and saved."""
    freq = (values.where(F.col(value).isNotNull())
            .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n")))
    return _range_partitioned(freq, [*group, value], partitions)


def exact_quantiles(values: DataFrame, group: list[str], value: str, probs: list[float],
                    partitions: int | None = None) -> DataFrame:
    """Per group, the quantiles of ``value`` interpolated linearly between order statistics.

    The quantile q sits at 0-based position q x (n - 1) of the sorted non-NULL
    values, as in pandas and NumPy. Returns one row per group and probability:
    ``group..., prob, quantile``. Values are first reduced to distinct values
    with counts; those are range-partitioned, counted per partition, and each
    target rank is found from per-partition offsets. ``group`` should have few
    values (such as column names), since the offset table has one row per
    partition and group.
    """
    return quantiles_of_counts(value_counts_in_order(values, group, value, partitions), group, value, probs)


def quantiles_of_counts(ranged: DataFrame, group: list[str], value: str, probs: list[float]) -> DataFrame:
    """The quantiles of ``exact_quantiles`` from the result of ``value_counts_in_order``."""
    running = (Window.partitionBy(PART, *group).orderBy(value)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = ranged.withColumn("_cum", F.sum("_n").over(running))
    totals = ranged.groupBy(PART, *group).agg(F.sum("_n").alias("_t"))
    before = (Window.partitionBy(*group).orderBy(PART)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(PART, *group, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    counts = totals.groupBy(*group).agg(F.sum("_t").alias("_count"))
    placed = (within.join(F.broadcast(offsets), [PART, *group])
              .select(*group, value, (F.col("_off") + F.col("_cum") - F.col("_n")).alias("_start"),
                      (F.col("_off") + F.col("_cum")).alias("_end")))
    pos = F.col("prob") * (F.col("_count") - 1)
    targets = (counts.select(*group, "_count",
                             F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob"))
               .select(*group, "prob", pos.alias("_pos"),
                       F.floor(pos).cast("long").alias("_lo"), F.ceil(pos).cast("long").alias("_hi")))
    ranks = targets.select(*group, "prob", "_pos", F.explode(F.array("_lo", "_hi")).alias("_rank")).distinct()
    p, r = placed.alias("p"), F.broadcast(ranks.alias("r"))
    hits = p.join(r, [*[F.col(f"p.{g}").eqNullSafe(F.col(f"r.{g}")) for g in group],
                      F.col("p._start") <= F.col("r._rank"), F.col("r._rank") < F.col("p._end")])
    at_rank = hits.select(*[F.col(f"r.{g}").alias(g) for g in group], F.col("r.prob").alias("prob"),
                          F.col("r._rank").alias("_rank"), F.col(f"p.{value}").alias("_v"))
    lo = at_rank.alias("lo")
    hi = at_rank.alias("hi")
    t = targets.alias("t")
    cond = [F.col(f"t.{g}").eqNullSafe(F.col(f"lo.{g}")) for g in group]
    cond_hi = [F.col(f"t.{g}").eqNullSafe(F.col(f"hi.{g}")) for g in group]
    joined = (t.join(lo, cond + [F.col("t.prob") == F.col("lo.prob"), F.col("t._lo") == F.col("lo._rank")])
              .join(hi, cond_hi + [F.col("t.prob") == F.col("hi.prob"), F.col("t._hi") == F.col("hi._rank")]))
    a, b = F.col("lo._v"), F.col("hi._v")
    frac = F.col("t._pos") - F.col("t._lo")
    # Linear interpolation in NumPy's form, exact at both ends.
    quantile = F.when(frac >= 0.5, b - (b - a) * (1 - frac)).otherwise(a + (b - a) * frac)
    return joined.select(*[F.col(f"t.{g}").alias(g) for g in group], F.col("t.prob").alias("prob"),
                         quantile.alias("quantile"))
