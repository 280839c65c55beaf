"""Shards of near-equal size over fixed virtual slots.

Records are hashed into thousands of slots that never change. A small map says
which shard holds each slot. It is fitted to the bytes in each slot, saved with a
version, and later versions edit it: only the slots that a rebalancing moves go to
another shard, and a record's slot needs no data but its id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.shared import saved

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """The shard of every virtual slot, as one version."""

    version: int
    shards: tuple[int, ...]

    @classmethod
    def fit(cls, slot_bytes: list[int], n_shards: int) -> SlotMap:
        """Largest slots first, each into the shard with the fewest bytes so far."""
        filled, shards = [(0, 0, s) for s in range(n_shards)], [0] * len(slot_bytes)
        for slot in sorted(range(len(slot_bytes)), key=lambda k: (-slot_bytes[k], k)):
            size, count, shard = min(filled)
            shards[slot] = shard
            filled[shard] = (size + slot_bytes[slot], count + 1, shard)
        return cls(1, tuple(shards))

    def rebalanced(self, slot_bytes: list[int], n_shards: int, slack: float = 0.01) -> SlotMap:
        """The next version for new sizes or another number of shards, moving few slots.

        Slots of shards beyond ``n_shards`` move. Then the fullest shard gives its largest
        slot that fits to the emptiest one until all are within ``slack`` of the mean, or
        no move helps.
        """
        shards, filled = list(self.shards), [0] * n_shards
        for slot, shard in enumerate(shards):
            if shard < n_shards:
                filled[shard] += slot_bytes[slot]
        for slot in sorted((k for k, s in enumerate(shards) if s >= n_shards), key=lambda k: -slot_bytes[k]):
            shards[slot] = filled.index(min(filled))
            filled[shards[slot]] += slot_bytes[slot]
        mean = sum(filled) / n_shards
        while True:
            full, empty = filled.index(max(filled)), filled.index(min(filled))
            gap = filled[full] - filled[empty]
            fits = [k for k, s in enumerate(shards) if s == full and 0 < slot_bytes[k] < gap]
            if gap <= slack * mean or not fits:
                return SlotMap(self.version + 1, tuple(shards))
            slot = min(fits, key=lambda k: (abs(gap / 2 - slot_bytes[k]), k))
            shards[slot] = empty
            filled[full] -= slot_bytes[slot]
            filled[empty] += slot_bytes[slot]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(self.version, k, s) for k, s in enumerate(self.shards)]
        return spark.createDataFrame(rows, "version int, virtual_slot int, shard int").coalesce(1)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Add this version to the map's table in ``folder``; earlier ones stay."""
        self.table(spark).write.mode("append").partitionBy("version").parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
        """One version of a saved map, by default the last."""
        table = spark.read.parquet(folder)
        if version is None:
            version = table.agg(F.max("version")).first()[0]
        rows = table.where(F.col("version") == version).orderBy("virtual_slot").collect()
        return cls(version, tuple(r.shard for r in rows))


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Per row: ``doc_id``, ``size`` (text bytes and 1), ``text_crc32`` and its ``virtual_slot``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # A record keeps its slot when its text is edited. Only rows without an id are told apart by their texts.
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    return docs.select(
        F.col("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_bytes(rows: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes in each virtual slot; ``slots`` numbers reach the driver, whatever the data's size."""
    sizes = [0] * slots
    for row in rows.groupBy("virtual_slot").agg(F.sum("size").alias("size")).collect():
        sizes[row.virtual_slot] = row.size
    return sizes


def shard_documents(docs: DataFrame, n_shards: int = 16, folder: str | None = None, slots: int = SLOTS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its shard, so that shards hold nearly equal bytes.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``slot``,
    the row's place in its shard, without gaps from 0. With ``folder``, the slot map is
    read from there and rebalanced, or fitted and saved if there is none yet.

    NULL texts count as one byte. Rows with one id share a virtual slot; an empty table
    gives no rows. Two passes over small columns, and one shuffle of them.
    """
    spark = docs.sparkSession
    rows = saved(with_slots(docs, slots))
    sizes = slot_bytes(rows, slots)
    if folder and _exists(spark, folder):
        placed = SlotMap.load(spark, folder).rebalanced(sizes, n_shards)
    else:
        placed = SlotMap.fit(sizes, n_shards)
    if folder:
        placed.save(spark, folder)
    # A slot's rows are numbered by themselves; the slots before it in its shard come first.
    counts = rows.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.table(spark).join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("_place", within - 1).join(F.broadcast(starts), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("_before") + F.col("_place")).cast("long").alias("slot")))


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
