"""Tables that batches are merged into by key, rewriting only the parts that a batch changes.

A hash of the key deals a table's rows out to a fixed number of parts. In a folder, each
part has a folder of its own, and every version of the table is a list of part folders
with each part's rows and checksum. A merge writes new folders for the parts whose rows
change, then a new list; all other parts keep their files. So a stopped merge leaves the
last complete version in place, and repeating a batch writes nothing. In a catalog, the
parts are the table's partitions, and a merge overwrites those that change.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.sinks import (
    PART, has_table, is_part_list, latest_version, new_version, read_table, table_location,
)
from vitrine.sources.storage import new_run_dir

# Parts of a new table. Choose more for tables of many GB, so that a part stays near one GB.
DEFAULT_PARTS = 16

PART_LIST = "part int, parts int, folder string, rows long, checksum long"


def part_of(keys, parts: int) -> Column:
    """The part that a row belongs to by its key; NULL keys have one too."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def row_hash(columns) -> Column:
    """A hash of a whole row, which also tells in which columns it has NULLs."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _part_list(spark: SparkSession, location: str) -> DataFrame | None:
    """The latest version's list of parts, or None if that isn't one."""
    version = latest_version(spark, location)
    return spark.read.schema(PART_LIST).parquet(version) if version and is_part_list(version) else None


def _entries(part_list: DataFrame | None) -> dict[int, Row]:
    """Part number to its entry; there are as many as the table has parts."""
    return {r.part: r for r in part_list.collect()} if part_list is not None else {}


def _rebalanced(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by part: large parts are split over several tasks and files, small ones put together."""
    return rows.hint("rebalance", PART)


def _write_parts(rows: DataFrame, location: str, parts: int, kept: DataFrame | None = None) -> None:
    """Write ``rows`` as new part folders, then a version that lists these and the ``kept`` entries."""
    spark, run = rows.sparkSession, f"data/{uuid.uuid4().hex}"
    rows.write.partitionBy(PART).parquet(os.path.join(location, run))
    stored = spark.read.schema(rows.schema).parquet(os.path.join(location, run))
    if kept is None and stored.isEmpty():
        # A list of no parts would have no schema.
        stored.drop(PART).write.parquet(new_version(spark, location))
        return
    columns = [c for c in rows.columns if c != PART]
    entries = (stored.groupBy(F.col(PART).alias("part")).agg(F.count("*").alias("rows"), F.bit_xor(row_hash(columns)).alias("checksum"))
               .select("part", F.lit(parts).alias("parts"), F.concat(F.lit(f"{run}/{PART}="), "part").alias("folder"), "rows", "checksum"))
    if kept is not None:
        entries = entries.unionByName(kept)
    entries.coalesce(1).write.parquet(new_version(spark, location, parts=True))


def _changed_parts(current: DataFrame, incoming: DataFrame, keys) -> list[int]:
    """Parts in which a key of ``incoming`` has other rows in ``current``, or none.

    Only hashes are exchanged. No row is there twice on either side, so those on both cancel out.
    """
    columns = [c for c in incoming.columns if c != PART]
    old, new = (df.select(PART, row_hash(keys).alias("_key"), row_hash(columns).alias("_row"), F.lit(is_new).alias("_new"))
                for df, is_new in ((current, False), (incoming, True)))
    per_key = old.unionByName(new).groupBy(PART, "_key").agg(F.bit_xor("_row").alias("_differing"), F.bool_or("_new").alias("_new"))
    return [r[0] for r in per_key.where("_new AND _differing != 0").select(PART).distinct().collect()]


def merge_by_key(current: DataFrame, incoming: DataFrame, keys) -> DataFrame:
    """``current`` with all rows whose key occurs in ``incoming`` replaced by the rows there; NULL keys match."""
    new_keys = incoming.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
    return current.join(new_keys, same, "left_anti").unionByName(incoming)


def merge_table(batch: DataFrame, target: str, name: str, keys, parts: int = DEFAULT_PARTS) -> list[int]:
    """Merge ``batch`` by ``keys`` into table ``name`` under ``target``; returns the parts that were rewritten.

    Rows whose key exists are replaced, others inserted; rows equal in every column are stored
    once. A table that has no parts yet, such as one stored by a full load, gets ``parts`` of them
    with its first merge; later merges keep their number. The batch is computed once: it is written to
    a new table in a folder right away, and else to the shared checkpoint folder first.
    """
    if target.startswith("catalog:"):
        return _merge_catalog_table(batch, target, name, keys, parts)
    spark, location = batch.sparkSession, table_location(target, name)
    part_list = _part_list(spark, location)
    listed = _entries(part_list)
    if listed:
        parts = next(iter(listed.values())).parts
    elif not has_table(spark, target, name):
        store_table(batch, target, name, keys, parts)
        return list(range(parts))
    incoming = _staged(batch, keys, parts)
    if not listed:
        current = read_table(spark, target, name).distinct().withColumn(PART, part_of(keys, parts))
        _write_parts(_rebalanced(merge_by_key(current, incoming, keys)), location, parts)
        return list(range(parts))
    touched = [r[0] for r in incoming.select(PART).distinct().collect()]

    def stored(numbers: list[int]) -> DataFrame:
        folders = [os.path.join(location, listed[n].folder) for n in numbers if n in listed]
        if not folders:
            return incoming.limit(0)
        columns = incoming.drop(PART).schema
        return spark.read.schema(columns).parquet(*folders).withColumn(PART, part_of(keys, parts))

    changed = _changed_parts(stored(touched), incoming, keys)
    if changed:
        merged = merge_by_key(stored(changed), incoming.where(F.col(PART).isin(changed)), keys)
        _write_parts(_rebalanced(merged), location, parts, part_list.where(~F.col("part").isin(changed)))
    return sorted(changed)


def store_table(df: DataFrame, target: str, name: str, keys, parts: int = DEFAULT_PARTS) -> None:
    """Replace table ``name`` in the folder ``target`` with the different rows of ``df``, kept in parts by ``keys``."""
    rows = df.withColumn(PART, part_of(keys, parts)).withColumn("_row", row_hash(df.columns))
    # One exchange brings equal rows together, splits large parts over several tasks and puts small ones together.
    _write_parts(rows.repartitionByRange(PART, "_row").distinct().drop("_row"), table_location(target, name), parts)


def differing_rows(spark: SparkSession, earlier: str, later: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Table ``name`` in the folders ``earlier`` and ``later``, without the parts that are equal in both.

    Parts with as many rows and the same checksum aren't read. The tables must have the same
    columns and be stored by the same keys; with other numbers of parts, all rows come back.
    """
    both = []
    listed = [_entries(_part_list(spark, table_location(target, name))) for target in (earlier, later)]
    content = [{n: (e.parts, e["rows"], e.checksum) for n, e in entries.items()} for entries in listed]
    for target, entries, own, other in zip((earlier, later), listed, content, reversed(content)):
        location = table_location(target, name)
        folders = [os.path.join(location, e.folder) for n, e in entries.items() if own[n] != other.get(n)]
        schema = read_table(spark, target, name).schema
        both.append(spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema))
    return both[0], both[1]


def _staged(batch: DataFrame, keys, parts: int) -> DataFrame:
    """The batch's different rows with their parts, computed once."""
    path = new_run_dir(batch.sparkSession, "merge_batch")
    batch.distinct().withColumn(PART, part_of(keys, parts)).write.parquet(path)
    return batch.sparkSession.read.parquet(path)


def _merge_catalog_table(batch: DataFrame, target: str, name: str, keys, parts: int) -> list[int]:
    """``merge_table`` for a catalog table, whose partitions are the parts.

    The column with the part also records their number. A table without parts is first renamed to
    ``<name>_before_merge``, which stays, and rebuilt from there; so is one whose rebuild was stopped.
    """
    spark, table = batch.sparkSession, table_location(target, name)
    before = f"{table}_before_merge"
    exists = spark.catalog.tableExists(table)
    if exists and PART in spark.table(table).columns:
        parts = spark.table(table).schema[PART].metadata["parts"]
        incoming = _staged(batch, keys, parts)
        touched = F.col(PART).isin([r[0] for r in incoming.select(PART).distinct().collect()])
        changed = _changed_parts(spark.table(table).where(touched), incoming, keys)
        if changed:
            these = F.col(PART).isin(changed)
            merged = merge_by_key(spark.table(table).where(these), incoming.where(these), keys)
            _overwrite_partitions(merged.select(*spark.table(table).columns), table)
        return sorted(changed)
    if exists:
        if spark.catalog.tableExists(before):
            raise RuntimeError(f"{before} is left from an earlier merge; drop it if {table} is complete")
        spark.sql(f"ALTER TABLE {table} RENAME TO {before}")
    merged = _staged(batch, keys, parts)
    if spark.catalog.tableExists(before):
        merged = merge_by_key(spark.table(before).distinct().withColumn(PART, part_of(keys, parts)), merged, keys)
    (merged.hint("rebalance", PART).withMetadata(PART, {"parts": parts})
     .write.partitionBy(PART).format("parquet").saveAsTable(table))
    return list(range(parts))


def _overwrite_partitions(rows: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` that occur in ``rows``, which may be read from it."""
    spark, mode = rows.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    earlier = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        rows.hint("rebalance", PART).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, earlier)
