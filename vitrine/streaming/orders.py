"""Structured Streaming jobs over raw exports arriving as files.

* ``stream_clean_orders`` cleans raw orders as they arrive and appends them to
  a cleaned orders table through the file sink, which commits each micro-batch
  exactly once (its log and the checkpoint survive restarts).
* ``stream_order_state`` keeps, per order, everything the sales KPIs need:
  status, customer, purchase time, item value and count, and the number of
  payments numbered 1. Orders, items and payments may arrive in any order and
  long after each other; each is folded into its order's state as it arrives
  (a streaming aggregation keyed by order, state in the state store). Every
  micro-batch writes the orders whose state changed to its own folder, named
  by batch id and replaced when a batch is replayed after a failure, so the
  output is exactly once as well.
* ``current_order_sales`` reads the latest state of every order back as the
  order-grain sales that the batch KPIs take, so the streaming KPIs are the
  batch KPIs over the state: a late item or order updates its own quarter.
* ``stream_person_orders`` and ``stream_first_orders`` carry on from the order
  state to per-person state: valid orders are matched with their person as
  both arrive (a stream-stream join), and each person's earliest purchase is
  kept as state, so a late, earlier order moves the person to its quarter.

The per-order state grows with the number of orders. On a cluster, run these
queries with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
executors' local disks instead of their heaps; the state partition count is
fixed by ``spark.sql.shuffle.partitions`` at the first run of a checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators import cleaning, kpis
from vitrine.operators.common import is_valid_order
from vitrine.operators.star import DEFAULT_CALENDAR, Calendar, dim_customer
from vitrine.schemas import CLEANED_SCHEMAS

STATE_PARTITION = "batch_id"


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw Parquet files arriving in ``source`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_clean_orders(spark: SparkSession, source: str, schema: T.StructType, table: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean raw orders from ``source`` into the Parquet table ``table``, processing what has arrived."""
    cleaned = cleaning.clean_orders(read_stream(spark, source, schema, max_files_per_trigger))
    return (cleaned.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(table))


def stream_clean_table(spark: SparkSession, kind: str, source: str, schema: T.StructType, table: str,
                       checkpoint: str) -> StreamingQuery:
    """Clean another raw export (``kind``: 'customers') into a Parquet table as it arrives."""
    clean = {"customers": cleaning.clean_customers}[kind]
    cleaned = clean(read_stream(spark, source, schema))
    return (cleaned.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(table))


def order_events(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Cleaned orders, items and payments as one stream of per-order contributions."""
    none_s, none_ts = F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")
    zero_value = F.lit(None).cast("decimal(11,2)")
    o = cleaning.clean_orders(orders).select(
        "order_id", F.lit(1).alias("has_order"), "customer_id", "order_status",
        "order_purchase_timestamp", zero_value.alias("item_value"), F.lit(0).alias("items"),
        F.lit(0).alias("first_payments"))
    i = cleaning.clean_order_items(items).select(
        "order_id", F.lit(0).alias("has_order"), none_s.alias("customer_id"),
        none_s.alias("order_status"), none_ts.alias("order_purchase_timestamp"),
        (F.col("price") + F.col("freight_value")).alias("item_value"), F.lit(1).alias("items"),
        F.lit(0).alias("first_payments"))
    p = cleaning.clean_order_payments(payments).select(
        "order_id", F.lit(0).alias("has_order"), none_s.alias("customer_id"),
        none_s.alias("order_status"), none_ts.alias("order_purchase_timestamp"),
        zero_value.alias("item_value"), F.lit(0).alias("items"),
        (F.col("payment_sequential") == 1).cast("int").alias("first_payments"))
    return o.unionByName(i).unionByName(p)


def order_state(events: DataFrame) -> DataFrame:
    """Fold per-order contributions into one state row per order."""
    return (events.groupBy("order_id")
            .agg(F.max("has_order").alias("has_order"),
                 F.max("customer_id").alias("customer_id"),
                 F.max("order_status").alias("order_status"),
                 F.max("order_purchase_timestamp").alias("order_purchase_timestamp"),
                 F.sum("item_value").alias("item_value"),
                 F.sum("items").alias("items"),
                 F.sum("first_payments").alias("first_payments")))


def stream_order_state(spark: SparkSession, orders: DataFrame, items: DataFrame, payments: DataFrame,
                       state_dir: str, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Keep per-order state from three raw streams, writing changed orders per micro-batch.

    ``state_partitions`` sets the number of state partitions when a checkpoint
    is first started (later restarts keep the checkpoint's number); by default
    the session's shuffle partition count is used.
    """

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn(STATE_PARTITION, F.lit(batch_id))
         .write.mode("overwrite").parquet(os.path.join(state_dir, f"{STATE_PARTITION}={batch_id}")))

    state = order_state(order_events(orders, items, payments))
    writer = (state.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return _with_partitions(spark, writer, state_partitions)


_STATE_COLUMNS = ["has_order", "customer_id", "order_status", "order_purchase_timestamp", "item_value",
                  "items", "first_payments"]
SNAPSHOT_PARTITION = "snapshot"


def _numbered_folders(spark: SparkSession, folder: str, prefix: str, complete_only: bool) -> list[int]:
    """Numbers N of the sub-folders '<prefix>=N' of ``folder`` (with a success marker if asked)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith(prefix + "="):
            continue
        if complete_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def snapshots_dir(state_dir: str) -> str:
    """Folder of the compacted snapshots of ``state_dir``."""
    return state_dir.rstrip("/") + "_snapshots"


def latest_order_state(spark: SparkSession, state_dir: str, upto: int | None = None) -> DataFrame:
    """The latest state row of every order, as of batch ``upto`` (default: the latest batch).

    Reads the newest complete snapshot (at or before ``upto``) and only the
    batches after it; the batch id is the partition column, so older batch
    folders are pruned, not scanned.
    """
    snapshots = [n for n in _numbered_folders(spark, snapshots_dir(state_dir), SNAPSHOT_PARTITION, True)
                 if upto is None or n <= upto]
    changes = spark.read.parquet(state_dir)
    if upto is not None:
        changes = changes.where(F.col(STATE_PARTITION) <= upto)
    if snapshots:
        last = snapshots[-1]
        base = (spark.read.parquet(os.path.join(snapshots_dir(state_dir), f"{SNAPSHOT_PARTITION}={last}"))
                .withColumn(STATE_PARTITION, F.lit(last)))
        changes = changes.where(F.col(STATE_PARTITION) > last).unionByName(base)
    return (changes.groupBy("order_id")
            .agg(F.max_by(F.struct(*_STATE_COLUMNS), F.col(STATE_PARTITION)).alias("s"))
            .select("order_id", "s.*"))


def compact_order_state(spark: SparkSession, state_dir: str) -> int | None:
    """Write the complete state as of the latest batch as a new snapshot; returns its batch id.

    Readers then read that snapshot and only later batches. Earlier batch
    folders and snapshots are left in place; a stopped compaction leaves no
    success marker and is ignored by readers.
    """
    batches = _numbered_folders(spark, state_dir, STATE_PARTITION, False)
    if not batches:
        return None
    last = batches[-1]
    target = os.path.join(snapshots_dir(state_dir), f"{SNAPSHOT_PARTITION}={last}")
    latest_order_state(spark, state_dir, upto=last).write.mode("overwrite").parquet(target)
    return last


def current_order_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """Latest state of every order that has its order row and items, as order-grain sales.

    Columns match ``vitrine.operators.star.order_sales``: an order's value is
    its item value times the number of its payments numbered 1 (at least 1).
    """
    latest = latest_order_state(spark, state_dir)
    copies = F.greatest(F.col("first_payments"), F.lit(1)).cast("long")
    return (latest.where((F.col("has_order") == 1) & (F.col("items") > 0))
            .select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    (F.col("item_value") * copies).cast("decimal(21,2)").alias("order_value"),
                    (F.col("items") * copies).alias("fact_rows")))


def transaction_value_from_state(spark: SparkSession, state_dir: str,
                                 calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """The quarterly transaction value KPI over the current order state."""
    return kpis.kpi_transaction_value_qoq(current_order_sales(spark, state_dir), calendar)


def acquisition_from_state(spark: SparkSession, state_dir: str, customers_table: str,
                           calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """New customers per quarter over the current order state and the cleaned customers so far.

    Each person's first order is the earliest valid order in the state, so an
    earlier order that arrives late moves the person to its quarter.
    """
    customers = dim_customer(spark.read.parquet(customers_table))
    return kpis.kpi_customer_acquisition_qoq(current_order_sales(spark, state_dir), customers, calendar)


def _with_partitions(spark: SparkSession, writer, state_partitions: int | None, path: str | None = None):
    """Start ``writer``, with ``state_partitions`` as the state partition count of a new checkpoint.

    A query copies the session's settings when it starts, so the setting is
    changed only around the start.
    """
    if not state_partitions:
        return writer.start(path) if path else writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start(path) if path else writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


_ORDER_STATE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("has_order", T.IntegerType()),
    T.StructField("customer_id", T.StringType()), T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
    T.StructField("item_value", T.DecimalType(21, 2)), T.StructField("items", T.LongType()),
    T.StructField("first_payments", T.LongType()), T.StructField(STATE_PARTITION, T.IntegerType()),
])
_PERSON_ORDER_SCHEMA = ("customer_id string, order_id string, order_purchase_timestamp timestamp_ntz, "
                        "customer_unique_id string")


def stream_person_orders(spark: SparkSession, state_dir: str, customers_table: str, out_dir: str,
                         checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Match valid orders (from the order-state changes) with their person as both arrive.

    A stream-stream inner join on customer_id: each side keeps its rows in
    state until its partner arrives, however late. Appends (customer_id,
    order_id, purchase time, person) to ``out_dir`` through the file sink.
    """
    valid = (F.col("has_order") == 1) & (F.col("items") > 0) & is_valid_order()
    orders = (spark.readStream.schema(_ORDER_STATE_SCHEMA).parquet(state_dir).where(valid)
              .select("customer_id", "order_id", "order_purchase_timestamp"))
    customers = (spark.readStream.schema(CLEANED_SCHEMAS["customers"]).parquet(customers_table)
                 .select("customer_id", "customer_unique_id"))
    writer = (orders.join(customers, "customer_id").writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    return _with_partitions(spark, writer, state_partitions, out_dir)


def stream_first_orders(spark: SparkSession, person_orders_dir: str, first_dir: str, checkpoint: str,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Keep each person's earliest valid purchase as state; write changed persons per micro-batch.

    A late, earlier order lowers the person's first purchase and so moves the
    person to an earlier quarter.
    """

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn(STATE_PARTITION, F.lit(batch_id))
         .write.mode("overwrite").parquet(os.path.join(first_dir, f"{STATE_PARTITION}={batch_id}")))

    firsts = (spark.readStream.schema(_PERSON_ORDER_SCHEMA).parquet(person_orders_dir)
              .groupBy("customer_unique_id")
              .agg(F.min("order_purchase_timestamp").alias("first_purchase")))
    writer = (firsts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return _with_partitions(spark, writer, state_partitions)


def acquisition_from_first_orders(spark: SparkSession, first_dir: str,
                                  calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """New customers per quarter from the per-person first-purchase state.

    A person's first purchase only ever moves earlier, so the smallest value
    written for the person is the current one.
    """
    first = (spark.read.parquet(first_dir).groupBy("customer_unique_id")
             .agg(F.min("first_purchase").alias("first_purchase"))
             .select("customer_unique_id", F.to_date("first_purchase").alias("first_order_date")))
    return kpis.new_customers_growth(kpis.quarterly_new_customers(first, calendar))
