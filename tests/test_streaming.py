"""Streaming jobs end equal to the batch results, whatever the arrival order and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from vitrine.plans.model import Shop
from vitrine.sources.raw import read_raw
from vitrine.streaming import orders as so

WAVES = 3


def _arrive(spark, folder, table, target, index, key):
    (read_raw(spark, folder, table)
     .where(F.pmod(F.xxhash64(key), F.lit(WAVES)) == index)
     .write.mode("append").parquet(target))


def test_clean_orders_sink_is_exactly_once(spark, small, scratch):
    source, table, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    schema = read_raw(spark, small, "shop_orders").schema
    for i in range(WAVES):
        _arrive(spark, small, "shop_orders", source, i, "order_id")
        so.stream_clean_orders(spark, source, schema, table, ckpt).awaitTermination()
    so.stream_clean_orders(spark, source, schema, table, ckpt).awaitTermination()
    out = spark.read.parquet(table)
    expected = Shop(spark, small).orders
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
