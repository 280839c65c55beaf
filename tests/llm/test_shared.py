"""Lookups joined to rows of which one value holds most."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.llm.shared import join_lookup, with_key


def test_a_hot_key_is_spread_and_nulls_match(spark):
    source = F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id").cast("string"))
    rows = with_key(spark.range(3000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"), source.alias("source")))
    lookup = rows.groupBy("source").agg(F.count("*").alias("n"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for limit in ("-1", threshold):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            joined = join_lookup(rows, lookup, "source")
            assert joined.columns == [*rows.columns, "n"]
            counts = {r.source: (r.n, r.rows) for r in joined.groupBy("source", "n").agg(F.count("*").alias("rows")).collect()}
            assert counts["hot"] == (2000, 2000) and counts[None] == (500, 500) and len(counts) == 502
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
