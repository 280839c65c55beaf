"""Batch jobs: rerunnable loads, view registration, incremental merges, CSV and archive input."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import functions as F

from vitrine.plans import pipelines
from vitrine.plans.model import Shop
from vitrine.schemas import RAW_TABLES
from vitrine.sources import files
from vitrine.sources.raw import read_raw


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def _batches(spark, folder):
    raw = {t: read_raw(spark, folder, t) for t in RAW_TABLES}
    early = raw["shop_orders"].where(F.col("order_purchase_timestamp") < "2018-01-01 00:00:00")
    ids, custs = early.select("order_id"), early.select("customer_id")
    first = {"shop_orders": early,
             "customers": raw["customers"].join(custs, "customer_id", "left_semi")}
    second = {"shop_orders": raw["shop_orders"].join(ids, "order_id", "left_anti"),
              "customers": raw["customers"].join(custs, "customer_id", "left_anti")}
    for t in ("order_items", "order_payments", "order_reviews"):
        first[t] = raw[t].join(ids, "order_id", "left_semi")
        second[t] = raw[t].join(ids, "order_id", "left_anti")
    for t in ("products", "category_translation", "sellers", "geolocation"):
        second[t] = raw[t]
    return first, second


def test_csv_round_trip_keeps_free_text(spark, scratch):
    # Made-up review texts with quotes, commas, line breaks, emoji and edge spaces.
    texts = ['He said "great", then left', "line one\r\nline two\nthree", "  spaced  ", "ótimo 👍",
             None, ""]
    rows = [(f"r{i}", "o1", 5, t, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, "
                                     "review_comment_title string, review_comment_message string")
    path = os.path.join(scratch, "reviews")
    files.write_csv(df.coalesce(1), path)
    back = {r.review_id: r.review_comment_message for r in files.read_csv(spark, path).collect()}
    assert back == {f"r{i}": (t if t else None) for i, t in enumerate(texts)}


def test_archive_loads_only_csv_members(spark, small, scratch):
    archive = os.path.join(scratch, "exports.zip")
    orders = read_raw(spark, small, "shop_orders").toPandas()
    sellers = read_raw(spark, small, "sellers").toPandas()
    with zipfile.ZipFile(archive, "w") as zf:
        zf.writestr("shop_orders.csv", orders.to_csv(index=False))
        zf.writestr("sellers.csv", sellers.to_csv(index=False))
        zf.writestr("notes.txt", "not a table\n")
        zf.writestr("extra.CSV", "a,b\n1,2\n")
    got = {r.member_name: (r.row_count, r.column_count)
           for r in pipelines.ingest_archive(spark, archive).collect()}
    assert got == {"shop_orders.csv": (len(orders), 8), "sellers.csv": (len(sellers), 4)}
    assert spark.table("sellers").where(F.col("seller_zip_code_prefix").isNull()).count() == \
        int(sellers["seller_zip_code_prefix"].isna().sum())


def test_members_of_several_archives_form_one_table(spark, scratch):
    # Made-up rows for the test.
    for i, rows in enumerate(["a,b\n1,x\n2,y\n", "a,b\n3,\n"]):
        with zipfile.ZipFile(os.path.join(scratch, f"part{i}.zip"), "w") as zf:
            zf.writestr("t.csv", rows)
    tables = files.read_archive(spark, os.path.join(scratch, "*.zip"))
    got = sorted(tuple(r) for r in tables["t.csv"].collect())
    assert got == [("1", "x"), ("2", "y"), ("3", None)]


def test_revenue_by_state_top_n_keeps_ties(spark, small):
    from vitrine.operators import measures
    shop = Shop(spark, small)
    star = measures.star_orders(shop.order_sales, shop.dim_customer)
    full = measures.revenue_by_state(star).collect()
    top = measures.revenue_by_state(star, top=3).collect()
    assert [r.customer_state for r in top] == [r.customer_state for r in full if r.revenue_rank <= 3]


def test_archived_members_are_cut_between_records(spark, scratch):
    # Made-up rows with line breaks and quotes inside fields; the second archive has another order of columns.
    rows = [(str(i), f'line "{i}"\nnext, line\r\n' * (i % 4)) for i in range(200)]
    quoted = lambda *fields: ",".join('"' + f.replace('"', '""') + '"' for f in fields) + "\n"
    with zipfile.ZipFile(os.path.join(scratch, "a.zip"), "w") as zf:
        zf.writestr("t.csv", "id,text\n" + "".join(quoted(*r) for r in rows))
        zf.writestr("none.csv", "x,y\n")
    with zipfile.ZipFile(os.path.join(scratch, "b.zip"), "w") as zf:
        zf.writestr("t.csv", "text,id\n" + quoted("last", "200").rstrip("\n"))
    tables = files.read_archive(spark, os.path.join(scratch, "*.zip"), piece_bytes=100)
    assert len(tables["t.csv"].inputFiles()) > 20
    got = sorted((int(r.id), r.text) for r in tables["t.csv"].collect())
    assert got == [(int(i), t or None) for i, t in rows] + [(200, "last")]
    assert tables["none.csv"].columns == ["x", "y"] and tables["none.csv"].count() == 0
