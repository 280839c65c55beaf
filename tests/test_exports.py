"""Loads from CSV exports and from text tables with malformed values."""

from __future__ import annotations

import os

import pytest
from vitrine.schemas import RAW_SCHEMAS, RAW_TABLES
from vitrine.sources import files
from vitrine.sources.raw import read_raw


def _export(spark, folder, out, drop=()):
    for name in RAW_TABLES:
        df = read_raw(spark, folder, name).drop(*drop)
        if name == "geolocation":
            df = df.orderBy("line_no").drop("line_no")
        files.write_csv(df, os.path.join(out, f"{name}.csv"), missing="NA")


def test_markers_are_missing_and_columns_follow_the_header(spark, scratch):
    # Made-up rows: markers count only as the whole field, in their own spelling.
    path = os.path.join(scratch, "sellers.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('seller_city,seller_id,seller_state,seller_zip_code_prefix\n'
                'NA,s1,"n/a",1046\n"na",s2, NA,\nNaN city,s3,"",null\n')
    got = [tuple(r) for r in files.read_export(spark, path, RAW_SCHEMAS["sellers"]).orderBy("seller_id").collect()]
    assert got == [("s1", "1046", None, None), ("s2", None, "na", " NA"), ("s3", None, "NaN city", None)]
