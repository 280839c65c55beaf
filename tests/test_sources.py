"""Raw inputs whose columns are missing or ordered differently, empty tables, and long reports."""

from __future__ import annotations

import zipfile

import pytest

from vitrine.operators import quality
from vitrine.plans import pipelines
from vitrine.sources.files import read_archive, read_csv
from vitrine.sources.raw import read_raw


def test_missing_raw_column_is_refused(spark, small, scratch):
    read_raw(spark, small, "shop_orders").drop("order_status").write.parquet(f"{scratch}/shop_orders.parquet")
    with pytest.raises(ValueError, match="order_status"):
        read_raw(spark, scratch, "shop_orders")


def test_archive_columns_follow_each_header(spark, scratch):
    for name, text in (("one", "a,b\n1,2\n"), ("two", "b,a\n4,3\n"), ("wide", "a,b\n5," + "x" * 200_000 + "\n")):
        with zipfile.ZipFile(f"{scratch}/{name}.zip", "w") as archive:
            archive.writestr("t.csv", text)
    rows = {r.a: r.b for r in read_archive(spark, f"{scratch}/*.zip")["t.csv"].collect()}
    assert rows == {"1": "2", "3": "4", "5": "x" * 200_000}


def test_large_files_with_line_breaks_in_fields_are_read_in_pieces(spark, scratch):
    # Made-up comments with all that needs quotes.
    rows = [(str(n), 'say ""hi"",\n' * (n % 4) + "\r\n") for n in range(300)]
    text = "".join(f'{key},"{comment}"\n' for key, comment in rows)
    for name, lines in (("sound", text), ("stray", text + '301,5" wide\n')):
        with open(f"{scratch}/{name}.csv", "w", newline="") as f:
            f.write("key,comment\n" + lines)
    cut = read_csv(spark, f"{scratch}/sound.csv", piece_bytes=1000)
    assert len(cut.inputFiles()) > 5
    assert sorted(map(tuple, cut.collect())) == sorted((key, comment.replace('""', '"')) for key, comment in rows)
    # Where a quote stands within a field, line breaks can't be told apart by counting quotes.
    both = read_csv(spark, [f"{scratch}/sound.csv", f"{scratch}/stray.csv"], piece_bytes=1000)
    assert both.count() == 601 and f"file://{scratch}/stray.csv" in both.inputFiles()


def test_reports_on_empty_tables_count_zero(spark):
    empty = spark.createDataFrame([], "k string")
    assert quality.duplicate_rows(empty).first().asDict() == {"rows": 0, "duplicate_rows": 0}
    assert quality.orphans(empty, "k", empty, "k").first().child_rows == 0


def test_reports_print_every_row(spark, capsys):
    pipelines._print_table("numbers:", spark.range(250))
    assert len(capsys.readouterr().out.splitlines()) == 251


def test_each_archived_member_is_unpacked_by_its_own_task(spark, scratch):
    members = int(spark.conf.get("spark.sql.shuffle.partitions")) + 4
    with zipfile.ZipFile(f"{scratch}/many.zip", "w") as archive:
        for i in range(members):
            archive.writestr(f"t{i}.csv", f"a\n{i}\n")
    context = spark.sparkContext
    context.setJobGroup("unpack many members", "unpack many members")
    try:
        tables = read_archive(spark, f"{scratch}/many.zip")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(context.statusTracker().getJobInfo, context.statusTracker().getJobIdsForGroup("unpack many members"))
    stages = [context.statusTracker().getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert len(tables) == members == max(stage.numTasks for stage in stages if stage)
