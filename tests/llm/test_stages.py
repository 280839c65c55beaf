"""The corpus stages one after the other over odd rows, copies and an empty table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from vitrine.llm import stages
from vitrine.llm.simhash import near_duplicates

KEEPING_COLUMNS = (stages.keep_known_languages, stages.drop_near_duplicates, stages.cut_repeated_passages,
                   stages.mix_sources)


def test_one_document_of_each_group_stays(spark, odd_docs):
    kept = stages.drop_near_duplicates(spark, odd_docs, "")
    groups = {r.component_id for r in near_duplicates(odd_docs).collect()}
    assert kept.columns == odd_docs.columns
    assert kept.count() == len(groups)
    assert {r.doc_id for r in kept.collect()} == groups


def test_a_row_that_repeats_in_full_stays_once(spark, odd_docs):
    row = odd_docs.where("doc_id = 7")
    twice = row.unionByName(row).unionByName(odd_docs.where("doc_id = 8"))
    kept = stages.drop_near_duplicates(spark, twice, "")
    assert sorted(r.doc_id for r in kept.collect()) == [7, 8]
    assert kept.exceptAll(odd_docs).count() == 0


def test_different_texts_stay_without_ids_or_with_a_repeated_one(spark):
    rows = [(None, prose(1, 80)), (None, prose(2, 80)), (5, prose(3, 80)), (5, prose(4, 80)), (None, prose(1, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = stages.drop_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted({text for _, text in rows})


def test_stages_follow_each_other_over_odd_rows(spark, odd_docs):
    docs = odd_docs
    for stage in KEEPING_COLUMNS:
        docs = stage(spark, docs, "").cache()
        assert docs.schema.simpleString() == odd_docs.schema.simpleString(), stage.__name__
        assert docs.count() > 0, stage.__name__
    packed = stages.pack_sequences(spark, docs, "")
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_stages_over_an_empty_table(spark, no_docs):
    for stage in (*KEEPING_COLUMNS, stages.pack_sequences):
        assert stage(spark, no_docs, "").count() == 0
