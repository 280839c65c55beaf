"""Shards are near equal, places have no gaps, and a rebalancing moves few slots."""

from __future__ import annotations

import zlib

from vitrine.llm import queries
from vitrine.llm.sharding import SlotMap, shard_documents, with_slots


def test_the_shard_job_saves_its_slot_map(spark, odd_docs, scratch, monkeypatch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(queries, "new_run_dir", lambda _, name: f"{scratch}/{name}")
    shards = {r.virtual_slot: r.shard for r in queries.document_shards(spark, scratch).collect()}
    saved = SlotMap.load(spark, f"{scratch}/slot_map", 1)
    assert all(saved.shards[slot] == shard for slot, shard in shards.items())


def test_every_row_has_a_place(odd_docs, odd_rows):
    got = shard_documents(odd_docs, 4).collect()
    assert len(got) == len(odd_rows)
    texts = {r[0]: r[1] or "" for r in odd_rows}
    for r in got:
        data = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_sizes_are_near_equal(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', cast(50 + id % 200 AS int)) AS text")
    sizes = [r[1] for r in shard_documents(docs, 16).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) < 0.01 * sum(sizes) / 16


def test_nothing(no_docs):
    assert shard_documents(no_docs).count() == 0


def test_rebalancing_moves_little_and_versions_stay(spark, scratch):
    sizes = [100 + k % 7 for k in range(512)]
    first = SlotMap.fit(sizes, 8)
    grown = first.rebalanced(sizes, 9)
    moved = [k for k in range(512) if first.shards[k] != grown.shards[k]]
    assert len(moved) <= 512 / 9 + 8 and {grown.shards[k] for k in moved} == {8}
    shrunk = grown.rebalanced(sizes, 8)
    assert max(shrunk.shards) == 7
    first.save(spark, scratch + "/map")
    grown.save(spark, scratch + "/map")
    assert SlotMap.load(spark, scratch + "/map") == grown
    assert SlotMap.load(spark, scratch + "/map", 1) == first


def test_kept_map_is_edited(spark, odd_docs, scratch):
    folder = scratch + "/map"
    before = {(r.virtual_slot, r.shard) for r in shard_documents(odd_docs, 4, folder).collect()}
    after = {(r.virtual_slot, r.shard) for r in shard_documents(odd_docs, 4, folder).collect()}
    assert before == after and SlotMap.load(spark, folder).version == 2


def test_an_edited_text_keeps_its_slot(spark):
    rows = lambda suffix: spark.createDataFrame([(k, f"text {k}{suffix}") for k in range(50)] + [(None, "no id")], "doc_id long, text string")
    slots = [sorted((str(r.doc_id), r.virtual_slot) for r in with_slots(rows(suffix)).collect()) for suffix in ("", " edited")]
    assert slots[0] == slots[1]
