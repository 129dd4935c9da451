"""Shards hold every row once, evenly and in an order that only the seed changes."""

from __future__ import annotations

from collections import Counter

from cadenza.llm.sharding import shuffle_into_shards, write_shards


def test_every_row_once_and_evenly(spark, scratch_dir):
    rows = [(i, f"text {i % 50}", i) for i in range(1003)] + [(None, None, 1), (None, "", 2), (7, "text 7", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    found = shuffle_into_shards(docs, 16, seed=3, bucket_bytes=200).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((i, t) for i, t, _ in rows)
    shards = {s: sorted(r.slot for r in found if r.shard == s) for s in range(16)}
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    again = shuffle_into_shards(docs.repartition(5), 16, seed=3, bucket_bytes=200).collect()
    place = lambda found: {(r.shard, r.slot): (r.doc_id, r.text) for r in found}
    assert place(found) == place(again)
    other = shuffle_into_shards(docs, 16, seed=4, bucket_bytes=200)
    assert place(other.collect()) != place(found)
    write_shards(other, f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == len(rows)


def test_empty_table(spark):
    assert shuffle_into_shards(spark.createDataFrame([], "doc_id long, text string"), 4).collect() == []
