"""The pipeline over the smallest tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_columns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = corpus_pipeline.run(spark, root)
    assert found.columns == [*docs.columns, "shard", "slot"]
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    assert 0.4 * docs.count() < len(ids) < docs.count()


def test_stages_on_repeated_rows_and_clashing_names(spark, scratch_dir):
    """Every stage keeps extra columns, whatever they are called, and one row of a document delivered twice."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    few = spark.read.parquet(f"{root}/documents.parquet").orderBy("doc_id").limit(60)
    extra = {name: F.concat(F.lit(name), "doc_id") for name in ("id", "start", "copy", "row", "text_key", "component_id")}
    docs = few.withColumns(extra)
    docs = docs.union(docs.where("doc_id < 10")).union(docs.limit(1).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.lit(None).cast("long")))
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, root)
        assert found.columns[: len(docs.columns)] == docs.columns, name
        rows = found.where("doc_id is not null").collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in extra), name
        if name == "near duplicates":
            assert len({r.doc_id for r in rows}) == len(rows)
