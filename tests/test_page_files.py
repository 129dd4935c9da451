"""Saved pages, made up for the test: empty, missing, shared and unnamed files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cadenza.plans import ingestion
from cadenza.plans.tables import read_written
from cadenza.sources.pages import MANIFEST_SCHEMA, page_files, read_manifest, unmatched_files

TS = dt.datetime(2026, 1, 1, 12, 0, 0, 123456)


def save(spark, root, files, entries):
    for name, content in files.items():
        path = os.path.join(root, "pages", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(content)
    spark.createDataFrame([(url, 200, TS, name) for url, name in entries], MANIFEST_SCHEMA).write.parquet(f"{root}/manifest.parquet")


def test_import_and_report(spark, scratch_dir):
    files = {"a b%20c é.htm": b"\xff\x00caf\xe9", "deep/er/x.htm": b"shared", "empty.htm": b"", "stray.htm": b"?"}
    entries = [("http://c.test/A", "a b%20c é.htm"), ("http://c.test/a", "deep/er/x.htm"), ("http://c.test/a", "deep/er/x.htm"), ("e", "empty.htm"), ("n", None), ("lost", "gone.htm")]
    save(spark, scratch_dir, files, entries)
    wh = f"{scratch_dir}/wh"
    found = ingestion.import_page_files(spark, scratch_dir, warehouse=wh).collect()
    bodies = sorted(((r.url, None if r.body is None else bytes(r.body), r.fetched_at) for r in found), key=repr)
    assert bodies == sorted(((url, files[name] if name else None, TS) for url, name in entries if name != "gone.htm"), key=repr)
    problems = {tuple(r) for r in read_written(spark, wh, "audit", "page_file_problems").collect()}
    assert problems == {("missing_file", "gone.htm", "lost"), ("unnamed_file", "stray.htm", None)}


def test_report_does_not_load_the_files(spark, scratch_dir):
    save(spark, scratch_dir, {"a.htm": b"x"}, [("u", "a.htm")])
    manifest = read_manifest(spark, scratch_dir)
    report = unmatched_files(manifest, page_files(spark, scratch_dir, manifest))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<path:string>" in plan and "content:binary" not in plan


def test_one_task_reads_many_small_files(spark, scratch_dir):
    n = 4 * spark.sparkContext.defaultParallelism
    names = [f"{i}.htm" for i in range(n)]
    save(spark, scratch_dir, {name: b"x" for name in names}, [(name, name) for name in names])
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    # Every file is a partition of its own then, as about 30 small ones are by default.
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")
    try:
        files = page_files(spark, scratch_dir, read_manifest(spark, scratch_dir)).select("file", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
    assert sorted(r.file for r in files) == sorted(names)
    assert len({r.task for r in files}) <= n // 4
