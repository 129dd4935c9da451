"""Ingestion jobs that write tables: refresh, refusal, audit and reruns.

Sites, pages and search payloads here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from cadenza.operators import fetch
from cadenza.plans import ingestion
from cadenza.plans.tables import read_written, replace_table
from cadenza.sources.tables import SCHEMAS

BASE = "https://c.test"
TS = dt.datetime(2026, 1, 1)


def index_html(slugs):
    links = "".join(f'<tr><td><a href="../compositions-0/{s}.htm">{s.title()}</a></td></tr>' for s in slugs)
    return f"<html><body><table>{links}</table></body></html>"


def detail_html(composer):
    return (
        "<html><body><p>Song (1931) from the musical \"Show\"</p>"
        f"<table><tr><td>Rank</td><td>1</td></tr><tr><td>Music</td><td>{composer}</td></tr></table></body></html>"
    )


def write_inputs(spark, root, second_page="empty", searches=True):
    pages = [(f"{BASE}/compositions/index.htm", 200, index_html(["amber", "salt"]))]
    if second_page == "empty":
        pages.append((f"{BASE}/compositions/index2.htm", 200, "<html></html>"))
    elif second_page == "down":
        pages.append((f"{BASE}/compositions/index2.htm", None, None))
    pages += [
        (f"{BASE}/compositions-0/amber.htm", 200, detail_html("Ada")),
        (f"{BASE}/compositions-0/salt.htm", 404, "<html>missing</html>"),
    ]
    responses = [(u, s, bytearray(b.encode()) if b is not None else None, TS) for u, s, b in pages]
    spark.createDataFrame(responses, SCHEMAS["responses"]).write.mode("overwrite").parquet(f"{root}/responses.parquet")
    spark.createDataFrame([("cl-1", BASE, "Test")], SCHEMAS["catalog_sites"]).write.mode("overwrite").parquet(
        f"{root}/catalog_sites.parquet"
    )
    items = [{"id": "t1", "name": "Amber", "duration_ms": 1, "artists": [{"id": "a", "name": "A"}], "album": None}]
    rows = []
    if searches:
        rows = [
            ('track:"Amber"', 200, json.dumps({"tracks": {"items": items}}), TS),
            ('track:"Salt"', 503, "{}", TS),
        ]
    spark.createDataFrame(rows, SCHEMAS["search_responses"]).write.mode("overwrite").parquet(f"{root}/search_responses.parquet")
    spark.createDataFrame([], SCHEMAS["standards"]).write.mode("overwrite").parquet(f"{root}/standards.parquet")


def test_ingest_standards_and_rerun(spark, scratch_dir):
    root, wh = f"{scratch_dir}/in", f"{scratch_dir}/wh"
    write_inputs(spark, root)
    first = sorted(map(tuple, ingestion.ingest_standards(spark, root, warehouse=wh).collect()))
    assert [(r[0], r[2], r[3], r[5]) for r in first] == [(1, "amber", "Ada", 1931), (2, "salt", None, None)]
    again = sorted(map(tuple, ingestion.ingest_standards(spark, root, warehouse=wh).collect()))
    assert first == again
    failures = {(r.stage, r.reason) for r in read_written(spark, wh, "audit", "standards_failures").collect()}
    assert failures == {("detail", "http_error")}
    audit = {(r.scope, r.key): r.n_rows for r in read_written(spark, wh, "audit", "load_audit").collect()}
    assert audit[("table", "standards")] == 2 and audit[("table", "recordings")] == 0


def test_transport_failure_refuses_and_keeps_table(spark, scratch_dir):
    root, wh = f"{scratch_dir}/in", f"{scratch_dir}/wh"
    write_inputs(spark, root)
    ingestion.ingest_standards(spark, root, warehouse=wh)
    write_inputs(spark, root, second_page="down")
    with pytest.raises(ingestion.IngestionRefused):
        ingestion.ingest_standards(spark, root, warehouse=wh)
    assert read_written(spark, wh, "raw", "standards").count() == 2
    # With top_n = 2 the second page is never needed, so the run succeeds.
    assert ingestion.ingest_standards(spark, root, top_n=2, warehouse=wh).count() == 2


def test_negative_top_n_empties_the_table(spark, scratch_dir):
    root, wh = f"{scratch_dir}/in", f"{scratch_dir}/wh"
    write_inputs(spark, root)
    ingestion.ingest_standards(spark, root, warehouse=wh)
    assert ingestion.ingest_standards(spark, root, top_n=-1, warehouse=wh).count() == 0
    assert read_written(spark, wh, "raw", "standards").schema.names == SCHEMAS["standards"].names


def test_run_ingestion_and_empty_standards_keep_recordings(spark, scratch_dir):
    root, wh = f"{scratch_dir}/in", f"{scratch_dir}/wh"
    write_inputs(spark, root)
    recs = ingestion.run_ingestion(spark, root, warehouse=wh).collect()
    assert [(r.standard_slug, r.spotify_track_id) for r in recs] == [("amber", "t1")]
    fails = {(r.key, r.reason) for r in read_written(spark, wh, "audit", "recordings_failures").collect()}
    assert fails == {('track:"Salt"', "http_error")}
    hits = {r.key: r.n_rows for r in read_written(spark, wh, "audit", "load_audit").filter(F.col("scope") == "hits").collect()}
    assert hits == {"amber": 1, "salt": 0}
    # A run whose new standards table is empty keeps the stored recordings.
    kept = ingestion.run_ingestion(spark, root, top_n=-1, warehouse=wh).collect()
    assert read_written(spark, wh, "raw", "standards").count() == 0
    assert [(r.standard_slug, r.spotify_track_id) for r in kept] == [("amber", "t1")]


def test_ingest_recordings_refuses_empty_standards(spark, scratch_dir):
    root, wh = f"{scratch_dir}/in", f"{scratch_dir}/wh"
    write_inputs(spark, root)
    assert ingestion.ingest_recordings(spark, root, warehouse=wh).count() == 0
    empty_standards = spark.createDataFrame([], SCHEMAS["standards"])
    no_searches = spark.createDataFrame([], SCHEMAS["search_responses"])
    with pytest.raises(ingestion.IngestionRefused):
        ingestion.write_recordings(spark, empty_standards, no_searches, wh)


def test_refused_recordings_write_nothing(spark, scratch_dir):
    write_inputs(spark, f"{scratch_dir}/in")
    assert ingestion.ingest_recordings(spark, f"{scratch_dir}/in", warehouse=f"{scratch_dir}/wh").count() == 0
    assert not os.path.exists(f"{scratch_dir}/wh")


def test_outcomes_equal_those_of_the_whole_pages(spark):
    """Fetches at one moment are decided by status 200, then by the smaller body."""
    fetches = [("a", 200, b"x", 1), ("a", 503, b"x", 1), ("a", 404, b"a", 0), ("b", 404, b"b", 1), ("b", None, None, 1), ("b", 302, b"a", 1)]
    fetches += [("c", 500, None, 1), ("c", None, b"z", 1), ("d", None, None, 1), ("d", 200, None, 0), ("e", 200, b"", 1), ("e", 200, b"", 1)]
    rows = [(u, s, None if b is None else bytearray(b), TS + dt.timedelta(hours=h)) for u, s, b, h in fetches]
    for some in (rows, [r for r in rows if r[0] not in "bc"]):
        responses = spark.createDataFrame(some, SCHEMAS["responses"])
        whole = fetch.latest_responses(responses).select("url", "outcome", "fetched_at")
        assert sorted(map(tuple, fetch.latest_outcomes(responses).collect())) == sorted(map(tuple, whole.collect()))


def test_raw_tables_registered_in_catalog(spark, scratch_dir):
    root, wh = f"{scratch_dir}/in", f"{scratch_dir}/wh"
    write_inputs(spark, root)
    ingestion.ingest_standards(spark, root, warehouse=wh)
    ingestion.ensure_raw_tables(spark, wh, database="raw_catalog_test")
    spark.sql("REFRESH TABLE raw_catalog_test.standards")
    assert spark.table("raw_catalog_test.standards").count() == 2
    assert spark.table("raw_catalog_test.recordings").count() == 0


def test_failed_write_keeps_the_stored_table(spark, scratch_dir):
    for rows in (3, 5):
        replace_table(spark.range(rows), scratch_dir, "raw", "numbers")
        assert read_written(spark, scratch_dir, "raw", "numbers").count() == rows
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), scratch_dir, "raw", "numbers")
    assert read_written(spark, scratch_dir, "raw", "numbers").count() == 5
