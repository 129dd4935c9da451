"""Search payload verdicts, hit flattening, candidate matching and reissue collapse.

Payloads, titles and artists here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cadenza.operators import matching, staging, star

TS = dt.datetime(2026, 1, 1)


def track(i, artists=None, album=True, duration=180000):
    t = {"id": f"t{i}", "name": f"Song {i}", "duration_ms": duration}
    if artists is not ...:
        t["artists"] = artists if artists is not None else [{"id": "ar1", "name": "Ann"}, {"id": "ar2", "name": "Guest"}]
    if album:
        t["album"] = {"name": "Album", "release_date": "1959"}
    return t


def payload(items=..., tracks=...):
    if tracks is not ...:
        return json.dumps({"tracks": tracks})
    return json.dumps({"tracks": {"items": items, "limit": 10, "total": 1}})


def _staged(spark, recs, stds):
    recordings = spark.createDataFrame(
        recs,
        "standard_slug string, spotify_track_id string, track_name string, artist_name string, artist_id string, "
        "album_name string, album_release_date string, duration_ms int, ingested_at timestamp_ntz",
    )
    standards = spark.createDataFrame(
        stds,
        "rank int, title string, slug string, composer string, lyricist string, year int, original_source string, "
        "detail_url string, scraped_at timestamp_ntz, catalog_id string",
    )
    return staging.stage_recordings(recordings), star.dim_standards(staging.stage_standards(standards))


def std(rank, title, slug, year=1931, catalog="cl-1"):
    return (rank, title, slug, "Ada", "Bo", year, None, f"https://c.test/compositions-0/{slug}.htm", TS, catalog)


def rec(slug, tid, name, artist, date="1959", dur=180000, album="Album"):
    return (slug, tid, name, "Artist " + (artist or ""), artist, album, date, dur, TS)


def test_match_verdicts(spark):
    stds = [std(1, "Amber Road", "amber"), std(2, "Salt & Rain", "salt", year=1960), std(3, "Solo", "solo")]
    recs = [
        rec("amber", "t1", "Amber Road - Remastered 1999", "a1"),
        rec("salt", "t2", "Salt and Rain (Live)", "a1", date="1961-04-01"),
        rec("amber", "t3", "My Amber Road Party", "a1"),
        rec("salt", "t4", "Salt & Rain", "a2", date="1959-05"),
        rec("solo", "t5", "Solo", "a3"),
        rec("amber", None, "Amber Road", "a1"),
        rec("nowhere", "t6", "Amber Road", "a1"),
        rec("amber", "t7", "Amber Road", None),
        rec("salt", "t8", "SALT AND RAIN", "a2", date=None),
    ]
    staged, dims = _staged(spark, recs, stds)
    got = {(r.track_id, r.standard_slug): r.verdict for r in matching.match_candidates(staged, dims).collect()}
    assert got == {
        ("t1", "amber"): "accepted",
        ("t2", "salt"): "accepted",
        ("t3", "amber"): "title_mismatch",
        ("t4", "salt"): "predates",
        ("t5", "solo"): "weak_artist",
        (None, "amber"): "missing_key",
        ("t6", "nowhere"): "missing_key",
        ("t7", "amber"): "missing_key",
        ("t8", "salt"): "weak_artist",
    }


def test_dedupe_chains_durations(spark):
    stds = [std(1, "Amber Road", "amber"), std(2, "Solo", "solo")]
    recs = [
        rec("amber", "t1", "Amber Road", "a1", dur=180000, date="1960"),
        rec("amber", "t2", "Amber Road", "a1", dur=182000, date="1958-03"),
        rec("amber", "t3", "Amber Road - Remastered", "a1", dur=184000, date="1958-03"),
        rec("amber", "t4", "Amber Road", "a1", dur=186001, date=None),
        rec("amber", "t5", "Amber Road", "a1", dur=None),
        rec("amber", "t6", "Amber Road (Live)", "a1", dur=181000),
        rec("amber", "t2", "Amber Road", "a1", dur=182000, date="1958-03"),
        rec("solo", "t9", "Solo", "a1"),
    ]
    staged, dims = _staged(spark, recs, stds)
    judged = matching.judge_candidates(staged, dims)
    deduped = matching.dedupe_versions(judged).filter(F.col("standard_slug") == "amber")
    got = sorted((r.track_id, r.n_versions, r.is_live) for r in deduped.collect())
    # t1..t3 chain into one recording (t2 survives: earliest, not remastered);
    # t4 is 2001 ms above t3; the NULL duration and the live take stand alone.
    assert got == [("t2", 3, False), ("t4", 1, False), ("t5", 1, False), ("t6", 1, True)]
    ratio = matching.reissue_ratio(judged, matching.dedupe_versions(judged)).filter("standard_slug = 'amber'").collect()[0]
    assert (ratio.n_candidates, ratio.n_recordings) == (6, 4)


def test_dim_standards_best_rank(spark):
    stds = [
        std(5, "Amber Road", "amber", catalog="cl-2"),
        std(5, "Amber  Road", "amber", catalog="cl-1"),
        std(9, "Amber", "amber", catalog="cl-3"),
        std(2, "Solo", "solo"),
    ]
    _, dims = _staged(spark, [], stds)
    got = {r.slug: (r.title, r.canon_rank, r.catalog_id, r.n_lists) for r in dims.collect()}
    assert got == {"amber": ("Amber  Road", 5, "cl-1", 3), "solo": ("Solo", 2, "cl-1", 1)}


def test_release_date_parsing_distinct(spark):
    recs = [rec("a", "t1", "A", "x", date=d) for d in ["1959", " 1959", "1959-02-30", "", None, "0000"]]
    staged, _ = _staged(spark, recs, [])
    raw = spark.createDataFrame([(r[6],) for r in recs], "album_release_date string")
    got = {r.album_release_date: (r.release_date, r.date_precision) for r in staging.parse_release_dates(raw).collect()}
    assert got == {"1959": (dt.date(1959, 1, 1), "year"), "1959-02-30": (None, None), "0000": (None, None)}
    assert staged.count() == len(recs)
