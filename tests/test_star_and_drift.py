"""Star schema tests on a built star and on planted defects; ranking drift.

Rankings and keys here are made up for the test.
"""

from __future__ import annotations

from cadenza.operators import canon, quality
from cadenza.plans import warehouse
from conftest import data_dir


def test_built_star_passes_its_tests(spark, scratch_dir):
    results = warehouse.test_star_schema(spark, data_dir("sf0.01"), warehouse=scratch_dir).collect()
    assert len(results) == 13
    assert all(r.passed and r.n_failures == 0 for r in results)


def test_planted_defects_are_reported(spark):
    dim_standards = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "slug string")
    dim_artists = spark.createDataFrame([("x",), ("y",)], "artist_id string")
    dim_dates = spark.createDataFrame([(19590101,), (19590101,), (19590101,)], "date_key int")
    fct = spark.createDataFrame(
        [
            ("k1", "a", "x", 19590101),
            ("k1", "zzz", "x", None),
            ("k2", "b", "nobody", 20000101),
            ("k3", None, None, None),
        ],
        "recording_key string, standard_slug string, artist_id string, date_key int",
    )
    got = {r.test: r.n_failures for r in quality.star_tests(dim_standards, dim_artists, dim_dates, fct).collect()}
    assert got == {
        "not_null:dim_standards.slug": 1,
        "unique:dim_standards.slug": 1,
        "not_null:dim_artists.artist_id": 0,
        "unique:dim_artists.artist_id": 0,
        "not_null:dim_dates.date_key": 0,
        "unique:dim_dates.date_key": 1,
        "not_null:fct_recordings.recording_key": 0,
        "unique:fct_recordings.recording_key": 1,
        "not_null:fct_recordings.standard_slug": 1,
        "not_null:fct_recordings.artist_id": 1,
        "relationships:fct_recordings.standard_slug": 1,
        "relationships:fct_recordings.artist_id": 1,
        "relationships:fct_recordings.date_key": 1,
    }


def test_canon_drift_statuses(spark):
    previous = spark.createDataFrame(
        [("c1", 1, "a"), ("c1", 2, "b"), ("c1", 3, "c"), ("c1", 4, "d"), ("c1", 9, "d"), ("c1", 5, None)],
        "catalog_id string, rank int, slug string",
    )
    current = spark.createDataFrame(
        [("c1", 1, "b"), ("c1", 2, "a"), ("c1", 3, "c"), ("c1", 4, "e"), ("c2", 1, "a")],
        "catalog_id string, rank int, slug string",
    )
    got = {(r.catalog_id, r.slug): (r.prev_rank, r.cur_rank, r.change, r.status) for r in canon.canon_drift(current, previous).collect()}
    assert got == {
        ("c1", "a"): (1, 2, -1, "down"),
        ("c1", "b"): (2, 1, 1, "up"),
        ("c1", "c"): (3, 3, 0, "same"),
        ("c1", "d"): (4, None, None, "dropped"),
        ("c1", "e"): (None, 4, None, "new"),
        ("c2", "a"): (None, 1, None, "new"),
    }
