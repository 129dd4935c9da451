"""Versions of list entries over several loads, and ranks at the time of a call,
against plain loops over made-up loads."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cadenza.operators.history import HISTORY_SCHEMA, canon_rank_at_call, record_load
from cadenza.plans import ingestion, sessions
from cadenza.plans.layers import Songbook
from cadenza.sources.tables import SCHEMAS
from conftest import data_dir

START = dt.datetime(2026, 1, 1)


def made_up_loads(seed=5, n_loads=6):
    """Each load: {(list, slug): (values, scraped_at)}; a list may be missing and a slug may come and go."""
    rng = random.Random(seed)
    loads = []
    for n in range(n_loads):
        load = {}
        for catalog in "abc":
            if rng.random() < 0.8:
                at = START + dt.timedelta(days=40 * n, hours=rng.randrange(5))
                for slug in rng.sample(["s1", "s2", "s3", "s4", "s5"], 3):
                    load[catalog, slug] = ((rng.randint(1, 3), "T", rng.choice([None, "Ada"]), None, rng.choice([None, 1930])), at)
        loads.append(load)
    return loads


def table(spark, load):
    names = SCHEMAS["standards"].names
    rows = []
    for (catalog, slug), ((rank, title, composer, lyricist, year), at) in load.items():
        row = dict(rank=rank, title=title, slug=slug, composer=composer, lyricist=lyricist, year=year, detail_url="u", scraped_at=at, catalog_id=catalog)
        # The same slug at a worse rank of the same list counts for nothing.
        rows += [tuple(row.get(c) for c in names), tuple({**row, "rank": rank + 50, "title": "worse"}.get(c) for c in names)]
    return spark.createDataFrame(rows, SCHEMAS["standards"])


def plain_history(loads):
    versions = {}
    for load in loads:
        dates = {catalog: max(at for (c, _), (_, at) in load.items() if c == catalog) for catalog, _ in load}
        for entry, own in versions.items():
            if entry[0] in dates and own[-1][2] is None and (entry not in load or load[entry][0] != own[-1][0]):
                own[-1][2] = dates[entry[0]]
        for entry, (values, at) in load.items():
            own = versions.setdefault(entry, [])
            if not own or own[-1][2] is not None:
                own.append([values, at, None])
    return sorted(((*entry, i + 1, *v[0], v[1], v[2]) for entry, own in versions.items() for i, v in enumerate(own)), key=repr)


def recorded(spark, loads):
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for load in loads:
        history = record_load(history, table(spark, load)).checkpoint()
    return history


@pytest.fixture(scope="module")
def history(spark):
    return recorded(spark, made_up_loads()).cache()


def test_history_equals_plain_loops(spark, history):
    assert history.columns == HISTORY_SCHEMA.names
    found = sorted(map(tuple, history.collect()), key=repr)
    assert found == plain_history(made_up_loads())
    assert max(r[2] for r in found) > 2


def test_recording_a_load_again_changes_nothing(spark, history):
    again = record_load(history, table(spark, made_up_loads()[-1]))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, history.collect()), key=repr)


def test_rank_at_call_equals_search_of_all_versions(spark, history):
    versions = history.collect()
    edges = sorted({v.valid_from for v in versions} | {v.valid_to for v in versions if v.valid_to})
    times = [edge + dt.timedelta(microseconds=d) for edge in edges for d in (-1, 0, 1)] + [dt.datetime(1950, 1, 1), dt.datetime(9000, 1, 1)]
    calls = [(i, at, slug) for i, (at, slug) in enumerate((at, slug) for at in times for slug in ("s1", "s2", "unknown", None))]

    def expected(at, slug):
        valid = [v for v in versions if v.slug == slug and v.valid_from <= at and (v.valid_to is None or v.valid_to > at)]
        return min((v.rank for v in valid), default=None), len({v.catalog_id for v in valid})

    found = canon_rank_at_call(spark.createDataFrame(calls, "call_id long, called_at timestamp_ntz, standard_slug string"), history)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(*call, *expected(*call[1:])) for call in calls]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_history_of_the_landed_load(spark, scale, scratch_dir):
    root = data_dir(scale)
    first = ingestion.standards_history(spark, root, warehouse=scratch_dir).collect()
    assert {r.version for r in first} == {1, 2} and len(set(r[:3] for r in first)) == len(first)
    assert sorted(map(repr, first)) == sorted(map(repr, ingestion.standards_history(spark, root, warehouse=scratch_dir).collect()))
    stored = Songbook(spark, root).table("standards").select("catalog_id", "slug").distinct().count()
    assert len([r for r in first if r.valid_from < dt.datetime(2026, 12, 1)]) == stored


def test_every_call_has_one_rank_row(spark):
    root = data_dir("sf0.01")
    found = sessions.calls_with_canon_rank(spark, root)
    assert found.count() == found.select("call_id").distinct().count() == Songbook(spark, root).fct_session_calls.count()
    by_time = found.groupBy(F.col("called_at") < dt.datetime(2026, 6, 24)).agg(F.count("canon_rank").alias("n")).collect()
    assert {r[0]: r.n > 0 for r in by_time} == {True: False, False: True}
