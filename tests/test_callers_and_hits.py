"""Overlapping stays, practice lists, nested hits, table differences and year sketches."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cadenza.operators import quality, sessions
from cadenza.plans import reports
from cadenza.plans.layers import Songbook
from conftest import data_dir

EVENING = dt.datetime(2026, 3, 1, 20)


def minutes(n):
    return EVENING + dt.timedelta(minutes=n)


def test_stays_that_touch_or_last_for_days(spark):
    rng = random.Random(8)
    stays = {("ann", 1): (0, 60), ("ann", 2): (30, 90), ("ann", 3): (70, 70), ("bo", 1): (0, 5), ("bo", 2): (5, 9), ("cy", 4): (1, 1)}
    for session in range(60):
        low = rng.randrange(9000)
        stays["busy", session] = (low, low + rng.choice([0, 10, 200, 4000]))
    rows = [(caller, s, minutes(t)) for (caller, s), span in stays.items() for t in span] + [(None, 1, EVENING)]
    found = sessions.shared_caller_names(spark.createDataFrame(rows, "caller string, session_id long, called_at timestamp_ntz"))
    expected = {}
    for name in ("ann", "bo", "cy", "busy"):
        own = [span for (caller, _), span in stays.items() if caller == name]
        clashes = sum(a[0] <= b[1] and b[0] <= a[1] for i, a in enumerate(own) for b in own[:i])
        expected[name] = (len(own), clashes, max(sum(b[0] <= a[0] <= b[1] for b in own) for a in own))
    assert {r.caller: (r.n_sessions, r.n_clashes, r.min_people) for r in found.collect()} == expected
    assert expected["ann"] == (3, 2, 2)


def test_practice_list_of_one_evening(spark):
    calls = [(1, "ann", "a"), (1, "bo", "b"), (1, "bo", "b"), (1, "bo", "c"), (1, None, None)]
    rows = spark.createDataFrame([(i, *c) for i, c in enumerate(calls)], "call_id long, session_id long, caller string, slug string")
    found = {tuple(r) for r in sessions.practice_list(rows).collect()}
    assert found == {("ann", 1, "b", 2, 1), ("ann", 2, "c", 1, 1), ("bo", 1, "a", 1, 1)}


def long_log(spark):
    """500 made-up sessions of four calls, each delivered twice; a caller always calls the same tune."""
    calls = spark.range(2000).selectExpr(
        "id AS call_id", "id DIV 4 AS session_id", "concat('c', id % 4) AS caller", "concat('t', id % 4) AS slug",
        "timestamp_seconds(id)::timestamp_ntz AS called_at",
    )
    return calls.unionByName(calls)


def test_practice_list_of_a_long_log_takes_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sessions, "CALLS_PER_TASK", 40)
    calls = sessions.session_calls_once(long_log(spark))
    assert calls.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 100
    expected = {(f"c{i}", k + 1, f"t{j}", 500, 500) for i in range(4) for k, j in enumerate(j for j in range(4) if j != i)}
    assert {tuple(r) for r in sessions.practice_list(calls).collect()} == expected


def test_transitions_of_a_long_log_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sessions, "CALLS_PER_TASK", 40)
    calls = sessions.session_calls_once(long_log(spark), F.col("slug") != "t1")
    assert calls.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 75
    assert {tuple(r) for r in sessions.tune_transitions(calls).collect()} == {("t0", "t2", 500, 500), ("t2", "t3", 500, 500)}


def test_planted_extra_lost_and_repeated_rows(spark):
    kind = "a string, b int"
    stored = spark.createDataFrame([("same", 1), ("same", 1), ("lost", None), ("twice", 2), ("twice", 2), (None, None)], kind)
    new = spark.createDataFrame([("same", 1), ("same", 1), ("extra", 3), ("twice", 2), (None, None), ("Same", 1)], kind)
    found = {tuple(r) for r in quality.row_differences(stored, new, ["a", "b"]).collect()}
    assert found == {("lost", None, 1, 0), ("twice", 2, 2, 1), ("extra", 3, 0, 1), ("Same", 1, 0, 1)}


def test_artists_between_years_within_five_percent(spark, scratch_dir):
    root = data_dir("sf0.1")
    found = {(r.first_year, r.last_year): r.est_artists for r in reports.artists_between_years(spark, root, warehouse=scratch_dir).collect()}
    rows = Songbook(spark, root).deduped.filter("release_date is not null").select(F.year("release_date"), "artist_id").distinct().collect()
    years = sorted({r[0] for r in rows})
    assert len(found) == len(years) * (len(years) + 1) // 2
    for (first, last), estimate in found.items():
        exact = len({artist for year, artist in rows if first <= year <= last})
        assert abs(estimate - exact) <= 0.05 * exact
