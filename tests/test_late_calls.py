"""Streams over the call log take calls that arrive long after their session."""

from __future__ import annotations

from datetime import datetime, timedelta

from cadenza.operators.fetch import fetch_health
from cadenza.sources.tables import SCHEMAS
from cadenza.streaming import calls

EVENING = datetime(2026, 3, 1, 20, 30)


def land(spark, folder, *rows):
    """Add a file of made-up calls: (call_id, called_at, received_at)."""
    kind = SCHEMAS["session_calls"]
    known = [{"call_id": i, "session_id": 1, "venue": "cellar", "slug": f"tune-{i}", "called_at": at, "received_at": got} for i, at, got in rows]
    spark.createDataFrame([tuple(r.get(f.name) for f in kind) for r in known], kind).coalesce(1).write.mode("append").parquet(folder)


def test_very_late_call_counts_also_after_restart(spark, scratch_dir):
    source = f"{scratch_dir}/calls"
    run = lambda: calls.start_session_summary(spark, source, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination()
    land(spark, source, (1, EVENING, EVENING), (2, EVENING + timedelta(days=50), EVENING + timedelta(days=50)))
    run()
    land(spark, source, (3, EVENING + timedelta(hours=1), EVENING + timedelta(days=41)))
    run()
    (found,) = calls.read_session_summary(spark, f"{scratch_dir}/out").collect()
    assert (found.n_calls, found.n_tunes, found.first_called_at) == (3, 3, EVENING)


def test_hours_do_not_depend_on_the_time_zone(spark, scratch_dir):
    land(spark, f"{scratch_dir}/calls", (1, EVENING, EVENING))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for query in calls.start_call_counts(spark, f"{scratch_dir}/calls", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"):
            query.awaitTermination()
        (found,) = calls.read_call_counts(spark, f"{scratch_dir}/out").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (found.window_start, found.n_calls) == (datetime(2026, 3, 1, 20), 1)


def test_host_of_a_malformed_url(spark):
    fetches = spark.createDataFrame([("https://C.test/a b.htm", 200, EVENING), ("no url", 200, EVENING)], "url string, status int, fetched_at timestamp_ntz")
    assert {r.host for r in fetch_health(fetches).collect()} == {"c.test", None}


def test_a_call_dated_in_the_future_costs_no_other_call(spark, scratch_dir):
    source = f"{scratch_dir}/calls"

    def run():
        for query in calls.start_call_counts(spark, source, f"{scratch_dir}/out", f"{scratch_dir}/ckpt"):
            query.awaitTermination()

    land(spark, source, (1, EVENING + timedelta(days=10), EVENING))
    run()
    for i in range(2, 5):
        land(spark, source, (i, EVENING + timedelta(minutes=i), EVENING + timedelta(minutes=i)), (i, EVENING + timedelta(minutes=i), EVENING + timedelta(minutes=i)))
        run()
    found = calls.read_call_counts(spark, f"{scratch_dir}/out").collect()
    assert {r.slug: r.n_calls for r in found} == {"tune-1": 1, "tune-2": 1, "tune-3": 1, "tune-4": 1}


def test_a_late_call_lands_between_two_others(spark, scratch_dir):
    source, out = f"{scratch_dir}/calls", f"{scratch_dir}/out"

    def pairs():
        calls.start_next_tunes(spark, source, out, f"{scratch_dir}/ckpt").awaitTermination()
        return {(r.from_slug, r.to_slug): r.n_transitions for r in calls.read_transitions(spark, out).collect()}

    land(spark, source, (1, EVENING, EVENING), (3, EVENING + timedelta(minutes=20), EVENING + timedelta(minutes=20)))
    assert pairs() == {("tune-1", "tune-3"): 1}
    land(spark, source, (2, EVENING + timedelta(minutes=10), EVENING + timedelta(days=9)))
    assert pairs() == {("tune-1", "tune-2"): 1, ("tune-2", "tune-3"): 1}
    assert [(r.from_slug, r.position, r.share) for r in calls.read_next_tunes(spark, out).orderBy("from_slug").collect()] == [("tune-1", 1, 1.0), ("tune-2", 1, 1.0)]
