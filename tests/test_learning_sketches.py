"""Held-out quality of the matcher, the labelling sample and sketch error bounds."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from cadenza.functions.text import era_of
from cadenza.operators import labeling
from cadenza.plans import learning, reports, sessions
from cadenza.plans.layers import Songbook
from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matcher_held_out_accuracy(spark, scale, scratch_dir):
    root = data_dir(scale)
    pred = learning.train_candidate_matcher(spark, root, warehouse=scratch_dir)
    rows = pred.collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    accuracy = sum((r.score >= 0.5) == r.label for r in rows) / len(rows)
    assert accuracy >= 0.8
    scored = learning.score_candidates(spark, root, warehouse=scratch_dir)
    book = Songbook(spark, root)
    pairs = book.table("recordings").filter("standard_slug IS NOT NULL AND spotify_track_id IS NOT NULL")
    assert scored.count() == pairs.select("standard_slug", "spotify_track_id").distinct().count()
    assert scored.filter((F.col("score") >= 0.5) != F.col("is_match")).count() == 0


def test_sample_is_exact_size_deterministic_and_unlabelled(spark):
    root = data_dir("sf0.01")
    book = Songbook(spark, root)
    n = 25
    first = learning.sample_candidates_for_labeling(spark, root, n=n, seed=4)
    again = learning.sample_candidates_for_labeling(spark, root, n=n, seed=4)
    other = learning.sample_candidates_for_labeling(spark, root, n=n, seed=5)
    rows = first.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    assert sorted(map(tuple, rows)) != sorted(map(tuple, other.collect()))
    labelled = {(r.standard_slug, r.spotify_track_id) for r in book.table("match_labels").collect()}
    assert not any((r.standard_slug, r.track_id) in labelled for r in rows)
    verdict_rank = F.array_position(F.array(*[F.lit(v) for v in labeling.VERDICT_ORDER]), F.col("verdict"))
    pop = (
        book.judged.filter("standard_slug IS NOT NULL AND track_id IS NOT NULL")
        .groupBy("standard_slug", "track_id")
        .agg(F.min(verdict_rank).alias("vr"))
        .collect()
    )
    sizes = {}
    for r in pop:
        if (r.standard_slug, r.track_id) not in labelled:
            v = labeling.VERDICT_ORDER[r.vr - 1]
            sizes[v] = sizes.get(v, 0) + 1
    got = {}
    for r in rows:
        got[r.verdict] = got.get(r.verdict, 0) + 1
    assert got == {v: min(n, c) for v, c in sizes.items()}


def test_distinct_artist_estimates_within_five_percent(spark):
    root = data_dir("sf0.01")
    est = {r.standard_slug: r.est_artists for r in reports.approx_distinct_artists(spark, root).collect()}
    exact = {
        r.standard_slug: r.n
        for r in Songbook(spark, root)
        .table("recordings")
        .filter("standard_slug IS NOT NULL")
        .groupBy("standard_slug")
        .agg(F.countDistinct("artist_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_duration_quantiles_bracket_their_levels(spark):
    root = data_dir("sf0.01")
    book = Songbook(spark, root)
    dated = book.deduped.filter("release_date IS NOT NULL AND duration_ms IS NOT NULL").select(
        F.year("release_date").alias("y"), "duration_ms"
    )
    values = {}
    for r in dated.select(era_of(F.col("y")).alias("era"), "duration_ms").collect():
        values.setdefault(r.era, []).append(r.duration_ms)
    for r in reports.approx_duration_quantiles(spark, root).collect():
        xs = sorted(values[r.era])
        assert r.n == len(xs)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in xs
            below = bisect.bisect_left(xs, v) / len(xs)
            at_most = bisect.bisect_right(xs, v) / len(xs)
            assert below - 0.01 <= q <= at_most + 0.01


def test_heavy_hitters_bounds(spark):
    root = data_dir("sf0.01")
    calls = Songbook(spark, root).calls.filter("slug IS NOT NULL").withColumn("month", F.trunc("called_at", "month"))
    per = {(r.month, r.slug): r.n for r in calls.groupBy("month", "slug").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {}
    for (m, _), n in per.items():
        totals[m] = totals.get(m, 0) + n
    got = {(r.month, r.slug): r for r in sessions.approx_heavy_hitter_tunes(spark, root).collect()}
    for (m, s), n in per.items():
        if n >= 0.01 * totals[m]:
            assert (m, s) in got
        if n < 0.009 * totals[m]:
            assert (m, s) not in got
    for (m, s), r in got.items():
        assert abs(r.est_calls - per[(m, s)]) <= 0.001 * totals[m]
        assert abs(r.est_share - r.est_calls / totals[m]) < 1e-12
