"""Physical plans: no Cartesian products, Python only where pages are tokenised,
and column pruning down to the Parquet scan."""

from __future__ import annotations

import pytest

from cadenza.plans import ingestion, learning, reports, sessions, warehouse
from conftest import data_dir

# Jobs whose plans are checked; the writing, iterative and model-training jobs
# run actions while they build their result and are covered elsewhere.
JOBS = {
    **{n: getattr(ingestion, n) for n in [
        "latest_responses", "index_entries", "ranked_entries", "parse_detail_pages", "enrich_original_source",
        "validate_search_payloads", "flatten_search_hits", "search_coverage", "load_audit", "ingest_failures",
        "fetch_health"]},
    **{n: getattr(warehouse, n) for n in [
        "stage_standards", "stage_recordings", "parse_release_dates", "match_candidates", "dedupe_versions",
        "reissue_ratio", "dim_standards", "dim_artists", "dim_dates", "fct_recordings", "check_not_null",
        "check_unique", "check_relationships"]},
    **{n: getattr(reports, n) for n in [
        "most_recorded", "longevity_score", "canon_vs_sessions", "composer_footprint", "deep_cuts",
        "repertoire_by_era", "composer_catalog", "writer_partnerships", "duplicate_listings", "title_variants",
        "canon_drift", "catalog_coverage", "artist_repertoire_breadth", "recordings_timeline", "recordings_rollup",
        "instrument_mix", "calls_vs_recordings", "approx_distinct_artists", "approx_duration_quantiles",
        "approx_artist_similarity", "unrecorded_standards", "key_by_era"]},
    **{n: getattr(sessions, n) for n in [
        "call_counts", "resolve_called_titles", "session_setlists", "tune_transitions", "rolling_calls",
        "monthly_call_trend", "venue_repertoire", "caller_repertoire", "key_preferences", "late_calls", "duplicate_calls",
        "approx_heavy_hitter_tunes"]},
    "label_agreement": learning.label_agreement,
    "sample_candidates_for_labeling": learning.sample_candidates_for_labeling,
}
PAGE_JOBS = {"index_entries", "ranked_entries", "parse_detail_pages", "enrich_original_source", "ingest_failures", "canon_drift"}
PYTHON_NODES = ("MapInArrow", "MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    plan = plan_of(JOBS[name](spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    has_python = any(node in plan for node in PYTHON_NODES)
    assert has_python == (name in PAGE_JOBS)


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(sessions.key_preferences(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<call_id:bigint,slug:string,music_key:string>" in plan
    assert "IsNotNull(slug)" in plan
