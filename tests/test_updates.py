"""Updating a stored star and publishing the dashboard's tables."""

from __future__ import annotations

import pytest

from cadenza.operators.star import row_changes
from cadenza.plans import ingestion, reports, warehouse
from cadenza.plans.tables import read_written
from conftest import data_dir
from test_ingestion import write_inputs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_row_changes_counts_keys_once(spark):
    kinds = "id string, a int, b string"
    old = spark.createDataFrame([("gone", 1, "x"), ("same", None, None), ("new text", 1, "x"), ("now null", 1, "x"), (None, 1, "x")], kinds)
    new = spark.createDataFrame([("same", None, None), ("new text", 1, "y"), ("now null", None, "x"), (None, 1, "x"), ("more", 1, "x")], kinds)
    assert rows(row_changes(old, new, "id")) == [(1, 1, 2, 2)]
    assert rows(row_changes(old.limit(0), new.limit(0), "id")) == [(0, 0, 0, 0)]


def test_star_follows_the_landed_data(spark, scratch_dir):
    root = data_dir("sf0.001")
    warehouse.build_star_schema(spark, root, warehouse=scratch_dir)
    stored = {name: {r[key]: r for r in read_written(spark, scratch_dir, "marts", name).collect()} for name, key in warehouse.STAR_KEYS.items()}
    changes = {r.table_name: r for r in warehouse.update_star(spark, root, warehouse=scratch_dir).collect()}
    assert set(changes) == set(stored)
    for name, key in warehouse.STAR_KEYS.items():
        old, new = stored[name], {r[key]: r for r in read_written(spark, scratch_dir, "marts", name).collect()}
        both = old.keys() & new.keys()
        changed = sum(old[k] != new[k] for k in both)
        assert tuple(changes[name])[1:] == (len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed, len(both) - changed), name
    again = warehouse.update_star(spark, root, warehouse=scratch_dir).collect()
    assert all(r.n_added == r.n_removed == r.n_changed == 0 for r in again) and sum(r.n_same for r in again) > 0


def test_a_refused_ingestion_keeps_the_star(spark, scratch_dir):
    root, wh = f"{scratch_dir}/in", f"{scratch_dir}/wh"
    write_inputs(spark, root)
    spark.createDataFrame([], "artist_id string, primary_instrument string").write.parquet(f"{root}/artist_attributes.parquet")
    warehouse.build_warehouse(spark, root, warehouse=wh)
    before = rows(read_written(spark, wh, "marts", "dim_standards"))
    write_inputs(spark, root, second_page="down")
    with pytest.raises(ingestion.IngestionRefused):
        warehouse.update_star(spark, root, warehouse=wh)
    assert before and rows(read_written(spark, wh, "marts", "dim_standards")) == before


def test_dashboard_holds_every_row_of_every_question(spark, scratch_dir):
    root = data_dir("sf0.001")
    answers = reports.publish_dashboard(spark, root, warehouse=scratch_dir)
    found = rows(answers)
    for name in ("most_recorded", "longevity_score", "canon_vs_sessions", "composer_footprint", "artist_overlap", "deep_cuts", "repertoire_by_era"):
        expected = rows(getattr(reports, name)(spark, root))
        assert rows(spark.table(f"dashboard.{name}")) == expected, name
        assert sum(r[0] == name for r in found) == len(expected), name
    assert len({r[:3] for r in found}) == len(found)
    assert {len(r[2]) for r in found if r[0] == "composer_footprint"} == {4}
    assert rows(spark.table("dashboard.answers")) == found == rows(reports.publish_dashboard(spark, root, warehouse=scratch_dir))
