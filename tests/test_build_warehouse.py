"""One run from landed pages to a scorecard, with tables readable by name."""

from __future__ import annotations

import sys

import pytest

from cadenza import __main__ as command
from cadenza.operators import metrics
from cadenza.plans import ingestion, warehouse
from cadenza.plans.tables import read_written
from conftest import data_dir
from test_ingestion import write_inputs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_scorecard_agrees_with_the_written_star(spark, scratch_dir):
    root = data_dir("sf0.01")
    card = warehouse.build_warehouse(spark, root, warehouse=scratch_dir)
    first = rows(card)
    assert sum(r.n_recordings for r in card.collect()) == spark.table("marts.fct_recordings").count()
    assert card.count() == spark.table("marts.dim_standards").count()
    assert any(r.original_source for r in card.collect())
    assert spark.table("raw.standards").filter("original_source is not null").isEmpty()
    distinct = read_written(spark, scratch_dir, "marts", "int_recordings")
    top = metrics.most_recorded(spark.table("marts.dim_standards"), distinct, 10_000)
    assert rows(card.select("slug", "n_recordings", "n_artists")) == rows(top.select("slug", "n_recordings", "n_artists"))
    assert spark.table("staging.stg_recordings").count() == spark.table("raw.recordings").count()
    assert spark.table("marts.star_tests").filter("not passed").isEmpty()
    assert rows(warehouse.build_warehouse(spark, root, warehouse=scratch_dir)) == first


def test_a_refused_ingestion_keeps_the_later_layers(spark, scratch_dir):
    root, wh = f"{scratch_dir}/in", f"{scratch_dir}/wh"
    write_inputs(spark, root)
    spark.createDataFrame([], "artist_id string, primary_instrument string").write.parquet(f"{root}/artist_attributes.parquet")
    before = rows(warehouse.build_warehouse(spark, root, warehouse=wh))
    assert [(r[0], r[4], r[5]) for r in before] == [("amber", "Show", 1), ("salt", None, 2)]
    for broken in ({"second_page": "down"}, {"searches": False}):
        write_inputs(spark, root, **broken)
        with pytest.raises(ingestion.IngestionRefused):
            warehouse.build_warehouse(spark, root, top_n=-1 if "searches" in broken else None, warehouse=wh)
        assert rows(read_written(spark, wh, "marts", "scorecard")) == before


def test_options_reach_the_job_from_the_command_line(spark, scratch_dir, monkeypatch, capsys):
    arguments = ["build_warehouse", data_dir("sf0.001"), "--top-n", "3", "--warehouse", scratch_dir, "--run-ts", "2026-12-02T10:00:00"]
    monkeypatch.setattr(sys, "argv", ["cadenza", *arguments])
    command.main()
    stored = read_written(spark, scratch_dir, "raw", "standards").select("rank", "scraped_at").distinct().collect()
    assert {r.rank for r in stored} == {1, 2, 3} and {str(r.scraped_at) for r in stored} == {"2026-12-02 10:00:00"}
    monkeypatch.setattr(sys, "argv", ["cadenza", "call_counts", data_dir("sf0.001"), "--top-n", "3"])
    with pytest.raises(SystemExit, match="call_counts takes no --top-n"):
        command.main()
