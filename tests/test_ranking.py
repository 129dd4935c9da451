"""Global ranks without single-partition windows, against ranks computed in Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cadenza.functions.ranking import competition_rank, distributed_rank, percent_rank_of


def python_competition(values, descending=True):
    ordered = sorted((v for v in values if v is not None), reverse=descending)
    first = {}
    for i, v in enumerate(ordered, start=1):
        first.setdefault(v, i)
    return [first.get(v) for v in values]


@pytest.mark.parametrize("counts_only", [True, False])
@pytest.mark.parametrize("descending", [True, False])
def test_competition_rank(spark, counts_only, descending):
    rnd = random.Random(9)
    values = [rnd.choice([1, 2, 2, 3, 5, 8, 8, 8, 13, None]) for _ in range(300)]
    if not counts_only:
        values = [None if v is None else v / 7.0 for v in values]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, v double" if not counts_only else "id int, v long")
    got = {r.id: r.rk for r in competition_rank(df, "v", "rk", descending, counts_only).collect()}
    expected = python_competition(values, descending)
    assert [got[i] for i in range(len(values))] == expected


def test_distributed_rank_orders_distinct_keys_across_partitions(spark):
    rnd = random.Random(4)
    rows = [(f"s{i:04d}", rnd.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "slug string, score double").repartition(7)
    got = {r.slug: r.position for r in distributed_rank(df, [F.col("score").desc(), F.col("slug")], ["slug", "score"], "position").collect()}
    expected = {s: i for i, (s, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1)}
    assert got == expected


def test_percent_rank(spark):
    values = [3, 1, 1, 2, 5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, n long")
    got = {r.id: r.pct for r in percent_rank_of(df, "n", "pct").collect()}
    ranks = python_competition(values, descending=False)
    assert got == {i: (r - 1) / (len(values) - 1) for i, r in enumerate(ranks)}
    single = spark.createDataFrame([(0, 4)], "id int, n long")
    assert percent_rank_of(single, "n", "pct").collect()[0].pct == 0.0
