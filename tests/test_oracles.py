"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from cadenza.plans import ingestion, learning, reports, sessions, warehouse
from cadenza.plans.oracles import oracle_queries

from conftest import data_dir

TABLES = [
    "catalog_sites", "responses", "search_responses", "standards", "recordings",
    "match_labels", "artist_attributes", "session_calls",
]
JOBS = {
    **{n: getattr(ingestion, n) for n in dir(ingestion)},
    **{n: getattr(warehouse, n) for n in dir(warehouse)},
    **{n: getattr(reports, n) for n in dir(reports)},
    **{n: getattr(sessions, n) for n in dir(sessions)},
    **{n: getattr(learning, n) for n in dir(learning)},
}
SCALES = ["sf0.01", "odd"]


def normalise(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    df = JOBS[name](spark, root)
    con = duck(root)
    result = con.execute(oracle_queries()[name])
    cols = [d[0] for d in result.description]
    expected = rows_of(result.fetchall())
    assert cols == df.columns
    got = rows_of(df.collect())
    assert len(got) == len(expected)
    assert got == expected
