"""Data tests: NULL profiles, duplicate keys, orphan keys and load audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every column of each table, with the table's row count.

    One aggregation pass per table; empty strings are not NULL.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
        )
        stacked = agg.select(
            F.lit(name).alias("table_name"),
            F.explode(
                F.array(
                    *[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("n_nulls")) for i, c in enumerate(cols)]
                )
            ).alias("c"),
            F.col("__rows").alias("n_rows"),
        ).select("table_name", "c.column_name", "c.n_nulls", "n_rows")
        parts.append(stacked)
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Key values (all parts non-NULL) seen in more than one row, with counts."""
    return (
        df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select(
            F.lit(name).alias("check_name"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
            "n_rows",
        )
    )


def orphan_keys(child: DataFrame, child_keys: list[str], parent: DataFrame, parent_keys: list[str], name: str) -> DataFrame:
    """Child key values (all parts non-NULL) with no parent row, with child row counts.

    The child is counted per key before the anti join, so a hot key costs one
    row in the join.
    """
    counted = (
        child.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in child_keys]))
        .groupBy(*child_keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_keys, child_keys)]).distinct()
    return counted.join(parents, child_keys, "left_anti").select(
        F.lit(name).alias("check_name"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in child_keys]).alias("key_value"),
        "n_rows",
    )


def check_unique(standards: DataFrame, recordings: DataFrame) -> DataFrame:
    """Duplicate key values of the raw standards and recordings tables."""
    return (
        duplicate_keys(standards, "standards.catalog_id,rank", ["catalog_id", "rank"])
        .unionByName(duplicate_keys(standards, "standards.catalog_id,slug", ["catalog_id", "slug"]))
        .unionByName(
            duplicate_keys(recordings, "recordings.standard_slug,spotify_track_id", ["standard_slug", "spotify_track_id"])
        )
    )


def check_relationships(
    standards: DataFrame, recordings: DataFrame, match_labels: DataFrame, session_calls: DataFrame
) -> DataFrame:
    """Orphan keys of the relationships the raw and label tables rely on."""
    return (
        orphan_keys(recordings, ["standard_slug"], standards, ["slug"], "recordings.standard_slug->standards.slug")
        .unionByName(orphan_keys(session_calls, ["slug"], standards, ["slug"], "session_calls.slug->standards.slug"))
        .unionByName(
            orphan_keys(
                match_labels,
                ["standard_slug", "spotify_track_id"],
                recordings,
                ["standard_slug", "spotify_track_id"],
                "match_labels.standard_slug,spotify_track_id->recordings.standard_slug,spotify_track_id",
            )
        )
    )


def row_differences(stored: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that two tables hold a different number of times, compared on `columns`.

    n_stored and n_new count them. NULLs are equal. Repeats are counted in each
    task first, so a row repeated millions of times moves as one.
    """
    sides = stored.select(*columns, F.lit(1).alias("s"), F.lit(0).alias("n")).unionByName(
        new.select(*columns, F.lit(0).alias("s"), F.lit(1).alias("n"))
    )
    counted = sides.groupBy(*columns).agg(F.sum("s").alias("n_stored"), F.sum("n").alias("n_new"))
    return counted.filter(F.col("n_stored") != F.col("n_new"))


def load_audit(standards: DataFrame, recordings: DataFrame) -> DataFrame:
    """Row counts of both raw tables, then hits per distinct standards slug (zeros included)."""
    tables = (
        standards.agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("table").alias("scope"), F.lit("standards").alias("key"), "n_rows")
        .unionByName(
            recordings.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit("table").alias("scope"), F.lit("recordings").alias("key"), "n_rows"
            )
        )
    )
    hits = recordings.groupBy(F.col("standard_slug").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    slugs = standards.filter(F.col("slug").isNotNull()).select(F.col("slug").alias("key")).distinct()
    per_slug = slugs.join(hits, "key", "left").select(
        F.lit("hits").alias("scope"), "key", F.coalesce("n", F.lit(0)).alias("n_rows")
    )
    return tables.unionByName(per_slug)


def not_null(df: DataFrame, table: str, col: str) -> DataFrame:
    """Test that a column has no NULL: test, n_failures."""
    return df.agg(F.count_if(F.col(col).isNull()).alias("n_failures")).select(
        F.lit(f"not_null:{table}.{col}").alias("test"), "n_failures"
    )


def unique(df: DataFrame, table: str, col: str) -> DataFrame:
    """Test that no value occurs twice in a column: test, n_failures."""
    dup = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return dup.agg(F.count(F.lit(1)).alias("n_failures")).select(F.lit(f"unique:{table}.{col}").alias("test"), "n_failures")


def key_tests(df: DataFrame, table: str, key: str) -> DataFrame:
    """Test that a key is never NULL and never repeated: test, n_failures, passed."""
    return not_null(df, table, key).unionByName(unique(df, table, key)).withColumn("passed", F.col("n_failures") == 0)


def star_tests(
    dim_standards: DataFrame, dim_artists: DataFrame, dim_dates: DataFrame, fct: DataFrame
) -> DataFrame:
    """Schema tests of the star: one row per test with n_failures and passed."""

    def relationship(child, ccol, parent, pcol, name):
        orphans = child.filter(F.col(ccol).isNotNull()).join(
            parent.select(F.col(pcol).alias(ccol)).distinct(), ccol, "left_anti"
        )
        return orphans.agg(F.count(F.lit(1)).alias("n_failures")).select(F.lit(name).alias("test"), "n_failures")

    tests = [
        not_null(dim_standards, "dim_standards", "slug"),
        unique(dim_standards, "dim_standards", "slug"),
        not_null(dim_artists, "dim_artists", "artist_id"),
        unique(dim_artists, "dim_artists", "artist_id"),
        not_null(dim_dates, "dim_dates", "date_key"),
        unique(dim_dates, "dim_dates", "date_key"),
        not_null(fct, "fct_recordings", "recording_key"),
        unique(fct, "fct_recordings", "recording_key"),
        not_null(fct, "fct_recordings", "standard_slug"),
        not_null(fct, "fct_recordings", "artist_id"),
        relationship(fct, "standard_slug", dim_standards, "slug", "relationships:fct_recordings.standard_slug"),
        relationship(fct, "artist_id", dim_artists, "artist_id", "relationships:fct_recordings.artist_id"),
        relationship(fct, "date_key", dim_dates, "date_key", "relationships:fct_recordings.date_key"),
    ]
    return reduce(DataFrame.unionByName, tests).withColumn("passed", F.col("n_failures") == 0)
