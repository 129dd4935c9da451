"""Cheap estimates for large inputs: distinct counts, quantiles and heavy hitters.

These use Spark's mergeable aggregate sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), which combine partial results map-side
and never gather a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import era_of

#: log2 of the sketch's registers; small counts are exact.
DISTINCT_PRECISION = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_artists(recordings: DataFrame, precision: int = DISTINCT_PRECISION) -> DataFrame:
    """Estimated distinct artists per standard over all landed candidates."""
    return (
        recordings.filter(F.col("standard_slug").isNotNull())
        .groupBy("standard_slug")
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("artist_id", F.lit(precision))), F.lit(0)).cast("bigint").alias("est_artists"))
    )


def yearly_artist_sketches(recordings: DataFrame, precision: int = DISTINCT_PRECISION) -> DataFrame:
    """One sketch of the artists for each release year: year, artists (a few kilobytes)."""
    dated = recordings.filter(F.col("release_date").isNotNull() & F.col("artist_id").isNotNull())
    return dated.groupBy(F.year("release_date").alias("year")).agg(F.hll_sketch_agg("artist_id", F.lit(precision)).alias("artists"))


def artists_between_years(sketches: DataFrame) -> DataFrame:
    """Estimated distinct artists for every range of years, from one sketch a year.

    A year's sketch is sent to each first year that a range with it can start
    from, and sketches are merged in order of years, so each range adds one year
    to the range before it.
    """
    years = sketches.agg(F.collect_set("year")).scalar()
    first = F.explode(F.filter("years", lambda y: y <= F.col("year"))).alias("first_year")
    so_far = Window.partitionBy("first_year").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return sketches.withColumn("years", years).select(first, "year", "artists").select(
        "first_year", F.col("year").alias("last_year"), F.hll_sketch_estimate(F.hll_union_agg("artists").over(so_far)).cast("double").alias("est_artists")
    )


def approx_duration_quantiles(recordings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile durations per era of release."""
    dated = recordings.filter(F.col("release_date").isNotNull() & F.col("duration_ms").isNotNull()).select(
        era_of(F.year("release_date")).alias("era"), "duration_ms"
    )
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return dated.groupBy("era").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "era",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def heavy_hitter_tunes(calls: DataFrame, support: float = 0.01) -> DataFrame:
    """Tunes taking at least `support` of a month's calls, with their counts.

    Counting per (month, tune) is a partial aggregation, so the counts are
    exact at the cost of a sketch: one row per tune and month leaves each task.
    """
    monthly = calls.filter(F.col("slug").isNotNull()).select(F.trunc("called_at", "month").alias("month"), "slug")
    per = monthly.groupBy("month", "slug").agg(F.count(F.lit(1)).alias("est_calls"))
    totals = per.groupBy("month").agg(F.sum("est_calls").alias("m"))
    return (
        per.join(totals, "month")
        .filter(F.col("est_calls") >= F.col("m") * support)
        .select("month", "slug", "est_calls", (F.col("est_calls") / F.col("m")).alias("est_share"))
    )
