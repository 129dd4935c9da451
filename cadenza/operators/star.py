"""Star schema: standards, artists and dates dimensions and the recordings fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import blank_to_null, date_key, decade_of, era_of, recording_key


def dim_standards(staged_standards: DataFrame) -> DataFrame:
    """One row per slug with the attributes of its best-ranked row.

    The smallest canon_rank wins, ties to the smallest catalog_id; n_lists
    counts the lists that carry the slug.
    """
    best = F.min(
        F.struct(
            F.col("canon_rank"),
            F.col("catalog_id"),
            F.col("title"),
            F.col("composer"),
            F.col("lyricist"),
            F.col("composed_year"),
            F.col("original_source"),
        )
    )
    return (
        staged_standards.filter(F.col("slug").isNotNull())
        .groupBy("slug")
        .agg(best.alias("b"), F.countDistinct("catalog_id").alias("n_lists"))
        .select(
            "slug",
            "b.title",
            "b.composer",
            "b.lyricist",
            "b.composed_year",
            "b.original_source",
            "b.canon_rank",
            "b.catalog_id",
            "n_lists",
        )
    )


def fct_recordings(deduped: DataFrame) -> DataFrame:
    """One row per distinct recording, keyed to the standards, artists and dates dimensions."""
    return deduped.select(
        recording_key(F.col("standard_slug"), F.col("track_id")).alias("recording_key"),
        "standard_slug",
        "track_id",
        "artist_id",
        date_key(F.col("release_date")).cast("int").alias("date_key"),
        "date_precision",
        "duration_ms",
        "n_versions",
    )


def dim_dates(deduped: DataFrame) -> DataFrame:
    """One row per distinct known release date of the fact."""
    d = F.col("date")
    return (
        deduped.select(F.col("release_date").alias("date"))
        .filter(d.isNotNull())
        .distinct()
        .select(
            date_key(d).cast("int").alias("date_key"),
            "date",
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
            decade_of(F.year(d)).alias("decade"),
            era_of(F.year(d)).alias("era"),
        )
    )


def _most_frequent(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Most frequent non-NULL value per key, ties to the smallest value."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col(value).alias("v")))["v"].alias(out))


def dim_artists(staged_recordings: DataFrame, deduped: DataFrame, artist_attributes: DataFrame) -> DataFrame:
    """One row per artist of the fact: usual name, first release year and era,
    and primary instrument (trimmed, lower-cased, most frequent)."""
    artists = deduped.groupBy("artist_id").agg(F.min(F.year("release_date")).alias("first_release_year"))
    names = _most_frequent(staged_recordings.filter(F.col("artist_id").isNotNull()), "artist_id", "artist_name", "artist_name")
    instruments = _most_frequent(
        artist_attributes.select("artist_id", F.lower(blank_to_null(F.col("primary_instrument"))).alias("instrument")),
        "artist_id",
        "instrument",
        "primary_instrument",
    )
    return (
        artists.join(names, "artist_id", "left")
        .join(instruments, "artist_id", "left")
        .select(
            "artist_id",
            "artist_name",
            "first_release_year",
            era_of(F.col("first_release_year")).alias("era"),
            "primary_instrument",
        )
    )


def row_changes(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row that counts what turns `stored` into `new`: n_added, n_removed, n_changed and n_same keys.

    `key` is unique in both; its NULL is a key like any other. NULLs elsewhere equal each other.
    """
    rest = F.struct(*(c for c in new.columns if c != key))
    missing = F.lit(None)
    sides = stored.select(key, rest.alias("old"), missing.alias("new")).union(new.select(key, missing, rest))
    pairs = sides.groupBy(key).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    old, now = F.col("old"), F.col("new")
    both = old.isNotNull() & now.isNotNull()
    return pairs.agg(
        F.count_if(old.isNull()).alias("n_added"),
        F.count_if(now.isNull()).alias("n_removed"),
        F.count_if(both & (old != now)).alias("n_changed"),
        F.count_if(both & (old == now)).alias("n_same"),
    )
