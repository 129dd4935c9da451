"""Staging layer: clean and rename raw rows one-for-one, and parse release dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadenza.functions.text import blank_to_null, parse_release_date, strip_ws


def _clean_strings(df: DataFrame) -> list:
    return [
        blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ]


def stage_standards(standards: DataFrame) -> DataFrame:
    """Trimmed standards with blanks as NULL; rank -> canon_rank, year -> composed_year."""
    s = standards.select(_clean_strings(standards))
    return s.select(
        "catalog_id",
        F.col("rank").alias("canon_rank"),
        "title",
        "slug",
        "composer",
        "lyricist",
        F.col("year").alias("composed_year"),
        "original_source",
        "detail_url",
        "scraped_at",
    )


def stage_recordings(recordings: DataFrame) -> DataFrame:
    """Trimmed recordings with blanks as NULL, track_id renamed and release dates parsed."""
    r = recordings.select(_clean_strings(recordings))
    release_date, precision = parse_release_date(F.col("album_release_date"))
    return r.select(
        "standard_slug",
        F.col("spotify_track_id").alias("track_id"),
        "track_name",
        "artist_name",
        "artist_id",
        "album_name",
        "album_release_date",
        release_date.alias("release_date"),
        precision.alias("date_precision"),
        "duration_ms",
        "ingested_at",
    )


def parse_release_dates(recordings: DataFrame) -> DataFrame:
    """Date and precision of every distinct non-empty release date string."""
    distinct = (
        recordings.select(strip_ws(F.col("album_release_date")).alias("album_release_date"))
        .filter(F.col("album_release_date") != "")
        .distinct()
    )
    release_date, precision = parse_release_date(F.col("album_release_date"))
    return distinct.select("album_release_date", release_date.alias("release_date"), precision.alias("date_precision"))
