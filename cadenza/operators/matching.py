"""Entity resolution of search candidates and collapse of reissues.

A search for a title returns any track with that name, so every candidate
gets a verdict. Accepted candidates that are reissues of one performance
(same standard, artist and live flag, durations within 2 s of each other)
collapse into one recording.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import title_key_parts

MIN_ARTIST_STANDARDS = 2
CHAIN_GAP_MS = 2000
COMPILATION_PATTERN = r"best of|greatest hits|collection"

VERDICT_ORDER = ["missing_key", "title_mismatch", "predates", "weak_artist", "accepted"]


def judge_candidates(staged_recordings: DataFrame, dim_standards: DataFrame) -> DataFrame:
    """Every staged recordings row with title keys, flags and a verdict.

    Verdicts, first that applies: missing_key (no track, artist or standard,
    or a slug unknown to dim_standards), title_mismatch (title keys differ or
    are missing), predates (released before the composition year),
    weak_artist (the artist passes the earlier rules on fewer than two
    standards), accepted.
    """
    std = dim_standards.select(
        F.col("slug").alias("standard_slug"),
        F.col("title").alias("standard_title"),
        "composed_year",
        F.lit(True).alias("known"),
    )
    key, is_live, is_remaster = title_key_parts(F.col("track_name"))
    std_key = title_key_parts(F.col("standard_title"))[0]
    rows = (
        staged_recordings.join(std, "standard_slug", "left")
        .withColumn("title_key", key)
        .withColumn("standard_title_key", std_key)
        .withColumn("is_live", is_live)
        .withColumn("is_remaster", is_remaster)
    )
    early = (
        F.when(
            F.col("track_id").isNull()
            | F.col("artist_id").isNull()
            | F.col("standard_slug").isNull()
            | F.col("known").isNull(),
            "missing_key",
        )
        .when(
            F.col("title_key").isNull()
            | F.col("standard_title_key").isNull()
            | (F.col("title_key") != F.col("standard_title_key")),
            "title_mismatch",
        )
        .when(F.year("release_date") < F.col("composed_year"), "predates")
    )
    rows = rows.withColumn("early_verdict", early)
    # Artists passing the earlier rules on at least two standards; the distinct
    # (artist, standard) pairs are reduced map-side before the shuffle.
    strong = (
        rows.filter(F.col("early_verdict").isNull())
        .select("artist_id", "standard_slug")
        .distinct()
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("n_std"))
        .filter(F.col("n_std") >= MIN_ARTIST_STANDARDS)
        .select("artist_id", F.lit(True).alias("strong"))
    )
    return (
        rows.join(strong, "artist_id", "left")
        .withColumn(
            "verdict",
            F.coalesce(
                F.col("early_verdict"), F.when(F.col("strong").isNull(), "weak_artist").otherwise("accepted")
            ),
        )
        .drop("early_verdict", "strong", "known", "standard_title")
    )


def match_candidates(staged_recordings: DataFrame, dim_standards: DataFrame) -> DataFrame:
    """Verdict per staged candidate, one row per row in."""
    return judge_candidates(staged_recordings, dim_standards).select(
        "standard_slug",
        "track_id",
        "artist_id",
        "track_name",
        "title_key",
        "standard_title_key",
        "is_live",
        "is_remaster",
        "verdict",
    )


def dedupe_versions(judged: DataFrame, gap_ms: int = CHAIN_GAP_MS) -> DataFrame:
    """Collapse accepted candidates into distinct recordings with n_versions.

    1. Repeats of (standard, track) count once: earliest ingested_at, then
       smallest album and track name.
    2. Within (standard, artist, live flag), tracks sorted by duration then id
       chain into one recording while each duration is at most `gap_ms` above
       the previous; a NULL duration is a recording of its own.
    3. The survivor of a recording is the earliest release (NULL last), then
       not remastered, then not a compilation, then the lowest track id.
    """
    # Repeats collapse within each task before the first shuffle.
    accepted = judged.filter(F.col("verdict") == "accepted")
    once = accepted.groupBy("standard_slug", "track_id").agg(
        F.min(
            F.struct(
                F.col("ingested_at"),
                F.col("album_name"),
                F.col("track_name"),
                F.col("artist_id"),
                F.col("is_live"),
                F.col("is_remaster"),
                F.col("duration_ms"),
                F.col("release_date"),
                F.col("date_precision"),
            )
        ).alias("r")
    ).select("standard_slug", "track_id", "r.*")
    chain = Window.partitionBy("standard_slug", "artist_id", "is_live").orderBy(
        F.col("duration_ms").asc_nulls_first(), "track_id"
    )
    prev = F.lag("duration_ms").over(chain)
    starts = (
        F.col("duration_ms").isNull()
        | prev.isNull()
        | (F.col("duration_ms") - prev > gap_ms)
    )
    grouped = once.withColumn("starts", starts.cast("int")).withColumn(
        "recording", F.sum("starts").over(chain.rowsBetween(Window.unboundedPreceding, 0))
    )
    is_compilation = F.coalesce(F.lower("album_name").rlike(COMPILATION_PATTERN), F.lit(False))
    survivor = F.struct(
        F.col("release_date").isNull().alias("undated"),
        F.col("release_date").alias("release_date"),
        F.col("is_remaster").alias("remaster"),
        is_compilation.alias("compilation"),
        F.col("track_id").alias("track_id"),
        F.col("duration_ms").alias("duration_ms"),
        F.col("date_precision").alias("date_precision"),
    )
    return (
        grouped.groupBy("standard_slug", "artist_id", "is_live", "recording")
        .agg(F.min(survivor).alias("s"), F.count(F.lit(1)).alias("n_versions"))
        .select(
            "standard_slug",
            F.col("s.track_id").alias("track_id"),
            "artist_id",
            "is_live",
            F.col("s.duration_ms").alias("duration_ms"),
            F.col("s.release_date").alias("release_date"),
            F.col("s.date_precision").alias("date_precision"),
            F.col("n_versions").cast("int").alias("n_versions"),
        )
    )


def reissue_ratio(judged: DataFrame, deduped: DataFrame) -> DataFrame:
    """Accepted distinct tracks per distinct recording, per standard."""
    cands = (
        judged.filter(F.col("verdict") == "accepted")
        .groupBy("standard_slug")
        .agg(F.countDistinct("track_id").alias("n_candidates"))
    )
    recs = deduped.groupBy("standard_slug").agg(F.count(F.lit(1)).alias("n_recordings"))
    return cands.join(recs, "standard_slug", "left").select(
        "standard_slug",
        "n_candidates",
        F.coalesce("n_recordings", F.lit(0)).alias("n_recordings"),
        F.try_divide(F.col("n_candidates").cast("double"), F.col("n_recordings")).alias("ratio"),
    )
