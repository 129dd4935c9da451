"""Questions answered from the star: what is recorded, by whom and when.

`recordings` below is the deduplicated recordings fact with its release date
(one row per distinct recording: standard_slug, track_id, artist_id, is_live,
duration_ms, release_date, ...). Aggregations run per key with map-side
partial aggregation; global orderings are taken with `orderBy().limit(k)`,
which Spark plans as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.ranking import competition_rank, percent_rank_of
from cadenza.functions.text import credit_names, decade_of, era_of, music_key


def _numbered(top: DataFrame, order: list) -> DataFrame:
    """Add position 1..n following `order` to an already limited result."""
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _dated(recordings: DataFrame) -> DataFrame:
    return recordings.filter(F.col("release_date").isNotNull()).withColumn("year", F.year("release_date"))


def most_recorded(dim_standards: DataFrame, recordings: DataFrame, k: int = 100) -> DataFrame:
    """Standards by distinct recordings and artists, zeros included; top k."""
    per = recordings.groupBy(F.col("standard_slug").alias("slug")).agg(
        F.count(F.lit(1)).alias("n_recordings"), F.countDistinct("artist_id").alias("n_artists")
    )
    rows = dim_standards.select("slug", "title", "canon_rank").join(per, "slug", "left").select(
        "slug",
        "title",
        "canon_rank",
        F.coalesce("n_recordings", F.lit(0)).alias("n_recordings"),
        F.coalesce("n_artists", F.lit(0)).alias("n_artists"),
    )
    order = [F.col("n_recordings").desc(), F.col("canon_rank").asc_nulls_last(), F.col("slug").asc()]
    top = rows.orderBy(*order).limit(k)
    return _numbered(top, order).select("position", "slug", "title", "canon_rank", "n_recordings", "n_artists")


def longevity_score(dim_standards: DataFrame, recordings: DataFrame) -> DataFrame:
    """How long and how steadily each standard has been recorded across decades."""
    per = (
        _dated(recordings)
        .groupBy(F.col("standard_slug").alias("slug"))
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.countDistinct(decade_of(F.col("year"))).cast("int").alias("n_decades"),
        )
        .withColumn(
            "span_decades",
            ((decade_of(F.col("last_year")) - decade_of(F.col("first_year"))) / 10 + 1).cast("int"),
        )
        .withColumn(
            "score",
            (F.col("last_year") - F.col("first_year") + 1).cast("double") * F.col("n_decades") / F.col("span_decades"),
        )
    )
    return dim_standards.select("slug").join(per, "slug", "left")


def scorecard(dim_standards: DataFrame, recordings: DataFrame) -> DataFrame:
    """Every standard with its credits, recordings, artists and longevity score."""
    per = recordings.groupBy(F.col("standard_slug").alias("slug")).agg(
        F.count(F.lit(1)).alias("n_recordings"), F.countDistinct("artist_id").alias("n_artists")
    )
    longevity = longevity_score(dim_standards, recordings).select("slug", F.col("score").alias("longevity"))
    return dim_standards.join(per, "slug", "left").join(longevity, "slug", "left").select(
        "slug",
        "title",
        "composer",
        "composed_year",
        "original_source",
        "canon_rank",
        F.coalesce("n_recordings", F.lit(0)).alias("n_recordings"),
        F.coalesce("n_artists", F.lit(0)).alias("n_artists"),
        "longevity",
    )


def artist_longevity(recordings: DataFrame) -> DataFrame:
    """First and last release year, active decades and longevity score of each artist.

    An artist without a dated recording has NULLs.
    """
    per = recordings.groupBy("artist_id").agg(
        F.min(F.year("release_date")).alias("first_year"),
        F.max(F.year("release_date")).alias("last_year"),
        F.array_sort(F.collect_set(decade_of(F.year("release_date")))).alias("decades"),
    )
    n = F.size("decades")
    span = ((decade_of(F.col("last_year")) - decade_of(F.col("first_year"))) / 10 + 1).cast("int")
    score = (F.col("last_year") - F.col("first_year") + 1).cast("double") * n / span
    known = F.col("first_year").isNotNull()
    return per.select(
        "artist_id",
        "first_year",
        "last_year",
        F.when(known, F.col("decades")).alias("decades"),
        F.when(known, n).alias("n_decades"),
        span.alias("span_decades"),
        score.alias("score"),
    )


def listening_guide(fct: DataFrame, dim_standards: DataFrame, dim_artists: DataFrame) -> DataFrame:
    """The recording to learn each standard from on each instrument: the most reissued one.

    Ties go to the earliest release, then to the smallest track id. The best
    recording is a minimum, so a standard recorded by everyone is reduced in each task.
    """
    artists = dim_artists.filter(F.col("primary_instrument").isNotNull()).select(
        "artist_id", "artist_name", F.col("primary_instrument").alias("instrument")
    )
    order = F.struct((-F.col("n_versions")).alias("neg"), F.col("date_key").isNull().alias("undated"), "date_key", "track_id", "artist_id", "artist_name", "n_versions")
    best = fct.join(artists, "artist_id").groupBy("standard_slug", "instrument").agg(F.min(order).alias("b"), F.count(F.lit(1)).alias("n_recordings"))
    titles = dim_standards.select(F.col("slug").alias("standard_slug"), "title")
    return best.join(titles, "standard_slug", "left").select(
        "standard_slug", "instrument", "title", "b.track_id", "b.artist_id", "b.artist_name", "b.n_versions", "n_recordings"
    )


def canon_vs_sessions(dim_standards: DataFrame, call_counts: DataFrame) -> DataFrame:
    """Canon rank against rank by session calls; tunes on either side are kept."""
    calls = competition_rank(call_counts.select("slug", "n_calls"), "n_calls", "call_rank")
    return (
        dim_standards.select("slug", "canon_rank")
        .join(calls, "slug", "full")
        .select(
            "slug",
            "canon_rank",
            "n_calls",
            "call_rank",
            (F.col("canon_rank") - F.col("call_rank")).cast("int").alias("rank_diff"),
        )
    )


def composers_of(dim_standards: DataFrame) -> DataFrame:
    """One row per (composer name, slug) of dim_standards; co-writers each count."""
    return dim_standards.select(
        "slug", "canon_rank", "composed_year", F.explode(credit_names(F.col("composer"))).alias("composer")
    ).distinct()


def composer_footprint(dim_standards: DataFrame, recordings: DataFrame) -> DataFrame:
    """Per composer and decade: recordings, standards, share of the decade and change."""
    per_slug = (
        _dated(recordings)
        .groupBy(F.col("standard_slug").alias("slug"), decade_of(F.col("year")).alias("decade"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_slug.groupBy("decade").agg(F.sum("n").alias("decade_total"))
    per = (
        composers_of(dim_standards)
        .select("composer", "slug")
        .join(per_slug, "slug")
        .groupBy("composer", "decade")
        .agg(F.sum("n").alias("n_recordings"), F.countDistinct("slug").alias("n_standards"))
        .join(totals, "decade")
    )
    w = Window.partitionBy("composer").orderBy("decade")
    return per.select(
        "composer",
        "decade",
        "n_recordings",
        "n_standards",
        (F.col("n_recordings") / F.col("decade_total")).alias("share"),
        (F.col("n_recordings") - F.lag("n_recordings").over(w)).alias("change"),
    )


def deep_cuts(recordings: DataFrame, q: float = 0.25) -> DataFrame:
    """Share of each artist's repertoire made of rarely recorded standards."""
    per_slug = recordings.groupBy("standard_slug").agg(F.countDistinct("artist_id").alias("n_artists"))
    ranked = percent_rank_of(per_slug, "n_artists", "pct").select(
        "standard_slug", (F.col("pct") <= q).alias("deep")
    )
    pairs = recordings.select("artist_id", "standard_slug").distinct().join(ranked, "standard_slug")
    return pairs.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_standards"),
        F.count_if("deep").alias("n_deep_cuts"),
    ).withColumn("share", F.col("n_deep_cuts") / F.col("n_standards"))


def repertoire_by_era(recordings: DataFrame, k: int = 10) -> DataFrame:
    """The k most recorded standards of each era with their share of the era."""
    per = (
        _dated(recordings)
        .groupBy(era_of(F.col("year")).alias("era"), F.col("standard_slug").alias("slug"))
        .agg(F.count(F.lit(1)).alias("n_recordings"))
    )
    totals = per.groupBy("era").agg(F.sum("n_recordings").alias("era_total"))
    w = Window.partitionBy("era").orderBy(F.col("n_recordings").desc(), F.col("slug").asc())
    top = per.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
    return top.join(totals, "era").select(
        "era", "position", "slug", "n_recordings", (F.col("n_recordings") / F.col("era_total")).alias("share")
    )


def artist_repertoire_breadth(recordings: DataFrame) -> DataFrame:
    """Recordings, standards, live takes, active years and eras per artist."""
    year = F.year("release_date")
    return recordings.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_recordings"),
        F.countDistinct("standard_slug").alias("n_standards"),
        F.count_if("is_live").alias("n_live"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.countDistinct(era_of(year)).alias("n_eras"),
    )


def recordings_timeline(recordings: DataFrame) -> DataFrame:
    """Recordings per release year with running and trailing ten-year totals."""
    per = _dated(recordings).groupBy("year").agg(F.count(F.lit(1)).alias("n_recordings"))
    # One row per year present: a few hundred rows at most, so an ordered
    # window over all of them is cheap.
    run = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    ten = Window.orderBy("year").rangeBetween(-9, 0)
    return per.select(
        F.col("year").cast("int").alias("year"),
        "n_recordings",
        F.sum("n_recordings").over(run).alias("cumulative"),
        F.sum("n_recordings").over(ten).alias("moving_10y"),
    )


def recordings_rollup(recordings: DataFrame) -> DataFrame:
    """Counts by era and decade with era subtotals and a grand total (ROLLUP)."""
    dated = _dated(recordings).select(
        era_of(F.col("year")).alias("era"), decade_of(F.col("year")).alias("decade"), "standard_slug", "artist_id"
    )
    rolled = dated.rollup("era", "decade").agg(
        F.count(F.lit(1)).alias("n_recordings"),
        F.countDistinct("standard_slug").alias("n_standards"),
        F.countDistinct("artist_id").alias("n_artists"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "era_decade").when(F.col("gid") == 1, "era").otherwise("all")
    return rolled.select(level.alias("level"), "era", "decade", "n_recordings", "n_standards", "n_artists")


def instrument_mix(recordings: DataFrame, dim_artists: DataFrame) -> DataFrame:
    """Share of each era's recordings by the artist's primary instrument."""
    dated = _dated(recordings).select(era_of(F.col("year")).alias("era"), "artist_id")
    joined = dated.join(dim_artists.select("artist_id", "primary_instrument"), "artist_id", "left").withColumn(
        "instrument", F.coalesce("primary_instrument", F.lit("unknown"))
    )
    per = joined.groupBy("era", "instrument").agg(
        F.count(F.lit(1)).alias("n_recordings"), F.countDistinct("artist_id").alias("n_artists")
    )
    totals = per.groupBy("era").agg(F.sum("n_recordings").alias("era_total"))
    return per.join(totals, "era").select(
        "era", "instrument", "n_recordings", "n_artists", (F.col("n_recordings") / F.col("era_total")).alias("share")
    )


def calls_vs_recordings(dim_standards: DataFrame, recordings: DataFrame, call_counts: DataFrame) -> DataFrame:
    """Per era of composition: share of session calls against share of recordings."""
    tunes = dim_standards.select("slug", F.coalesce(era_of(F.col("composed_year")), F.lit("unknown")).alias("era"))
    calls = tunes.join(call_counts.select("slug", "n_calls"), "slug").groupBy("era").agg(
        F.sum("n_calls").alias("n_calls")
    )
    recs = (
        recordings.groupBy(F.col("standard_slug").alias("slug"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(tunes, "slug")
        .groupBy("era")
        .agg(F.sum("n").alias("n_recordings"))
    )
    total_calls = calls.agg(F.sum("n_calls")).scalar()
    total_recs = recordings.agg(F.count(F.lit(1))).scalar()
    both = calls.join(recs, "era", "full")
    return both.select(
        "era",
        F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
        F.try_divide(F.coalesce("n_calls", F.lit(0)).cast("double"), total_calls).alias("call_share"),
        F.coalesce("n_recordings", F.lit(0)).alias("n_recordings"),
        F.try_divide(F.coalesce("n_recordings", F.lit(0)).cast("double"), total_recs).alias("recording_share"),
    )


def catalog_coverage(staged_standards: DataFrame, recordings: DataFrame) -> DataFrame:
    """Per list: entries, distinct slugs and slugs with at least one recording."""
    recorded = recordings.select(F.col("standard_slug").alias("slug")).distinct().withColumn("rec", F.lit(1))
    slugs = staged_standards.filter(F.col("slug").isNotNull()).select("catalog_id", "slug").distinct()
    covered = slugs.join(recorded, "slug", "left").groupBy("catalog_id").agg(
        F.count(F.lit(1)).alias("n_slugs"), F.count("rec").alias("n_recorded")
    )
    entries = staged_standards.groupBy("catalog_id").agg(F.count(F.lit(1)).alias("n_entries"))
    return entries.join(covered, "catalog_id", "left").select(
        "catalog_id",
        "n_entries",
        F.coalesce("n_slugs", F.lit(0)).alias("n_slugs"),
        F.coalesce("n_recorded", F.lit(0)).alias("n_recorded"),
        F.try_divide(F.col("n_recorded").cast("double"), F.col("n_slugs")).alias("coverage"),
    )


def composer_catalog(dim_standards: DataFrame, recordings: DataFrame) -> DataFrame:
    """Per composer: standards, best canon rank, active years and recordings."""
    per_slug = recordings.groupBy(F.col("standard_slug").alias("slug")).agg(F.count(F.lit(1)).alias("n"))
    return (
        composers_of(dim_standards)
        .join(per_slug, "slug", "left")
        .groupBy("composer")
        .agg(
            F.countDistinct("slug").alias("n_standards"),
            F.min("canon_rank").alias("best_canon_rank"),
            F.min("composed_year").alias("first_year"),
            F.max("composed_year").alias("last_year"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_recordings"),
        )
    )


def writer_partnerships(dim_standards: DataFrame) -> DataFrame:
    """Standards per (composer, lyricist) pair of the same standard, equal names excluded."""
    pairs = (
        dim_standards.select(
            "slug",
            "composed_year",
            F.explode(credit_names(F.col("composer"))).alias("composer"),
            credit_names(F.col("lyricist")).alias("lyricists"),
        )
        .select("slug", "composed_year", "composer", F.explode("lyricists").alias("lyricist"))
        .filter(F.col("composer") != F.col("lyricist"))
    )
    return pairs.groupBy("composer", "lyricist").agg(
        F.countDistinct("slug").alias("n_standards"), F.min("composed_year").alias("first_year")
    )


def unrecorded_standards(dim_standards: DataFrame, judged: DataFrame, recordings: DataFrame) -> DataFrame:
    """Standards with no accepted recording, with how their candidates were judged.

    One row per dim_standards slug without a fact row: its candidates (staged
    recordings rows found for it) and how many got each rejecting verdict, so a
    catalogue team can tell a missing search from noisy results.
    """
    recorded = recordings.select(F.col("standard_slug").alias("slug")).distinct()
    verdicts = judged.filter(F.col("standard_slug").isNotNull()).groupBy(F.col("standard_slug").alias("slug")).agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count_if(F.col("verdict") == "missing_key").alias("n_missing_key"),
        F.count_if(F.col("verdict") == "title_mismatch").alias("n_title_mismatch"),
        F.count_if(F.col("verdict") == "predates").alias("n_predates"),
        F.count_if(F.col("verdict") == "weak_artist").alias("n_weak_artist"),
    )
    counts = ["n_candidates", "n_missing_key", "n_title_mismatch", "n_predates", "n_weak_artist"]
    return (
        dim_standards.select("slug", "title", "canon_rank")
        .join(recorded, "slug", "left_anti")
        .join(verdicts, "slug", "left")
        .select("slug", "title", "canon_rank", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    )


def key_by_era(dim_standards: DataFrame, calls: DataFrame) -> DataFrame:
    """Keys called at sessions by era of composition, with their share of the era's keyed calls."""
    tunes = dim_standards.select("slug", F.coalesce(era_of(F.col("composed_year")), F.lit("unknown")).alias("era"))
    keyed = (
        calls.filter(F.col("slug").isNotNull())
        .select("slug", music_key(F.col("music_key")).alias("key"))
        .filter(F.col("key").isNotNull())
        .join(tunes, "slug")
    )
    per = keyed.groupBy("era", "key").agg(F.count(F.lit(1)).alias("n_calls"))
    totals = per.groupBy("era").agg(F.sum("n_calls").alias("era_total"))
    return per.join(totals, "era").select("era", "key", "n_calls", (F.col("n_calls") / F.col("era_total")).alias("share"))
