"""Repertoire reports over the star and the ranked lists.

Each function takes (spark, root), builds the layers it needs from the
tables in `root` and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.storage import default_warehouse
from cadenza.operators import canon, graph, index, metrics, similarity, sketches
from cadenza.plans.layers import Songbook
from cadenza.plans.tables import read_written, register_tables, replace_table

DASHBOARD = "dashboard"


def most_recorded(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k standards with the most distinct recordings (zeros included)."""
    book = Songbook(spark, root)
    return metrics.most_recorded(book.dim_standards, book.deduped, k)


def longevity_score(spark: SparkSession, root: str) -> DataFrame:
    """How long and how steadily each standard has been recorded."""
    book = Songbook(spark, root)
    return metrics.longevity_score(book.dim_standards, book.deduped)


def canon_vs_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Published canon rank against how often sessions call each tune."""
    book = Songbook(spark, root)
    return metrics.canon_vs_sessions(book.dim_standards, book.call_counts)


def composer_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Each composer's recordings per decade, share of the decade and change."""
    book = Songbook(spark, root)
    return metrics.composer_footprint(book.dim_standards, book.deduped)


def artist_overlap(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Artist pairs sharing the most standards, with the Jaccard index."""
    return similarity.artist_overlap(Songbook(spark, root).deduped, k)


def deep_cuts(spark: SparkSession, root: str, q: float = 0.25) -> DataFrame:
    """How much of each artist's repertoire is rarely recorded standards."""
    return metrics.deep_cuts(Songbook(spark, root).deduped, q)


def repertoire_by_era(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most recorded standards of each era."""
    return metrics.repertoire_by_era(Songbook(spark, root).deduped, k)


def consensus_canon(spark: SparkSession, root: str) -> DataFrame:
    """One consensus ranking merged from all ranked lists."""
    return canon.consensus_canon(Songbook(spark, root).staged_standards)


def composer_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Per composer: standards, best rank, active years and recordings."""
    book = Songbook(spark, root)
    return metrics.composer_catalog(book.dim_standards, book.deduped)


def writer_partnerships(spark: SparkSession, root: str) -> DataFrame:
    """Standards written by each composer and lyricist pair."""
    return metrics.writer_partnerships(Songbook(spark, root).dim_standards)


def duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Standards listed more than once in the same list."""
    return canon.duplicate_listings(Songbook(spark, root).table("standards"))


def title_variants(spark: SparkSession, root: str) -> DataFrame:
    """Standards whose title is spelled differently across rows or lists."""
    return canon.title_variants(Songbook(spark, root).table("standards"))


def canon_drift(spark: SparkSession, root: str, top_n: int = 1000) -> DataFrame:
    """Current landed rankings against the stored earlier load."""
    book = Songbook(spark, root)
    current = index.ranked_entries(book.table("catalog_sites"), book.latest_responses, top_n)
    return canon.canon_drift(current, book.table("standards"))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per list, how many of its standards have at least one recording."""
    book = Songbook(spark, root)
    return metrics.catalog_coverage(book.staged_standards, book.deduped)


def artist_repertoire_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's recordings, standards, live takes, years and eras."""
    return metrics.artist_repertoire_breadth(Songbook(spark, root).deduped)


def recordings_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Recordings per release year with running and ten-year totals."""
    return metrics.recordings_timeline(Songbook(spark, root).deduped)


def recordings_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts by era and decade with subtotals and a grand total."""
    return metrics.recordings_rollup(Songbook(spark, root).deduped)


def instrument_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each era's recordings by the artist's primary instrument."""
    book = Songbook(spark, root)
    return metrics.instrument_mix(book.deduped, book.dim_artists)


def calls_vs_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Per era of composition, share of session calls against share of recordings."""
    book = Songbook(spark, root)
    return metrics.calls_vs_recordings(book.dim_standards, book.deduped, book.call_counts)


def artist_components(spark: SparkSession, root: str, min_shared: int = 2) -> DataFrame:
    """Communities of artists connected through shared repertoire."""
    return graph.artist_components(Songbook(spark, root).deduped, min_shared)


def approx_distinct_artists(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct artists per standard over all landed candidates."""
    return sketches.approx_distinct_artists(Songbook(spark, root).table("recordings"))


def artists_between_years(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Estimated artists for every range of release years.

    Writes one small sketch per year first; the ranges are answered from those
    alone, as any later question can be.
    """
    wh = warehouse or default_warehouse(spark, root)
    replace_table(sketches.yearly_artist_sketches(Songbook(spark, root).deduped), wh, "marts", "artists_by_year")
    return sketches.artists_between_years(read_written(spark, wh, "marts", "artists_by_year"))


def artist_longevity(spark: SparkSession, root: str) -> DataFrame:
    """How long and how steadily each artist has released recordings of standards."""
    return metrics.artist_longevity(Songbook(spark, root).deduped)


def listening_guide(spark: SparkSession, root: str) -> DataFrame:
    """For each standard and instrument, the recording that was reissued most often."""
    book = Songbook(spark, root)
    return metrics.listening_guide(book.fct_recordings, book.dim_standards, book.dim_artists)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration percentiles per era."""
    return sketches.approx_duration_quantiles(Songbook(spark, root).deduped)


def approx_artist_similarity(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Artist pairs with highly similar repertoires."""
    return similarity.similar_artists(Songbook(spark, root).deduped, threshold)


def unrecorded_standards(spark: SparkSession, root: str) -> DataFrame:
    """Standards without an accepted recording and how their candidates were judged."""
    book = Songbook(spark, root)
    return metrics.unrecorded_standards(book.dim_standards, book.judged, book.deduped)


def key_by_era(spark: SparkSession, root: str) -> DataFrame:
    """Keys called at sessions by era of composition."""
    book = Songbook(spark, root)
    return metrics.key_by_era(book.dim_standards, book.slugged_calls)


def publish_dashboard(
    spark: SparkSession, root: str, k: int = 100, q: float = 0.25, era_k: int = 10, warehouse: str | None = None
) -> DataFrame:
    """Answer the seven repertoire questions in one run and publish the answers as tables.

    Each question's full result can be read by its name, such as
    dashboard.most_recorded. dashboard.answers holds all of them as (metric,
    subject, detail, value) and is returned. Distinct recordings are worked out
    once, so all answers describe the same state.
    """
    wh = warehouse or default_warehouse(spark, root)
    book = Songbook(spark, root)
    for name, layer in {"standards": book.dim_standards, "distinct_recordings": book.deduped}.items():
        replace_table(layer, wh, DASHBOARD, name)
    standards, recordings = (read_written(spark, wh, DASHBOARD, name) for name in ("standards", "distinct_recordings"))
    none, decade = F.lit(""), F.format_string("%04d", F.col("decade"))
    answers: dict[str, tuple[DataFrame, str, Column, str]] = {
        "most_recorded": (metrics.most_recorded(standards, recordings, k), "slug", none, "n_recordings"),
        "longevity_score": (metrics.longevity_score(standards, recordings), "slug", none, "score"),
        "canon_vs_sessions": (metrics.canon_vs_sessions(standards, book.call_counts), "slug", none, "rank_diff"),
        "composer_footprint": (metrics.composer_footprint(standards, recordings), "composer", decade, "share"),
        "artist_overlap": (similarity.artist_overlap(recordings, k), "artist_a", F.col("artist_b"), "jaccard"),
        "deep_cuts": (metrics.deep_cuts(recordings, q), "artist_id", none, "share"),
        "repertoire_by_era": (metrics.repertoire_by_era(recordings, era_k), "slug", F.col("era"), "share"),
    }
    common = []
    for name, (result, subject, detail, value) in answers.items():
        replace_table(result, wh, DASHBOARD, name)
        columns = F.lit(name).alias("metric"), F.col(subject).alias("subject"), detail.alias("detail"), F.col(value).cast("double").alias("value")
        common.append(read_written(spark, wh, DASHBOARD, name).select(*columns))
    replace_table(reduce(DataFrame.union, common), wh, DASHBOARD, "answers")
    register_tables(spark, wh, DASHBOARD, [*answers, "answers"], DASHBOARD)
    return read_written(spark, wh, DASHBOARD, "answers")
