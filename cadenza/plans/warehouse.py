"""Staging and star-schema builds, their tests and the raw-table checks.

Each function takes (spark, root) and returns a DataFrame. The build jobs
also write their tables under a warehouse folder: the staging layer, then
the star (three dimensions and the recordings fact), after which the star's
schema tests run against what was written.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.storage import default_warehouse, reliable_checkpoint
from cadenza.operators import detail, index, matching, metrics, quality, search, staging, star
from cadenza.plans import ingestion
from cadenza.plans.layers import Songbook
from cadenza.plans.tables import has_table, read_written, register_tables, replace_table

STAGING = "staging"
MARTS = "marts"
#: Where a new star is built and tested before it takes the stored one's place.
NEXT = "marts_next"
#: Key column of each star table.
STAR_KEYS = {"dim_standards": "slug", "dim_artists": "artist_id", "dim_dates": "date_key", "fct_recordings": "recording_key"}
#: Tables that build_warehouse writes, by namespace.
WRITTEN = {
    "raw": ["standards", "recordings"],
    "audit": ["load_audit", "standards_failures", "recordings_failures"],
    STAGING: ["stg_standards", "stg_recordings"],
    MARTS: ["dim_standards", "dim_artists", "dim_dates", "fct_recordings", "star_tests", "scorecard"],
}


class StarTestsFailed(RuntimeError):
    """A schema test of the star failed; the tables stay written."""


def stage_standards(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, renamed standards, one row per raw row."""
    return Songbook(spark, root).staged_standards


def stage_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, renamed recordings with parsed release dates, one row per raw row."""
    return Songbook(spark, root).staged_recordings


def parse_release_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date and precision of every distinct release date string."""
    return staging.parse_release_dates(Songbook(spark, root).table("recordings"))


def match_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every staged candidate recording."""
    book = Songbook(spark, root)
    return matching.match_candidates(book.staged_recordings, book.dim_standards)


def dedupe_versions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted candidates collapsed into distinct recordings with version counts."""
    return Songbook(spark, root).deduped


def reissue_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Accepted candidates per distinct recording, per standard."""
    book = Songbook(spark, root)
    return matching.reissue_ratio(book.judged, book.deduped)


def dim_standards(spark: SparkSession, root: str) -> DataFrame:
    """Standards dimension: one row per slug at its best rank."""
    return Songbook(spark, root).dim_standards


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension: usual name, first release era and primary instrument."""
    return Songbook(spark, root).dim_artists


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates dimension: one row per known release date of the fact."""
    return Songbook(spark, root).dim_dates


def fct_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Recordings fact: one row per distinct recording, keyed to the dimensions."""
    return Songbook(spark, root).fct_recordings


def build_staging(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the staged standards and recordings; return the staged recordings.

    Raises when a staged table's row count differs from its raw table's.
    """
    return write_staging(Songbook(spark, root), warehouse or default_warehouse(spark, root))


def write_staging(book: Songbook, wh: str) -> DataFrame:
    """Write the staged tables of `book` and check their row counts; see build_staging."""
    spark = book.spark
    replace_table(book.staged_standards, wh, STAGING, "stg_standards")
    replace_table(book.staged_recordings, wh, STAGING, "stg_recordings")
    standards = read_written(spark, wh, STAGING, "stg_standards")
    recordings = read_written(spark, wh, STAGING, "stg_recordings")
    raw_std, stg_std = book.table("standards").count(), standards.count()
    raw_rec, stg_rec = book.table("recordings").count(), recordings.count()
    if raw_std != stg_std or raw_rec != stg_rec:
        raise RuntimeError(f"staging changed row counts: standards {raw_std}->{stg_std}, recordings {raw_rec}->{stg_rec}")
    return recordings


def _write_star(book: Songbook, warehouse: str, namespace: str = MARTS) -> dict[str, DataFrame]:
    """Write the four star tables and return them read back."""
    spark = book.spark
    # The deduplicated recordings feed three of the four tables; write them once.
    replace_table(book.deduped, warehouse, namespace, "int_recordings")
    deduped = read_written(spark, warehouse, namespace, "int_recordings")
    tables = {
        "dim_standards": book.dim_standards,
        "dim_artists": star.dim_artists(book.staged_recordings, deduped, book.table("artist_attributes")),
        "dim_dates": star.dim_dates(deduped),
        "fct_recordings": star.fct_recordings(deduped),
    }
    for name, df in tables.items():
        replace_table(df, warehouse, namespace, name)
    return {name: read_written(spark, warehouse, namespace, name) for name in tables}


def star_tests(star_tables: dict[str, DataFrame]) -> DataFrame:
    """Schema tests over the four written star tables."""
    return quality.star_tests(
        star_tables["dim_standards"], star_tables["dim_artists"], star_tables["dim_dates"], star_tables["fct_recordings"]
    )


def build_star_schema(spark: SparkSession, root: str, warehouse: str | None = None, strict: bool = True) -> DataFrame:
    """Build and write the star from the raw layer, then run its schema tests.

    Test results are written next to the star. A failing test fails the
    build, unless `strict` is false; the tables stay written either way.
    Returns the written recordings fact.
    """
    return write_tested_star(Songbook(spark, root), warehouse or default_warehouse(spark, root), strict)["fct_recordings"]


def write_tested_star(book: Songbook, wh: str, strict: bool = True) -> dict[str, DataFrame]:
    """Write and test the star of `book`; return its tables. See build_star_schema."""
    spark = book.spark
    tables = _write_star(book, wh)
    replace_table(star_tests(tables), wh, MARTS, "star_tests")
    # One row for each of the fixed set of tests.
    failed = read_written(spark, wh, MARTS, "star_tests").filter(~F.col("passed"))
    if strict and not failed.isEmpty():
        raise StarTestsFailed(", ".join(r["test"] for r in failed.select("test").collect()))
    return tables


def build_warehouse(
    spark: SparkSession,
    root: str,
    top_n: int | None = index.DEFAULT_TOP_N,
    limit: int = search.DEFAULT_LIMIT,
    run_ts=None,
    warehouse: str | None = None,
) -> DataFrame:
    """Go from landed pages and searches to tested star tables and a scorecard in one run.

    Ingests the landed data, stages the raw tables it wrote, builds the star with
    each standard's original show or film, and tests it. All tables can then be
    read by name, as raw.standards or marts.scorecard. If the ingestion refuses,
    later layers stay as they were. Returns the scorecard of every standard.
    """
    wh = warehouse or f"{default_warehouse(spark, root)}-built"
    landed = Songbook(spark, root)
    standards, recordings = ingestion.ingest(landed, wh, top_n, limit, run_ts)
    sourced = detail.with_original_source(standards, ingestion.page_texts(standards, landed.table("responses")))
    book = Songbook(spark, root, {"standards": reliable_checkpoint(sourced), "recordings": recordings})
    write_staging(book, wh)
    star_tables = write_tested_star(book, wh)
    distinct = read_written(spark, wh, MARTS, "int_recordings")
    replace_table(metrics.scorecard(star_tables["dim_standards"], distinct), wh, MARTS, "scorecard")
    for namespace, names in WRITTEN.items():
        register_tables(spark, wh, namespace, names, namespace)
    return read_written(spark, wh, MARTS, "scorecard")


def update_star(
    spark: SparkSession,
    root: str,
    top_n: int | None = index.DEFAULT_TOP_N,
    limit: int = search.DEFAULT_LIMIT,
    run_ts=None,
    warehouse: str | None = None,
) -> DataFrame:
    """Bring the stored star up to date with the landed pages and searches.

    Returns the number of added, removed, changed and equal rows of each star
    table, which is also kept as marts.star_changes. Where no star is stored yet,
    it is first built from the raw tables of `root`. The new star is complete
    before it replaces the stored one, so an ingestion that fails or refuses
    leaves that as it was; a run stopped while tables are replaced can be
    repeated. Failing schema tests are in marts.star_tests and give a warning.
    """
    wh = warehouse or default_warehouse(spark, root)
    landed = Songbook(spark, root)
    if not all(has_table(spark, wh, MARTS, name) for name in STAR_KEYS):
        _write_star(landed, wh)
    standards, recordings = ingestion.ingest(landed, wh, top_n, limit, run_ts)
    new = _write_star(Songbook(spark, root, {"standards": standards, "recordings": recordings}), wh, NEXT)
    changes = [
        star.row_changes(read_written(spark, wh, MARTS, name), new[name], key).select(F.lit(name).alias("table_name"), "*")
        for name, key in STAR_KEYS.items()
    ]
    replace_table(reduce(DataFrame.union, changes).coalesce(1), wh, MARTS, "star_changes")
    for name in ["int_recordings", *STAR_KEYS]:
        replace_table(read_written(spark, wh, NEXT, name), wh, MARTS, name)
    replace_table(star_tests({name: read_written(spark, wh, MARTS, name) for name in STAR_KEYS}), wh, MARTS, "star_tests")
    failed = read_written(spark, wh, MARTS, "star_tests").filter(~F.col("passed")).select("test").collect()
    if failed:
        warnings.warn("failing tests of the updated star: " + ", ".join(r["test"] for r in failed), stacklevel=2)
    return read_written(spark, wh, MARTS, "star_changes")


def test_star_schema(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build the star as build_star_schema does and report its schema tests."""
    wh = warehouse or default_warehouse(spark, root)
    return star_tests(_write_star(Songbook(spark, root), wh))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every column of the raw standards and recordings."""
    book = Songbook(spark, root)
    return quality.check_not_null({"standards": book.table("standards"), "recordings": book.table("recordings")})


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate keys of the raw tables."""
    book = Songbook(spark, root)
    return quality.check_unique(book.table("standards"), book.table("recordings"))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Orphan keys between the raw, label and session tables."""
    book = Songbook(spark, root)
    return quality.check_relationships(
        book.table("standards"), book.table("recordings"), book.table("match_labels"), book.table("session_calls")
    )
