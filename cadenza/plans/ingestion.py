"""Ingestion: landed pages and search responses into the raw tables.

`ingest_standards` turns index and detail pages of every ranked list into the
raw standards table; `ingest_recordings` turns search responses for every
stored standard into the raw recordings table of candidate hits;
`run_ingestion` runs both with one timestamp. Each replaces its table in
full, writes a load audit and a table of failed items, and refuses to write
when its input is unusable, leaving the stored tables as they were.

The other functions are read-only jobs over one folder of tables; each takes
(spark, root) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.storage import default_warehouse, reliable_checkpoint
from cadenza.functions.text import search_query
from cadenza.operators import detail, fetch, history, index, quality, search
from cadenza.plans.layers import Songbook
from cadenza.plans.tables import ensure_table, has_table, read_written, register_tables, replace_table, table_location
from cadenza.sources import pages
from cadenza.sources.tables import SCHEMAS, scan_responses

RAW = "raw"
AUDIT = "audit"
LANDED = "landed"
HISTORY = "history"
ARCHIVE = "archive"
STANDARDS_SCHEMA = SCHEMAS["standards"]
RECORDINGS_SCHEMA = SCHEMAS["recordings"]


class IngestionRefused(RuntimeError):
    """The input cannot produce a trustworthy table; nothing was written."""


class NoStandards(IngestionRefused):
    """There are no standards to find recordings for."""


# ---------------------------------------------------------------- operators


def index_failures(walk: DataFrame) -> DataFrame:
    """Lists whose paging stopped at a failed or missing page."""
    return walk.filter(F.col("stop_reason").isin("http_error", "transport_error", "not_landed")).select(
        F.lit("index").alias("stage"), F.col("url").alias("key"), F.col("stop_reason").alias("reason")
    )


def detail_failures(ranked: DataFrame, latest: DataFrame) -> DataFrame:
    """Ranked detail pages whose final fetch is not ok, or that were never landed."""
    urls = ranked.select("detail_url").distinct()
    return (
        urls.join(latest.select(F.col("url").alias("detail_url"), "outcome"), "detail_url", "left")
        .filter(F.col("outcome").isNull() | (F.col("outcome") != "ok"))
        .select(
            F.lit("detail").alias("stage"),
            F.col("detail_url").alias("key"),
            F.coalesce("outcome", F.lit("not_landed")).alias("reason"),
        )
    )


def search_failures(standards: DataFrame, search_responses: DataFrame) -> DataFrame:
    """Searches of stored standards that were never landed or whose final
    response is unusable (an empty result is not a failure)."""
    queries = standards.filter(F.col("title").isNotNull()).select(search_query(F.col("title")).alias("query")).distinct()
    latest = search.latest_searches(search_responses).select("query", "verdict")
    return (
        queries.join(latest, "query", "left")
        .filter(F.col("verdict").isNull() | ~F.col("verdict").isin("ok", "empty"))
        .select(
            F.lit("search").alias("stage"),
            F.col("query").alias("key"),
            F.coalesce("verdict", F.lit("not_landed")).alias("reason"),
        )
    )


def assemble_standards(ranked: DataFrame, details: DataFrame, run_ts: Column) -> DataFrame:
    """Raw standards rows: ranked entries with the credits of their detail page."""
    return ranked.join(details.withColumnRenamed("url", "detail_url"), "detail_url", "left").select(
        F.col("rank").cast("int").alias("rank"),
        "title",
        "slug",
        "composer",
        "lyricist",
        F.col("year").cast("int").alias("year"),
        F.lit(None).cast("string").alias("original_source"),
        "detail_url",
        run_ts.cast("timestamp_ntz").alias("scraped_at"),
        "catalog_id",
    )


def list_entries(catalog_sites: DataFrame, responses: DataFrame) -> DataFrame:
    """Entries of all index pages that a paging walk can reach."""
    latest = fetch.latest_responses(index.index_fetches(responses))
    return index.index_entries(catalog_sites, latest, max_page=index.MAX_INDEX_PAGES)


def ranked_details(ranked: DataFrame, responses: DataFrame) -> DataFrame:
    """Credits of ranked entries. Only their own pages leave the scan of the crawl."""
    needed = ranked.select(F.col("detail_url").alias("url")).distinct()
    return detail.parse_detail_pages(fetch.latest_responses(responses.join(needed, "url", "left_semi")))


def missing_pages(walk: DataFrame) -> tuple[int, str]:
    """How many needed index pages were never landed or failed in transport, and the first of them."""
    bad = walk.filter(F.col("stop_reason").isin("transport_error", "not_landed"))
    named = F.concat("url", F.lit(" ("), "stop_reason", F.lit(")"))
    found = bad.agg(F.count(F.lit(1)).alias("n"), F.min(named).alias("first")).first()
    return found["n"], found["first"]


# ---------------------------------------------------------------- write jobs


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Quality gate: refuse to go on from an empty upstream table."""
    if df.isEmpty():
        raise NoStandards(f"the {what} table is empty")
    return df


def ensure_raw_tables(spark: SparkSession, warehouse: str, database: str | None = None) -> None:
    """Create the raw namespace and its two tables if they are missing; with
    `database`, also register them in the session catalog."""
    ensure_table(spark, warehouse, RAW, "standards", STANDARDS_SCHEMA)
    ensure_table(spark, warehouse, RAW, "recordings", RECORDINGS_SCHEMA)
    if database:
        register_tables(spark, warehouse, RAW, ["standards", "recordings"], database)


def _run_ts(value, *frames: DataFrame) -> Column:
    """The run's timestamp: the given value (Column or datetime), or by default
    the latest fetch among the inputs, so reruns repeat exactly."""
    if value is None:
        return _default_run_ts(*frames)
    return value if isinstance(value, Column) else F.lit(value)


def _default_run_ts(*frames: DataFrame) -> Column:
    """One timestamp per run: the latest fetch among the inputs, so reruns repeat."""
    latest = [f.agg(F.max("fetched_at")).scalar() for f in frames]
    return F.greatest(*latest) if len(latest) > 1 else latest[0]


def write_standards(
    spark: SparkSession,
    catalog_sites: DataFrame,
    responses: DataFrame,
    warehouse: str,
    top_n: int | None = index.DEFAULT_TOP_N,
    run_ts=None,
) -> DataFrame:
    """Replace raw standards from landed pages; write audit and failures.

    Raises IngestionRefused, writing nothing, when a needed index page was
    never landed or failed in transport.
    """
    ts = _run_ts(run_ts, responses)
    outcomes = fetch.latest_outcomes(responses)
    # Entries and ranks are small next to the pages; each is made once.
    entries = reliable_checkpoint(list_entries(catalog_sites, responses))
    walk = index.page_walk(catalog_sites, outcomes, entries, top_n)
    missing, first = missing_pages(walk)
    if missing:
        raise IngestionRefused(f"{missing} needed index pages are missing, such as {first}; ingest_failures lists them all")
    ranked = reliable_checkpoint(index.rank_entries(entries, walk, top_n))
    ensure_raw_tables(spark, warehouse)
    replace_table(assemble_standards(ranked, ranked_details(ranked, responses), ts), warehouse, RAW, "standards")
    failures = index_failures(walk).unionByName(detail_failures(ranked, outcomes))
    replace_table(failures, warehouse, AUDIT, "standards_failures")
    stored = read_written(spark, warehouse, RAW, "standards", STANDARDS_SCHEMA)
    recordings = read_written(spark, warehouse, RAW, "recordings", RECORDINGS_SCHEMA)
    replace_table(quality.load_audit(stored, recordings), warehouse, AUDIT, "load_audit")
    return stored


def write_recordings(
    spark: SparkSession,
    standards: DataFrame,
    search_responses: DataFrame,
    warehouse: str,
    limit: int = search.DEFAULT_LIMIT,
    run_ts=None,
) -> DataFrame:
    """Replace raw recordings from stored standards and landed searches.

    Raises IngestionRefused, writing nothing, when `standards` has no rows.
    """
    require_rows(standards, "standards")
    ensure_raw_tables(spark, warehouse)
    ts = _run_ts(run_ts, search_responses)
    recordings = search.collect_candidates(standards, search_responses, ts, limit)
    replace_table(recordings, warehouse, RAW, "recordings")
    replace_table(search_failures(standards, search_responses), warehouse, AUDIT, "recordings_failures")
    stored = read_written(spark, warehouse, RAW, "recordings", RECORDINGS_SCHEMA)
    replace_table(quality.load_audit(standards, stored), warehouse, AUDIT, "load_audit")
    return stored


# ---------------------------------------------------------------- jobs over a folder


def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Final fetch of every landed URL, its outcome and decoded html."""
    return Songbook(spark, root).latest_responses


def index_entries(spark: SparkSession, root: str) -> DataFrame:
    """Ordered, de-duplicated entry links of every fetched index page."""
    book = Songbook(spark, root)
    return index.index_entries(book.table("catalog_sites"), book.latest_responses)


def ranked_entries(spark: SparkSession, root: str, top_n: int | None = index.DEFAULT_TOP_N) -> DataFrame:
    """Top-N entries of every list across its usable page prefix."""
    book = Songbook(spark, root)
    return index.ranked_entries(book.table("catalog_sites"), book.latest_responses, top_n)


def parse_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    """Composer, lyricist and year of every fetched detail page."""
    return detail.parse_detail_pages(Songbook(spark, root).latest_responses)


def page_texts(standards: DataFrame, responses: DataFrame) -> DataFrame:
    """url and page_text of the detail pages of some standards."""
    needed = standards.select(F.col("detail_url").alias("url")).distinct()
    return detail.detail_pages(fetch.latest_responses(responses.join(needed, "url", "left_semi"))).select("url", "page_text")


def enrich_original_source(spark: SparkSession, root: str) -> DataFrame:
    """Original show or film of each stored standard, from its detail page prose."""
    book = Songbook(spark, root)
    standards = book.table("standards")
    return detail.enrich_original_source(standards, page_texts(standards, book.table("responses")))


def validate_search_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every landed search response."""
    return search.validate_search_payloads(Songbook(spark, root).table("search_responses"))


def flatten_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Track hits of the usable final response of every query."""
    return search.flatten_search_hits(Songbook(spark, root).table("search_responses"))


def search_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Search outcome and hit count of every stored standard."""
    book = Songbook(spark, root)
    return search.search_coverage(book.table("standards"), book.table("search_responses"))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the raw tables and hits per standard."""
    book = Songbook(spark, root)
    return quality.load_audit(book.table("standards"), book.table("recordings"))


def ingest_failures(spark: SparkSession, root: str, top_n: int | None = index.DEFAULT_TOP_N) -> DataFrame:
    """Every failed index page, detail page and search of an ingestion, one row each."""
    book = Songbook(spark, root)
    outcomes = fetch.latest_outcomes(book.table("responses"))
    entries = list_entries(book.table("catalog_sites"), book.table("responses"))
    walk = index.page_walk(book.table("catalog_sites"), outcomes, entries, top_n)
    ranked = index.rank_entries(entries, walk, top_n)
    return (
        index_failures(walk)
        .unionByName(detail_failures(ranked, outcomes))
        .unionByName(search_failures(book.table("standards"), book.table("search_responses")))
    )


def import_page_files(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Take in pages saved as plain files (see sources.pages) as a table of landed responses.

    Missing and unnamed files are reported in the audit table page_file_problems.
    The returned table can be passed to write_standards like any landed responses.
    """
    wh = warehouse or default_warehouse(spark, root)
    manifest = pages.read_manifest(spark, root)
    files = pages.page_files(spark, root, manifest)
    replace_table(pages.responses_from_files(manifest, files), wh, LANDED, "responses")
    replace_table(pages.unmatched_files(manifest, files), wh, AUDIT, "page_file_problems")
    return scan_responses(spark, table_location(wh, LANDED, "responses"))


def landed_load(catalog_sites: DataFrame, responses: DataFrame, top_n: int = 1000) -> DataFrame:
    """The standards rows that the landed pages give, each list dated by its latest index page."""
    outcomes = fetch.latest_outcomes(responses)
    entries = reliable_checkpoint(list_entries(catalog_sites, responses))
    ranked = reliable_checkpoint(index.rank_entries(entries, index.page_walk(catalog_sites, outcomes, entries, top_n), top_n))
    pages_of = ranked.select("catalog_id", "page_no").distinct().join(index.index_requests(catalog_sites), ["catalog_id", "page_no"])
    dates = pages_of.join(outcomes, "url").groupBy("catalog_id").agg(F.max("fetched_at").alias("listed_at"))
    return assemble_standards(ranked.join(dates, "catalog_id"), ranked_details(ranked, responses), F.col("listed_at"))


def entry_history(book: Songbook, recorded: DataFrame | None = None) -> DataFrame:
    """Versions of all list entries: what is recorded, or else the stored load, and then the landed pages."""
    nothing = book.spark.createDataFrame([], history.HISTORY_SCHEMA)
    past = recorded if recorded is not None else history.record_load(nothing, book.table("standards"))
    return history.record_load(past, landed_load(book.table("catalog_sites"), book.table("responses")))


def standards_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Record the landed load of every list in the stored history; return the history.

    A first run starts from the stored standards table. Loads that were recorded
    already change nothing, so the job may run after every landing.
    """
    wh = warehouse or default_warehouse(spark, root)
    known = has_table(spark, wh, HISTORY, "standards_history")
    recorded = read_written(spark, wh, HISTORY, "standards_history", history.HISTORY_SCHEMA) if known else None
    replace_table(entry_history(Songbook(spark, root), recorded), wh, HISTORY, "standards_history")
    return read_written(spark, wh, HISTORY, "standards_history", history.HISTORY_SCHEMA)


def preview_recordings_refresh(spark: SparkSession, root: str, limit: int = search.DEFAULT_LIMIT) -> DataFrame:
    """Rows that a refresh of the recordings table would add, lose or repeat a different number of times.

    With no stored standards the refresh would refuse, so there are no rows.
    """
    book = Songbook(spark, root)
    columns = [name for name in RECORDINGS_SCHEMA.names if name != "ingested_at"]
    standards, stored = book.table("standards"), book.table("recordings")
    never = F.lit(None).cast("timestamp_ntz")
    new = search.collect_candidates(standards, book.table("search_responses"), never, limit)
    differences = quality.row_differences(stored, new, columns)
    return differences.filter(standards.agg(F.count(F.lit(1)) > 0).scalar())


def archive_search_hits(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store each search's usable hits as one nested row with all their artists.

    Readers of the table load only the fields that they name, such as
    `hits.track_name`; search.unfold_hits gives one row per hit again.
    """
    wh = warehouse or default_warehouse(spark, root)
    replace_table(search.nested_hits(Songbook(spark, root).table("search_responses")), wh, ARCHIVE, "search_hits")
    return read_written(spark, wh, ARCHIVE, "search_hits")


def fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Fetch counts per host and outcome."""
    return fetch.fetch_health(Songbook(spark, root).table("responses"))


def ingest_standards(
    spark: SparkSession,
    root: str,
    top_n: int | None = index.DEFAULT_TOP_N,
    run_ts=None,
    warehouse: str | None = None,
) -> DataFrame:
    """Build and store the raw standards table from the landed pages of `root`."""
    book = Songbook(spark, root)
    wh = warehouse or default_warehouse(spark, root)
    return write_standards(spark, book.table("catalog_sites"), book.table("responses"), wh, top_n, run_ts)


def ingest_recordings(
    spark: SparkSession,
    root: str,
    limit: int = search.DEFAULT_LIMIT,
    run_ts=None,
    warehouse: str | None = None,
) -> DataFrame:
    """Build and store the raw recordings table for the stored standards of `root`.

    With no stored standards the job refuses: it writes nothing and returns no rows.
    """
    book = Songbook(spark, root)
    wh = warehouse or default_warehouse(spark, root)
    try:
        return write_recordings(spark, book.table("standards"), book.table("search_responses"), wh, limit, run_ts)
    except IngestionRefused:
        return spark.createDataFrame([], RECORDINGS_SCHEMA)


def ingest(
    book: Songbook,
    warehouse: str,
    top_n: int | None = index.DEFAULT_TOP_N,
    limit: int = search.DEFAULT_LIMIT,
    run_ts=None,
) -> tuple[DataFrame, DataFrame]:
    """Write raw standards, then raw recordings for them; return both.

    Raises IngestionRefused when either half cannot give a trustworthy table.
    """
    ts = _run_ts(run_ts, book.table("responses"), book.table("search_responses"))
    standards = write_standards(book.spark, book.table("catalog_sites"), book.table("responses"), warehouse, top_n, ts)
    return standards, write_recordings(book.spark, standards, book.table("search_responses"), warehouse, limit, ts)


def run_ingestion(
    spark: SparkSession,
    root: str,
    top_n: int | None = index.DEFAULT_TOP_N,
    limit: int = search.DEFAULT_LIMIT,
    run_ts=None,
    warehouse: str | None = None,
) -> DataFrame:
    """Ingest standards, then recordings for the freshly stored standards.

    If the standards half refuses, nothing is written. If the new standards
    table is empty, the recordings half refuses and the stored recordings are
    kept rather than emptied. Returns the stored recordings.
    """
    wh = warehouse or default_warehouse(spark, root)
    try:
        return ingest(Songbook(spark, root), wh, top_n, limit, run_ts)[1]
    except NoStandards:
        return read_written(spark, wh, RAW, "recordings", RECORDINGS_SCHEMA)
