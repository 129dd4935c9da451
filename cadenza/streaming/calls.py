"""Streaming jobs over the jam-session call log as it arrives.

The call log is read with Structured Streaming from a folder of Parquet files
in arrival (received_at) order. Three jobs:

* hourly call counts per tune, with calls that arrive more than two hours late
  set aside in a side table. Repeat deliveries are dropped under a watermark on the
  arrival time, which no wrong call time can move; each micro-batch then adds its
  own counts, so no state grows with the calls of an hour;
* a running summary per session (venue, first and last call, distinct calls
  and tunes), kept as a streaming aggregate. A session's state holds its
  distinct calls (one evening's worth) and is never dropped, since a call may
  arrive at any time; keep large logs in the RocksDB state store;
* which tune follows which. A session's tunes are kept in the order they were
  called, so a late call takes its place between two others and the pairs around it
  change. Counts are made from the newest order of every session.

All write through idempotent per-batch folders and resume from their checkpoint
after a stop without losing or double-counting calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.text import epoch_micros
from cadenza.operators.sessions import LATE_AFTER_SECONDS, is_late, late_calls, next_tunes
from cadenza.sources.tables import SCHEMAS, schema
from cadenza.streaming import changelog

COUNTS_SCHEMA = schema("slug STRING, window_start TIMESTAMP_NTZ, n_calls BIGINT")
LATE_SCHEMA = schema(
    "call_id BIGINT, slug STRING, venue STRING, called_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, delay_seconds BIGINT"
)
TUNES_SCHEMA = schema("session_id BIGINT, tunes ARRAY<STRING>")
SUMMARY_SCHEMA = schema(
    "session_id BIGINT, venue STRING, first_called_at TIMESTAMP_NTZ, last_called_at TIMESTAMP_NTZ, "
    "n_calls BIGINT, n_tunes BIGINT"
)


def read_calls(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """The call log as a stream, files taken in arrival order."""
    return (
        spark.readStream.schema(SCHEMAS["session_calls"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )


def hour_of(called_at: Column) -> Column:
    """The hour that a time falls in, with no time zone involved."""
    micros = epoch_micros(called_at)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(3_600_000_000)), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def start_call_counts(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int = 1, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the hourly counts stream, which also sets late calls aside.

    Writes `<target>/counts` (read with read_call_counts) and `<target>/late`.
    """
    once = (
        read_calls(spark, source, files_per_trigger)
        .withColumn("arrival_time", F.timestamp_micros(epoch_micros(F.col("received_at"))))
        .withWatermark("arrival_time", f"{LATE_AFTER_SECONDS} seconds")
        .dropDuplicates(["call_id", "arrival_time"])
    )
    counts_path, late_path = f"{target.rstrip('/')}/counts", f"{target.rstrip('/')}/late"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        on_time = batch.filter(~is_late() & F.col("slug").isNotNull())
        counted = on_time.groupBy("slug", hour_of(F.col("called_at")).alias("window_start")).agg(F.count(F.lit(1)).alias("n_calls"))
        changelog.append_batch(counted, counts_path, batch_id)
        changelog.append_batch(late_calls(batch), late_path, batch_id)
        batch.unpersist()

    return [changelog.start(once, "append", write, f"{checkpoint.rstrip('/')}/calls", available_now)]


def read_call_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current hourly counts written by start_call_counts."""
    counts = changelog.read_appended(spark, f"{target.rstrip('/')}/counts", COUNTS_SCHEMA)
    return counts.groupBy("slug", "window_start").agg(F.sum("n_calls").alias("n_calls"))


def read_late_calls(spark: SparkSession, target: str) -> DataFrame:
    """Late calls set aside by start_call_counts."""
    return changelog.read_appended(spark, f"{target.rstrip('/')}/late", LATE_SCHEMA).dropDuplicates(["call_id"])


def summarise_sessions(calls: DataFrame) -> DataFrame:
    """Summary of each session; a call delivered again counts once.

    The venue is the one that most calls name, of several the first by name.
    """
    gathered = calls.groupBy("session_id").agg(
        F.min("called_at").alias("first_called_at"),
        F.max("called_at").alias("last_called_at"),
        F.collect_set(F.struct("call_id", "venue", "slug")).alias("calls"),
    )
    venues = F.col("calls")["venue"]
    votes = F.transform(
        F.array_distinct(venues),
        lambda v: F.struct((-F.size(F.filter(venues, lambda w: w == v))).alias("votes"), v.alias("venue")),
    )
    return gathered.select(
        "session_id",
        F.array_min(votes)["venue"].alias("venue"),
        "first_called_at",
        "last_called_at",
        F.size("calls").cast("bigint").alias("n_calls"),
        F.size(F.array_distinct(F.array_compact(F.col("calls")["slug"]))).cast("bigint").alias("n_tunes"),
    )


def start_session_summary(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Start the per-session summary stream; read results with read_session_summary."""
    summaries = summarise_sessions(read_calls(spark, source, files_per_trigger))
    path = f"{target.rstrip('/')}/summary"

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch.withColumn(changelog.TOMBSTONE, F.lit(False)), path, batch_id)

    return changelog.start(summaries, "update", write, f"{checkpoint.rstrip('/')}/summary", available_now)


def read_session_summary(spark: SparkSession, target: str) -> DataFrame:
    """Current session summaries written by start_session_summary."""
    return changelog.read_current(spark, f"{target.rstrip('/')}/summary", SUMMARY_SCHEMA, ["session_id"])


def start_next_tunes(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Start the stream of each session's tunes in order; read results with read_transitions and read_next_tunes."""
    calls = read_calls(spark, source, files_per_trigger).filter(F.col("slug").isNotNull())
    ordered = F.array_sort(F.collect_set(F.struct("called_at", "call_id", "slug")))["slug"]
    sessions = calls.groupBy("session_id").agg(ordered.alias("tunes"))
    path = f"{target.rstrip('/')}/tunes"

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch.withColumn(changelog.TOMBSTONE, F.lit(False)), path, batch_id)

    return changelog.start(sessions, "update", write, f"{checkpoint.rstrip('/')}/tunes", available_now)


def read_transitions(spark: SparkSession, target: str) -> DataFrame:
    """How often each tune follows each other one by now, as tune_transitions counts them."""
    sessions = changelog.read_current(spark, f"{target.rstrip('/')}/tunes", TUNES_SCHEMA, ["session_id"])
    n = F.size("tunes") - 1
    pairs = F.arrays_zip(F.slice("tunes", F.lit(1), n).alias("from_slug"), F.slice("tunes", F.lit(2), n).alias("to_slug"))
    return (
        sessions.filter(n > 0)
        .select("session_id", F.inline(pairs))
        .toDF("session_id", "from_slug", "to_slug")
        .groupBy("from_slug", "to_slug")
        .agg(F.count(F.lit(1)).alias("n_transitions"), F.countDistinct("session_id").alias("n_sessions"))
    )


def read_next_tunes(spark: SparkSession, target: str, k: int = 5) -> DataFrame:
    """The k likeliest next tunes after each tune by now."""
    return next_tunes(read_transitions(spark, target), k)
