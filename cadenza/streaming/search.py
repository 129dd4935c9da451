"""Streaming upkeep of the candidate-hit table as search responses land.

The final response of each query (greatest fetched_at, then status 200, then the
smaller payload) is a streaming aggregate. Each micro-batch flattens the final
responses of the queries it touched with the same expressions as the batch job
and writes them to a changelog keyed by query: usable responses replace the
query's hits, unusable ones remove them. The final table equals the batch
flatten over all responses. A second stream records every unusable response,
also one that a better response follows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.operators.fetch import latest_by
from cadenza.operators.search import HIT_COLUMNS, explode_hits, payload_verdict
from cadenza.sources.tables import SCHEMAS, schema
from cadenza.streaming import changelog

HITS_SCHEMA = schema(
    "query STRING, pos INT, track_id STRING, track_name STRING, artist_id STRING, artist_name STRING, "
    "n_artists INT, album_name STRING, album_release_date STRING, duration_ms INT"
)
FAILURES_SCHEMA = schema("stage STRING, key STRING, reason STRING, fetched_at TIMESTAMP_NTZ")


def read_responses(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed search responses as a stream, files taken in fetch order."""
    return (
        spark.readStream.schema(SCHEMAS["search_responses"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )


def start_search_hits(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int = 1, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the hits stream and the failures stream; read results with read_search_hits and read_search_failures."""
    responses = read_responses(spark, source, files_per_trigger).select("query", "status", "payload", "fetched_at")
    latest = latest_by(responses, "query", "payload").drop("n_fetches")
    hits_path = f"{target.rstrip('/')}/hits"
    failures_path = f"{target.rstrip('/')}/failures"
    verdict, n_items, items = payload_verdict(F.col("status"), F.col("payload"))

    def write_hits(batch: DataFrame, batch_id: int) -> None:
        judged = batch.select(
            "query", "fetched_at", verdict.alias("verdict"), n_items.alias("n_items"), items.alias("items")
        ).persist()
        hits = explode_hits(judged).withColumn(changelog.TOMBSTONE, F.lit(False))
        removed = judged.filter(F.col("verdict") != "ok").select(
            "query", *[F.lit(None).cast(f.dataType).alias(f.name) for f in HITS_SCHEMA.fields if f.name != "query"]
        ).withColumn(changelog.TOMBSTONE, F.lit(True))
        changelog.write_batch(hits.select(*HIT_COLUMNS, changelog.TOMBSTONE).unionByName(removed), hits_path, batch_id)
        judged.unpersist()

    def write_failures(batch: DataFrame, batch_id: int) -> None:
        changelog.append_batch(batch, failures_path, batch_id)

    failed = responses.select(
        F.lit("search").alias("stage"), F.col("query").alias("key"), verdict.alias("reason"), "fetched_at"
    ).filter(~F.col("reason").isin("ok", "empty"))

    def start(df: DataFrame, mode: str, write, name: str) -> StreamingQuery:
        writer = df.writeStream.outputMode(mode).foreachBatch(write).option(
            "checkpointLocation", f"{checkpoint.rstrip('/')}/{name}"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    return [start(latest, "update", write_hits, "latest-hits"), start(failed, "append", write_failures, "failures")]


def read_search_hits(spark: SparkSession, target: str) -> DataFrame:
    """Current candidate hits written by start_search_hits."""
    return changelog.read_current(spark, f"{target.rstrip('/')}/hits", HITS_SCHEMA, ["query"])


def read_search_failures(spark: SparkSession, target: str) -> DataFrame:
    """Unusable responses recorded by start_search_hits, as they arrived."""
    return changelog.read_appended(spark, f"{target.rstrip('/')}/failures", FAILURES_SCHEMA)
