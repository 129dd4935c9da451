"""Keyed result tables kept current by streaming micro-batches.

Each micro-batch writes the new current rows of the keys it touched into its
own folder `batch_id=<id>`. Writing a batch overwrites that folder, so a batch
replayed after a failure replaces its own earlier attempt instead of adding
to it. Reading the table keeps, for every key, the rows of the newest batch
that touched it; a key whose newest rows are all tombstones is absent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cadenza.functions.storage import hadoop_path_exists

TOMBSTONE = "is_deleted"
BATCH = "batch_id"


def start(df: DataFrame, mode: str, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that hands each micro-batch to `write`: until all data is read, or for good."""
    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return writer.trigger(**trigger).start()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's current rows for its keys (idempotent per batch id)."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def read_current(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Current rows: per key, the rows of the newest batch; tombstones removed."""
    full = StructType(list(schema.fields)).add(TOMBSTONE, "boolean")
    if not hadoop_path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(full.add(BATCH, "long")).parquet(path)
    # A batch writes few rows per key, so the rows of one key and batch are
    # gathered into a small array; the newest batch's array wins per key.
    values = [c for c in full.names if c not in keys]
    per_batch = rows.groupBy(*keys, BATCH).agg(F.collect_list(F.struct(*values)).alias("__rows"))
    newest = per_batch.groupBy(*keys).agg(F.max_by("__rows", BATCH).alias("__rows"))
    return (
        newest.select(*keys, F.explode("__rows").alias("__r"))
        .select(*keys, "__r.*")
        .filter(~F.coalesce(F.col(TOMBSTONE), F.lit(False)))
        .select(*schema.names)
    )


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append-only side table: one folder per batch, replaced on replay."""
    write_batch(df, path, batch_id)


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of an append-only side table (empty when nothing was written)."""
    if not hadoop_path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
