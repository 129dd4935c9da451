"""Shuffle a corpus into shards of equal size: an external shuffle in two passes.

The first pass scatters records over buckets by a seeded hash. A bucket fits in
a task's memory, and the hash covers the record's text too, so a common key does
not fill one bucket. The second pass orders each bucket by a Fisher-Yates
shuffle and writes it. Buckets in turn make up one random order of the corpus,
and its positions are dealt out to the shards like cards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cadenza.llm.tables import text_key, written

#: Bytes of text that one bucket holds on average.
BUCKET_BYTES = 32 << 20


def _shuffled(seed: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        """Fix the order by content first: a repeated task gives the same result."""
        bucket = table.column("shuffle_bucket")[0].as_py()
        known = np.lexsort([table.column(c).to_numpy() for c in ("shuffle_key", "shuffle_order")])
        order = np.random.default_rng([seed, bucket]).permutation(known)
        places = pa.array(np.arange(len(order)), pa.int64())
        return table.take(pa.array(order)).drop_columns(["shuffle_key", "shuffle_order"]).append_column("shuffle_place", places)

    return run


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Put every row of `docs` at a random place of one of `shards` shards.

    Returns all columns with shard (0 to shards - 1) and slot (0, 1, ... within
    the shard); columns of these names are replaced. Row counts of two shards
    differ by one at most. The same rows and seed give the same shards, but for
    rows that agree in doc_id and text, which may change places. NULL ids and
    texts are values like others.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * shards, -(-size // bucket_bytes))
    keyed = docs.withColumns(
        {"shuffle_key": text_key(), "shuffle_order": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))}
    ).withColumn("shuffle_bucket", F.pmod(F.xxhash64(F.lit(seed), "shuffle_order", "shuffle_key"), F.lit(buckets)).cast("int"))
    schema = StructType([*docs.schema.fields, StructField("shuffle_bucket", IntegerType()), StructField("shuffle_place", LongType())])
    dealt = written(keyed.groupBy("shuffle_bucket").applyInArrow(_shuffled(seed), schema), "buckets")
    counts = dealt.groupBy("shuffle_bucket").count()
    before = F.sum("count").over(Window.orderBy("shuffle_bucket")) - F.col("count")
    # One row of two numbers for each bucket; Spark sends it to all tasks while it is small.
    starts = counts.select("shuffle_bucket", before.alias("shuffle_start"))
    position = F.col("shuffle_start") + F.col("shuffle_place")
    return (
        dealt.join(starts, "shuffle_bucket")
        .withColumns({"shard": (position % shards).cast("int"), "slot": F.floor(position / shards).cast("long")})
        .drop("shuffle_bucket", "shuffle_place", "shuffle_start")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one folder of files in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
