"""Ranks over a whole table without funnelling every row through one task.

A window with no PARTITION BY moves all rows into a single partition. For a
rank over a count column the work can be cut down first: group the rows by
the ranked value, rank the distinct values, and join the ranks back. The
number of distinct positive counts whose sum is N is below sqrt(2N), so the
single-partition step stays small however large the table grows, and the
join back broadcasts at most that many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.storage import reliable_checkpoint


def competition_rank(
    df: DataFrame, value: str, out: str, descending: bool = True, counts_only: bool = True
) -> DataFrame:
    """Add `out`: 1 + the number of rows with a strictly better `value`
    (ties share a rank, the next rank skips). NULL values get NULL.

    With `counts_only` (the value is a count of rows), the table of distinct
    values is bounded as above, ranked in one small window and broadcast.
    Otherwise the distinct values are ranked with `distributed_rank`.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    if not counts_only:
        # Pin the values first: a recomputed floating-point sum may differ in
        # its last bits, and the ranks are joined back on the value itself.
        df = reliable_checkpoint(df)
        ranked = distributed_rank(df.filter(F.col(value).isNotNull()), [order], [value], out)
        return df.join(ranked, value, "left")
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(value, (F.coalesce(F.sum("__n").over(before), F.lit(0)) + 1).cast("int").alias(out))
    return df.join(F.broadcast(ranks), value, "left")


def distributed_rank(df: DataFrame, order: list[Column], keys: list[str], out: str) -> DataFrame:
    """Rank of every distinct `keys` value: 1 + the number of rows of `df`
    strictly before it in `order` (rows equal in `keys` share a rank).

    The distinct key values are range-partitioned on `order` and checkpointed,
    which pins each value's partition; each partition ranks its own values
    with a partitioned window, and a prefix sum over the per-partition row
    counts (one row per partition) turns local ranks into global ones. No
    step holds more than one range partition. Returns keys and `out`.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    placed = reliable_checkpoint(counts.repartitionByRange(parts, *order).withColumn("__pid", F.spark_partition_id()))
    sizes = placed.groupBy("__pid").agg(F.sum("__n").alias("__size"))
    offsets = sizes.select(
        "__pid",
        F.coalesce(
            F.sum("__size").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    within = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.join(F.broadcast(offsets), "__pid")
        .withColumn("__before", F.coalesce(F.sum("__n").over(within), F.lit(0)))
        .select(*keys, (F.col("__offset") + F.col("__before") + 1).cast("int").alias(out))
    )


def percent_rank_of(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add `out` = (r - 1) / (N - 1) with r the ascending competition rank of
    `value` and N the number of rows (0 when N = 1)."""
    ranked = competition_rank(df, value, "__r", descending=False)
    total = df.agg(F.count(F.lit(1))).scalar()
    return ranked.withColumn(
        out, F.when(total <= 1, F.lit(0.0)).otherwise((F.col("__r") - 1) / (total - 1))
    ).drop("__r")
