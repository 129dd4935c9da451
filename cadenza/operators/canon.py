"""The ranked lists themselves: consensus, duplicates, title spellings and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.ranking import competition_rank


def consensus_canon(staged_standards: DataFrame) -> DataFrame:
    """One consensus ranking from all lists: mean reciprocal rank over all lists."""
    rows = staged_standards.filter(F.col("slug").isNotNull())
    n_lists_total = staged_standards.agg(F.countDistinct("catalog_id")).scalar()
    best = rows.groupBy("catalog_id", "slug").agg(F.min("canon_rank").alias("r"))
    per = best.groupBy("slug").agg(
        F.count(F.lit(1)).alias("n_lists"),
        F.min("r").cast("int").alias("best_rank"),
        # Decimals add up to the same sum in any order, so equal scores stay equal.
        F.round(F.sum(F.lit(1).cast("decimal(20,18)") / F.col("r")), 15).alias("total"),
    ).withColumn("score", F.col("total").cast("double") / n_lists_total)
    return competition_rank(per, "score", "consensus_rank", counts_only=False).select(
        "slug", "n_lists", "best_rank", "score", "consensus_rank"
    )


def duplicate_listings(standards: DataFrame) -> DataFrame:
    """Slugs listed more than once in one list, with their sorted ranks."""
    return (
        standards.filter(F.col("slug").isNotNull())
        .groupBy("catalog_id", "slug")
        .agg(F.array_sort(F.collect_list("rank")).alias("ranks"), F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def title_variants(standards: DataFrame) -> DataFrame:
    """Slugs whose title is spelled differently across rows or lists."""
    per = standards.filter(F.col("slug").isNotNull()).groupBy("slug").agg(
        F.array_sort(F.collect_set("title")).alias("titles"), F.countDistinct("catalog_id").alias("n_lists")
    )
    return per.withColumn("n_titles", F.size("titles").cast("int")).filter(F.col("n_titles") > 1).select(
        "slug", "titles", "n_titles", "n_lists"
    )


def canon_drift(current: DataFrame, previous: DataFrame) -> DataFrame:
    """New, dropped, risen and fallen standards between two rankings.

    `current` and `previous` have catalog_id, rank and slug.
    """
    cur = current.filter(F.col("slug").isNotNull()).groupBy("catalog_id", "slug").agg(
        F.min("rank").cast("int").alias("cur_rank")
    )
    prev = previous.filter(F.col("slug").isNotNull()).groupBy("catalog_id", "slug").agg(
        F.min("rank").cast("int").alias("prev_rank")
    )
    change = (F.col("prev_rank") - F.col("cur_rank")).cast("int")
    status = (
        F.when(F.col("prev_rank").isNull(), "new")
        .when(F.col("cur_rank").isNull(), "dropped")
        .when(change > 0, "up")
        .when(change < 0, "down")
        .otherwise("same")
    )
    return prev.join(cur, ["catalog_id", "slug"], "full").select(
        "catalog_id", "slug", "prev_rank", "cur_rank", change.alias("change"), status.alias("status")
    )
