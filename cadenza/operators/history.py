"""Versions of ranked-list entries across loads, and the rank a tune held at a time.

A load replaces the standards table in full. The history keeps what each load
changed: one row per version of an entry, valid from the load that brought it to the
load that ended it. Recording a load compares it with the newest versions only, and
recording it again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import epoch_micros
from cadenza.sources.tables import schema

ENTRY = ["catalog_id", "slug"]
VALUES = ["rank", "title", "composer", "lyricist", "year"]
HISTORY_SCHEMA = schema(
    "catalog_id STRING, slug STRING, version INT, rank INT, title STRING, composer STRING, lyricist STRING, "
    "year INT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
)
#: Calls and the stretches of time they fall in meet by tune and by a period of this length.
PERIOD_DAYS = 30


def load_entries(standards: DataFrame) -> DataFrame:
    """One row per list and slug of a load, with the values of its smallest rank."""
    best = F.min(F.struct(*VALUES, "scraped_at")).alias("new")
    return standards.filter(F.col("slug").isNotNull()).groupBy(*ENTRY).agg(best)


def record_load(history: DataFrame, standards: DataFrame) -> DataFrame:
    """The history with one more load, given as raw standards rows.

    New versions start at their rows' scraped_at; versions that the load
    replaces or leaves out end at the list's latest scraped_at. Lists without a
    row in the load stay as they are.
    """
    newest = F.col("version") == F.max("version").over(Window.partitionBy(*ENTRY))
    marked = history.select(*HISTORY_SCHEMA.names, newest.alias("is_newest"))
    old = F.struct("version", *VALUES, "valid_from", "valid_to").alias("old")
    loaded = standards.filter(F.col("slug").isNotNull()).groupBy("catalog_id").agg(F.max("scraped_at").alias("loaded_at"))
    merged = (
        marked.filter("is_newest")
        .select(*ENTRY, old)
        .join(load_entries(standards), ENTRY, "full")
        .join(loaded, "catalog_id", "left")
    )
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in VALUES]) & F.col("new").isNotNull()
    is_open = F.col("old").isNotNull() & F.col("old.valid_to").isNull()
    ends = is_open & F.col("loaded_at").isNotNull() & ~same
    starts = F.col("new").isNotNull() & ~(is_open & same)
    kept = F.when(
        F.col("old").isNotNull(),
        F.struct(
            "old.version", *(f"old.{c}" for c in VALUES), "old.valid_from", F.when(ends, F.col("loaded_at")).otherwise(F.col("old.valid_to")).alias("valid_to")
        ),
    )
    added = F.when(
        starts,
        F.struct(
            (F.coalesce("old.version", F.lit(0)) + 1).alias("version"),
            *(f"new.{c}" for c in VALUES),
            F.col("new.scraped_at").alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        ),
    )
    touched = merged.select(*ENTRY, F.explode(F.array_compact(F.array(kept, added))).alias("v")).select(*ENTRY, "v.*")
    return marked.filter("not is_newest").select(*HISTORY_SCHEMA.names).unionByName(touched)


def rank_periods(history: DataFrame) -> DataFrame:
    """The best rank of every tune over time: slug, starts_at, ends_at, canon_rank, n_lists.

    Between two changes in any list a tune's rank is constant. The versions valid
    in such a stretch are found within the tune, so the work grows with its
    changes, never with the calls.
    """
    valid = history.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    changes = valid.select("slug", F.explode(F.array_compact(F.array("valid_from", "valid_to"))).alias("starts_at")).distinct()
    following = F.lead("starts_at").over(Window.partitionBy("slug").orderBy("starts_at"))
    stretches = changes.withColumn("ends_at", following)
    within = (F.col("valid_from") <= F.col("starts_at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("starts_at")))
    return (
        stretches.join(valid.select("slug", "catalog_id", "rank", "valid_from", "valid_to"), "slug")
        .filter(within)
        .groupBy("slug", "starts_at", "ends_at")
        .agg(F.min("rank").alias("canon_rank"), F.countDistinct("catalog_id").alias("n_lists"))
    )


def canon_rank_at_call(calls: DataFrame, history: DataFrame) -> DataFrame:
    """The best canon rank of each call's tune at the moment of the call.

    `calls` has call_id, called_at and standard_slug. A stretch of constant rank
    is repeated for every period in which calls were made, so a call looks at
    the few stretches of its tune and period, and a tune that takes a tenth of all
    calls is spread over all periods.
    """

    def period(at):
        return F.floor(epoch_micros(at) / F.lit(PERIOD_DAYS * 86_400_000_000)).cast("int")

    called = calls.select("call_id", "called_at", "standard_slug", period(F.col("called_at")).alias("period"))
    used = calls.agg(F.collect_set(period(F.col("called_at")))).scalar()
    overlapping = F.filter("used", lambda p: (p >= period(F.col("starts_at"))) & (F.col("ends_at").isNull() | (p <= period(F.col("ends_at")))))
    ranks = rank_periods(history).withColumn("used", used).withColumn("period", F.explode(overlapping)).withColumnRenamed("slug", "standard_slug")
    during = (F.col("c.called_at") >= F.col("r.starts_at")) & (F.col("r.ends_at").isNull() | (F.col("c.called_at") < F.col("r.ends_at")))
    same = (F.col("c.standard_slug") == F.col("r.standard_slug")) & (F.col("c.period") == F.col("r.period"))
    return (
        called.alias("c")
        .join(ranks.alias("r"), same & during, "left")
        .select("c.call_id", "c.called_at", "c.standard_slug", "r.canon_rank", F.coalesce("r.n_lists", F.lit(0)).alias("n_lists"))
    )
