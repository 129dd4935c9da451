"""Prepare a corpus for training: filter, mix and shard its documents.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one
before it kept. Between stages the documents are written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.contamination import contamination
from cadenza.llm.corpus import LANGUAGE_SHARES, table
from cadenza.llm.mixing import mixed, mixing_rates
from cadenza.llm.near_duplicates import near_duplicates
from cadenza.llm.quality import quality_scores
from cadenza.llm.sharding import shuffle_into_shards
from cadenza.llm.tables import order_id, text_key, written

#: Documents go whose probability of good quality is below this.
LEAST_QUALITY = 0.5


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier takes for good ones."""
    labelled = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))
    return quality_scores(docs, labelled).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def keyed(docs: DataFrame) -> DataFrame:
    """Rows as one column beside the keys that find them again, so that no name can clash."""
    return docs.select(F.struct("*").alias("row"), order_id().alias("id"), text_key().alias("text_key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once."""
    found = near_duplicates(docs, size=5, similarity=80).select(order_id().alias("id"), "text_key", "doc_id", "component_id")
    found = written(found, "near-duplicate-groups")
    rest = keyed(docs).join(found.where("component_id != doc_id").select("id").distinct(), "id", "left_anti")
    repeated = written(found.groupBy("id", "text_key").count().where("count > 1"), "repeated-rows")
    if not repeated.isEmpty():
        again = rest.join(repeated, ["id", "text_key"], "left_semi").dropDuplicates(["id", "text_key"])
        rest = rest.join(repeated, ["id", "text_key"], "left_anti").unionByName(again)
    return rest.select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are phrases of benchmark items."""
    found = contamination(docs, table(spark, sf_dir, "benchmark"))
    bad = found.where("n_hit > 0 and 20 * n_hit >= n_words").select(order_id().alias("id"), "text_key").distinct()
    return keyed(docs).join(bad, ["id", "text_key"], "left_anti").select("row.*")


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until languages have their shares of words; every document stays."""
    labelled = docs.select("doc_id", F.col("lang").alias("label"))
    return mixed(mixing_rates(docs, labelled, LANGUAGE_SHARES, least=1.0)).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal all documents out to shards in random order: adds shard and slot."""
    return shuffle_into_shards(docs, shards=16, seed=17)


STAGES = [
    ("quality", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixing", mix_languages),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
