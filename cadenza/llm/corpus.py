"""Corpus jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

Every job applies one operator of this package to its whole table and reports
compact results: digests stand for texts and lists, so that results can be
compared and stored for every document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.byte_pairs import decode, encode, read_ranks
from cadenza.llm.contamination import contamination
from cadenza.llm.exact_copies import exact_copies
from cadenza.llm.fill_middle import fill_in_middle, restore_order
from cadenza.llm.licence_texts import licence_texts
from cadenza.llm.licences import licence_matches
from cadenza.llm.mixing import mixing_rates
from cadenza.llm.near_duplicates import near_duplicates
from cadenza.llm.passages import without_repeated_passages
from cadenza.llm.private_data import KINDS, private_data
from cadenza.llm.quality import quality_scores
from cadenza.llm.sharding import shuffle_into_shards


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    found = near_duplicates(table(spark, root, "documents"), size=3, similarity=90)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def copied_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are equal up to white space, and which of them stays."""
    return exact_copies(table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents of which a twentieth or more are 13-word phrases of benchmark items.

    Items that a document only comes near to, by two rare words of a phrase, are listed apart.
    """
    found = contamination(table(spark, root, "documents"), table(spark, root, "benchmark"), size=13, within=13)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "near_items",
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones."""
    found = without_repeated_passages(table(spark, root, "documents"), size=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """A random order of all documents in 16 shards of equal row counts."""
    found = shuffle_into_shards(table(spark, root, "documents"), shards=16, seed=17)
    text = F.coalesce("text", F.lit(""))
    return found.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents state at any place, and whole licence texts that they hold."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return licence_matches(licence_texts(docs), beside=["licence_texts"])


#: Wanted shares of words by language.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.2, "fr": 0.15, "es": 0.1}


def language_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document for fixed shares of languages."""
    docs = table(spark, root, "documents")
    labelled = docs.select("doc_id", F.col("lang").alias("label"))
    return mixing_rates(docs.select("doc_id", "text"), labelled, LANGUAGE_SHARES).select("doc_id", "domains", "rate")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores; a quarter of the labels, by hash of the id, is held out for tests."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labelled = table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").cast("int").alias("label"))
    scored = quality_scores(table(spark, root, "documents").select("doc_id", "text"), labelled)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def documents_with_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data and of words that reveal it."""
    found = private_data(table(spark, root, "documents"))
    base = KINDS[:4]
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def fill_in_middle_documents(spark: SparkSession, root: str) -> DataFrame:
    """Half of all documents with their middle moved to the end, and each text restored from that."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = restore_order(fill_in_middle(docs, seed=42, fim_percent=50, spm_percent=80).drop("text"))
    return found.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )


def tokenized_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of all documents, and the bytes that they decode to.

    `vocabulary` is a file of token ranks, by default byte_bpe_50k.tiktoken in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = decode(encode(table(spark, root, "documents"), ranks), ranks)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
