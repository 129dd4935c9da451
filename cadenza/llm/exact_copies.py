"""Exact copies of documents, found by naming their parts.

White space is normalised, and each text is cut into blocks of fixed size.
Distinct blocks are sorted and numbered, so a number stands for one content and
no other. Then pairs of neighbouring numbers are numbered in the same way, again
and again, until one number is left of each document. With the count of blocks
it identifies the text. Nothing rests on hashes being free of collisions.

Texts are shuffled once, to find the distinct blocks; copies have collapsed
within each task by then. After that only numbers move. A block's hash leads its
occurrences to the number; blocks that share a hash are told apart by content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import order_id, written

BLOCK_CHARS = 8192


def normal_text(text: str | Column = "text") -> Column:
    """Each run of ASCII white space becomes one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _blocks(text: Column, size: int) -> Column:
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return F.when(F.length(text) > 0, blocks).otherwise(F.array(F.lit("")))


def _numbered(distinct: DataFrame, *content: str) -> DataFrame:
    """Number distinct contents in sorted order within each partition."""
    return distinct.sortWithinPartitions(*content).withColumn("name", F.monotonically_increasing_id())


def _named_blocks(texts: DataFrame, size: int, route: Callable[[Column], Column]) -> DataFrame:
    """One row per row and block: row, doc_id, text_sha256 (at the first block), place, n_blocks, name."""
    parts = texts.select("row", "doc_id", "normal", F.posexplode(_blocks(F.col("normal"), size)).alias("place", "block"))
    names = written(
        _numbered(texts.select(F.explode(_blocks(F.col("normal"), size)).alias("block")).distinct(), "block").select(
            route(F.col("block")).alias("route"), "name"
        ),
        "block-names",
    )
    digest = F.when(F.col("place") == 0, F.sha2("normal", 256)).alias("text_sha256")
    placed = written(parts.select("row", "doc_id", digest, "place", route(F.col("block")).alias("route")), "blocks")
    shared = written(names.groupBy("route").count().where("count > 1").select("route"), "shared-routes")
    if shared.isEmpty():
        return placed.join(names, "route").drop("route")
    alone = placed.join(names.join(shared, "route", "left_anti"), "route").drop("route")
    unclear = parts.withColumn("route", route(F.col("block"))).join(shared, "route", "left_semi")
    contents = written(_numbered(unclear.select("block").distinct(), "block").withColumn("name", -1 - F.col("name")), "contents")
    return alone.unionByName(unclear.join(contents, "block").select("row", "doc_id", digest, "place", "name"))


def _paired(parts: DataFrame) -> DataFrame:
    """Name each pair of neighbours; a last part without neighbour is named alone."""
    halves = written(
        parts.groupBy("row", F.expr("place div 2").cast("int").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("place") % 2 == 1, F.struct("name"))).alias("right"),
        ),
        "pairs",
    )
    halves = halves.select("row", "place", "left", F.col("right").isNotNull().alias("whole"), F.coalesce("right.name", F.lit(0)).alias("right"))
    names = written(_numbered(halves.select("left", "right", "whole").distinct(), "left", "right", "whole"), "pair-names")
    return written(halves.join(names, ["left", "right", "whole"]).select("row", "place", "name"), "names")


def exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS, route: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Find documents whose texts are equal up to white space.

    `docs` has doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, keep_id (smallest doc_id of the equal texts), group_size,
    kept and text_sha256 (of the normalised text). NULL texts equal empty ones.
    Rows without doc_id come after all others, so they stay only among
    themselves. Of rows that repeat both doc_id and text exactly one is kept.
    `route` maps a block to the value that its occurrences are looked up by.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), normal_text().alias("normal"))
    parts = written(_named_blocks(texts, block_chars, route), "named-blocks")
    rows = parts.where("place = 0").select("row", "doc_id", "text_sha256", F.col("name").alias("first"))
    sizes = parts.where("place > 0").groupBy("row").agg((F.max("place") + 1).alias("n_blocks"))
    longest = sizes.agg(F.max("n_blocks")).first()[0] or 1
    level = parts.join(sizes.select("row"), "row", "left_semi").select("row", "place", "name")
    for _ in range((longest - 1).bit_length()):
        level = _paired(level)
    whole = sizes.join(level.select("row", "name"), "row")
    named = written(
        rows.join(whole, "row", "left").select(
            "row", "doc_id", "text_sha256", F.coalesce("n_blocks", F.lit(1)).alias("n_blocks"), F.coalesce("name", "first").alias("name")
        ),
        "identities",
    )
    groups = written(
        named.groupBy("n_blocks", "name").agg(
            F.min(F.struct(order_id().alias("order"), "row", "doc_id")).alias("stays"), F.count(F.lit(1)).alias("group_size")
        ),
        "copies",
    )
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256"
    )
