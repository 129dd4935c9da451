"""Connected components of an edge list, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import written


def _towards_smallest(edges: DataFrame, whole: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    `whole`: larger neighbours are moved, from all neighbours; otherwise the
    node itself and its smaller neighbours are. `edges` has src > dst.
    """
    if whole:
        edges = edges.union(edges.select("dst", "src"))
    least = edges.groupBy("src").agg(F.min("dst").alias("least")).withColumn("least", F.least("src", "least"))
    moved = edges.join(least, "src")
    if whole:
        moved = moved.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        moved = moved.select(F.col("dst").alias("src"), F.col("least").alias("dst")).union(least.select("src", "least"))
    return moved.where(F.col("src") != F.col("dst")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns id and label.

    `edges` has src and dst (undirected). Nodes without edges are left out.
    Each round writes its edges to the shared checkpoint folder. It ends when
    every node is linked to the smallest of its component and nothing else,
    which takes a number of rounds that grows with the logarithm of the size.
    """
    edges = edges.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges = written(edges.distinct(), "edges")
    while True:
        # A star forest: each node has one edge, and no centre has one to a smaller node.
        centres = edges.select(F.col("dst").alias("src")).distinct()
        open_ends = edges.groupBy("src").count().where("count > 1").select("src").union(edges.join(centres, "src", "left_semi").select("src"))
        if open_ends.isEmpty():
            break
        edges = written(_towards_smallest(_towards_smallest(edges, True), False), "edges")
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("label")).union(edges.select("dst", "dst").distinct())
