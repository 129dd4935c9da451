"""Graph jobs: communities of artists and centrality of tunes.

Both are iterative DataFrame programs: each round is a join and an
aggregation over the edge list, and lineage is cut with reliable checkpoints
in the shared checkpoint folder so a lost executor recomputes at most a few
rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.ranking import distributed_rank
from cadenza.functions.storage import reliable_checkpoint
from cadenza.operators.similarity import repertoires, sharing_links


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component (min-label propagation).

    `nodes` has column id; `edges` has src and dst (undirected). Each round
    moves every node to the smallest label among itself and its neighbours,
    then jumps each label to its own label (pointer jumping), which shortens
    long chains quickly. Stops when no label changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = reliable_checkpoint(both.distinct())
    labels = reliable_checkpoint(nodes.select("id", F.col("id").alias("label")))
    while True:
        offers = both.join(labels.select(F.col("id").alias("src"), "label"), "src").select(
            F.col("dst").alias("id"), "label"
        )
        best = labels.unionByName(offers).groupBy("id").agg(F.min("label").alias("label"))
        lookup = best.select(F.col("id").alias("label"), F.col("label").alias("label_of_label"))
        jumped = best.join(lookup, "label", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("label_of_label"), F.col("label"))).alias("label")
        )
        new = reliable_checkpoint(jumped)
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def artist_components(recordings: DataFrame, min_shared: int = 2) -> DataFrame:
    """Communities of artists linked by sharing at least `min_shared` standards."""
    rep = reliable_checkpoint(repertoires(recordings))
    nodes = rep.select(F.col("artist_id").alias("id")).distinct()
    labels = connected_components(nodes, sharing_links(rep, min_shared))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("artist_id"), F.col("label").alias("component_id"), "component_size"
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, block: int = 10) -> DataFrame:
    """Stationary PageRank of a weighted directed graph; scores sum to 1.

    `edges` has src, dst and weight; nodes are every src and dst. Mass of
    nodes without out-edges is spread evenly over all nodes. Because that
    spread and the teleport are both uniform, the ranking is the normalised
    fixed point of y = (1 - d)/N + d * P'y, where P' simply drops the mass of
    nodes without out-edges. That iteration needs no global sum per round:
    each round is one join and one aggregation. Rounds run in blocks with a
    checkpoint after each block, until no score has
    changed by more than `tol` of itself. With `damping` below 1 they always end.
    """
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = reliable_checkpoint(nodes)
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    transitions = reliable_checkpoint(
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
    )
    teleport = (1.0 - damping) / max(n, 1)
    ranks = reliable_checkpoint(nodes.select("node", F.lit(1.0 / max(n, 1)).alias("score")))
    while True:
        prev = ranks
        for _ in range(block):
            flow = (
                transitions.join(ranks.select(F.col("node").alias("src"), "score"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
            )
            ranks = nodes.join(flow, "node", "left").select(
                "node", (F.lit(teleport) + damping * F.coalesce("inflow", F.lit(0.0))).alias("score")
            )
        ranks = reliable_checkpoint(ranks)
        delta = (
            ranks.join(prev.withColumnRenamed("score", "old"), "node")
            .agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")))
            .first()[0]
        )
        if delta is None or delta < tol:
            break
    total = ranks.agg(F.sum("score")).scalar()
    return ranks.select("node", (F.col("score") / total).alias("score"))


def tune_transition_rank(transition_counts: DataFrame) -> DataFrame:
    """PageRank of tunes in the graph of which tune follows which at sessions."""
    edges = transition_counts.select(
        F.col("from_slug").alias("src"), F.col("to_slug").alias("dst"), F.col("n_transitions").cast("double").alias("weight")
    )
    ranks = pagerank(edges)
    ranked = ranks.select(F.col("node").alias("slug"), "score")
    # Every (score, slug) is distinct, so the rank in this order is the position.
    positions = distributed_rank(ranked, [F.col("score").desc(), F.col("slug").asc()], ["slug", "score"], "position")
    return positions.select("slug", "score", "position")
