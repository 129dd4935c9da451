"""A Merkle manifest of a dataset: digests that prove each row's part in one root.

Every row is a leaf. Within each group (such as a source) the leaves stand in
order, and each run of neighbours is digested into a parent, level by level, until
one node is left; the groups' nodes then form a tree of their own in the same way.
A level is built by a join of its nodes with themselves: the first node of a run
computes the places of its siblings, fetches them and emits the parent.

Places are counted within sorted partitions, so a group of any size is spread over
tasks, and a run holds at most `fanout` nodes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import written

FANOUT = 16
#: Columns that `manifest` adds to the kept ones.
ADDED = ("leaf", "subroot", "root", "path")


def _field(value: Column) -> Column:
    """A value with its length in bytes before it, so that fields cannot run together."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: str | Column) -> Column:
    """SHA-256 over the given columns of a row, in order; NULL differs from empty."""
    return F.sha2(F.concat(*(_field(F.col(v) if isinstance(v, str) else v) for v in values)), 256)


def folded(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf digest leads to along a path; equal to `root` for an unchanged row."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def path_digest(path: str | Column = "path") -> Column:
    """SHA-256 over all sibling digests of a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add place (0, 1, ... within the tree, in the given order) and size (nodes of the tree)."""
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = written(ordered.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    # The identifier's upper bits hold the partition, the lower 33 the row within it.
    ordered = ordered.withColumn("part", F.shiftright("at", 33))
    stretches = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    starts = stretches.select(
        "tree", "part", "first", F.sum("n").over(tree).alias("size"), (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before")
    )
    place = F.col("before") + F.col("at") - F.col("first")
    return ordered.join(starts, ["tree", "part"]).withColumn("place", place).drop("at", "part", "first", "before")


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level of all trees that have several nodes, and the run of digests below each parent."""
    last = F.least(F.lit(fanout), F.col("size") - F.col("place")) - 1
    wanted = nodes.where((F.col("size") > 1) & (F.col("place") % fanout == 0)).select(
        "tree", "size", F.col("place").alias("head"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("slot")
    )
    siblings = wanted.withColumn("place", F.col("head") + F.col("slot")).join(nodes.select("tree", "place", "digest"), ["tree", "place"])
    runs = siblings.groupBy("tree", "size", "head").agg(F.array_sort(F.collect_list(F.struct("slot", "digest")))["digest"].alias("run"))
    return runs.select(
        "tree",
        F.expr(f"head div {fanout}").alias("place"),
        F.ceil(F.col("size") / fanout).alias("size"),
        F.sha2(F.array_join("run", ""), 256).alias("digest"),
        "run",
    )


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels of all trees, leaves first; a tree ends at the level where it has one node."""
    levels = [leaves.select("tree", "place", "size", "digest")]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(written(_parents(levels[-1], fanout), "manifest-level"))
        most = -(-most // fanout)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree: tree, top (its digest) and the level it is on."""
    ends = [nodes.where("size = 1").select("tree", F.col("digest").alias("top"), F.lit(i).alias("level")) for i, nodes in enumerate(levels)]
    return reduce(DataFrame.unionByName, ends)


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Give each leaf the path to its tree's top, continued by the path that `tops` has.

    Paths are made from the top down, once for each parent, and only the last
    step is taken for each leaf. Other columns of `tops` are passed down.
    """
    passed = [c for c in tops.columns if c not in ("tree", "level", "path")]
    no_run = F.lit(None).cast("array<string>").alias("run")

    def start(level: int) -> DataFrame:
        return tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("above"), no_run, F.col("path").alias("rest"), *passed)

    def down(nodes: DataFrame, upper: DataFrame) -> DataFrame:
        slot = (F.col("place") % fanout).cast("int")
        left = F.array_join(F.slice("run", F.lit(1), slot), "")
        right = F.array_join(F.slice("run", slot + 2, F.lit(fanout)), "")
        step = F.when(F.col("run").isNull(), F.expr("array()").cast("array<struct<left:string,right:string>>")).otherwise(
            F.array(F.struct(left.alias("left"), right.alias("right")))
        )
        found = nodes.withColumn("above", F.expr(f"place div {fanout}")).join(upper, ["tree", "above"])
        return found.withColumn("path", F.concat(step, "rest")).drop("above", "run", "rest")

    upper = start(len(levels) - 1)
    for level in range(len(levels) - 1, 0, -1):
        nodes = levels[level].select("tree", "place", F.col("run").alias("below"))
        reached = down(nodes, upper).select("tree", F.col("place").alias("above"), F.col("below").alias("run"), F.col("path").alias("rest"), *passed)
        upper = reached.unionByName(start(level - 1))
    return down(leaves, upper)


def manifest(
    docs: DataFrame,
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "source",
    order: str = "doc_id",
    keep: tuple[str, ...] = ("doc_id",),
    fanout: int = FANOUT,
) -> DataFrame:
    """Digest every row and prove its part in one root digest.

    A leaf covers `columns`. Leaves stand by `group` (NULL first) and `order`;
    rows that agree in both stand by their digest, so rows may come in any order
    and repeated rows have places of their own. Returns one row per input row: the
    columns `keep`, leaf, subroot (of the group), root, and path, the sibling
    digests left and right of the way from the leaf to the root. A kept column
    named like one of these four is left out. An empty table gives no rows.
    """
    kept = F.struct(*(F.col(c) for c in keep)).alias("kept")
    leaves = written(docs.select(_field(F.col(group)).alias("tree"), F.col(group).alias("name"), F.col(order).alias("order"), leaf_digest(*columns).alias("digest"), kept), "manifest-leaves")
    leaves = written(_numbered(leaves, "order", "digest"), "manifest-leaves")
    levels = _levels(leaves, fanout)
    tops = _tops(levels)
    names = leaves.where("place = 0").select("tree", "name")
    groups = tops.join(names, "tree").select(F.lit("").alias("tree"), F.col("tree").alias("group"), "level", "name", F.col("top").alias("digest"))
    groups = written(_numbered(groups, "name"), "manifest-groups")
    upper = _levels(groups, fanout)
    whole = _tops(upper).withColumn("path", F.expr("array()").cast("array<struct<left:string,right:string>>")).withColumnRenamed("top", "root")
    group_paths = _with_paths(groups, upper, whole, fanout).select(F.col("group").alias("tree"), "level", "path", F.col("digest").alias("subroot"), "root")
    found = _with_paths(leaves, levels, written(group_paths, "manifest-groups"), fanout)
    rows = [F.col("kept")[c].alias(c) for c in keep if c not in ADDED]
    return found.select(*rows, F.col("digest").alias("leaf"), "subroot", "root", "path")
