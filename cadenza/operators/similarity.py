"""Artist pairs with overlapping repertoires, and links that connect artists who share standards.

A few artists record nearly every standard. No repertoire is therefore sent along
with a pair unless the other one is of similar size: shared standards are counted
where artists meet on them, among those artists only who can reach the threshold.

Similar repertoires are found by prefix and position filtering (standard techniques
of exact set-similarity joins, e.g. Xiao, Wang, Lin and Yu, WWW 2008): order standards
globally from rarest to most common; the places of the rarest shared standard in both
repertoires bound how many more can be shared. Few pairs pass, and each of those is
then verified exactly with array intersection.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.storage import reliable_checkpoint

#: Repertoires whose overlaps with all others are counted to find a threshold.
LARGEST_REPERTOIRES = 20

#: Artists with more sets of shared standards than this are compared by counting.
MOST_SETS = 500


def repertoires(recordings: DataFrame) -> DataFrame:
    """Distinct (artist_id, standard_slug) pairs of the recordings fact."""
    return recordings.select("artist_id", "standard_slug").filter(F.col("artist_id").isNotNull()).distinct()


def ordered_repertoires(rep: DataFrame) -> DataFrame:
    """Repertoire rows with the artist's repertoire size and each standard's
    place (`ord`, from 1) in the artist's repertoire under the global order
    rarest standard first (ties by slug)."""
    sizes = rep.groupBy("artist_id").agg(F.count(F.lit(1)).alias("size"))
    freq = rep.groupBy("standard_slug").agg(F.count(F.lit(1)).alias("df"))
    # One artist's repertoire is at most the number of standards, so this
    # window's largest partition is bounded by the catalogue, not the data.
    w = Window.partitionBy("artist_id").orderBy("df", "standard_slug")
    return rep.join(sizes, "artist_id").join(freq, "standard_slug").withColumn("ord", F.row_number().over(w))


def repertoire_sets(rep: DataFrame) -> DataFrame:
    """artist_id and the array of its standards."""
    return rep.groupBy("artist_id").agg(F.collect_set("standard_slug").alias("r"))


def similar_candidates(ordered: DataFrame, threshold: float) -> DataFrame:
    """Pairs (artist_a < artist_b) that may have a Jaccard index of at least `threshold`.

    Such a pair shares at least threshold / (1 + threshold) of both sizes together.
    From its rarest shared standard on, it can share no more than what is left of
    either repertoire, which also rules out repertoires of very different sizes.
    """
    # Rounding must not lose a pair that just reaches the threshold.
    slack = 1e-9
    left = F.col("size") - F.col("ord") + 1
    prefixed = ordered.filter(left >= F.col("size") * threshold - slack).select("artist_id", "standard_slug", "size", left.alias("left"))
    a, b = (
        prefixed.select("standard_slug", *(F.col(c).alias(f"{c}_{side}") for c in ("artist_id", "size", "left"))) for side in "ab"
    )
    enough = F.least("left_a", "left_b") * (1 + threshold) >= (F.col("size_a") + F.col("size_b")) * threshold - slack
    return (
        a.join(b, "standard_slug")
        .filter((F.col("artist_id_a") < F.col("artist_id_b")) & enough)
        .select(F.col("artist_id_a").alias("artist_a"), F.col("artist_id_b").alias("artist_b"))
        .distinct()
    )


def verify_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact shared count and repertoire sizes of candidate pairs."""
    sa = sets.select(F.col("artist_id").alias("artist_a"), F.col("r").alias("ra"))
    sb = sets.select(F.col("artist_id").alias("artist_b"), F.col("r").alias("rb"))
    return (
        pairs.join(sa, "artist_a")
        .join(sb, "artist_b")
        .select(
            "artist_a",
            "artist_b",
            F.size(F.array_intersect("ra", "rb")).cast("long").alias("shared"),
            F.size("ra").alias("size_a"),
            F.size("rb").alias("size_b"),
        )
    )


def pairs_sharing_at_least(rep: DataFrame, t: int) -> DataFrame:
    """All artist pairs sharing at least `t` standards, with exact counts."""
    sizes = rep.groupBy("artist_id").agg(F.count(F.lit(1)).cast("int").alias("size")).filter(F.col("size") >= t)
    able = rep.join(sizes.select("artist_id"), "artist_id")
    a, b = (able.select("standard_slug", F.col("artist_id").alias(f"artist_{side}")) for side in "ab")
    met = a.join(b, "standard_slug").filter(F.col("artist_a") < F.col("artist_b"))
    shared = met.groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("shared")).filter(F.col("shared") >= t)
    size_a, size_b = (sizes.select(F.col("artist_id").alias(f"artist_{side}"), F.col("size").alias(f"size_{side}")) for side in "ab")
    return shared.join(size_a, "artist_a").join(size_b, "artist_b").select("artist_a", "artist_b", "shared", "size_a", "size_b")


def sharing_links(rep: DataFrame, t: int, most_sets: int = MOST_SETS) -> DataFrame:
    """Links (src, dst) that connect all artists sharing at least `t` standards, directly or through others.

    Everyone who recorded the same `t` standards is linked to one of them, not to each
    other, so a standard that all record adds one link per artist. The few repertoires
    with more than `most_sets` sets of `t` standards are compared with all others by
    counting what they share.
    """
    known = rep.groupBy("standard_slug").agg(F.count(F.lit(1)).alias("df")).filter(F.col("df") > 1)
    common = rep.join(known.select("standard_slug"), "standard_slug")
    sizes = common.groupBy("artist_id").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= t)
    sized = reliable_checkpoint(common.join(sizes, "artist_id"))
    largest = t
    while t > 1 and comb(largest + 1, t) <= most_sets:
        largest += 1
    is_small = F.lit(True) if t <= 1 else F.col("size") <= largest
    small = sized.filter(is_small).select("artist_id", "standard_slug")
    sets = small.select("artist_id", F.col("standard_slug").alias("last"), F.array("standard_slug").alias("together"))
    for _ in range(t - 1):
        sets = sets.join(small, "artist_id").filter(F.col("standard_slug") > F.col("last")).select(
            "artist_id", F.col("standard_slug").alias("last"), F.concat("together", F.array("standard_slug")).alias("together")
        )
    first = sets.groupBy("together").agg(F.min("artist_id").alias("src"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    linked = sets.join(first, "together").select("src", F.col("artist_id").alias("dst"))
    large = sized.filter(~is_small).select(F.col("artist_id").alias("src"), "standard_slug")
    counted = (
        large.join(sized.select(F.col("artist_id").alias("dst"), "standard_slug"), "standard_slug")
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("shared"))
        .filter(F.col("shared") >= t)
    )
    return linked.unionByName(counted.select("src", "dst")).filter(F.col("src") != F.col("dst")).distinct()


def overlap_threshold(rep: DataFrame, k: int, n_largest: int = LARGEST_REPERTOIRES) -> int:
    """A number of shared standards that at least k pairs reach, or 1.

    Counts the overlaps of a few largest repertoires with all others. The k-th
    greatest of these is at most the k-th greatest of all pairs, and close to
    it, since large repertoires share most.
    """
    largest = rep.groupBy("artist_id").count().orderBy(F.col("count").desc(), "artist_id").limit(n_largest)
    theirs = rep.join(largest.select("artist_id"), "artist_id").withColumnRenamed("artist_id", "large_id")
    shared = rep.join(theirs, "standard_slug").filter(F.col("artist_id") != F.col("large_id")).groupBy("large_id", "artist_id").count()
    pairs = shared.select(F.least("large_id", "artist_id").alias("a"), F.greatest("large_id", "artist_id").alias("b"), "count").distinct()
    found = pairs.orderBy(F.col("count").desc()).limit(k).agg(F.count(F.lit(1)).alias("n"), F.min("count").alias("least")).first()
    return found["least"] if found["n"] == k else 1


def artist_overlap(recordings: DataFrame, k: int = 100) -> DataFrame:
    """Top k artist pairs by shared standards, with the Jaccard index.

    A safe threshold comes from the largest repertoires; then all pairs that reach
    it are found exactly in one pass, and the top k are among them.
    """
    rep = reliable_checkpoint(repertoires(recordings))
    found = pairs_sharing_at_least(rep, overlap_threshold(rep, k))
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    order = [F.col("shared").desc(), F.col("artist_a").asc(), F.col("artist_b").asc()]
    top = found.select("artist_a", "artist_b", "shared", jaccard.alias("jaccard")).orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "artist_a", "artist_b", "shared", "jaccard"
    )


def similar_artists(recordings: DataFrame, threshold: float = 0.5, min_standards: int = 5) -> DataFrame:
    """Artist pairs whose repertoires have Jaccard index >= threshold.

    Candidates include every qualifying pair and are verified exactly, so the
    returned Jaccard values are exact.
    """
    rep = reliable_checkpoint(repertoires(recordings))
    sizes = rep.groupBy("artist_id").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= min_standards)
    eligible = rep.join(sizes.select("artist_id"), "artist_id")
    candidates = similar_candidates(ordered_repertoires(eligible), threshold)
    verified = verify_pairs(candidates, repertoire_sets(eligible))
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return verified.select("artist_a", "artist_b", jaccard.alias("est_jaccard")).filter(
        F.col("est_jaccard") >= threshold
    )
