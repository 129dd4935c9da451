"""Near-duplicate documents: an exact Jaccard join on word n-grams.

A document is the set of its n-word shingles (the whole text, if it has fewer
words). Two documents link when 100 * |intersection| >= similarity * |union|.

Similar sets must agree on much of any fixed part of them, so a prefix of each
set, in one global order of shingles, suffices to find every linked pair. How
much a prefix shingle tells depends on how common it is:

* A shingle that the corpus sketch counts once is in no other document. It
  fills the prefix and needs no index entry.
* Other shingles would have long lists if indexed alone. They are dealt into
  classes by hash, the prefix is extended by one shingle for each class it
  uses, and every pair of shingles of one class is indexed instead.

Documents that share an index entry form a cluster, and only clusters are
verified, on their whole texts. A large cluster is cut into blocks, and each
task compares two blocks, so no task holds a whole cluster. Equal sets are one
node throughout: a group of copies costs as much as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.links import components
from cadenza.llm.sketches import SKETCH_COLUMNS, CountSketch, column_cells, in_cells, merged_counts, seen
from cadenza.llm.tables import text_key, written
from cadenza.llm.words import WordHasher, mix64, slices

#: log2 of the cells of the shingle sketch (8 MB when merged).
SKETCH_BITS = 22
#: log2 of the cells of the sketch that tells which texts are verified (tasks get a bit of each: 1 MB).
MEMBER_BITS = 23
#: Documents and shingles of a cluster that one block holds.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 128, 1 << 18
#: Clustered documents that one verifying task group gathers from small clusters.
GATHERED_DOCUMENTS = 128
#: Documents and index entries looked at for each partition of the index, to cut it evenly.
SAMPLED_DOCUMENTS, SAMPLED_ENTRIES = 25, 200


def shingle_sets(hasher: WordHasher, texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words = hasher.words(texts)
    hashes, at = hasher.windows(words, size)
    cuts = np.searchsorted(at, words.first)
    sets = []
    for i, n in enumerate(words.counts()):
        if n >= size:
            sets.append(np.unique(hashes[cuts[i] : cuts[i + 1]]))
        elif n:
            own = words.hashes[words.first[i] : words.first[i + 1]]
            powers = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            sets.append(mix64(np.array([(mix64(own) * powers).sum() + np.uint64(n)], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _set_names(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit names of each set."""
    first = np.array([x.sum() + np.uint64(len(x)) for x in sets], np.uint64)
    second = np.array([mix64(x + np.uint64(1)).sum() for x in sets], np.uint64)
    return mix64(first).view(np.int64), second.view(np.int64)


def prefix_entries(shingles: np.ndarray, counts: np.ndarray, similarity: int) -> np.ndarray:
    """Index entries of one set, given how often the sketch has seen each shingle.

    A partner of a set of n shingles lacks at most n * (100 - similarity) / 100
    of them. Every shingle counted once is one that a partner lacks; so are all
    but one of a class, if the partner has no two of the class. The prefix ends
    where that would be more than a partner may lack. The number of classes
    depends on the size of the smaller set of a pair, rounded down to a power
    of two, so a set is entered for each power that a smaller partner can have.
    """
    n = len(shingles)
    if n < 2:
        return np.empty(0, np.uint64)
    order = np.lexsort((shingles, counts))
    shingles, alone = shingles[order], counts[order] <= 1
    lacking = n * (100 - similarity) // 100
    if np.count_nonzero(alone) > lacking:
        return np.empty(0, np.uint64)
    entries = []
    for band in {n.bit_length(), max(1, -(-n * similarity // 100)).bit_length()}:
        classes = np.uint64(max(1, (1 << band) // 5))
        of = np.where(alone, np.uint64(0), mix64(shingles + np.uint64(band)) % classes + np.uint64(1))
        opens = np.zeros(n, bool)
        opens[np.unique(of, return_index=True)[1]] = True
        needed = np.cumsum(alone | ~opens)
        end = int(np.searchsorted(needed, lacking + 1)) + 1
        own, of = shingles[:end][~alone[:end]], of[:end][~alone[:end]]
        by_class = np.lexsort((own, of))
        own, of = own[by_class], of[by_class]
        for step in range(1, len(own)):
            together = of[step:] == of[:-step]
            if not together.any():
                break
            entries.append(mix64(own[:-step][together] * np.uint64(3) + own[step:][together] + np.uint64(band)))
    return np.unique(np.concatenate(entries)) if entries else np.empty(0, np.uint64)


def _summaries(size: int) -> Callable:
    """Per document the size and names of its set; per task a sketch of all shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, sketch = WordHasher(fold_case=True), CountSketch(SKETCH_BITS)
        names = ["doc_id", "text_key", "n_shingles", "name_a", "name_b", "part", "cells"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        for batch in batches:
            for rows in slices(batch):
                sets = shingle_sets(hasher, rows.column("text"), size)
                for shingles in sets:
                    sketch.add(shingles)
                a, b = _set_names(sets)
                n, nothing = len(sets), [None] * len(sets)
                columns = [rows.column("doc_id"), rows.column("text_key"), [len(x) for x in sets], a, b, nothing, nothing]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, k, size=n) for c, k in zip(columns, kinds)], names
                )
        for part, cells in sketch.parts():
            columns = [[None]] * 5 + [[part], [cells]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def partitions_of(entries: np.ndarray, nodes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Partition of each (entry, node), where `cuts` (2 x n, sorted) begin all but the first."""
    low, high = (np.searchsorted(cuts[0], entries, side) for side in ("left", "right"))
    part, at_cut = low.copy(), np.flatnonzero(low < high)
    for first in np.unique(low[at_cut]):
        rows = at_cut[low[at_cut] == first]
        part[rows] += np.searchsorted(cuts[1, first : high[rows[0]]], nodes[rows], "right")
    return part.astype(np.int32)


def _entries(size: int, similarity: int, counts, cuts: np.ndarray) -> Callable:
    """Index entries of all documents with the partition that each belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            for rows in slices(batch):
                sets = shingle_sets(hasher, rows.column("text"), size)
                entries = [prefix_entries(x, seen(counts.value, x), similarity) for x in sets]
                nodes = np.repeat(_set_names(sets)[0], [len(x) for x in entries])
                pairs = np.unique(np.stack([np.concatenate(entries).view(np.int64), nodes]), axis=1)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (*pairs, partitions_of(*pairs, cuts)))], ["entry", "node", "part"])

    return run


def _index(docs: DataFrame, n_docs: int, size: int, similarity: int, counts) -> DataFrame:
    """Index entries, sorted and in even partitions; an entry that many nodes have is split.

    Where the partitions begin is read off a few documents, since the entries of
    all would have to be made twice otherwise. It changes no result.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = "entry long, node long, part int"
    some = docs.sample(min(1.0, (1000 + SAMPLED_DOCUMENTS * parts) / max(1, n_docs)), seed=7)
    some = some.mapInArrow(_entries(size, similarity, counts, np.empty((2, 0), np.int64)), kinds)
    rows = sorted(some.orderBy(F.xxhash64("entry", "node")).limit(SAMPLED_ENTRIES * parts).select("entry", "node").collect())
    cuts = np.array([rows[len(rows) * k // parts] for k in range(1, parts)] if rows else [], np.int64).reshape(-1, 2).T
    entries = docs.mapInArrow(_entries(size, similarity, counts, cuts), kinds)
    return entries.repartitionById(parts, "part").sortWithinPartitions("entry", "node").select("entry", "node")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the nodes of each entry to its first node; rows come sorted by both.

    The first and last entry of a partition may go on in the next one, so their
    first nodes are returned with the entry, to be joined across partitions.
    """
    names = ["entry", "src", "dst"]
    entry = node = None
    sent: np.ndarray = np.empty((2, 0), np.int64)
    edge_rows: list[tuple[int, int]] = []
    for batch in batches:
        entries, nodes = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("entry", "node"))
        if not len(entries):
            continue
        if entry is None:
            edge_rows.append((int(entries[0]), int(nodes[0])))
        new = np.concatenate([[entry is None or entries[0] != entry], entries[1:] != entries[:-1]])
        at = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        first = np.where(at < 0, np.int64(node or 0), nodes[at])
        entry, node = int(entries[-1]), int(first[-1])
        pairs = np.unique(np.stack([first, nodes])[:, first != nodes], axis=1)
        if pairs.shape == sent.shape and (pairs == sent).all():
            continue
        sent = pairs
        yield pa.RecordBatch.from_arrays([pa.nulls(pairs.shape[1], pa.int64()), pa.array(pairs[0]), pa.array(pairs[1])], names)
    if entry is not None:
        edge_rows.append((entry, int(node)))
        ends = np.array(edge_rows, np.int64).T
        yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1]), pa.array(ends[1])], names)


def _candidate_edges(index: DataFrame) -> DataFrame:
    """Links that connect all nodes of each entry, as few as the nodes."""
    runs = written(index.mapInArrow(_runs, "entry long, src long, dst long"), "runs")
    ends = runs.where(F.col("entry").isNotNull())
    first = ends.groupBy("entry").agg(F.min("src").alias("src"))
    across = ends.select("entry", "dst").join(first, "entry").where(F.col("src") != F.col("dst"))
    return runs.where(F.col("entry").isNull()).select("src", "dst").union(across.select("src", "dst")).distinct()


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of two blocks."""
    values = np.concatenate([*left, *right])
    rows = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    new = np.concatenate([[True], values[1:] != values[:-1]]) if len(values) else np.empty(0, bool)
    token = np.cumsum(new) - 1
    shared = np.bincount(token, minlength=1)[token] > 1 if len(token) else new
    tokens, rows = np.unique(token[shared], return_inverse=True)[1], rows[shared]
    out = np.zeros((len(left), len(right)), np.float64)
    width = 4096
    cuts = np.searchsorted(tokens, np.arange(0, (tokens[-1] + 1 if len(tokens) else 0) + width, width))
    for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
        has = np.zeros((len(left) + len(right), width), np.float32)
        has[rows[low:high], tokens[low:high] - k * width] = 1
        out += has[: len(left)] @ has[len(left) :].T
    return np.rint(out).astype(np.int64)


def _verify(size: int, similarity: int) -> Callable:
    """Compare the blocks of one group: edges that connect what is linked, and counts of links."""

    def run(table: pa.Table) -> pa.Table:
        hasher = WordHasher(fold_case=True)
        ids, cluster, copies = (table.column(c).to_numpy() for c in ("node_id", "cluster", "copies"))
        side = table.column("side").to_numpy()
        sets: list[np.ndarray] = []
        for batch in table.select(["text"]).combine_chunks().to_batches():
            for rows in slices(batch):
                sets += shingle_sets(hasher, rows.column("text"), size)
        found = []
        order = np.argsort(cluster, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            left, right = members[side[members] <= 0], members[side[members] > 0]
            if side[members[0]] == 0:
                right = left
            if not len(left) or not len(right):
                continue
            common = overlaps([sets[i] for i in left], [sets[i] for i in right])
            union = np.array([len(sets[i]) for i in left])[:, None] + np.array([len(sets[i]) for i in right]) - common
            linked = (100 * common >= similarity * union) & (ids[left][:, None] != ids[right])
            for own, n in ((left, linked @ copies[right]), *(() if right is left else ((right, copies[left] @ linked),))):
                found += [(ids[i], ids[i], k) for i, k in zip(own, n) if k]
            labels = {i: i for i in members}
            a, b = np.nonzero(linked)
            for i, j in zip(left[a], right[b]):
                while labels[i] != i:
                    labels[i] = i = labels[labels[i]]
                while labels[j] != j:
                    labels[j] = j = labels[labels[j]]
                if i != j:
                    labels[max(i, j)] = min(i, j)
                    found.append((ids[i], ids[j], 0))
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table([pa.array(c) for c in columns], names=["src", "dst", "n_links"])

    return run


def _texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of `docs` with a text of `members`, and few others; the rest is not shuffled."""
    wanted = docs.sparkSession.sparkContext.broadcast(column_cells(members, "node_text", MEMBER_BITS))
    texts = docs.select(F.col("doc_id").alias("node_id"), F.col("text_key").alias("node_text"), "text")
    return in_cells(texts, "node_text", wanted)


def _verified(docs: DataFrame, nodes: DataFrame, clusters: DataFrame, size: int, similarity: int) -> DataFrame:
    """Check every pair of documents within each cluster, block by block."""
    members = nodes.join(clusters, F.col("name_a") == F.col("id")).select(
        "node_id", "node_text", F.col("label").alias("cluster"), "n_shingles", "copies"
    )
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    sizes = sizes.where("n > 1").select(
        "cluster", F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = written(members.join(sizes, "cluster"), "clusters")
    gathered = max(1, members.count() // GATHERED_DOCUMENTS)
    block = F.pmod(F.xxhash64("node_id"), F.col("blocks")).cast("int")
    dealt = (
        members.join(_texts_of(docs, members), ["node_id", "node_text"])
        .dropDuplicates(["node_id", "node_text"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node_id",
            "cluster",
            "copies",
            "text",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            F.signum(F.col("block") - F.col("other")).cast("int").alias("side"),
            F.when(F.col("blocks") > 1, F.col("cluster"))
            .otherwise(F.pmod(F.xxhash64("cluster"), F.lit(gathered)))
            .alias("task"),
        )
    )
    return written(
        dealt.groupBy("task", "low", "high").applyInArrow(_verify(size, similarity), "src long, dst long, n_links long"), "links"
    )


def near_duplicates(docs: DataFrame, size: int = 5, similarity: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    `docs` has doc_id and text; `similarity` is a percentage of at least 60.
    Returns one row per input row: doc_id, text_key, n_shingles (distinct
    shingles), component_id (the smallest doc_id reachable by links, the own
    one included) and n_links (linked documents with another shingle set, each copy
    of such a document included).
    A text without words, or NULL, has no shingles and is linked with nothing.
    A row without doc_id links nothing and has no component. Rows that repeat a
    doc_id are one document for links, whatever their texts are.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    spark = docs.sparkSession
    kinds = "doc_id long, text_key long, n_shingles long, name_a long, name_b long, " + SKETCH_COLUMNS
    found = written(docs.mapInArrow(_summaries(size), kinds), "shingles")
    sets = found.where(F.col("part").isNull()).drop("part", "cells")
    counts = spark.sparkContext.broadcast(merged_counts(found.where(F.col("part").isNotNull()), SKETCH_BITS))
    edges = _candidate_edges(_index(docs.where(F.col("doc_id").isNotNull()), sets.count(), size, similarity, counts))
    clusters = components(edges)
    first = F.min(F.struct("doc_id", "text_key"))
    nodes = (
        sets.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("name_a", "name_b", "n_shingles")
        .agg(first.alias("first"), F.count_distinct("doc_id").alias("copies"))
        .select("name_a", "name_b", "n_shingles", "copies", F.col("first.doc_id").alias("node_id"), F.col("first.text_key").alias("node_text"))
    )
    links = _verified(docs, nodes, clusters, size, similarity)
    same_id = sets.where("n_shingles > 0").join(nodes, ["name_a", "name_b", "n_shingles"]).where("doc_id != node_id")
    repeated = sets.where("n_shingles > 0").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    through = same_id.join(repeated, "doc_id", "left_semi").select(F.col("node_id").alias("src"), F.col("doc_id").alias("dst"))
    labels = components(links.where("src != dst").select("src", "dst").union(through))
    degrees = links.groupBy(F.col("src").alias("node_id")).agg(F.sum("n_links").alias("n_links"))
    named = nodes.join(labels, F.col("node_id") == F.col("id"), "left").join(degrees, "node_id", "left")
    named = named.select("name_a", "name_b", "n_shingles", F.coalesce("label", "node_id").alias("component"), "n_links")
    return sets.join(named, ["name_a", "name_b", "n_shingles"], "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
