"""Benchmark passages in training documents, found with a positional inverted index.

The index maps a term to its documents and word positions. It is built for the
terms that are looked up: of every benchmark phrase the rarest ones, by their
counts in the whole corpus. Shifting a term's positions by its offset in the
phrase gives the places where the phrase could start; intersecting the lists of
the rarest terms leaves few, and those are compared with the whole phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.sketches import column_cells, marked
from cadenza.llm.tables import text_key, written
from cadenza.llm.words import NOT_ALPHANUMERIC, WordHasher, slices

#: Terms of a phrase whose lists are intersected.
RAREST_TERMS = 2
#: log2 of the cells of the sketch of looked-up terms (2 MB when merged).
SKETCH_BITS = 20


def _hasher() -> WordHasher:
    return WordHasher(NOT_ALPHANUMERIC, fold_case=True)


def _phrases(size: int) -> Callable:
    """Runs of `size` words of each item, or all words of a shorter one."""
    kinds = pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _hasher()
        for batch in batches:
            for row in range(len(batch)):
                words = hasher.words(batch.column("text").slice(row, 1))
                length = min(size, len(words.hashes))
                if not length:
                    continue
                phrases, at = hasher.windows(words, length)
                terms = [words.hashes[i : i + length].view(np.int64) for i in at]
                items = batch.column("item_id").slice(row, 1).take(pa.array(np.zeros(len(at), np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [items, pa.array(phrases.view(np.int64)), pa.array([length] * len(at), pa.int32()), pa.array(terms, kinds)],
                    ["item_id", "phrase", "length", "terms"],
                )

    return run


def _term_counts(terms) -> Callable:
    """Words of each document; counts of looked-up terms for each batch."""
    names, kinds = ["doc_id", "text_key", "n_words", "term", "n"], [pa.int64()] * 5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _hasher()
        for batch in batches:
            for rows in slices(batch):
                words = hasher.words(rows.column("text"))
                none = pa.nulls(len(rows), pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_key"), pa.array(words.counts(), pa.int64()), none, none], names)
                found, n = np.unique(words.hashes[marked(terms.value, words.hashes)], return_counts=True)
                none = pa.nulls(len(found), pa.int64())
                yield pa.RecordBatch.from_arrays([none, none, none, pa.array(found.view(np.int64)), pa.array(n, pa.int64())], names)

    return run


def _postings(terms) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _hasher()
        for batch in batches:
            for rows in slices(batch):
                words = hasher.words(rows.column("text"))
                at = np.flatnonzero(marked(terms.value, words.hashes))
                text = np.searchsorted(words.first, at, side="right") - 1
                order = np.lexsort((at, words.hashes[at], text))
                at, text = at[order], text[order]
                found = words.hashes[at]
                new = np.ones(len(at), bool)
                new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
                opens = np.flatnonzero(new)
                positions = pa.ListArray.from_arrays(
                    pa.array(np.append(opens, len(at)), pa.int32()), pa.array(at - words.first[text], pa.int32())
                )
                own = pa.array(text[opens])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[opens].view(np.int64)), rows.column("doc_id").take(own), rows.column("text_key").take(own), positions],
                    ["term", "doc_id", "text_key", "positions"],
                )

    return run


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of terms: term, doc_id, text_key and the sorted word positions.

    `terms` has term, as hashed by this module. Of other terms few are kept.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(column_cells(terms.distinct(), "term", SKETCH_BITS))
    return written(docs.mapInArrow(_postings(wanted), "term long, doc_id long, text_key long, positions array<int>"), "postings")


def benchmark_phrases(items: DataFrame, size: int = 13) -> DataFrame:
    """All phrases of benchmark items: item_id, phrase, length, terms."""
    kind = items.schema["item_id"].dataType.simpleString()
    items = items.select("item_id", "text").where(F.col("text").isNotNull())
    return written(items.mapInArrow(_phrases(size), f"item_id {kind}, phrase long, length int, terms array<long>"), "phrases")


def rarest_terms(phrases: DataFrame, counts: DataFrame, most: int = RAREST_TERMS) -> DataFrame:
    """The rarest terms of each phrase with their offsets, rarest first.

    `counts` has term and n. A phrase with a term that never occurs is left out.
    """
    terms = phrases.select("phrase", "length", F.posexplode("terms").alias("offset", "term")).distinct()
    terms = terms.join(counts, "term", "left")
    rank = F.row_number().over(Window.partitionBy("phrase", "length").orderBy(F.coalesce("n", F.lit(0)), "offset"))
    missing = F.min(F.coalesce("n", F.lit(0))).over(Window.partitionBy("phrase", "length"))
    ranked = terms.withColumns({"rank": rank, "least": missing}).where((F.col("rank") <= most) & (F.col("least") > 0))
    return ranked.select("phrase", "length", "term", "offset", "rank")


def _starts(index: DataFrame, rarest: DataFrame) -> DataFrame:
    """Places where all looked-up terms of a phrase stand at their offsets."""
    terms = rarest.groupBy("phrase", "length").agg(F.count(F.lit(1)).alias("needed"))
    shifted = index.join(rarest, "term").select(
        "phrase", "length", "doc_id", "text_key", "rank", F.explode(F.transform("positions", lambda p: p - F.col("offset"))).alias("start")
    )
    found = shifted.where("start >= 0").groupBy("phrase", "length", "doc_id", "text_key", "start").agg(F.count_distinct("rank").alias("n"))
    return found.join(terms, ["phrase", "length"]).where("n = needed").select("phrase", "length", "doc_id", "text_key", "start")


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare whole phrases at their possible starts."""
    hasher = _hasher()
    kinds = {"doc_id": pa.int64(), "text_key": pa.int64(), "n_hit": pa.int64(), "phrases": pa.list_(pa.int64()), "starts": pa.list_(pa.int64())}
    for batch in batches:
        for row in range(len(batch)):
            words = hasher.words(batch.column("text").slice(row, 1))
            starts = batch.column("starts")[row].values
            phrase, length, start = (starts.field(i).to_numpy() for i in range(3))
            hit, right = np.zeros(len(words.hashes) + 1, np.int64), np.zeros(len(start), bool)
            for size in np.unique(length):
                runs, _ = hasher.windows(words, int(size))
                own = np.flatnonzero((length == size) & (start < len(runs)))
                own = own[runs[start[own]].view(np.int64) == phrase[own]]
                right[own] = True
                np.add.at(hit, start[own], 1)
                np.add.at(hit, start[own] + size, -1)
            if right.any():
                values = [batch.column("doc_id")[row].as_py(), batch.column("text_key")[row].as_py(), int((np.cumsum(hit) > 0).sum())]
                values += [phrase[right].tolist(), start[right].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds.values())], list(kinds))


def contamination(docs: DataFrame, items: DataFrame, size: int = 13, within: int | None = None) -> DataFrame:
    """Which words of each document belong to a phrase of a benchmark item.

    `docs` has doc_id and text, `items` item_id and text. A phrase is `size`
    consecutive words of an item, or all words of a shorter one. Returns one
    row per input row: doc_id, text_key, n_words, n_hit (words inside any
    occurrence of a phrase), items (sorted item ids as strings), and starts
    (word positions of the occurrences). With `within`, near_items follows: items
    without such a phrase that have one whose two rarest words stand at most so many
    words apart, as in reworded or interrupted copies. NULL and empty texts have no
    words and no hits. Rows that repeat a doc_id are judged each by its own text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    spark = docs.sparkSession
    phrases = benchmark_phrases(items, size)
    terms = phrases.select(F.explode("terms").alias("term")).distinct()
    wanted = spark.sparkContext.broadcast(column_cells(terms, "term", SKETCH_BITS))
    counted = written(docs.mapInArrow(_term_counts(wanted), "doc_id long, text_key long, n_words long, term long, n long"), "term-counts")
    counts = counted.where(F.col("term").isNotNull()).groupBy("term").agg(F.sum("n").alias("n"))
    rarest = written(rarest_terms(phrases, counts), "rarest-terms")
    index = positional_index(docs, rarest.select("term"))
    starts = _starts(index, rarest)
    starts = starts.groupBy(F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_key").agg(F.collect_list(F.struct("phrase", "length", "start")).alias("starts"))
    texts = docs.withColumn("id", F.coalesce("doc_id", F.lit(-1))).join(starts, ["id", "text_key"]).dropDuplicates(["id", "text_key"])
    kinds = "doc_id long, text_key long, n_hit long, phrases array<long>, starts array<long>"
    hits = written(texts.select("doc_id", "text_key", "text", "starts").mapInArrow(_confirm, kinds), "hits")
    named = hits.select("doc_id", "text_key", F.explode(F.array_distinct("phrases")).alias("phrase"))
    named = _items_of(named, phrases, "items")
    totals = counted.where(F.col("n_words").isNotNull()).select("doc_id", "text_key", "n_words").alias("t")
    same = lambda a, b: F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_key") == F.col(f"{b}.text_key"))
    found = hits.drop("phrases").alias("h").join(named.alias("n"), same("h", "n")).select("h.*", "n.items")
    found = totals.join(found.alias("f"), same("t", "f"), "left").select(
        "t.doc_id",
        "t.text_key",
        "t.n_words",
        F.coalesce("f.n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("f.items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("f.starts", F.array().cast("array<bigint>")).alias("starts"),
    )
    if within is None:
        return found
    near = _items_of(terms_close_together(index, rarest, within), phrases, "near_items")
    others = F.array_except(F.coalesce("n.near_items", F.array().cast("array<string>")), "t.items")
    return found.alias("t").join(near.alias("n"), same("t", "n"), "left").select("t.*", others.alias("near_items"))


def terms_close_together(index: DataFrame, rarest: DataFrame, within: int) -> DataFrame:
    """Documents that hold the two rarest terms of a phrase at most `within` words apart.

    Finds reworded or interrupted copies that hold no exact phrase. A phrase whose
    two rarest terms are one repeated word has no such matches.
    """
    first, second = (
        index.join(rarest.where(F.col("rank") == rank), "term").select(
            "phrase", F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_key", F.col("term").alias(f"term_{rank}"), F.col("positions").alias(f"at_{rank}")
        )
        for rank in (1, 2)
    )
    around = F.flatten(F.transform("at_2", lambda q: F.sequence(q - within, q + within)))
    close = (F.col("term_1") != F.col("term_2")) & F.arrays_overlap("at_1", around)
    found = first.join(second, ["phrase", "id", "text_key"]).where(close)
    return found.select("phrase", F.expr("nullif(id, -1)").alias("doc_id"), "text_key").distinct()


def _items_of(found: DataFrame, phrases: DataFrame, name: str) -> DataFrame:
    """Sorted ids of the items that have the phrases found in each document."""
    items = phrases.select("phrase", F.col("item_id").cast("string").alias("item")).distinct()
    return found.join(items, "phrase").groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("item")).alias(name))
