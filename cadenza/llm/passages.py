"""Passages that repeat across documents, removed wherever they are not the first.

A window is a fixed number of consecutive words of one document. Its anchor is
the smallest hash among the word runs of half its length, so equal windows have
equal anchors, and neighbouring windows mostly share theirs: they form a span,
about a thirteenth as many as windows.

Most windows occur once. Every task counts the anchors of its texts in a
count-min sketch, and the sketches are merged by cell. Only cells that were used
are stored, and they are spread over the cluster by number, so the sketch grows
with the corpus and nobody holds it whole. A cell never says less than how often
a window occurs, so spans whose cell counts one text are left out and nothing
repeated is lost. The other spans are grouped exactly. A span that an earlier
document has too is a repeat as a whole. Only where an anchor has several
different spans, around the edges of copied passages, are single windows grouped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.sketches import column_cells, in_cells
from cadenza.llm.tables import order_id, text_key, written
from cadenza.llm.words import WordHasher, Words, mix64, slices

#: log2 of the cells of the anchor sketch: five for each span of 100 TB of text.
SKETCH_BITS = 44
#: Used cells that a task counts before it hands them on (16 MB).
TASK_CELLS = 1 << 20
#: log2 of the cells that tell which texts take part in a join (512 KB).
TEXT_BITS = 22


class Spans:
    """Runs of windows with one anchor, over all texts of a batch."""

    def __init__(self, hasher: WordHasher, words: Words, size: int):
        half, self.first = size // 2, words.first
        runs, at = hasher.windows(words, half)
        text = np.searchsorted(words.first, at, side="right") - 1
        reach = half + 1
        # A window takes more than `half` runs; shorter texts have none.
        least, step = runs if len(runs) > half else runs[:0], 1
        while step * 2 <= reach:
            least = np.minimum(least[: len(least) - step], least[step:])
            step *= 2
        over = reach - step
        least = np.minimum(least[: len(least) - over], least[over:]) if over else least
        whole = np.flatnonzero(text[: len(least)] == text[half : half + len(least)])
        self.at, self.text = at[whole], text[whole]
        self.left, self.right = runs[whole], runs[whole + half]
        # The smallest hashes lie close together; scrambled, they fill the sketch evenly.
        anchors = mix64(least[whole]) >> np.uint64(64 - SKETCH_BITS)
        new = np.ones(len(whole), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (self.text[1:] != self.text[:-1])
        start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        # The first and last window of a span cover all of it only up to this length.
        self.opens = np.flatnonzero((np.arange(len(new)) - start) % size == 0)
        self.lengths = np.diff(np.append(self.opens, len(whole)))
        self.anchors = anchors[self.opens]


def _anchor_sketch(size: int) -> Callable:
    """The used cells of a task's sketch, each with its count of texts."""

    def counted(cells: list[np.ndarray]) -> pa.RecordBatch:
        used, texts = np.unique(np.concatenate(cells), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(used.view(np.int64)), pa.array(texts, pa.int64())], ["anchor", "texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, cells, waiting = WordHasher(), [], 0
        for batch in batches:
            for rows in slices(batch):
                spans = Spans(hasher, hasher.words(rows.column("text")), size)
                # Once for each text: what only one document repeats is not looked at.
                own = mix64(spans.anchors + mix64(spans.text[spans.opens].astype(np.uint64)))
                cells.append(spans.anchors[np.unique(own, return_index=True)[1]])
                waiting += len(cells[-1])
                if waiting >= TASK_CELLS:
                    yield counted(cells)
                    cells, waiting = [], 0
        if waiting:
            yield counted(cells)

    return run


def _all_spans(size: int) -> Callable:
    names = ["anchor", "content_a", "content_b", "order", "text_key", "at", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for rows in slices(batch):
                spans = Spans(hasher, hasher.words(rows.column("text")), size)
                first, lengths = spans.opens, spans.lengths
                last = first + lengths - 1
                text = spans.text[first]
                order, keys = (rows.column(c).to_numpy(zero_copy_only=False)[text] for c in ("order", "text_key"))
                at = spans.at[first] - spans.first[text]
                # The first and the last window cover the span, so their hashes and its length name it.
                content_a = mix64(spans.left[first] + mix64(spans.right[last] + lengths.astype(np.uint64)))
                content_b = mix64(spans.right[first] + mix64(spans.left[last]))
                columns = [c.view(np.int64) for c in (spans.anchors, content_a, content_b)] + [order, keys, at, lengths]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run


def _open_windows(size: int) -> Callable:
    """All windows of the spans that start at the `places` of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for rows in slices(batch):
                words = hasher.words(rows.column("text"))
                spans = Spans(hasher, words, size)
                places = rows.column("places")
                counts = places.value_lengths().to_numpy(zero_copy_only=False)
                wanted = np.repeat(words.first[:-1], counts) + places.flatten().to_numpy(zero_copy_only=False)
                take = np.flatnonzero(np.repeat(np.isin(spans.at[spans.opens], wanted), spans.lengths))
                text = spans.text[take]
                order, keys = (rows.column(c).to_numpy(zero_copy_only=False)[text] for c in ("order", "text_key"))
                columns = [spans.left[take].view(np.int64), spans.right[take].view(np.int64), order, keys, spans.at[take] - spans.first[text]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["left", "right", "order", "text_key", "at"])

    return run


def _cut(size: int) -> Callable:
    """Drop the words that the repeated windows cover and join the others by a space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                texts, totals, removed = [], [], []
                for text, repeats in zip(rows.column("text"), rows.column("repeats")):
                    words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                    total = len(words)
                    if repeats.is_valid:
                        ranges = repeats.values.flatten()
                        edges = np.zeros(total + 1, np.int64)
                        np.add.at(edges, ranges[0].to_numpy(), 1)
                        np.add.at(edges, np.minimum(ranges[0].to_numpy() + ranges[1].to_numpy() + size - 1, total), -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:total]) == 0)]
                    texts.append(b" ".join(words).decode())
                    totals.append(total)
                    removed.append(total - len(words))
                columns = [rows.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    return run


def repeated_windows(docs: DataFrame, size: int = 50) -> DataFrame:
    """Windows that start in an earlier document too: order, text_key, at, n.

    `docs` has order, text_key and text. A row stands for n windows, of which
    the first starts at word `at`.
    """
    sketch = docs.select("text").mapInArrow(_anchor_sketch(size), "anchor long, texts long")
    repeated = written(sketch.groupBy("anchor").agg(F.sum("texts").alias("texts")).where("texts > 1").select("anchor"), "repeated-anchors")
    kinds = ", ".join(f"{c} long" for c in ("anchor", "content_a", "content_b", "order", "text_key", "at", "n"))
    # Spans go to the part of the sketch that counted them; a common anchor's spans may be split.
    spans = docs.mapInArrow(_all_spans(size), kinds).join(repeated.hint("shuffle_hash"), "anchor", "left_semi")
    spans = written(spans, "spans")
    content = ["content_a", "content_b"]
    holders = written(spans.groupBy("anchor", *content).agg(F.min("order").alias("holder"), F.max("order").alias("last")), "holders")
    spans = spans.join(holders.select(*content, "holder"), content)
    repeats = spans.where(F.col("holder") < F.col("order")).select("order", "text_key", "at", "n")
    shared = holders.groupBy("anchor").agg(F.count(F.lit(1)).alias("spans"), F.min("holder").alias("holder"), F.max("last").alias("last"))
    edges = written(shared.where("spans > 1 and holder < last").select("anchor"), "edges-of-passages")
    to_check = spans.where(F.col("holder") == F.col("order")).join(edges, "anchor", "left_semi")
    places = written(to_check.groupBy("order", "text_key").agg(F.collect_set("at").alias("places")), "places")
    concerned = docs.sparkSession.sparkContext.broadcast(column_cells(places, "text_key", TEXT_BITS))
    kinds = "left long, right long, order long, text_key long, at long"
    texts = in_cells(docs.select("order", "text_key", "text"), "text_key", concerned).join(places, ["order", "text_key"])
    windows = written(texts.mapInArrow(_open_windows(size), kinds), "windows")
    holders = windows.groupBy("left", "right").agg(F.min("order").alias("holder"), F.max("order").alias("last"))
    holders = written(holders.where("holder < last").drop("last"), "window-holders")
    single = windows.join(holders, ["left", "right"]).where(F.col("holder") < F.col("order"))
    return repeats.union(single.select("order", "text_key", "at", F.lit(1).cast("long")))


def without_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove words of windows that an earlier document (smaller doc_id) has too.

    `docs` has doc_id and text; `size` is an even number of words. Windows are
    judged on the input. Returns one row per input row: doc_id, text (the kept
    words joined by one space), n_words and n_removed. NULL texts have no words.
    Rows without doc_id come after all others, and rows that share a doc_id
    never lose words to each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), order_id().alias("order"), text_key().alias("text_key"), "text")
    ranges = repeated_windows(docs, size).groupBy("order", "text_key").agg(F.collect_list(F.struct("at", "n")).alias("repeats"))
    ranges = written(ranges, "ranges")
    changed = docs.sparkSession.sparkContext.broadcast(column_cells(ranges, "text_key", TEXT_BITS))
    # Only texts that lose words, and few others, are shuffled.
    marked = in_cells(docs, "text_key", changed).join(ranges, ["order", "text_key"], "left").select("doc_id", "text", "repeats")
    others = in_cells(docs, "text_key", changed, inside=False).select("doc_id", "text", F.lit(None).cast(marked.schema["repeats"].dataType).alias("repeats"))
    kinds = "doc_id long, text string, n_words long, n_removed long"
    return marked.mapInArrow(_cut(size), kinds).union(others.mapInArrow(_cut(size), kinds))
