"""Text classifier: random-indexing word vectors and a two-layer network.

Every word gets a fixed sparse random index vector. A word's own vector is the
sum of the index vectors of its neighbours over the whole corpus, so words that
are used alike get like vectors. A text is the mean of its words' vectors, with
runs of letters and runs of symbols kept apart. Words share a fixed number of
vectors by hash, which bounds the table that tasks receive (512 KB).

The network is fitted with numpy on the driver, on a bounded sample of labelled
texts; a fifth of the sample sets the temperature that calibrates its output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cadenza.llm.words import WordHasher, slices

BUCKETS, SIZE, NONZERO = 4096, 32, 4
#: Labelled texts that the network is fitted on at most.
FITTED_TEXTS = 20_000
_PART = 1 << 14
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
_SYMBOLS = bytes(i for i in range(33, 127) if i not in _LETTERS and not 48 <= i < 58)


class TextVectors:
    """Buckets of a batch's words, and the sums and means of their vectors."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng([seed, BUCKETS])
        self.at = np.argsort(rng.random((BUCKETS, SIZE)), axis=1)[:, :NONZERO]
        self.sign = rng.choice([-1.0, 1.0], (BUCKETS, NONZERO))
        self.hashers = [WordHasher(bytes(set(range(256)) - set(own))) for own in (_LETTERS, _SYMBOLS)]

    def streams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        half = BUCKETS // 2
        for i, hasher in enumerate(self.hashers):
            words = hasher.words(texts)
            yield (words.hashes % np.uint64(half)).astype(np.int64) + i * half, words.first

    def contexts(self, texts: pa.Array) -> np.ndarray:
        total = np.zeros(BUCKETS * SIZE)
        for buckets, first in self.streams(texts):
            together = np.ones(max(0, len(buckets) - 1), bool)
            together[first[(first > 0) & (first < len(buckets))] - 1] = False
            left, right = buckets[:-1][together], buckets[1:][together]
            for word, beside in ((left, right), (right, left)):
                for k in range(NONZERO):
                    total += np.bincount(word * SIZE + self.at[beside, k], self.sign[beside, k], len(total))
        return total

    def features(self, texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
        """Mean vectors of letters and symbols, their lengths, and the share of symbols."""
        means, counts = [], []
        for buckets, first in self.streams(texts):
            n = np.diff(first)
            mean = np.zeros((len(n), SIZE), np.float32)
            if len(buckets):
                mean[n > 0] = np.add.reduceat(vectors[buckets], first[:-1][n > 0]) / n[n > 0, None]
            means += [mean, np.linalg.norm(mean, axis=1, keepdims=True)]
            counts.append(n)
        share = counts[1] / np.maximum(1, counts[0] + counts[1])
        return np.hstack([*means, share[:, None]]).astype(np.float64)


def _sum_parts(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_PART)
    for batch in batches:
        for cells in batch.column("cells"):
            total += np.frombuffer(cells.as_py(), np.float32)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["part", "cells"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all word buckets, from all texts, each of length one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, total = TextVectors(), np.zeros(BUCKETS * SIZE)
        for batch in batches:
            for rows in slices(batch):
                total += vectors.contexts(rows.column("text"))
        for part, cells in enumerate(total.astype(np.float32).reshape(-1, _PART)):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([cells.tobytes()])], ["part", "cells"])

    kinds = "part int, cells binary"
    rows = docs.select("text").mapInArrow(run, kinds).groupBy("part").applyInArrow(_sum_parts, kinds).collect()
    total = np.zeros((BUCKETS * SIZE // _PART, _PART))
    for row in rows:
        total[row.part] = np.frombuffer(row.cells)
    total = total.reshape(BUCKETS, SIZE)
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class Network:
    """Two layers and a temperature; gives a probability for each class."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.layers
        hidden = np.maximum((x - self.centre) / self.scale @ a + b, 0)
        return hidden, hidden @ c + d

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = self.logits(x)[1] / self.temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    @classmethod
    def fitted(cls, x: np.ndarray, y: np.ndarray, classes: int, hidden: int = 24, steps: int = 400, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, (hidden, classes)), np.zeros(classes)]
        order = rng.permutation(len(x))
        check, fit = order[: len(x) // 5], order[len(x) // 5 :]
        net = cls(x.mean(0), x.std(0) + 1e-3, layers)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
        own, truth = x[fit], np.eye(classes)[y[fit]]
        for step in range(1, steps + 1):
            error = (net.probabilities(own) - truth) / len(own)
            hidden_out = net.logits(own)[0]
            back = error @ layers[2].T * (hidden_out > 0)
            slopes = [((own - net.centre) / net.scale).T @ back, back.sum(0), hidden_out.T @ error, error.sum(0)]
            for w, slope, (m, v) in zip(layers, slopes, moments):
                slope = slope + 1e-4 * w
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(check):
            losses = {}
            for net.temperature in np.geomspace(0.5, 5, 25):
                losses[net.temperature] = -np.log(net.probabilities(x[check])[np.arange(len(check)), y[check]] + 1e-12).mean()
            net.temperature = min(losses, key=losses.get)
        return net


@dataclass
class TextClassifier:
    classes: list
    vectors: np.ndarray
    network: Network

    @classmethod
    def fitted(cls, docs: DataFrame, labelled: DataFrame, most: int = FITTED_TEXTS) -> TextClassifier | None:
        """Learn from `labelled` (doc_id, label), at most `most` rows of it by hash.

        Word vectors come from all of `docs` (doc_id, text). Labels that are
        NULL or have no document are not used; without any other there is no classifier.
        """
        vectors = word_vectors(docs)
        sample = labelled.where("label is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
        # At most `most` rows of two values.
        texts = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "label")), "doc_id")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pooled = TextVectors()
            for batch in batches:
                for rows in slices(batch):
                    x = pooled.features(rows.column("text"), vectors)
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("label"), pa.array(x.tolist())], ["doc_id", "label", "x"])

        label = labelled.schema["label"].dataType.simpleString()
        kind = docs.schema["doc_id"].dataType.simpleString()
        rows = sorted(texts.mapInArrow(run, f"doc_id {kind}, label {label}, x array<double>").collect())
        if not rows:
            return None
        classes = sorted({r.label for r in rows})
        y = np.array([classes.index(r.label) for r in rows])
        return cls(classes, vectors, Network.fitted(np.array([r.x for r in rows]), y, len(classes)))

    def probabilities(self, docs: DataFrame, column: str = "probabilities") -> DataFrame:
        """Add each text's probabilities in the order of `classes`; NULL counts as empty."""
        docs = docs.drop(column)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pooled = TextVectors()
            for batch in batches:
                for rows in slices(batch):
                    found = self.network.probabilities(pooled.features(rows.column("text"), self.vectors))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found.tolist(), pa.list_(pa.float64()))], [*rows.schema.names, column])

        return docs.mapInArrow(run, StructType([*docs.schema.fields]).add(column, ArrayType(DoubleType())))
