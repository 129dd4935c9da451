"""Removal of repeated passages against brute force over all windows."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from cadenza.llm.passages import Spans, without_repeated_passages
from cadenza.llm.words import WordHasher


def brute_force(rows, size):
    split = [(i, (t or "").encode().split()) for i, t in rows]
    first: dict = {}
    for doc_id, words in split:
        for at in range(len(words) - size + 1):
            window = tuple(words[at : at + size])
            first[window] = min(first.get(window, float("inf")), float("inf") if doc_id is None else doc_id)
    out = []
    for doc_id, words in split:
        cut = set()
        for at in range(len(words) - size + 1):
            if first[tuple(words[at : at + size])] < (float("inf") if doc_id is None else doc_id):
                cut.update(range(at, at + size))
        kept = b" ".join(w for i, w in enumerate(words) if i not in cut).decode()
        out.append((doc_id, kept, len(words), len(cut)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(30)] + ["é", "W1"]
    passages = [rng.choices(words, k=rng.choice([9, 10, 11, 14, 40])) for _ in range(8)] + [["same"] * 60]
    rows = [(50, None), (51, ""), (52, "one"), (None, " ".join(passages[4])), (None, " ".join(passages[4])), (3, " ".join(passages[8]))]
    for i in range(120):
        text = []
        for _ in range(rng.choice([0, 1, 2, 6])):
            text += rng.choice(passages) if rng.random() < 0.6 else rng.choices(words, k=12)
        rows.append((i // 2 if i < 20 else i, rng.choice([" ", "\n", " \t"]).join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("at", F.lit("clash"))
    found = sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in without_repeated_passages(docs, 10).collect()), key=str)
    assert found == brute_force(rows, 10)


def test_texts_of_any_length_alone():
    hasher = WordHasher()
    for n in range(1, 61):
        spans = Spans(hasher, hasher.words(pa.array([" ".join(f"w{i}" for i in range(n))])), 50)
        assert spans.lengths.sum() == max(0, n - 49), n


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
