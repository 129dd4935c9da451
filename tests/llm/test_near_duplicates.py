"""Near duplicates against brute force on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm.near_duplicates import near_duplicates, partitions_of


def shingles(rows, size):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets[doc_id] = grams
    return sets


def links(rows, size, similarity):
    sets = shingles(rows, size)
    alike = lambda a, b: a != b and 100 * len(a & b) >= similarity * len(a | b)
    return {i: sum(alike(own, other) for other in sets.values()) for i, own in sets.items()}


def brute_force(rows, size, similarity):
    sets = shingles(rows, size)
    label = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * common >= similarity * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in ids}


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one"), (5, "one two"), (6, "ONE\vTWO"), (7, "é É")]
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 12, 60, 300]))
        for _ in range(rng.choice([1, 3, 25])):
            words = list(base)
            for _ in range(rng.choice([0, 1, 1, 3, 6])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows) + group, " ".join(words)))
    return rows


@pytest.mark.parametrize("size,similarity", [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, size, similarity):
    rows = made_up_rows(size)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit(1))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, similarity).collect()}
    assert found == brute_force(rows, size, similarity)


def test_odd_rows(spark):
    text = "a b c d e f g h i j"
    rows = [(None, text), (9, text), (9, text), (4, text), (9, "other words stand in this text here"), (2, "other words stand in this text here")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in found) == [(-1, None), (2, 2), (4, 2), (9, 2), (9, 2), (9, 2)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []


def test_large_cluster_is_compared_in_blocks(spark):
    rng = random.Random(5)
    base = [f"v{i}" for i in range(120)]
    rows = []
    for i in range(300):
        words = list(base)
        for _ in range(rng.choice([1, 2, 3])):
            words[rng.randrange(120)] = f"own{i}-{rng.random()}"
        rows.append((i, " ".join(words)))
    rows += [(300 + i, rows[i // 4][1]) for i in range(40)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 3, 90)
    assert {r.doc_id: r.n_links for r in found} == links(rows, 3, 90)


def test_partitions_follow_the_order_of_entries_and_nodes():
    rng = random.Random(3)
    cuts = sorted((rng.randrange(-4, 4), rng.randrange(9)) for _ in range(12))
    pairs = [(entry, node) for entry in range(-6, 6) for node in range(-1, 10)]
    found = partitions_of(*np.array(pairs).T, np.array(cuts).T)
    assert found.tolist() == [sum(cut <= pair for cut in cuts) for pair in pairs]
