"""Exact copies against plain grouping of normalised texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cadenza.llm.exact_copies import exact_copies


def brute_force(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    out = []
    for (doc_id, _), text in zip(rows, texts):
        ids = [i for (i, _), t in zip(rows, texts) if t == text]
        keep = min((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("route", [F.xxhash64, lambda block: F.length(block).cast("long")])
def test_groups_equal_brute_force(spark, route):
    rng = random.Random(1)
    texts = ["", None, " ", "\t\n", "a b", "a \t b", "a  b ", "é" * 40, "x" * 64, "x" * 65]
    texts += ["".join(rng.choices("ab \n\U0001F600", k=rng.choice([5, 8, 16, 17, 70]))) for _ in range(20)]
    rows = [(i, rng.choice(texts)) for i in range(90)] + [(3, "a b"), (3, "a b"), (None, "a b"), (None, "only here"), (None, "only here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("name", F.lit("clash"))
    found = exact_copies(docs, block_chars=8, route=route).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == brute_force(rows)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in found}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
