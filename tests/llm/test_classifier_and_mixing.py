"""Held-out accuracy of the classifier, and word shares after mixing."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cadenza.llm.mixing import mixed, mixing_rates
from cadenza.llm.quality import quality_scores

DOMAINS = {"a": ["sol", "luna", "mar", "tierra"], "b": ["bread", "water", "stone", "wood"], "c": ["eins", "zwei", "drei", "vier"]}


def made_up_texts(n):
    rng = random.Random(3)
    rows = [(n + 1, None, "b", 1, 0), (n + 2, "", "b", 1, 0)]
    for i in range(n):
        domain = rng.choices(list(DOMAINS), [6, 3, 1])[0]
        good = rng.random() < 0.6
        words = rng.choices(DOMAINS[domain], k=rng.choice([5, 20, 60]))
        rows.append((i, " ".join(w if good else w + rng.choice(["##", "$$"]) for w in words), domain, int(good), 0))
    return rows


def test_quality_on_held_out_rows(spark):
    rows = made_up_texts(600)
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, good int, score int")
    labelled = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "good as label")
    found = quality_scores(docs, labelled).collect()
    held_out = [r for r in found if r.doc_id % 2 and r.doc_id < 600]
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.5) == r.good for r in held_out) > 0.95 * len(held_out)
    assert quality_scores(docs.limit(0), labelled).collect() == []


def test_words_match_targets(spark):
    docs = spark.createDataFrame(made_up_texts(600), "doc_id long, text string, domain string, good int, rate int")
    labelled = docs.selectExpr("doc_id", "domain as label")
    targets = {"a": 0.2, "b": 0.3, "c": 0.5}
    for least in (0.0, 1.0):
        rated = mixing_rates(docs, labelled, targets, least=least)
        rows = rated.collect()
        words = {d: sum(r.rate * len((r.text or "").split()) for r in rows if r.domain == d) for d in DOMAINS}
        assert all(abs(words[d] / sum(words.values()) - targets[d]) < 0.05 for d in DOMAINS)
        assert min(r.rate for r in rows) >= least
        assert abs(mixed(rated).count() - sum(r.rate for r in rows)) < 60
    assert mixed(mixing_rates(docs.limit(0), labelled, targets)).collect() == []


def test_without_labels_and_for_unknown_domains(spark):
    docs = spark.createDataFrame([(1, "ein Text"), (2, "a text"), (3, None)], "doc_id long, text string")
    labelled = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, label string")
    assert {r.score for r in quality_scores(docs, labelled.limit(0).select("doc_id", F.lit(1).alias("label"))).collect()} == {0.5}
    assert {r.rate for r in mixing_rates(docs, labelled.limit(0), {"a": 1.0}).collect()} == {1.0}
    with pytest.warns(UserWarning, match="zz"):
        mixing_rates(docs, labelled, {"a": 0.25, "b": 0.25, "zz": 0.5})
