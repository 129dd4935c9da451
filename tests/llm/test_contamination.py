"""Benchmark phrases in documents against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cadenza.llm.contamination import benchmark_phrases, contamination, positional_index, rarest_terms, terms_close_together
from cadenza.llm.tables import text_key


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size):
    phrases = {}
    for item, text in items:
        words = split(text)
        for at in range(max(1, len(words) - size + 1) if words else 0):
            phrases.setdefault(tuple(words[at : at + size]), set()).add(str(item))
    out = []
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for phrase, names in phrases.items():
            for at in range(len(words) - len(phrase) + 1):
                if tuple(words[at : at + len(phrase)]) == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found |= names
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    words = ["the", "of", "Über", "x1", *(f"t{i}" for i in range(25))]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([2, 5, 6, 12])))) for i in range(15)] + [(20, None), (21, "--"), (3, "the the the")]
    rows = [(60, None), (61, "!"), (None, items[0][1]), (None, items[1][1]), (5, items[2][1]), (5, items[3][1])]
    for i in range(60):
        text = rng.choices(words, k=rng.choice([0, 3, 30]))
        for _ in range(rng.choice([0, 0, 1, 2])):
            text += re.split(" ", rng.choice(items)[1] or "") + rng.choices(words, k=2)
        rows.append((i + 100, rng.choice([" ", ", ", "\n-"]).join(text).upper() if i % 3 else " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("term", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(docs, benchmark, 5).collect()
    expected = brute_force(rows, items, 5)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == expected


def test_terms_close_together(spark):
    docs = spark.createDataFrame([(1, "a rare word and some odd thing"), (2, "odd a b c d e f g h rare"), (3, "rare")], "doc_id long, text string")
    docs = docs.withColumn("text_key", text_key())
    phrases = benchmark_phrases(spark.createDataFrame([(1, "rare odd")], "item_id long, text string"))
    counts = phrases.select(F.explode("terms").alias("term")).withColumn("n", F.lit(1))
    rarest = rarest_terms(phrases, counts)
    index = positional_index(docs, rarest.select("term"))
    assert [r.doc_id for r in terms_close_together(index, rarest, 5).collect()] == [1]


def near_by_brute_force(docs, items, size, within):
    """Items of which some phrase has its two rarest words close together, but no phrase as a whole."""
    counts = Counter(word for _, text in docs for word in split(text))
    exact = {key: found for key, _, _, found in ((i, *brute_force([row], items, size)[0][1:]) for i, row in enumerate(docs))}
    near = [set() for _ in docs]
    for item, text in items:
        words = split(text)
        for at in range(max(1, len(words) - size + 1) if words else 0):
            phrase = words[at : at + size]
            if len(phrase) < 2 or not all(counts[w] for w in phrase):
                continue
            first, second = (phrase[i] for i in sorted(range(len(phrase)), key=lambda i: (counts[phrase[i]], i))[:2])
            for row, (_, text) in enumerate(docs):
                own = split(text)
                places = [[i for i, w in enumerate(own) if w == term] for term in (first, second)]
                if first != second and any(abs(p - q) <= within for p in places[0] for q in places[1]):
                    near[row].add(str(item))
    return [sorted(found - set(exact[row])) for row, found in enumerate(near)]


def test_near_items_equal_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 6, 9])))) for i in range(12)] + [(12, "w1 w1"), (13, None)]
    docs = [(i, " ".join(rng.choices(words, k=40))) for i in range(40)] + [(40, None), (41, items[2][1]), (None, "w5 w6 w7 " + items[3][1])]
    # An interrupted copy of an item, made up for the test.
    docs.append((43, " so ".join(items[4][1].split())))
    found = contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 6, within=4
    )
    expected = near_by_brute_force(docs, items, 6, 4)
    assert {r.doc_id: r.near_items for r in found.collect()} == {doc_id: near for (doc_id, _), near in zip(docs, expected)}
    assert any(expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(none, items).collect() == []
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in contamination(docs, items).collect()] == [(2, 0, [])]
