"""Personal data against the plain patterns; addresses and numbers are made up."""

from __future__ import annotations

import math
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from cadenza.llm.private_data import _find, disclosures, pattern_spans, private_data, redacted
from cadenza.llm.words import NOT_ALPHANUMERIC, WordHasher


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m)]


def test_patterns_equal_the_plain_ones():
    rng = random.Random(6)
    pieces = ["a", "é", "@", ".", "-", " ", "+1", "4", "12", "255", "256", "0007", "b.c", "x@y.de", "1.2.3.4", "(555) ", "4111 1111 1111 1111", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(14)))
        assert pattern_spans(text) == plain_spans(text), text


def test_revealing_words(spark):
    rng = random.Random(7)
    filler = [f"w{i}" for i in range(50)]
    rows = [(1000, None), (1001, ""), (None, "é call +1 555 123 4567")]
    for i in range(300):
        words = rng.choices(filler, k=200)
        if i % 20 == 0:
            words[50:52] = ["Mailbox", f"me{i}@example.com,"]
        rows.append((i, "ü " + " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("clash"))
    found = {r.doc_id: r.spans for r in private_data(docs).collect()}
    texts = dict(rows)
    assert len(found) == len(rows) and found[1000] == found[1001] == []
    assert [(s.kind, texts[None][s.start : s.end]) for s in found[None]] == [("phone", "+1 555 123 4567")]
    assert [texts[40][s.start : s.end] for s in found[40]] == ["me40@example.com", "Mailbox"]
    assert found[41] == []
    clean = {r.doc_id: r.text for r in redacted(docs.drop("spans"), private_data(docs)).collect()}
    assert "[EMAIL]," in clean[40] and "Mailbox" not in clean[40] and clean[41] == texts[41] and clean[1000] is None
    assert private_data(docs.limit(0)).collect() == []


def test_rare_words_are_judged_by_all_their_uses(spark):
    """Names are made up. Bits are those of plain counting, however few uses a word has."""
    rng = random.Random(2)
    filler = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(filler, k=300)) for _ in range(100)]
    texts += ["once Orla orla@example.com x1 x2 x3", *(f"y{i} Ines +49 170 1234567 z{i}" for i in range(9)), "far from all Ines"]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "doc_id long, text_key long, text string").repartition(4)
    found = docs.mapInArrow(_find, "doc_id long, text_key long, spans array<struct<kind:string,start:long,end:long>>, near array<struct<term:long,entity:long>>").cache()
    names = WordHasher(NOT_ALPHANUMERIC, fold_case=True).words(pa.array(["orla ines"])).hashes.view("int64").tolist()
    judged = {r.term: r for r in disclosures(docs, found).collect()}
    words = [w for t in texts for w in re.findall("[A-Za-z0-9]+", t)]
    near = found.select(F.sum(F.size("near"))).first()[0]
    common = near / len(words)
    for name, beside, uses in zip(names, (1, 9), (2, 10)):
        expected = math.log2((beside + 32 * common) / (uses + 32) / common)
        assert judged[name].n == uses and abs(judged[name].bits - expected) < 1e-9 and judged[name].entity_bits == judged[name].bits
    assert judged[names[1]].bits > 5 > judged[names[0]].bits > 0
