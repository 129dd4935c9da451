"""Mix documents of several domains to target shares of words.

A document belongs to each domain in part: a classifier learned from labelled
documents gives the parts. Every document gets a rate, the number of times it is
to be used on average. Rates start at one and follow the projected gradient of
the squared distance between the domains' expected words and their targets.

All documents move by the same few numbers in each step, weighted by their own
parts. So the steps taken are the whole state: tasks repeat them for any document
and no table of rates is rewritten between steps.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.classifier import FITTED_TEXTS, TextClassifier
from cadenza.llm.tables import text_key, written


def _rate(steps: list[np.ndarray], least: float) -> Column:
    """Rate of a document with these `domains` after the steps."""
    if not steps:
        return F.lit(1.0)
    moved = lambda step: F.aggregate(F.zip_with("domains", step, lambda part, s: part * s), F.lit(0.0), lambda a, x: a + x)
    known = F.array(*(F.array(*map(F.lit, step.tolist())) for step in steps))
    return F.aggregate(known, F.lit(1.0), lambda rate, step: F.greatest(F.lit(float(least)), rate - moved(step)))


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0, close: float = 1e-3, most: int = FITTED_TEXTS
) -> DataFrame:
    """Add `domains` (parts in order of the sorted domain names) and `rate`.

    `docs` has doc_id and text, `labelled` doc_id and label (a domain);
    `targets` gives the wanted share of words of each domain, 0 if missing.
    With `least` 0 the total of words stays; otherwise it grows as far as needed
    for rates of `least` and more. Steps end when all shares are within `close`
    of the total, or get no closer; a warning then says how far off they are, as
    it does for wanted domains without labelled documents. NULL and empty texts
    have no words, yet a rate. An empty table stays empty. Without labelled
    documents there are no domains, and every rate is 1.
    """
    docs = docs.drop("domains", "rate")
    if docs.isEmpty():
        return docs.withColumns({"domains": F.array().cast("array<double>"), "rate": F.lit(None).cast("double")})
    model = TextClassifier.fitted(docs, labelled, most)
    if model is None:
        return docs.withColumns({"domains": F.array().cast("array<double>"), "rate": F.lit(1.0)})
    unknown = sorted(domain for domain, part in targets.items() if part > 0 and domain not in model.classes)
    if unknown:
        warnings.warn(f"no labelled documents of the wanted domains {unknown}; the others share their part", stacklevel=2)
    placed = model.probabilities(docs, "domains")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))
    # Each text is scored once; the steps then read two columns of what was written.
    known = written(placed.withColumn("mixing_words", words), "domain-parts")
    expected = [F.sum(F.col("mixing_words") * F.col("rate") * F.col("domains")[k]) for k in range(len(model.classes))]
    total = lambda steps: np.array(known.withColumn("rate", _rate(steps, least)).agg(*expected).first(), float)
    mass = total([])
    share = np.array([targets.get(c, 0.0) for c in model.classes])
    share = share / max(share.sum(), 1e-12)
    wanted = share * max([mass.sum(), *(least * m / s for m, s in zip(mass, share) if s > 0 and least > 0)])
    steps: list[np.ndarray] = []
    now, best = mass, np.inf
    while (far := np.abs(now - wanted).max() / max(wanted.sum(), 1)) > close and far < 0.99 * best:
        best = far
        steps.append((now - wanted) / np.maximum(mass, 1))
        now = total(steps)
    if far > close:
        warnings.warn(f"the shares of words are up to {far:.1%} off their targets", stacklevel=2)
    return known.withColumn("rate", _rate(steps, least)).drop("mixing_words")


def mixed(rated: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat or leave out rows so that each occurs `rate` times on average."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", text_key()), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("rate") + draw).cast("int")
    return rated.select(F.struct("*").alias("row"), F.explode(F.array_repeat(F.lit(1), times))).select("row.*")
