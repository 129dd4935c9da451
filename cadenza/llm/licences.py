"""Licence texts in documents, by Dice coefficient over word bigrams.

A passage (a line, a whole document, or as many words as a template has, at any
place) matches a licence template if 2 * shared / (own + template) bigrams
reaches the threshold. That bounds the
passage's size from both sides, so most templates are ruled out by size alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices by which texts commonly state their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: Sentences of whole licence texts that related licences do not share.
SENTENCES = {
    "Apache-2.0": '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.',
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "GPL-3.0": "We, the Free Software Foundation, use the GNU General Public License for most of our software; it applies also to any other work released this way by its authors.",
    "GPL-2.0": "Some other Free Software Foundation software is covered by the GNU Lesser General Public License instead.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
}
TEMPLATES = [*NOTICES.items(), *SENTENCES.items()]


def word_pairs(text: Column) -> Column:
    """Pairs of neighbouring words in order, in lower case and without punctuation."""
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")
    neighbours = lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    # The text is split once, as the words are an element here.
    return F.filter(F.transform(F.array(words), neighbours)[0], lambda p: p.isNotNull())


def bigrams(text: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(word_pairs(text))


def _passages_like(templates: list[list[str]], pairs: Column) -> Column:
    """Bigrams of the passages that a template would cover if laid on a pair that it shares with the text."""
    places = [(pair, at, len(t)) for t in templates for at, pair in enumerate(t)]
    shared = F.filter(F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), i.alias("at"))), lambda m: m["pair"].isin(sorted({p[0] for p in places})))
    laid = lambda m: F.array(*(F.when(m["pair"] == pair, F.struct((m["at"] - at).alias("at"), F.lit(n).alias("n"))) for pair, at, n in places))
    laid = F.array_distinct(F.filter(F.flatten(F.transform(shared, laid)), lambda w: w.isNotNull()))
    inside = lambda w: F.slice(pairs, F.greatest(w["at"], F.lit(0)) + 1, w["n"] + F.least(w["at"], F.lit(0)))
    return F.transform(laid, lambda w: F.array_distinct(inside(w)))


def _telling_pairs(pairs: list[str], threshold: float) -> list[str]:
    """Bigrams of a template of which every matching passage has one.

    A match shares threshold / (2 - threshold) of the template's bigrams, so it
    lacks fewer than are returned. Long ones are the rarest in other texts.
    """
    lacking = len(pairs) - math.ceil(len(pairs) * threshold / (2 - threshold) - 1e-9)
    return sorted(pairs, key=lambda p: (-len(p), p))[: lacking + 1]


def licence_matches(
    docs: DataFrame, threshold: float = 0.8, templates: list[tuple[str, str]] = TEMPLATES, beside: Sequence[str] = ()
) -> DataFrame:
    """Licences that each document states, in a line, as its whole text or at any place.

    `docs` has doc_id and text. A passage states the licence it is most like. One
    within a line or across lines states none if it is as much like another one,
    since it may end before the word that tells them apart.
    Returns one row per input row: doc_id and licences (names with their best Dice
    coefficients, sorted by name), then the columns of `docs` named in `beside`.
    Texts that are NULL, empty or match nothing have an empty list.
    """
    known = docs.sparkSession.createDataFrame(templates, "name string, template string")
    known = known.select("name", bigrams(F.col("template")).alias("pairs"), word_pairs(F.col("template")).alias("in_order")).collect()
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    telling = sorted({p for t in known for p in _telling_pairs(t.pairs, threshold)})
    pattern = "(?i)(?:" + "|".join(p.replace(" ", "[^a-zA-Z0-9]+") for p in telling) + ")"
    passages = F.filter(F.concat(F.split("text", "\n"), F.array("text")), lambda p: p.rlike(pattern))

    def dice(pairs: Column, t) -> Column:
        shared = F.size(F.array_intersect(pairs, F.array(*map(F.lit, t.pairs))))
        fits = F.size(pairs).between(low * len(t.pairs), high * len(t.pairs))
        return F.when(fits, 2 * shared / (F.size(pairs) + len(t.pairs)))

    likeness = lambda pairs: F.sort_array(F.array(*(F.struct(dice(pairs, t).alias("dice"), F.lit(t.name).alias("name")) for t in known)), asc=False)
    found = F.transform(F.transform(F.transform(passages, bigrams), likeness), lambda m: m[0])
    anywhere = F.transform(F.array(word_pairs(F.col("text"))), lambda pairs: _passages_like([t.in_order for t in known], pairs))[0]
    clear = lambda m: F.coalesce(F.get(m, F.lit(0))["dice"] > F.get(m, F.lit(1))["dice"], F.lit(True))
    anywhere = F.transform(F.filter(F.transform(anywhere, likeness), clear), lambda m: m[0])
    found = F.filter(F.concat(found, anywhere), lambda m: m["dice"] >= threshold)
    found = F.array_sort(F.array_distinct(F.transform(found, lambda m: F.struct(m["name"].alias("name"), m["dice"].alias("dice")))))
    last_of_name = lambda f: F.filter(f, lambda m, i: ~F.get(f, i + 1)["name"].eqNullSafe(m["name"]))
    found = F.transform(F.array(found), last_of_name)[0]
    none = F.array().cast("array<struct<name:string,dice:double>>")
    return docs.select("doc_id", F.when(F.col("text").rlike(pattern), found).otherwise(none).alias("licences"), *beside)
