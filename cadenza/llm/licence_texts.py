"""Whole licence texts inside documents, by Dice coefficient over word bigrams.

A passage that is similar enough to a licence has a known number of its long words,
so most documents are ruled out by their words alone. Each licence also has some
anchors, bigrams that occur once in it and are long, thus rare elsewhere. An anchor
tells where the licence would start; the passage of the licence's length there is
compared with the whole licence, if enough anchors stand together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from functools import reduce
from importlib import resources
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.licences import word_pairs

#: Letters of a word that counts as long.
LONG_WORD = 7
PASSAGES = "array<struct<dice:double,name:string,start:int,n:int>>"


class Licence(NamedTuple):
    name: str
    pairs: list[str]
    #: Offset of each anchor in the licence.
    anchors: dict[str, int]
    #: Anchors that every matching passage holds at least.
    needed: int
    #: Long words, and how many of them every matching passage has at least.
    words: list[str]
    least_words: int


def shipped_texts() -> list[tuple[str, str]]:
    """Names and texts of the licences that come with this package."""
    files = resources.files("cadenza.llm").joinpath("licence_files").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt"))


def _long_words(pairs: Iterable[str], lacking: int) -> tuple[list[str], int]:
    """Long words of distinct bigrams, and how many of them are left at least if some bigrams are lacking."""
    own = [{w for w in pair.split(" ") if len(w) >= LONG_WORD} for pair in pairs]
    uses = Counter(w for words in own for w in words)
    left, least = sum(map(bool, own)) - lacking, 0
    for _, n in uses.most_common():
        if left <= 0:
            break
        left, least = left - n, least + 1
    return sorted(uses), least


def _licence(name: str, pairs: list[str], threshold: float) -> Licence:
    """A match shares threshold / (2 - threshold) of the distinct bigrams, so it may lack the rest."""
    counts = Counter(pairs)
    lacking = len(counts) - math.ceil(len(counts) * threshold / (2 - threshold) - 1e-9)
    once = sorted((p for p, n in counts.items() if n == 1), key=lambda p: (-len(p), p))
    chosen = set(once[: lacking + lacking // 2 + 1])
    if len(chosen) <= lacking:
        raise ValueError(f"the text of {name} repeats itself too much to be found at this threshold")
    return Licence(name, pairs, {p: at for at, p in enumerate(pairs) if p in chosen}, len(chosen) - lacking, *_long_words(counts, lacking))


def _constant(values, kind: str) -> Column:
    """An array that the optimizer folds into one literal."""
    return F.split(F.lit("|".join(map(str, values))), r"\|").cast(f"array<{kind}>")


def _passages(licence: Licence, pairs: Column, marks: Column, threshold: float) -> Column:
    """Passages like this licence; `marks` are the anchors of any licence in the text, in order."""
    names, offsets = _constant(licence.anchors, "string"), _constant(licence.anchors.values(), "int")
    whole, length = _constant(dict.fromkeys(licence.pairs), "string"), len(licence.pairs)
    own = F.transform(marks, lambda m: F.struct(m["at"].alias("at"), F.array_position(names, m["pair"]).cast("int").alias("anchor")))
    own = F.filter(own, lambda m: m["anchor"] > 0)

    def laid(own: Column) -> Column:
        """Starts given by anchors that open a stretch with as many anchors as a match needs."""
        dense = lambda m, i: F.get(own, i + (licence.needed - 1))["at"] - m["at"] < length
        starts = F.transform(F.filter(own, dense), lambda m: m["at"] - F.element_at(offsets, m["anchor"]))
        return F.array_distinct(F.transform(starts, lambda s: F.greatest(s, F.lit(0))))

    def compared(start: Column) -> Column:
        passage = F.array_distinct(F.slice(pairs, start + 1, F.lit(length)))
        dice = 2 * F.size(F.array_intersect(passage, whole)) / (F.size(passage) + F.size(whole))
        return F.struct(dice.alias("dice"), F.lit(licence.name).alias("name"), start.alias("start"), F.lit(length).alias("n"))

    starts = F.flatten(F.transform(F.array(own), laid))
    return F.filter(F.transform(starts, compared), lambda p: p["dice"] >= threshold).cast(PASSAGES)


def _best_of_overlapping(passages: Column) -> Column:
    """Leave out passages that share over half of the shorter one with a better one."""

    def beaten(p: Column, q: Column) -> Column:
        shared = F.least(p["start"] + p["n"], q["start"] + q["n"]) - F.greatest(p["start"], q["start"])
        rank = lambda m: F.struct(-m["dice"], m["name"], m["start"])
        return (2 * shared > F.least(p["n"], q["n"])) & (rank(q) < rank(p))

    return F.filter(passages, lambda p: ~F.exists(passages, lambda q: beaten(p, q)))


def _worded_like(known: list[Licence], text: Column) -> Column:
    """Whether a text has enough long words of any licence."""
    every = _constant(sorted({w for licence in known for w in licence.words}), "string")
    own = F.array_intersect(F.split(F.lower(text), "[^a-z0-9]+"), every)
    enough = lambda own: reduce(or_, (F.size(F.array_intersect(_constant(t.words, "string"), own)) >= t.least_words for t in known), F.lit(False))
    return F.transform(F.array(own), enough)[0]


def licence_texts(docs: DataFrame, threshold: float = 0.8, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add `licence_texts`: the whole licences that each text holds, in order.

    `docs` has text; `texts` are names and texts of licences, by default those of
    this package. Each entry has name, dice, start (words before it) and n_words of
    the licence. Line breaks, punctuation, comment marks and case do not matter,
    and names may be filled in. Of related licences the most similar one counts.
    NULL and empty texts, and those without a licence, have an empty list; a
    column of this name is replaced.
    """
    known = docs.sparkSession.createDataFrame(shipped_texts() if texts is None else texts, "name string, text string")
    known = [_licence(r.name, r.pairs, threshold) for r in known.select("name", word_pairs(F.col("text")).alias("pairs")).collect()]
    anchors = sorted({pair for licence in known for pair in licence.anchors})
    least = min((licence.needed for licence in known), default=1)

    def found(pairs: Column) -> Column:
        marks = F.filter(F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), i.alias("at"))), lambda m: m["pair"].isin(anchors))
        each = lambda marks: F.flatten(F.array(F.array().cast(PASSAGES), *(_passages(licence, pairs, marks, threshold) for licence in known)))
        passages = F.flatten(F.transform(F.array(marks), each))
        best = F.flatten(F.transform(F.array(passages), _best_of_overlapping))
        return F.when(F.size(F.filter(pairs, lambda p: p.isin(anchors))) >= least, best)

    entry = lambda p: F.struct(p["name"].alias("name"), p["dice"].alias("dice"), p["start"].alias("start"), (p["n"] + 1).alias("n_words"))
    in_order = lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0)
    held = F.when(_worded_like(known, F.col("text")), F.transform(F.array(word_pairs(F.col("text"))), found)[0])
    held = F.transform(F.array_sort(F.coalesce(held, F.array().cast(PASSAGES)), in_order), entry)
    return docs.withColumn("licence_texts", held)
