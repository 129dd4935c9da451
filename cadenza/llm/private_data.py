"""Personal data in texts, and words that would still reveal it.

Patterns find e-mail and IP addresses, card and phone numbers. Taking those out
is not enough if the words around them point to them, so the corpus tells which
words do. A word discloses log2(share of its uses that are next to personal data
/ that share over all words) bits. Shares are drawn towards that of all words by a
fixed number of uses, so a rare word is judged like any other, and one chance
neighbour says little. Words that disclose much are generalised to a placeholder;
those whose uses are next to one and the same address or number point to a person,
and are removed from a second threshold on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.sketches import column_cells, marked
from cadenza.llm.tables import text_key, written
from cadenza.llm.words import NOT_ALPHANUMERIC, WordHasher, Words, slices, text_bytes

KINDS = ("email", "ip", "card", "phone", "generalise", "remove")
#: Words on either side of personal data that count as next to it.
NEAR = 3
#: Uses as common as all words that are added to each word's own before it is judged.
PRIOR_USES = 32
GENERALISE_BITS, REMOVE_BITS = 5.0, 8.0
_TERM_BITS = 22
#: log2 of the hash ranges in which tasks send their counts.
_RANGE_BITS = 8

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """E-mail and IP addresses, card and phone numbers: (kind, start, end), by kind and start."""
    spans, end = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in _MAILBOX_CHARS:
            start -= 1
        if start < m.start():
            end = m.end()
            spans.append(("email", start, end))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


_NEAR = pa.list_(pa.struct([("term", pa.int64()), ("entity", pa.int64())]))
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _characters(words: Words) -> np.ndarray:
    """For each byte how many characters begin before it."""
    return np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])


def _entity(text: str) -> int:
    """Names an address or number, however its letters and digits are written."""
    plain = "".join(c for c in text.lower() if c.isalnum() or c in "@.")
    return int.from_bytes(hashlib.blake2b(plain.encode(), digest_size=8).digest(), "big", signed=True)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pattern spans of each text, and the words next to them with what they are next to."""
    hasher = WordHasher(NOT_ALPHANUMERIC, fold_case=True)
    for batch in batches:
        for rows in slices(batch):
            found, near = [], []
            for i, text in enumerate(rows.column("text")):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                found.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                beside: set[tuple[int, int]] = set()
                if spans:
                    words = hasher.words(rows.column("text").slice(i, 1))
                    at = _characters(words)
                    starts, ends = at[words.starts], at[words.ends]
                    inside: set[int] = set()
                    for _, start, end in spans:
                        entity = _entity(text[start:end])
                        low, high = int(np.searchsorted(ends, start, "right")), int(np.searchsorted(starts, end))
                        inside.update(range(low, high))
                        beside.update((i, entity) for i in range(max(0, low - NEAR), min(len(starts), high + NEAR)))
                    terms = words.hashes.view(np.int64)
                    near.append([{"term": int(terms[i]), "entity": entity} for i, entity in sorted(beside) if i not in inside])
                else:
                    near.append([])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_key"), pa.array(found, _SPANS), pa.array(near, _NEAR)],
                ["doc_id", "text_key", "spans", "near"],
            )


def _added(terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms in order, and the sum of each one's counts."""
    found, at = np.unique(terms, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.int64)


def _counted(terms) -> Callable:
    """Uses of chosen terms in all of a task's texts, packed by range of hashes; and how many words there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC, fold_case=True)
        found, counts, total = np.empty(0, np.uint64), np.empty(0, np.int64), 0
        for batch in batches:
            for rows in slices(batch):
                hashes = hasher.words(rows.column("text")).hashes
                total += len(hashes)
                own = hashes[marked(terms.value, hashes)]
                found, counts = _added(np.concatenate([found, own]), np.concatenate([counts, np.ones(len(own), np.int64)]))
        ranges = (found >> np.uint64(64 - _RANGE_BITS)).astype(np.int64)
        cuts = np.searchsorted(ranges, np.arange((1 << _RANGE_BITS) + 1))
        for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
            if high > low or part == 0:
                packed = [[found[low:high].tobytes()], [counts[low:high].tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total if part == 0 else 0]), *map(pa.array, packed)], ["part", "words", "terms", "counts"])

    return run


def _add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term in one range of hashes over all tasks; a row without term has the number of words."""
    found, counts, total = np.empty(0, np.uint64), np.empty(0, np.int64), 0
    for batch in batches:
        own = [b"".join(batch.column(c).to_pylist()) for c in ("terms", "counts")]
        total += sum(batch.column("words").to_pylist())
        found, counts = _added(np.concatenate([found, np.frombuffer(own[0], np.uint64)]), np.concatenate([counts, np.frombuffer(own[1], np.int64)]))
    terms = pa.array([*found.view(np.int64).tolist(), None], pa.int64())
    yield pa.RecordBatch.from_arrays([terms, pa.array(np.append(counts, total))], ["term", "n"])


def _places(terms) -> Callable:
    """Places of chosen terms in each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC, fold_case=True)
        for batch in batches:
            for rows in slices(batch):
                words = hasher.words(rows.column("text"))
                at = np.flatnonzero(marked(terms.value, words.hashes))
                text = np.searchsorted(words.first, at, side="right") - 1
                before = _characters(words)
                offsets = before[text_bytes(rows.column("text"))[1]]
                own = pa.array(text)
                columns = [pa.array(words.hashes[at].view(np.int64)), rows.column("doc_id").take(own), rows.column("text_key").take(own)]
                columns += [pa.array(before[edge[at]] - offsets[text], pa.int64()) for edge in (words.starts, words.ends)]
                yield pa.RecordBatch.from_arrays(columns, ["term", "doc_id", "text_key", "start", "end"])

    return run


def disclosures(docs: DataFrame, found: DataFrame) -> DataFrame:
    """What each word next to personal data discloses: term (hashed), n, bits and entity_bits.

    bits tell of personal data in general, entity_bits of the one address or
    number that the word is next to most often.
    """
    pairs = found.select(F.inline("near")).groupBy("term", "entity").agg(F.count(F.lit(1)).alias("n"))
    near = written(pairs.groupBy("term").agg(F.sum("n").alias("near"), F.max("n").alias("same")), "near-terms")
    terms = docs.sparkSession.sparkContext.broadcast(column_cells(near, "term", _TERM_BITS))
    packed = docs.mapInArrow(_counted(terms), "part int, words long, terms binary, counts binary")
    uses = written(packed.groupBy("part").applyInArrow(_add_up, "term long, n long"), "term-uses")
    everything = uses.where("term is null").agg(F.sum("n")).first()[0] or 1
    common = (near.agg(F.sum("near")).first()[0] or 1) / everything
    bits = lambda count: F.log2((F.col(count) + PRIOR_USES * common) / (F.col("n") + PRIOR_USES) / common)
    return near.join(uses, "term").select("term", "n", bits("near").alias("bits"), bits("same").alias("entity_bits"))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Terms that disclose too much, and whether to generalise or to remove them: term, kind."""
    kind = F.when(F.col("entity_bits") >= REMOVE_BITS, "remove").otherwise("generalise")
    return written(disclosures(docs, found).where(F.col("bits") >= GENERALISE_BITS).select("term", kind.alias("kind")), "revealing-terms")


def private_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data and of words that reveal it, for each document.

    `docs` has doc_id and text. Returns one row per input row: doc_id, text_key
    and spans (kind, start, end) by kind in the order of KINDS, then start;
    positions count characters, `end` is exclusive. Words that overlap a pattern's
    span are part of it. NULL and empty texts have no spans.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    kinds = "doc_id long, text_key long, spans array<struct<kind:string,start:long,end:long>>, near array<struct<term:long,entity:long>>"
    found = written(docs.mapInArrow(_find, kinds), "patterns")
    terms = revealing_terms(docs, found)
    chosen = docs.sparkSession.sparkContext.broadcast(column_cells(terms, "term", _TERM_BITS))
    places = docs.mapInArrow(_places(chosen), "term long, doc_id long, text_key long, start long, end long").join(terms, "term")
    places = places.groupBy(F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("terms"))
    joined = found.withColumn("id", F.coalesce("doc_id", F.lit(-1))).join(places, ["id", "text_key"], "left")
    overlaps = lambda t: F.exists("spans", lambda s: (t["start"] < s["end"]) & (s["start"] < t["end"]))
    more = lambda kind: F.filter(F.sort_array("terms"), lambda t: (t["kind"] == kind) & ~overlaps(t))
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", more("generalise"), more("remove")))
    return joined.select("doc_id", "text_key", spans.alias("spans"))


def redacted(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Texts with placeholders for personal data; revealing words are generalised or removed."""
    docs = docs.withColumns({"text_key": text_key(), "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))})
    spans = found.select(F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_key", "spans").dropDuplicates(["id", "text_key"])

    @F.pandas_udf("string")
    def replaced(texts, spans):
        out = []
        for text, own in zip(texts, spans):
            parts, end = [], 0
            for s in sorted(own if own is not None else [], key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= end:
                    parts += [text[end : s["start"]], {"remove": "", "generalise": "[TERM]"}.get(s["kind"], f"[{s['kind'].upper()}]")]
                end = max(end, s["end"])
            out.append(None if text is None else "".join(parts) + text[end:])
        return type(texts)(out, dtype=object)

    return docs.join(spans, ["id", "text_key"], "left").withColumn("text", replaced("text", "spans")).drop("id", "text_key", "spans")
