"""Token ids against the tokenizer library applied to each whole text, and back again."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from cadenza.llm import byte_pairs
from cadenza.llm.byte_pairs import SPLIT_PATTERN, decode, encode, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_equals_the_library(spark, ranks):
    rng = random.Random(3)
    parts = ["don't", "we'll", "'s", "'", "''s", " ", "  ", "\n", "\t", " ", "　", " ", " ", "\x85", "\x1c", "\x0b", "x1", "42", "é", "ü", "Ⅷ", "(a)", "a.b", "...", "<|endoftext|>", "\U0001f600", "word", " The"]
    texts = ["", None, " ", "a ", "a  ", "  a"] + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)]
    texts.append(" ".join(rng.choices(parts, k=400_000)))
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "a ", 1), (3, "a ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5).cache()
    library = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = decode(encode(docs, ranks), ranks).collect()
    wanted = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows]
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in found), key=repr) == sorted(wanted, key=repr)


def test_slices_are_cut_by_size(ranks, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(byte_pairs, "SLICE_BYTES", 10)
    texts = ["abc", "", "defgh", "i", "x" * 50, "yz", "", "0123456789", "last"]
    batches = [pa.record_batch({"text": texts[:4]}), pa.record_batch({"text": texts[4:]})]
    cut = [t.column("text").to_pylist() for t in byte_pairs._text_slices(iter(batches))]
    assert sum(cut, []) == texts
    assert all(sum(map(len, part[:-1])) < 10 for part in cut) and len(cut) == 3


def test_equal_slices_and_empty_tables(spark, ranks):
    same = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    found = encode(same.union(same).union(same), ranks).collect()
    assert len(found) == 3 and len({tuple(r.ids) for r in found}) == 1
    assert decode(encode(same.limit(0), ranks), ranks).collect() == []


def test_decodes_parts_of_characters_and_missing_ids(spark, ranks):
    euro = [ranks[bytes([b])] for b in "€".encode()]
    rows = spark.createDataFrame([(1, euro[:2]), (2, []), (3, None), (4, euro)], "doc_id long, ids array<int>")
    assert [bytes(r.decoded) for r in decode(rows, ranks).orderBy("doc_id").collect()] == ["€".encode()[:2], b"", b"", "€".encode()]
