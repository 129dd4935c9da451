"""Merkle manifests against a tree built with plain lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cadenza.llm.manifest import folded, leaf_digest, manifest, path_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place string, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def grown(leaves, fanout):
    """The top of a tree and each leaf's siblings, level by level."""
    below = [[i] for i in range(len(leaves))]
    siblings = [""] * len(leaves)
    while len(leaves) > 1:
        runs = [range(i, min(i + fanout, len(leaves))) for i in range(0, len(leaves), fanout)]
        for run in runs:
            for node in run:
                for i in below[node]:
                    siblings[i] += "".join(leaves[j] for j in run if j != node)
        below = [[i for node in run for i in below[node]] for run in runs]
        leaves = [digest(*(leaves[j] for j in run)) for run in runs]
    return leaves[0], siblings


def brute_force(rows, fanout):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [grown([leaf(r) for r in groups[name]], fanout) for name in names]
    root, upper = grown([top for top, _ in trees], fanout)
    return sorted(
        (
            (row[0], leaf(row), top, root, digest(own + above))
            for name, (top, paths), above in zip(names, trees, upper)
            for row, own in zip(groups[name], paths)
        ),
        key=repr,
    )


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_equals_plain_tree(spark, fanout):
    rows = [(i, "big" if i % 3 else f"s{i % 21}", "en", i, "Text é" * (i % 4), "x", "y", "z") for i in range(150)]
    rows += [(3, None, None, None, None, "x", None, "z"), (None, "", "en", 1, "", "x", "y", "z"), (None, "big", "de", 2, "a", None, "y", "z")]
    rows += [rows[5]] * 3
    found = manifest(spark.createDataFrame(rows, SCHEMA), keep=("doc_id", "path", "place"), fanout=fanout)
    assert found.columns == ["doc_id", "place", "leaf", "subroot", "root", "path"]
    checked = found.select("doc_id", "leaf", "subroot", "root", path_digest(), folded("leaf")).collect()
    assert all(r[5] == r.root for r in checked)
    assert sorted((tuple(r)[:5] for r in checked), key=repr) == brute_force(rows, fanout)


def test_an_altered_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, f"text {i}", "", "", "") for i in range(40)], SCHEMA)
    now = docs.withColumn("now", leaf_digest("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))))
    found = manifest(now, keep=("doc_id", "now")).where(folded("now") != F.col("root")).collect()
    assert [r.doc_id for r in found] == [7]


def test_fields_do_not_run_together(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", None), (None, "")], "x string, y string")
    assert rows.select(leaf_digest("x", "y")).distinct().count() == 6


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "t", "", "", "")], SCHEMA)
    row = manifest(one).first()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert manifest(one.limit(0)).collect() == []
