"""Whole licence texts in documents, against every passage compared in plain Python."""

from __future__ import annotations

import random
import re

from cadenza.llm.licence_texts import licence_texts, shipped_texts

LICENCES = dict(shipped_texts())


def pairs(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return list(zip(words, words[1:]))


def likest(text, name):
    """Highest Dice coefficient of the licence with any passage of its length."""
    own, template = pairs(text), pairs(LICENCES[name])
    wanted, best = set(template), 0.0
    for start in range(max(1, len(own) - len(template) + 1)):
        passage = set(own[start : start + len(template)])
        best = max(best, 2 * len(passage & wanted) / (len(passage) + len(wanted)))
    return best


def named(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, licence_texts int, pair string")
    return {r.doc_id: r.licence_texts for r in licence_texts(docs).collect()}


def test_whole_texts_are_found_wherever_they_stand(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choices(["the", "of", "software", "a", "copy", "song", "is", "provided", "by"], k=n))
    commented = "\n".join(f" * {line}" for line in LICENCES["MIT"].splitlines())
    # Made up for the test: a licence with every fourth word changed is another text.
    changed = " ".join(w if i % 4 else f"x{i}" for i, w in enumerate(LICENCES["ISC"].split()))
    named_holder = LICENCES["BSD-3-Clause"].replace("the copyright holder nor", "Example Body of Somewhere nor")
    rows = {
        1: f"/*\n * Copyright 2020 A. Body\n{commented}\n */\n{prose(300)}",
        2: f"{prose(50)}\n{named_holder}\n{prose(20)}",
        3: LICENCES["BSD-2-Clause"],
        4: changed,
        5: f"{LICENCES['ISC']}\n\n{prose(40)}\n{LICENCES['MIT'].upper()}",
        6: LICENCES["MIT"][:400],
        7: prose(2000),
    }
    found = named(spark, [(i, text, 0, "x") for i, text in rows.items()] + [(8, None, 0, "x"), (9, "", 0, "x"), (10, "MIT", None, None)])
    names = {i: [m.name for m in held] for i, held in found.items()}
    assert names == {1: ["MIT"], 2: ["BSD-3-Clause"], 3: ["BSD-2-Clause"], 4: [], 5: ["ISC", "MIT"], 6: [], 7: [], 8: [], 9: [], 10: []}
    short = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"]
    for i, text in rows.items():
        best = {name: likest(text, name) for name in short}
        assert all(best[name] < 0.8 for name in short) == (not found[i])
        assert all(best[m.name] - 0.02 <= m.dice <= best[m.name] for m in found[i])
    assert found[5][1].start == len(re.findall("[a-z0-9]+", f"{LICENCES['ISC']} ".lower())) + 40


def test_every_shipped_licence_is_told_from_its_relatives(spark):
    names = sorted(LICENCES)
    found = named(spark, [(i, f"Some words before it.\n{LICENCES[name]}\nAnd after.", 0, "x") for i, name in enumerate(names)])
    assert [[m.name for m in found[i]] for i in range(len(names))] == [[name] for name in names]
    assert all(m.dice == 1.0 and m.start == 4 for held in found.values() for m in held)


def test_own_licences_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "all songs may be sung by anyone at any time"), (1, "all songs may be sung by anyone at any time")], "doc_id long, text string")
    own = [("Song", "Songs may be sung by anyone at any time")]
    assert [[m.name for m in r.licence_texts] for r in licence_texts(docs, texts=own).collect()] == [["Song"], ["Song"]]
    assert [r.licence_texts for r in licence_texts(docs, texts=[]).collect()] == [[], []]
    assert licence_texts(docs.limit(0)).collect() == []
