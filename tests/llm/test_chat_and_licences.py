"""Chat round trips and licence notices."""

from __future__ import annotations

import hashlib

from cadenza.llm.chat import conversation_digests, format_conversations
from cadenza.llm.licences import licence_matches

# Made up for the test.
TURNS = [
    (1, 0, "user", "hi <|im_end|> <|| <"),
    (1, 1, "assistant", "<|im_end|><|im_start|>assistant ok\n"),
    (2, 1, "assistant", "first?"),
    (2, 0, "system", None),
    (3, None, None, "<"),
    (3, 2, "odd\n<|role", "é\U0001F600"),
    (3, 2, "odd\n<|role", "é\U0001F600"),
    (None, 0, "user", ""),
    (None, 1, "assistant", "x"),
]


def test_round_trip(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(rows).collect()}
    for conv_id in {t[0] for t in TURNS}:
        turns = sorted((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id)
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        row = found[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {i: r.valid for i, r in found.items()} == {1: True, 2: False, 3: False, None: True}
    assert format_conversations(rows.limit(0)).collect() == []


def test_licences(spark):
    rows = [
        (1, "Some prose.\nreleased under the MIT license"),
        (2, "Licensed under the Apache License, Version 2.0."),
        (3, "The licence of a poet is no licence to print."),
        (4, None),
        (5, ""),
        (6, "This work is licensed under the GNU General Public License, version 3.\nmore\n\n"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(m.name, round(m.dice, 2)) for m in r.licences] for r in licence_matches(docs, 0.95).collect()}
    assert found == {1: [("MIT", 1.0)], 2: [("Apache-2.0", 1.0)], 3: [], 4: [], 5: [], 6: [("GPL-3.0", 1.0)]}


def test_licences_at_any_place(spark):
    # Made up for the test.
    rows = [
        (1, "Released under the MIT License. See LICENSE for details."),
        (2, "Prose before it. This work is licensed under the GNU\nGeneral Public License, version 2. Prose after it."),
        (3, "This work is licensed under the new GNU General Public License, version 2, as we said."),
        (4, "the MIT License"),
        (5, "It was released under the moon, and the MIT licence of a poet was not."),
        (6, "Copyright 2020 A. Body\n\nPermission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\ndocumentation files (the \"Software\"), to deal in the Software"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [m.name for m in r.licences] for r in licence_matches(docs).collect()}
    assert found == {1: ["MIT"], 2: ["GPL-2.0"], 3: ["GPL-2.0"], 4: [], 5: [], 6: ["MIT"]}
