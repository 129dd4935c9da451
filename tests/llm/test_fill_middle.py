"""Fill-in-the-middle outputs against string slicing, and back again."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from cadenza.llm.fill_middle import fill_in_middle, restore_order

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text, seed, fim, spm):
    text = text or ""
    units = UNITS.findall(text)
    draws = sha(f"{seed}:{'' if doc_id is None else doc_id}")
    h = [int(draws[i : i + 8], 16) for i in (0, 8, 16, 24)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= fim:
        return len(units), "plain", None, None, text
    if h[3] % 100 < spm:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_equals_slicing_and_restores(spark):
    rng = random.Random(4)
    texts = ["", None, " ", "\n\n", "a", " a", "a ", "has <M> inside", "<P", "S>", "é\U0001f600 ü", "word " * 300_000]
    texts += ["".join(rng.choices("ab \n\té\U0001f600<>PSM", k=rng.randrange(60))) for _ in range(300)]
    rows = [(i, t, "old", i) for i, t in enumerate(texts)] + [(None, "no id here", "old", 1), (20, texts[20], "old", 2), (20, texts[20], "old", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, restored int")
    made = fill_in_middle(docs, seed=7, fim_percent=80, spm_percent=50)
    assert made.columns == ["doc_id", "text", "restored", "n_units", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
    found = sorted(map(tuple, made.drop("text", "restored").collect()), key=repr)
    wanted = [(i, *expected(i, t, 7, 80, 50)) for i, t, _, _ in rows]
    assert {w[2] for w in wanted} == {"plain", "spm", "psm"}
    assert found == sorted(((*w, sha(w[5])) for w in wanted), key=repr)
    back = restore_order(made)
    assert back.where(F.col("restored") != F.coalesce("text", F.lit(""))).count() == 0
    assert back.where(F.col("restored_sha256") != F.sha2("restored", 256)).count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert restore_order(fill_in_middle(docs)).collect() == []
