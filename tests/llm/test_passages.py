"""Passage removal against a brute-force version."""

from __future__ import annotations

import random
import re

from coinframe.llm.passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size):
    words = [WORD.findall(text or "") for _, text in rows]
    first = {}
    for (doc, _), w in zip(rows, words, strict=True):
        for i in range(len(w) - size + 1):
            key = tuple(w[i:i + size])
            first[key] = min(first.get(key, float("inf")), float("inf") if doc is None else doc)
    out = []
    for (doc, _), w in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(w) - size + 1):
            if first[tuple(w[i:i + size])] < (float("inf") if doc is None else doc):
                gone.update(range(i, i + size))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def made_up_rows():
    """Random word rows with shared passages, nulls, blanks, repeated ids and rows."""
    rng = random.Random(3)
    passages = [[rng.choice("abcdefgé") * rng.randint(1, 3) for _ in range(rng.randint(3, 12))] for _ in range(6)]
    rows = [(None, "a b c d e f"), (5, None), (5, ""), (6, "  \t\n "), (7, "one"), (7, "one")]
    for doc in range(60):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(passages) if rng.random() < 0.5 else [rng.choice("uvwxyz") for _ in range(rng.randint(1, 6))]
        rows.append((doc // 2 if doc > 50 else 100 - doc, rng.choice([" ", "\n", " \t "]).join(words)))
    return [*rows, rows[-1], (3, "x " * 3000)]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, places string").repartition(3)
    for size in (1, 4, 13):
        got = [tuple(r) for r in remove_repeated_passages(docs, size).collect()]
        assert sorted(got, key=repr) == brute_force(rows, size)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
