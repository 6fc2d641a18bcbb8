"""Removal of repeated byte strings against a brute-force version."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from coinframe.llm.byte_repeats import remove_repeated_bytes


def brute_force(rows, size):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for (doc, _), t in zip(rows, texts, strict=True):
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("size", "gram"), [(20, 6), (200, 24)])
def test_equals_brute_force(spark, size, gram):
    rng = random.Random(size)
    text = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared = [text(rng.randint(size // 2, 3 * size)) for _ in range(8)]
    rows = [(None, shared[0]), (4, None), (4, ""), (5, "z" * size), (5, "y" * 3000), (5, "ab" * 700)]
    for doc in range(60):
        rows.append((doc, "".join(rng.choice(shared) if rng.random() < 0.4 else text(rng.randint(1, size)) for _ in range(rng.randint(0, 8)))))
    rows.append(rows[-1])
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, tag int").repartition(3)
    got = sorted(((*r[:4], bytes(r[4])) for r in remove_repeated_bytes(docs, size, gram).collect()), key=repr)
    assert got == brute_force(rows, size)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
