"""Near-copy groups against a brute-force join of all pairs."""

from __future__ import annotations

import random
import re

from coinframe.llm import similar_texts
from coinframe.llm.similar_texts import group_similar

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text in rows:
        w = WORD.findall((text or "").translate(lower))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    last = float("inf")
    least = {}
    for g, (doc, _) in zip(group, rows, strict=True):
        least[g] = min(least.get(g, last), last if doc is None else doc)
    return sorted(((doc, len(s), None if least[g] == last else least[g]) for g, s, (doc, _) in zip(group, sets, rows, strict=True)), key=repr)


def made_up_rows():
    """Chains of small edits, exact copies, texts sharing a passage, and odd rows."""
    rng = random.Random(11)
    word = lambda: rng.choice(["Ab", "cd", "é"]) + str(rng.randint(0, 900))
    common = [word() for _ in range(30)]
    rows = [(None, None), (None, "alone here"), (1, ""), (2, " \n"), (2, "One two"), (3, "one TWO"), (4, "one two x")]
    doc = 1000
    for _ in range(25):
        text = common * rng.randint(0, 1) + [word() for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 12)):
            doc -= 1
            rows.append((doc, " ".join(text)))
            text = list(text)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = word()
    return [*rows, rows[-1], (5, "y " * 2000)]


def test_equals_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, owner int").repartition(3)
    assert sorted((tuple(r) for r in group_similar(docs).collect()), key=repr) == brute_force(rows)
    monkeypatch.setattr(similar_texts, "BLOCK_TOKENS", 300)  # groups in several blocks
    monkeypatch.setattr(similar_texts, "OWNERS_SENT", 2)
    assert sorted((tuple(r) for r in group_similar(docs).collect()), key=repr) == brute_force(rows)


def test_empty_table(spark):
    assert group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
