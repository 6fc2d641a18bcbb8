"""Fingerprints: edited texts, estimates against exact similarity, odd rows."""

from __future__ import annotations

import hashlib
import random

from coinframe.llm.fingerprints import fingerprint_documents, with_next


def jaccard(a: str, b: str) -> float:
    x, y = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := t.split()) else set() for t in (a, b))
    return len(x & y) / len(x | y) if x | y else 1.0


def test_edits_and_estimates(spark):
    rng = random.Random(2)
    base = [f"é{rng.randint(0, 10**6)}" for _ in range(400)]
    rows = []
    for i in range(120):
        words = list(base) if i % 3 else [str(rng.random()) for _ in range(rng.randint(1, 300))]
        for _ in range(i % 40):
            words[rng.randrange(len(words))] = str(i)
        rows.append((i * i * 7 - 50, " ".join(words)))
    rows += [(10**6, ""), (10**6 + 1, None), (10**6 + 2, "one"), (10**6 + 2, "one"), (10**7, "y " * 5000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, own int").repartition(5)
    got = sorted(fingerprint_documents(docs).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    errors, prints = [], {}
    for i, r in enumerate(got):
        text, after = rows[i][1] or "", rows[(i + 1) % len(rows)][1] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint and len(r.fingerprint) == (256 if text else 0)
        errors += [abs(r.near_edited - jaccard(text, edited)), abs(r.near_next - jaccard(text, after))]
    assert sum(errors) / len(errors) < 0.03 and max(errors) < 0.25


def test_small_tables(spark):
    make = lambda rows: fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert make([]) == []
    assert [r.near_next for r in make([(3, "a b c")])] == [1.0]
    assert len(make([(None, "a"), (None, None), (1, "b")])) == 3


def test_next_of_large_ids(spark):
    ids = sorted(random.Random(5).sample(range(2**62, 2**63), 200) + [2**60 + i for i in range(50)])
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in with_next(docs, ["text"]).collect()}
    assert got == {i: str(after) for i, after in zip(ids, ids[1:] + ids[:1], strict=True)}
