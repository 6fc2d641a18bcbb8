"""Ranked search: results against scoring every document, blocks passed over, odd rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np

from coinframe.llm import ranked_search
from coinframe.llm.posting_blocks import Query, Search
from coinframe.llm.ranked_search import benchmark_matches, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_scoring_all(docs: list, items: list, top: int = 50) -> list:
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    documents, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * having[t] + 1))) for t in set(TERM.findall((text or "").translate(LOWER)))}
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * documents // max(length, 1)
            scores.append((-sum(w * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if t in c), i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0 and x[1] is not None)[:top])]
    return out


def test_results_equal_scoring_every_document(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
        assert sorted(tuple(r) for r in benchmark_matches(spark, folder).collect()) == sorted(by_scoring_all(docs, items))


def test_blocks_are_passed_over_without_losing_results():
    """Documents of ten subjects, each with words of its own, in many segments."""
    rng = np.random.default_rng(5)
    terms, top = 100, 10
    subject = rng.integers(0, 10, 4000)
    own = np.arange(terms) // 10 == subject[:, None]
    impacts = np.where(rng.random((4000, terms)) < np.where(own, 0.5, 0.05), np.where(own, 900_000, 100_000) + rng.integers(0, 100_000, (4000, terms)), 0).astype(np.int32)
    weights = np.sort(rng.integers(1, 9000, terms))[::-1].astype(np.float64)
    queries = [Query(q, weights[q]) for q in (np.sort(rng.choice(np.arange(10 * s, 10 * s + 10), 6, replace=False)) for s in range(10))]
    queries.append(Query(np.zeros(0, dtype=np.int64), np.zeros(0)))
    search = Search(queries, terms, top)
    ids = rng.permutation(4000)
    for at in range(0, 4000, 500):
        search.segment(ids[at:at + 500], impacts[at:at + 500])
    for k, q in enumerate(queries):
        scores = impacts[:, q.terms].astype(np.int64) @ q.weights.astype(np.int64)
        want = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist(), strict=True) if s)[:top]
        assert [(-int(s), int(i)) for s, i in zip(search.scores[k], search.ids[k], strict=True)] == want
    assert search.passed_over > search.scored


def test_odd_rows(spark, monkeypatch):
    docs = [(1, None), (2, ""), (3, "?!"), (4, "Äpfel und birnen"), (5, "äpfel"), (6, "UND Und und"), (6, "UND Und und"), (None, "birnen"), (7, "x " * 50_000 + "birnen"), (-9, "und")]
    items = [(1, "Und birnen"), (1, "Und birnen"), (2, None), (3, "…"), (4, "unknown"), (None, "äpfel"), (5, "Äpfel BIRNEN"), (6, "x")]
    frames = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, score string"), spark.createDataFrame([(*r, 0) for r in items], "item_id int, text string, rank int")

    def key(r):
        return (r[0] or 0, *r[1:])

    want = sorted(by_scoring_all(docs, [items[0], *items[2:]]), key=key)
    assert sorted((tuple(r) for r in rank_documents(*frames).collect()), key=key) == want
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 2)
    assert sorted((tuple(r) for r in rank_documents(*frames).collect()), key=key) == want
    assert rank_documents(frames[0].limit(0), frames[1]).count() == rank_documents(frames[0], frames[1].limit(0)).count() == 0
