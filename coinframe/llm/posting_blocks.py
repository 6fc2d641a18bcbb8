"""Posting lists in blocks of similar documents, searched exactly for the best documents of each query.

The list of a term holds the documents that contain it, grouped around some of them
by likeness. For each block the largest impact of every term is kept. A query takes
its terms from the heaviest on and meets each document in the list of the first of
them that the document contains. What the kept impacts allow at most is then a bound
for the scores of a whole block; only blocks that cannot reach the query's results
are passed over.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 8  # documents around each pivot, on average
NONE = np.zeros(0, dtype=np.int64)


class Query(NamedTuple):
    """Terms of a query from the heaviest on, and their weights."""

    terms: np.ndarray
    weights: np.ndarray


class Blocks(NamedTuple):
    """A term's documents block by block, where each block begins, and its largest impact of each of the term's ``partners``."""

    docs: np.ndarray
    start: np.ndarray
    largest: np.ndarray


def partners(queries: list[Query], terms: int) -> list[np.ndarray]:
    """For each term, itself and all terms that follow it in some query: what bounds of its list need."""
    found: list[list[np.ndarray]] = [[] for _ in range(terms)]
    for q in queries:
        for i, t in enumerate(q.terms):
            found[t].append(q.terms[i:])
    return [np.unique(np.concatenate(f)) if f else NONE for f in found]


def blocks_of(impacts: np.ndarray, term: int, columns: np.ndarray) -> Blocks:
    """Group the documents with ``term`` around every ``BLOCK``-th of them, by the cosine of their impacts."""
    docs = np.flatnonzero(impacts[:, term])
    rows = impacts[docs[:, None], columns]
    if len(docs) <= BLOCK:
        return Blocks(docs, np.zeros(1, dtype=np.int64), rows.max(axis=0, keepdims=True))
    unit = rows.astype(np.float32)
    unit /= np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]
    group = (unit @ unit[::BLOCK].T).argmax(axis=1)
    order = np.argsort(group, kind="stable")
    start = np.flatnonzero(np.diff(group[order], prepend=-1))
    return Blocks(docs[order], start, np.maximum.reduceat(rows[order], start))


class Search:
    """The best documents of each query over any number of segments of documents, taken one after another."""

    def __init__(self, queries: list[Query], terms: int, top: int):
        self.queries, self.top = queries, top
        self.partners = partners(queries, terms)
        self.at = [[np.searchsorted(self.partners[t], q.terms[i:]) for i, t in enumerate(q.terms)] for q in queries]
        self.scores = [NONE.astype(np.float64) for _ in queries]
        self.ids = [NONE for _ in queries]
        self.scored = self.passed_over = 0

    def least(self, k: int) -> float:
        """What a document must score to be among the results of query ``k``; 1 as long as there is room."""
        return self.scores[k][-1] if len(self.scores[k]) == self.top else 1.0

    def add(self, k: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least(k)
        if good.any():
            ids, scores = np.concatenate([self.ids[k], ids[good]]), np.concatenate([self.scores[k], scores[good]])
            order = np.lexsort([ids, -scores])[:self.top]
            self.ids[k], self.scores[k] = ids[order], scores[order]

    def segment(self, ids: np.ndarray, impacts: np.ndarray) -> None:
        """Search documents with these ids; ``impacts`` has a row for each and a column for each term, 0 where it has none.

        Scores stay far below 2 ** 53, so that doubles hold them exactly.
        """
        largest, lists = impacts.max(axis=0), {}
        for k, q in enumerate(self.queries):
            rest = np.cumsum((q.weights * largest[q.terms])[::-1])[::-1]
            met = np.zeros(len(ids), dtype=bool)
            for i, t in enumerate(q.terms):
                if rest[i] < self.least(k):
                    break
                if not largest[t]:
                    continue
                if t not in lists:
                    lists[t] = blocks_of(impacts, t, self.partners[t])
                found = lists[t]
                bound = found.largest[:, self.at[k][i]] @ q.weights[i:]
                live = np.repeat(bound >= self.least(k), np.diff(np.append(found.start, len(found.docs))))
                docs = found.docs[live]
                docs = docs[~met[docs]]
                self.scored += len(docs)
                self.passed_over += int(np.sum(~met[found.docs])) - len(docs)
                met[found.docs] = True
                if len(docs):
                    self.add(k, ids[docs], impacts[docs[:, None], q.terms] @ q.weights)
