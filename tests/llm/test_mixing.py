"""Mixture targets, limits, exact shard quotas and repeatability."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from coinframe.llm import mixing
from coinframe.llm.mixing import mix_sources


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, target, open_ = sum(sizes.values()), {}, set(names)
    while open_:
        rest = total - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3 * sizes[s] for s in over}
        open_ -= over
    return target


def test_targets_and_limits(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 20)
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.randint(1, 80)), rng.choices(["a", "Z", "é", None, "tiny"], [40, 30, 20, 9, 1])[0]) for i in range(600)]
    rows += [(None, None, "a"), (7, "", "empty"), (8, "one two", "a"), (8, "one two", "a")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, block int").repartition(3)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, shards = defaultdict(int), defaultdict(int), Counter()
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert r.taken == r["size"] * len(r.draws) <= 3 * r["size"]
    want = expected_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        shards.update({d.shard for d in r.draws})
    assert all(abs(taken[s] - want[s]) <= 80 for s in sizes)
    assert set(shards) == set(range(16))
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_shards_get_equal_numbers_of_blocks(spark):
    sized = spark.range(5000).selectExpr("'1a' as _source", "xxhash64(id) as _draw", "10L as size")
    plan = mixing.mixing_plan(sized, (1,), 3, 1).collect()
    halves = Counter(d.shard for row in plan for d in row.draws)
    assert sum(halves.values()) == 5 and abs(halves[0] - halves[1]) == 1


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
