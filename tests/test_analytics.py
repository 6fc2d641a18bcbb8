"""Approximate and statistical analyses checked against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from coinframe.functions.cleaning import normalize_key
from coinframe.operators import analytics
from coinframe.plans import dashboard, layers
from coinframe.sources import tables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_percentiles_are_actual_values_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    mart = layers.build_mart_volatility(spark, data_dir)
    by_day = defaultdict(list)
    for r in mart.select("date", "volatility_30d").collect():
        if r.volatility_30d is not None:
            by_day[r.date].append(r.volatility_30d)
    got = {r.date: r for r in dashboard.approx_volatility_percentiles(spark, data_dir).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row.n_assets == n
        tolerance = max(1.0, 0.01 * n)
        for q, v in [(0.5, row.p50), (0.9, row.p90)]:
            assert v in values
            lowest = values.index(v) + 1          # 1-based ranks v occupies
            highest = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert lowest - tolerance <= target <= highest + tolerance, (day, q, v, lowest, highest, target)


def test_percentiles_do_not_depend_on_partitioning(spark, small_dir):
    mart = layers.build_mart_volatility(spark, small_dir)
    a = sorted(tuple(r) for r in analytics.volatility_percentiles(mart.repartition(1)).collect())
    b = sorted(tuple(r) for r in analytics.volatility_percentiles(mart.repartition(7, "asset_id")).collect())
    assert a == b


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_distinct_assets_estimate_is_close(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = tables.raw_prices(spark, data_dir)
    keys: dict = {}
    for r in raw.selectExpr("to_date(_ingested_at) AS d", "btrim(lower(asset_id), ' ') AS k").collect():
        seen = keys.setdefault(r.d, set())
        if r.k is not None:
            seen.add(r.k)
    exact = {d: len(k) for d, k in keys.items()}
    got = {r.ingest_date: r.approx_assets for r in analytics.assets_per_ingest_day(raw).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_correlation_matches_textbook_formula(spark, small_dir):
    mart = layers.build_mart_volatility(spark, small_dir)
    pairs = defaultdict(list)
    for r in mart.select("asset_id", "fear_greed", "return_1d").collect():
        if r.fear_greed is not None and r.return_1d is not None:
            pairs[r.asset_id].append((float(r.fear_greed), r.return_1d))
    got = {r.asset_id: r for r in analytics.sentiment_return_correlation(mart).collect()}
    for asset, row in got.items():
        xy = pairs.get(asset, [])
        assert row.n_pairs == len(xy)
        if len(xy) < 2:
            assert row.correlation is None
            continue
        mx = sum(x for x, _ in xy) / len(xy)
        my = sum(y for _, y in xy) / len(xy)
        sxy = sum((x - mx) * (y - my) for x, y in xy)
        sxx = sum((x - mx) ** 2 for x, _ in xy)
        syy = sum((y - my) ** 2 for _, y in xy)
        if sxx == 0 or syy == 0:
            assert row.correlation is None
        else:
            assert row.correlation == pytest.approx(sxy / math.sqrt(sxx * syy), rel=1e-6, abs=1e-9)


def test_normalize_key_used_for_distinct_assets(spark):
    df = spark.createDataFrame([(" BTC",), ("btc ",), ("btc\t",)], "a string")
    assert sorted(r[0] for r in df.select(normalize_key("a")).collect()) == ["btc", "btc", "btc\t"]


def test_correlation_of_a_constant_side_is_null_not_an_error(spark):
    from coinframe.schemas import MART_VOLATILITY

    # made-up mart rows: one asset with constant sentiment, one with two usable pairs
    rows = [("a", "A", "A", dt.date(2024, 1, d), 1.0, r, 50, None, None, 0.0, None) for d, r in [(1, 0.1), (2, 0.2)]]
    rows += [("b", "B", "B", dt.date(2024, 1, d), 1.0, r, fg, None, None, 0.0, None)
             for d, r, fg in [(1, 0.1, 10), (2, 0.3, 30), (3, None, 40)]]
    got = {r.asset_id: (r.n_pairs, r.correlation)
           for r in analytics.sentiment_return_correlation(spark.createDataFrame(rows, MART_VOLATILITY)).collect()}
    assert got["a"] == (2, None)
    assert got["b"][0] == 2 and got["b"][1] == pytest.approx(1.0)


def test_stale_price_runs_on_a_frozen_feed(spark):
    from coinframe.schemas import STG_PRICES

    # made-up staged rows: the close freezes for three days, then for two after a change
    closes = [10.0, 11.0, 11.0, 11.0, 12.0, 13.0, 13.0]
    rows = [("a", "A", "A", dt.date(2024, 1, 1 + i), c, c, c, c, 1.0, 1.0, None, "b") for i, c in enumerate(closes)]
    rows.append(("b", "B", "B", dt.date(2024, 1, 1), 5.0, 5.0, 5.0, 5.0, 1.0, 1.0, None, "b"))
    got = sorted(tuple(r) for r in analytics.stale_price_runs(spark.createDataFrame(rows, STG_PRICES)).collect())
    assert got == [("a", 11.0, dt.date(2024, 1, 2), dt.date(2024, 1, 4), 3),
                   ("a", 13.0, dt.date(2024, 1, 6), dt.date(2024, 1, 7), 2)]


def test_market_beta_of_the_market_itself_is_one(spark):
    from coinframe.schemas import FACT_MARKET_DAILY

    # made-up fact rows: two assets whose log returns mirror each other around a common part
    rets = [0.01, -0.02, 0.03, 0.0, 0.015]
    rows = []
    for i, r in enumerate(rets):
        day = dt.date(2024, 1, 1 + i)
        rows.append(("a", day, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, r, r, 0.0, None, None))
        rows.append(("b", day, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, r, r, 0.0, None, None))
    got = {(r.asset_id, r.date): r for r in analytics.market_beta(spark.createDataFrame(rows, FACT_MARKET_DAILY)).collect()}
    last = got[("a", dt.date(2024, 1, 5))]
    assert last.pairs == 5 and last.beta_30d == pytest.approx(1.0) and last.correlation_30d == pytest.approx(1.0)
    assert got[("a", dt.date(2024, 1, 1))].beta_30d is None
