"""Research jobs against their reference SQL, and on rows (made up for the test) worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import oracle
from coinframe.operators import forecast, market, point_in_time, risk
from coinframe.plans import research
from coinframe.plans import research_reference as ref
from coinframe.schemas import RAW_PRICES

CASES = {
    "point_in_time_volatility": (research.point_in_time_volatility, ref.POINT_IN_TIME_VOLATILITY, 2),
    "market_index_daily": (research.market_index_daily, ref.MARKET_INDEX_DAILY, 1),
    "top_asset_correlations": (research.top_asset_correlations, ref.TOP_ASSET_CORRELATIONS, 2),
    "backtest_value_at_risk": (research.backtest_value_at_risk, ref.BACKTEST_VALUE_AT_RISK, 2),
    "build_mart_liquidity": (research.build_mart_liquidity, ref.BUILD_MART_LIQUIDITY, 3),
    "returns_after_sentiment": (research.returns_after_sentiment, ref.RETURNS_AFTER_SENTIMENT, 2),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, request, folder, name):
    job, sql, width = CASES[name]
    data_dir = request.getfixturevalue(folder)
    oracle.assert_same(oracle.spark_rows(job(spark, data_dir)), oracle.duck(data_dir, sql), sort_on=width)


def day(n: int) -> dt.date:
    return dt.date(2024, 5, n)


def load(n: int, hour: int = 6) -> dt.datetime:
    return dt.datetime(2024, 5, n, hour)


def raw(spark, rows):
    """(asset, day, close, load time, position) as raw rows."""
    return spark.createDataFrame([(a, "A", "Asset", d, c, c, c, c, 1.0, 1.0, t, "src", "run", s) for a, d, c, t, s in rows], RAW_PRICES)


def test_what_was_known_ignores_later_loads(spark):
    """Day 1 costs 100, then 50 from day 3 on; day 2 arrives last."""
    rows = [("a", day(1), 100.0, load(2), 0), ("a", day(3), 110.0, load(4), 0), ("a", day(4), 121.0, load(5), 0),
            ("a", day(1), 50.0, load(5, 7), 0), ("a", day(2), 55.0, load(6), 0)]
    got = {r.date: r for r in point_in_time.point_in_time_volatility(raw(spark, rows)).collect()}
    assert [(d.day, r.known_at, r.close_then, r.close_now) for d, r in sorted(got.items())] == [
        (1, load(2), 100.0, 50.0), (2, load(6), 55.0, 55.0), (3, load(4), 110.0, 110.0), (4, load(5), 121.0, 121.0)]
    assert got[day(3)].volatility_then is None and got[day(3)].regime_then is None
    assert got[day(4)].volatility_then == pytest.approx(0, abs=1e-12) and got[day(4)].regime_then == "LOW"  # 10 % twice
    steps = [math.log(x) for x in (1.1, 2.0, 1.1)]  # from 50 to 55, 110 and 121
    mean = sum(steps) / 3
    assert got[day(4)].volatility_now == pytest.approx(math.sqrt(sum((s - mean) ** 2 for s in steps) / 2))
    more = [*rows, ("a", day(3), 1.0, load(9), 0), ("a", day(4), 1.0, load(9), 0)]
    again = {r.date: r for r in point_in_time.point_in_time_volatility(raw(spark, more)).collect()}
    assert all(again[d][:6] == got[d][:6] for d in got)


def test_forecast_beats_repeating_and_ignores_later_rows(spark, medium_dir):
    errors = research.volatility_forecast_errors(spark, medium_dir).first()
    assert errors["rows"] > 100 and errors.forecast_error <= 0.95 * errors.repeat_error
    rows = research._volatilities(spark, medium_dir)
    changed = rows.withColumn("volatility_7d", F.when(F.col("date") > "2026-06-10", F.col("volatility_7d") * 9).otherwise(F.col("volatility_7d")))

    def until(given):
        found = forecast.forecast_volatility(given, "2026-06-01").filter("date <= '2026-06-10'")
        return sorted((r.asset_id, r.date, round(r.forecast, 12)) for r in found.collect())

    before = until(rows)
    assert before and before == until(changed)


def test_forecast_without_earlier_rows_is_the_mean_so_far(spark):
    rows = spark.createDataFrame([("a", day(n), n / 100, 0.02) for n in range(1, 4)], "asset_id string, date date, volatility_7d double, volatility_30d double")
    got = forecast.forecast_volatility(rows, "2024-05-01").orderBy("date").collect()
    assert [(round(r.forecast, 12), r.actual) for r in got] == [(0.01, None), (0.015, None), (0.02, None)]


FACT = "asset_id string, date date, market_cap double, return_1d double, log_return_1d double"


def test_index_weighs_returns_by_the_value_before(spark):
    rows = [("a", day(1), 300.0, None), ("b", day(1), 100.0, None), ("a", day(2), 330.0, 0.1), ("b", day(2), 50.0, -0.5), ("a", day(4), None, 0.2), ("b", day(9), 1.0, 1.0)]
    for factor in (1, 1000):
        fact = spark.createDataFrame([(a, d, c and c * factor, r, r) for a, d, c, r in rows], FACT)
        got = [tuple(r) for r in market.market_index_daily(fact, "2024-05-05").orderBy("date").collect()]
        assert got == [
            (day(1), 2, 400.0 * factor, "a", 0.75, None, 100.0, 0, 0),
            (day(2), 2, 380.0 * factor, "a", pytest.approx(330 / 380), pytest.approx(-0.05), pytest.approx(95), 1, 1),
            (day(4), 1, None, None, None, pytest.approx(0.2), pytest.approx(114), 1, 0)]


def test_pairs_without_common_days_are_listed(spark):
    rows = [("a", 1, 9.0, 0.1), ("a", 2, 9.0, 0.2), ("a", 3, 9.0, 0.3), ("b", 1, 5.0, -0.1), ("b", 2, 5.0, -0.2), ("c", 4, 7.0, 0.1), ("c", 5, 7.0, 0.1),
            ("d", 1, 7.0, 0.5), ("d", 2, None, 0.5), ("small", 1, 1.0, 0.1), ("small", 2, 1.0, 0.1), ("none", 1, None, 0.1), ("none", 2, None, 0.1), ("rare", 1, 99.0, 0.1)]
    fact = spark.createDataFrame([(a, day(d), c, r, r) for a, d, c, r in rows], FACT)
    got = [tuple(r) for r in market.top_asset_correlations(fact, "2024-05-09", 9, top=4, min_returns=2).orderBy("asset_a", "asset_b").collect()]
    assert got == [("a", "b", 2, pytest.approx(-1)), ("a", "c", 0, None), ("a", "d", 2, None), ("b", "c", 0, None), ("b", "d", 2, None), ("c", "d", 0, None)]


def test_last_rows_have_no_return_to_come(spark):
    prices = spark.createDataFrame([("a", day(1), 1.0), ("a", day(2), 2.0), ("a", day(5), 1.0)], "asset_id string, date date, close double")
    labels = spark.createDataFrame([(day(1), " extreme FEAR"), (day(2), "Greed"), (day(5), "Greed")], "date date, classification string")
    got = sorted(tuple(r) for r in market.returns_after_sentiment(prices, labels, [1, 2]).collect())
    assert got == [("Extreme Fear", 1, 1, 1.0, 1.0, 0.25), ("Extreme Fear", 2, 1, 0.0, 0.0, 0.0), ("Greed", 1, 1, -0.5, 0.0, 0.25)]


def test_loss_limits_take_the_lowest_returns(spark):
    """Returns -4, -3, ... 3 percent: of eight, a quarter are two."""
    fact = spark.createDataFrame([("a", day(n + 1), None if n == 0 else (n - 5) / 100) for n in range(9)], "asset_id string, date date, return_1d double")
    got = [tuple(r) for r in risk.value_at_risk(fact, tail=25, rows=9, min_returns=7).orderBy("date").collect()]
    assert got == [("a", day(8), 7, 0.03, pytest.approx(0.035), 0.03, False), ("a", day(9), 8, 0.03, pytest.approx(0.035), None, None)]


def test_ten_times_the_volume_is_a_tenth_of_the_impact(spark):
    rows = [("a", day(1), None, 10.0, 100.0), ("a", day(2), -0.5, 20.0, None), ("a", day(3), 0.1, -5.0, 100.0), ("b", day(2), 0.2, 20.0, 50.0), ("b", day(3), 0.2, None, 50.0)]
    found = []
    for factor in (1, 10):
        prices = spark.createDataFrame([(a, a.upper(), d, r, v and v * factor, c) for a, d, r, v, c in rows],
                                       "asset_id string, symbol string, date date, return_1d double, volume double, market_cap double")
        found.append([(r.asset_id, r.date.day, r.volume_30d / factor, r.turnover_30d / factor, r.price_impact_30d and r.price_impact_30d * factor, r.liquidity_rank)
                      for r in risk.liquidity(prices).orderBy("asset_id", "date").collect()])
    assert found[0] == [("a", 1, 10.0, 0.1, None, 1), ("a", 2, 15.0, 0.1, pytest.approx(25_000), 2), ("a", 3, 15.0, 0.1, pytest.approx(25_000), 2),
                        ("b", 2, 20.0, 0.4, pytest.approx(10_000), 1), ("b", 3, 20.0, 0.4, pytest.approx(10_000), 1)]
    assert found[1] == [tuple(pytest.approx(v) if isinstance(v, float) else v for v in row) for row in found[0]]
