"""Market formulas and deduplication through the real Spark expressions.

Prices, assets and timestamps in hand-built rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from coinframe.functions import market
from coinframe.operators import features, staging
from coinframe.schemas import RAW_PRICES, RAW_SENTIMENT


def _eval(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_simple_return(spark):
    got = _eval(spark, market.simple_return("c", "p"), "c double, p double",
                [(105.0, 100.0), (95.0, 100.0), (100.0, 0.0), (100.0, None)])
    assert got[0] == pytest.approx(0.05) and got[1] == pytest.approx(-0.05)
    assert got[2] is None and got[3] is None


def test_log_return(spark):
    got = _eval(spark, market.log_return("c", "p"), "c double, p double",
                [(105.0, 100.0), (101.0, 100.0), (99.0, 100.0), (0.0, 100.0), (100.0, 0.0)])
    assert got[0] == pytest.approx(math.log(1.05))
    assert abs(got[1] + got[2]) < 0.001
    assert got[3] is None and got[4] is None


def test_high_low_range(spark):
    got = _eval(spark, market.high_low_range("h", "l", "c"), "h double, l double, c double",
                [(110.0, 90.0, 100.0), (100.0, 100.0, 100.0), (110.0, 90.0, 0.0)])
    assert got[0] == pytest.approx(0.2) and got[1] == 0.0 and got[2] is None


def test_drawdown(spark):
    got = _eval(spark, market.drawdown("c", "p"), "c double, p double",
                [(100.0, 100.0), (90.0, 100.0), (50.0, 100.0), (50.0, 0.0)])
    assert got[0] == 0.0 and got[1] == pytest.approx(-0.1) and got[2] == pytest.approx(-0.5)
    assert got[3] is None


@pytest.mark.parametrize("vol,label", [
    (0.01, "LOW"), (0.02, "NORMAL"), (0.03, "NORMAL"), (0.05, "HIGH"),
    (0.06, "HIGH"), (0.08, "EXTREME"), (0.10, "EXTREME"), (None, None),
])
def test_volatility_regime(spark, vol, label):
    assert _eval(spark, market.volatility_regime("v"), "v double", [(vol,)]) == [label]


def _raw(spark, rows):
    """Raw price rows from (asset_id, date, close, seq) tuples, one load per row."""
    base = dt.datetime(2024, 1, 2, 6)
    full = [
        (a, "btc", "Bitcoin", d, c, c, c, c, 1.0, 1.0, base, "fixture", f"b{i}", s)
        for i, (a, d, c, s) in enumerate(rows)
    ]
    return spark.createDataFrame(full, RAW_PRICES)


def test_dedup_keeps_one_row_per_asset_day(spark):
    d = dt.date(2024, 1, 1)
    out = staging.stage_prices(_raw(spark, [("btc", d, 42000.0, 0), ("eth", d, 2200.0, 1)]))
    assert out.count() == 2


def test_dedup_last_inserted_wins(spark):
    d = dt.date(2024, 1, 1)
    out = staging.stage_prices(_raw(spark, [("btc", d, 42000.0, 0), ("btc", d, 42500.0, 1)])).collect()
    assert [r.close for r in out] == [42500.0]


def test_dedup_mixed_keys(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [("btc", d1, 42000.0, 0), ("btc", d2, 43000.0, 1), ("btc", d1, 42100.0, 2), ("eth", d1, 2200.0, 3)]
    out = {(r.asset_id, r.date): r.close for r in staging.stage_prices(_raw(spark, rows)).collect()}
    assert out == {("btc", d1): 42100.0, ("btc", d2): 43000.0, ("eth", d1): 2200.0}


def test_six_row_regime_walk(spark):
    """One asset whose rolling values pass through every regime after a two-row warm-up."""
    closes = [100.0, 101.0, 102.0, 97.0, 108.0, 90.0]
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(6)]
    staged = staging.stage_prices(_raw(spark, [("x", d, c, 0) for d, c in zip(days, closes)]))
    sentiment = staging.stage_sentiment(spark.createDataFrame([], RAW_SENTIMENT))
    rows = features.market_features(staged, sentiment).orderBy("date").collect()
    expect = [
        (None, None, None, 0.0, None),
        (0.01, 0.00995, None, 0.0, None),
        (0.009901, 0.009852, 0.000069, 0.0, "LOW"),
        (-0.04902, -0.050262, 0.034735, -0.04902, "NORMAL"),
        (0.113402, 0.10742, 0.06527, 0.0, "HIGH"),
        (-0.166667, -0.182322, 0.106398, -0.166667, "EXTREME"),
    ]
    for row, (ret, logret, vol, dd, regime) in zip(rows, expect):
        for got, want in [(row.return_1d, ret), (row.log_return_1d, logret), (row.volatility_30d, vol)]:
            assert (got is None and want is None) or round(got, 6) == pytest.approx(want, abs=1e-6)
        assert round(row.max_drawdown_30d, 6) == pytest.approx(dd, abs=1e-6)
        assert row.volatility_regime == regime


def test_frames_count_rows_not_days(spark):
    """A ten-day gap: the return uses the previous row, whatever its date."""
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 11)]
    staged = staging.stage_prices(_raw(spark, [("x", days[0], 100.0, 0), ("x", days[1], 110.0, 0)]))
    sentiment = staging.stage_sentiment(spark.createDataFrame([], RAW_SENTIMENT))
    rows = features.market_features(staged, sentiment).orderBy("date").collect()
    assert rows[1].return_1d == pytest.approx(0.1)


def test_peak_inside_and_outside_the_frame(spark):
    """A peak 29 rows back is inside the 30-row frame; 30 rows back it has dropped out."""
    closes = [200.0] + [100.0] * 30
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(closes))]
    staged = staging.stage_prices(_raw(spark, [("x", d, c, 0) for d, c in zip(days, closes)]))
    sentiment = staging.stage_sentiment(spark.createDataFrame([], RAW_SENTIMENT))
    rows = features.market_features(staged, sentiment).orderBy("date").collect()
    assert rows[29].max_drawdown_30d == pytest.approx(-0.5)
    assert rows[30].max_drawdown_30d == 0.0


def test_drawdown_never_positive(spark, small_dir):
    from coinframe.plans import layers
    mart = layers.build_mart_volatility(spark, small_dir)
    bad = mart.filter((F.col("max_drawdown_30d") > 0) | (F.col("max_drawdown_30d") <= -1)).count()
    assert bad == 0
