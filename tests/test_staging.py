"""Staging rules on small hand-made rows, including the awkward ones.

Prices, assets and timestamps in hand-built rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from coinframe.operators import dimension, features, staging
from coinframe.schemas import RAW_PRICES, RAW_SENTIMENT

D = dt.date(2024, 3, 1)
T0 = dt.datetime(2024, 3, 2, 6, 0)
T1 = dt.datetime(2024, 3, 3, 6, 0)


def price(asset="btc", date=D, close=100.0, at=T0, seq=0, symbol="btc", name="Bitcoin", batch="b0",
          volume=1.0):
    return (asset, symbol, name, date, close, close, close, close, volume, 5.0, at, "fixture", batch, seq)


def prices(spark, rows):
    return spark.createDataFrame(rows, RAW_PRICES)


def test_older_valid_row_beats_newer_invalid_one(spark):
    raw = prices(spark, [price(close=100.0, at=T0), price(close=0.0, at=T1)])
    assert [r.close for r in staging.stage_prices(raw).collect()] == [100.0]
    assert staging.stage_prices_dedup_first(raw).count() == 0


def test_later_element_of_one_payload_wins(spark):
    raw = prices(spark, [price(close=100.0, seq=0), price(close=101.0, seq=1)])
    assert [r.close for r in staging.stage_prices(raw).collect()] == [101.0]


def test_full_tie_breaks_on_close_then_other_columns(spark):
    raw = prices(spark, [price(close=100.0, batch="a"), price(close=99.0, batch="z"),
                         price(close=100.0, volume=2.0, batch="c")])
    rows = staging.stage_prices(raw).collect()
    assert [(r.close, r.volume, r._batch_id) for r in rows] == [(100.0, 2.0, "c")]


def test_ids_are_folded_and_padding_stripped_but_tabs_kept(spark):
    raw = prices(spark, [price(asset=" BTC "), price(asset="btc", at=T1, close=101.0),
                         price(asset="btc\t", symbol=" eth ")])
    rows = {r.asset_id: r for r in staging.stage_prices(raw).collect()}
    assert set(rows) == {"btc", "btc\t"}
    assert rows["btc"].close == 101.0
    assert rows["btc\t"].symbol == "ETH"


def test_bad_numbers_and_missing_keys_are_dropped(spark):
    raw = prices(spark, [price(close=float("nan")), price(asset=None), price(date=None),
                         price(close=None), price(close=-1.0), price(asset="", close=5.0)])
    rows = staging.stage_prices(raw).collect()
    assert [(r.asset_id, r.close) for r in rows] == [("", 5.0)]
    reasons = sorted(r.reason for r in staging.rejected_price_rows(raw).collect())
    assert reasons == ["non_positive_close", "null_asset_id", "null_close", "null_close", "null_date"]


def test_nan_volume_becomes_null(spark):
    raw = prices(spark, [price(volume=float("nan"))])
    assert staging.stage_prices(raw).collect()[0].volume is None


def test_row_counts(spark):
    raw = prices(spark, [price(), price(seq=1), price(close=None), price(asset="eth")])
    row = staging.stage_row_counts(raw).collect()[0]
    assert (row.raw_count, row.valid_count, row.staged_count) == (4, 3, 2)


def sentiment(date=D, value=50, label="Neutral", at=T0, seq=0):
    return (date, value, label, at, "fixture", "b", seq)


def test_sentiment_range_is_inclusive(spark):
    days = [D + dt.timedelta(days=i) for i in range(4)]
    raw = spark.createDataFrame([sentiment(d, v) for d, v in zip(days, [-1, 0, 100, 101])], RAW_SENTIMENT)
    assert sorted(r.fear_greed_value for r in staging.stage_sentiment(raw).collect()) == [0, 100]


def test_sentiment_newest_wins_and_labels_are_trimmed(spark):
    raw = spark.createDataFrame([sentiment(value=40, label="Fear", at=T0),
                                 sentiment(value=60, label=" Greed ", at=T1),
                                 sentiment(value=None, at=T1, seq=5)], RAW_SENTIMENT)
    rows = staging.stage_sentiment(raw).collect()
    assert [(r.fear_greed_value, r.classification) for r in rows] == [(60, "Greed")]


def test_symbol_change_gives_two_dimension_rows_but_no_doubled_mart_rows(spark):
    rows = [price(date=D + dt.timedelta(days=i), symbol="old" if i < 3 else "new", close=100.0 + i)
            for i in range(6)]
    staged = staging.stage_prices(prices(spark, rows))
    assert dimension.dim_asset_by_label(staged).count() == 2
    latest = dimension.dim_asset_latest_labels(staged).collect()
    assert [(r.symbol, r.first_seen_date, r.last_seen_date) for r in latest] == [
        ("NEW", D, D + dt.timedelta(days=5))]
    empty = staging.stage_sentiment(spark.createDataFrame([], RAW_SENTIMENT))
    mart = features.mart_volatility(staged, empty).collect()
    assert len(mart) == 6 and {r.symbol for r in mart} == {"NEW"}
    conflicts = dimension.asset_label_conflicts(dimension.dim_asset_by_label(staged)).collect()
    assert [(r.label_count, r.symbols) for r in conflicts] == [(2, ["NEW", "OLD"])]


def test_missing_sentiment_day_gives_null_and_is_not_carried(spark):
    raw = prices(spark, [price(date=D), price(date=D + dt.timedelta(days=1))])
    sent = spark.createDataFrame([sentiment(date=D, value=30)], RAW_SENTIMENT)
    fact = features.fact_market_daily(staging.stage_prices(raw), staging.stage_sentiment(sent))
    assert sorted((r.date, r.fear_greed) for r in fact.collect()) == [
        (D, 30), (D + dt.timedelta(days=1), None)]


def test_rerun_is_identical(spark, small_dir):
    from coinframe.plans import layers
    a = layers.stage_prices(spark, small_dir)
    b = layers.stage_prices(spark, small_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
