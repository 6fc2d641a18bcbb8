"""Analyses on a few rows (made up for the test) whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from coinframe.operators import analytics, candles, dimension, ingest, quality, reports
from coinframe.sources.payloads import timed_price_points


def day(n: int) -> dt.date:
    return dt.date(2024, 5, n)


def at(n: int, hour: int = 6) -> dt.datetime:
    return dt.datetime(2024, 5, n, hour)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def regimes(spark):
    """Asset a: NORMAL, NORMAL, none, HIGH, NORMAL, HIGH; asset b: LOW once."""
    found = ["NORMAL", "NORMAL", None, "HIGH", "NORMAL", "HIGH"]
    data = [("a", day(i), r, 10 * i) for i, r in enumerate(found, 1)] + [("b", day(1), "LOW", None)]
    return spark.createDataFrame(data, "asset_id string, date date, volatility_regime string, fear_greed int")


def test_transitions_skip_days_without_a_regime(regimes):
    assert rows(analytics.regime_transitions(regimes)) == [("a", "HIGH", "NORMAL", 1), ("a", "NORMAL", "HIGH", 2)]


def test_spells_skip_days_without_a_regime(regimes):
    assert rows(analytics.regime_spells(regimes).select("asset_id", "volatility_regime", "start_date", "end_date", "days")) == sorted([
        ("a", "NORMAL", day(1), day(2), 2), ("a", "HIGH", day(4), day(4), 1), ("a", "NORMAL", day(5), day(5), 1),
        ("a", "HIGH", day(6), day(6), 1), ("b", "LOW", day(1), day(1), 1)], key=repr)


def test_regimes_are_counted_with_ties_by_name(regimes):
    assert [tuple(r) for r in reports.regime_distribution(regimes).collect()] == [("NORMAL", 3), ("HIGH", 2), ("LOW", 1), (None, 1)]


def test_regimes_by_sentiment_keep_days_without_a_label(spark, regimes):
    labels = spark.createDataFrame([(day(1), "Fear"), (day(2), "Fear"), (day(4), "Greed")], "date date, classification string")
    assert rows(analytics.regime_by_sentiment(regimes, labels)) == sorted([
        ("NORMAL", "Fear", 2, 15.0), ("LOW", "Fear", 1, None), (None, None, 1, 30.0),
        ("HIGH", "Greed", 1, 40.0), ("NORMAL", None, 1, 50.0), ("HIGH", None, 1, 60.0)], key=repr)


def test_latest_features_break_ties_by_asset(spark):
    data = [("b", day(2), 2.0), ("a", day(2), 1.0), ("a", day(1), 3.0)]
    df = spark.createDataFrame([(*r, 0.1, 0.2, "LOW") for r in data],
                               "asset_id string, date date, close double, return_1d double, volatility_30d double, volatility_regime string")
    assert [(r.asset_id, r.date) for r in reports.latest_features(df, 2).collect()] == [("a", day(2)), ("b", day(2))]


def test_rows_per_symbol_put_missing_symbols_first(spark):
    df = spark.createDataFrame([("B",), ("A",), (None,), ("B",)], "symbol string")
    assert [tuple(r) for r in reports.rows_per_symbol(df).collect()] == [(None, 1), ("A", 1), ("B", 2)]


def test_gaps_between_staged_days(spark):
    df = spark.createDataFrame([("a", day(n)) for n in (1, 2, 5, 7)] + [("b", day(9))], "asset_id string, date date")
    assert rows(analytics.price_date_gaps(df)) == [("a", day(3), day(4), 2), ("a", day(6), day(6), 1)]


def test_revisions_name_the_first_and_the_newest_close(spark):
    versions = [("a", 1, at(3), 0, 12.0), ("a", 1, at(1), 0, 10.0), ("a", 1, at(3), 1, 15.0), ("a", 1, at(2), 0, 10.0),
                ("a", 2, at(2), 0, 7.0), ("a", 2, at(3), 0, 7.0)]
    df = spark.createDataFrame(
        [(a, day(d), t, s, c, "A", "Asset", c, c, c, 1.0, 1.0, "src", "run") for a, d, t, s, c in versions],
        "asset_id string, date date, _ingested_at timestamp_ntz, _seq long, close double, symbol string, name string, open double, "
        "high double, low double, volume double, market_cap double, _source string, _batch_id string")
    assert rows(analytics.price_revisions(df)) == [("a", day(1), 4, 3, 10.0, 15.0, 0.5)]


def test_late_rows_are_more_than_three_days_behind(spark):
    data = [("a", day(1), at(4)), ("a", day(1), at(5)), ("a", None, at(9)), ("a", day(9), at(1))]
    df = spark.createDataFrame([(a, d, 1.0, t, "src", "run") for a, d, t in data],
                               "asset_id string, date date, close double, _ingested_at timestamp_ntz, _source string, _batch_id string")
    assert [(r._ingested_at, r.lag_days) for r in analytics.late_price_rows(df).collect()] == [(at(5), 4)]


def test_freshness_of_tracked_assets(spark):
    tracked = spark.createDataFrame([("A ",), ("a",), ("b",), ("c",), (None,)], "asset_id string")
    staged = spark.createDataFrame([("a", day(8)), ("a", day(1)), ("b", day(7)), ("other", day(9))], "asset_id string, date date")
    assert rows(analytics.tracked_asset_freshness(tracked, staged, "2024-05-10")) == [
        ("a", day(8), "CURRENT"), ("b", day(7), "STALE"), ("c", None, "MISSING")]


def test_return_summary_of_a_rise_and_a_fall(spark):
    data = [(day(1), 10.0, None), (day(2), 20.0, 1.0), (day(3), 10.0, -0.5), (day(4), 20.0, 1.0), (day(5), 15.0, -0.25)]
    df = spark.createDataFrame([("a", "A", *r) for r in data], "asset_id string, symbol string, date date, close double, return_1d double")
    got = analytics.asset_return_summary(df).collect()[0].asDict()
    assert got.pop("return_stddev") == pytest.approx((1.921875 / 3) ** 0.5)  # squares 1, 0.25, 1, 0.0625 less 4 * 0.3125 ** 2
    assert got == {"asset_id": "a", "symbol": "A", "first_date": day(1), "last_date": day(5), "trading_days": 5, "total_return": 0.5,
                   "mean_return": 0.3125, "best_day": day(2), "best_return": 1.0, "worst_day": day(3), "worst_return": -0.5, "max_drawdown": -0.5}


def test_drift_names_every_reason(spark):
    columns = "asset_id string, symbol string, name string, first_seen_date date, last_seen_date date"
    stored = spark.createDataFrame([("gone", "G", "G", day(1), day(2)), ("same", "S", None, day(1), day(2)), ("old", "O", "Old", day(1), day(2))], columns)
    latest = spark.createDataFrame([("new", "N", "N", day(1), day(2)), ("same", "S", None, day(1), day(2)), ("old", "O", "New", day(2), day(3))], columns)
    assert rows(dimension.dimension_drift(stored, latest).select("asset_id", "reasons")) == [
        ("gone", ["not_loaded"]), ("new", ["not_stored"]), ("old", ["label_changed", "first_seen_earlier", "last_seen_behind"])]


def test_only_a_high_below_its_low_is_swapped(spark):
    df = spark.createDataFrame([("a", day(1), 1.0, 2.0), ("a", day(2), 2.0, 2.0), ("a", day(3), None, 1.0)], "asset_id string, date date, high double, low double")
    assert rows(quality.swapped_high_low(df)) == [("a", day(1), 1.0, 2.0)]


def test_candles_follow_the_time_of_the_points(spark):
    """Two landings: the later fetch corrects the price at 2 ms and brings the day's first point last."""
    bodies = [('{"prices": [[2, 5.0], [9, 7.0], [null, 1.0], [4, null], [5, -1.0]], "total_volumes": [[2, 20.0], [9, 90.0]]}', 1),
              ('{"prices": [[2, 6.0], [86400000, 8.0], [1, 6.5]]}', 2), ("broken", 3)]
    landed = spark.createDataFrame([(" A", b, at(n), "run") for b, n in bodies * 2], "asset_id string, body string, fetched_at timestamp_ntz, batch_id string")
    first = dt.date(1970, 1, 1)
    assert rows(candles.daily_candles(timed_price_points(landed))) == sorted([
        ("a", first, 6.5, 7.0, 6.0, 7.0, 90.0, None, 3), ("a", first + dt.timedelta(1), 8.0, 8.0, 8.0, 8.0, None, None, 1)], key=repr)


def test_every_day_falls_in_one_period_of_labels(spark):
    """The name goes to B and comes back; a day without a symbol ends nothing."""
    named = [(1, "S", "A"), (2, None, "B"), (3, "S", "A"), (5, "S", "B"), (6, "S", "B"), (9, "S", "A")]
    df = spark.createDataFrame([("a", s, n, day(d)) for d, s, n in named] + [("b", None, "B", day(1))], "asset_id string, symbol string, name string, date date")
    assert rows(dimension.asset_history(df)) == [
        ("a", 1, "S", "A", day(1), day(4), False), ("a", 2, "S", "B", day(5), day(8), False), ("a", 3, "S", "A", day(9), None, True)]


def test_labels_are_judged_by_the_edition_of_their_day(spark):
    bands = spark.createDataFrame([("Low", 0, day(2)), (" high", 50, day(2)), (" high", 50, day(2)), ("Low", 10, day(5)), ("High", 70, day(5))],
                                  "classification string, min_value int, valid_from date")
    found = [(1, 60, "Low"), (2, 50, "Low"), (3, 50, " HIGH "), (4, 49, None), (5, 60, "High"), (6, 9, "High"), (7, 70, "Low")]
    staged = spark.createDataFrame([(day(d), v, c) for d, v, c in found], "date date, fear_greed_value int, classification string")
    assert rows(quality.sentiment_label_conflicts(staged, bands)) == [
        (day(2), 50, "Low", "high"), (day(5), 60, "High", "Low"), (day(7), 70, "Low", "High")]


def test_skipped_fetches_name_their_reason(spark):
    full, empty = '{"prices": [[1, 2.0]]}', '{"prices": []}'
    landed = [("one", "A ", full, 2), ("one", "a", None, 2), ("one", "b", empty, 2), ("one", "b", "{", 2), ("one", "c", "{", 2), ("one", "c", None, 3), ("two", "b", full, 4)]
    payloads = spark.createDataFrame([(a, b, at(t), run) for run, a, b, t in landed], "asset_id string, body string, fetched_at timestamp_ntz, batch_id string")
    tracked = spark.createDataFrame([("a", day(1)), ("B ", day(9)), ("b", day(2)), ("c", day(1)), ("d", day(3))], "asset_id string, tracked_from date")
    assert rows(ingest.failed_price_fetches(payloads, tracked)) == sorted([
        ("one", "b", day(2), "no_prices"), ("one", "c", day(2), "unreadable"),
        ("two", "a", day(4), "not_landed"), ("two", "c", day(4), "not_landed"), ("two", "d", day(4), "not_landed")], key=repr)
