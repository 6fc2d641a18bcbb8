"""Each data-quality check both passing and failing on small hand-made tables.

Prices, assets and timestamps in hand-built rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coinframe.operators import quality
from coinframe.plans import checks
from coinframe.schemas import FACT_MARKET_DAILY, RAW_PRICES, RAW_SENTIMENT

AS_OF = "2024-03-10 12:00:00"
NOW = dt.datetime(2024, 3, 10, 11, 0)


def raw_price(asset="btc", date=dt.date(2024, 3, 9), close=1.0, at=NOW):
    return (asset, "BTC", "Bitcoin", date, close, close, close, close, 1.0, 1.0, at, "t", "b", 0)


def test_recent_nulls_pass_and_fail(spark):
    clean = spark.createDataFrame([raw_price(), raw_price(close=float("nan"))], RAW_PRICES)
    assert quality.recent_price_nulls(clean, AS_OF, 24).collect()[0].asDict() == {"null_count": 0, "passed": True}
    dirty = spark.createDataFrame(
        [raw_price(close=None), raw_price(asset=None, at=NOW - dt.timedelta(hours=30))], RAW_PRICES)
    assert quality.recent_price_nulls(dirty, AS_OF, 24).collect()[0].null_count == 1
    assert quality.recent_price_nulls(dirty, AS_OF, 48).collect()[0].null_count == 2


def test_recent_window_has_no_upper_bound(spark):
    later = spark.createDataFrame([raw_price(at=NOW + dt.timedelta(days=3))], RAW_PRICES)
    assert quality.recent_rows(later, AS_OF, 2).count() == 1


def test_freshness_on_empty_table_is_fresh_with_no_data(spark):
    empty = spark.createDataFrame([], RAW_PRICES)
    row = quality.freshness(empty, AS_OF).collect()[0]
    assert (row.latest_ingest, row.freshness_status, row.no_data) == (None, "FRESH", True)


def test_freshness_stale(spark):
    old = spark.createDataFrame([raw_price(at=NOW - dt.timedelta(hours=60))], RAW_PRICES)
    assert quality.freshness(old, AS_OF).collect()[0].freshness_status == "STALE"
    fresh = spark.createDataFrame([raw_price(at=NOW - dt.timedelta(hours=47))], RAW_PRICES)
    assert quality.freshness(fresh, AS_OF).collect()[0].freshness_status == "FRESH"


def test_volume_anomaly_levels(spark):
    def load(per_day_counts, today):
        rows = []
        for day_offset, n in per_day_counts:
            at = NOW - dt.timedelta(days=day_offset)
            rows += [raw_price(at=at)] * n
        rows += [raw_price()] * today
        return spark.createDataFrame(rows, RAW_PRICES)

    history = [(1, 10), (2, 10), (3, 10)]
    assert quality.volume_anomaly(load(history, 1), AS_OF).collect()[0].volume_status == "LOW_VOLUME"
    assert quality.volume_anomaly(load(history, 10), AS_OF).collect()[0].volume_status == "NORMAL"
    assert quality.volume_anomaly(load(history, 40), AS_OF).collect()[0].volume_status == "HIGH_VOLUME"
    none_today = quality.volume_anomaly(load(history, 0), AS_OF).collect()[0]
    assert (none_today.today_count, none_today.volume_status, none_today.no_data) == (None, "NORMAL", True)


def sentiment_days(spark, days):
    rows = [(d, 50, "Neutral", NOW, "t", "b", 0) for d in days]
    return spark.createDataFrame(rows, RAW_SENTIMENT)


def test_sentiment_coverage_three_missing_passes_four_fails(spark):
    end = dt.date(2024, 3, 10)
    week = [end - dt.timedelta(days=i) for i in range(7)]
    three_missing = sentiment_days(spark, week[3:])
    row = quality.sentiment_coverage(three_missing, end).collect()[0]
    assert (row.missing_days, row.passed) == (3, True)
    four_missing = sentiment_days(spark, week[4:])
    row = quality.sentiment_coverage(four_missing, end).collect()[0]
    assert (row.missing_days, row.passed) == (4, False)
    missing = sorted(r.expected_date for r in quality.missing_sentiment_dates(four_missing, end).collect())
    assert missing == sorted(week[:4])


def test_invalid_sentiment_value_still_counts_as_present(spark):
    end = dt.date(2024, 3, 10)
    rows = [(end - dt.timedelta(days=i), 500, None, NOW, "t", "b", 0) for i in range(7)]
    assert quality.sentiment_coverage(spark.createDataFrame(rows, RAW_SENTIMENT), end).collect()[0].missing_days == 0


def fact_row(asset="btc", date=dt.date(2024, 3, 1), close=1.0, volume=1.0, market_cap=1.0):
    return (asset, date, close, close, close, close, volume, market_cap, None, None, 0.0, 50, NOW)


def test_non_negative_null_passes(spark):
    fact = spark.createDataFrame([fact_row(), fact_row(volume=None), fact_row(market_cap=-1.0),
                                  fact_row(close=0.0)], FACT_MARKET_DAILY)
    assert quality.negative_measures(fact).count() == 2


def test_duplicate_keys_and_unique(spark):
    fact = spark.createDataFrame([fact_row(), fact_row(), fact_row(asset=None), fact_row(asset=None)],
                                 FACT_MARKET_DAILY)
    dupes = quality.duplicate_keys(fact).collect()
    assert [(r.asset_id, r.cnt) for r in dupes] == [("btc", 2)]
    row = quality.unique_failures("fact", fact, "asset_id").collect()[0]
    assert (row.failures, row.passed) == (1, False)


def test_accepted_values_are_case_sensitive_and_ignore_null(spark):
    df = spark.createDataFrame([("Fear",), ("fear",), ("fear",), (None,), ("Greed",)], "classification string")
    rows = quality.rejected_values("m", df, "classification", ["Fear", "Greed"]).collect()
    assert [(r.value, r.failures) for r in rows] == [("fear", 2)]


def test_orphan_keys(spark):
    fact = spark.createDataFrame([fact_row(), fact_row(asset="eth"), fact_row(asset="eth"),
                                  fact_row(asset=None)], FACT_MARKET_DAILY)
    dim = spark.createDataFrame([("btc",)], "asset_id string")
    assert [(r.asset_id, r.failures) for r in quality.orphan_keys(fact, dim).collect()] == [("eth", 2)]


def test_future_dates_tagged(spark):
    fact = spark.createDataFrame([fact_row(date=dt.date(2024, 3, 11)), fact_row()], FACT_MARKET_DAILY)
    sent = spark.createDataFrame([(dt.date(2024, 3, 12), 1), (dt.date(2024, 3, 1), 1)],
                                 "date date, fear_greed_value int")
    rows = sorted(tuple(r) for r in quality.future_dates(fact, sent, "2024-03-10").collect())
    assert rows == [("fact_market_daily", "btc", dt.date(2024, 3, 11)),
                    ("stg_market_sentiment", None, dt.date(2024, 3, 12))]


def test_gate_passes_and_fails(spark):
    ok = spark.createDataFrame([(0,)], "n long")
    assert [tuple(r) for r in quality.gate("c", ok, "n").collect()] == [("c", 1)]
    bad = spark.createDataFrame([(2,)], "n long")
    assert [tuple(r) for r in quality.gate("c", bad, "n", tolerance=2).collect()] == [("c", 1)]
    with pytest.raises(PySparkException, match="quality check c failed: 3"):
        quality.gate("c", spark.createDataFrame([(3,)], "n long"), "n", tolerance=2).collect()


def test_enforce_raises_on_failed_checks(spark):
    report = spark.createDataFrame([("a", True), ("b", False)], "check string, passed boolean")
    with pytest.raises(RuntimeError, match="'check': 'b'"):
        quality.enforce(report)
    assert quality.enforce(report.filter(F.col("passed"))).count() == 1


def test_daily_checks_can_read_a_stored_staged_table(spark, small_dir, scratch):
    from coinframe.plans import checks, layers
    from coinframe.sources import sinks

    table = f"{scratch}/stg_prices"
    staged = layers.stage_prices(spark, small_dir)
    sinks.write_version(staged.unionByName(staged.limit(1)), table)  # one row repeated on purpose
    report = {r.check: r.failures for r in checks.daily_quality_checks(
        spark, small_dir, staged_prices_dir=table).collect()}
    assert report["staged_duplicates"] == 1
    derived = {r.check: r.failures for r in checks.daily_quality_checks(spark, small_dir).collect()}
    assert derived["staged_duplicates"] == 0


def test_sentiment_range_check(spark):
    rows = [(dt.date(2024, 3, d), v, "x", NOW, "t", "b", 0) for d, v in [(1, -1), (2, 0), (3, 100), (4, 101), (5, None)]]
    raw = spark.createDataFrame(rows, RAW_SENTIMENT)
    assert sorted(r.fear_greed_value for r in quality.sentiment_out_of_range(raw).collect()) == [-1, 101]
    clean = raw.filter("value BETWEEN 0 AND 100")
    assert quality.sentiment_out_of_range(clean).count() == 0


def test_unique_and_accepted_values_pass_on_clean_input(spark):
    fact = spark.createDataFrame([fact_row(), fact_row(asset="eth"), fact_row(asset=None)], FACT_MARKET_DAILY)
    row = quality.unique_failures("fact", fact, "asset_id").collect()[0]
    assert (row.failures, row.passed) == (0, True)
    labels = spark.createDataFrame([("Fear",), (None,)], "classification string")
    assert quality.rejected_values("m", labels, "classification", ["Fear"]).count() == 0
    assert quality.negative_measures(fact).count() == 0


def write_raw_tables(spark, folder, close):
    """Ten days of sentiment and one fresh price row, as the daily checks read them."""
    days = [dt.date(2024, 3, 10) - dt.timedelta(days=i) for i in range(10)]
    spark.createDataFrame([raw_price(close=close)], RAW_PRICES).write.parquet(f"{folder}/raw_prices.parquet")
    spark.createDataFrame([(d, 50, "Neutral", NOW, "t", "b", 0) for d in days], RAW_SENTIMENT).write.parquet(f"{folder}/raw_sentiment.parquet")


def test_daily_check_run_returns_its_report_when_all_pass(spark, scratch):
    write_raw_tables(spark, scratch, close=1.0)
    report = checks.run_daily_quality_checks(spark, scratch, AS_OF)
    assert {(r.check, r.failures, r.passed) for r in report.collect()} == {
        ("raw_price_nulls", 0, True), ("staged_duplicates", 0, True), ("freshness", 0, True), ("sentiment_coverage", 0, True)}


def test_daily_check_run_fails_and_names_the_check(spark, scratch):
    write_raw_tables(spark, scratch, close=None)
    with pytest.raises(Exception, match="raw_price_nulls"):
        checks.run_daily_quality_checks(spark, scratch, AS_OF).collect()
