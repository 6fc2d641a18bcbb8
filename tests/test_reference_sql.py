"""Every job with a stated result is compared with its DuckDB reference query.

The reference SQL is an independent statement of the same rules, run by a
different engine over the same Parquet tables, including the copy with
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

import oracle
from coinframe.plans import checks, dashboard, ingest, layers, refresh
from coinframe.plans import sql_reference as ref

# name -> (job, reference SQL, number of leading key columns to sort on, row order matters)
CASES = {
    "stage_prices": (layers.stage_prices, ref.STAGE_PRICES, 4, False),
    "stage_sentiment": (layers.stage_sentiment, ref.STAGE_SENTIMENT, 1, False),
    "stg_market_prices": (layers.stg_market_prices, ref.STG_MARKET_PRICES, 4, False),
    "stg_market_sentiment": (layers.stg_market_sentiment, ref.STG_MARKET_SENTIMENT, 1, False),
    "stage_prices_dedup_first": (layers.stage_prices_dedup_first, ref.STAGE_PRICES_DEDUP_FIRST, 4, False),
    "rejected_price_rows": (layers.rejected_price_rows, ref.REJECTED_PRICE_ROWS, 7, False),
    "stage_row_counts": (layers.stage_row_counts, ref.STAGE_ROW_COUNTS, 3, False),
    "build_dim_asset": (layers.build_dim_asset, ref.BUILD_DIM_ASSET, 3, False),
    "dim_asset_latest_labels": (layers.dim_asset_latest_labels, ref.DIM_ASSET_LATEST_LABELS, 1, False),
    "build_fact_market_daily": (layers.build_fact_market_daily, ref.BUILD_FACT_MARKET_DAILY, 2, False),
    "compute_market_features": (layers.compute_market_features, ref.COMPUTE_MARKET_FEATURES, 2, False),
    "build_mart_volatility": (layers.build_mart_volatility, ref.BUILD_MART_VOLATILITY, 4, False),
    "join_sentiment": (layers.join_sentiment, ref.JOIN_SENTIMENT, 2, False),
    "join_asset_dim": (layers.join_asset_dim, ref.JOIN_ASSET_DIM, 2, False),
    "asset_label_conflicts": (layers.asset_label_conflicts, ref.ASSET_LABEL_CONFLICTS, 1, False),
    "dimension_drift": (layers.dimension_drift, ref.DIMENSION_DRIFT, 1, False),
    "recent_ingests": (checks.recent_ingests, ref.RECENT_INGESTS, 14, False),
    "daily_ingest_counts": (checks.daily_ingest_counts, ref.DAILY_INGEST_COUNTS, 1, False),
    "check_recent_price_nulls": (checks.check_recent_price_nulls, ref.CHECK_RECENT_PRICE_NULLS, 2, False),
    "check_recent_sentiment_nulls": (checks.check_recent_sentiment_nulls, ref.CHECK_RECENT_SENTIMENT_NULLS, 2, False),
    "check_duplicate_keys": (checks.check_duplicate_keys, ref.CHECK_DUPLICATE_KEYS, 2, False),
    "check_freshness": (checks.check_freshness, ref.CHECK_FRESHNESS, 3, False),
    "check_volume_anomaly": (checks.check_volume_anomaly, ref.CHECK_VOLUME_ANOMALY, 1, False),
    "check_sentiment_coverage": (checks.check_sentiment_coverage, ref.CHECK_SENTIMENT_COVERAGE, 2, False),
    "missing_sentiment_dates": (checks.missing_sentiment_dates, ref.MISSING_SENTIMENT_DATES, 1, False),
    "check_not_null": (checks.check_not_null, ref.CHECK_NOT_NULL, 2, False),
    "check_unique": (checks.check_unique, ref.CHECK_UNIQUE, 2, False),
    "check_accepted_values": (checks.check_accepted_values, ref.CHECK_ACCEPTED_VALUES, 3, False),
    "check_relationships": (checks.check_relationships, ref.CHECK_RELATIONSHIPS, 1, False),
    "check_sentiment_range": (checks.check_sentiment_range, ref.CHECK_SENTIMENT_RANGE, 2, False),
    "check_non_negative": (checks.check_non_negative, ref.CHECK_NON_NEGATIVE, 2, False),
    "check_no_future_dates": (checks.check_no_future_dates, ref.CHECK_NO_FUTURE_DATES, 3, False),
    "check_high_low_order": (checks.check_high_low_order, ref.CHECK_HIGH_LOW_ORDER, 2, False),
    "daily_quality_checks": (checks.daily_quality_checks, ref.DAILY_QUALITY_CHECKS, 1, False),
    "data_test_report": (checks.data_test_report, ref.DATA_TEST_REPORT, 3, False),
    "filter_domain": (dashboard.filter_domain, ref.FILTER_DOMAIN, 3, False),
    "filter_mart": (dashboard.filter_mart, ref.FILTER_MART, 4, False),
    "latest_snapshot": (dashboard.latest_snapshot, ref.LATEST_SNAPSHOT, 1, False),
    "market_kpis": (dashboard.market_kpis, ref.MARKET_KPIS, 1, False),
    "drawdown_comparison": (dashboard.drawdown_comparison, ref.DRAWDOWN_COMPARISON, 1, False),
    "price_volatility_series": (dashboard.price_volatility_series, ref.PRICE_VOLATILITY_SERIES, 4, False),
    "regime_timeline": (dashboard.regime_timeline, ref.REGIME_TIMELINE, 3, False),
    "sentiment_vs_return": (dashboard.sentiment_vs_return, ref.SENTIMENT_VS_RETURN, 3, False),
    "mart_newest_first": (dashboard.mart_newest_first, ref.MART_NEWEST_FIRST, 0, True),
    "latest_classified": (dashboard.latest_classified, ref.LATEST_CLASSIFIED, 0, True),
    "latest_features": (dashboard.latest_features, ref.LATEST_FEATURES, 0, True),
    "regime_distribution": (dashboard.regime_distribution, ref.REGIME_DISTRIBUTION, 0, True),
    "rows_per_symbol": (dashboard.rows_per_symbol, ref.ROWS_PER_SYMBOL, 0, True),
    "sentiment_return_correlation": (dashboard.sentiment_return_correlation, ref.SENTIMENT_RETURN_CORRELATION, 1, False),
    "regime_by_sentiment": (dashboard.regime_by_sentiment, ref.REGIME_BY_SENTIMENT, 2, False),
    "regime_transitions": (dashboard.regime_transitions, ref.REGIME_TRANSITIONS, 3, False),
    "price_date_gaps": (dashboard.price_date_gaps, ref.PRICE_DATE_GAPS, 2, False),
    "price_revisions": (dashboard.price_revisions, ref.PRICE_REVISIONS, 2, False),
    "late_price_rows": (dashboard.late_price_rows, ref.LATE_PRICE_ROWS, 7, False),
    "tracked_asset_freshness": (dashboard.tracked_asset_freshness, ref.TRACKED_ASSET_FRESHNESS, 1, False),
    "asset_return_summary": (dashboard.asset_return_summary, ref.ASSET_RETURN_SUMMARY, 1, False),
    "regime_spells": (dashboard.regime_spells, ref.REGIME_SPELLS, 3, False),
    "stale_price_runs": (dashboard.stale_price_runs, ref.STALE_PRICE_RUNS, 3, False),
    "market_beta_30d": (dashboard.market_beta_30d, ref.MARKET_BETA_30D, 2, False),
    "decode_price_payload": (ingest.decode_price_payload, ref.DECODE_PRICE_PAYLOAD, 11, False),
    "decode_sentiment_payload": (ingest.decode_sentiment_payload, ref.DECODE_SENTIMENT_PAYLOAD, 6, False),
    "join_asset_metadata": (ingest.join_asset_metadata, ref.JOIN_ASSET_METADATA, 1, False),
    "ingest_scope": (ingest.ingest_scope, ref.INGEST_SCOPE, 14, False),
    "replay_dim_merges": (refresh.replay_dim_merges, ref.REPLAY_DIM_MERGES, 1, False),
    "merge_dim_asset": (refresh.merge_dim_asset, ref.MERGE_DIM_ASSET, 1, False),
    "layer_row_counts": (refresh.layer_row_counts, ref.LAYER_ROW_COUNTS_WITH_STATUS, 1, False),
    "scan_csv": (refresh.scan_csv, ref.SCAN_CSV, 14, False),
    "full_refresh": (refresh.full_refresh, ref.FULL_REFRESH, 1, False),
    "merge_fact_daily": (refresh.merge_fact_daily, ref.MERGE_FACT_DAILY, 2, False),
    "publish_layers": (refresh.publish_layers, ref.PUBLISH_LAYERS, 1, False),
    "restate_late_data": (refresh.restate_late_data, ref.BUILD_MART_VOLATILITY, 4, False),
    "ingest_prices_daily": (ingest.ingest_prices_daily, ref.INGEST_PRICES_DAILY, 14, False),
    "ingest_sentiment_daily": (ingest.ingest_sentiment_daily, ref.INGEST_SENTIMENT_DAILY, 7, False),
    "backfill_prices": (ingest.backfill_prices, ref.BACKFILL_PRICES, 14, False),
    "build_daily_candles": (refresh.build_daily_candles, ref.BUILD_DAILY_CANDLES, 2, False),
    "build_asset_history": (refresh.build_asset_history, ref.BUILD_ASSET_HISTORY, 2, False),
    "sentiment_label_consistency": (checks.sentiment_label_consistency, ref.SENTIMENT_LABEL_CONSISTENCY, 1, False),
    "failed_price_fetches": (checks.failed_price_fetches, ref.FAILED_PRICE_FETCHES, 2, False),
    "refresh_recent_sentiment": (refresh.refresh_recent_sentiment, ref.REFRESH_RECENT_SENTIMENT, 1, False),
}


def _compare(spark, data_dir, name):
    job, sql, width, ordered = CASES[name]
    actual = oracle.spark_rows(job(spark, data_dir))
    expected = oracle.duck(data_dir, sql)
    oracle.assert_same(actual, expected, ordered=ordered, sort_on=width or None)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_small_tables(spark, small_dir, name):
    _compare(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_tables(spark, odd_dir, name):
    _compare(spark, odd_dir, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_medium_tables(spark, medium_dir, name):
    _compare(spark, medium_dir, name)


def test_backfill_matches_reference_where_backfills_exist(spark, data_root):
    _compare(spark, os.path.join(data_root, "sf0.1"), "backfill_prices")


def test_detail_table_order(spark, small_dir):
    rows = oracle.spark_rows(dashboard.detail_table(spark, small_dir))
    keys = [(r[0], r[1]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (-k[0].toordinal(), k[1]))
    expected = oracle.duck(small_dir, ref.DETAIL_TABLE)
    oracle.assert_same(rows, expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_data_test_report_agrees_with_each_test(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = {(r.test_type, r.model, r.column_name): (r.failures, r.passed)
              for r in checks.data_test_report(spark, data_dir).collect()}
    assert len(report) == 26
    for model, column, failures, passed in oracle.duck(data_dir, ref.CHECK_NOT_NULL):
        assert report[("not_null", model, column)] == (failures, passed)
    for model, column, failures, passed in oracle.duck(data_dir, ref.CHECK_UNIQUE):
        assert report[("unique", model, column)] == (failures, passed)
    rejected = oracle.duck(data_dir, ref.CHECK_ACCEPTED_VALUES)
    for model, column in [("stg_market_sentiment", "classification"), ("mart_volatility", "volatility_regime")]:
        total = sum(r[3] for r in rejected if r[0] == model and r[1] == column)
        assert report[("accepted_values", model, column)] == (total, total == 0)
    orphans = sum(r[1] for r in oracle.duck(data_dir, ref.CHECK_RELATIONSHIPS))
    assert report[("relationships", "fact_market_daily", "asset_id")][0] == orphans
    assert report[("sql", "fact_market_daily", "non_negative")][0] == len(oracle.duck(data_dir, ref.CHECK_NON_NEGATIVE))
    assert report[("sql", "fact_market_daily", "no_future_dates")][0] == len(
        oracle.duck(data_dir, ref.CHECK_NO_FUTURE_DATES))
    assert report[("sql", "fact_market_daily", "unique_key")][0] == 0
    assert report[("sql", "stg_market_sentiment", "fear_greed_range")][0] == 0
