"""Assertions on physical plans: no Python in the hot path, pruned scans,
pushed filters, a broadcast sentiment side and the expected shuffles."""

from __future__ import annotations

import re

import pytest

from coinframe.plans import checks, dashboard, layers


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = [
    layers.stage_prices, layers.stage_sentiment, layers.build_fact_market_daily,
    layers.compute_market_features, layers.build_mart_volatility, layers.build_dim_asset,
    layers.join_asset_dim, checks.check_duplicate_keys, checks.daily_quality_checks,
    dashboard.latest_snapshot, dashboard.regime_transitions, dashboard.price_revisions,
    dashboard.approx_volatility_percentiles, dashboard.approx_assets_per_ingest_day,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", text)


def test_mart_broadcasts_sentiment_and_shuffles_prices_twice(spark, small_dir):
    text = plan_text(layers.build_mart_volatility(spark, small_dir))
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text
    price_exchanges = re.findall(r"Exchange hashpartitioning\(asset_id#\d+(?:, date#\d+)?, \d+\)", text)
    assert len(price_exchanges) == 2


def test_staging_pushes_filters_to_the_scan(spark, small_dir):
    text = plan_text(layers.stage_prices(spark, small_dir))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    for f in ["IsNotNull(asset_id)", "IsNotNull(date)", "IsNotNull(close)", "GreaterThan(close,0.0)"]:
        assert f in pushed


def test_narrow_query_reads_only_its_columns(spark, small_dir):
    text = plan_text(checks.check_sentiment_range(spark, small_dir))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert schema == "struct<date:date,value:int>"


def test_dedup_combines_before_the_shuffle(spark, small_dir):
    text = plan_text(layers.stage_prices(spark, small_dir))
    assert "partial_max" in text


WINDOW_JOBS = [
    layers.build_mart_volatility, layers.compute_market_features, layers.build_fact_market_daily,
    dashboard.regime_transitions, dashboard.price_date_gaps, dashboard.regime_spells,
    dashboard.asset_return_summary,
]


@pytest.mark.parametrize("job", WINDOW_JOBS, ids=lambda j: j.__name__)
def test_every_window_is_partitioned(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert re.search(r"\bWindow \[", text)
    # an unpartitioned window would pull every row into one task through a SinglePartition exchange
    assert "SinglePartition" not in text


def test_sentiment_side_is_broadcast(spark, small_dir):
    from coinframe.plans import layers

    assert "BroadcastHashJoin" in plan_text(layers.build_fact_market_daily(spark, small_dir))
