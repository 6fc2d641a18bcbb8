"""Upserts, incremental restatement, replayed merges, the full refresh and CSV round trips.

Prices, assets and timestamps in hand-built rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import oracle
from coinframe.operators import dimension, incremental, ingest, merge, staging
from coinframe.plans import layers, refresh
from coinframe.schemas import DIM_ASSET, FACT_MARKET_DAILY, RAW_SENTIMENT
from coinframe.sources import parts, sinks, tables

UPDATED = dt.datetime(2026, 7, 1, 7, 30)
OLD = dt.datetime(2026, 5, 31, 7, 42)


def dim_rows(spark, rows):
    return spark.createDataFrame(rows, DIM_ASSET)


def test_merge_dim_keeps_first_seen_and_never_deletes(spark):
    target = dim_rows(spark, [
        ("a", "A", "Alpha", dt.date(2024, 1, 1), dt.date(2024, 5, 1), OLD),
        ("gone", "G", "Gone", dt.date(2023, 1, 1), dt.date(2023, 2, 1), OLD),
    ])
    source = spark.createDataFrame([
        ("a", "A2", None, dt.date(2023, 6, 1), dt.date(2024, 6, 1)),
        ("new", "N", "New", dt.date(2024, 2, 1), dt.date(2024, 6, 1)),
    ], "asset_id string, symbol string, name string, first_seen_date date, last_seen_date date")
    got = {r.asset_id: tuple(r)[1:] for r in merge.merge_dim_asset(target, source, UPDATED).collect()}
    assert got == {
        "a": ("A2", None, dt.date(2024, 1, 1), dt.date(2024, 6, 1), UPDATED),
        "gone": ("G", "Gone", dt.date(2023, 1, 1), dt.date(2023, 2, 1), OLD),
        "new": ("N", "New", dt.date(2024, 2, 1), dt.date(2024, 6, 1), UPDATED),
    }


def test_merge_rejects_duplicate_source_keys(spark):
    target = dim_rows(spark, [])
    source = spark.createDataFrame([("a", "A", "x", None, None), ("a", "B", "y", None, None)],
                                   "asset_id string, symbol string, name string, first_seen_date date, "
                                   "last_seen_date date")
    with pytest.raises(ValueError, match="duplicate source key"):
        merge.merge_dim_asset(target, source).collect()


def fact(asset, day, close, fear_greed, at=OLD):
    return (asset, day, close, close, close, close, 1.0, 1.0, 0.1, 0.1, 0.0, fear_greed, at)


def test_merge_fact_overwrites_with_null(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    target = spark.createDataFrame([fact("a", d1, 1.0, 40), fact("a", d2, 2.0, 41)], FACT_MARKET_DAILY)
    source = spark.createDataFrame([fact("a", d2, 3.0, None), fact("b", d2, 5.0, 7)], FACT_MARKET_DAILY)
    got = {(r.asset_id, r.date): (r.close, r.fear_greed, r._updated_at)
           for r in merge.merge_fact_daily(target, source, UPDATED).collect()}
    assert got == {("a", d1): (1.0, 40, OLD), ("a", d2): (3.0, None, UPDATED), ("b", d2): (5.0, 7, UPDATED)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_restatement_equals_full_rebuild_and_rerun_changes_nothing(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    raw_p, raw_s = tables.raw_prices(spark, data_dir), tables.raw_sentiment(spark, data_dir)
    split = "2026-06-01 00:00:00"
    before = F.col("_ingested_at") < F.lit(split).cast("timestamp_ntz")
    state_dir = os.path.join(scratch, "state")
    refresh.save_full_state(spark, state_dir, raw_p.filter(before), raw_s.filter(before))
    once = refresh.apply_raw_batch(spark, state_dir, raw_p.filter(~before), raw_s.filter(~before))
    full = layers.build_mart_volatility(spark, data_dir)
    oracle.assert_same(oracle.spark_rows(once.mart.select(*full.columns)), oracle.spark_rows(full), sort_on=4)
    twice = incremental.apply_batch(once, raw_p.filter(~before), raw_s.filter(~before))
    oracle.assert_same(oracle.spark_rows(twice.mart.select(*full.columns)), oracle.spark_rows(full), sort_on=4)
    full_fact = layers.build_fact_market_daily(spark, data_dir).drop("_updated_at")
    oracle.assert_same(oracle.spark_rows(once.fact.select(*full_fact.columns)), oracle.spark_rows(full_fact),
                       sort_on=2)


def data_files(folder: str) -> dict[str, float]:
    """Every data file below ``folder`` with the time of its last change."""
    found = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return {f: os.path.getmtime(f) for f in found}


def test_a_batch_of_one_asset_writes_only_its_bucket(spark, small_dir, scratch):
    raw_p, raw_s = tables.raw_prices(spark, small_dir), tables.raw_sentiment(spark, small_dir)
    state = refresh.save_full_state(spark, scratch, raw_p, raw_s, buckets=4)
    asset = state.prices.first().asset_id
    parts_before, files = parts.current_parts(spark, scratch), data_files(scratch)
    batch = raw_p.filter(staging.normalize_key("asset_id") == asset).withColumn("_ingested_at", F.lit("2027-01-01 06:00:00").cast("timestamp_ntz"))
    refresh.apply_raw_batch(spark, scratch, batch, raw_s.limit(0))
    after = parts.current_parts(spark, scratch)
    assert len({part for table, part in after if table == "prices"}) > 1
    changed = {key for key in after if after[key] != parts_before.get(key)}
    assert len(changed) == 2 and {table for table, _ in changed} == {"prices", "derived"} and len({part for _, part in changed}) == 1
    assert files.items() <= data_files(scratch).items()


def test_recent_sentiment_leaves_older_days_and_their_files_alone(spark, scratch, monkeypatch):
    """Day 1 is stored and corrected too late; day 20 is corrected, once with an invalid value; day 21 is new. All made up."""
    def loaded(rows):
        return spark.createDataFrame([(dt.date(2024, 5, d), v, c, dt.datetime(2024, 5, t), "src", f"run{t}", 0) for d, v, c, t in rows], RAW_SENTIMENT)

    refresh.update_sentiment(spark, scratch, loaded([(1, 10, "Fear", 2), (20, 50, "Neutral", 21), (19, 40, "Fear", 20)]))
    before, files = parts.current_parts(spark, scratch), data_files(scratch)
    late = loaded([(1, 99, "Greed", 22), (20, 60, None, 22), (20, 999, "Greed", 23), (19, -1, "Greed", 23), (21, 70, "Greed", 22)])
    for _ in range(2):
        got = refresh.update_sentiment(spark, scratch, ingest.sentiment_scope(late, "2024-05-21", 10))
        assert sorted(tuple(r) for r in got.collect()) == [
            (dt.date(2024, 5, 1), 10, "Fear", "run2"), (dt.date(2024, 5, 19), 40, "Fear", "run20"),
            (dt.date(2024, 5, 20), 60, None, "run22"), (dt.date(2024, 5, 21), 70, "Greed", "run22")]
    after = parts.current_parts(spark, scratch)
    assert {part for (_, part), folder in after.items() if before.get(("stg_sentiment", part)) != folder} == {"2024-05-20", "2024-05-21"}
    assert files.items() <= data_files(scratch).items()
    monkeypatch.setattr(refresh, "FOLD_AFTER", 1)
    folded = refresh.update_sentiment(spark, scratch, ingest.sentiment_scope(late, "2024-05-21", 10))
    assert set(parts.current_parts(spark, scratch)) == {("stg_sentiment", "base")} and sorted(folded.collect()) == sorted(got.collect())


def test_replayed_daily_merges_match_a_day_by_day_loop(spark, small_dir):
    """Closed form against the literal procedure: one upsert per ingest day, in order."""
    valid = staging.valid_prices(tables.raw_prices(spark, small_dir)).withColumn(
        "_day", F.to_date("_ingested_at"))
    days = sorted(r._day for r in valid.select("_day").distinct().collect())
    current = spark.createDataFrame([], DIM_ASSET)
    for day in days:
        batch = staging.dedup_prices(valid.filter(F.col("_day") == day).drop("_day"))
        source = dimension.dim_asset_latest_labels(batch)
        current = spark.createDataFrame(merge.merge_dim_asset(current, source).collect(), DIM_ASSET)
    expected = oracle.spark_rows(current.drop("_updated_at"))
    actual = oracle.spark_rows(refresh.replay_dim_merges(spark, small_dir))
    oracle.assert_same(actual, expected, sort_on=1)


def test_full_refresh_rerun_is_idempotent(spark, small_dir, scratch):
    lake = os.path.join(scratch, "lake")
    first = {r.table_name: r.row_count for r in refresh.full_refresh(spark, small_dir, lake).collect()}
    mart_a = oracle.spark_rows(sinks.read_latest(spark, os.path.join(lake, "mart_volatility")))
    second = {r.table_name: r.row_count for r in refresh.full_refresh(spark, small_dir, lake).collect()}
    mart_b = oracle.spark_rows(sinks.read_latest(spark, os.path.join(lake, "mart_volatility")))
    assert first == second and all(v > 0 for v in first.values())
    oracle.assert_same(mart_a, mart_b, sort_on=4)


def test_csv_export_round_trip(spark, small_dir, scratch):
    back = refresh.export_csv(spark, small_dir, os.path.join(scratch, "exp"))
    expected = layers.compute_market_features(spark, small_dir)
    assert back.schema == expected.schema
    oracle.assert_same(oracle.spark_rows(back), oracle.spark_rows(expected), sort_on=2)


def test_reload_keeps_declared_schema(spark, small_dir, scratch):
    reloaded = refresh.reload_from_csv(spark, small_dir, os.path.join(scratch, "reload"))
    assert reloaded.schema.simpleString() == FACT_MARKET_DAILY.simpleString()
    expected = layers.compute_market_features(spark, small_dir).select(*FACT_MARKET_DAILY.fieldNames()[:-1])
    oracle.assert_same(oracle.spark_rows(reloaded.drop("_updated_at")), oracle.spark_rows(expected), sort_on=2)


def test_scan_csv_infers_types(spark, small_dir, scratch):
    back = refresh.scan_csv(spark, small_dir, os.path.join(scratch, "csv"))
    types = dict((f.name, f.dataType.simpleString()) for f in back.schema.fields)
    assert types["date"] == "date" and types["close"] == "double" and types["_seq"] == "bigint"
    assert types["_ingested_at"] == "timestamp"
    assert back.count() == tables.raw_prices(spark, small_dir).count()


def test_publish_layers_creates_typed_tables_views_and_reports_counts(spark, small_dir, scratch):
    out = {r.table_name: r.row_count for r in refresh.publish_layers(spark, small_dir, scratch).collect()}
    staged = layers.stage_prices(spark, small_dir).count()
    assert out["staged.stg_prices"] == out["staged.stg_market_prices"] == out["staging.staged_count"] == staged
    assert out["staging.raw_count"] == tables.raw_prices(spark, small_dir).count()
    assert spark.table("curated.fact_market_daily").schema.simpleString() == FACT_MARKET_DAILY.simpleString()
    shown = {r.tableName for r in spark.sql("SHOW TABLES IN raw").collect()}
    assert shown == {"raw_prices", "raw_sentiment"}


def test_truncate_reload_fills_defaults(spark, scratch):
    from coinframe.sources import catalog

    catalog.create_layers(spark, scratch)
    partial = spark.createDataFrame([("btc", dt.date(2024, 1, 1), 1.0)], "asset_id string, date date, close double")
    out = catalog.truncate_reload(spark, partial, "staged.stg_prices").collect()
    assert len(out) == 1 and out[0]._processed_at is not None and out[0].symbol is None


def test_merge_fact_daily_job_against_brute_force(spark, small_dir, scratch):
    split = "2026-06-01 00:00:00"
    raw_p, raw_s = tables.raw_prices(spark, small_dir), tables.raw_sentiment(spark, small_dir)
    before = F.col("_ingested_at") < F.lit(split).cast("timestamp_ntz")
    from coinframe.operators import features as feats

    target = {(r.asset_id, r.date): tuple(r) for r in feats.fact_market_daily(
        staging.stage_prices(raw_p.filter(before)), staging.stage_sentiment(raw_s.filter(before))).collect()}
    source = {(r.asset_id, r.date): tuple(r) for r in feats.fact_market_daily(
        staging.stage_prices(raw_p), staging.stage_sentiment(raw_s)).collect()
        if r.date >= dt.date(2026, 5, 2)}
    expected = {**target, **source}
    got = refresh.merge_fact_daily(spark, small_dir, split, out_dir=os.path.join(scratch, "fact"))
    oracle.assert_same(oracle.spark_rows(got), oracle.rows_of(expected.values()), sort_on=2)


def test_dashboard_refresh_writes_every_view(spark, small_dir, scratch):
    from coinframe.plans import dashboard

    report = {r.view: r.row_count for r in dashboard.dashboard_report(spark, small_dir, scratch).collect()}
    assert report["detail_table"] == dashboard.detail_table(spark, small_dir).count()
    assert report["market_kpis"] == 1 and report["filter_domain"] == 1
    assert report["drawdown_comparison"] == dashboard.latest_snapshot(spark, small_dir).count()
    assert set(report) == {"filter_domain", "market_kpis", "price_volatility_series", "regime_timeline",
                           "sentiment_vs_return", "drawdown_comparison", "detail_table"}
