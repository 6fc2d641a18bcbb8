"""Payload decoding, labelling, load scope and the raw append, on made-up payloads.

Every JSON body below is invented for the test; none is a real API response.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from coinframe.functions.timefmt import manual_batch_id
from coinframe.operators import ingest
from coinframe.plans import ingest as ingest_jobs
from coinframe.schemas import (
    ASSET_PAYLOADS, PRICE_PAYLOADS, RAW_PRICES, RAW_SENTIMENT, SENTIMENT_PAYLOADS, TRACKED_ASSETS,
)
from coinframe.sources import payloads, sinks

FETCHED = dt.datetime(2024, 3, 2, 6, 0)
DAY_MS = 86_400_000
T0 = 1_709_251_200_000  # 2024-03-01 00:00 UTC in epoch milliseconds


def body(n=3, vols=None, caps=None, none_at=None):
    prices = [[T0 + i * DAY_MS, None if i == none_at else 10.0 + i] for i in range(n)]
    vols = [[T0 + i * DAY_MS, 100.0 + i] for i in range(n if vols is None else vols)]
    caps = [[T0 + i * DAY_MS, 1000.0 + i] for i in range(n if caps is None else caps)]
    return json.dumps({"prices": prices, "total_volumes": vols, "market_caps": caps})


def landed(spark, rows):
    return spark.createDataFrame([(a, b, FETCHED, "batch-1") for a, b in rows], PRICE_PAYLOADS)


def test_volume_and_cap_are_matched_by_position(spark):
    df = payloads.decode_price_payload(landed(spark, [("x", body(3, vols=2, caps=4))])).orderBy("seq").collect()
    assert [r.seq for r in df] == [0, 1, 2]
    assert [r.volume for r in df] == [100.0, 101.0, None]
    assert [r.market_cap for r in df] == [1000.0, 1001.0, 1002.0]
    assert df[0].date == dt.date(2024, 3, 1) and df[2].date == dt.date(2024, 3, 3)
    assert all(r.open == r.high == r.low == r.close for r in df)


def test_unreadable_payloads_add_nothing(spark):
    bad = [("a", None), ("b", body(3)[:40]), ("c", '{"status": {"error_code": 429}}'),
           ("d", '{"market_caps": [[1, 2]]}'), ("e", "not json")]
    assert payloads.decode_price_payload(landed(spark, bad)).count() == 0


def test_null_point_gives_null_close(spark):
    rows = payloads.decode_price_payload(landed(spark, [("x", body(2, none_at=1))])).orderBy("seq").collect()
    assert [r.close for r in rows] == [10.0, None]


def test_repeated_landing_counts_once_in_a_load(spark):
    same = [("x", body(2)), ("x", body(2))]
    assert payloads.decode_price_payload(landed(spark, same)).count() == 4
    assets = spark.createDataFrame([], ASSET_PAYLOADS)
    assert ingest.daily_price_batch(landed(spark, same), assets).count() == 2


def sentiment_body(items):
    return json.dumps({"name": "index", "data": items, "metadata": {"error": None}})


def test_sentiment_decoding(spark):
    items = [{"value": "57", "value_classification": "Greed", "timestamp": "1709251200"},
             {"value": "57.5", "value_classification": "Greed", "timestamp": "1709164800"}]
    rows_in = [(sentiment_body(items), FETCHED, "b"), (sentiment_body([]), FETCHED, "b"),
               (None, FETCHED, "b"), ('{"data": [', FETCHED, "b")]
    df = spark.createDataFrame(rows_in, SENTIMENT_PAYLOADS)
    rows = payloads.decode_sentiment_payload(df).orderBy("seq").collect()
    assert [(r.date, r.value, r.classification, r.seq) for r in rows] == [
        (dt.date(2024, 3, 1), 57, "Greed", 0), (dt.date(2024, 2, 29), None, "Greed", 1)]


def test_labels_from_newest_usable_metadata_with_fallbacks(spark):
    meta = spark.createDataFrame([
        ("x", json.dumps({"symbol": "old", "name": "Old"}), FETCHED, "b1"),
        ("x", json.dumps({"symbol": "xx", "name": "Ex"}), FETCHED + dt.timedelta(days=1), "b2"),
        ("x", '{"symbol": "broken"', FETCHED + dt.timedelta(days=2), "b3"),
        ("y", json.dumps({"error": "not found"}), FETCHED, "b1"),
        ("w", json.dumps({"name": "Only Name"}), FETCHED, "b1"),
    ], ASSET_PAYLOADS)
    prices = landed(spark, [("x", body(1)), ("y", body(1)), ("w", body(1)), ("z-coin", body(1))])
    got = {r.asset_id: (r.symbol, r.name) for r in ingest.asset_labels(meta, prices).collect()}
    assert got == {"x": ("XX", "Ex"), "y": ("Y", "y"), "w": ("W", "Only Name"), "z-coin": ("Z-COIN", "z-coin")}


def test_ingest_scope(spark):
    raw = spark.createDataFrame([
        (a, "S", "N", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, FETCHED, "t", "b", 0)
        for a, d in [(" BTC ", dt.date(2024, 3, 10)), ("btc", dt.date(2024, 3, 10)),
                     ("btc", dt.date(2024, 3, 8)), ("eth", dt.date(2024, 3, 10)), (None, dt.date(2024, 3, 10))]
    ], RAW_PRICES)
    tracked = spark.createDataFrame([("btc", dt.date(2024, 1, 1), None), ("BTC ", dt.date(2024, 1, 1), 30)],
                                    TRACKED_ASSETS)
    rows = ingest.ingest_scope(raw, tracked, "2024-03-10", days=2).collect()
    assert sorted(r.asset_id for r in rows) == [" BTC ", "btc"]


def test_backfill_takes_long_histories_of_tracked_assets(spark):
    long_body = body(40)
    prices = landed(spark, [("btc", long_body), ("btc", long_body), ("eth", body(40)), ("btc", body(3))])
    tracked = spark.createDataFrame([("BTC", dt.date(2024, 3, 20), 5), ("btc", dt.date(2024, 3, 20), 10)],
                                    TRACKED_ASSETS)
    meta = spark.createDataFrame([], ASSET_PAYLOADS)
    rows = ingest.backfill_batch(prices, meta, tracked, "2024-04-15 05:00:00",
                                 manual_batch_id("2024-04-15 05:00:00")).collect()
    assert {r.asset_id for r in rows} == {"btc"}
    assert min(r.date for r in rows) == dt.date(2024, 3, 10)
    assert len(rows) == 40 - 9
    assert {r._batch_id for r in rows} == {"manual_20240415_050000"}
    assert {r._source for r in rows} == {"coingecko_backfill"}


def test_raw_append_is_idempotent_per_batch(spark, scratch):
    table = os.path.join(scratch, "raw_prices")
    batch = spark.createDataFrame([
        ("btc", "BTC", "B", dt.date(2024, 3, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, FETCHED, "t", "b1", 0),
    ], RAW_PRICES)
    sinks.append_raw(batch, table)
    sinks.append_raw(batch, table)
    other = batch.withColumn("_batch_id", F.lit("b2"))
    sinks.append_raw(other, table)
    back = sinks.read_raw(spark, table, RAW_PRICES)
    assert back.columns == RAW_PRICES.fieldNames()
    assert sorted(r._batch_id for r in back.collect()) == ["b1", "b2"]


def test_daily_load_appends_and_rerun_does_not_duplicate(spark, small_dir, scratch):
    raw_dir = os.path.join(scratch, "raw")
    first = ingest_jobs.ingest_prices_daily(spark, small_dir, raw_dir=raw_dir).count()
    again = ingest_jobs.ingest_prices_daily(spark, small_dir, raw_dir=raw_dir).count()
    given = spark.read.parquet(os.path.join(small_dir, "raw_prices.parquet")).count()
    assert first == again > given


def test_daily_load_gate_fails_on_recent_null_keys(spark, small_dir, scratch):
    with pytest.raises(RuntimeError, match="null gate failed"):
        ingest_jobs.ingest_prices_daily(spark, small_dir, as_of="2026-06-22 07:00:00",
                                        raw_dir=os.path.join(scratch, "raw"))


def test_loader_fallback_style(spark):
    meta = spark.createDataFrame([], ASSET_PAYLOADS)
    prices = landed(spark, [("matic-network", body(1))])
    row = ingest.asset_labels(meta, prices, fallback="loader").collect()[0]
    assert (row.symbol, row.name) == ("MATIC", "Matic-Network")
    with pytest.raises(ValueError):
        ingest.asset_labels(meta, prices, fallback="other")


def test_sentiment_scope_keeps_the_thirty_day_lookback(spark):
    days = [dt.date(2024, 3, 10) - dt.timedelta(days=i) for i in (0, 29, 30)] + [None]
    df = spark.createDataFrame([(d, 50, "Neutral", FETCHED, "t", "b", 0) for d in days] * 2, RAW_SENTIMENT)
    rows = ingest.sentiment_scope(df, "2024-03-10").collect()
    assert sorted(r.date for r in rows) == sorted([days[0], days[1]] * 2)


def test_raw_append_adds_late_landings_of_a_stored_batch(spark, scratch):
    table = os.path.join(scratch, "raw_prices")
    first = spark.createDataFrame([
        ("btc", "BTC", "B", dt.date(2024, 3, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, FETCHED, "t", "b1", 0),
        (None, "X", "X", dt.date(2024, 3, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, FETCHED, "t", "b1", 1),
    ], RAW_PRICES)
    late = spark.createDataFrame([
        ("eth", "ETH", "E", dt.date(2024, 3, 1), 2.0, 2.0, 2.0, 2.0, 1.0, 1.0, FETCHED, "t", "b1", 0),
    ], RAW_PRICES)
    sinks.append_raw(first, table)
    sinks.append_raw(first.unionByName(late), table)
    back = sorted((r.asset_id or "", r._seq) for r in sinks.read_raw(spark, table, RAW_PRICES).collect())
    assert back == [("", 1), ("btc", 0), ("eth", 0)]


def test_out_of_range_epochs_give_null_dates(spark):
    # made-up corrupt timestamps: far outside any real date
    df = spark.createDataFrame([(9.0e18,), (1.0e30,), (float("nan"),), (1709251200000.0,)], "ms double")
    from coinframe.functions.timefmt import epoch_ms_to_date, epoch_s_to_date

    got = [r[0] for r in df.select(epoch_ms_to_date("ms")).collect()]
    assert got == [None, None, None, dt.date(2024, 3, 1)]
    s = spark.createDataFrame([("99999999999999",), ("x",), ("1709251200",)], "s string")
    assert [r[0] for r in s.select(epoch_s_to_date("s")).collect()] == [None, None, dt.date(2024, 3, 1)]
