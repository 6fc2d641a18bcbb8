"""Appends, payloads, CSV and reloads in cases that once lost or invented rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinframe.operators.analytics import assets_per_ingest_day, volatility_percentiles
from coinframe.operators.ingest import daily_price_batch, label_fallback
from coinframe.schemas import RAW_PRICES
from coinframe.sources import catalog
from coinframe.sources.payloads import decode_price_payload, decode_sentiment_payload, parse_asset_metadata
from coinframe.sources.sinks import append_raw, read_csv, read_raw, write_csv

DAY = dt.datetime(2024, 5, 1, 6)
PRICES = '{"prices": [[1714521600000, 2.5]]}'


def test_another_response_of_a_fetch_is_appended_once(spark, scratch):
    make = lambda close: spark.createDataFrame([("a", DAY, "b", 0, close)], "asset_id string, _ingested_at timestamp_ntz, _batch_id string, _seq long, close double")
    table = f"{scratch}/raw"
    for close in (1.0, 2.0, 1.0, 2.0):
        append_raw(make(close), table)
    assert sorted(r.close for r in spark.read.parquet(table).collect()) == [1.0, 2.0]


def test_stored_points_do_not_depend_on_how_landings_are_grouped(spark, scratch):
    """Two responses of one fetch that hold the same point, and one landing that is repeated."""
    bodies = [PRICES, PRICES[:-1] + ', "market_caps": []}', PRICES]
    landed = [spark.createDataFrame([("a", b, DAY, "run")], "asset_id string, body string, fetched_at timestamp_ntz, batch_id string") for b in bodies]
    labels = spark.createDataFrame([], "asset_id string, body string, fetched_at timestamp_ntz, batch_id string")
    for table, loads in (("together", [reduce(DataFrame.union, landed)]), ("in_turn", landed)):
        for load in loads * 2:
            append_raw(daily_price_batch(load, labels), f"{scratch}/{table}")
        assert [(r.close, r._seq) for r in read_raw(spark, f"{scratch}/{table}", RAW_PRICES).collect()] == [(2.5, 0), (2.5, 0)]


@pytest.mark.parametrize("asset_id, name", [("1inch", "1Inch"), ("ab-1cd", "Ab-1Cd"), ("matic-NETWORK", "Matic-Network"), ("über_coin 2x", "Über_Coin 2X"), ("", ""), (None, None)])
def test_loader_names_raise_every_letter_after_none(spark, asset_id, name):
    df = spark.createDataFrame([(asset_id,)], "asset_id string")
    assert df.select(label_fallback("asset_id", "loader")[1]).first()[0] == name


@pytest.mark.parametrize("body", [PRICES + " xyz", PRICES + PRICES, PRICES + "," + PRICES, PRICES[:-2], "", None])
def test_only_one_whole_document_is_decoded(spark, body):
    rows = spark.createDataFrame([("a", PRICES, DAY, "b"), ("b", body, DAY, "b")], "asset_id string, body string, fetched_at timestamp_ntz, batch_id string")
    assert [(r.asset_id, r.close) for r in decode_price_payload(rows).collect()] == [("a", 2.5)]
    assert [r.asset_id for r in parse_asset_metadata(rows).collect()] == ["a"]
    assert decode_sentiment_payload(rows).count() == 0


def test_csv_keeps_line_breaks(spark, scratch):
    df = spark.createDataFrame([("a", "two\nlines"), ("b", 'quo"te')], "asset_id string, name string")
    path = write_csv(df, f"{scratch}/out")
    assert sorted(tuple(r) for r in read_csv(spark, path, df.schema).collect()) == sorted(tuple(r) for r in df.collect())


def test_failed_reload_keeps_the_old_rows(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS reload_test")
    spark.sql(f"CREATE TABLE reload_test.t (a INT, b INT DEFAULT 7) USING parquet LOCATION '{scratch}/t'")
    try:
        rows = lambda df: sorted(tuple(r) for r in df.collect())
        assert rows(catalog.truncate_reload(spark, spark.createDataFrame([(1,)], "a int"), "reload_test.t")) == [(1, 7)]
        bad = spark.createDataFrame([(2,)], "a int").select(F.raise_error(F.lit("made to fail")).cast("int").alias("a"))
        with pytest.raises(Exception, match="made to fail"):
            catalog.truncate_reload(spark, bad, "reload_test.t")
        assert rows(spark.table("reload_test.t")) == [(1, 7)]
        assert rows(catalog.truncate_reload(spark, spark.createDataFrame([(3,)], "a int"), "reload_test.t")) == [(3, 7)]
    finally:
        spark.sql("DROP TABLE reload_test.t")


def test_daily_statistics_do_not_depend_on_row_order(spark):
    mart = spark.range(30_000).select(F.lit(DAY.date()).alias("date"), (F.hash("id") / 7.0).alias("volatility_30d"))
    assert len({tuple(volatility_percentiles(mart.repartition(n)).first()) for n in (1, 3, 7)}) == 1
    raw = spark.createDataFrame([("", DAY), ("x", DAY), (None, DAY)], "asset_id string, _ingested_at timestamp_ntz")
    assert assets_per_ingest_day(raw).first().approx_assets == 2
