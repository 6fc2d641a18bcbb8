"""Streaming jobs against their batch equivalents, with arrivals split over several
micro-batches and a restart in the middle."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import oracle
from coinframe.operators import ingest
from coinframe.plans import layers
from coinframe.plans import sql_reference as ref
from coinframe.sources import tables
from coinframe.sources.sinks import LANDING
from coinframe.streaming import board as stream_board
from coinframe.streaming import ingest as stream_ingest
from coinframe.streaming import mart as stream_mart
from coinframe.streaming import staged as stream_staged


def land_in_parts(source: str, folder: str, parts: int, order_by: str, start: int = 0, stop: int | None = None):
    """Copy a table into ``folder`` as ``parts`` files in ``order_by`` order, oldest file first."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_by, "ascending")]))
    size = -(-table.num_rows // parts)
    stop = parts if stop is None else stop
    for i in range(start, stop):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_price_stream_equals_batch_load_and_survives_restart(spark, small_dir, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    source = os.path.join(small_dir, "price_payloads.parquet")
    land_in_parts(source, landing, 4, "fetched_at", stop=2)
    stream_ingest.stream_price_ingest(spark, small_dir, out, source=landing, max_files_per_trigger=1)
    land_in_parts(source, landing, 4, "fetched_at", start=2)
    got = stream_ingest.stream_price_ingest(spark, small_dir, out, source=landing, max_files_per_trigger=1)
    again = stream_ingest.stream_price_ingest(spark, small_dir, out, source=landing, max_files_per_trigger=1)
    expected = ingest.daily_price_batch(tables.read_table(spark, small_dir, "price_payloads"),
                                        tables.read_table(spark, small_dir, "asset_payloads")).drop(LANDING)
    oracle.assert_same(oracle.spark_rows(got), oracle.spark_rows(expected))
    assert again.count() == got.count()


def test_sentiment_stream_equals_batch_load(spark, small_dir, scratch):
    got = stream_ingest.stream_sentiment_ingest(spark, small_dir, os.path.join(scratch, "out"))
    expected = ingest.daily_sentiment_batch(tables.read_table(spark, small_dir, "sentiment_payloads")).drop(LANDING)
    oracle.assert_same(oracle.spark_rows(got), oracle.spark_rows(expected))


def test_staged_stream_equals_batch_staging_in_any_arrival_order(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "raw")
    land_in_parts(os.path.join(odd_dir, "raw_prices.parquet"), landing, 5, "_seq")
    got = stream_staged.stream_staged_prices(spark, odd_dir, os.path.join(scratch, "out"), source=landing,
                                             max_files_per_trigger=1)
    expected = layers.stg_market_prices(spark, odd_dir)
    oracle.assert_same(oracle.spark_rows(got), oracle.spark_rows(expected), sort_on=4)


def test_mart_stream_equals_full_rebuild(spark, small_dir, scratch):
    prices, sentiment = os.path.join(scratch, "p"), os.path.join(scratch, "s")
    land_in_parts(os.path.join(small_dir, "raw_prices.parquet"), prices, 3, "_ingested_at")
    land_in_parts(os.path.join(small_dir, "raw_sentiment.parquet"), sentiment, 3, "_ingested_at")
    out = os.path.join(scratch, "out")
    got = stream_mart.stream_mart_volatility(spark, small_dir, out, price_source=prices,
                                             sentiment_source=sentiment, max_files_per_trigger=1)
    expected = layers.build_mart_volatility(spark, small_dir)
    oracle.assert_same(oracle.spark_rows(got), oracle.spark_rows(expected), sort_on=4)
    assert len([d for d in os.listdir(os.path.join(out, "state", "_manifests")) if d.startswith("version=")]) >= 3


def test_staged_stream_resumes_after_restart(spark, small_dir, scratch):
    landing, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    source = os.path.join(small_dir, "raw_prices.parquet")
    land_in_parts(source, landing, 5, "_ingested_at", stop=2)
    stream_staged.stream_staged_prices(spark, small_dir, out, source=landing, max_files_per_trigger=1,
                                       compact_every=2)
    land_in_parts(source, landing, 5, "_ingested_at", start=2)
    got = stream_staged.stream_staged_prices(spark, small_dir, out, source=landing, max_files_per_trigger=1,
                                             compact_every=2)
    epochs = [d for d in os.listdir(os.path.join(out, "changes")) if d.startswith("_epoch=")]
    assert len(epochs) == 5
    assert sorted(os.listdir(os.path.join(out, "snapshots"))) == ["_epoch=1", "_epoch=3"]
    expected = layers.stg_market_prices(spark, small_dir)
    oracle.assert_same(oracle.spark_rows(got), oracle.spark_rows(expected), sort_on=4)


def test_mart_stream_resumes_after_restart(spark, odd_dir, scratch):
    prices, sentiment = os.path.join(scratch, "p"), os.path.join(scratch, "s")
    out = os.path.join(scratch, "out")
    price_file = os.path.join(odd_dir, "raw_prices.parquet")
    sentiment_file = os.path.join(odd_dir, "raw_sentiment.parquet")
    land_in_parts(price_file, prices, 4, "_ingested_at", stop=2)
    land_in_parts(sentiment_file, sentiment, 2, "_ingested_at", stop=1)
    stream_mart.stream_mart_volatility(spark, odd_dir, out, price_source=prices, sentiment_source=sentiment,
                                       max_files_per_trigger=1)
    land_in_parts(price_file, prices, 4, "_ingested_at", start=2)
    land_in_parts(sentiment_file, sentiment, 2, "_ingested_at", start=1)
    got = stream_mart.stream_mart_volatility(spark, odd_dir, out, price_source=prices,
                                             sentiment_source=sentiment, max_files_per_trigger=1)
    expected = layers.build_mart_volatility(spark, odd_dir)
    oracle.assert_same(oracle.spark_rows(got), oracle.spark_rows(expected), sort_on=4)


def leave_broken_attempt(table: str, source: str, columns: list[str] | None = None):
    """A first epoch whose write was cut off: a data file, but no sign of completion."""
    folder = os.path.join(table, "_epoch=0", "_attempt=try-0")
    os.makedirs(folder)
    pq.write_table(pq.read_table(source, columns=columns).slice(0, 5), os.path.join(folder, "part-00000.parquet"))


def test_streams_write_anew_what_was_cut_off(spark, small_dir, scratch):
    raw_prices, raw_sentiment = (os.path.join(small_dir, f"{t}.parquet") for t in ("raw_prices", "raw_sentiment"))
    leave_broken_attempt(os.path.join(scratch, "p", "raw_prices"), raw_prices)
    leave_broken_attempt(os.path.join(scratch, "s", "raw_sentiment"), raw_sentiment)
    leave_broken_attempt(os.path.join(scratch, "staged", "changes"), raw_prices, stream_staged.STAGED_COLUMNS)
    got = stream_ingest.stream_price_ingest(spark, small_dir, os.path.join(scratch, "p"))
    expected = ingest.daily_price_batch(tables.read_table(spark, small_dir, "price_payloads"),
                                        tables.read_table(spark, small_dir, "asset_payloads")).drop(LANDING)
    oracle.assert_same(oracle.spark_rows(got), oracle.spark_rows(expected))
    got = stream_ingest.stream_sentiment_ingest(spark, small_dir, os.path.join(scratch, "s"))
    expected = ingest.daily_sentiment_batch(tables.read_table(spark, small_dir, "sentiment_payloads")).drop(LANDING)
    oracle.assert_same(oracle.spark_rows(got), oracle.spark_rows(expected))
    got = stream_staged.stream_staged_prices(spark, small_dir, os.path.join(scratch, "staged"))
    oracle.assert_same(oracle.spark_rows(got), oracle.spark_rows(layers.stg_market_prices(spark, small_dir)), sort_on=4)


def test_failed_null_gate_does_not_hold_up_later_landings(spark, small_dir, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    source = os.path.join(small_dir, "price_payloads.parquet")
    land_in_parts(source, landing, 3, "fetched_at", stop=2)
    with pytest.raises(RuntimeError, match="null gate failed"):  # every row counts as recent from this day on
        stream_ingest.stream_price_ingest(spark, small_dir, out, as_of="2000-01-01 00:00:00", source=landing, max_files_per_trigger=1)
    with pytest.raises(RuntimeError, match="null gate failed"):  # a repeated run finds no new landing, but the same rows
        stream_ingest.stream_price_ingest(spark, small_dir, out, as_of="2000-01-01 00:00:00", source=landing, max_files_per_trigger=1)
    land_in_parts(source, landing, 3, "fetched_at", start=2)
    got = stream_ingest.stream_price_ingest(spark, small_dir, out, as_of="2100-01-01 00:00:00", source=landing, max_files_per_trigger=1)
    expected = ingest.daily_price_batch(tables.read_table(spark, small_dir, "price_payloads"),
                                        tables.read_table(spark, small_dir, "asset_payloads")).drop(LANDING)
    oracle.assert_same(oracle.spark_rows(got), oracle.spark_rows(expected))


@pytest.mark.parametrize("backwards", [False, True])
def test_price_board_does_not_depend_on_the_order_of_arrival(spark, odd_dir, scratch, backwards):
    """Landings come in four batches, in order of their fetch time or against it, with a restart after two."""
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    source = os.path.join(odd_dir, "price_payloads.parquet")
    for start, stop in [(2, 4), (0, 2)] if backwards else [(0, 2), (2, 4)]:
        land_in_parts(source, landing, 4, "fetched_at", start=start, stop=stop)
        got = stream_board.stream_price_board(spark, odd_dir, out, source=landing, max_files_per_trigger=1)
    oracle.assert_same(oracle.spark_rows(got), oracle.duck(odd_dir, ref.STREAM_PRICE_BOARD), sort_on=1)
    stream_board.update_board(spark, f"{out}/board", tables.read_table(spark, odd_dir, "price_payloads"))
    oracle.assert_same(oracle.spark_rows(stream_board.read_board(spark, f"{out}/board")), oracle.spark_rows(got), sort_on=1)
