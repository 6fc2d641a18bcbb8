"""Loading jobs: landed payloads -> the append-only raw tables, then the null gate.

Appended batches go to a raw table folder (``raw_dir``) partitioned by
ingest day and batch id; rerunning a load rewrites its own partitions
only. When no folder is given, a fresh one under the cluster's shared
checkpoint folder is used, and the returned raw log is the given raw table
plus the appended rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.functions.timefmt import DateLike, TimeLike, manual_batch_id, parse_ts
from coinframe.operators import ingest, quality
from coinframe.schemas import RAW_PRICES, RAW_SENTIMENT
from coinframe.session import work_dir
from coinframe.sources import payloads as decode
from coinframe.sources import sinks, tables

AS_OF = quality.DEFAULT_AS_OF
GATE_HOURS = 2
BACKFILL_RUN_AT = "2026-07-01 05:00:00"


def decode_price_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed price point, volume and cap paired by position."""
    return decode.decode_price_payload(tables.read_table(spark, data_dir, "price_payloads"))


def decode_sentiment_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed sentiment index value."""
    return decode.decode_sentiment_payload(tables.read_table(spark, data_dir, "sentiment_payloads"))


def join_asset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol and name per landed price asset from its newest usable metadata payload."""
    return ingest.asset_labels(
        tables.read_table(spark, data_dir, "asset_payloads"),
        tables.read_table(spark, data_dir, "price_payloads"),
    )


def ingest_scope(spark: SparkSession, data_dir: str, as_of_date: DateLike = "2026-06-30",
                 days: int = 2) -> DataFrame:
    """Raw price rows of tracked assets within the lookback window."""
    return ingest.ingest_scope(
        tables.raw_prices(spark, data_dir), tables.read_table(spark, data_dir, "tracked_assets"),
        as_of_date, days,
    )


def _gate_start(as_of: TimeLike) -> dt.date:
    """First ingest day the null gate looks at (its window starts GATE_HOURS before as_of)."""
    return (parse_ts(as_of) - dt.timedelta(hours=GATE_HOURS)).date()


def _raise_on_recent_nulls(recent: DataFrame, as_of: TimeLike, columns_check) -> None:
    count = columns_check(recent, as_of, GATE_HOURS).first()["null_count"]
    if count > 0:
        raise RuntimeError(f"null gate failed: {count} appended rows with missing keys since as_of - {GATE_HOURS}h")


def ingest_prices_daily(spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF,
                        raw_dir: str | None = None) -> DataFrame:
    """Decode, label and append the landed price payloads, then gate on recent NULL keys.

    Returns the raw price log after the append. The gate runs after the
    append, as the load commits before it checks.
    """
    raw_dir = raw_dir or work_dir(spark, "raw_prices")
    batch = ingest.daily_price_batch(
        tables.read_table(spark, data_dir, "price_payloads"),
        tables.read_table(spark, data_dir, "asset_payloads"),
    )
    sinks.append_raw(batch, raw_dir)
    recent = sinks.read_raw(spark, raw_dir, RAW_PRICES, ingested_since=_gate_start(as_of))
    _raise_on_recent_nulls(recent, as_of, quality.recent_price_nulls)
    return tables.raw_prices(spark, data_dir).unionByName(sinks.read_raw(spark, raw_dir, RAW_PRICES))


def ingest_sentiment_daily(spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF,
                           raw_dir: str | None = None) -> DataFrame:
    """Decode and append the landed sentiment payloads, then gate on recent NULL keys."""
    raw_dir = raw_dir or work_dir(spark, "raw_sentiment")
    batch = ingest.daily_sentiment_batch(tables.read_table(spark, data_dir, "sentiment_payloads"))
    sinks.append_raw(batch, raw_dir)
    recent = sinks.read_raw(spark, raw_dir, RAW_SENTIMENT, ingested_since=_gate_start(as_of))
    _raise_on_recent_nulls(recent, as_of, quality.recent_sentiment_nulls)
    return tables.raw_sentiment(spark, data_dir).unionByName(sinks.read_raw(spark, raw_dir, RAW_SENTIMENT))


def backfill_prices(spark: SparkSession, data_dir: str, run_at: TimeLike = BACKFILL_RUN_AT,
                    raw_dir: str | None = None) -> DataFrame:
    """Append the long-history payloads of tracked assets as one manual batch; returns that batch."""
    raw_dir = raw_dir or work_dir(spark, "raw_prices")
    batch_id = manual_batch_id(run_at)
    batch = ingest.backfill_batch(
        tables.read_table(spark, data_dir, "price_payloads"),
        tables.read_table(spark, data_dir, "asset_payloads"),
        tables.read_table(spark, data_dir, "tracked_assets"),
        run_at, batch_id,
    )
    sinks.append_raw(batch, raw_dir)
    return sinks.read_raw(spark, raw_dir, RAW_PRICES).filter(F.col("_batch_id") == batch_id)
