"""Building the mart from nothing, taking loads back, mending split assets, and telling readers what changed.

Each job writes its tables as new versions below ``out_dir`` and returns what it reads
back; counts of what it did go to the log.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.functions.cleaning import normalize_key
from coinframe.functions.timefmt import TimeLike, manual_batch_id, ts_ntz
from coinframe.operators import dimension, features, ingest, repair, staging
from coinframe.plans import refresh
from coinframe.schemas import PRICE_BUSINESS, RAW_PRICES, RAW_SENTIMENT
from coinframe.session import materialize, work_dir
from coinframe.sources import payloads as decode
from coinframe.sources import sinks, tables

log = logging.getLogger(__name__)
BAD_BATCH = "scheduled__2026-06-15T06:00:00+00:00"


def _publish(spark: SparkSession, staged_prices: DataFrame, staged_sentiment: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the staged, dimension, fact and mart tables; returns them as written."""
    def save(name: str, df: DataFrame) -> DataFrame:
        return spark.read.parquet(sinks.write_version(df, f"{out_dir}/{name}", [c for c in repair.KEYS if c in df.columns]))

    prices, sentiment = save("stg_prices", staged_prices), save("stg_sentiment", staged_sentiment)
    wide = materialize(features.curated_wide(prices, sentiment))
    return {
        "stg_prices": prices, "stg_sentiment": sentiment, "dim_asset": save("dim_asset", dimension.dim_asset_latest_labels(prices)),
        "fact_market_daily": save("fact_market_daily", wide.select(*features.FACT_COLUMNS, "_updated_at")),
        "mart_volatility": save("mart_volatility", wide.select(*features.MART_COLUMNS))}


def bootstrap_mart(spark: SparkSession, data_dir: str, run_at: TimeLike = "2026-07-01 05:00:00", out_dir: str | None = None) -> DataFrame:
    """First build in an empty warehouse: landed payloads of tracked assets become raw, staged and curated tables; returns the mart.

    A day whose newest point is invalid is left out. Loading the same payloads again
    adds nothing.
    """
    out_dir = out_dir or work_dir(spark, "bootstrap")
    landed = tables.read_table(spark, data_dir, "price_payloads")
    tracked = tables.read_table(spark, data_dir, "tracked_assets").select(normalize_key("asset_id").alias("_key"))
    ours = landed.withColumn("_key", normalize_key("asset_id")).join(tracked, "_key", "left_semi").drop("_key")
    points = decode.decode_price_payload(ingest.unique_landings(ours, ingest.PRICE_LANDING_KEY))
    labels = ingest.asset_labels(tables.read_table(spark, data_dir, "asset_payloads"), ours, fallback="loader")
    days = decode.decode_sentiment_payload(ingest.unique_landings(
        tables.read_table(spark, data_dir, "sentiment_payloads"), ingest.SENTIMENT_LANDING_KEY))
    batch = F.lit(manual_batch_id(run_at))
    sinks.append_raw(ingest.price_rows(points, labels).withColumn("_batch_id", batch), f"{out_dir}/raw_prices")
    sinks.append_raw(ingest.sentiment_rows(days).withColumn("_batch_id", batch), f"{out_dir}/raw_sentiment")
    raw_p = sinks.read_raw(spark, f"{out_dir}/raw_prices", RAW_PRICES)
    raw_s = sinks.read_raw(spark, f"{out_dir}/raw_sentiment", RAW_SENTIMENT)
    built = _publish(spark, staging.stage_prices_dedup_first(raw_p), staging.stage_sentiment(raw_s), out_dir)
    for row in refresh.row_counts({"raw_prices": raw_p, "raw_sentiment": raw_s, **built}).collect():
        log.info("%s: %s rows, %s", row.table_name, row.row_count, row.status)
    return built["mart_volatility"]


def roll_back_batch(spark: SparkSession, data_dir: str, batch_id: str = BAD_BATCH, out_dir: str | None = None) -> DataFrame:
    """Take one batch out of the raw logs and rebuild the tables as if it had never run; returns the mart.

    The batch's rows are kept in quarantine, from where they can be loaded again.
    """
    out_dir = out_dir or work_dir(spark, "roll_back")
    raw = {"raw_prices": tables.raw_prices(spark, data_dir), "raw_sentiment": tables.raw_sentiment(spark, data_dir)}
    bad = F.col("_batch_id") == batch_id
    taken = {name: spark.read.parquet(sinks.write_version(df.filter(bad), f"{out_dir}/quarantine/{name}")) for name, df in raw.items()}
    built = _publish(spark, staging.stage_prices(raw["raw_prices"].filter(~bad)), staging.stage_sentiment(raw["raw_sentiment"].filter(~bad)), out_dir)
    log.info("rows taken out: %s", {name: df.count() for name, df in taken.items()})
    days = staging.valid_prices(taken["raw_prices"]).select(*repair.KEYS).distinct()
    before = staging.dedup_prices(staging.valid_prices(raw["raw_prices"]).join(days, repair.KEYS, "left_semi"))
    same = before.join(built["stg_prices"].select(*before.columns), [before[c].eqNullSafe(built["stg_prices"][c]) for c in before.columns], "left_anti")
    log.info("asset-days lost or changed: %s", same.count())
    return built["mart_volatility"]


def merge_split_assets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write staged prices with all spellings of an id as one asset; returns the days that came under another spelling."""
    found = materialize(repair.reunited_prices(tables.raw_prices(spark, data_dir)))
    repaired = found.select(*PRICE_BUSINESS, ts_ntz(staging.DEFAULT_PROCESSED_AT).alias("_processed_at"), "_batch_id")
    sinks.write_version(repaired, out_dir or work_dir(spark, "stg_prices_repaired"), repair.KEYS)
    split = F.exists("spellings", lambda s: s != F.col("asset_id"))
    return found.filter(split).select("asset_id", "date", "spellings", "close", "close_before")


def publish_mart_changes(spark: SparkSession, data_dir: str, since: TimeLike = "2026-06-30 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Write the mart's rows that are new or different since ``since`` for readers who keep a copy; returns them."""
    raw_p, raw_s = tables.raw_prices(spark, data_dir), tables.raw_sentiment(spark, data_dir)
    then = F.col("_ingested_at") < ts_ntz(since)
    old = features.mart_volatility(staging.stage_prices(raw_p.filter(then)), staging.stage_sentiment(raw_s.filter(then)))
    new = features.mart_volatility(staging.stage_prices(raw_p), staging.stage_sentiment(raw_s))
    path = sinks.write_version(repair.mart_changes(old, new), out_dir or work_dir(spark, "mart_changes"), repair.KEYS)
    return spark.read.parquet(path)
