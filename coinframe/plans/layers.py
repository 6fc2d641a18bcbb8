"""Staged and curated layers built from the raw tables of one data folder.

These are the model jobs: staging, the dimension, the daily fact, the
feature table and the volatility mart, plus the published views over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinframe.functions.timefmt import TimeLike
from coinframe.operators import dimension, features, staging
from coinframe.sources import tables


def staged_prices(spark: SparkSession, data_dir: str,
                  processed_at: TimeLike = staging.DEFAULT_PROCESSED_AT) -> DataFrame:
    """Staged prices of the raw log in ``data_dir``."""
    return staging.stage_prices(tables.raw_prices(spark, data_dir), processed_at)


def staged_sentiment(spark: SparkSession, data_dir: str,
                     processed_at: TimeLike = staging.DEFAULT_PROCESSED_AT) -> DataFrame:
    """Staged sentiment of the raw log in ``data_dir``."""
    return staging.stage_sentiment(tables.raw_sentiment(spark, data_dir), processed_at)


def stage_prices(spark: SparkSession, data_dir: str,
                 processed_at: TimeLike = staging.DEFAULT_PROCESSED_AT) -> DataFrame:
    """Clean, validate and deduplicate raw prices: one staged row per asset and day."""
    return staged_prices(spark, data_dir, processed_at)


def stage_sentiment(spark: SparkSession, data_dir: str,
                    processed_at: TimeLike = staging.DEFAULT_PROCESSED_AT) -> DataFrame:
    """Clean, validate and deduplicate raw sentiment: one staged row per day."""
    return staged_sentiment(spark, data_dir, processed_at)


def stg_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published staged price view: business columns of rows with a positive close."""
    return staging.market_price_view(staged_prices(spark, data_dir))


def stg_market_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published staged sentiment view: date, value, label and batch of each day."""
    return staging.market_sentiment_view(staged_sentiment(spark, data_dir))


def stage_prices_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate first, then validate: a day whose newest version is invalid vanishes."""
    return staging.stage_prices_dedup_first(tables.raw_prices(spark, data_dir))


def rejected_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price rows staging would drop, with the first failed rule, for quarantine."""
    return staging.rejected_price_rows(tables.raw_prices(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, valid and deduplicated row counts of one price staging run."""
    return staging.stage_row_counts(tables.raw_prices(spark, data_dir))


def build_dim_asset(spark: SparkSession, data_dir: str,
                    updated_at: TimeLike = features.DEFAULT_UPDATED_AT) -> DataFrame:
    """Asset dimension per (asset_id, symbol, name): first and last staged day."""
    return dimension.dim_asset_by_label(staged_prices(spark, data_dir), updated_at)


def dim_asset_latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per asset: newest labels and overall first and last staged day."""
    return dimension.dim_asset_latest_labels(staged_prices(spark, data_dir))


def build_fact_market_daily(spark: SparkSession, data_dir: str,
                            updated_at: TimeLike = features.DEFAULT_UPDATED_AT) -> DataFrame:
    """Daily fact: staged prices, previous-row returns, range and same-day sentiment."""
    return features.fact_market_daily(
        staged_prices(spark, data_dir), staged_sentiment(spark, data_dir), updated_at
    )


def compute_market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide feature table straight from staged data, without the dimension join."""
    return features.market_features(staged_prices(spark, data_dir), staged_sentiment(spark, data_dir))


def build_mart_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volatility mart: per asset and day, close, return, sentiment, rolling risk and regime."""
    return features.mart_volatility(staged_prices(spark, data_dir), staged_sentiment(spark, data_dir))


def join_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged price with the same day's staged sentiment value (NULL when absent)."""
    joined = features.join_sentiment(staged_prices(spark, data_dir), staged_sentiment(spark, data_dir))
    return joined.select("asset_id", "date", "close", "fear_greed")


def join_asset_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with symbol and name from the stored asset dimension; unknown assets dropped."""
    fact = build_fact_market_daily(spark, data_dir)
    dim = tables.read_table(spark, data_dir, "asset_dim_current")
    return dimension.join_asset_dim(fact, dim)


def asset_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets whose staged rows carry more than one symbol and name combination."""
    return dimension.asset_label_conflicts(build_dim_asset(spark, data_dir))


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets where the stored dimension disagrees with the staged data, with the reasons."""
    stored = tables.read_table(spark, data_dir, "asset_dim_current")
    return dimension.dimension_drift(stored, dimension.dim_asset_latest_labels(staged_prices(spark, data_dir)))
