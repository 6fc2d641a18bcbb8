"""Research jobs: volatility without hindsight and its forecast, the market as a whole, and what follows fear or greed."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.functions.timefmt import DateLike
from coinframe.operators import features, forecast, market, point_in_time, risk
from coinframe.plans import layers
from coinframe.session import materialize, work_dir
from coinframe.sources import sinks, tables

log = logging.getLogger(__name__)


def _volatilities(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = layers.staged_prices(spark, data_dir).select("asset_id", "date", "high", "low", "close")
    return features.with_rolling_risk(features.with_daily_returns(staged)).select("asset_id", "date", "volatility_7d", "volatility_30d")


def point_in_time_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility and regime of each asset-day as first known, next to today's restated values."""
    return point_in_time.point_in_time_volatility(tables.raw_prices(spark, data_dir))


def forecast_volatility(spark: SparkSession, data_dir: str, cutoff: DateLike = "2026-06-01") -> DataFrame:
    """Forecast of each asset's coming 7-row volatility from ``cutoff`` on; logs its error beside that of repeating today's value."""
    found = materialize(forecast.forecast_volatility(materialize(_volatilities(spark, data_dir)), cutoff))
    errors = forecast.forecast_errors(found).first()
    log.info("volatility forecast over %s rows: mean absolute error %s; repeating today's value: %s", *errors)
    return found


def volatility_forecast_errors(spark: SparkSession, data_dir: str, cutoff: DateLike = "2026-06-01") -> DataFrame:
    """Mean absolute error of the volatility forecast beside that of repeating today's value."""
    return forecast.forecast_errors(forecast.forecast_volatility(materialize(_volatilities(spark, data_dir)), cutoff))


def market_index_daily(spark: SparkSession, data_dir: str, as_of_date: DateLike = "2026-06-30") -> DataFrame:
    """The whole market per day: total value, value-weighted index, leading asset, risers and fallers."""
    fact = features.with_daily_returns(layers.staged_prices(spark, data_dir))
    return market.market_index_daily(fact, as_of_date)


def top_asset_correlations(spark: SparkSession, data_dir: str, as_of_date: DateLike = "2026-06-30", days: int = 90,
                           top: int = 20, min_returns: int = 30) -> DataFrame:
    """How closely the daily returns of the largest assets moved together lately, pair by pair."""
    fact = features.with_daily_returns(layers.staged_prices(spark, data_dir))
    return market.top_asset_correlations(fact, as_of_date, days, top, min_returns)


def returns_after_sentiment(spark: SparkSession, data_dir: str, horizons: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """How prices moved 1, 7 and 30 rows after days of fear or greed, per sentiment label."""
    return market.returns_after_sentiment(layers.staged_prices(spark, data_dir), layers.staged_sentiment(spark, data_dir), horizons)


def backtest_value_at_risk(spark: SparkSession, data_dir: str, tail: float = 5, rows: int = 250, min_returns: int = 30) -> DataFrame:
    """One-day loss limit per asset-day and the return that followed; logs the share of breached limits beside ``tail``."""
    fact = features.with_daily_returns(layers.staged_prices(spark, data_dir))
    limits = materialize(risk.value_at_risk(fact, tail, rows, min_returns))
    share = limits.agg(100 * F.avg(F.col("breached").cast("int"))).first()[0]
    log.info("breached limits: %s %%, expected %s %%", share, tail)
    return limits


def build_mart_liquidity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the liquidity mart: trading volume, turnover and price impact per asset and day; returns the new version."""
    prices = features.with_latest_labels(features.with_daily_returns(layers.staged_prices(spark, data_dir)))
    return spark.read.parquet(sinks.write_version(risk.liquidity(prices), out_dir or work_dir(spark, "mart_liquidity"), ["asset_id", "date"]))
