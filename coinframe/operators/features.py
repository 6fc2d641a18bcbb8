"""STAGED -> CURATED: previous-row returns, rolling volatility, drawdown and regime.

All frames count rows, not calendar days, over one asset's staged rows ordered
by date; gaps are never filled. Every window shares the partitioning
``asset_id`` and the ordering ``date``, so the whole feature set costs one
shuffle and one sort. The staged table holds one row per asset and day, so a
window partition is bounded by the number of days in the history (about 365
rows a year) however many raw versions a hot asset produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinframe.functions import market
from coinframe.functions.timefmt import TimeLike, ts_ntz
from coinframe.schemas import PRICE_MEASURES

DEFAULT_UPDATED_AT = "2026-07-01 07:30:00"
SHORT_WINDOW = 7
LONG_WINDOW = 30

FACT_COLUMNS = [
    "asset_id", "date", *PRICE_MEASURES,
    "return_1d", "log_return_1d", "high_low_range", "fear_greed",
]
RISK_COLUMNS = ["volatility_7d", "volatility_30d", "max_drawdown_30d", "volatility_regime"]
MART_COLUMNS = [
    "asset_id", "symbol", "name", "date", "close", "return_1d", "fear_greed",
    *RISK_COLUMNS,
]


def asset_window() -> Window:
    """One asset's staged rows in date order: the window all features share."""
    return Window.partitionBy("asset_id").orderBy("date")


def same_day_sentiment(staged_sentiment: DataFrame) -> DataFrame:
    """(date, fear_greed) from the staged sentiment table.

    The table has one row per calendar day, about 366 a year, so Spark broadcasts it
    and the much larger price side is not shuffled by date.
    """
    return staged_sentiment.select("date", F.col("fear_greed_value").cast("int").alias("fear_greed"))


def join_sentiment(prices: DataFrame, staged_sentiment: DataFrame) -> DataFrame:
    """Left join on exactly the same date; a day without sentiment gets NULL, nothing carried."""
    return prices.join(same_day_sentiment(staged_sentiment), "date", "left")


def with_daily_returns(staged_prices: DataFrame) -> DataFrame:
    """Add return_1d, log_return_1d and high_low_range from the previous row's close."""
    prev = F.lag("close").over(asset_window())
    with_prev = staged_prices.select("*", prev.alias("_prev_close"))
    return with_prev.select(
        *[c for c in staged_prices.columns],
        market.simple_return("close", "_prev_close").alias("return_1d"),
        market.log_return("close", "_prev_close").alias("log_return_1d"),
        market.high_low_range("high", "low", "close").alias("high_low_range"),
    )


def with_rolling_risk(df: DataFrame, short: int = SHORT_WINDOW, long: int = LONG_WINDOW) -> DataFrame:
    """Add 7- and 30-row volatility of log returns, 30-row drawdown and the regime.

    Volatility is the sample standard deviation of the non-NULL log returns in
    the frame (NULL with fewer than two); the drawdown is today's distance
    below the highest close of the frame.
    """
    w = asset_window()
    short_frame = w.rowsBetween(-(short - 1), Window.currentRow)
    long_frame = w.rowsBetween(-(long - 1), Window.currentRow)
    rolled = df.select(
        "*",
        F.stddev_samp("log_return_1d").over(short_frame).alias("volatility_7d"),
        F.stddev_samp("log_return_1d").over(long_frame).alias("volatility_30d"),
        F.max("close").over(long_frame).alias("_peak"),
    )
    return rolled.select(
        *[c for c in df.columns],
        "volatility_7d",
        "volatility_30d",
        market.drawdown("close", "_peak").alias("max_drawdown_30d"),
        market.volatility_regime("volatility_30d").alias("volatility_regime"),
    )


def with_latest_labels(df: DataFrame) -> DataFrame:
    """Replace symbol and name by those of the asset's newest staged day.

    Computed as a whole-partition window on the same ``asset_id`` partitioning
    the rolling frames already use, so it needs no join and no extra shuffle.
    """
    latest = F.max_by(F.struct("symbol", "name"), "date").over(Window.partitionBy("asset_id"))
    return df.withColumn("_labels", latest).withColumns(
        {"symbol": F.col("_labels.symbol"), "name": F.col("_labels.name")}
    ).drop("_labels")


def market_frame(staged_prices: DataFrame, staged_sentiment: DataFrame, *,
                 rolling: bool = True, labels: bool = False) -> DataFrame:
    """Staged prices with every derived column; the shared core of fact, features and mart."""
    return join_sentiment(price_frame(staged_prices, rolling=rolling, labels=labels), staged_sentiment)


def price_frame(staged_prices: DataFrame, *, rolling: bool = True, labels: bool = True) -> DataFrame:
    """Staged prices with the columns that follow from an asset's own prices."""
    df = with_daily_returns(staged_prices)
    if rolling:
        df = with_rolling_risk(df)
    return with_latest_labels(df) if labels else df


def fact_market_daily(staged_prices: DataFrame, staged_sentiment: DataFrame,
                      updated_at: TimeLike = DEFAULT_UPDATED_AT) -> DataFrame:
    """The narrow daily fact: measures, previous-row returns, range and same-day sentiment."""
    prices = staged_prices.filter(F.col("close") > 0)
    df = market_frame(prices, staged_sentiment, rolling=False)
    return df.select(*FACT_COLUMNS, ts_ntz(updated_at).alias("_updated_at"))


def market_features(staged_prices: DataFrame, staged_sentiment: DataFrame) -> DataFrame:
    """The wide feature table: fact columns plus rolling risk, no dimension join."""
    prices = staged_prices.filter(F.col("close") > 0)
    df = market_frame(prices, staged_sentiment, rolling=True)
    return df.select(*FACT_COLUMNS, *RISK_COLUMNS)


def curated_wide(staged_prices: DataFrame, staged_sentiment: DataFrame,
                 updated_at: TimeLike = DEFAULT_UPDATED_AT) -> DataFrame:
    """Fact columns, rolling risk and latest labels in one table; fact and mart are projections of it."""
    prices = staged_prices.filter(F.col("close") > 0)
    df = market_frame(prices, staged_sentiment, rolling=True, labels=True)
    return df.select(*FACT_COLUMNS, *RISK_COLUMNS, "symbol", "name", ts_ntz(updated_at).alias("_updated_at"))


def mart_volatility(staged_prices: DataFrame, staged_sentiment: DataFrame) -> DataFrame:
    """The volatility mart: per asset and day, latest labels, return, sentiment and risk."""
    prices = staged_prices.filter(F.col("close") > 0)
    df = market_frame(prices, staged_sentiment, rolling=True, labels=True)
    return df.select(*MART_COLUMNS)

