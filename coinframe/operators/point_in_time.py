"""Volatility as it was known at the time, for tests of trading rules without hindsight.

A price is valid from the load that brought it until a later load replaces it. Each
asset-day is judged at the moment of its own first load: on the prices valid then,
without days that had not arrived yet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinframe.functions import market
from coinframe.operators import staging
from coinframe.operators.features import LONG_WINDOW

KEYS = ["asset_id", "date"]
RESULT = "asset_id string, date date, known_us bigint, close_then double, volatility_then double, close_now double, volatility_now double"


def price_validity(raw_prices: DataFrame) -> DataFrame:
    """The closes of each asset-day in load order: asset_id, date, close and loaded_us (when it became valid).

    Of the versions between two moments at which some day of the asset was first
    loaded, only the last can ever be seen, so the others go before an asset's rows
    meet. Each of these steps spreads an asset over its days or loads; a feed that is
    polled all day leaves one or two rows for each day that a load covers.
    """
    valid = staging.valid_prices(raw_prices)
    loads = valid.groupBy(*KEYS, "_ingested_at").agg(F.max(F.struct("_seq", "close")).alias("_v"))
    known = loads.withColumn("_first", F.min("_ingested_at").over(Window.partitionBy(*KEYS)) == F.col("_ingested_at"))
    later = Window.partitionBy("asset_id", F.to_date("_ingested_at")).orderBy(F.desc("_ingested_at"))
    next_look = F.min(F.when(F.col("_first"), F.col("_ingested_at"))).over(later)
    seen = known.withColumn("_look", next_look).groupBy(*KEYS, F.to_date("_ingested_at").alias("_day"), "_look").agg(
        F.max_by("_v.close", "_ingested_at").alias("close"), F.max("_ingested_at").alias("_last"))
    micros = F.unix_micros(F.col("_last").cast("timestamp"))
    return seen.select(*KEYS, "close", micros.alias("loaded_us"))


def volatility(closes: np.ndarray) -> np.ndarray:
    """Sample standard deviation of each row's log returns; NaN with fewer than two. Missing closes are NaN and come first."""
    returns = np.diff(np.log(closes), axis=1)
    has = ~np.isnan(returns)
    n = has.sum(axis=1)
    mean = np.where(has, returns, 0).sum(axis=1) / np.maximum(n, 1)
    square = np.where(has, returns - mean[:, None], 0) ** 2
    return np.where(n > 1, np.sqrt(square.sum(axis=1) / np.maximum(n - 1, 1)), np.nan)


def frames(prices: np.ndarray, days: np.ndarray) -> np.ndarray:
    """For each of ``days``, its price and those of the rows before it that its volatility needs; days without a price are no rows."""
    rows = np.flatnonzero(~np.isnan(prices[:days.max() + 1]))
    at = np.searchsorted(rows, days)[:, None] - np.arange(LONG_WINDOW, -1, -1)
    return np.where(at >= 0, prices[rows[np.maximum(at, 0)]], np.nan)


def replay(versions: pa.Table) -> pa.Table:
    """Go through one asset's loads in order and look at each day when it first appears, and at all days in the end."""
    loaded = versions.column("loaded_us").to_numpy()
    order = np.argsort(loaded, kind="stable")
    loaded, close = loaded[order], versions.column("close").to_numpy()[order]
    dates, day = np.unique(versions.column("date").cast(pa.int32()).to_numpy()[order], return_inverse=True)
    _, first = np.unique(day, return_index=True)
    known = loaded[first]
    prices = np.full(len(dates), np.nan)
    then, done = np.empty((len(dates), LONG_WINDOW + 1)), 0
    for moment in np.unique(known):
        end = int(np.searchsorted(loaded, moment, side="right"))
        prices[day[done:end]] = close[done:end]
        done = end
        new = np.flatnonzero(known == moment)
        then[new] = frames(prices, new)
    prices[day[done:]] = close[done:]
    now = frames(prices, np.arange(len(dates)))
    asset = versions.column("asset_id")[0].as_py()
    return pa.table({
        "asset_id": pa.array([asset] * len(dates)), "date": pa.array(dates.astype(np.int32)).cast(pa.date32()), "known_us": known,
        "close_then": then[:, -1], "volatility_then": pa.array(volatility(then), from_pandas=True),
        "close_now": now[:, -1], "volatility_now": pa.array(volatility(now), from_pandas=True)})


def point_in_time_volatility(raw_prices: DataFrame) -> DataFrame:
    """Per asset-day, close, 30-row volatility and regime as first known, and as they are now.

    Rows loaded after an asset-day's first load never change what was known then.
    """
    found = price_validity(raw_prices).groupBy("asset_id").applyInArrow(replay, RESULT)
    return found.select(
        *KEYS, F.timestamp_micros("known_us").cast("timestamp_ntz").alias("known_at"),
        "close_then", "volatility_then", market.volatility_regime("volatility_then").alias("regime_then"),
        "close_now", "volatility_now", market.volatility_regime("volatility_now").alias("regime_now"))
