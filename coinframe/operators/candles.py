"""Candles and a price board from all landed price points, where a daily load copies one price into all four columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinframe.functions.cleaning import nan_to_null, normalize_key
from coinframe.operators.staging import latest_per_key

# Among points of one asset at one time the greatest by these counts (NULL lowest).
POINT_ORDER = ["fetched_at", "batch_id", "seq", "price", "volume", "market_cap"]


DAY_MS = 24 * 3600 * 1000


def moments(points: DataFrame) -> DataFrame:
    """The valid points, one per asset and exact time: a time that several landings bring counts once, with its newest price."""
    valid = points.withColumns({"asset_id": normalize_key("asset_id"), "price": nan_to_null("price")}).filter(F.col("price") > 0)
    return latest_per_key(valid, ["asset_id", "date", "time_ms"], POINT_ORDER)


def daily_candles(points: DataFrame) -> DataFrame:
    """Open, high, low and close per asset and day, from points with their exact times.

    Times are settled before the day is formed, so open and close follow the time of
    the points, not their arrival. Volume and market value are those of the day's
    last point.
    """
    return moments(points).groupBy("asset_id", "date").agg(
        F.min_by("price", "time_ms").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by(F.struct("price", "volume", "market_cap"), "time_ms").alias("_last"), F.count(F.lit(1)).alias("points"),
    ).select("asset_id", "date", "open", "high", "low", F.col("_last.price").alias("close"),
             F.col("_last.volume").alias("volume"), F.col("_last.market_cap").alias("market_cap"), "points")


def still_needed(settled: DataFrame) -> DataFrame:
    """Of each asset's moments, those that a price board can still show: the last 24 hours and the one before them.

    The newest time only moves on, so older points never count again, whatever
    arrives later.
    """
    own = Window.partitionBy("asset_id")
    day_ago = F.max("time_ms").over(own) - DAY_MS
    marked = settled.withColumn("_ago", day_ago)
    before = F.max(F.when(F.col("time_ms") <= F.col("_ago"), F.col("time_ms"))).over(own)
    return marked.withColumn("_before", before).filter(F.col("_before").isNull() | (F.col("time_ms") >= F.col("_before"))).drop("_ago", "_before")


def price_board(settled: DataFrame) -> DataFrame:
    """Each asset's newest price with its change, high and low over 24 hours."""
    ago = F.max("time_ms").over(Window.partitionBy("asset_id")) - DAY_MS
    point = F.struct("time_ms", "price")
    found = settled.withColumn("_ago", ago).groupBy("asset_id").agg(
        F.max(point).alias("_now"), F.max(F.when(F.col("time_ms") <= F.col("_ago"), point)).alias("_then"),
        F.max(F.when(F.col("time_ms") >= F.col("_ago"), F.col("price"))).alias("high_24h"),
        F.min(F.when(F.col("time_ms") >= F.col("_ago"), F.col("price"))).alias("low_24h"))
    moment = lambda c: F.timestamp_millis(c).cast("timestamp_ntz")
    return found.select(
        "asset_id", moment("_now.time_ms").alias("last_time"), F.col("_now.price").alias("price"),
        moment("_then.time_ms").alias("compared_time"), F.col("_then.price").alias("compared_price"),
        (F.col("_now.price") / F.col("_then.price") - 1).alias("change_24h"), "high_24h", "low_24h")
