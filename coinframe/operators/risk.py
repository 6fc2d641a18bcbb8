"""What an asset's own history says about its risk: loss limits and liquidity. All frames count rows, not days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinframe.operators.features import LONG_WINDOW, asset_window

PER_MILLION = 1_000_000


def value_at_risk(fact: DataFrame, tail: float, rows: int, min_returns: int) -> DataFrame:
    """One-day loss limit of each row from the ``rows`` up to it, and the return that followed.

    The limit is the return that ``tail`` percent of those in the frame do not
    exceed, the shortfall the mean of these. Rows with too few returns are left out.
    A frame holds at most ``rows`` numbers, whatever the length of the history.
    """
    w = asset_window()
    frame = F.array_sort(F.collect_list("return_1d").over(w.rowsBetween(1 - rows, Window.currentRow)))
    framed = fact.select("asset_id", "date", frame.alias("_r"), F.lead("return_1d").over(w).alias("next_return"))
    counted = framed.withColumn("returns", F.size("_r")).filter(F.col("returns") >= min_returns)
    lowest = F.slice("_r", 1, F.ceil(F.col("returns") * tail / 100).cast("int"))
    limits = counted.withColumn("_low", lowest).select(
        "asset_id", "date", "returns", (-F.element_at("_low", -1)).alias("value_at_risk"),
        (-F.aggregate("_low", F.lit(0.0), lambda total, r: total + r) / F.size("_low")).alias("expected_shortfall"), "next_return")
    return limits.withColumn("breached", F.col("next_return") < -F.col("value_at_risk"))


def liquidity(prices: DataFrame) -> DataFrame:
    """How much of each asset trades, and how far its price moves for the money traded, over 30 rows.

    ``prices`` are staged prices with ``return_1d`` and the asset's latest symbol.
    Volumes and market values that are missing or not above 0 do not count. Assets
    of one day are ranked by volume.
    """
    volume = F.when(F.col("volume") > 0, F.col("volume"))
    cap = F.when(F.col("market_cap") > 0, F.col("market_cap"))
    frame = asset_window().rowsBetween(1 - LONG_WINDOW, Window.currentRow)
    rolled = prices.select(
        "asset_id", "symbol", "date", F.avg(volume).over(frame).alias("volume_30d"),
        (F.sum(F.when(cap.isNotNull(), volume)).over(frame) / F.sum(F.when(volume.isNotNull(), cap)).over(frame)).alias("turnover_30d"),
        (F.avg(F.abs("return_1d") / volume).over(frame) * PER_MILLION).alias("price_impact_30d"))
    rank = F.rank().over(Window.partitionBy("date").orderBy(F.desc_nulls_last("volume_30d")))
    return rolled.withColumn("liquidity_rank", F.when(F.col("volume_30d").isNotNull(), rank))
