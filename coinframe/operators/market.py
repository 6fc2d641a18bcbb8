"""Views across assets: the market index, correlations, and returns after days of fear or greed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinframe.functions.cleaning import strip_spaces
from coinframe.functions.timefmt import DateLike, date_lit
from coinframe.operators.features import asset_window
from coinframe.operators.ingest import in_lookback
from coinframe.schemas import SENTIMENT_LABELS


def market_index_daily(fact: DataFrame, as_of_date: DateLike) -> DataFrame:
    """Per day: total market value, a value-weighted index, the leading asset and its share, risers and fallers.

    A return counts by its asset's market value on the row before, so a day's own
    price move cannot raise its weight. The level is a running product over all days
    up to this one; that window holds one row for each calendar day.
    """
    cap = F.when(F.col("market_cap") > 0, F.col("market_cap"))
    rows = fact.withColumn("_weight", F.lag(cap).over(asset_window())).filter(F.col("date") <= date_lit(as_of_date))
    weight = F.when(F.col("return_1d").isNotNull(), F.col("_weight"))
    daily = rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum(cap).alias("total_market_cap"),
        F.min(F.when(cap.isNotNull(), F.struct((-F.col("market_cap")).alias("cap"), "asset_id"))).alias("_top"),
        (F.sum(F.col("return_1d") * weight) / F.sum(weight)).alias("index_return"),
        F.count_if(F.col("return_1d") > 0).alias("advancers"),
        F.count_if(F.col("return_1d") < 0).alias("decliners"),
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.product(F.coalesce(1 + F.col("index_return"), F.lit(1.0))).over(so_far)
    return daily.select(
        "date", "assets", "total_market_cap", F.col("_top.asset_id").alias("leader"),
        (-F.col("_top.cap") / F.col("total_market_cap")).alias("leader_share"),
        "index_return", (100 * growth).alias("index_level"), "advancers", "decliners")


def top_asset_correlations(fact: DataFrame, as_of_date: DateLike, days: int, top: int, min_returns: int) -> DataFrame:
    """How closely the returns of the ``top`` largest assets moved together in the ``days`` up to ``as_of_date``, pair by pair.

    The largest are chosen by their latest market value among assets with enough
    returns. Only their rows meet by date, so a day has at most ``top`` of them,
    whatever the number of assets. Pairs without common days are listed too.
    """
    recent = fact.filter(in_lookback(as_of_date, days)).select("asset_id", "date", "market_cap", "log_return_1d")
    sizes = recent.groupBy("asset_id").agg(
        F.count("log_return_1d").alias("_returns"), F.max_by("market_cap", F.when(F.col("market_cap").isNotNull(), F.col("date"))).alias("_cap"))
    usable = sizes.filter((F.col("_returns") >= min_returns) & F.col("_cap").isNotNull())
    largest = usable.orderBy(F.desc("_cap"), "asset_id").limit(top).select("asset_id")
    names = largest.agg(F.array_sort(F.collect_list("asset_id")).alias("_ids"))
    first = names.select("_ids", F.posexplode("_ids").alias("_at", "asset_a"))
    pairs = first.select("asset_a", F.explode(F.slice("_ids", F.col("_at") + 2, F.size("_ids"))).alias("asset_b"))

    returns = recent.filter(F.col("log_return_1d").isNotNull()).join(largest, "asset_id", "left_semi")
    a = returns.select(F.col("asset_id").alias("asset_a"), "date", F.col("log_return_1d").alias("_a"))
    b = returns.select(F.col("asset_id").alias("asset_b"), "date", F.col("log_return_1d").alias("_b"))
    together = a.join(b, "date").filter(F.col("asset_a") < F.col("asset_b")).groupBy("asset_a", "asset_b").agg(
        F.count(F.lit(1)).alias("_days"), F.covar_pop("_a", "_b").alias("_both"), (F.stddev_pop("_a") * F.stddev_pop("_b")).alias("_each"),
        ((F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))).alias("_varies"))
    return pairs.join(together, ["asset_a", "asset_b"], "left").select(
        "asset_a", "asset_b", F.coalesce("_days", F.lit(0)).cast("bigint").alias("common_days"),
        F.when(F.col("_varies"), F.try_divide("_both", "_each")).alias("correlation"))


def sentiment_label(label: str) -> Column:
    """A sentiment label as published, whatever its case or surrounding spaces; NULL for any other text."""
    title = F.initcap(strip_spaces(label))
    return F.when(title.isin(SENTIMENT_LABELS), title)


def returns_after_sentiment(prices: DataFrame, staged_sentiment: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Mean return and share of gains so many of an asset's rows after a day, by that day's sentiment label.

    All horizons are read off one window; ``overall_return`` is the mean over all labels.
    """
    later = [F.struct(F.lit(h).alias("horizon"), (F.lead("close", h).over(asset_window()) / F.col("close") - 1).alias("r")) for h in horizons]
    labels = staged_sentiment.select("date", sentiment_label("classification").alias("classification")).filter(F.col("classification").isNotNull())
    moves = prices.select("date", F.array(*later).alias("_later")).join(labels, "date").select("classification", F.explode("_later").alias("_m"))
    by_label = moves.filter(F.col("_m.r").isNotNull()).groupBy("classification", F.col("_m.horizon").alias("horizon")).agg(
        F.count(F.lit(1)).alias("observations"), F.sum("_m.r").alias("_sum"), F.count_if(F.col("_m.r") > 0).alias("_gains"))
    same = Window.partitionBy("horizon")
    return by_label.select(
        "classification", "horizon", "observations", (F.col("_sum") / F.col("observations")).alias("mean_return"),
        (F.col("_gains") / F.col("observations")).alias("positive_share"),
        (F.sum("_sum").over(same) / F.sum("observations").over(same)).alias("overall_return"))
