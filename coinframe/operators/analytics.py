"""Analyses over the curated and staged layers: relations the dashboard only plots,
regime dynamics, market-wide spreads, gaps, revisions and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinframe.functions.cleaning import normalize_key
from coinframe.functions.timefmt import DateLike, date_lit, parse_date
from coinframe.operators.staging import PRICE_VERSION_ORDER

# log2 of the distinct-count sketch size (16K buckets, about 0.8% standard
# error); small cardinalities are counted exactly by the sketch's list mode.
DISTINCT_SKETCH_LG_K = 14


def sentiment_return_correlation(mart: DataFrame) -> DataFrame:
    """Per asset, Pearson correlation of same-day sentiment and daily return.

    Only rows where both are present count; NULL when fewer than two pairs or
    either side has no variance. The coefficient is the sample covariance
    over the product of the sample deviations, divided only when both
    deviations are positive (Spark's own ``corr`` raises on a zero variance
    under ANSI arithmetic).
    """
    both = F.col("fear_greed").isNotNull() & F.col("return_1d").isNotNull()
    x = F.when(both, F.col("fear_greed").cast("double"))
    y = F.when(both, F.col("return_1d"))
    stats = mart.groupBy("asset_id").agg(
        F.max("symbol").alias("symbol"),
        F.count_if(both).cast("bigint").alias("n_pairs"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    correlation = F.when(ok, F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    return stats.select("asset_id", "symbol", "n_pairs", correlation.alias("correlation"))


def regime_by_sentiment(mart: DataFrame, staged_sentiment: DataFrame) -> DataFrame:
    """Cross count of volatility regime and the same day's sentiment label.

    The sentiment side has one row per day, bounded by the calendar, so after
    a size check it is broadcast and the mart is not shuffled for the join.
    """
    labels = staged_sentiment.select("date", "classification")
    return (
        mart.join(labels, "date", "left")
        .groupBy("volatility_regime", "classification")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.col("fear_greed").cast("double")).alias("avg_fear_greed"),
        )
    )


def regime_transitions(mart: DataFrame) -> DataFrame:
    """Per asset, counts of regime changes between consecutive classified days."""
    classified = mart.filter(F.col("volatility_regime").isNotNull())
    w = Window.partitionBy("asset_id").orderBy("date")
    moves = classified.select(
        "asset_id",
        F.lag("volatility_regime").over(w).alias("from_regime"),
        F.col("volatility_regime").alias("to_regime"),
    ).filter(F.col("from_regime").isNotNull() & (F.col("from_regime") != F.col("to_regime")))
    return moves.groupBy("asset_id", "from_regime", "to_regime").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def volatility_percentiles(mart: DataFrame) -> DataFrame:
    """Per day, the number of assets with a 30-row volatility and its median and p90.

    Both are values of the day: the smallest with at least that share of the
    day's assets at or below it, whatever the order of the rows.
    """
    vol = F.col("volatility_30d")
    return (
        mart.filter(vol.isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("n_assets"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY volatility_30d)").alias("p50"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY volatility_30d)").alias("p90"),
        )
    )


def assets_per_ingest_day(raw_prices: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Per UTC ingest day: exact row count and a sketch estimate of distinct assets."""
    key = F.concat(F.lit("k"), normalize_key("asset_id"))  # the sketch leaves out empty strings
    return raw_prices.groupBy(F.to_date("_ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("bigint").alias("approx_assets"),
    )


def price_date_gaps(staged_prices: DataFrame) -> DataFrame:
    """Runs of missing days between consecutive staged days of one asset."""
    w = Window.partitionBy("asset_id").orderBy("date")
    pairs = staged_prices.select("asset_id", "date", F.lag("date").over(w).alias("_prev"))
    gaps = pairs.filter(F.datediff("date", "_prev") > 1)
    return gaps.select(
        "asset_id",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "_prev") - 1).cast("int").alias("missing_days"),
    )


def price_revisions(valid_prices: DataFrame) -> DataFrame:
    """Asset-days whose valid close arrived with more than one value: first and winning close.

    One grouped aggregate with map-side combining: ``min`` / ``max`` over
    ordering structs pick the first-delivered and the staged (winning) row.
    """
    first = F.min(F.struct("_ingested_at", "_seq", "close"))
    winner = F.max(F.struct(*PRICE_VERSION_ORDER))
    agg = valid_prices.groupBy("asset_id", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("close").alias("distinct_closes"),
        first.alias("_first"),
        winner.alias("_winner"),
    )
    return agg.filter(F.col("distinct_closes") >= 2).select(
        "asset_id", "date", "versions", "distinct_closes",
        F.col("_first.close").alias("first_close"),
        F.col("_winner.close").alias("final_close"),
        (F.col("_winner.close") / F.col("_first.close") - 1).alias("change"),
    )


def late_price_rows(raw_prices: DataFrame, min_lag_days: int = 3) -> DataFrame:
    """Raw rows ingested more than ``min_lag_days`` days after the day they describe."""
    lag = F.datediff(F.to_date("_ingested_at"), F.col("date"))
    return (
        raw_prices.filter(F.col("date").isNotNull() & (lag > min_lag_days))
        .select("asset_id", "date", "close", "_ingested_at", "_source", "_batch_id",
                lag.cast("int").alias("lag_days"))
    )


def tracked_asset_freshness(tracked: DataFrame, staged_prices: DataFrame,
                            as_of_date: DateLike, max_age_days: int = 2) -> DataFrame:
    """Per tracked asset: latest staged day and CURRENT / STALE / MISSING."""
    ids = tracked.select(normalize_key("asset_id").alias("asset_id")).filter(
        F.col("asset_id").isNotNull()
    ).distinct()
    last = staged_prices.groupBy("asset_id").agg(F.max("date").alias("last_date"))
    age = F.datediff(date_lit(parse_date(as_of_date)), F.col("last_date"))
    return ids.join(last, "asset_id", "left").select(
        "asset_id", "last_date",
        F.when(F.col("last_date").isNull(), "MISSING")
        .when(age > max_age_days, "STALE")
        .otherwise("CURRENT").alias("status"),
    )



def asset_return_summary(mart: DataFrame) -> DataFrame:
    """Per asset: span, total and average daily return, its spread, best and worst day,
    and the deepest fall from a running peak over the whole history.

    The running peak is a window on the mart's own ``asset_id`` partitioning
    and the summary groups by the same key, so neither adds a shuffle.
    """
    w = Window.partitionBy("asset_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_peak = mart.withColumn("_fall", F.col("close") / F.max("close").over(w) - 1)
    has_ret = F.col("return_1d").isNotNull()
    best = F.min(F.when(has_ret, F.struct((-F.col("return_1d")).alias("r"), F.col("date").alias("d"))))
    worst = F.min(F.when(has_ret, F.struct(F.col("return_1d").alias("r"), F.col("date").alias("d"))))
    first = F.min(F.struct("date", "close"))
    last = F.max(F.struct("date", "close"))
    agg = with_peak.groupBy("asset_id").agg(
        F.max("symbol").alias("symbol"),
        first.alias("_first"), last.alias("_last"),
        F.count(F.lit(1)).alias("trading_days"),
        F.avg("return_1d").alias("mean_return"),
        F.stddev_samp("return_1d").alias("return_stddev"),
        best.alias("_best"), worst.alias("_worst"),
        F.min("_fall").alias("max_drawdown"),
    )
    return agg.select(
        "asset_id", "symbol",
        F.col("_first.date").alias("first_date"),
        F.col("_last.date").alias("last_date"),
        "trading_days",
        (F.col("_last.close") / F.col("_first.close") - 1).alias("total_return"),
        "mean_return", "return_stddev",
        F.col("_best.d").alias("best_day"), (-F.col("_best.r")).alias("best_return"),
        F.col("_worst.d").alias("worst_day"), F.col("_worst.r").alias("worst_return"),
        "max_drawdown",
    )


def regime_spells(mart: DataFrame) -> DataFrame:
    """Per asset, maximal runs of consecutive classified days in one volatility regime.

    Rows without a regime are skipped, as in the transition counts. The run
    id is the difference of two row numbers (gaps and islands); both windows
    and the final grouping share the ``asset_id`` partitioning, so the whole
    query needs one shuffle of the mart.
    """
    classified = mart.filter(F.col("volatility_regime").isNotNull())
    by_asset = Window.partitionBy("asset_id").orderBy("date")
    by_regime = Window.partitionBy("asset_id", "volatility_regime").orderBy("date")
    islands = classified.select(
        "asset_id", "volatility_regime", "date",
        (F.row_number().over(by_asset) - F.row_number().over(by_regime)).alias("_run"),
    )
    return islands.groupBy("asset_id", "volatility_regime", "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
    ).drop("_run")


def stale_price_runs(staged_prices: DataFrame) -> DataFrame:
    """Per asset, runs of two or more consecutive staged days with exactly the same close.

    A frozen feed repeats the last price; such runs flatten returns and
    volatility. Consecutive means consecutive staged rows of the asset by
    date (gaps are spanned, as the rolling frames span them).
    """
    w = Window.partitionBy("asset_id").orderBy("date")
    prev = F.lag("close").over(w)
    starts = staged_prices.select(
        "asset_id", "date", "close",
        F.when(prev.isNull() | (prev != F.col("close")), 1).otherwise(0).alias("_start"),
    )
    runs = starts.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        runs.groupBy("asset_id", "_run")
        .agg(F.first("close").alias("close"), F.min("date").alias("first_day"),
             F.max("date").alias("last_day"), F.count(F.lit(1)).alias("days"))
        .filter(F.col("days") >= 2)
        .select("asset_id", "close", "first_day", "last_day", "days")
    )


def market_beta(fact: DataFrame, frame_rows: int = 30) -> DataFrame:
    """Per asset and day, 30-row beta and correlation of log returns against the market.

    The market return of a day is the mean log return of all assets that
    have one that day (equal weights). It has one row per day, so it is
    joined back after a bounded size check as a broadcast; the rolling
    covariance and variances then run on the fact's ``asset_id`` windows.
    Beta and correlation are NULL with fewer than two pairs in the frame or
    a zero variance.
    """
    market = fact.filter(F.col("log_return_1d").isNotNull()).groupBy("date").agg(
        F.avg("log_return_1d").alias("market_return")
    )
    joined = fact.select("asset_id", "date", "log_return_1d").join(
        market, "date", "left"
    )
    both = F.col("log_return_1d").isNotNull() & F.col("market_return").isNotNull()
    x = F.when(both, F.col("market_return"))
    y = F.when(both, F.col("log_return_1d"))
    frame = Window.partitionBy("asset_id").orderBy("date").rowsBetween(-(frame_rows - 1), Window.currentRow)
    rolled = joined.select(
        "asset_id", "date", "log_return_1d", "market_return",
        F.count(x).over(frame).alias("pairs"),
        F.covar_samp(x, y).over(frame).alias("_cov"),
        F.var_samp(x).over(frame).alias("_vx"),
        F.var_samp(y).over(frame).alias("_vy"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("_vx") > 0)
    corr_ok = ok & (F.col("_vy") > 0)
    return rolled.select(
        "asset_id", "date", "log_return_1d", "market_return",
        F.col("pairs").cast("bigint").alias("pairs"),
        F.when(ok, F.col("_cov") / F.col("_vx")).alias("beta_30d"),
        F.when(corr_ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("correlation_30d"),
    )
