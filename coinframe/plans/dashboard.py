"""Dashboard and analysis jobs over the volatility mart and feature table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.functions.timefmt import DateLike
from coinframe.operators import analytics, dimension, features, reports, staging
from coinframe.plans import layers
from coinframe.session import work_dir
from coinframe.sources import sinks, tables


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.build_mart_volatility(spark, data_dir)


def _selected(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None,
              start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """The chosen symbols' part of the mart.

    The mart shows each asset's latest labels, so the per-asset dimension tells
    which assets it will show under a symbol. Only their rows reach the windows.
    """
    staged = layers.staged_prices(spark, data_dir)
    assets = reports.chosen_assets(dimension.dim_asset_latest_labels(staged), symbols)
    mart = features.mart_volatility(staged.join(assets, "asset_id", "left_semi"), layers.staged_sentiment(spark, data_dir))
    return reports.in_range(mart, start, end)


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's filter choices: sorted symbols, first and last mart day."""
    return reports.filter_domain(_mart(spark, data_dir))


def filter_mart(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None,
                start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Mart rows of chosen symbols in an inclusive date range (default: first three symbols)."""
    return _selected(spark, data_dir, symbols, start, end)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selected symbol, the last non-NULL value of each mart column."""
    return reports.latest_snapshot(_selected(spark, data_dir))


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline figures over the latest snapshot."""
    return reports.market_kpis(latest_snapshot(spark, data_dir))


def drawdown_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest 30-row drawdown per selected symbol."""
    return reports.drawdown_comparison(latest_snapshot(spark, data_dir))


def price_volatility_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close and 30-row volatility per selected symbol and day (trend chart)."""
    return reports.price_volatility_series(_selected(spark, data_dir))


def regime_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily regime per selected symbol (timeline chart)."""
    return reports.regime_timeline(_selected(spark, data_dir))


def sentiment_vs_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day sentiment and return pairs per selected symbol (scatter chart)."""
    return reports.sentiment_vs_return(_selected(spark, data_dir))


def detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine report columns of the selected rows, newest day first, then by symbol."""
    return reports.detail_table(_selected(spark, data_dir))


def mart_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole mart as the dashboard loads it, newest day first."""
    return reports.newest_first(_mart(spark, data_dir))


def latest_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest mart rows that have a regime."""
    return reports.latest_classified(_mart(spark, data_dir))


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest rows of the feature table."""
    return reports.latest_features(layers.compute_market_features(spark, data_dir))


def regime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per regime (no-regime included), largest first."""
    return reports.regime_distribution(layers.compute_market_features(spark, data_dir))


def rows_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged price rows per symbol, in symbol order."""
    return reports.rows_per_symbol(layers.stage_prices(spark, data_dir))


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, correlation of same-day sentiment and daily return."""
    return analytics.sentiment_return_correlation(_mart(spark, data_dir))


def regime_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross count of volatility regime and same-day sentiment label."""
    return analytics.regime_by_sentiment(_mart(spark, data_dir), layers.stage_sentiment(spark, data_dir))


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, regime changes between consecutive classified days."""
    return analytics.regime_transitions(_mart(spark, data_dir))


def approx_volatility_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, approximate median and 90th percentile of 30-row volatility across assets."""
    return analytics.volatility_percentiles(_mart(spark, data_dir))


def approx_assets_per_ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest day, exact rows and a sketch estimate of distinct assets."""
    return analytics.assets_per_ingest_day(tables.raw_prices(spark, data_dir))


def price_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing days between consecutive staged price days."""
    return analytics.price_date_gaps(layers.stage_prices(spark, data_dir))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset-days delivered with more than one valid close: first and winning value."""
    return analytics.price_revisions(staging.valid_prices(tables.raw_prices(spark, data_dir)))


def late_price_rows(spark: SparkSession, data_dir: str, min_lag_days: int = 3) -> DataFrame:
    """Raw price rows ingested more than ``min_lag_days`` after their day."""
    return analytics.late_price_rows(tables.raw_prices(spark, data_dir), min_lag_days)


def tracked_asset_freshness(spark: SparkSession, data_dir: str, as_of_date: DateLike = "2026-06-30",
                            max_age_days: int = 2) -> DataFrame:
    """Per tracked asset: latest staged day and CURRENT, STALE or MISSING."""
    return analytics.tracked_asset_freshness(
        tables.read_table(spark, data_dir, "tracked_assets"), layers.stage_prices(spark, data_dir),
        as_of_date, max_age_days,
    )


def dashboard_views(mart: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard view computed from one (already materialised) mart."""
    selected = reports.filter_mart(mart)
    snapshot = reports.latest_snapshot(selected)
    return {
        "filter_domain": reports.filter_domain(mart),
        "market_kpis": reports.market_kpis(snapshot),
        "price_volatility_series": reports.price_volatility_series(selected),
        "regime_timeline": reports.regime_timeline(selected),
        "sentiment_vs_return": reports.sentiment_vs_return(selected),
        "drawdown_comparison": reports.drawdown_comparison(snapshot),
        "detail_table": reports.detail_table(selected),
    }


def dashboard_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole dashboard refresh from one mart read.

    The mart is computed once and written to the shared folder (which also
    cuts its lineage); every view is then derived from that one table and
    written beside it. Returns one row per view with its row count and the
    folder it was written to.
    """
    out_dir = out_dir or work_dir(spark, "dashboard")
    mart_path = sinks.write_version(_mart(spark, data_dir), f"{out_dir}/mart_volatility", ["asset_id", "date"])
    mart = spark.read.parquet(mart_path)
    counts = []
    for name, view in dashboard_views(mart).items():
        path = sinks.write_version(view, f"{out_dir}/{name}")
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("view"), "row_count", F.lit(path).alias("path")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), counts)


def asset_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: span, total and mean return, spread, best and worst day, deepest fall from a peak."""
    return analytics.asset_return_summary(_mart(spark, data_dir))


def regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, runs of consecutive classified days in one regime, with their first and last day."""
    return analytics.regime_spells(_mart(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, runs of consecutive staged days with an unchanged close (a frozen feed)."""
    return analytics.stale_price_runs(layers.stage_prices(spark, data_dir))


def market_beta_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset and day, 30-row beta and correlation against the equal-weighted market return."""
    return analytics.market_beta(layers.build_fact_market_daily(spark, data_dir))
