"""Dashboard queries over the volatility mart and the feature table.

The dashboard's selection of dates is applied after the rolling values were
computed on the full history; that of symbols can come first, as an asset's values
follow from its own rows. Default
selections are derived inside the plan (a three-row semi join), never by
collecting choices to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinframe.functions.timefmt import DateLike, date_lit
from coinframe.operators.features import MART_COLUMNS

DEFAULT_SYMBOL_COUNT = 3
SNAPSHOT_COLUMNS = [c for c in MART_COLUMNS if c != "symbol"]


def filter_domain(mart: DataFrame) -> DataFrame:
    """One row: sorted distinct non-NULL symbols, least and greatest day.

    ``collect_set`` deduplicates map-side, so the final task only merges the
    distinct symbols (at most one per asset), never the mart's rows.
    """
    return mart.agg(
        F.array_sort(F.collect_set("symbol")).alias("symbols"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def first_symbols(labels: DataFrame, n: int = DEFAULT_SYMBOL_COUNT) -> DataFrame:
    """The first ``n`` distinct non-NULL symbols of ``labels`` in byte order (a top-k)."""
    return (
        labels.select("symbol").filter(F.col("symbol").isNotNull()).distinct()
        .orderBy("symbol").limit(n)
    )


def chosen_assets(labels: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Ids of the assets with one of ``symbols`` (exact match; default: the first three), from one row per asset."""
    if symbols is not None:
        return labels.filter(F.col("symbol").isin(list(symbols))).select("asset_id")
    return labels.join(first_symbols(labels), "symbol", "left_semi").select("asset_id")


def filter_mart(mart: DataFrame, symbols: Sequence[str] | None = None,
                start: DateLike | None = None, end: DateLike | None = None,
                choices: DataFrame | None = None) -> DataFrame:
    """Mart rows of the chosen symbols (exact match) dated within ``[start, end]``.

    Without ``symbols`` the first three symbols are taken from ``choices``
    (any frame with the mart's symbols, such as the per-asset dimension,
    which is far smaller than the mart); without dates the whole history
    (every mart day lies within its own first and last day).
    """
    if symbols is None:
        chosen = F.broadcast(first_symbols(mart if choices is None else choices))  # at most n rows
        out = mart.join(chosen, "symbol", "left_semi")
    else:
        out = mart.filter(F.col("symbol").isin(list(symbols)))
    return in_range(out, start, end)


def in_range(mart: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Mart rows dated within ``[start, end]``, as far as these are given."""
    if start is not None:
        mart = mart.filter(F.col("date") >= date_lit(start))
    if end is not None:
        mart = mart.filter(F.col("date") <= date_lit(end))
    return mart.select(*MART_COLUMNS)


def latest_snapshot(selected: DataFrame) -> DataFrame:
    """Per symbol, each column's last non-NULL value by date (ties by greatest asset_id).

    Columns may come from different days, as in the dashboard's key metrics.
    """
    def last_non_null(c: str):
        order = F.when(F.col(c).isNotNull(), F.struct("date", "asset_id"))
        return F.max_by(F.col(c), order).alias(c)

    return selected.groupBy("symbol").agg(*[last_non_null(c) for c in SNAPSHOT_COLUMNS]).select(
        "symbol", *SNAPSHOT_COLUMNS
    )


def market_kpis(snapshot: DataFrame) -> DataFrame:
    """The four headline figures; no row at all for an empty snapshot."""
    return (
        snapshot.agg(
            F.min("symbol").alias("first_symbol"),
            F.min_by("return_1d", "symbol").alias("first_return"),
            F.avg("volatility_30d").alias("avg_volatility_30d"),
            F.avg(F.col("fear_greed").cast("double")).alias("avg_fear_greed"),
            F.count_if(F.col("volatility_regime") == "EXTREME").cast("bigint").alias("extreme_assets"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .filter(F.col("_rows") > 0)
        .drop("_rows")
    )


def drawdown_comparison(snapshot: DataFrame) -> DataFrame:
    """Latest 30-row drawdown per symbol of a snapshot."""
    return snapshot.select("symbol", "max_drawdown_30d")


def price_volatility_series(selected: DataFrame) -> DataFrame:
    """Close and 30-row volatility per symbol and day (trend chart data)."""
    return selected.select("symbol", "date", "close", "volatility_30d")


def regime_timeline(selected: DataFrame) -> DataFrame:
    """Daily regime per symbol (timeline chart data)."""
    return selected.select("date", "symbol", "volatility_regime")


def sentiment_vs_return(selected: DataFrame) -> DataFrame:
    """Same-day sentiment and return pairs per symbol (scatter data)."""
    return selected.select("symbol", "fear_greed", "return_1d")


DETAIL_COLUMNS = [
    "date", "symbol", "close", "return_1d", "volatility_7d", "volatility_30d",
    "max_drawdown_30d", "volatility_regime", "fear_greed",
]


def detail_table(selected: DataFrame) -> DataFrame:
    """Nine report columns, newest day first, then by symbol."""
    return selected.select(*DETAIL_COLUMNS).orderBy(F.desc("date"), F.asc("symbol"))


def newest_first(mart: DataFrame) -> DataFrame:
    """The whole mart, newest day first, then by asset id (a distributed range sort)."""
    return mart.orderBy(F.desc("date"), F.asc("asset_id"))


def latest_classified(mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest mart rows that have a regime (a top-k, not a full sort)."""
    return (
        mart.filter(F.col("volatility_regime").isNotNull())
        .orderBy(F.desc("date"), F.asc("asset_id"))
        .limit(n)
        .select("asset_id", "symbol", "date", "close", "return_1d", "volatility_30d", "volatility_regime")
    )


def latest_features(features: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest feature rows (a top-k)."""
    return (
        features.orderBy(F.desc("date"), F.asc("asset_id"))
        .limit(n)
        .select("asset_id", "date", "close", "return_1d", "volatility_30d", "volatility_regime")
    )


def regime_distribution(features: DataFrame) -> DataFrame:
    """Rows per regime, the no-regime group included, largest first."""
    return (
        features.groupBy("volatility_regime").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("volatility_regime"))
    )


def rows_per_symbol(staged_prices: DataFrame) -> DataFrame:
    """Staged rows per symbol (NULL included), in byte order with NULL first."""
    return (
        staged_prices.groupBy("symbol").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_first("symbol"))
    )

