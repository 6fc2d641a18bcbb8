"""The asset dimension: per-label and per-asset first and last staged days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinframe.functions.timefmt import TimeLike, ts_ntz
from coinframe.operators.features import DEFAULT_UPDATED_AT
from coinframe.operators.staging import PRICE_VERSION_ORDER


def dim_asset_by_label(staged_prices: DataFrame, updated_at: TimeLike = DEFAULT_UPDATED_AT) -> DataFrame:
    """One row per (asset_id, symbol, name): first and last staged day.

    An asset that changed labels gets one row per label combination, which
    the uniqueness test on asset_id reports.
    """
    return staged_prices.groupBy("asset_id", "symbol", "name").agg(
        F.min("date").alias("first_seen_date"),
        F.max("date").alias("last_seen_date"),
    ).select(
        "asset_id", "symbol", "name", "first_seen_date", "last_seen_date",
        ts_ntz(updated_at).alias("_updated_at"),
    )


def dim_asset_latest_labels(staged_prices: DataFrame) -> DataFrame:
    """One row per asset: labels of its newest staged day, overall first and last day."""
    return staged_prices.groupBy("asset_id").agg(
        F.max_by(F.struct("symbol", "name"), "date").alias("_labels"),
        F.min("date").alias("first_seen_date"),
        F.max("date").alias("last_seen_date"),
    ).select(
        "asset_id",
        F.col("_labels.symbol").alias("symbol"),
        F.col("_labels.name").alias("name"),
        "first_seen_date",
        "last_seen_date",
    )


def join_asset_dim(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts with the dimension's symbol and name; facts of unknown assets are dropped.

    The dimension has one row per asset, so it cannot multiply facts; AQE
    broadcasts it when its runtime size is under the threshold and keeps a
    sort-merge join otherwise.
    """
    return fact.join(dim.select("asset_id", "symbol", "name"), "asset_id", "inner").select(
        "asset_id", "date", "close", "return_1d", "symbol", "name"
    )


def asset_label_conflicts(dim_by_label: DataFrame) -> DataFrame:
    """Assets with more than one (symbol, name) row in the per-label dimension.

    The per-label dimension has one row per combination, so its row count per
    asset is the number of distinct combinations (NULL labels included).
    """
    return (
        dim_by_label.groupBy("asset_id")
        .agg(
            F.count(F.lit(1)).alias("label_count"),
            F.array_sort(F.collect_set("symbol")).alias("symbols"),
        )
        .filter(F.col("label_count") > 1)
        .select("asset_id", "label_count", "symbols")
    )


def replay_daily_merges(valid_prices: DataFrame) -> DataFrame:
    """The dimension after upserting each UTC ingest day's batch in order, in closed form.

    Each day's batch is deduplicated per (asset_id, date) and reduced to one
    source row per asset (labels of its greatest date, least and greatest
    date). The upsert keeps the first day's first date and takes everything
    else from the last day the asset appeared, so two grouped aggregates give
    the final dimension without looping over days on the driver.
    """
    day = F.to_date("_ingested_at").alias("_day")
    versions = valid_prices.select(day, *valid_prices.columns)
    per_day = versions.groupBy("asset_id", "_day").agg(
        F.min("date").alias("_lo"),
        F.max(F.struct("date", *PRICE_VERSION_ORDER)).alias("_top"),
    )
    per_asset = per_day.groupBy("asset_id").agg(
        F.min(F.struct("_day", "_lo")).alias("_first"),
        F.max(F.struct("_day", F.col("_top.date").alias("hi"), F.col("_top.symbol").alias("symbol"),
                       F.col("_top.name").alias("name"))).alias("_last"),
    )
    return per_asset.select(
        "asset_id",
        F.col("_last.symbol").alias("symbol"),
        F.col("_last.name").alias("name"),
        F.col("_first._lo").alias("first_seen_date"),
        F.col("_last.hi").alias("last_seen_date"),
    )


def dimension_drift(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Assets where the stored dimension and the staged data disagree, with the reasons.

    Reasons: ``not_loaded`` (stored, no staged rows), ``not_stored`` (staged,
    missing from the dimension), ``label_changed`` (symbol or name differ,
    NULL-safe), ``first_seen_earlier`` (the stored first day precedes the
    first staged day), ``last_seen_behind`` (staged data runs past the stored
    last day). A full outer join on the asset id; both sides hold one row
    per asset.
    """
    s = stored.select(
        "asset_id", F.col("symbol").alias("stored_symbol"), F.col("name").alias("stored_name"),
        F.col("first_seen_date").alias("stored_first_seen"), F.col("last_seen_date").alias("stored_last_seen"),
        F.lit(True).alias("_stored"),
    )
    t = latest.select(
        "asset_id", F.col("symbol").alias("latest_symbol"), F.col("name").alias("latest_name"),
        F.col("first_seen_date").alias("staged_first_seen"), F.col("last_seen_date").alias("staged_last_seen"),
        F.lit(True).alias("_staged"),
    )
    both = s.join(t, "asset_id", "full_outer")
    in_s, in_t = F.col("_stored").isNotNull(), F.col("_staged").isNotNull()
    reasons = F.array_compact(F.array(
        F.when(in_s & ~in_t, F.lit("not_loaded")),
        F.when(~in_s & in_t, F.lit("not_stored")),
        F.when(in_s & in_t & ~(F.col("stored_symbol").eqNullSafe(F.col("latest_symbol"))
                               & F.col("stored_name").eqNullSafe(F.col("latest_name"))), F.lit("label_changed")),
        F.when(in_s & in_t & (F.col("stored_first_seen") < F.col("staged_first_seen")), F.lit("first_seen_earlier")),
        F.when(in_s & in_t & (F.col("staged_last_seen") > F.col("stored_last_seen")), F.lit("last_seen_behind")),
    ))
    return both.select(
        "asset_id", "stored_symbol", "latest_symbol", "stored_name", "latest_name",
        "stored_first_seen", "staged_first_seen", "stored_last_seen", "staged_last_seen",
        reasons.alias("reasons"),
    ).filter(F.size("reasons") > 0)


def asset_history(staged_prices: DataFrame) -> DataFrame:
    """One row per period in which an asset kept its symbol and name, numbered from 1.

    Days without a symbol or a name end no period. Labels that come back after a
    change start a new one. An asset's periods join without gaps; the last has no end.
    """
    days = Window.partitionBy("asset_id").orderBy("date")
    labels = F.struct("symbol", "name")
    named = staged_prices.filter(F.col("symbol").isNotNull() & F.col("name").isNotNull()).select("asset_id", "symbol", "name", "date")
    starts = named.withColumn("_before", F.lag(labels).over(days)).filter(F.col("_before").isNull() | (F.col("_before") != labels))
    valid_to = F.date_sub(F.lead("date").over(days), 1)
    return starts.select(
        "asset_id", F.row_number().over(days).alias("version"), "symbol", "name",
        F.col("date").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))
