"""Writing jobs: upserts, incremental restatement, the end-to-end refresh and CSV exchange.

Every job writes new versions under a folder it is given, or under a new
folder in the cluster's shared checkpoint folder, and returns what it reads
back; nothing written earlier is removed. Writing and reading back also cuts
the lineage between steps, so a lost executor only recomputes the step it
was running.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.functions.timefmt import DateLike, TimeLike, date_lit, parse_ts, ts_ntz
from coinframe.operators import candles, dimension, features, incremental, ingest, merge, staging
from coinframe.plans import layers
from coinframe.schemas import (
    FACT_MARKET_DAILY, MARKET_FEATURES, RAW_PRICES, RAW_SENTIMENT, STG_PRICES, STG_SENTIMENT,
)
from coinframe.session import materialize, work_dir
from coinframe.sources import parts, payloads, sinks, tables
from coinframe.sources.tables import conform

DEFAULT_SPLIT = "2026-06-01 00:00:00"
FACT_LOOKBACK_DAYS = 30


def _before(df: DataFrame, split: TimeLike) -> DataFrame:
    return df.filter(F.col("_ingested_at") < ts_ntz(split))


def _from(df: DataFrame, split: TimeLike) -> DataFrame:
    return df.filter(F.col("_ingested_at") >= ts_ntz(split))


def _save(spark: SparkSession, df: DataFrame, table_dir: str, cluster: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``table_dir`` (files sorted by ``cluster``), then
    continue from the written copy."""
    return spark.read.parquet(sinks.write_version(df, table_dir, sort_within=cluster))


def merge_dim_asset(spark: SparkSession, data_dir: str,
                    updated_at: TimeLike = features.DEFAULT_UPDATED_AT,
                    out_dir: str | None = None) -> DataFrame:
    """Upsert the freshly computed per-asset dimension into the stored one; returns the new version."""
    out_dir = out_dir or work_dir(spark, "dim_asset")
    target = tables.read_table(spark, data_dir, "asset_dim_current")
    source = layers.dim_asset_latest_labels(spark, data_dir)
    merged = merge.merge_dim_asset(target, source, updated_at)
    return _save(spark, merged, out_dir, ["asset_id"])


def merge_fact_daily(spark: SparkSession, data_dir: str, split: TimeLike = DEFAULT_SPLIT,
                     updated_at: TimeLike = features.DEFAULT_UPDATED_AT,
                     out_dir: str | None = None) -> DataFrame:
    """Upsert the recent fact (last 30 days before ``split`` onward) onto the fact as of ``split``."""
    out_dir = out_dir or work_dir(spark, "fact_market_daily")
    raw_p, raw_s = tables.raw_prices(spark, data_dir), tables.raw_sentiment(spark, data_dir)
    target_fact = features.fact_market_daily(
        staging.stage_prices(_before(raw_p, split)), staging.stage_sentiment(_before(raw_s, split)), updated_at
    )
    target = _save(spark, target_fact, f"{out_dir}/base", ["asset_id", "date"])
    since = parse_ts(split).date() - dt.timedelta(days=FACT_LOOKBACK_DAYS)
    source = features.fact_market_daily(
        staging.stage_prices(raw_p), staging.stage_sentiment(raw_s), updated_at
    ).filter(F.col("date") >= date_lit(since))
    merged = merge.merge_fact_daily(target, source, updated_at)
    return _save(spark, merged, f"{out_dir}/merged", ["asset_id", "date"])


# Groups of assets in a new state, which keeps their number. A batch rewrites whole groups, each in a
# file of its own at least: take more for a large state.
BUCKETS = 16


def _write_state(df: DataFrame, state_dir: str, name: str, buckets: int) -> parts.Parts:
    if name == "sentiment":
        return parts.write_parts(df.coalesce(1), state_dir, name, F.lit("all"), ["date"])
    return parts.write_parts(df, state_dir, name, parts.bucket("asset_id", buckets), ["asset_id", "date"])


def _read_state(spark: SparkSession, state_dir: str, current: parts.Parts, only: list[str] | None = None) -> incremental.CuratedState:
    """The state as far as ``current`` has it, limited to some buckets of assets if given."""
    def read(name: str, only: list[str] | None = None) -> DataFrame:
        found = parts.read_parts(spark, state_dir, current, name, only)
        if found is None:
            empty = incremental.full_state(spark.createDataFrame([], RAW_PRICES), spark.createDataFrame([], RAW_SENTIMENT))
            return getattr(empty, name)
        return found

    return incremental.CuratedState(read("prices", only), read("sentiment"), read("derived", only))


def load_state(spark: SparkSession, state_dir: str) -> incremental.CuratedState:
    """The newest committed curated state under ``state_dir``, or the empty state."""
    return _read_state(spark, state_dir, parts.current_parts(spark, state_dir))


def save_full_state(spark: SparkSession, state_dir: str, raw_prices: DataFrame,
                    raw_sentiment: DataFrame, buckets: int = BUCKETS) -> incremental.CuratedState:
    """Build the curated state of a new ``state_dir`` from whole raw tables, in ``buckets`` groups of assets."""
    written: parts.Parts = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        new = _write_state(df, state_dir, name, buckets)
        written.update(new)
        found = parts.read_parts(spark, state_dir, new, name)
        return df if found is None else found

    incremental.full_state(raw_prices, raw_sentiment, save=save)
    parts.commit_parts(spark, state_dir, written)
    return load_state(spark, state_dir)


def apply_raw_batch(spark: SparkSession, state_dir: str, raw_prices_batch: DataFrame,
                    raw_sentiment_batch: DataFrame, updated_at: TimeLike = features.DEFAULT_UPDATED_AT) -> incremental.CuratedState:
    """Apply newly arrived raw rows to the newest committed state under ``state_dir``.

    Only the buckets of the batch's assets are read and written; the files of all
    others stay in use. Everything is committed last and at once, so a failure
    half-way leaves the previous state in force. Applying the same batch again
    yields the same rows, so a replayed run is harmless.
    """
    current = parts.current_parts(spark, state_dir)
    buckets = parts.bucket_count(current, "prices", BUCKETS)
    batch = materialize(incremental.price_versions(raw_prices_batch))
    touched = [r[0] for r in batch.select(parts.bucket("asset_id", buckets)).distinct().collect()]  # at most one row for each bucket
    written: parts.Parts = {}
    if touched:
        state = _read_state(spark, state_dir, current, touched)
        written.update(_write_state(incremental.merge_prices(state.prices, batch), state_dir, "prices", buckets))
        prices = parts.read_parts(spark, state_dir, written, "prices")
        written.update(_write_state(incremental.rederive(state.derived, prices, batch, updated_at), state_dir, "derived", buckets))
    days = materialize(incremental.sentiment_versions(raw_sentiment_batch))
    if not days.isEmpty():
        stored = load_state(spark, state_dir).sentiment
        written.update(_write_state(incremental.merge_sentiment(stored, days), state_dir, "sentiment", buckets))
    if written:
        parts.commit_parts(spark, state_dir, written)
    return load_state(spark, state_dir)


def restate_late_data(spark: SparkSession, data_dir: str, split: TimeLike = DEFAULT_SPLIT,
                      state_dir: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Apply the raw rows arriving from ``split`` on to the state built before it; returns the mart.

    Only the assets the batch touches are recomputed, and only their buckets
    written. The result equals a full rebuild over all raw rows, and applying
    the batch again changes nothing.
    """
    state_dir = state_dir or work_dir(spark, "restate")
    raw_p, raw_s = tables.raw_prices(spark, data_dir), tables.raw_sentiment(spark, data_dir)
    save_full_state(spark, state_dir, _before(raw_p, split), _before(raw_s, split), buckets)
    applied = apply_raw_batch(spark, state_dir, _from(raw_p, split), _from(raw_s, split))
    return applied.mart.select(*features.MART_COLUMNS)


def refresh_recent_sentiment(spark: SparkSession, data_dir: str, loaded_since: TimeLike = "2026-06-15 00:00:00",
                             as_of_date: DateLike = "2026-06-30", days: int = ingest.SENTIMENT_LOOKBACK_DAYS,
                             table_dir: str | None = None) -> DataFrame:
    """Bring the sentiment loaded since ``loaded_since`` into the staged table stored before; returns the table."""
    table_dir = table_dir or work_dir(spark, "stg_sentiment")
    raw = tables.raw_sentiment(spark, data_dir)
    if not parts.current_parts(spark, table_dir):
        update_sentiment(spark, table_dir, _before(raw, loaded_since))
    return update_sentiment(spark, table_dir, ingest.sentiment_scope(_from(raw, loaded_since), as_of_date, days))


BASE = "base"
FOLD_AFTER = 120  # updated days, after which the stored sentiment is written as one part again


def read_sentiment(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored staged sentiment: the days updated since the last whole write, and all others from that."""
    current = parts.current_parts(spark, table_dir)
    days = [part for _, part in current if part != BASE]
    base = parts.read_parts(spark, table_dir, current, "stg_sentiment", [BASE])
    recent = parts.read_parts(spark, table_dir, current, "stg_sentiment", days)
    if base is None:
        base = spark.createDataFrame([], STG_SENTIMENT).drop("_processed_at")
    return base if recent is None else base.filter(~F.col("date").cast("string").isin(days)).unionByName(recent)


def update_sentiment(spark: SparkSession, table_dir: str, raw_sentiment: DataFrame) -> DataFrame:
    """Replace the days that ``raw_sentiment`` has valid rows for in the stored staged table; returns the table.

    An update writes a part for each of its days and leaves the files of all other
    days as they are.
    """
    current = parts.current_parts(spark, table_dir)
    staged = staging.market_sentiment_view(staging.stage_sentiment(raw_sentiment))
    parts.commit_parts(spark, table_dir, parts.write_parts(
        staged, table_dir, "stg_sentiment", F.col("date").cast("string") if current else F.lit(BASE), ["date"]))
    if len(current) > FOLD_AFTER:
        whole = parts.write_parts(read_sentiment(spark, table_dir), table_dir, "stg_sentiment", F.lit(BASE), ["date"])
        parts.commit_parts(spark, table_dir, whole, replaced=parts.current_parts(spark, table_dir))
    return read_sentiment(spark, table_dir)


def build_daily_candles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write true daily candles of all landed price points as a staged table; returns the new version."""
    points = payloads.timed_price_points(tables.read_table(spark, data_dir, "price_payloads"))
    return _save(spark, candles.daily_candles(points), out_dir or work_dir(spark, "stg_candles"), ["asset_id", "date"])


def build_asset_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the asset dimension with its history, one row per period of a symbol and name; returns the new version."""
    history = dimension.asset_history(layers.staged_prices(spark, data_dir))
    return _save(spark, history, out_dir or work_dir(spark, "dim_asset_history"), ["asset_id", "version"])


def replay_dim_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset dimension after one upsert per ingest day, in ingest order."""
    return dimension.replay_daily_merges(staging.valid_prices(tables.raw_prices(spark, data_dir)))


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table: row_count and OK / EMPTY."""
    counted = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in frames.items()
    ]
    out = reduce(lambda a, b: a.unionByName(b), counted)
    return out.withColumn("status", F.when(F.col("row_count") > 0, "OK").otherwise("EMPTY"))


def _curated(stg_p: DataFrame, stg_s: DataFrame, wide: DataFrame | None = None) -> dict[str, DataFrame]:
    """Dimension, fact and mart; with ``wide`` (a written curated_wide table) the
    fact and mart are projections of it instead of separate window passes."""
    if wide is None:
        return {
            "dim_asset": dimension.dim_asset_by_label(stg_p),
            "fact_market_daily": features.fact_market_daily(stg_p, stg_s),
            "mart_volatility": features.mart_volatility(stg_p, stg_s),
        }
    return {
        "dim_asset": dimension.dim_asset_by_label(stg_p),
        "fact_market_daily": wide.select(*features.FACT_COLUMNS, "_updated_at"),
        "mart_volatility": wide.select(*features.MART_COLUMNS),
    }


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke check: rows in each of the seven layer tables, labelled OK or EMPTY.

    The staged tables are computed once into the shared checkpoint folder;
    the three curated tables are derived from them, fact and mart from one
    wide frame.
    """
    raw_p, raw_s = tables.raw_prices(spark, data_dir), tables.raw_sentiment(spark, data_dir)
    stg_p = materialize(staging.stage_prices(raw_p))
    stg_s = materialize(staging.stage_sentiment(raw_s))
    frames = {"raw_prices": raw_p, "raw_sentiment": raw_s, "stg_prices": stg_p, "stg_sentiment": stg_s}
    wide = features.curated_wide(stg_p, stg_s)
    return row_counts({**frames, **_curated(stg_p, stg_s, wide)})


def full_refresh(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The manual end-to-end run: payloads -> raw -> staged -> curated, then row counts.

    The decoded payloads are appended to the raw tables (partitions keyed by
    ingest day and batch, so a rerun replaces rather than duplicates them);
    staged and curated tables are rebuilt from the resulting raw log and
    overwritten. Counts are taken from the written tables.
    """
    lake = lake_dir or work_dir(spark, "lake")
    new_prices = ingest.daily_price_batch(
        tables.read_table(spark, data_dir, "price_payloads"),
        tables.read_table(spark, data_dir, "asset_payloads"),
    )
    new_sentiment = ingest.daily_sentiment_batch(tables.read_table(spark, data_dir, "sentiment_payloads"))
    sinks.append_raw(new_prices, f"{lake}/raw/appended_prices")
    sinks.append_raw(new_sentiment, f"{lake}/raw/appended_sentiment")
    raw_p = tables.raw_prices(spark, data_dir).unionByName(
        sinks.read_raw(spark, f"{lake}/raw/appended_prices", RAW_PRICES))
    raw_s = tables.raw_sentiment(spark, data_dir).unionByName(
        sinks.read_raw(spark, f"{lake}/raw/appended_sentiment", RAW_SENTIMENT))
    stg_p = _save(spark, staging.stage_prices(raw_p), f"{lake}/stg_prices", ["asset_id", "date"])
    stg_s = _save(spark, staging.stage_sentiment(raw_s), f"{lake}/stg_sentiment", ["date"])
    wide = _save(spark, features.curated_wide(stg_p, stg_s), f"{lake}/curated_wide", ["asset_id", "date"])
    written = {"raw_prices": raw_p, "raw_sentiment": raw_s, "stg_prices": stg_p, "stg_sentiment": stg_s}
    for name, df in _curated(stg_p, stg_s, wide).items():
        cluster = [c for c in ("asset_id", "date") if c in df.columns]
        written[name] = _save(spark, df, f"{lake}/{name}", cluster)
    return row_counts(written)


def export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write staged prices and the feature table as CSV with a header; returns the feature export."""
    out_dir = out_dir or work_dir(spark, "exports")
    sinks.write_csv(layers.stage_prices(spark, data_dir), f"{out_dir}/staged_prices")
    written = sinks.write_csv(layers.compute_market_features(spark, data_dir), f"{out_dir}/market_features")
    return sinks.read_csv(spark, written, MARKET_FEATURES)


def reload_from_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload the staged price and fact tables from the CSV exports, keeping declared schemas.

    Columns missing from an export take their defaults (the reload time for
    the audit stamps). Returns the reloaded fact table.
    """
    out_dir = out_dir or work_dir(spark, "reload")
    export_csv(spark, data_dir, f"{out_dir}/exports")
    defaults = {"_processed_at": F.localtimestamp(), "_updated_at": F.localtimestamp()}
    staged = sinks.read_csv(spark, sinks.latest_version(spark, f"{out_dir}/exports/staged_prices"), STG_PRICES)
    feats = sinks.read_csv(spark, sinks.latest_version(spark, f"{out_dir}/exports/market_features"),
                           MARKET_FEATURES)
    _save(spark, conform(staged, STG_PRICES, defaults), f"{out_dir}/stg_prices", ["asset_id", "date"])
    return _save(spark, conform(feats, FACT_MARKET_DAILY, defaults), f"{out_dir}/fact_market_daily",
                 ["asset_id", "date"])


def scan_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export raw prices as CSV, then read the export back with a header and inferred types.

    Inferred integer columns are widened to bigint so a column's type does
    not depend on the magnitude of the values in one export.
    """
    out_dir = out_dir or work_dir(spark, "raw_csv")
    df = sinks.read_csv(spark, sinks.write_csv(tables.raw_prices(spark, data_dir), out_dir))
    return df.select(*[
        F.col(f.name).cast("bigint").alias(f.name) if f.dataType.simpleString() == "int" else F.col(f.name)
        for f in df.schema.fields
    ])



def publish_layers(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild the staged and curated layers as catalog tables and views; one row per table.

    Creates the layer namespaces and typed tables if absent, replaces the
    staged and curated rows while keeping their declared schemas, publishes
    the published staged views, and rebuilds the mart and feature tables. The
    staging counts are reported from the write itself. Returns each layer
    table or view with its row count.
    """
    from coinframe.sources import catalog

    root = warehouse_dir or work_dir(spark, "warehouse")
    catalog.create_layers(spark, root)
    staged, seen, kept = staging.stage_prices_observed(tables.raw_prices(spark, data_dir))
    stg_p = catalog.truncate_reload(spark, staged, "staged.stg_prices")
    staged_s, seen_s, kept_s = staging.stage_sentiment_observed(tables.raw_sentiment(spark, data_dir))
    stg_s = catalog.truncate_reload(spark, staged_s, "staged.stg_sentiment")
    counts = {**seen.get, **kept.get, **seen_s.get, **kept_s.get}
    for name, sql in catalog.VIEWS.items():
        catalog.publish_view(spark, name, sql)
    wide = materialize(features.curated_wide(stg_p, stg_s))
    catalog.truncate_reload(spark, dimension.dim_asset_by_label(stg_p), "curated.dim_asset")
    catalog.truncate_reload(spark, wide.select(*features.FACT_COLUMNS, "_updated_at"), "curated.fact_market_daily")
    catalog.publish_table(wide.select(*features.MART_COLUMNS), "curated.mart_volatility", root)
    catalog.publish_table(wide.select(*features.FACT_COLUMNS, *features.RISK_COLUMNS), "curated.market_features",
                          root)
    names = [
        "staged.stg_prices", "staged.stg_sentiment", "staged.stg_market_prices",
        "staged.stg_market_sentiment", "curated.dim_asset", "curated.fact_market_daily",
        "curated.mart_volatility", "curated.market_features",
    ]
    listed = row_counts({name: spark.table(name) for name in names})
    staging_counts = spark.createDataFrame(
        [(f"staging.{k}", int(v)) for k, v in sorted(counts.items())], "table_name string, row_count bigint"
    ).withColumn("status", F.when(F.col("row_count") > 0, "OK").otherwise("EMPTY"))
    return listed.unionByName(staging_counts)
