"""RAW -> STAGED: normalise, validate and keep the newest version of each key.

Validation runs before deduplication, so an older valid row beats a newer
invalid one. The newest version is picked with a grouped ``max`` over a
struct whose leading fields are the ordering columns. That is an ordinary
aggregate: Spark combines it map-side before the shuffle, so a hot key (an
asset polled every hour, a retried load) is reduced on the executors that
read it instead of being shipped whole to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from coinframe.functions.cleaning import nan_to_null, normalize_key, strip_spaces
from coinframe.functions.timefmt import TimeLike, ts_ntz
from coinframe.schemas import PRICE_BUSINESS, PRICE_MEASURES

DEFAULT_PROCESSED_AT = "2026-07-01 07:00:00"

# Tie-break order for raw price versions of one (asset_id, date), greatest
# first: ingest time, position in the payload, close, then the other columns.
PRICE_VERSION_ORDER = [
    "_ingested_at", "_seq", "close",
    "symbol", "name", "open", "high", "low", "volume", "market_cap",
    "_source", "_batch_id",
]
# The same for raw sentiment versions of one date.
SENTIMENT_VERSION_ORDER = ["_ingested_at", "_seq", "value", "classification", "_source", "_batch_id"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (NULL lowest), with ``carry`` columns.

    Struct comparison is field by field, NULL below any value, which is the
    required tie-break. Columns in ``order`` are returned as well.
    """
    fields = list(dict.fromkeys([*order, *carry]))
    packed = F.struct(*[F.col(c).alias(c) for c in fields])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in fields])
    )


def normalize_prices(raw: DataFrame) -> DataFrame:
    """Trim and fold case of the labels, turn NaN prices into NULL; lineage kept."""
    return raw.select(
        normalize_key("asset_id").alias("asset_id"),
        strip_spaces(F.upper("symbol")).alias("symbol"),
        strip_spaces("name").alias("name"),
        "date",
        *[nan_to_null(m).alias(m) for m in PRICE_MEASURES],
        "_ingested_at", "_source", "_batch_id", "_seq",
    )


def price_is_valid() -> Column:
    """Staging rule: asset id, date and close present and close above zero (empty id allowed)."""
    return (
        F.col("asset_id").isNotNull() & F.col("date").isNotNull()
        & F.col("close").isNotNull() & (F.col("close") > 0)
    )


def valid_prices(raw: DataFrame) -> DataFrame:
    """Normalised raw price rows that pass validation, repeats kept.

    The NULL and sign tests are first applied to the raw columns as well
    (trimming cannot make an id NULL, and NaN is rejected after
    normalising), so the Parquet scan can skip row groups by statistics.
    """
    prefilter = F.col("asset_id").isNotNull() & F.col("date").isNotNull() & (F.col("close") > 0)
    return normalize_prices(raw.filter(prefilter)).filter(price_is_valid())


def dedup_prices(prices: DataFrame) -> DataFrame:
    """Newest version of each (asset_id, date) with its business columns and batch id."""
    latest = latest_per_key(prices, ["asset_id", "date"], PRICE_VERSION_ORDER)
    return latest.select(*PRICE_BUSINESS, "_batch_id")


def stage_prices(raw: DataFrame, processed_at: TimeLike = DEFAULT_PROCESSED_AT) -> DataFrame:
    """The staged price table: one validated, newest row per asset and day."""
    return dedup_prices(valid_prices(raw)).select(
        *PRICE_BUSINESS, ts_ntz(processed_at).alias("_processed_at"), "_batch_id"
    )


def stage_prices_observed(raw: DataFrame, processed_at: TimeLike = DEFAULT_PROCESSED_AT
                          ) -> tuple[DataFrame, Observation, Observation]:
    """:func:`stage_prices` that also reports its row counts when it is written.

    The counts (raw and valid rows on the way in, staged rows on the way
    out) are collected as metrics of the same job that writes the table, so
    reporting them costs no extra pass over the raw log.
    """
    seen, kept = Observation("price_staging_input"), Observation("price_staging_output")
    norm = normalize_prices(raw).observe(
        seen, F.count(F.lit(1)).alias("raw_count"), F.count_if(price_is_valid()).alias("valid_count")
    )
    staged = dedup_prices(norm.filter(price_is_valid())).select(
        *PRICE_BUSINESS, ts_ntz(processed_at).alias("_processed_at"), "_batch_id"
    ).observe(kept, F.count(F.lit(1)).alias("staged_count"))
    return staged, seen, kept


def stage_prices_dedup_first(raw: DataFrame) -> DataFrame:
    """Alternative order: keep the newest version first, then drop it if invalid.

    A day whose newest version is invalid disappears instead of falling back
    to an older valid version.
    """
    keyed = normalize_prices(raw).filter(F.col("asset_id").isNotNull() & F.col("date").isNotNull())
    newest = dedup_prices(keyed)
    return newest.filter(F.col("close").isNotNull() & (F.col("close") > 0))


def normalize_sentiment(raw: DataFrame) -> DataFrame:
    """Label stripped of spaces (case kept), value also exposed as fear_greed_value."""
    return raw.select(
        "date",
        F.col("value").alias("fear_greed_value"),
        strip_spaces("classification").alias("classification"),
        "value", "_ingested_at", "_source", "_batch_id", "_seq",
    )


def sentiment_is_valid() -> Column:
    """Staging rule: a date and a value between 0 and 100, both ends included."""
    return F.col("date").isNotNull() & F.col("value").between(0, 100)


def stage_sentiment(raw: DataFrame, processed_at: TimeLike = DEFAULT_PROCESSED_AT) -> DataFrame:
    """The staged sentiment table: one validated, newest index value per day."""
    valid = normalize_sentiment(raw).filter(sentiment_is_valid())
    latest = latest_per_key(valid, ["date"], SENTIMENT_VERSION_ORDER)
    return latest.select(
        "date",
        F.col("value").alias("fear_greed_value"),
        "classification",
        ts_ntz(processed_at).alias("_processed_at"),
        "_batch_id",
    )


def stage_sentiment_observed(raw: DataFrame, processed_at: TimeLike = DEFAULT_PROCESSED_AT
                             ) -> tuple[DataFrame, Observation, Observation]:
    """:func:`stage_sentiment` that also reports raw and staged row counts when it is written."""
    seen, kept = Observation("sentiment_staging_input"), Observation("sentiment_staging_output")
    observed = raw.observe(seen, F.count(F.lit(1)).alias("sentiment_raw_count"))
    staged = stage_sentiment(observed, processed_at).observe(
        kept, F.count(F.lit(1)).alias("sentiment_staged_count")
    )
    return staged, seen, kept


def market_price_view(staged: DataFrame) -> DataFrame:
    """The published staged price view: eleven business columns of rows with a positive close."""
    return staged.filter(F.col("close") > 0).select(*PRICE_BUSINESS, "_batch_id")


def market_sentiment_view(staged: DataFrame) -> DataFrame:
    """The published staged sentiment view: every staged day without its processing stamp."""
    return staged.select("date", "fear_greed_value", "classification", "_batch_id")


def stage_row_counts(raw: DataFrame) -> DataFrame:
    """Raw rows, rows passing validation, and distinct valid (asset_id, date) keys, in one pass."""
    norm = normalize_prices(raw).withColumn("_valid", price_is_valid())
    return norm.agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if("_valid").alias("valid_count"),
        F.count_distinct(
            F.when(F.col("_valid"), F.struct("asset_id", "date"))
        ).alias("staged_count"),
    )


def rejected_price_rows(raw: DataFrame) -> DataFrame:
    """Raw rows staging drops as invalid, with the first failed rule, as stored."""
    norm = raw.select(
        "*",
        normalize_key("asset_id").alias("_key"),
        nan_to_null("close").alias("_close"),
    )
    reason = (
        F.when(F.col("_key").isNull(), "null_asset_id")
        .when(F.col("date").isNull(), "null_date")
        .when(F.col("_close").isNull(), "null_close")
        .when(F.col("_close") <= 0, "non_positive_close")
    )
    return (
        norm.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("asset_id", "date", "close", "_ingested_at", "_batch_id", "_seq", "reason")
    )
