"""Landed payloads -> raw rows: labels from metadata, lineage stamps, load scope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinframe.functions.cleaning import normalize_key, title_letters
from coinframe.functions.timefmt import DateLike, TimeLike, date_lit, epoch_ms_to_date, parse_date, ts_ntz
from coinframe.schemas import RAW_PRICES, RAW_SENTIMENT
from coinframe.sources import payloads as decode
from coinframe.sources.sinks import LANDING

# Source labels stamped into raw._source, as the raw tables record them: daily price
# loads, manual price backfills, and the daily sentiment index.
PRICE_SOURCE = "coingecko"
BACKFILL_SOURCE = "coingecko_backfill"
SENTIMENT_SOURCE = "alternative_fng"
DEFAULT_BACKFILL_DAYS = 365
# Lookback of a daily load, in days: prices bring the last two days, sentiment the last thirty.
PRICE_LOOKBACK_DAYS = 2
SENTIMENT_LOOKBACK_DAYS = 30
# A price payload covering more than this many distinct days is a backfill.
BACKFILL_MIN_DAYS = 30

# Of a price response, only its list of points, whatever they hold.
PRICES_ONLY = T.StructType([T.StructField("prices", T.ArrayType(T.StringType()))])

PRICE_LANDING_KEY = ["asset_id", "body", "fetched_at", "batch_id"]
SENTIMENT_LANDING_KEY = ["body", "fetched_at", "batch_id"]


def unique_landings(payloads: DataFrame, key: list[str]) -> DataFrame:
    """Drop exactly repeated landings so each contributes its points once.

    A grouped aggregate on the landing's columns, combined map-side, so a
    landing retried many times is reduced before the shuffle. (The streaming
    load keys its deduplication state by a digest instead, to keep bodies out
    of the state store.) ``_landing`` is a digest of the landing, which tells its
    points from those of other landings once they are stored.
    """
    return payloads.dropDuplicates(key).withColumn(LANDING, F.sha2(F.to_json(F.struct(*key)), 256))


def label_fallback(asset_id, style: str = "daily") -> tuple:
    """(symbol, name) used when metadata lacks them.

    ``daily``: the upper-cased id and the id itself. ``loader`` (the manual
    loader's convention): the first five characters upper-cased and the id
    in title case (``matic-network`` -> ``Matic-Network``).
    """
    asset_id = F.col(asset_id) if isinstance(asset_id, str) else asset_id
    if style == "daily":
        return F.upper(asset_id), asset_id
    if style == "loader":
        return F.upper(F.substring(asset_id, 1, 5)), title_letters(asset_id)
    raise ValueError(f"unknown fallback style {style!r}")


def asset_labels(asset_payloads: DataFrame, price_payloads: DataFrame, fallback: str = "daily") -> DataFrame:
    """Symbol and name per landed price asset from its newest usable metadata payload.

    The newest valid-JSON payload wins (ties: greatest batch id, then body).
    A missing symbol or name takes :func:`label_fallback`; ids are matched
    exactly, as landed.
    """
    parsed = decode.parse_asset_metadata(asset_payloads)
    newest = parsed.groupBy("asset_id").agg(
        F.max(F.struct("fetched_at", "batch_id", "body", F.col("j.symbol").alias("symbol"),
                       F.col("j.name").alias("name"))).alias("_m")
    ).select("asset_id", F.col("_m.symbol").alias("symbol"), F.col("_m.name").alias("name"))
    assets = price_payloads.select("asset_id").distinct()
    joined = assets.join(newest, "asset_id", "left")
    symbol, name = label_fallback("asset_id", fallback)
    return joined.select(
        "asset_id",
        F.coalesce(F.upper("symbol"), symbol).alias("symbol"),
        F.coalesce(F.col("name"), name).alias("name"),
    )


def _landing(points: DataFrame) -> list[str]:
    """The landing's digest, where the points carry one."""
    return [LANDING] if LANDING in points.columns else []


def price_rows(points: DataFrame, labels: DataFrame, source: str = PRICE_SOURCE,
               ingested_at: TimeLike | None = None, batch_id: str | None = None) -> DataFrame:
    """Decoded points shaped as raw price rows, labelled and stamped with lineage.

    By default each point takes its landing's fetch time and batch id; a
    manual load passes one ``ingested_at`` and ``batch_id`` for the batch.
    """
    labelled = points.join(labels, "asset_id", "left")
    return labelled.select(
        "asset_id", "symbol", "name", "date", "open", "high", "low", "close", "volume", "market_cap",
        (ts_ntz(ingested_at) if ingested_at is not None else F.col("fetched_at")).alias("_ingested_at"),
        F.lit(source).alias("_source"),
        (F.lit(batch_id) if batch_id is not None else F.col("batch_id")).alias("_batch_id"),
        F.col("seq").alias("_seq"),
        *_landing(labelled),
    ).select(*[F.col(f.name).cast(f.dataType) for f in RAW_PRICES.fields], *_landing(labelled))


def sentiment_rows(items: DataFrame, source: str = SENTIMENT_SOURCE) -> DataFrame:
    """Decoded sentiment elements shaped as raw sentiment rows."""
    return items.select(
        "date", "value", "classification",
        F.col("fetched_at").alias("_ingested_at"),
        F.lit(source).alias("_source"),
        F.col("batch_id").alias("_batch_id"),
        F.col("seq").alias("_seq"),
        *_landing(items),
    ).select(*[F.col(f.name).cast(f.dataType) for f in RAW_SENTIMENT.fields], *_landing(items))


def daily_price_batch(price_payloads: DataFrame, asset_payloads: DataFrame) -> DataFrame:
    """Raw price rows of a daily load: every point of every distinct landing, labelled."""
    landed = unique_landings(price_payloads, PRICE_LANDING_KEY)
    points = decode.decode_price_payload(landed)
    return price_rows(points, asset_labels(asset_payloads, price_payloads))


def daily_sentiment_batch(sentiment_payloads: DataFrame) -> DataFrame:
    """Raw sentiment rows of a daily load: every element of every distinct landing."""
    landed = unique_landings(sentiment_payloads, SENTIMENT_LANDING_KEY)
    return sentiment_rows(decode.decode_sentiment_payload(landed))


def tracked_ids(tracked: DataFrame) -> DataFrame:
    """Distinct tracked asset ids (trimmed, lower-cased) with the earliest backfill start."""
    start = F.date_sub(
        F.col("tracked_from"),
        F.coalesce(F.col("backfill_days"), F.lit(DEFAULT_BACKFILL_DAYS)).cast("int"),
    )
    return (
        tracked.select(normalize_key("asset_id").alias("asset_id"), start.alias("backfill_from"))
        .filter(F.col("asset_id").isNotNull())
        .groupBy("asset_id").agg(F.min("backfill_from").alias("backfill_from"))
    )


def in_lookback(as_of_date: DateLike, days: int):
    """``date`` within the ``days`` ending on ``as_of_date`` (both ends included)."""
    end = parse_date(as_of_date)
    return F.col("date").between(F.date_sub(date_lit(end), days - 1), date_lit(end))


def sentiment_scope(raw_sentiment: DataFrame, as_of_date: DateLike,
                    days: int = SENTIMENT_LOOKBACK_DAYS) -> DataFrame:
    """Raw sentiment rows dated within the daily load's lookback, repeats kept."""
    return raw_sentiment.filter(in_lookback(as_of_date, days))


def ingest_scope(raw_prices: DataFrame, tracked: DataFrame, as_of_date: DateLike,
                 days: int = PRICE_LOOKBACK_DAYS) -> DataFrame:
    """Raw rows of tracked assets dated within the ``days`` up to ``as_of_date``, repeats kept."""
    ids = tracked_ids(tracked).select(F.col("asset_id").alias("_key"))
    scoped = raw_prices.filter(in_lookback(as_of_date, days) & F.col("asset_id").isNotNull()).withColumn(
        "_key", normalize_key("asset_id")
    )
    return scoped.join(ids, "_key", "left_semi").drop("_key")


def backfill_batch(price_payloads: DataFrame, asset_payloads: DataFrame, tracked: DataFrame,
                   run_at: TimeLike, batch_id: str) -> DataFrame:
    """Raw rows of a manual backfill: long-history payloads of tracked assets, from their start day."""
    landed = unique_landings(price_payloads, PRICE_LANDING_KEY)
    days_covered = F.size(F.array_distinct(F.array_compact(
        F.transform(F.col("_j.prices"), lambda p: epoch_ms_to_date(F.get(p, 0)))
    )))
    long_history = (
        landed.withColumn("_j", F.from_json("body", "prices array<array<double>>"))
        .filter(days_covered > BACKFILL_MIN_DAYS)
        .drop("_j")
    )
    starts = tracked_ids(tracked)
    scoped = long_history.join(starts, "asset_id", "inner")
    points = decode.decode_price_payload(scoped.drop("backfill_from")).join(
        starts, "asset_id", "inner"
    ).filter(F.col("date") >= F.col("backfill_from")).drop("backfill_from")
    labels = asset_labels(asset_payloads, price_payloads)
    return price_rows(points, labels, BACKFILL_SOURCE, ingested_at=run_at, batch_id=batch_id)


def failed_price_fetches(price_payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """Tracked assets without usable prices in a load, with the reason: batch_id, asset_id, run_date, reason.

    Each load should bring every asset tracked by then. ``not_landed``: nothing came;
    ``no_prices``: a readable response without prices; ``unreadable``: only broken
    or empty responses. One usable landing is enough, however many others failed.
    """
    landed = price_payloads.select(
        "batch_id", normalize_key("asset_id").alias("asset_id"), "fetched_at", decode.is_json("body").alias("_json"),
        (F.size(decode.parse_document("body", PRICES_ONLY)["prices"]) > 0).alias("_prices"))
    runs = landed.groupBy("batch_id").agg(F.to_date(F.min("fetched_at")).alias("run_date"))
    since = tracked.select(normalize_key("asset_id").alias("asset_id"), "tracked_from").groupBy("asset_id").agg(F.min("tracked_from").alias("_since"))
    expected = since.filter(F.col("asset_id").isNotNull()).join(runs, F.col("_since") <= F.col("run_date"))
    outcome = landed.groupBy("batch_id", "asset_id").agg(F.max(F.coalesce("_prices", F.lit(False))).alias("_usable"), F.max("_json").alias("_json"))
    reason = F.when(F.col("_usable").isNull(), "not_landed").when(F.col("_json"), "no_prices").otherwise("unreadable")
    return expected.join(outcome, ["batch_id", "asset_id"], "left").filter(~F.coalesce("_usable", F.lit(False))).select(
        "batch_id", "asset_id", "run_date", reason.alias("reason"))
