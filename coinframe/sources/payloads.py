"""Decoders for landed API responses, one row per landed body in, one row per point out.

Bodies are parsed with ``from_json`` against the few fields that are read;
a NULL, malformed or truncated body parses to NULL arrays and so yields no
rows instead of failing the job. Price points are exploded from ``prices``
only; volume and market cap are looked up *by position* with ``get``, which
is NULL past the end of a shorter array (``arrays_zip`` would pad and
invent price rows instead).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinframe.functions.timefmt import epoch_ms_to_date, epoch_s_to_date
from coinframe.schemas import ASSET_BODY, PRICE_BODY, SENTIMENT_BODY


def parse_document(body: str, schema: T.DataType) -> Column:
    """``body`` parsed as one whole JSON document; NULL when anything stands before or after it.

    The parser alone stops after the first document. Inside brackets the whole
    body must be a list of exactly one.
    """
    documents = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(schema))
    return F.when(F.size(documents) == 1, F.get(documents, 0))


def is_json(body: str) -> Column:
    """True when ``body`` is a complete JSON document."""
    return parse_document(body, T.StringType()).isNotNull()


def _other_columns(payloads: DataFrame) -> list[str]:
    """Columns beyond those of a landed payload, which the decoders hand on."""
    return [c for c in payloads.columns if c not in ("asset_id", "body", "fetched_at", "batch_id")]


def decode_price_payload(payloads: DataFrame) -> DataFrame:
    """One row per ``prices`` element: UTC day, close (open/high/low copy it), volume, cap."""
    others = _other_columns(payloads)
    parsed = payloads.select(
        *others, "asset_id", "fetched_at", "batch_id", parse_document("body", PRICE_BODY).alias("j")
    )
    points = parsed.select(
        *others, "asset_id", "fetched_at", "batch_id", "j.total_volumes", "j.market_caps",
        F.posexplode("j.prices").alias("seq", "point"),
    )
    close = F.get("point", 1)
    return points.select(
        "asset_id",
        epoch_ms_to_date(F.get("point", 0)).alias("date"),
        close.alias("open"), close.alias("high"), close.alias("low"), close.alias("close"),
        F.get(F.get("total_volumes", F.col("seq")), 1).alias("volume"),
        F.get(F.get("market_caps", F.col("seq")), 1).alias("market_cap"),
        "fetched_at", "batch_id",
        F.col("seq").cast("bigint").alias("seq"), *others,
    )


def timed_price_points(payloads: DataFrame) -> DataFrame:
    """One row per ``prices`` element with its exact time in milliseconds; elements without a time a day can be told from are left out."""
    parsed = payloads.select("asset_id", "fetched_at", "batch_id", parse_document("body", PRICE_BODY).alias("j"))
    points = parsed.select("asset_id", "fetched_at", "batch_id", "j.total_volumes", "j.market_caps", F.posexplode("j.prices").alias("seq", "point"))
    return points.select(
        "asset_id", F.get("point", 0).try_cast("bigint").alias("time_ms"), epoch_ms_to_date(F.get("point", 0)).alias("date"),
        F.get("point", 1).alias("price"), F.get(F.get("total_volumes", F.col("seq")), 1).alias("volume"),
        F.get(F.get("market_caps", F.col("seq")), 1).alias("market_cap"), "fetched_at", "batch_id", "seq",
    ).filter(F.col("date").isNotNull())


def decode_sentiment_payload(payloads: DataFrame) -> DataFrame:
    """One row per ``data`` element: UTC day of the epoch-seconds stamp, int value, label."""
    others = _other_columns(payloads)
    parsed = payloads.select(*others, "fetched_at", "batch_id", parse_document("body", SENTIMENT_BODY).alias("j"))
    items = parsed.select(*others, "fetched_at", "batch_id", F.posexplode("j.data").alias("seq", "item"))
    return items.select(
        epoch_s_to_date(F.col("item.timestamp")).alias("date"),
        F.col("item.value").try_cast("int").alias("value"),
        F.col("item.value_classification").alias("classification"),
        "fetched_at", "batch_id",
        F.col("seq").cast("bigint").alias("seq"), *others,
    )


def parse_asset_metadata(payloads: DataFrame) -> DataFrame:
    """Usable metadata payloads (valid JSON) with their parsed symbol and name."""
    return payloads.filter(is_json("body")).select(
        "asset_id", "fetched_at", "batch_id", "body",
        parse_document("body", ASSET_BODY).alias("j"),
    )
