"""Repairs of the price history, and what a repair or a late load changed in the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinframe.operators import staging
from coinframe.operators.features import MART_COLUMNS
from coinframe.schemas import PRICE_BUSINESS

KEYS = ["asset_id", "date"]
EXACT = ["symbol", "name", "close", "fear_greed", "volatility_regime"]  # other columns may differ by rounding
ROUNDING = 1e-9


def trimmed(asset_id: str) -> Column:
    """The id without white space of any kind at its ends."""
    return F.regexp_replace(asset_id, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def reunited_prices(raw_prices: DataFrame) -> DataFrame:
    """Staged prices with all spellings of an id as one asset, the newest row of any winning.

    ``spellings`` are the ids a day came under, ``close_before`` the close that the
    right spelling has by itself.
    """
    versions = F.struct(*staging.PRICE_VERSION_ORDER)
    spelled = staging.valid_prices(raw_prices).withColumnRenamed("asset_id", "_spelling").withColumn("asset_id", trimmed("_spelling"))
    found = spelled.groupBy(*KEYS).agg(
        F.max(versions).alias("_new"), F.max(F.when(F.col("_spelling") == F.col("asset_id"), versions)).alias("_own"),
        F.array_sort(F.collect_set("_spelling")).alias("spellings"))
    return found.select(*[c if c in KEYS else F.col(f"_new.{c}").alias(c) for c in PRICE_BUSINESS], F.col("_new._batch_id").alias("_batch_id"),
                        "spellings", F.col("_own.close").alias("close_before"))


def differs(column: str) -> Column:
    """Whether a column of the new mart has another value than in the old one (struct ``_old``)."""
    new, old = F.col(column), F.col(f"_old.{column}")
    if column in EXACT:
        return ~new.eqNullSafe(old)
    apart = F.abs(new - old) > ROUNDING * F.greatest(F.lit(1.0), F.abs(old))
    return F.coalesce(apart, ~(new.isNull() & old.isNull()))


def mart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or holds with other values, with the names of the columns that differ."""
    before = old.select(*KEYS, F.struct(*MART_COLUMNS).alias("_old"))
    values = [c for c in MART_COLUMNS if c not in KEYS]
    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in values]))
    joined = new.join(before, KEYS, "left").withColumn("changed_columns", F.when(F.col("_old").isNotNull(), changed))
    kind = F.when(F.col("_old").isNull(), "insert").otherwise("update")
    return joined.filter(F.col("_old").isNull() | (F.size("changed_columns") > 0)).select(*MART_COLUMNS, kind.alias("change"), "changed_columns")
