"""Incremental refresh: apply a newly arrived raw batch to stored curated state.

The state keeps, per staged key, the whole winning raw version (with its
ingest time and payload position), so a new batch is merged by comparing
versions instead of rereading the raw log. Frames count rows, so a changed
asset-day can move the returns, volatility and drawdown of the following
rows and the asset's latest labels: every asset the batch touches is
recomputed over its whole (bounded, one-row-per-day) history. Other assets
keep their stored rows. Sentiment is kept by day and joined when the curated
tables are read, so a corrected day touches no asset's rows. Applying the same
batch twice yields the same state, because picking the greatest version is
idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinframe.functions.timefmt import TimeLike, ts_ntz
from coinframe.operators import features, staging
from coinframe.schemas import PRICE_BUSINESS

PRICE_KEYS = ["asset_id", "date"]
PRICE_STATE_COLUMNS = [*PRICE_BUSINESS, "_ingested_at", "_source", "_batch_id", "_seq"]
SENTIMENT_STATE_COLUMNS = ["date", "value", "classification", "_ingested_at", "_source", "_batch_id", "_seq"]


@dataclass
class CuratedState:
    """Winning raw versions per key plus the rows derived from each asset's prices.

    The fact and the mart are these rows joined with the day's sentiment.
    """

    prices: DataFrame      # one normalised raw row per (asset_id, date), PRICE_STATE_COLUMNS
    sentiment: DataFrame   # one raw row per date, SENTIMENT_STATE_COLUMNS
    derived: DataFrame     # returns, rolling risk and latest labels per (asset_id, date)

    @property
    def curated(self) -> DataFrame:
        return features.join_sentiment(self.derived, staged_sentiment(self.sentiment))

    @property
    def fact(self) -> DataFrame:
        return self.curated.select(*features.FACT_COLUMNS, "_updated_at")

    @property
    def mart(self) -> DataFrame:
        return self.curated.select(*features.MART_COLUMNS)


def price_versions(raw_prices: DataFrame) -> DataFrame:
    """Newest valid normalised version per (asset_id, date), every raw column kept."""
    latest = staging.latest_per_key(staging.valid_prices(raw_prices), PRICE_KEYS,
                                    staging.PRICE_VERSION_ORDER)
    return latest.select(*PRICE_STATE_COLUMNS)


def sentiment_versions(raw_sentiment: DataFrame) -> DataFrame:
    """Newest valid version per date, every raw column kept (label trimmed)."""
    valid = staging.normalize_sentiment(raw_sentiment).filter(staging.sentiment_is_valid())
    latest = staging.latest_per_key(valid, ["date"], staging.SENTIMENT_VERSION_ORDER)
    return latest.select(*SENTIMENT_STATE_COLUMNS)


def staged_prices(state_prices: DataFrame, processed_at: TimeLike = staging.DEFAULT_PROCESSED_AT) -> DataFrame:
    """The staged price table from the stored winning versions."""
    return state_prices.select(*PRICE_BUSINESS, ts_ntz(processed_at).alias("_processed_at"), "_batch_id")


def staged_sentiment(state_sentiment: DataFrame,
                     processed_at: TimeLike = staging.DEFAULT_PROCESSED_AT) -> DataFrame:
    """The staged sentiment table from the stored winning versions."""
    return state_sentiment.select(
        "date", F.col("value").alias("fear_greed_value"), "classification",
        ts_ntz(processed_at).alias("_processed_at"), "_batch_id",
    )


def derive(state_prices: DataFrame, updated_at: TimeLike) -> DataFrame:
    """The curated rows of whole assets, without sentiment."""
    df = features.price_frame(staged_prices(state_prices)).withColumn("_updated_at", ts_ntz(updated_at))
    return df.select(*[c for c in features.FACT_COLUMNS if c != "fear_greed"], *features.RISK_COLUMNS, "symbol", "name", "_updated_at")


Saver = Callable[[str, DataFrame], DataFrame]


def _keep(_name: str, df: DataFrame) -> DataFrame:
    return df


def full_state(raw_prices: DataFrame, raw_sentiment: DataFrame, save: Saver = _keep,
               updated_at: TimeLike = features.DEFAULT_UPDATED_AT) -> CuratedState:
    """Curated state rebuilt from whole raw tables.

    ``save(name, df)`` may write a state table and return the written copy;
    the derived rows then come from the written versions instead of the raw log.
    """
    prices = save("prices", price_versions(raw_prices))
    sentiment = save("sentiment", sentiment_versions(raw_sentiment))
    return CuratedState(prices, sentiment, save("derived", derive(prices, updated_at)))


def _merge_versions(state: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The new state: for each key the greater of the stored and the new version."""
    return staging.latest_per_key(state.unionByName(batch), keys, order).select(*state.columns)


def merge_prices(stored: DataFrame, raw_batch: DataFrame) -> DataFrame:
    """Stored price versions after a raw batch."""
    return _merge_versions(stored, price_versions(raw_batch), PRICE_KEYS, staging.PRICE_VERSION_ORDER)


def merge_sentiment(stored: DataFrame, raw_batch: DataFrame) -> DataFrame:
    """Stored sentiment versions after a raw batch."""
    return _merge_versions(stored, sentiment_versions(raw_batch), ["date"], staging.SENTIMENT_VERSION_ORDER)


def rederive(stored: DataFrame, prices: DataFrame, raw_batch: DataFrame, updated_at: TimeLike) -> DataFrame:
    """Derived rows after a raw batch: the batch's assets anew from ``prices``, all others as stored."""
    touched = price_versions(raw_batch).select("asset_id").distinct()
    new = derive(prices.join(touched, "asset_id", "left_semi"), updated_at)
    return stored.join(touched, "asset_id", "left_anti").unionByName(new.select(*stored.columns))


def apply_batch(state: CuratedState, raw_prices_batch: DataFrame, raw_sentiment_batch: DataFrame,
                updated_at: TimeLike = features.DEFAULT_UPDATED_AT) -> CuratedState:
    """The state after a raw batch, equal to a full rebuild over all raw rows so far."""
    prices = merge_prices(state.prices, raw_prices_batch)
    return CuratedState(prices, merge_sentiment(state.sentiment, raw_sentiment_batch),
                        rederive(state.derived, prices, raw_prices_batch, updated_at))
