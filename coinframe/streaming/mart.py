"""Streaming mart: keep the volatility mart current as raw prices and sentiment arrive.

Both raw logs are read as one stream (a tagged union). Each micro-batch is
applied to the newest committed curated state with the incremental
refresh: only assets the batch touches are recomputed over their history, and
only their buckets are written. Sentiment is joined when the mart is read. What
a batch has written becomes current at once, in the end. Applying a batch is
idempotent, so a micro-batch replayed after a failure produces the same
state again. No watermark drops late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.operators.features import MART_COLUMNS
from coinframe.plans.refresh import apply_raw_batch, load_state
from coinframe.schemas import RAW_PRICES, RAW_SENTIMENT
from coinframe.session import work_dir
from coinframe.streaming.common import file_stream, run_available, table_location


def _tagged(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    none_p = F.lit(None).cast(RAW_PRICES)
    none_s = F.lit(None).cast(RAW_SENTIMENT)
    p = prices.select(F.lit("p").alias("kind"), F.struct(*prices.columns).alias("p"), none_s.alias("s"))
    s = sentiment.select(F.lit("s").alias("kind"), none_p.alias("p"), F.struct(*sentiment.columns).alias("s"))
    return p.unionByName(s)


def stream_mart_volatility(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           price_source: str | None = None, sentiment_source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream both raw logs into the curated state; returns the mart after the last batch."""
    out = out_dir or work_dir(spark, "stream_mart")
    prices = file_stream(spark, price_source or table_location(data_dir, "raw_prices"), RAW_PRICES,
                         max_files_per_trigger)
    sentiment = file_stream(spark, sentiment_source or table_location(data_dir, "raw_sentiment"),
                            RAW_SENTIMENT, max_files_per_trigger)
    state_dir = f"{out}/state"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        batch_p = batch.filter(F.col("kind") == "p").select("p.*")
        batch_s = batch.filter(F.col("kind") == "s").select("s.*")
        apply_raw_batch(spark, state_dir, batch_p, batch_s)
        batch.unpersist()

    run_available(_tagged(prices, sentiment), handle, f"{out}/_checkpoint")
    return load_state(spark, state_dir).mart.select(*MART_COLUMNS)
