"""Streaming ingestion: landed payloads -> raw rows, each landing appended exactly once.

Landings are deduplicated by a SHA-256 of the landing with streaming
``dropDuplicates`` (state holds 32-byte digests, never bodies). No watermark
is used, because a late landing must still be loaded. Each micro-batch is
decoded, labelled and written to its own epoch folder, then the null gate
counts its rows with missing keys beside it. A failed gate does not hold up the
stream: all landings are loaded first, then the run fails. So does every repeated
run, whether or not it finds new landings, as long as those rows are recent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinframe.functions.timefmt import TimeLike, hours_before
from coinframe.operators import ingest, quality
from coinframe.schemas import PRICE_PAYLOADS, RAW_PRICES, RAW_SENTIMENT, SENTIMENT_PAYLOADS
from coinframe.session import work_dir
from coinframe.sources import payloads as decode
from coinframe.sources import tables
from coinframe.streaming.common import EPOCH, file_stream, read_epochs, run_available, table_location, write_epoch

GATE_HOURS = 2
NULL_ROWS = T.StructType([T.StructField("_ingested_at", T.TimestampNTZType()), T.StructField("rows", T.LongType())])


def _unique(stream: DataFrame, key: list[str]) -> DataFrame:
    digest = F.sha2(F.to_json(F.struct(*key)), 256)
    return stream.withColumn("_landing", digest).dropDuplicates(["_landing"]).drop("_landing")


def _count_nulls(rows: DataFrame, keys: list[str], out: str, epoch_id: int) -> None:
    """Keep the load times of a micro-batch's rows that miss a key, with their numbers, beside the batch."""
    missing = rows.filter(reduce(Column.__or__, [F.col(k).isNull() for k in keys]))
    write_epoch(missing.groupBy("_ingested_at").agg(F.count(F.lit(1)).alias("rows")), f"{out}/null_rows", epoch_id)


def _gate(spark: SparkSession, out: str, as_of: TimeLike) -> None:
    """Fail if any micro-batch so far, of this run or an earlier one, brought recent rows with missing keys."""
    counts = read_epochs(spark, f"{out}/null_rows", NULL_ROWS).filter(F.col("_ingested_at") >= hours_before(as_of, GATE_HOURS))
    failed = {r[0]: r[1] for r in counts.groupBy(EPOCH).agg(F.sum("rows")).collect()}
    if failed:
        raise RuntimeError(f"null gate failed: rows with missing keys by micro-batch: {failed}")


def read_output(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """Every row written by a streaming ingest so far, in the raw table's schema."""
    return tables.conform(read_epochs(spark, table_dir, schema), schema)


def stream_price_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of: TimeLike = quality.DEFAULT_AS_OF, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed price payloads into the raw price table; returns everything appended.

    ``source`` defaults to the data folder's ``price_payloads`` table;
    restarting with the same ``out_dir`` resumes from the checkpoint.
    """
    out = out_dir or work_dir(spark, "stream_prices")
    location = source or table_location(data_dir, "price_payloads")
    landed = _unique(file_stream(spark, location, PRICE_PAYLOADS, max_files_per_trigger),
                     ingest.PRICE_LANDING_KEY)
    asset_payloads = tables.read_table(spark, data_dir, "asset_payloads")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = ingest.price_rows(decode.decode_price_payload(batch),
                                 ingest.asset_labels(asset_payloads, batch))
        path = write_epoch(rows, f"{out}/raw_prices", epoch_id)
        _count_nulls(spark.read.parquet(path), ["asset_id", "date", "close"], out, epoch_id)

    run_available(landed, handle, f"{out}/_checkpoints/prices")
    _gate(spark, out, as_of)
    return read_output(spark, f"{out}/raw_prices", RAW_PRICES)


def stream_sentiment_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            as_of: TimeLike = quality.DEFAULT_AS_OF, source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed sentiment payloads into the raw sentiment table; returns everything appended."""
    out = out_dir or work_dir(spark, "stream_sentiment")
    location = source or table_location(data_dir, "sentiment_payloads")
    landed = _unique(file_stream(spark, location, SENTIMENT_PAYLOADS, max_files_per_trigger),
                     ingest.SENTIMENT_LANDING_KEY)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = ingest.sentiment_rows(decode.decode_sentiment_payload(batch))
        path = write_epoch(rows, f"{out}/raw_sentiment", epoch_id)
        _count_nulls(spark.read.parquet(path), ["date", "value"], out, epoch_id)

    run_available(landed, handle, f"{out}/_checkpoints/sentiment")
    _gate(spark, out, as_of)
    return read_output(spark, f"{out}/raw_sentiment", RAW_SENTIMENT)
