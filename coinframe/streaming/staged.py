"""Streaming staging: keep one newest valid version per (asset_id, date) as raw rows arrive.

The newest version per key is a streaming aggregate (``max`` over the
version-ordering struct) whose state holds one row per staged key, the size
of the staged table itself. No watermark is set: a correction can arrive
weeks late and must still win. In update mode each micro-batch emits only
the keys whose winner changed; they are written once to an epoch-keyed
change log. Every ``compact_every`` micro-batches the newest row per key is
written as a snapshot, so reading the staged table costs the last snapshot
plus the changes after it, not the whole history of changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinframe.operators import staging
from coinframe.schemas import PRICE_BUSINESS, RAW_PRICES
from coinframe.session import work_dir
from coinframe.streaming.common import EPOCH, complete_epochs, file_stream, read_epochs, run_available, table_location, write_epoch

KEYS = ["asset_id", "date"]
STAGED_COLUMNS = [*PRICE_BUSINESS, "_batch_id"]
DEFAULT_COMPACT_EVERY = 24


def newest_per_key(changes: DataFrame) -> DataFrame:
    """Per key, the row of the newest epoch (rows carry an ``_epoch`` column)."""
    newest = changes.groupBy(*KEYS).agg(F.max_by(F.struct(*STAGED_COLUMNS), F.col(EPOCH)).alias("_row"))
    return newest.select("_row.*")


def _last_snapshot(spark: SparkSession, out: str) -> tuple[int, str] | None:
    return max(complete_epochs(spark, f"{out}/snapshots").items(), default=None)


def staged_table(spark: SparkSession, out: str, up_to: int | None = None) -> DataFrame:
    """The staged table kept by :func:`stream_staged_prices` under ``out``.

    The newest snapshot (if any) plus the changes of later epochs, newest
    row per key; ``up_to`` limits the changes to epochs up to that one.
    """
    changes = read_epochs(spark, f"{out}/changes", T.StructType([RAW_PRICES[c] for c in STAGED_COLUMNS]))
    if up_to is not None:
        changes = changes.filter(F.col(EPOCH) <= up_to)
    snapshot = _last_snapshot(spark, out)
    if snapshot is not None:
        epoch, path = snapshot
        base = spark.read.parquet(path).select(*STAGED_COLUMNS, F.lit(epoch).alias(EPOCH))
        changes = changes.filter(F.col(EPOCH) > epoch).select(*STAGED_COLUMNS, EPOCH).unionByName(base)
    return newest_per_key(changes)


def stream_staged_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None,
                         compact_every: int = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """Stream the raw price log into the staged price table; returns the table after the last batch."""
    out = out_dir or work_dir(spark, "stream_staged")
    location = source or table_location(data_dir, "raw_prices")
    raw = file_stream(spark, location, RAW_PRICES, max_files_per_trigger)
    winners = staging.latest_per_key(staging.valid_prices(raw), KEYS, staging.PRICE_VERSION_ORDER)
    changed = winners.select(*STAGED_COLUMNS)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{out}/changes", epoch_id)
        if (epoch_id + 1) % compact_every == 0:
            write_epoch(staged_table(spark, out, up_to=epoch_id), f"{out}/snapshots", epoch_id)

    run_available(changed, handle, f"{out}/_checkpoint", output_mode="update")
    return staged_table(spark, out)
