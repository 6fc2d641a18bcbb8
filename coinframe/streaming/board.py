"""Live price board: each asset's newest price with its 24-hour change, high and low, as responses arrive.

The points that the board can still show are kept in buckets of assets. A batch is
merged into those of its own assets, and the board's rows of these are written with
them; both become current at once. Merging a batch again changes nothing, so a
micro-batch repeated after a failure does no harm. No watermark drops late points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinframe.operators import candles
from coinframe.schemas import PRICE_PAYLOADS
from coinframe.session import configure, materialize, work_dir
from coinframe.sources import parts, payloads
from coinframe.streaming.common import file_stream, run_available, table_location

BUCKETS = 16
BOARD = ("asset_id string, last_time timestamp_ntz, price double, compared_time timestamp_ntz, compared_price double, "
         "change_24h double, high_24h double, low_24h double")


def update_board(spark: SparkSession, board_dir: str, landed: DataFrame) -> None:
    """Bring newly landed price responses into the board."""
    current = parts.current_parts(spark, board_dir)
    deal = parts.bucket("asset_id", parts.bucket_count(current, "points", BUCKETS))
    new = materialize(candles.moments(payloads.timed_price_points(landed)))
    touched = [r[0] for r in new.select(deal).distinct().collect()]  # at most one row for each bucket
    if not touched:
        return
    stored = parts.read_parts(spark, board_dir, current, "points", touched)
    points = candles.still_needed(new if stored is None else candles.moments(stored.unionByName(new)))
    written = parts.write_parts(points, board_dir, "points", deal, ["asset_id", "time_ms"])
    board = candles.price_board(parts.read_parts(spark, board_dir, written, "points"))
    parts.commit_parts(spark, board_dir, {**written, **parts.write_parts(board, board_dir, "board", deal, ["asset_id"])})


def read_board(spark: SparkSession, board_dir: str) -> DataFrame:
    """The board after the last batch; no rows before the first."""
    found = parts.read_parts(spark, board_dir, parts.current_parts(spark, board_dir), "board")
    return spark.createDataFrame([], BOARD) if found is None else found


def stream_price_board(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed price responses into the price board; returns the board after the last batch."""
    configure(spark)
    out = out_dir or work_dir(spark, "stream_board")
    landed = file_stream(spark, source or table_location(data_dir, "price_payloads"), PRICE_PAYLOADS, max_files_per_trigger)
    run_available(landed, lambda batch, _: update_board(spark, f"{out}/board", batch), f"{out}/_checkpoint")
    return read_board(spark, f"{out}/board")
