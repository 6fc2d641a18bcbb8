"""Shared pieces of the streaming jobs: file sources, epoch-keyed sinks, run helpers.

Sinks keep each micro-batch in its own ``_epoch=<id>`` folder and every attempt
to write it in a subfolder of that. A batch replayed after a failure either finds
a complete attempt and writes nothing, or leaves the broken one and writes anew;
readers take one complete attempt per epoch. Together with the checkpointed
source offsets this gives exactly-once results without a transactional table
format, and without deleting files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coinframe.sources import fs
from coinframe.sources.sinks import SUCCESS

EPOCH = "_epoch"
ATTEMPT = "_attempt"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
# Keeps streaming state (one row per staged key, or one digest per landing)
# in RocksDB on local disk with checkpointed snapshots, not on the JVM heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HEAP_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def file_stream(spark: SparkSession, location: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``location`` (a folder, or a glob of files)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def table_location(data_dir: str, name: str) -> str:
    """Stream location of a table folder or single file ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def complete_attempt(spark: SparkSession, epoch_dir: str) -> str | None:
    """The first complete attempt in an epoch's folder, or None."""
    for name in fs.list_dirs(spark, epoch_dir):
        if name.startswith(f"{ATTEMPT}=") and fs.exists(spark, f"{epoch_dir}/{name}/{SUCCESS}"):
            return f"{epoch_dir}/{name}"
    return None


def complete_epochs(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Folder of each completely written epoch, oldest first."""
    names = [n for n in fs.list_dirs(spark, table_dir) if n.startswith(f"{EPOCH}=")]
    found = {int(n.split("=", 1)[1]): complete_attempt(spark, f"{table_dir.rstrip('/')}/{n}") for n in names}
    return {epoch: found[epoch] for epoch in sorted(found) if found[epoch]}


def write_epoch(df: DataFrame, table_dir: str, epoch_id: int) -> str:
    """Write one micro-batch's rows unless a replay finds them complete; returns their folder."""
    epoch_dir = f"{table_dir.rstrip('/')}/{EPOCH}={epoch_id}"
    path = complete_attempt(df.sparkSession, epoch_dir)
    if path is None:
        path = f"{epoch_dir}/{ATTEMPT}=try-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
    return path


def read_epochs(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All complete epochs with their number in ``_epoch``; no rows before the first one."""
    paths = complete_epochs(spark, table_dir).values()
    if not paths:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(EPOCH, T.IntegerType())]))
    return spark.read.option("basePath", table_dir).parquet(*paths).drop(ATTEMPT)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``handler`` (one call per micro-batch), then stop.

    Unless the session chose a state store, stateful steps keep their state
    in RocksDB, so state the size of a staged table does not have to fit in
    executor memory.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    spark = stream.sparkSession
    previous = spark.conf.get(STATE_STORE_KEY, HEAP_STATE_STORE)
    if previous == HEAP_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE_KEY, previous)
    query.awaitTermination()
    return query
