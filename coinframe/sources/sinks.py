"""Writing layer tables without ever deleting: raw appends, versioned tables, CSV.

Nothing here removes or overwrites existing files. A table that is rebuilt
is a folder of immutable versions (``version=<UTC time>-<id>``); each write
adds a new version and readers take the newest complete one, so a failed
write never leaves a half-replaced table and earlier versions stay until an
operator's retention job removes them. Raw appends are idempotent per
row: rows already stored are skipped, and stored files are never rewritten.
All writers are Spark's parallel writers; nothing is funnelled through the
driver or coalesced into one task unless a single file is asked for.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinframe.sources import fs
from coinframe.sources.tables import conform

INGEST_DATE = "_ingest_date"
LANDING = "_landing"  # digest of the response that a raw row comes from
# CSV timestamps keep all six fractional digits (Spark's default keeps three).
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Fields may hold line breaks, so a reader cannot split a file; this bounds a file's size.
CSV_ROWS_PER_FILE = 1_000_000
VERSION_PREFIX = "version="
SUCCESS = "_SUCCESS"


def _with_partitions(schema: T.StructType) -> T.StructType:
    """A raw schema as stored by :func:`append_raw`: data columns, then the partition columns."""
    fields = [f for f in schema.fields if f.name not in (INGEST_DATE, "_batch_id")]
    return T.StructType(
        fields + [T.StructField(INGEST_DATE, T.DateType()), T.StructField("_batch_id", T.StringType())]
    )


def append_raw(df: DataFrame, table_dir: str) -> None:
    """Append a raw batch, partitioned by ingest day and batch id, each row at most once.

    A row is known by its load, the digest of its landing and its position there; rows
    without a digest by all their columns (NULL-safe). Rows that the table already
    holds are skipped, so rerunning a load appends nothing twice, and what is stored
    does not depend on which landings were loaded together. No stored file is touched.
    Only the ingest-day partitions the batch covers are read for the check. The
    ingest-day partition lets recency checks prune old files. An empty batch writes
    nothing.
    """
    spark = df.sparkSession
    keyed = df.withColumn(INGEST_DATE, F.to_date("_ingested_at"))
    identity = [INGEST_DATE, "_source", "_batch_id", LANDING, "_seq"] if LANDING in df.columns else keyed.columns
    if fs.exists(spark, table_dir):
        days = [r[0] for r in keyed.select(INGEST_DATE).distinct().collect()]  # a load spans a few days
        stored = (
            spark.read.schema(_with_partitions(df.schema)).parquet(table_dir)
            .filter(F.col(INGEST_DATE).isin(days))
            .select(*[F.col(c).alias(f"_s{c}") for c in identity])
            .distinct()
        )
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_s{c}")) for c in identity])
        keyed = keyed.join(stored, same, "left_anti")
    keyed.write.mode("append").partitionBy(INGEST_DATE, "_batch_id").parquet(table_dir)


def read_raw(spark: SparkSession, table_dir: str, schema: T.StructType,
             ingested_since: dt.date | None = None) -> DataFrame:
    """Read a raw table written by :func:`append_raw` in its declared column order.

    ``ingested_since`` keeps only ingest-day partitions from that day on, so
    recency checks list and read only the newest partitions.
    """
    df = spark.read.schema(_with_partitions(schema)).parquet(table_dir)
    if ingested_since is not None:
        df = df.filter(F.col(INGEST_DATE) >= F.lit(ingested_since))
    return conform(df, schema)


def new_version_dir(table_dir: str) -> str:
    """A new version folder name under ``table_dir``, ordered by UTC creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, sort_within: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; returns the version's folder.

    ``sort_within`` sorts each file (e.g. by asset and date) so readers can
    skip row groups by their statistics.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    path = new_version_dir(table_dir)
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete version of a versioned table, or None."""
    names = [n for n in fs.list_dirs(spark, table_dir) if n.startswith(VERSION_PREFIX)]
    for name in sorted(names, reverse=True):
        path = f"{table_dir.rstrip('/')}/{name}"
        if fs.exists(spark, f"{path}/{SUCCESS}"):
            return path
    return None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete version of a versioned table."""
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.parquet(path)


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless a complete write is already there; True if written.

    Used for outputs keyed by something that gets replayed (a micro-batch
    id): a replay finds its output complete and leaves it as it is.
    """
    spark = df.sparkSession
    if fs.exists(spark, f"{path.rstrip('/')}/{SUCCESS}"):
        return False
    if fs.exists(spark, path):
        raise RuntimeError(f"{path} holds an incomplete earlier write; move it aside before rerunning")
    df.write.mode("errorifexists").parquet(path)
    return True


def write_csv(df: DataFrame, export_dir: str, single_file: bool = False) -> str:
    """Write a new version of a CSV export with a header; NULL is an empty field.

    Doubles are written with their shortest exact decimal form, timestamps
    to the microsecond, and leading or trailing blanks of strings are kept,
    so a reader gets the same values back. The newest version replaces earlier exports for readers
    (:func:`latest_version`). ``single_file`` coalesces to one task and
    should only be used for small exports. Returns the version's folder.
    """
    if single_file:
        df = df.coalesce(1)
    path = new_version_dir(export_dir)
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV export with a header: declared types when given, otherwise inferred.

    Empty fields read as NULL. Quoted fields may hold line breaks, so a file is
    read by one task; exports have many files.
    """
    reader = (
        spark.read.option("header", True).option("nullValue", "").option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                num_partitions: int | None = None) -> None:
    """Append ``df`` to a table of an external database with Spark's JDBC writer.

    Each partition writes over its own connection in batches;
    ``num_partitions`` caps the number of concurrent connections so the
    database is not flooded by a large cluster.
    """
    if num_partitions:
        df = df.coalesce(num_partitions)
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
