"""Reading layer tables from a folder of Parquet files.

A table ``name`` lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
part files). Columns are projected onto the declared schema so that later
selects prune the Parquet scan and filters push down to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinframe import schemas
from coinframe.session import configure


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Select ``schema``'s columns in order, cast to their declared types.

    Column names are matched case-insensitively; a declared column missing
    from ``df`` takes its entry in ``defaults``, else a typed NULL. Casts are
    ``try_cast``: a value that does not fit its declared type becomes NULL
    (and is then rejected by validation) instead of failing the job.
    """
    by_lower = {c.lower(): c for c in df.columns}
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        col = F.col(f"`{src}`") if src is not None else defaults.get(field.name, F.lit(None))
        cols.append(col.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; known tables are conformed to their declared schema."""
    configure(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    schema = schemas.TABLES.get(name)
    return conform(df, schema) if schema is not None else df


def raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw price log of ``data_dir``."""
    return read_table(spark, data_dir, "raw_prices")


def raw_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sentiment log of ``data_dir``."""
    return read_table(spark, data_dir, "raw_sentiment")


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table of an external database with Spark's JDBC source.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` parallel range queries instead of one connection
    pulling the whole table; known tables are conformed to their schema.
    """
    configure(spark)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound).option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    df = reader.load()
    schema = schemas.TABLES.get(table.split(".")[-1].lower())
    return conform(df, schema) if schema is not None else df
