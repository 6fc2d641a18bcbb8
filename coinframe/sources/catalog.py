"""The three layers as catalog namespaces with typed Parquet tables and views.

``create_layers`` declares the raw, staged and curated tables if absent
(audit stamps default to the load time), ``truncate_reload`` replaces a
table's rows while keeping its declared schema (columns the input lacks take
their defaults), and ``publish_view`` / ``publish_table`` expose a model as
a view over SQL text or as a fully rebuilt table.

Replacing rows never deletes files: a new version folder is filled first and
the table is pointed at it afterwards, so readers move from the old rows to
the new ones in one catalog update and the old files stay for retention.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coinframe import schemas
from coinframe.sources.sinks import VERSION_PREFIX, new_version_dir, write_version

LAYERS: dict[str, dict[str, T.StructType]] = {
    "raw": {"raw_prices": schemas.RAW_PRICES, "raw_sentiment": schemas.RAW_SENTIMENT},
    "staged": {"stg_prices": schemas.STG_PRICES, "stg_sentiment": schemas.STG_SENTIMENT},
    "curated": {"dim_asset": schemas.DIM_ASSET, "fact_market_daily": schemas.FACT_MARKET_DAILY},
}

# Column defaults: audit stamps take the load time when a load does not set them.
DEFAULTS = {
    "_ingested_at": "localtimestamp()",
    "_processed_at": "localtimestamp()",
    "_updated_at": "localtimestamp()",
}

# The published staged views, as SQL over the staged tables.
VIEWS = {
    "staged.stg_market_prices": (
        "SELECT asset_id, symbol, name, date, open, high, low, close, volume, market_cap, _batch_id "
        "FROM staged.stg_prices WHERE close > 0"
    ),
    "staged.stg_market_sentiment": (
        "SELECT date, fear_greed_value, classification, _batch_id FROM staged.stg_sentiment"
    ),
}


def _column_ddl(field: T.StructField) -> str:
    ddl = f"`{field.name}` {field.dataType.simpleString().upper()}"
    default = DEFAULTS.get(field.name)
    return f"{ddl} DEFAULT {default}" if default else ddl


def create_layers(spark: SparkSession, root: str) -> DataFrame:
    """Create the layer namespaces and typed tables under ``root`` if absent; list the tables."""
    root = root.rstrip("/")
    for layer, tables in LAYERS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root}/{layer}'")
        for name, schema in tables.items():
            columns = ", ".join(_column_ddl(f) for f in schema.fields)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {layer}.{name} ({columns}) USING parquet "
                f"LOCATION '{root}/{layer}/{name}'"
            )
    return list_layers(spark)


def list_layers(spark: SparkSession) -> DataFrame:
    """``SHOW TABLES`` of every layer, as one DataFrame."""
    shown = [spark.sql(f"SHOW TABLES IN {layer}") for layer in LAYERS]
    return reduce(lambda a, b: a.unionByName(b), shown)


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def truncate_reload(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Replace ``table``'s rows with ``df``; declared columns ``df`` lacks take their defaults.

    The rows are first written to a new version folder beside the current
    files, through a second table of the same columns. Only then does the table
    point there, so a load that fails leaves the old rows in place.
    """
    base = _location(spark, table).split(f"/{VERSION_PREFIX}")[0]
    path = new_version_dir(base)
    loading = f"{table}_loading_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {loading} LIKE {table} USING parquet LOCATION '{path}'")
    try:
        append(spark, df, loading)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    finally:
        spark.sql(f"DROP TABLE {loading}")  # its files stay
    spark.catalog.refreshTable(table)
    return spark.table(table)


def append(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` by column name; missing columns take their defaults."""
    declared = [f.name for f in spark.table(table).schema.fields]
    present = [c for c in declared if c in df.columns]
    view = f"_append_{table.replace('.', '_')}"
    df.select(*present).createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in present)
    spark.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Publish SQL text as a view in its layer (replacing an older definition)."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def publish_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Publish a DataFrame as a fully rebuilt table in its layer.

    The rows go to a new version folder under ``root`` and the catalog entry
    then points there. Only when the columns have changed is the entry created
    anew; dropping the old one leaves its files in place.
    """
    spark = df.sparkSession
    layer, table = name.split(".")
    path = write_version(df, f"{root.rstrip('/')}/{layer}/{table}")
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return spark.table(name)
