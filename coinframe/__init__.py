"""coinframe: a PySpark analytics engine for daily crypto market data.

Landed price, metadata and sentiment payloads are decoded into an append-only
raw layer, cleaned and deduplicated into a staged layer, and turned into a
curated star schema (asset dimension, daily fact, volatility mart) with
returns, rolling volatility, drawdowns and volatility regimes. Data-quality
checks, dashboard report queries, upserts, incremental restatement and
Structured Streaming ingestion sit on top.

Layout:

- ``functions``  column expressions (returns, regimes, cleaning, time stamps)
- ``sources``    table readers, payload decoders, versioned table and CSV sinks, catalog
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      runnable jobs taking ``(spark, data_dir)``
- ``streaming``  Structured Streaming versions of ingestion and refresh
"""

__version__ = "0.1.0"
