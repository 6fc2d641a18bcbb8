"""Declared schemas of the raw, staged and curated layers and the landed payloads."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, I, L, TS = (
    T.StringType(),
    T.DoubleType(),
    T.DateType(),
    T.IntegerType(),
    T.LongType(),
    T.TimestampNTZType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRICE_MEASURES = ["open", "high", "low", "close", "volume", "market_cap"]
PRICE_BUSINESS = ["asset_id", "symbol", "name", "date", *PRICE_MEASURES]

RAW_PRICES = _schema(
    ("asset_id", S), ("symbol", S), ("name", S), ("date", DT),
    *[(m, D) for m in PRICE_MEASURES],
    ("_ingested_at", TS), ("_source", S), ("_batch_id", S), ("_seq", L),
)

RAW_SENTIMENT = _schema(
    ("date", DT), ("value", I), ("classification", S),
    ("_ingested_at", TS), ("_source", S), ("_batch_id", S), ("_seq", L),
)

STG_PRICES = _schema(
    ("asset_id", S), ("symbol", S), ("name", S), ("date", DT),
    *[(m, D) for m in PRICE_MEASURES],
    ("_processed_at", TS), ("_batch_id", S),
)

STG_SENTIMENT = _schema(
    ("date", DT), ("fear_greed_value", I), ("classification", S),
    ("_processed_at", TS), ("_batch_id", S),
)

DIM_ASSET = _schema(
    ("asset_id", S), ("symbol", S), ("name", S),
    ("first_seen_date", DT), ("last_seen_date", DT), ("_updated_at", TS),
)

FACT_MARKET_DAILY = _schema(
    ("asset_id", S), ("date", DT),
    *[(m, D) for m in PRICE_MEASURES],
    ("return_1d", D), ("log_return_1d", D), ("high_low_range", D),
    ("fear_greed", I), ("_updated_at", TS),
)

MART_VOLATILITY = _schema(
    ("asset_id", S), ("symbol", S), ("name", S), ("date", DT),
    ("close", D), ("return_1d", D), ("fear_greed", I),
    ("volatility_7d", D), ("volatility_30d", D), ("max_drawdown_30d", D),
    ("volatility_regime", S),
)

MARKET_FEATURES = _schema(
    *[(f.name, f.dataType) for f in FACT_MARKET_DAILY.fields if f.name != "_updated_at"],
    ("volatility_7d", D), ("volatility_30d", D), ("max_drawdown_30d", D),
    ("volatility_regime", S),
)

PRICE_PAYLOADS = _schema(("asset_id", S), ("body", S), ("fetched_at", TS), ("batch_id", S))
ASSET_PAYLOADS = _schema(("asset_id", S), ("body", S), ("fetched_at", TS), ("batch_id", S))
SENTIMENT_PAYLOADS = _schema(("body", S), ("fetched_at", TS), ("batch_id", S))

SENTIMENT_BANDS = _schema(("classification", S), ("min_value", I), ("valid_from", DT))

TRACKED_ASSETS = _schema(("asset_id", S), ("tracked_from", DT), ("backfill_days", I))

# JSON shapes of the landed bodies: only the fields the decoders read.
PRICE_BODY = T.StructType([
    T.StructField("prices", T.ArrayType(T.ArrayType(D))),
    T.StructField("market_caps", T.ArrayType(T.ArrayType(D))),
    T.StructField("total_volumes", T.ArrayType(T.ArrayType(D))),
])
ASSET_BODY = T.StructType([T.StructField("symbol", S), T.StructField("name", S)])
SENTIMENT_BODY = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("value", S),
        T.StructField("value_classification", S),
        T.StructField("timestamp", S),
    ]))),
])

TABLES: dict[str, T.StructType] = {
    "raw_prices": RAW_PRICES,
    "raw_sentiment": RAW_SENTIMENT,
    "price_payloads": PRICE_PAYLOADS,
    "asset_payloads": ASSET_PAYLOADS,
    "sentiment_payloads": SENTIMENT_PAYLOADS,
    "asset_dim_current": DIM_ASSET,
    "tracked_assets": TRACKED_ASSETS,
    "sentiment_bands": SENTIMENT_BANDS,
    "stg_prices": STG_PRICES,
    "stg_sentiment": STG_SENTIMENT,
    "dim_asset": DIM_ASSET,
    "fact_market_daily": FACT_MARKET_DAILY,
    "mart_volatility": MART_VOLATILITY,
}

# Closed label sets the data tests accept.
SENTIMENT_LABELS = ["Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed"]
VOLATILITY_REGIMES = ["LOW", "NORMAL", "HIGH", "EXTREME"]
