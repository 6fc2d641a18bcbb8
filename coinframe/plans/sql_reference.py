"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names (``raw_prices``, ``raw_sentiment``, ...), written
independently of the Spark code as a second statement of the same rules.
The tests run them and compare results with the Spark jobs. Shared pieces
are composed as ``WITH`` clauses.
"""

from __future__ import annotations

_NAN_TO_NULL = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"

# Normalised raw prices: case folded, spaces (only U+0020) stripped, NaN as NULL.
NORMALIZED_PRICES_CTE = f"""
norm_prices AS (
  SELECT trim(lower(asset_id), ' ') AS asset_id,
         trim(upper(symbol), ' ') AS symbol,
         trim(name, ' ') AS name,
         date,
         {", ".join(_NAN_TO_NULL.format(c=c) for c in ["open", "high", "low", "close", "volume", "market_cap"])},
         _ingested_at, _source, _batch_id, _seq
  FROM raw_prices
)"""

# Staged prices: valid rows, newest version per (asset_id, date).
STAGED_PRICES_CTE = NORMALIZED_PRICES_CTE + """,
stg_prices AS (
  SELECT asset_id, symbol, name, date, open, high, low, close, volume, market_cap,
         TIMESTAMP '2026-07-01 07:00:00' AS _processed_at, _batch_id
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY asset_id, date
      ORDER BY _ingested_at DESC NULLS LAST, _seq DESC NULLS LAST, close DESC NULLS LAST,
               symbol DESC NULLS LAST, name DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST,
               market_cap DESC NULLS LAST, _source DESC NULLS LAST, _batch_id DESC NULLS LAST) AS rn
    FROM norm_prices
    WHERE asset_id IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND close > 0
  ) WHERE rn = 1
)"""

# Staged sentiment: values 0..100 with a date, newest version per date.
STAGED_SENTIMENT_CTE = """
stg_sentiment AS (
  SELECT date, value AS fear_greed_value, classification,
         TIMESTAMP '2026-07-01 07:00:00' AS _processed_at, _batch_id
  FROM (
    SELECT date, value, trim(classification, ' ') AS classification, _batch_id,
           row_number() OVER (
             PARTITION BY date
             ORDER BY _ingested_at DESC NULLS LAST, _seq DESC NULLS LAST, value DESC NULLS LAST,
                      trim(classification, ' ') DESC NULLS LAST, _source DESC NULLS LAST,
                      _batch_id DESC NULLS LAST) AS rn
    FROM raw_sentiment
    WHERE date IS NOT NULL AND value BETWEEN 0 AND 100
  ) WHERE rn = 1
)"""

# The daily fact: previous-row close, returns, range and same-day sentiment.
FACT_CTE = STAGED_PRICES_CTE + "," + STAGED_SENTIMENT_CTE + """,
with_prev AS (
  SELECT p.*, lag(close) OVER (PARTITION BY asset_id ORDER BY date) AS prev_close
  FROM stg_prices p WHERE close > 0
),
fact_market_daily AS (
  SELECT w.asset_id, w.date, w.open, w.high, w.low, w.close, w.volume, w.market_cap,
         CASE WHEN prev_close > 0 THEN (close - prev_close) / prev_close END AS return_1d,
         CASE WHEN prev_close > 0 AND close > 0 THEN ln(close / prev_close) END AS log_return_1d,
         CASE WHEN close > 0 THEN (high - low) / close END AS high_low_range,
         s.fear_greed_value AS fear_greed,
         TIMESTAMP '2026-07-01 07:30:00' AS _updated_at
  FROM with_prev w LEFT JOIN stg_sentiment s ON w.date = s.date
)"""

# Fact plus 7/30-row volatility, 30-row drawdown and regime.
FEATURES_CTE = FACT_CTE + """,
rolled AS (
  SELECT f.*,
         stddev_samp(log_return_1d) OVER (PARTITION BY asset_id ORDER BY date
                                          ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS volatility_7d,
         stddev_samp(log_return_1d) OVER (PARTITION BY asset_id ORDER BY date
                                          ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility_30d,
         max(close) OVER (PARTITION BY asset_id ORDER BY date
                          ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS peak
  FROM fact_market_daily f
),
features AS (
  SELECT asset_id, date, open, high, low, close, volume, market_cap, return_1d, log_return_1d,
         high_low_range, fear_greed, volatility_7d, volatility_30d,
         CASE WHEN peak > 0 THEN (close - peak) / peak END AS max_drawdown_30d,
         CASE WHEN volatility_30d IS NULL THEN NULL
              WHEN volatility_30d < 0.02 THEN 'LOW'
              WHEN volatility_30d < 0.05 THEN 'NORMAL'
              WHEN volatility_30d < 0.08 THEN 'HIGH'
              ELSE 'EXTREME' END AS volatility_regime
  FROM rolled
)"""

# One row per asset: labels of the newest staged day, overall first/last day.
DIM_LATEST_CTE = """
dim_latest AS (
  SELECT asset_id, labels.symbol AS symbol, labels.name AS name, first_seen_date, last_seen_date
  FROM (
    SELECT asset_id, arg_max(struct_pack(symbol := symbol, name := name), date) AS labels,
           min(date) AS first_seen_date, max(date) AS last_seen_date
    FROM stg_prices GROUP BY asset_id
  )
)"""

MART_CTE = FEATURES_CTE + "," + DIM_LATEST_CTE + """,
mart_volatility AS (
  SELECT f.asset_id, d.symbol, d.name, f.date, f.close, f.return_1d, f.fear_greed,
         f.volatility_7d, f.volatility_30d, f.max_drawdown_30d, f.volatility_regime
  FROM features f JOIN dim_latest d ON f.asset_id = d.asset_id
)"""

STAGE_PRICES = "WITH " + STAGED_PRICES_CTE + "\nSELECT * FROM stg_prices"
STAGE_SENTIMENT = "WITH " + STAGED_SENTIMENT_CTE + "\nSELECT * FROM stg_sentiment"
STG_MARKET_PRICES = (
    "WITH " + STAGED_PRICES_CTE
    + "\nSELECT asset_id, symbol, name, date, open, high, low, close, volume, market_cap, _batch_id"
    " FROM stg_prices WHERE close > 0"
)
STG_MARKET_SENTIMENT = (
    "WITH " + STAGED_SENTIMENT_CTE
    + "\nSELECT date, fear_greed_value, classification, _batch_id FROM stg_sentiment"
)
BUILD_FACT_MARKET_DAILY = "WITH " + FACT_CTE + "\nSELECT * FROM fact_market_daily"
COMPUTE_MARKET_FEATURES = "WITH " + FEATURES_CTE + "\nSELECT * FROM features"
BUILD_MART_VOLATILITY = "WITH " + MART_CTE + "\nSELECT * FROM mart_volatility"
DIM_ASSET_LATEST_LABELS = (
    "WITH " + STAGED_PRICES_CTE + "," + DIM_LATEST_CTE + "\nSELECT * FROM dim_latest"
)
BUILD_DIM_ASSET = "WITH " + STAGED_PRICES_CTE + """
SELECT asset_id, symbol, name, min(date) AS first_seen_date, max(date) AS last_seen_date,
       TIMESTAMP '2026-07-01 07:30:00' AS _updated_at
FROM stg_prices GROUP BY asset_id, symbol, name"""

# ---------------------------------------------------------------------------
# Staging variants
# ---------------------------------------------------------------------------

STAGE_PRICES_DEDUP_FIRST = "WITH " + NORMALIZED_PRICES_CTE + """
SELECT asset_id, symbol, name, date, open, high, low, close, volume, market_cap, _batch_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY asset_id, date
    ORDER BY _ingested_at DESC NULLS LAST, _seq DESC NULLS LAST, close DESC NULLS LAST,
             symbol DESC NULLS LAST, name DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST,
             market_cap DESC NULLS LAST, _source DESC NULLS LAST, _batch_id DESC NULLS LAST) AS rn
  FROM norm_prices WHERE asset_id IS NOT NULL AND date IS NOT NULL
) WHERE rn = 1 AND close IS NOT NULL AND close > 0"""

REJECTED_PRICE_ROWS = """
SELECT asset_id, date, close, _ingested_at, _batch_id, _seq,
       CASE WHEN trim(lower(asset_id), ' ') IS NULL THEN 'null_asset_id'
            WHEN date IS NULL THEN 'null_date'
            WHEN close IS NULL OR isnan(close) THEN 'null_close'
            ELSE 'non_positive_close' END AS reason
FROM raw_prices
WHERE asset_id IS NULL OR date IS NULL OR close IS NULL OR isnan(close) OR close <= 0"""

STAGE_ROW_COUNTS = "WITH " + NORMALIZED_PRICES_CTE + """
SELECT count(*) AS raw_count,
       count(*) FILTER (WHERE asset_id IS NOT NULL AND date IS NOT NULL AND close > 0) AS valid_count,
       (SELECT count(*) FROM (SELECT DISTINCT asset_id, date FROM norm_prices
                              WHERE asset_id IS NOT NULL AND date IS NOT NULL AND close > 0)) AS staged_count
FROM norm_prices"""

JOIN_SENTIMENT = "WITH " + STAGED_PRICES_CTE + "," + STAGED_SENTIMENT_CTE + """
SELECT p.asset_id, p.date, p.close, s.fear_greed_value AS fear_greed
FROM stg_prices p LEFT JOIN stg_sentiment s ON p.date = s.date"""

JOIN_ASSET_DIM = "WITH " + FACT_CTE + """
SELECT f.asset_id, f.date, f.close, f.return_1d, d.symbol, d.name
FROM fact_market_daily f JOIN asset_dim_current d ON f.asset_id = d.asset_id"""

ASSET_LABEL_CONFLICTS = "WITH " + STAGED_PRICES_CTE + """,
dim AS (SELECT asset_id, symbol, name FROM stg_prices GROUP BY asset_id, symbol, name)
SELECT asset_id, count(*) AS label_count,
       list_sort(list_distinct(list(symbol) FILTER (WHERE symbol IS NOT NULL))) AS symbols
FROM dim GROUP BY asset_id HAVING count(*) > 1"""

# ---------------------------------------------------------------------------
# Quality checks (as_of 2026-07-01 12:00:00, as_of_date 2026-06-30)
# ---------------------------------------------------------------------------

RECENT_INGESTS = """
SELECT * FROM raw_prices WHERE _ingested_at >= TIMESTAMP '2026-07-01 12:00:00' - INTERVAL 24 HOUR"""

DAILY_INGEST_COUNTS = """
SELECT CAST(_ingested_at AS DATE) AS ingest_date, count(*) AS row_count
FROM raw_prices WHERE _ingested_at >= TIMESTAMP '2026-07-01 12:00:00' - INTERVAL 8 DAY
GROUP BY 1"""

CHECK_RECENT_PRICE_NULLS = """
SELECT count(*) AS null_count, count(*) = 0 AS passed FROM raw_prices
WHERE _ingested_at >= TIMESTAMP '2026-07-01 12:00:00' - INTERVAL 24 HOUR
  AND (asset_id IS NULL OR date IS NULL OR close IS NULL)"""

CHECK_RECENT_SENTIMENT_NULLS = """
SELECT count(*) AS null_count, count(*) = 0 AS passed FROM raw_sentiment
WHERE _ingested_at >= TIMESTAMP '2026-07-01 12:00:00' - INTERVAL 2 HOUR
  AND (date IS NULL OR value IS NULL)"""

CHECK_DUPLICATE_KEYS = """
SELECT asset_id, date, count(*) AS cnt FROM raw_prices
WHERE asset_id IS NOT NULL AND date IS NOT NULL
GROUP BY asset_id, date HAVING count(*) > 1"""

CHECK_FRESHNESS = """
SELECT max(_ingested_at) AS latest_ingest,
       CASE WHEN max(_ingested_at) < TIMESTAMP '2026-07-01 12:00:00' - INTERVAL 48 HOUR
            THEN 'STALE' ELSE 'FRESH' END AS freshness_status,
       max(_ingested_at) IS NULL AS no_data
FROM raw_prices"""

CHECK_VOLUME_ANOMALY = "WITH counts AS (" + DAILY_INGEST_COUNTS + """
), summary AS (
  SELECT max(CASE WHEN ingest_date = DATE '2026-07-01' THEN row_count END) AS today_count,
         avg(row_count) AS avg_count
  FROM counts
)
SELECT today_count, avg_count,
       CASE WHEN today_count < 0.5 * avg_count THEN 'LOW_VOLUME'
            WHEN today_count > 1.5 * avg_count THEN 'HIGH_VOLUME'
            ELSE 'NORMAL' END AS volume_status,
       today_count IS NULL AS no_data
FROM summary"""

MISSING_SENTIMENT_DATES = """
SELECT CAST(DATE '2026-06-30' - CAST(i AS INTEGER) AS DATE) AS expected_date
FROM range(7) t(i)
WHERE CAST(DATE '2026-06-30' - CAST(i AS INTEGER) AS DATE) NOT IN
      (SELECT date FROM raw_sentiment WHERE date IS NOT NULL)"""

CHECK_SENTIMENT_COVERAGE = (
    "SELECT count(*) AS missing_days, count(*) <= 3 AS passed FROM (" + MISSING_SENTIMENT_DATES + ")"
)

CHECK_SENTIMENT_RANGE = """
SELECT date, value AS fear_greed_value FROM raw_sentiment WHERE value < 0 OR value > 100"""

CHECK_NON_NEGATIVE = "WITH " + FACT_CTE + """
SELECT asset_id, date, open, high, low, close, volume, market_cap FROM fact_market_daily
WHERE open < 0 OR high < 0 OR low < 0 OR close <= 0 OR volume < 0 OR market_cap < 0"""

CHECK_NO_FUTURE_DATES = "WITH " + FACT_CTE + """
SELECT 'fact_market_daily' AS source_model, asset_id, date FROM fact_market_daily
WHERE date > DATE '2026-06-30'
UNION ALL
SELECT 'stg_market_sentiment', NULL, date FROM stg_sentiment WHERE date > DATE '2026-06-30'"""

_MODELS_CTE = FACT_CTE + """,
stg_market_prices AS (SELECT * FROM stg_prices WHERE close > 0),
stg_market_sentiment AS (SELECT date, fear_greed_value, classification, _batch_id FROM stg_sentiment),
dim_asset AS (SELECT asset_id, symbol, name, min(date) AS first_seen_date, max(date) AS last_seen_date
              FROM stg_prices GROUP BY asset_id, symbol, name)"""


def _not_null_rows(model: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{model}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures "
        f"FROM {model}"
        for c in columns
    )


_NOT_NULL_UNION = "\nUNION ALL\n".join([
    _not_null_rows("stg_prices", ["asset_id", "date"]),
    _not_null_rows("stg_sentiment", ["date", "fear_greed_value"]),
    _not_null_rows("stg_market_prices", ["asset_id", "date", "close"]),
    _not_null_rows("stg_market_sentiment", ["date", "fear_greed_value"]),
    _not_null_rows("dim_asset", ["asset_id", "symbol", "first_seen_date", "last_seen_date"]),
    _not_null_rows("fact_market_daily", ["asset_id", "date", "close"]),
])

CHECK_NOT_NULL = "WITH " + _MODELS_CTE + "\nSELECT *, failures = 0 AS passed FROM (" + _NOT_NULL_UNION + ")"


def _unique_row(model: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, "
        f"(SELECT count(*) FROM (SELECT {column} FROM {model} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} HAVING count(*) > 1)) AS failures"
    )


_UNIQUE_UNION = "\nUNION ALL\n".join([
    _unique_row("stg_sentiment", "date"),
    _unique_row("stg_market_sentiment", "date"),
    _unique_row("dim_asset", "asset_id"),
])

CHECK_UNIQUE = "WITH " + _MODELS_CTE + "\nSELECT *, failures = 0 AS passed FROM (" + _UNIQUE_UNION + ")"

CHECK_ACCEPTED_VALUES = "WITH " + MART_CTE + """,
stg_market_sentiment AS (SELECT date, fear_greed_value, classification, _batch_id FROM stg_sentiment)
SELECT 'stg_market_sentiment' AS model, 'classification' AS column_name, classification AS value,
       count(*) AS failures
FROM stg_market_sentiment
WHERE classification IS NOT NULL
  AND classification NOT IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed')
GROUP BY classification
UNION ALL
SELECT 'mart_volatility', 'volatility_regime', volatility_regime, count(*)
FROM mart_volatility
WHERE volatility_regime IS NOT NULL AND volatility_regime NOT IN ('LOW', 'NORMAL', 'HIGH', 'EXTREME')
GROUP BY volatility_regime"""

CHECK_RELATIONSHIPS = "WITH " + _MODELS_CTE + """
SELECT asset_id, count(*) AS failures FROM fact_market_daily f
WHERE asset_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_asset d WHERE d.asset_id = f.asset_id)
GROUP BY asset_id"""

DAILY_QUALITY_CHECKS = "WITH " + STAGED_PRICES_CTE + """,
checks AS (
  SELECT 'raw_price_nulls' AS "check",
         (SELECT count(*) FROM raw_prices
          WHERE _ingested_at >= TIMESTAMP '2026-07-01 12:00:00' - INTERVAL 24 HOUR
            AND (asset_id IS NULL OR date IS NULL OR close IS NULL)) AS failures,
         0 AS tolerance
  UNION ALL
  SELECT 'staged_duplicates',
         (SELECT count(*) FROM (SELECT asset_id, date FROM stg_prices
                                GROUP BY asset_id, date HAVING count(*) > 1)),
         0
  UNION ALL
  SELECT 'freshness',
         (SELECT CASE WHEN max(_ingested_at) < TIMESTAMP '2026-07-01 12:00:00' - INTERVAL 48 HOUR
                      THEN 1 ELSE 0 END FROM raw_prices),
         0
  UNION ALL
  SELECT 'sentiment_coverage',
         (SELECT count(*) FROM range(7) t(i)
          WHERE CAST(DATE '2026-07-01' - CAST(i AS INTEGER) AS DATE) NOT IN
                (SELECT date FROM raw_sentiment WHERE date IS NOT NULL)),
         3
)
SELECT "check", failures, tolerance, failures <= tolerance AS passed FROM checks"""

# ---------------------------------------------------------------------------
# Dashboard and analyses
# ---------------------------------------------------------------------------

_SELECTED_CTE = MART_CTE + """,
first_symbols AS (SELECT DISTINCT symbol FROM mart_volatility WHERE symbol IS NOT NULL
                  ORDER BY symbol LIMIT 3),
selected AS (SELECT * FROM mart_volatility WHERE symbol IN (SELECT symbol FROM first_symbols))"""

_SNAPSHOT_CTE = _SELECTED_CTE + """,
snapshot AS (
  SELECT symbol,
         arg_max(asset_id, struct_pack(d := date, a := asset_id)) AS asset_id,
         arg_max(name, struct_pack(d := date, a := asset_id)) FILTER (WHERE name IS NOT NULL) AS name,
         max(date) AS date,
         arg_max(close, struct_pack(d := date, a := asset_id)) FILTER (WHERE close IS NOT NULL) AS close,
         arg_max(return_1d, struct_pack(d := date, a := asset_id)) FILTER (WHERE return_1d IS NOT NULL) AS return_1d,
         arg_max(fear_greed, struct_pack(d := date, a := asset_id)) FILTER (WHERE fear_greed IS NOT NULL) AS fear_greed,
         arg_max(volatility_7d, struct_pack(d := date, a := asset_id)) FILTER (WHERE volatility_7d IS NOT NULL) AS volatility_7d,
         arg_max(volatility_30d, struct_pack(d := date, a := asset_id)) FILTER (WHERE volatility_30d IS NOT NULL) AS volatility_30d,
         arg_max(max_drawdown_30d, struct_pack(d := date, a := asset_id)) FILTER (WHERE max_drawdown_30d IS NOT NULL) AS max_drawdown_30d,
         arg_max(volatility_regime, struct_pack(d := date, a := asset_id)) FILTER (WHERE volatility_regime IS NOT NULL) AS volatility_regime
  FROM selected GROUP BY symbol
)"""

FILTER_DOMAIN = "WITH " + MART_CTE + """
SELECT list_sort(list_distinct(list(symbol) FILTER (WHERE symbol IS NOT NULL))) AS symbols,
       min(date) AS min_date, max(date) AS max_date
FROM mart_volatility"""

FILTER_MART = "WITH " + _SELECTED_CTE + "\nSELECT * FROM selected"
LATEST_SNAPSHOT = "WITH " + _SNAPSHOT_CTE + "\nSELECT * FROM snapshot"
MARKET_KPIS = "WITH " + _SNAPSHOT_CTE + """
SELECT min(symbol) AS first_symbol, arg_min(return_1d, symbol) AS first_return,
       avg(volatility_30d) AS avg_volatility_30d, avg(CAST(fear_greed AS DOUBLE)) AS avg_fear_greed,
       count(*) FILTER (WHERE volatility_regime = 'EXTREME') AS extreme_assets
FROM snapshot HAVING count(*) > 0"""
DRAWDOWN_COMPARISON = "WITH " + _SNAPSHOT_CTE + "\nSELECT symbol, max_drawdown_30d FROM snapshot"
PRICE_VOLATILITY_SERIES = "WITH " + _SELECTED_CTE + "\nSELECT symbol, date, close, volatility_30d FROM selected"
REGIME_TIMELINE = "WITH " + _SELECTED_CTE + "\nSELECT date, symbol, volatility_regime FROM selected"
SENTIMENT_VS_RETURN = "WITH " + _SELECTED_CTE + "\nSELECT symbol, fear_greed, return_1d FROM selected"
DETAIL_TABLE = "WITH " + _SELECTED_CTE + """
SELECT date, symbol, close, return_1d, volatility_7d, volatility_30d, max_drawdown_30d,
       volatility_regime, fear_greed
FROM selected ORDER BY date DESC, symbol ASC"""
MART_NEWEST_FIRST = "WITH " + MART_CTE + "\nSELECT * FROM mart_volatility ORDER BY date DESC, asset_id ASC"
LATEST_CLASSIFIED = "WITH " + MART_CTE + """
SELECT asset_id, symbol, date, close, return_1d, volatility_30d, volatility_regime
FROM mart_volatility WHERE volatility_regime IS NOT NULL
ORDER BY date DESC, asset_id ASC LIMIT 5"""
LATEST_FEATURES = "WITH " + FEATURES_CTE + """
SELECT asset_id, date, close, return_1d, volatility_30d, volatility_regime
FROM features ORDER BY date DESC, asset_id ASC LIMIT 10"""
REGIME_DISTRIBUTION = "WITH " + FEATURES_CTE + """
SELECT volatility_regime, count(*) AS count FROM features GROUP BY volatility_regime
ORDER BY count DESC, volatility_regime ASC NULLS LAST"""
ROWS_PER_SYMBOL = "WITH " + STAGED_PRICES_CTE + """
SELECT symbol, count(*) AS count FROM stg_prices GROUP BY symbol ORDER BY symbol ASC NULLS FIRST"""

SENTIMENT_RETURN_CORRELATION = "WITH " + MART_CTE + """,
pairs AS (
  SELECT asset_id, symbol,
         CASE WHEN fear_greed IS NOT NULL AND return_1d IS NOT NULL THEN CAST(fear_greed AS DOUBLE) END AS x,
         CASE WHEN fear_greed IS NOT NULL AND return_1d IS NOT NULL THEN return_1d END AS y
  FROM mart_volatility
)
SELECT asset_id, max(symbol) AS symbol, count(x) AS n_pairs,
       CASE WHEN count(x) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY asset_id"""

REGIME_BY_SENTIMENT = "WITH " + MART_CTE + """
SELECT m.volatility_regime, s.classification, count(*) AS rows,
       avg(CAST(m.fear_greed AS DOUBLE)) AS avg_fear_greed
FROM mart_volatility m LEFT JOIN stg_sentiment s ON m.date = s.date
GROUP BY m.volatility_regime, s.classification"""

REGIME_TRANSITIONS = "WITH " + MART_CTE + """,
moves AS (
  SELECT asset_id, lag(volatility_regime) OVER (PARTITION BY asset_id ORDER BY date) AS from_regime,
         volatility_regime AS to_regime
  FROM mart_volatility WHERE volatility_regime IS NOT NULL
)
SELECT asset_id, from_regime, to_regime, count(*) AS transitions FROM moves
WHERE from_regime IS NOT NULL AND from_regime <> to_regime
GROUP BY asset_id, from_regime, to_regime"""

PRICE_DATE_GAPS = "WITH " + STAGED_PRICES_CTE + """,
pairs AS (SELECT asset_id, date, lag(date) OVER (PARTITION BY asset_id ORDER BY date) AS prev FROM stg_prices)
SELECT asset_id, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', prev, date) - 1 AS INTEGER) AS missing_days
FROM pairs WHERE date_diff('day', prev, date) > 1"""

PRICE_REVISIONS = "WITH " + NORMALIZED_PRICES_CTE + """,
valid AS (SELECT * FROM norm_prices WHERE asset_id IS NOT NULL AND date IS NOT NULL AND close > 0),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY asset_id, date ORDER BY _ingested_at, _seq, close) AS first_rn,
         row_number() OVER (
           PARTITION BY asset_id, date
           ORDER BY _ingested_at DESC NULLS LAST, _seq DESC NULLS LAST, close DESC NULLS LAST,
                    symbol DESC NULLS LAST, name DESC NULLS LAST, open DESC NULLS LAST,
                    high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST,
                    market_cap DESC NULLS LAST, _source DESC NULLS LAST, _batch_id DESC NULLS LAST) AS last_rn
  FROM valid
)
SELECT asset_id, date, count(*) AS versions, count(DISTINCT close) AS distinct_closes,
       max(close) FILTER (WHERE first_rn = 1) AS first_close,
       max(close) FILTER (WHERE last_rn = 1) AS final_close,
       max(close) FILTER (WHERE last_rn = 1) / max(close) FILTER (WHERE first_rn = 1) - 1 AS change
FROM ranked GROUP BY asset_id, date HAVING count(DISTINCT close) >= 2"""

LATE_PRICE_ROWS = """
SELECT asset_id, date, close, _ingested_at, _source, _batch_id,
       CAST(date_diff('day', date, CAST(_ingested_at AS DATE)) AS INTEGER) AS lag_days
FROM raw_prices
WHERE date IS NOT NULL AND date_diff('day', date, CAST(_ingested_at AS DATE)) > 3"""

TRACKED_ASSET_FRESHNESS = "WITH " + STAGED_PRICES_CTE + """,
ids AS (SELECT DISTINCT trim(lower(asset_id), ' ') AS asset_id FROM tracked_assets WHERE asset_id IS NOT NULL),
last AS (SELECT asset_id, max(date) AS last_date FROM stg_prices GROUP BY asset_id)
SELECT i.asset_id, l.last_date,
       CASE WHEN l.last_date IS NULL THEN 'MISSING'
            WHEN date_diff('day', l.last_date, DATE '2026-06-30') > 2 THEN 'STALE'
            ELSE 'CURRENT' END AS status
FROM ids i LEFT JOIN last l ON i.asset_id = l.asset_id"""

REPLAY_DIM_MERGES = "WITH " + NORMALIZED_PRICES_CTE + """,
valid AS (SELECT *, CAST(_ingested_at AS DATE) AS day FROM norm_prices
          WHERE asset_id IS NOT NULL AND date IS NOT NULL AND close > 0),
daily AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, asset_id, date
      ORDER BY _ingested_at DESC NULLS LAST, _seq DESC NULLS LAST, close DESC NULLS LAST,
               symbol DESC NULLS LAST, name DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST,
               market_cap DESC NULLS LAST, _source DESC NULLS LAST, _batch_id DESC NULLS LAST) AS rn
    FROM valid) WHERE rn = 1
),
per_day AS (
  SELECT day, asset_id, min(date) AS lo, max(date) AS hi,
         arg_max(struct_pack(s := symbol, n := name), date) AS labels
  FROM daily GROUP BY day, asset_id
)
SELECT asset_id,
       arg_max(labels, day).s AS symbol, arg_max(labels, day).n AS name,
       arg_min(lo, day) AS first_seen_date, arg_max(hi, day) AS last_seen_date
FROM per_day GROUP BY asset_id"""

MERGE_DIM_ASSET = "WITH " + STAGED_PRICES_CTE + "," + DIM_LATEST_CTE + """
SELECT coalesce(s.asset_id, t.asset_id) AS asset_id,
       CASE WHEN s.asset_id IS NOT NULL THEN s.symbol ELSE t.symbol END AS symbol,
       CASE WHEN s.asset_id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN t.asset_id IS NOT NULL THEN t.first_seen_date ELSE s.first_seen_date END AS first_seen_date,
       CASE WHEN s.asset_id IS NOT NULL THEN s.last_seen_date ELSE t.last_seen_date END AS last_seen_date,
       CASE WHEN s.asset_id IS NOT NULL THEN TIMESTAMP '2026-07-01 07:30:00' ELSE t._updated_at END AS _updated_at
FROM asset_dim_current t FULL OUTER JOIN dim_latest s ON t.asset_id = s.asset_id"""

LAYER_ROW_COUNTS = "WITH " + MART_CTE + """
SELECT 'raw_prices' AS table_name, (SELECT count(*) FROM raw_prices) AS row_count
UNION ALL SELECT 'raw_sentiment', (SELECT count(*) FROM raw_sentiment)
UNION ALL SELECT 'stg_prices', (SELECT count(*) FROM stg_prices)
UNION ALL SELECT 'stg_sentiment', (SELECT count(*) FROM stg_sentiment)
UNION ALL SELECT 'dim_asset', (SELECT count(*) FROM (SELECT DISTINCT asset_id, symbol, name FROM stg_prices))
UNION ALL SELECT 'fact_market_daily', (SELECT count(*) FROM fact_market_daily)
UNION ALL SELECT 'mart_volatility', (SELECT count(*) FROM mart_volatility)"""

LAYER_ROW_COUNTS_WITH_STATUS = (
    "SELECT table_name, row_count, CASE WHEN row_count > 0 THEN 'OK' ELSE 'EMPTY' END AS status FROM ("
    + LAYER_ROW_COUNTS + ")"
)

# ---------------------------------------------------------------------------
# Payload decoding and load scope
# ---------------------------------------------------------------------------

DECODE_PRICE_PAYLOAD = """
WITH parsed AS (
  SELECT asset_id, fetched_at, batch_id,
         json_transform(body, '{"prices": [["DOUBLE"]]}').prices AS prices,
         json_transform(body, '{"total_volumes": [["DOUBLE"]]}').total_volumes AS vols,
         json_transform(body, '{"market_caps": [["DOUBLE"]]}').market_caps AS caps
  FROM price_payloads WHERE body IS NOT NULL AND json_valid(body)
),
points AS (
  SELECT *, unnest(range(0, coalesce(len(prices), 0))) AS i FROM parsed
)
SELECT asset_id,
       CAST(to_timestamp(CAST(prices[i + 1][1] AS BIGINT) / 1000.0) AS DATE) AS date,
       prices[i + 1][2] AS open, prices[i + 1][2] AS high, prices[i + 1][2] AS low, prices[i + 1][2] AS close,
       vols[i + 1][2] AS volume, caps[i + 1][2] AS market_cap,
       fetched_at, batch_id, CAST(i AS BIGINT) AS seq
FROM points"""

DECODE_SENTIMENT_PAYLOAD = """
WITH parsed AS (
  SELECT fetched_at, batch_id,
         json_transform(body, '{"data": [{"value": "VARCHAR", "value_classification": "VARCHAR", "timestamp": "VARCHAR"}]}').data AS data
  FROM sentiment_payloads WHERE body IS NOT NULL AND json_valid(body)
),
items AS (SELECT *, unnest(range(0, coalesce(len(data), 0))) AS i FROM parsed)
SELECT CAST(to_timestamp(TRY_CAST(data[i + 1]."timestamp" AS BIGINT)) AS DATE) AS date,
       TRY_CAST(data[i + 1].value AS INTEGER) AS value,
       data[i + 1].value_classification AS classification,
       fetched_at, batch_id, CAST(i AS BIGINT) AS seq
FROM items"""

JOIN_ASSET_METADATA = """
WITH usable AS (
  SELECT asset_id, fetched_at, batch_id, body,
         json_extract_string(body, '$.symbol') AS symbol, json_extract_string(body, '$.name') AS name
  FROM asset_payloads WHERE body IS NOT NULL AND json_valid(body)
),
newest AS (
  SELECT asset_id, arg_max(struct_pack(s := symbol, n := name), struct_pack(f := fetched_at, b := batch_id, d := body)) AS m
  FROM usable GROUP BY asset_id
)
SELECT a.asset_id, coalesce(upper(n.m.s), upper(a.asset_id)) AS symbol, coalesce(n.m.n, a.asset_id) AS name
FROM (SELECT DISTINCT asset_id FROM price_payloads) a LEFT JOIN newest n ON a.asset_id = n.asset_id"""

INGEST_SCOPE = """
SELECT r.* FROM raw_prices r
WHERE r.asset_id IS NOT NULL AND r.date BETWEEN DATE '2026-06-29' AND DATE '2026-06-30'
  AND trim(lower(r.asset_id), ' ') IN (SELECT trim(lower(asset_id), ' ') FROM tracked_assets
                                       WHERE asset_id IS NOT NULL)"""

CHECK_HIGH_LOW_ORDER = "WITH " + STAGED_PRICES_CTE + """
SELECT asset_id, date, high, low FROM stg_prices WHERE high < low"""

# ---------------------------------------------------------------------------
# Loads: decoded payloads shaped as raw rows
# ---------------------------------------------------------------------------

_UNIQUE_PRICE_LANDINGS = "SELECT DISTINCT asset_id, body, fetched_at, batch_id FROM price_payloads"

_PRICE_POINTS_CTE = """
parsed AS (
  SELECT asset_id, fetched_at, batch_id,
         json_transform(body, '{"prices": [["DOUBLE"]]}').prices AS prices,
         json_transform(body, '{"total_volumes": [["DOUBLE"]]}').total_volumes AS vols,
         json_transform(body, '{"market_caps": [["DOUBLE"]]}').market_caps AS caps
  FROM (""" + _UNIQUE_PRICE_LANDINGS + """) WHERE body IS NOT NULL AND json_valid(body)
),
points AS (
  SELECT asset_id, fetched_at, batch_id, i,
         CAST(to_timestamp(CAST(prices[i + 1][1] AS BIGINT) / 1000.0) AS DATE) AS date,
         prices[i + 1][2] AS close, vols[i + 1][2] AS volume, caps[i + 1][2] AS market_cap,
         len(list_distinct(list_transform(prices, lambda p: CAST(to_timestamp(CAST(p[1] AS BIGINT) / 1000.0) AS DATE)))) AS days
  FROM (SELECT *, unnest(range(0, coalesce(len(prices), 0))) AS i FROM parsed)
),
labels AS (""" + JOIN_ASSET_METADATA + """
)"""

INGEST_PRICES_DAILY = "WITH " + _PRICE_POINTS_CTE + """
SELECT * FROM raw_prices
UNION ALL
SELECT p.asset_id, l.symbol, l.name, p.date, p.close, p.close, p.close, p.close, p.volume, p.market_cap,
       p.fetched_at, 'coingecko', p.batch_id, CAST(p.i AS BIGINT)
FROM points p LEFT JOIN labels l ON p.asset_id = l.asset_id"""

BACKFILL_PRICES = "WITH " + _PRICE_POINTS_CTE + """,
tracked AS (
  SELECT trim(lower(asset_id), ' ') AS asset_id,
         min(CAST(tracked_from - CAST(coalesce(backfill_days, 365) AS INTEGER) AS DATE)) AS since
  FROM tracked_assets WHERE asset_id IS NOT NULL GROUP BY 1
)
SELECT p.asset_id, l.symbol, l.name, p.date, p.close, p.close, p.close, p.close, p.volume, p.market_cap,
       TIMESTAMP '2026-07-01 05:00:00' AS _ingested_at, 'coingecko_backfill' AS _source,
       'manual_20260701_050000' AS _batch_id, CAST(p.i AS BIGINT) AS _seq
FROM points p JOIN tracked t ON p.asset_id = t.asset_id
LEFT JOIN labels l ON p.asset_id = l.asset_id
WHERE p.days > 30 AND p.date >= t.since"""

_SENTIMENT_ITEMS_CTE = """
parsed AS (
  SELECT fetched_at, batch_id,
         json_transform(body, '{"data": [{"value": "VARCHAR", "value_classification": "VARCHAR", "timestamp": "VARCHAR"}]}').data AS data
  FROM (SELECT DISTINCT body, fetched_at, batch_id FROM sentiment_payloads)
  WHERE body IS NOT NULL AND json_valid(body)
),
items AS (SELECT *, unnest(range(0, coalesce(len(data), 0))) AS i FROM parsed)"""

INGEST_SENTIMENT_DAILY = "WITH " + _SENTIMENT_ITEMS_CTE + """
SELECT * FROM raw_sentiment
UNION ALL
SELECT CAST(to_timestamp(TRY_CAST(data[i + 1]."timestamp" AS BIGINT)) AS DATE),
       TRY_CAST(data[i + 1].value AS INTEGER), data[i + 1].value_classification,
       fetched_at, 'alternative_fng', batch_id, CAST(i AS BIGINT)
FROM items"""

STREAM_PRICE_INGEST = "WITH " + _PRICE_POINTS_CTE + """
SELECT p.asset_id, l.symbol, l.name, p.date, p.close, p.close, p.close, p.close, p.volume, p.market_cap,
       p.fetched_at AS _ingested_at, 'coingecko' AS _source, p.batch_id AS _batch_id, CAST(p.i AS BIGINT) AS _seq
FROM points p LEFT JOIN labels l ON p.asset_id = l.asset_id"""

STREAM_SENTIMENT_INGEST = "WITH " + _SENTIMENT_ITEMS_CTE + """
SELECT CAST(to_timestamp(TRY_CAST(data[i + 1]."timestamp" AS BIGINT)) AS DATE) AS date,
       TRY_CAST(data[i + 1].value AS INTEGER) AS value, data[i + 1].value_classification AS classification,
       fetched_at AS _ingested_at, 'alternative_fng' AS _source, batch_id AS _batch_id, CAST(i AS BIGINT) AS _seq
FROM items"""

# ---------------------------------------------------------------------------
# Per-asset return summary and regime spells
# ---------------------------------------------------------------------------

ASSET_RETURN_SUMMARY = "WITH " + MART_CTE + """,
falls AS (
  SELECT *, close / max(close) OVER (PARTITION BY asset_id ORDER BY date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS fall
  FROM mart_volatility
)
SELECT asset_id, max(symbol) AS symbol, min(date) AS first_date, max(date) AS last_date,
       count(*) AS trading_days,
       arg_max(close, date) / arg_min(close, date) - 1 AS total_return,
       avg(return_1d) AS mean_return, stddev_samp(return_1d) AS return_stddev,
       arg_min(date, struct_pack(r := -return_1d, d := date)) FILTER (WHERE return_1d IS NOT NULL) AS best_day,
       max(return_1d) AS best_return,
       arg_min(date, struct_pack(r := return_1d, d := date)) FILTER (WHERE return_1d IS NOT NULL) AS worst_day,
       min(return_1d) AS worst_return,
       min(fall) AS max_drawdown
FROM falls GROUP BY asset_id"""

REGIME_SPELLS = "WITH " + MART_CTE + """,
islands AS (
  SELECT asset_id, volatility_regime, date,
         row_number() OVER (PARTITION BY asset_id ORDER BY date)
         - row_number() OVER (PARTITION BY asset_id, volatility_regime ORDER BY date) AS run
  FROM mart_volatility WHERE volatility_regime IS NOT NULL
)
SELECT asset_id, volatility_regime, min(date) AS start_date, max(date) AS end_date, count(*) AS days
FROM islands GROUP BY asset_id, volatility_regime, run"""

DIMENSION_DRIFT = "WITH " + STAGED_PRICES_CTE + "," + DIM_LATEST_CTE + """,
joined AS (
  SELECT coalesce(s.asset_id, t.asset_id) AS asset_id,
         s.symbol AS stored_symbol, t.symbol AS latest_symbol, s.name AS stored_name, t.name AS latest_name,
         s.first_seen_date AS stored_first_seen, t.first_seen_date AS staged_first_seen,
         s.last_seen_date AS stored_last_seen, t.last_seen_date AS staged_last_seen,
         s.asset_id IS NOT NULL AS in_s, t.asset_id IS NOT NULL AS in_t
  FROM asset_dim_current s FULL OUTER JOIN dim_latest t ON s.asset_id = t.asset_id
),
flagged AS (
  SELECT *, list_filter([
      CASE WHEN in_s AND NOT in_t THEN 'not_loaded' END,
      CASE WHEN in_t AND NOT in_s THEN 'not_stored' END,
      CASE WHEN in_s AND in_t AND (stored_symbol IS DISTINCT FROM latest_symbol
                                   OR stored_name IS DISTINCT FROM latest_name) THEN 'label_changed' END,
      CASE WHEN in_s AND in_t AND stored_first_seen < staged_first_seen THEN 'first_seen_earlier' END,
      CASE WHEN in_s AND in_t AND staged_last_seen > stored_last_seen THEN 'last_seen_behind' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM joined
)
SELECT asset_id, stored_symbol, latest_symbol, stored_name, latest_name, stored_first_seen,
       staged_first_seen, stored_last_seen, staged_last_seen, reasons
FROM flagged WHERE len(reasons) > 0"""

# The combined data-test report: every declared test and the four SQL tests.
DATA_TEST_REPORT = "WITH " + MART_CTE + """,
stg_market_prices AS (SELECT * FROM stg_prices WHERE close > 0),
stg_market_sentiment AS (SELECT date, fear_greed_value, classification, _batch_id FROM stg_sentiment),
dim_asset AS (SELECT asset_id, symbol, name, min(date) AS first_seen_date, max(date) AS last_seen_date
              FROM stg_prices GROUP BY asset_id, symbol, name),
not_null AS (""" + _NOT_NULL_UNION + """),
uniq AS (""" + _UNIQUE_UNION + """),
report AS (
  SELECT 'not_null' AS test_type, model, column_name, failures FROM not_null
  UNION ALL
  SELECT 'unique', model, column_name, failures FROM uniq
  UNION ALL
  SELECT 'accepted_values', 'stg_market_sentiment', 'classification',
         (SELECT count(*) FROM stg_market_sentiment WHERE classification IS NOT NULL
            AND classification NOT IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed'))
  UNION ALL
  SELECT 'accepted_values', 'mart_volatility', 'volatility_regime',
         (SELECT count(*) FROM mart_volatility WHERE volatility_regime IS NOT NULL
            AND volatility_regime NOT IN ('LOW', 'NORMAL', 'HIGH', 'EXTREME'))
  UNION ALL
  SELECT 'relationships', 'fact_market_daily', 'asset_id',
         (SELECT count(*) FROM fact_market_daily f WHERE f.asset_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM dim_asset d WHERE d.asset_id = f.asset_id))
  UNION ALL
  SELECT 'sql', 'fact_market_daily', 'unique_key',
         (SELECT count(*) FROM (SELECT asset_id, date FROM fact_market_daily
                                WHERE asset_id IS NOT NULL AND date IS NOT NULL
                                GROUP BY asset_id, date HAVING count(*) > 1))
  UNION ALL
  SELECT 'sql', 'stg_market_sentiment', 'fear_greed_range',
         (SELECT count(*) FROM stg_sentiment WHERE fear_greed_value < 0 OR fear_greed_value > 100)
  UNION ALL
  SELECT 'sql', 'fact_market_daily', 'non_negative',
         (SELECT count(*) FROM fact_market_daily
          WHERE open < 0 OR high < 0 OR low < 0 OR close <= 0 OR volume < 0 OR market_cap < 0)
  UNION ALL
  SELECT 'sql', 'fact_market_daily', 'no_future_dates',
         (SELECT count(*) FROM fact_market_daily WHERE date > DATE '2026-06-30')
         + (SELECT count(*) FROM stg_sentiment WHERE date > DATE '2026-06-30')
)
SELECT test_type, model, column_name, failures, failures = 0 AS passed FROM report"""

# A CSV export of the raw price log read back: the same rows and values.
SCAN_CSV = "SELECT * FROM raw_prices"

# The end-to-end refresh: the decoded payloads appended to the raw tables
# (CTEs named like the tables stand in for the appended versions), then the
# row counts of the seven layer tables built from them.
FULL_REFRESH = "WITH " + _PRICE_POINTS_CTE + """,
sentiment_parsed AS (
  SELECT fetched_at, batch_id,
         json_transform(body, '{"data": [{"value": "VARCHAR", "value_classification": "VARCHAR", "timestamp": "VARCHAR"}]}').data AS data
  FROM (SELECT DISTINCT body, fetched_at, batch_id FROM sentiment_payloads)
  WHERE body IS NOT NULL AND json_valid(body)
),
sentiment_items AS (SELECT *, unnest(range(0, coalesce(len(data), 0))) AS i FROM sentiment_parsed),
raw_prices AS (
  SELECT * FROM main.raw_prices
  UNION ALL
  SELECT p.asset_id, l.symbol, l.name, p.date, p.close, p.close, p.close, p.close, p.volume, p.market_cap,
         p.fetched_at, 'coingecko', p.batch_id, CAST(p.i AS BIGINT)
  FROM points p LEFT JOIN labels l ON p.asset_id = l.asset_id
),
raw_sentiment AS (
  SELECT * FROM main.raw_sentiment
  UNION ALL
  SELECT CAST(to_timestamp(TRY_CAST(data[i + 1]."timestamp" AS BIGINT)) AS DATE),
         TRY_CAST(data[i + 1].value AS INTEGER), data[i + 1].value_classification,
         fetched_at, 'alternative_fng', batch_id, CAST(i AS BIGINT)
  FROM sentiment_items
),""" + MART_CTE + """
SELECT table_name, row_count, CASE WHEN row_count > 0 THEN 'OK' ELSE 'EMPTY' END AS status FROM (
  SELECT 'raw_prices' AS table_name, (SELECT count(*) FROM raw_prices) AS row_count
  UNION ALL SELECT 'raw_sentiment', (SELECT count(*) FROM raw_sentiment)
  UNION ALL SELECT 'stg_prices', (SELECT count(*) FROM stg_prices)
  UNION ALL SELECT 'stg_sentiment', (SELECT count(*) FROM stg_sentiment)
  UNION ALL SELECT 'dim_asset', (SELECT count(*) FROM (SELECT DISTINCT asset_id, symbol, name FROM stg_prices))
  UNION ALL SELECT 'fact_market_daily', (SELECT count(*) FROM fact_market_daily)
  UNION ALL SELECT 'mart_volatility', (SELECT count(*) FROM mart_volatility)
)"""

# Fact upsert: the fact as of 2026-06-01 (raw rows ingested before it), with
# every key of the recomputed fact from 2026-05-02 on replaced or added.
_SPLIT_FILTER = "WHERE _ingested_at < TIMESTAMP '2026-06-01 00:00:00'"
MERGE_FACT_DAILY = (
    "WITH target AS (WITH raw_prices AS (SELECT * FROM main.raw_prices " + _SPLIT_FILTER + "), "
    "raw_sentiment AS (SELECT * FROM main.raw_sentiment " + _SPLIT_FILTER + "), "
    + FACT_CTE + "\nSELECT * FROM fact_market_daily),\n"
    "source AS (WITH " + FACT_CTE + "\nSELECT * FROM fact_market_daily WHERE date >= DATE '2026-05-02')\n"
    """SELECT * FROM source
UNION ALL
SELECT t.* FROM target t
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.asset_id = t.asset_id AND s.date = t.date)"""
)

# Catalog publication: rows of each staged and curated table or view, then
# the staging counts observed while writing.
PUBLISH_LAYERS = "WITH " + MART_CTE + """
SELECT table_name, row_count, CASE WHEN row_count > 0 THEN 'OK' ELSE 'EMPTY' END AS status FROM (
  SELECT 'staged.stg_prices' AS table_name, (SELECT count(*) FROM stg_prices) AS row_count
  UNION ALL SELECT 'staged.stg_sentiment', (SELECT count(*) FROM stg_sentiment)
  UNION ALL SELECT 'staged.stg_market_prices', (SELECT count(*) FROM stg_prices WHERE close > 0)
  UNION ALL SELECT 'staged.stg_market_sentiment', (SELECT count(*) FROM stg_sentiment)
  UNION ALL SELECT 'curated.dim_asset', (SELECT count(*) FROM (SELECT DISTINCT asset_id, symbol, name FROM stg_prices))
  UNION ALL SELECT 'curated.fact_market_daily', (SELECT count(*) FROM fact_market_daily)
  UNION ALL SELECT 'curated.mart_volatility', (SELECT count(*) FROM mart_volatility)
  UNION ALL SELECT 'curated.market_features', (SELECT count(*) FROM features)
  UNION ALL SELECT 'staging.raw_count', (SELECT count(*) FROM raw_prices)
  UNION ALL SELECT 'staging.staged_count', (SELECT count(*) FROM stg_prices)
  UNION ALL SELECT 'staging.valid_count', (SELECT count(*) FROM norm_prices
                                           WHERE asset_id IS NOT NULL AND date IS NOT NULL AND close > 0)
  UNION ALL SELECT 'staging.sentiment_raw_count', (SELECT count(*) FROM raw_sentiment)
  UNION ALL SELECT 'staging.sentiment_staged_count', (SELECT count(*) FROM stg_sentiment)
)"""

STALE_PRICE_RUNS = "WITH " + STAGED_PRICES_CTE + """,
flagged AS (
  SELECT asset_id, date, close,
         CASE WHEN lag(close) OVER w IS NULL OR lag(close) OVER w <> close THEN 1 ELSE 0 END AS start
  FROM stg_prices WINDOW w AS (PARTITION BY asset_id ORDER BY date)
),
runs AS (
  SELECT *, sum(start) OVER (PARTITION BY asset_id ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
)
SELECT asset_id, min(close) AS close, min(date) AS first_day, max(date) AS last_day, count(*) AS days
FROM runs GROUP BY asset_id, run HAVING count(*) >= 2"""

MARKET_BETA_30D = "WITH " + FACT_CTE + """,
market AS (
  SELECT date, avg(log_return_1d) AS market_return FROM fact_market_daily
  WHERE log_return_1d IS NOT NULL GROUP BY date
),
joined AS (
  SELECT f.asset_id, f.date, f.log_return_1d, m.market_return,
         CASE WHEN f.log_return_1d IS NOT NULL AND m.market_return IS NOT NULL THEN m.market_return END AS x,
         CASE WHEN f.log_return_1d IS NOT NULL AND m.market_return IS NOT NULL THEN f.log_return_1d END AS y
  FROM fact_market_daily f LEFT JOIN market m ON f.date = m.date
),
rolled AS (
  SELECT *, count(x) OVER w AS pairs, covar_samp(x, y) OVER w AS cov,
         var_samp(x) OVER w AS vx, var_samp(y) OVER w AS vy
  FROM joined WINDOW w AS (PARTITION BY asset_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT asset_id, date, log_return_1d, market_return, pairs,
       CASE WHEN pairs >= 2 AND vx > 0 THEN cov / vx END AS beta_30d,
       CASE WHEN pairs >= 2 AND vx > 0 AND vy > 0 THEN cov / sqrt(vx * vy) END AS correlation_30d
FROM rolled"""

# ---------------------------------------------------------------------------
# Candles, history, published bands, skipped loads and the recent sentiment
# ---------------------------------------------------------------------------

_MOMENTS_CTE = """
parsed AS (
  SELECT lower(trim(asset_id, ' ')) AS asset_id, fetched_at, batch_id,
         json_transform(body, '{"prices": [["DOUBLE"]]}').prices AS prices,
         json_transform(body, '{"total_volumes": [["DOUBLE"]]}').total_volumes AS vols,
         json_transform(body, '{"market_caps": [["DOUBLE"]]}').market_caps AS caps
  FROM price_payloads WHERE body IS NOT NULL AND json_valid(body)
),
numbered AS (SELECT *, unnest(range(0, coalesce(len(prices), 0))) AS i FROM parsed),
points AS (
  SELECT asset_id, CAST(prices[i + 1][1] AS BIGINT) AS ms, prices[i + 1][2] AS price,
         vols[i + 1][2] AS volume, caps[i + 1][2] AS market_cap, fetched_at, batch_id, i
  FROM numbered WHERE prices[i + 1][1] IS NOT NULL AND prices[i + 1][2] > 0
),
moments AS (
  SELECT *, CAST(to_timestamp(ms / 1000.0) AS DATE) AS date FROM points
  QUALIFY row_number() OVER (PARTITION BY asset_id, ms ORDER BY fetched_at DESC, batch_id DESC, i DESC, price DESC,
                             volume DESC NULLS LAST, market_cap DESC NULLS LAST) = 1
)"""

STREAM_PRICE_BOARD = "WITH " + _MOMENTS_CTE + """,
newest AS (SELECT asset_id, max(ms) AS last FROM moments GROUP BY asset_id),
before AS (SELECT n.asset_id, max(m.ms) AS ms FROM newest n JOIN moments m ON m.asset_id = n.asset_id AND m.ms <= n.last - 86400000 GROUP BY ALL),
spread AS (SELECT n.asset_id, max(price) AS high, min(price) AS low FROM newest n JOIN moments m ON m.asset_id = n.asset_id AND m.ms >= n.last - 86400000 GROUP BY ALL)
SELECT n.asset_id, make_timestamp(n.last * 1000), p.price, make_timestamp(b.ms * 1000), o.price, p.price / o.price - 1, s.high, s.low
FROM newest n JOIN moments p ON p.asset_id = n.asset_id AND p.ms = n.last JOIN spread s ON s.asset_id = n.asset_id
LEFT JOIN before b ON b.asset_id = n.asset_id LEFT JOIN moments o ON o.asset_id = b.asset_id AND o.ms = b.ms"""

BUILD_DAILY_CANDLES = "WITH " + _MOMENTS_CTE + """,
days AS (SELECT asset_id, date, min(ms) AS first, max(ms) AS last, max(price) AS high, min(price) AS low, count(*) AS points FROM moments GROUP BY ALL)
SELECT d.asset_id, d.date, f.price, d.high, d.low, l.price, l.volume, l.market_cap, d.points
FROM days d JOIN moments f ON f.asset_id = d.asset_id AND f.ms = d.first JOIN moments l ON l.asset_id = d.asset_id AND l.ms = d.last"""

BUILD_ASSET_HISTORY = "WITH " + STAGED_PRICES_CTE + """,
named AS (SELECT asset_id, symbol, name, date FROM stg_prices WHERE symbol IS NOT NULL AND name IS NOT NULL),
changes AS (
  SELECT *, CASE WHEN lag(symbol) OVER w = symbol AND lag(name) OVER w = name THEN 0 ELSE 1 END AS new
  FROM named WINDOW w AS (PARTITION BY asset_id ORDER BY date)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY asset_id ORDER BY date) AS version FROM changes),
versions AS (SELECT asset_id, version, any_value(symbol) AS symbol, any_value(name) AS name, min(date) AS valid_from FROM numbered GROUP BY ALL)
SELECT v.asset_id, CAST(v.version AS INTEGER), v.symbol, v.name, v.valid_from, n.valid_from - 1, n.valid_from IS NULL
FROM versions v LEFT JOIN versions n ON n.asset_id = v.asset_id AND n.version = v.version + 1"""

SENTIMENT_LABEL_CONSISTENCY = "WITH " + STAGED_SENTIMENT_CTE + """,
judged AS (
  SELECT s.date, s.fear_greed_value, s.classification,
         (SELECT trim(b.classification, ' ') FROM sentiment_bands b
          WHERE b.valid_from = (SELECT max(valid_from) FROM sentiment_bands e WHERE e.valid_from <= s.date)
            AND b.min_value <= s.fear_greed_value
          ORDER BY b.min_value DESC, b.classification DESC LIMIT 1) AS expected
  FROM stg_sentiment s)
SELECT * FROM judged WHERE lower(trim(classification, ' ')) <> lower(expected)"""

FAILED_PRICE_FETCHES = """
WITH landed AS (
  SELECT batch_id, lower(trim(asset_id, ' ')) AS asset_id, fetched_at, coalesce(json_valid(body), false) AS readable,
         CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, '$.prices'), 0) > 0 ELSE false END AS usable
  FROM price_payloads),
runs AS (SELECT batch_id, CAST(min(fetched_at) AS DATE) AS run_date FROM landed GROUP BY batch_id),
tracked AS (SELECT lower(trim(asset_id, ' ')) AS asset_id, min(tracked_from) AS since FROM tracked_assets GROUP BY 1)
SELECT r.batch_id, t.asset_id, r.run_date,
       CASE WHEN count(l.batch_id) = 0 THEN 'not_landed' WHEN bool_or(l.readable) THEN 'no_prices' ELSE 'unreadable' END
FROM runs r JOIN tracked t ON t.since <= r.run_date LEFT JOIN landed l ON l.batch_id = r.batch_id AND l.asset_id = t.asset_id
GROUP BY ALL HAVING NOT coalesce(bool_or(l.usable), false)"""

_NEWEST_SENTIMENT = """
SELECT date, value, trim(classification, ' ') AS classification, _batch_id FROM raw_sentiment
WHERE date IS NOT NULL AND value BETWEEN 0 AND 100 AND {when}
QUALIFY row_number() OVER (PARTITION BY date ORDER BY _ingested_at DESC, _seq DESC NULLS LAST, value DESC,
                           trim(classification, ' ') DESC NULLS LAST, _source DESC, _batch_id DESC) = 1"""

REFRESH_RECENT_SENTIMENT = (
    "WITH stored AS (" + _NEWEST_SENTIMENT.format(when="_ingested_at < TIMESTAMP '2026-06-15'")
    + "), fresh AS (" + _NEWEST_SENTIMENT.format(
        when="_ingested_at >= TIMESTAMP '2026-06-15' AND date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'")
    + ") SELECT * FROM fresh UNION ALL SELECT * FROM stored WHERE date NOT IN (SELECT date FROM fresh)"
)
