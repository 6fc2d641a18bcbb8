"""Reference SQL (DuckDB dialect) stating what the repair jobs return; the tests compare them with it."""

from __future__ import annotations

from coinframe.plans.sql_reference import BUILD_MART_VOLATILITY, DECODE_PRICE_PAYLOAD, DECODE_SENTIMENT_PAYLOAD, MART_CTE, NORMALIZED_PRICES_CTE

BAD_BATCH = "scheduled__2026-06-15T06:00:00+00:00"


def over_rows(sql: str, condition: str) -> str:
    """``sql`` over the rows of both raw logs that meet ``condition``."""
    for name in ("raw_prices", "raw_sentiment"):
        sql = sql.replace(f"FROM {name}", f"FROM (SELECT * FROM {name} WHERE {condition})")
    return sql


ROLL_BACK_BATCH = over_rows(BUILD_MART_VOLATILITY, f"_batch_id <> '{BAD_BATCH}'")

_NUMBERS = ["return_1d", "volatility_7d", "volatility_30d", "max_drawdown_30d"]
_DIFFERS = [
    (c, f"abs(n.{c} - o.{c}) > 1e-9 * greatest(1, abs(o.{c})) OR (n.{c} IS NULL) <> (o.{c} IS NULL)" if c in _NUMBERS else f"n.{c} IS DISTINCT FROM o.{c}")
    for c in ["symbol", "name", "close", "return_1d", "fear_greed", "volatility_7d", "volatility_30d", "max_drawdown_30d", "volatility_regime"]]
PUBLISH_MART_CHANGES = f"""
WITH o AS ({over_rows(BUILD_MART_VOLATILITY, "_ingested_at < TIMESTAMP '2026-06-30'")}),
n AS ({BUILD_MART_VOLATILITY}),
compared AS (
  SELECT n.*, o.asset_id IS NULL AS new,
         list_filter([{", ".join(f"CASE WHEN {test} THEN '{c}' END" for c, test in _DIFFERS)}], lambda x: x IS NOT NULL) AS changed
  FROM n LEFT JOIN o ON n.asset_id = o.asset_id AND n.date = o.date)
SELECT * EXCLUDE (new, changed), CASE WHEN new THEN 'insert' ELSE 'update' END, CASE WHEN NOT new THEN changed END
FROM compared WHERE new OR len(changed) > 0"""

_ORDER = "_ingested_at DESC, _seq DESC NULLS LAST, close DESC"
MERGE_SPLIT_ASSETS = "WITH " + NORMALIZED_PRICES_CTE + f""",
valid AS (
  SELECT *, regexp_replace(asset_id, '^[\\s\\x{{85}}\\p{{Z}}]+|[\\s\\x{{85}}\\p{{Z}}]+$', '', 'g') AS id FROM norm_prices
  WHERE asset_id IS NOT NULL AND date IS NOT NULL AND close > 0)
SELECT id, date, list_sort(list_distinct(list(asset_id))) AS spellings,
       first(close ORDER BY {_ORDER}) AS close, first(close ORDER BY {_ORDER}) FILTER (WHERE asset_id = id) AS close_before
FROM valid GROUP BY id, date HAVING bool_or(asset_id <> id)"""

# The payloads' points as raw rows, the newest of each day if it is valid, then the mart over them.
_ROWS = (MART_CTE.replace("FROM raw_prices", "FROM loaded_prices").replace("FROM raw_sentiment", "FROM loaded_sentiment")
         .replace("AND date IS NOT NULL AND close IS NOT NULL AND close > 0\n  ) WHERE rn = 1", "AND date IS NOT NULL\n  ) WHERE rn = 1 AND close > 0"))
BOOTSTRAP_MART = f"""
WITH ours AS (
  SELECT DISTINCT asset_id, body, fetched_at, batch_id FROM price_payloads
  WHERE lower(trim(asset_id, ' ')) IN (SELECT lower(trim(asset_id, ' ')) FROM tracked_assets)),
labels AS (
  SELECT asset_id, arg_max(struct_pack(s := json_extract_string(body, '$.symbol'), n := json_extract_string(body, '$.name')),
                           struct_pack(f := fetched_at, b := batch_id, d := body)) AS m
  FROM asset_payloads WHERE json_valid(body) GROUP BY asset_id),
loaded_prices AS (
  SELECT p.asset_id, coalesce(upper(l.m.s), upper(substr(p.asset_id, 1, 5))) AS symbol,
         coalesce(l.m.n, array_to_string(list_transform(regexp_extract_all(p.asset_id, '\\pL+|\\PL+'), lambda w: upper(w[1]) || lower(w[2:])), '')) AS name,
         p.date, p.open, p.high, p.low, p.close, p.volume, p.market_cap, p.fetched_at AS _ingested_at, '' AS _source, '' AS _batch_id, p.seq AS _seq
  FROM ({DECODE_PRICE_PAYLOAD.replace("FROM price_payloads", "FROM ours")}) p LEFT JOIN labels l ON l.asset_id = p.asset_id),
loaded_sentiment AS (
  SELECT date, value, classification, fetched_at AS _ingested_at, '' AS _source, '' AS _batch_id, seq AS _seq FROM ({DECODE_SENTIMENT_PAYLOAD})),
{_ROWS}
SELECT * FROM mart_volatility"""
