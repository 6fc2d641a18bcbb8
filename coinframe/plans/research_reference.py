"""Reference SQL (DuckDB dialect) stating what the research jobs return; the tests compare them with it."""

from __future__ import annotations

from coinframe.plans.sql_reference import DIM_LATEST_CTE, FACT_CTE, NORMALIZED_PRICES_CTE

# Every pair of an asset-day and an earlier row of its asset, judged at the day's first load.
POINT_IN_TIME_VOLATILITY = "WITH " + NORMALIZED_PRICES_CTE + """,
valid AS (SELECT asset_id, date, close, _ingested_at AS loaded, _seq FROM norm_prices
          WHERE asset_id IS NOT NULL AND date IS NOT NULL AND close > 0),
days AS (SELECT asset_id, date, min(loaded) AS known_at FROM valid GROUP BY ALL),
looks AS (SELECT *, 'then' AS look, known_at AS until FROM days
          UNION ALL SELECT *, 'now', TIMESTAMP '9999-01-01' FROM days),
seen AS (
  SELECT l.asset_id, l.date, l.known_at, l.look, v.date AS row_date,
         arg_max(v.close, struct_pack(a := v.loaded, b := coalesce(v._seq, -1), c := v.close)) AS close
  FROM looks l JOIN valid v ON v.asset_id = l.asset_id AND v.date <= l.date AND v.loaded <= l.until
  GROUP BY ALL),
returns AS (
  SELECT *, ln(close / lag(close) OVER w) AS r, row_number() OVER (PARTITION BY asset_id, date, look ORDER BY row_date DESC) AS back
  FROM seen WINDOW w AS (PARTITION BY asset_id, date, look ORDER BY row_date)),
found AS (
  SELECT asset_id, date, known_at, look, max(close) FILTER (WHERE back = 1) AS close,
         stddev_samp(r) FILTER (WHERE back <= 30) AS volatility
  FROM returns GROUP BY ALL),
named AS (
  SELECT *, CASE WHEN volatility IS NULL THEN NULL WHEN volatility < 0.02 THEN 'LOW' WHEN volatility < 0.05 THEN 'NORMAL'
                 WHEN volatility < 0.08 THEN 'HIGH' ELSE 'EXTREME' END AS regime FROM found)
SELECT t.asset_id, t.date, t.known_at, t.close, t.volatility, t.regime, n.close, n.volatility, n.regime
FROM named t JOIN named n ON t.asset_id = n.asset_id AND t.date = n.date AND t.look = 'then' AND n.look = 'now'"""

MARKET_INDEX_DAILY = "WITH " + FACT_CTE + """,
weighted AS (
  SELECT *, CASE WHEN market_cap > 0 THEN market_cap END AS cap,
         lag(CASE WHEN market_cap > 0 THEN market_cap END) OVER (PARTITION BY asset_id ORDER BY date) AS before
  FROM fact_market_daily),
daily AS (
  SELECT date, count(*) AS assets, sum(cap) AS total, max(cap) AS largest,
         sum(return_1d * before) / sum(before) FILTER (WHERE return_1d IS NOT NULL) AS r,
         count(*) FILTER (WHERE return_1d > 0) AS up, count(*) FILTER (WHERE return_1d < 0) AS down
  FROM weighted WHERE date <= DATE '2026-06-30' GROUP BY date)
SELECT date, assets, total,
       (SELECT min(asset_id) FROM weighted w WHERE w.date = d.date AND w.cap = d.largest) AS leader,
       largest / total, r, 100 * exp(coalesce(sum(ln(1 + r)) OVER (ORDER BY date), 0)), up, down
FROM daily d"""

TOP_ASSET_CORRELATIONS = "WITH " + FACT_CTE + """,
recent AS (SELECT * FROM fact_market_daily WHERE date BETWEEN DATE '2026-06-30' - 89 AND DATE '2026-06-30'),
largest AS (
  SELECT asset_id FROM recent GROUP BY asset_id
  HAVING count(log_return_1d) >= 30 AND max(market_cap) IS NOT NULL
  ORDER BY arg_max(market_cap, date) DESC, asset_id LIMIT 20),
returns AS (SELECT asset_id, date, log_return_1d AS r FROM recent WHERE log_return_1d IS NOT NULL)
SELECT a.asset_id, b.asset_id, count(y.r),
       CASE WHEN count(y.r) > 1 AND min(x.r) FILTER (WHERE y.r IS NOT NULL) < max(x.r) FILTER (WHERE y.r IS NOT NULL)
                 AND min(y.r) < max(y.r) THEN corr(x.r, y.r) END
FROM largest a JOIN largest b ON a.asset_id < b.asset_id
LEFT JOIN returns x ON x.asset_id = a.asset_id
LEFT JOIN returns y ON y.asset_id = b.asset_id AND y.date = x.date
GROUP BY ALL"""

RETURNS_AFTER_SENTIMENT = "WITH " + FACT_CTE + """,
moves AS (
  SELECT date, h, lead(close, h) OVER (PARTITION BY asset_id, h ORDER BY date) / close - 1 AS r
  FROM fact_market_daily, (VALUES (1), (7), (30)) t(h)),
labelled AS (
  SELECT l.label, h, r FROM moves JOIN stg_sentiment s USING (date)
  JOIN (VALUES ('Extreme Fear'), ('Fear'), ('Neutral'), ('Greed'), ('Extreme Greed')) l(label)
    ON lower(trim(s.classification, ' ')) = lower(l.label)
  WHERE r IS NOT NULL)
SELECT label, h, count(*), avg(r), avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END),
       (SELECT avg(r) FROM labelled o WHERE o.h = l.h)
FROM labelled l GROUP BY label, h"""

BACKTEST_VALUE_AT_RISK = "WITH " + FACT_CTE + """,
numbered AS (SELECT asset_id, date, return_1d AS r, row_number() OVER (PARTITION BY asset_id ORDER BY date) AS n FROM fact_market_daily),
frames AS (
  SELECT a.asset_id, a.date, a.n, b.r, row_number() OVER (PARTITION BY a.asset_id, a.n ORDER BY b.r) AS place, count(*) OVER (PARTITION BY a.asset_id, a.n) AS returns
  FROM numbered a JOIN numbered b ON b.asset_id = a.asset_id AND b.n BETWEEN a.n - 249 AND a.n AND b.r IS NOT NULL),
limits AS (
  SELECT asset_id, date, n, returns, -max(r) AS limit_, -avg(r) AS shortfall
  FROM frames WHERE returns >= 30 AND place <= (5 * returns + 99) // 100 GROUP BY ALL)
SELECT l.asset_id, l.date, l.returns, l.limit_, l.shortfall, f.r, f.r < -l.limit_
FROM limits l LEFT JOIN numbered f ON f.asset_id = l.asset_id AND f.n = l.n + 1"""

BUILD_MART_LIQUIDITY = "WITH " + FACT_CTE + "," + DIM_LATEST_CTE + """,
numbered AS (
  SELECT asset_id, date, abs(return_1d) AS r, CASE WHEN volume > 0 THEN volume END AS v, CASE WHEN market_cap > 0 THEN market_cap END AS c,
         row_number() OVER (PARTITION BY asset_id ORDER BY date) AS n FROM fact_market_daily),
rolled AS (
  SELECT a.asset_id, a.date, avg(b.v) AS volume_30d,
         sum(b.v) FILTER (WHERE b.c IS NOT NULL) / sum(b.c) FILTER (WHERE b.v IS NOT NULL) AS turnover, avg(b.r / b.v) * 1000000 AS impact
  FROM numbered a JOIN numbered b ON b.asset_id = a.asset_id AND b.n BETWEEN a.n - 29 AND a.n GROUP BY ALL)
SELECT r.asset_id, d.symbol, r.date, r.volume_30d, r.turnover, r.impact,
       CASE WHEN r.volume_30d IS NOT NULL THEN 1 + (SELECT count(*) FROM rolled o WHERE o.date = r.date AND o.volume_30d > r.volume_30d) END
FROM rolled r JOIN dim_latest d USING (asset_id)"""
