"""DuckDB statements of what the price-table jobs return, over a view ``price_store``.

They restate each job's result in plain SQL and serve as independent checks of
the Spark plans. Times are truncated in UTC.
"""

UTC_TS = "timezone('UTC', \"timestamp\")"

ASSET_CATALOG_SQL = """
SELECT name, count(*) AS rows, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       min(price) AS min_price, max(price) AS max_price
FROM price_store GROUP BY name
"""

HEAVY_HITTER_NAMES_SQL = """
WITH c AS (SELECT name, count(*) AS rows FROM price_store GROUP BY name),
     t AS (SELECT count(*) AS total FROM price_store)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, encode(name)) AS INTEGER) AS rank,
       name, rows, rows / total AS share
FROM c, t ORDER BY rank LIMIT 20
"""

SAME_INSTANT_PRICES_SQL = """
SELECT name, "timestamp", count(*) AS prices, min(price) AS min_price, max(price) AS max_price
FROM price_store GROUP BY name, "timestamp" HAVING count(*) >= 2
"""

LATEST_PRICE_SQL = """
SELECT p.name, p.price, p."timestamp"
FROM price_store p JOIN (SELECT name, max("timestamp") AS m FROM price_store GROUP BY name) l
  ON p.name = l.name AND p."timestamp" = l.m
"""

PRICE_AS_OF_SQL = """
WITH b AS (SELECT * FROM price_store WHERE "timestamp" <= TIMESTAMPTZ '2024-03-01 00:00:00+00')
SELECT b.name, b.price, b."timestamp"
FROM b JOIN (SELECT name, max("timestamp") AS m FROM b GROUP BY name) l ON b.name = l.name AND b."timestamp" = l.m
"""

PRICE_HISTORY_LOOKUP_SQL = """
SELECT price, "timestamp", row_number() OVER (ORDER BY "timestamp", price) AS pos
FROM price_store
WHERE name = 'bitcoin' AND "timestamp" >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2024-02-02 00:00:00+00'
"""

STALE_NAMES_SQL = """
WITH l AS (SELECT name, max("timestamp") AS last_seen FROM price_store GROUP BY name),
     n AS (SELECT max("timestamp") AS now FROM price_store)
SELECT name, last_seen, (epoch_us(now) - epoch_us(last_seen)) / 1e6 AS stale_seconds
FROM l, n WHERE epoch_us(now) - epoch_us(last_seen) > 3600000000
"""

OHLC_1M_SQL = """
SELECT name, timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS minute,
       first(price ORDER BY "timestamp", price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY "timestamp", price) AS close, count(*) AS ticks
FROM price_store GROUP BY 1, 2
"""

DAILY_OHLC_SQL = """
SELECT *, CASE WHEN open <> 0 THEN close / open - 1 END AS change FROM (
  SELECT name, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         first(price ORDER BY "timestamp", price) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY "timestamp", price) AS close, count(*) AS ticks
  FROM price_store GROUP BY 1, 2)
"""

TOP_MOVERS_DAILY_SQL = """
WITH d AS (
  SELECT name, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         first(price ORDER BY "timestamp", price) AS open, last(price ORDER BY "timestamp", price) AS close
  FROM price_store GROUP BY 1, 2),
r AS (
  SELECT day, name, close / open - 1 AS change,
         row_number() OVER (PARTITION BY day ORDER BY abs(close / open - 1) DESC, encode(name)) AS rank
  FROM d WHERE open <> 0)
SELECT day, CAST(rank AS INTEGER) AS rank, name, change FROM r WHERE rank <= 10
"""

PRICE_SPIKE_TICKS_SQL = """
WITH s AS (
  SELECT name, price, "timestamp",
         lag(price) OVER w AS prev_price, lag("timestamp") OVER w AS prev_timestamp
  FROM price_store WINDOW w AS (PARTITION BY name ORDER BY "timestamp", price))
SELECT *, price / prev_price - 1 AS change FROM s
WHERE prev_price > 0 AND abs(price / prev_price - 1) > 0.10
"""

PRICE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT name, "timestamp" FROM price_store),
g AS (SELECT name, lag("timestamp") OVER (PARTITION BY name ORDER BY "timestamp") AS gap_start,
             "timestamp" AS gap_end FROM t)
SELECT name, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 6 * 3600000000
"""

TICK_RETURNS_SQL = """
WITH s AS (
  SELECT name, price, "timestamp",
         lag(price) OVER w AS prev_price, lag("timestamp") OVER w AS prev_timestamp
  FROM price_store WINDOW w AS (PARTITION BY name ORDER BY "timestamp", price))
SELECT *, CASE WHEN price <> 0 AND prev_price <> 0 THEN ln(price / prev_price) END AS log_return
FROM s WHERE prev_timestamp IS NOT NULL
"""

REALIZED_VOLATILITY_HOURLY_SQL = """
WITH s AS (
  SELECT name, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour, price,
         lag(price) OVER (PARTITION BY name ORDER BY "timestamp", price) AS prev,
         lag(timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))))
           OVER (PARTITION BY name ORDER BY "timestamp", price) AS prev_hour
  FROM price_store)
SELECT name, hour, count(*) AS returns, sqrt(sum(ln(price / prev) * ln(price / prev))) AS volatility
FROM s WHERE prev_hour = hour AND prev > 0 AND price > 0 GROUP BY name, hour
"""

MOVING_AVERAGE_20_SQL = """
SELECT name, price, "timestamp",
       CAST(count(*) OVER w AS INTEGER) AS window_rows, avg(price) OVER w AS sma
FROM price_store
WINDOW w AS (PARTITION BY name ORDER BY "timestamp", price ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

PRICE_CLUSTERED_ORDER_SQL = """
SELECT name, price, "timestamp", row_number() OVER (PARTITION BY name ORDER BY price, "timestamp") AS pos
FROM price_store
"""

MINUTE_CLOSE_PIVOT_SQL = """
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS minute,
       last(price ORDER BY "timestamp", price) FILTER (WHERE name = 'bitcoin') AS bitcoin,
       last(price ORDER BY "timestamp", price) FILTER (WHERE name = 'ethereum') AS ethereum,
       last(price ORDER BY "timestamp", price) FILTER (WHERE name = 'monero') AS monero,
       last(price ORDER BY "timestamp", price) FILTER (WHERE name = 'litecoin') AS litecoin,
       last(price ORDER BY "timestamp", price) FILTER (WHERE name = 'dogecoin') AS dogecoin,
       last(price ORDER BY "timestamp", price) FILTER (WHERE name = 'xrp') AS xrp
FROM price_store
WHERE name IN ('bitcoin', 'ethereum', 'monero', 'litecoin', 'dogecoin', 'xrp')
GROUP BY 1
"""

MINUTE_GRID_FILL_SQL = """
WITH names(name) AS (VALUES ('bitcoin'), ('ethereum'), ('monero'), ('litecoin'), ('dogecoin'), ('xrp')),
minutes AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-07 23:59:00',
                                INTERVAL 1 MINUTE)) AS m),
grid AS (SELECT name, m FROM names, minutes),
p AS (SELECT name, timezone('UTC', "timestamp") AS t, max(price) AS price FROM price_store
      WHERE name IN (SELECT name FROM names) GROUP BY 1, 2),
obs AS (SELECT DISTINCT name, date_trunc('minute', t) AS m FROM p)
SELECT g.name, timezone('UTC', g.m) AS minute, a.price, (o.m IS NOT NULL) AS observed
FROM grid g
ASOF LEFT JOIN p a ON g.name = a.name AND g.m + INTERVAL 1 MINUTE > a.t
LEFT JOIN obs o ON g.name = o.name AND g.m = o.m
"""

ASOF_STOCK_CRYPTO_SQL = """
WITH a AS (SELECT "timestamp", price FROM price_store WHERE name = 'AAPL'),
b AS (SELECT "timestamp" AS btc_timestamp, max(price) AS btc_price FROM price_store
      WHERE name = 'bitcoin' GROUP BY 1)
SELECT a."timestamp", a.price, b.btc_timestamp, b.btc_price
FROM a ASOF LEFT JOIN b ON a."timestamp" >= b.btc_timestamp
"""

CROSS_ASSET_CORRELATION_SQL = """
WITH c AS (
  SELECT name, date_trunc('hour', timezone('UTC', "timestamp")) AS h, last(price ORDER BY "timestamp", price) AS close
  FROM price_store WHERE name IN ('bitcoin', 'ethereum', 'monero', 'litecoin', 'dogecoin', 'xrp') GROUP BY 1, 2),
r AS (
  SELECT c.name, c.h, ln(c.close / p.close) AS ret FROM c JOIN c p ON c.name = p.name AND p.h = c.h - INTERVAL 1 HOUR
  WHERE c.close > 0 AND p.close > 0),
names AS (SELECT unnest(['bitcoin', 'ethereum', 'monero', 'litecoin', 'dogecoin', 'xrp']) AS name)
SELECT x.name AS asset_a, y.name AS asset_b, count(b.ret) AS n,
       CASE WHEN count(b.ret) >= 3 AND var_pop(a.ret) FILTER (b.ret IS NOT NULL) > 0 AND var_pop(b.ret) > 0 THEN corr(a.ret, b.ret) END AS corr
FROM names x JOIN names y ON encode(x.name) < encode(y.name)
LEFT JOIN r a ON a.name = x.name LEFT JOIN r b ON b.name = y.name AND b.h = a.h
GROUP BY 1, 2
"""

PRICE_TABLE_COMPACTION_SQL = """
SELECT name, price, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM price_store
"""

FRAGMENTED_DAYS_SQL = """
SELECT CAST(regexp_extract(path, '^day=([0-9-]{10})/', 1) AS DATE) AS day, count(*) AS files, sum(bytes) AS bytes
FROM (SELECT DISTINCT path, bytes FROM price_files)
WHERE regexp_full_match(path, 'day=[0-9]{4}-[0-9]{2}-[0-9]{2}/[^_./][^/]*')
GROUP BY 1 HAVING count(*) > 10
"""

TIME_WEIGHTED_PRICE_SQL = """
WITH r AS (
  SELECT name, price, epoch_us("timestamp") AS t,
         lead(epoch_us("timestamp"), 1, epoch_us(TIMESTAMPTZ '2024-02-12 00:00:00+00')) OVER (PARTITION BY name ORDER BY "timestamp", price) AS until
  FROM (SELECT DISTINCT * FROM price_store)
  WHERE "timestamp" >= TIMESTAMPTZ '2024-02-05 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-02-12 00:00:00+00')
SELECT name, count(*) AS ticks, sum(until - t) / 1e6 AS seconds, sum(price * (until - t)) / sum(until - t) AS twap
FROM r GROUP BY name
"""

MAX_DRAWDOWN_SQL = """
WITH p AS (
  SELECT name, price, "timestamp", max(price) OVER (PARTITION BY name ORDER BY "timestamp", price) AS peak
  FROM (SELECT DISTINCT * FROM price_store) WHERE price > 0 AND isfinite(price)),
worst AS (
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY name ORDER BY price / peak, "timestamp", price) = 1)
SELECT w.name, 1 - w.price / w.peak AS drawdown, w.peak AS peak_price, min(p."timestamp") AS peak_time,
       w.price AS trough_price, w."timestamp" AS trough_time
FROM worst w JOIN p ON p.name = w.name AND p.price = w.peak AND p."timestamp" <= w."timestamp"
GROUP BY w.name, w.price, w.peak, w."timestamp"
"""

BITCOIN_BETA_SQL = """
WITH c AS (
  SELECT name, date_trunc('hour', timezone('UTC', "timestamp")) AS h, last(price ORDER BY "timestamp", price) AS close
  FROM price_store GROUP BY 1, 2),
r AS (
  SELECT c.name, c.h, ln(c.close / p.close) AS ret FROM c JOIN c p ON c.name = p.name AND p.h = c.h - INTERVAL 1 HOUR
  WHERE c.close > 0 AND p.close > 0 AND isfinite(c.close) AND isfinite(p.close))
SELECT a.name, count(*) AS n,
       CASE WHEN count(*) >= 3 AND min(b.ret) < max(b.ret) THEN regr_slope(a.ret, b.ret) END AS beta,
       CASE WHEN count(*) >= 3 AND min(b.ret) < max(b.ret) AND min(a.ret) < max(a.ret) THEN pow(corr(a.ret, b.ret), 2) END AS r2
FROM r a JOIN r b ON a.h = b.h AND b.name = 'bitcoin' WHERE a.name != 'bitcoin' GROUP BY a.name
"""

PRICE_TABLE_THINNING_SQL = """
WITH p AS (
  SELECT DISTINCT name, price, "timestamp", timezone('UTC', "timestamp") AS t,
         date_trunc('day', timezone('UTC', (SELECT max("timestamp") FROM price_store))) - INTERVAL 30 DAY AS cutoff FROM price_store)
SELECT name, price, "timestamp" FROM p WHERE t >= cutoff
UNION ALL
SELECT name, price, "timestamp" FROM (
  SELECT * FROM p WHERE t < cutoff
  QUALIFY row_number() OVER (PARTITION BY name, date_trunc('hour', t) ORDER BY t DESC, price DESC) = 1)
"""
