"""DuckDB statements of what the frame jobs return, over a view ``feed_frames``."""

HEARTBEAT_LOG_SQL = """
SELECT received_at,
       'Stock market is currently closed. Current UTC time: '
         || strftime(timezone('UTC', received_at), '%Y-%m-%d, %H:%M:%S') AS line
FROM feed_frames WHERE feed = 'stock' AND frame = '{"type":"ping"}'
"""

DUPLICATE_FRAMES_SQL = """
SELECT feed, frame, received_at, count(*) AS copies FROM feed_frames
GROUP BY feed, frame, received_at HAVING count(*) >= 2
"""

FEED_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT feed, received_at FROM feed_frames),
g AS (SELECT feed, lag(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS gap_start,
             received_at AS gap_end FROM t)
SELECT feed, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 300000000
"""

MARKET_CLOSED_PERIODS_SQL = """
WITH t AS (SELECT DISTINCT received_at FROM feed_frames WHERE feed = 'stock' AND frame = '{"type":"ping"}'),
s AS (SELECT received_at,
             CASE WHEN lag(received_at) OVER (ORDER BY received_at) IS NULL
                    OR epoch_us(received_at) - epoch_us(lag(received_at) OVER (ORDER BY received_at)) > 300000000
                  THEN 1 ELSE 0 END AS start
      FROM t),
p AS (SELECT received_at, sum(start) OVER (ORDER BY received_at) AS period FROM s)
SELECT min(received_at) AS period_start, max(received_at) AS period_end, count(*) AS heartbeats
FROM p GROUP BY period
"""
