"""DuckDB statements of what the log jobs return, over a view ``market_topic``."""

DELIVERY_RECEIPTS_SQL = """
SELECT topic, "partition", "offset", "timestamp",
       'Successfully sent message to broker. topic: ' || topic || ', partition: ' || CAST("partition" AS VARCHAR)
       || ', message offset: ' || CAST("offset" AS VARCHAR) || ', timestamp: ' || CAST(epoch_ms("timestamp") AS VARCHAR)
       AS line
FROM market_topic
"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, value, count(*) AS copies, count(DISTINCT "partition") AS partitions,
       first("offset" ORDER BY "partition", "offset") AS first_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM market_topic WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
"""

TOPIC_PARTITION_SUMMARY_SQL = """
WITH p AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM market_topic)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       count(*) FILTER (WHERE "timestamp" < prior) AS out_of_order
FROM p GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM market_topic),
l AS (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" > prev + 1
"""

LATE_RECORDS_SQL = """
WITH p AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM market_topic)
SELECT topic, "partition", "offset", "timestamp", (epoch_us(prior) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM p WHERE epoch_us(prior) - epoch_us("timestamp") > 60000000
"""
