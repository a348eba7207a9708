"""SQL surface: ``parse_event(text)`` as a SQL function.

``parse_event`` turns one message text into the JSON text of its tick list
``[{"name": ..., "price": ..., "timestamp": "yyyy-MM-dd HH:mm:ss.ffffff"}, ...]``
(keys in order of first occurrence, each with its last value, prices unchanged),
``[]`` for a message holding only a timestamp, and NULL for a malformed message.
It is defined as SQL functions over built-in expressions, so Catalyst can see
through it and no row is handed to Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickstream.functions.time import END_EPOCH_SECONDS, MIN_EPOCH_SECONDS

# Parse a text as exactly one JSON value (see tickstream.functions.json.strict_json).
_STRICT_JSON = """
CREATE OR REPLACE TEMPORARY FUNCTION tickstream_strict_json(s STRING) RETURNS VARIANT RETURN
  CASE WHEN try_variant_get(try_parse_json(concat('[', s, ']')), '$[1]', 'variant') IS NULL
        AND (instr(s, ']') = 0 OR try_parse_json(concat('{"":', s, '}')) IS NOT NULL)
       THEN try_variant_get(try_parse_json(concat('[', s, ']')), '$[0]', 'variant') END
"""

# The quote object of a message, or NULL unless it has a numeric in-range timestamp.
_QUOTE = f"""
CREATE OR REPLACE TEMPORARY FUNCTION tickstream_quote(v VARIANT) RETURNS MAP<STRING, VARIANT> RETURN
  CASE WHEN schema_of_variant(try_cast(v AS MAP<STRING, VARIANT>)['timestamp'])
            RLIKE '^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$'
        AND try_variant_get(try_cast(v AS MAP<STRING, VARIANT>)['timestamp'], '$', 'double') >= {MIN_EPOCH_SECONDS}
        AND try_variant_get(try_cast(v AS MAP<STRING, VARIANT>)['timestamp'], '$', 'double') < {END_EPOCH_SECONDS}
       THEN try_cast(v AS MAP<STRING, VARIANT>) END
"""

# Epoch seconds to the microsecond, rounded half-to-even, as text.
_STAMP = """
CREATE OR REPLACE TEMPORARY FUNCTION tickstream_stamp_text(t DOUBLE) RETURNS STRING RETURN
  date_format(timestamp_micros(
      CAST(IF(t >= 0, floor(t), ceil(t)) AS BIGINT) * 1000000
      + CAST(bround((t - IF(t >= 0, floor(t), ceil(t))) * 1e6, 0) AS BIGINT)),
    'yyyy-MM-dd HH:mm:ss.SSSSSS')
"""

# Tick list of a quote map; key order is taken from the text (first occurrence).
# Both sides are sorted by key and zipped, then put back in first-occurrence order,
# so no lambda has to look a key up in the map. A number beyond the range of doubles is written as 1e400
# or -1e400, because to_json would turn it into the string "Infinity" or "-Infinity".
_TICKS_JSON = """
CREATE OR REPLACE TEMPORARY FUNCTION tickstream_ticks_json(m MAP<STRING, VARIANT>, s STRING, stamp STRING)
RETURNS STRING RETURN
  replace(replace(to_json(transform(transform(
    array_sort(
      zip_with(
        array_sort(transform(
          filter(array_distinct(json_object_keys(s)), k -> k != 'timestamp'),
          (k, i) -> named_struct('key', k, 'pos', i))),
        array_sort(map_entries(map_filter(m, (k, v) -> k != 'timestamp')),
          (l, r) -> CASE WHEN l.key < r.key THEN -1 WHEN l.key > r.key THEN 1 ELSE 0 END),
        (o, e) -> named_struct('pos', o.pos, 'name', e.key, 'price', e.value)),
      (l, r) -> l.pos - r.pos),
    x -> named_struct('name', x.name, 'price', x.price, 'beyond',
      CASE WHEN schema_of_variant(x.price) = 'DOUBLE' THEN
        CASE try_variant_get(x.price, '$', 'double') WHEN double('Infinity') THEN 1 WHEN double('-Infinity') THEN -1 END END)),
    x -> named_struct('name', x.name, 'price', IF(x.beyond IS NULL, x.price, NULL), 'price beyond doubles', x.beyond, 'timestamp', stamp))),
    '"price beyond doubles":1', '"price":1e400'), '"price beyond doubles":-1', '"price":-1e400')
"""

_PARSE_EVENT = """
CREATE OR REPLACE TEMPORARY FUNCTION parse_event(s STRING) RETURNS STRING RETURN
  tickstream_event_json(tickstream_quote(tickstream_strict_json(s)), s)
"""

_EVENT_JSON = """
CREATE OR REPLACE TEMPORARY FUNCTION tickstream_event_json(m MAP<STRING, VARIANT>, s STRING) RETURNS STRING RETURN
  tickstream_ticks_json(m, s, tickstream_stamp_text(try_variant_get(m['timestamp'], '$', 'double')))
"""


def register_sql(spark: SparkSession) -> None:
    """Register ``parse_event`` (and its helpers) as temporary SQL functions."""
    for ddl in (_STRICT_JSON, _QUOTE, _STAMP, _TICKS_JSON, _EVENT_JSON, _PARSE_EVENT):
        spark.sql(ddl)
