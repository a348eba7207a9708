"""The consumer's read of the message log: records to quotes to ticks.

A record is a crypto *quote* when its value is valid UTF-8 holding exactly one
JSON object with a numeric, in-range ``"timestamp"`` (exact case) in epoch
seconds. Every other key of a quote is a tick: the key is the asset name (case,
spaces and Unicode kept) and the value its price, all sharing the quote's time.
This is an unpivot of an object whose keys are unknown in advance, done with a
map cast and ``explode``, so no row leaves the JVM.

Records that fail are rejected as a whole with the first reason that applies, in
this order: null_value, invalid_utf8, not_json, json_string, not_object,
no_timestamp, bad_timestamp, no_assets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.json import as_object, unwrap_json, value_text, with_json_kind, with_kind, wrap_json
from tickstream.functions.prices import with_price
from tickstream.functions.time import cut_to_millis, epoch_in_range, epoch_to_timestamp

TOPIC = "market_data"
TIMESTAMP_KEY = "timestamp"


def decode_text(value: Column) -> Column:
    """Binary message value to text; NULL when the bytes are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def read_records(topic_df: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Envelope rows of one topic (the filter reaches the Parquet scan)."""
    return topic_df.where(F.col("topic") == topic)


def decode_records(records: DataFrame) -> DataFrame:
    """Add the decoded message and the outcome of the quote rules to each record.

    Added columns: ``text``, ``parsed`` (VARIANT), ``kind`` (JSON kind of the
    top-level value), ``quote_time`` (the quote's instant, rounded half-even to the
    microsecond), ``assets`` (map of name to VARIANT price, NULL unless the record
    is an accepted quote) and ``reason`` (why the record gives no tick, or NULL).
    """
    d = records.withColumn("text", decode_text(F.col("value")))
    d = d.withColumn("wrapped", wrap_json(F.col("text")))
    d = d.withColumn("parsed", unwrap_json(F.col("wrapped"), F.col("text"))).drop("wrapped")
    d = d.withColumn("obj", as_object(F.col("parsed")))
    d = with_json_kind(d, "parsed", "obj", "kind")
    d = d.withColumn("ts_value", F.col("obj").getItem(TIMESTAMP_KEY))
    d = with_kind(d, "ts_value", "ts_kind")
    d = d.withColumn(
        "epoch", F.when(F.col("ts_kind") == "number", F.try_variant_get("ts_value", "$", "double"))
    )
    d = d.withColumn("ts_ok", F.coalesce(epoch_in_range(F.col("epoch")), F.lit(False)))
    d = d.withColumn(
        "assets",
        F.when(F.col("ts_ok"), F.map_filter("obj", lambda k, v: k != F.lit(TIMESTAMP_KEY))),
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("text").isNull(), F.lit("invalid_utf8"))
        .when(F.col("parsed").isNull(), F.lit("not_json"))
        .when(F.col("kind") == "string", F.lit("json_string"))
        .when(F.col("kind") != "object", F.lit("not_object"))
        .when(F.col("ts_value").isNull(), F.lit("no_timestamp"))
        .when(~F.col("ts_ok"), F.lit("bad_timestamp"))
        .when(F.size("assets") == 0, F.lit("no_assets"))
    )
    d = d.withColumn("reason", reason)
    d = d.withColumn("quote_time", F.when(F.col("ts_ok"), epoch_to_timestamp(F.col("epoch"))))
    return d.drop("obj", "ts_value", "ts_kind", "epoch")


def where_computed(df: DataFrame, cond: Column) -> DataFrame:
    """Keep rows where ``cond`` holds, evaluated after the columns it reads.

    A plain ``where`` on a column derived from the JSON parse is pushed below the
    projection that computes it, so the parse would run twice. Packing the row into
    a one-element array and exploding it with ``explode_outer`` (which Catalyst
    does not derive filters from) keeps the test above the projection.
    """
    packed = F.when(cond, F.array(F.struct(*[F.col(c) for c in df.columns])))
    return df.select(F.explode_outer(packed).alias("_row")).where(F.col("_row").isNotNull()).select("_row.*")


def is_quote(decoded: DataFrame) -> Column:
    """Record passes the quote rules (it may still hold no asset)."""
    return F.col("assets").isNotNull()


def quote_ticks(decoded: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per tick of each accepted quote: ``name``, ``value`` (VARIANT), ``quote_time``.

    Rejected records have a NULL map. ``explode_outer`` is used and its empty rows
    removed afterwards, because for a plain ``explode`` Catalyst derives a
    ``size(assets) > 0`` filter and pushes it below the parse, running it twice.
    """
    cols = [F.col(c) for c in keep]
    t = decoded.select(*cols, F.col("quote_time"), F.explode_outer("assets").alias("name", "value"))
    return t.where(F.col("name").isNotNull())


def tick_texts(ticks: DataFrame) -> DataFrame:
    """Ticks with the price as text and its JSON kind, as the consumer's tick stream has it."""
    t = with_kind(ticks, "value", "value_kind")
    return t.withColumn("price_text", value_text(F.col("value"), F.col("value_kind")))


def conform_ticks(ticks: DataFrame) -> DataFrame:
    """Add ``price`` (finite double or NULL), ``reject`` reason and the stored ``timestamp``."""
    t = ticks if "value_kind" in ticks.columns else with_kind(ticks, "value", "value_kind")
    t = with_price(t, "value", "value_kind", "price", "reject")
    return t.withColumn("timestamp", cut_to_millis(F.col("quote_time")))


def stored_keys(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conformed ticks as price-table keys ``(name, price, timestamp)``, after the columns ``keep``; rejected prices dropped.

    The price filter goes through :func:`where_computed`, so the conversion is not
    repeated inside a filter pushed below it.
    """
    t = conform_ticks(quote_ticks(decoded, keep=keep))
    return where_computed(t.select(*keep, "name", "price", "timestamp"), F.col("price").isNotNull())


def topic_quote_keys(topic_df: DataFrame, topic: str = TOPIC) -> DataFrame:
    """All storable keys of a topic's crypto quotes, duplicates kept."""
    return stored_keys(decode_records(read_records(topic_df, topic)))
