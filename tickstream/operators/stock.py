"""The repaired stock path.

The stock client stamps each trade frame with epoch *milliseconds* and then
JSON-encodes the message twice, so the log holds a JSON string whose content is
the object. Unwrapping once gives ``{"type": "trade", "trades": [...],
"timestamp": M}``; each element of ``trades`` with a string ``symbol`` and a
numeric (or decimal-literal string) ``price`` is one trade print at M / 1000
seconds, rounded half-even to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.json import as_object, unwrap_json, with_kind, wrap_json
from tickstream.functions.prices import with_price
from tickstream.operators.quotes import where_computed
from tickstream.functions.time import cut_to_millis, epoch_in_range, epoch_to_timestamp


def unwrap_stock(decoded: DataFrame) -> DataFrame:
    """Add ``inner`` (map of an object) for records whose value is a JSON string holding one object.

    Expects the columns of :func:`tickstream.operators.quotes.decode_records`.
    """
    d = decoded.withColumn("_inner_text", F.when(F.col("kind") == "string", F.variant_get("parsed", "$", "string")))
    d = d.withColumn("_inner_w", wrap_json(F.col("_inner_text")))
    d = d.withColumn("_inner_v", unwrap_json(F.col("_inner_w"), F.col("_inner_text")))
    return d.withColumn("inner", as_object(F.col("_inner_v"))).drop("_inner_text", "_inner_w", "_inner_v")


def stock_messages(decoded: DataFrame) -> DataFrame:
    """Stock trade messages with their trade list and time.

    Adds ``trades`` (``array<variant>``, NULL unless the record is a valid trade
    message) and ``trade_time``. A valid message has ``"type": "trade"``, an array
    ``trades`` and a numeric ``timestamp`` M with M / 1000 seconds in range.
    """
    d = unwrap_stock(decoded)
    d = d.withColumn("_type", F.col("inner").getItem("type")).withColumn("_ts", F.col("inner").getItem("timestamp"))
    d = with_kind(with_kind(d, "_type", "_type_kind"), "_ts", "_ts_kind")
    is_trade = (F.col("_type_kind") == "string") & (F.variant_get("_type", "$", "string") == "trade")
    millis = F.when(F.col("_ts_kind") == "number", F.try_variant_get("_ts", "$", "double"))
    d = d.withColumn("_seconds", millis / F.lit(1000.0))
    trades = F.col("inner").getItem("trades").try_cast("array<variant>")
    ok = is_trade & trades.isNotNull() & F.coalesce(epoch_in_range(F.col("_seconds")), F.lit(False))
    d = d.withColumn("trades", F.when(ok, trades))
    d = d.withColumn("trade_time", F.when(F.col("trades").isNotNull(), epoch_to_timestamp(F.col("_seconds"))))
    return d.drop("inner", "_type", "_ts", "_type_kind", "_ts_kind", "_seconds")


def trade_prints(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per valid trade element: ``pos``, ``symbol``, ``price`` (finite double), ``timestamp``."""
    cols = [F.col(c) for c in keep]
    t = messages.select(*cols, "trade_time", F.posexplode_outer("trades").alias("pos", "element"))
    t = t.where(F.col("pos").isNotNull())
    t = t.withColumn("el", F.col("element").try_cast("map<string,variant>"))
    t = t.withColumn("_sym", F.col("el").getItem("symbol")).withColumn("_price", F.col("el").getItem("price"))
    t = with_kind(with_kind(t, "_sym", "_sym_kind"), "_price", "_price_kind")
    t = t.withColumn("symbol", F.when(F.col("_sym_kind") == "string", F.variant_get("_sym", "$", "string")))
    t = with_price(t, "_price", "_price_kind", "price")
    t = t.select(*cols, F.col("pos").cast("int").alias("pos"), "symbol", "price", F.col("trade_time").alias("timestamp"))
    return where_computed(t, F.col("symbol").isNotNull() & F.col("price").isNotNull())


def stock_keys(prints: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Trade prints as price-table keys, optionally only for the subscribed symbols."""
    p = prints if symbols is None else prints.where(F.col("symbol").isin(symbols))
    return p.select(F.col("symbol").alias("name"), "price", cut_to_millis(F.col("timestamp")).alias("timestamp"))
