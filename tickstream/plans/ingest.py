"""Jobs of the consumer: log to price table, the tick stream, quarantines and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.sql import register_sql
from tickstream.operators import analytics, quotes, stock
from tickstream.operators.frames import feed_outages, ticks_in_outages
from tickstream.operators.log import offset_bucket
from tickstream.operators.sequence import max_before
from tickstream.plans.common import table_from_store, work_folder, write_beside
from tickstream.session import prepare
from tickstream.sources import dealt, read_feed_frames, read_price_store, read_topic, table_path, topic_stream
from tickstream.streaming.ingest import finish, market_keys, market_ticks, start_market_ingest, start_price_ingest, start_stock_ingest


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return quotes.decode_records(quotes.read_records(read_topic(spark, tables_dir)))


def price_stream_ingest(spark: SparkSession, tables_dir: str, starting_offsets: str = "earliest",
                        max_records_per_trigger: int | None = None) -> DataFrame:
    """Stream the log from ``starting_offsets`` into the price table; return the table.

    ``max_records_per_trigger`` bounds the records of a micro-batch.
    """
    root = work_folder(spark, "price-stream-ingest")
    table = table_from_store(spark, tables_dir, root)
    source = topic_stream(spark, table_path(tables_dir, "market_topic"), starting_offsets=starting_offsets,
                          checkpoint=f"{root}/checkpoint", max_records_per_trigger=max_records_per_trigger)
    finish(start_price_ingest(source, table, f"{root}/checkpoint", available_now=max_records_per_trigger is None))
    return table.read()


def stock_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream AAPL trades of the twice-encoded stock messages into the price table; return the table."""
    root = work_folder(spark, "stock-stream-ingest")
    table = table_from_store(spark, tables_dir, root)
    source = topic_stream(spark, table_path(tables_dir, "market_topic"), starting_offsets="earliest")
    start_stock_ingest(source, table, f"{root}/checkpoint", available_now=True).awaitTermination()
    return table.read()


def market_stream_ingest(spark: SparkSession, tables_dir: str, starting_offsets: str = "earliest",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log once for both feeds, crypto quotes and AAPL trades, into the price table; return the table."""
    root = work_folder(spark, "market-stream-ingest")
    table = table_from_store(spark, tables_dir, root)
    source = topic_stream(spark, table_path(tables_dir, "market_topic"), starting_offsets=starting_offsets,
                          max_files_per_trigger=max_files_per_trigger, checkpoint=f"{root}/checkpoint")
    start_market_ingest(source, table, f"{root}/checkpoint", available_now=True).awaitTermination()
    return table.read()


def replay_from_time(spark: SparkSession, tables_dir: str,
                     since: dt.datetime = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Read the log again from each partition's first record created at ``since`` or later; return the rows added.

    Only the start offsets are broadcast, one row for each partition of the topic.
    """
    table = table_from_store(spark, tables_dir, work_folder(spark, "replay"))
    records = quotes.read_records(read_topic(spark, tables_dir))
    starts = records.where(F.col("timestamp") >= F.lit(since)).groupBy("partition").agg(F.min("offset").alias("start"))
    replayed = records.join(F.broadcast(starts), "partition").where(F.col("offset") >= F.col("start")).drop("start")
    return table.insert_if_absent(market_keys(replayed), return_added=True)


def price_batch_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole log as one batch into the existing table; return the rows it added."""
    root = work_folder(spark, "price-batch-backfill")
    table = table_from_store(spark, tables_dir, root)
    keys = quotes.stored_keys(_decoded(spark, tables_dir))
    return table.insert_if_absent(keys, return_added=True)


def topic_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick of every well-formed quote record, price still as text."""
    t = quotes.tick_texts(quotes.quote_ticks(_decoded(spark, tables_dir)))
    return t.select("partition", "offset", "name", F.col("price_text").alias("price"), F.col("quote_time").alias("timestamp"))


def parse_event_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL function ``parse_event`` applied to every record of the log."""
    prepare(spark)
    register_sql(spark)
    records = quotes.read_records(read_topic(spark, tables_dir)).withColumn("text", quotes.decode_text(F.col("value")))
    return records.selectExpr("topic", "partition", "offset", "parse_event(text) AS prices")


def malformed_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records rejected as a whole, with the first reason, written to a quarantine table."""
    root = work_folder(spark, "message-quarantine")
    d = _decoded(spark, tables_dir)
    rows = quotes.where_computed(d, F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "reason", "value")
    return write_beside(rows, root, "quarantine_messages")


def rejected_tick_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks of accepted quotes whose price cannot be stored, with the reason."""
    root = work_folder(spark, "tick-quarantine")
    t = quotes.conform_ticks(quotes.tick_texts(quotes.quote_ticks(_decoded(spark, tables_dir))))
    rows = quotes.where_computed(t.select(
        "partition", "offset", "name", F.col("price_text").alias("price"), F.col("quote_time").alias("timestamp"),
        F.col("reject").alias("reason")), F.col("reason").isNotNull())
    return write_beside(rows, root, "quarantine_ticks")


def key_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys reached by two or more ticks of the log, and how the ticks differ.

    Nearly all ticks differ, so a task that reads the log holds about all of its ticks until it passes them on.
    """
    prepare(spark)
    records = quotes.read_records(dealt(read_topic(spark, tables_dir)))
    t = quotes.conform_ticks(quotes.tick_texts(quotes.quote_ticks(quotes.decode_records(records))))
    t = quotes.where_computed(t.select("name", "price", "timestamp", "partition", "offset", "price_text", "quote_time"),
                              F.col("price").isNotNull())
    g = t.groupBy("name", "price", "timestamp").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.countDistinct("partition", "offset").alias("records"),
        F.countDistinct("price_text").alias("texts"),
        F.countDistinct("quote_time").alias("micros"))
    return g.where(F.col("ticks") >= 2)


def late_ticks(spark: SparkSession, tables_dir: str, hours: int = 1) -> DataFrame:
    """Conformed ticks stamped more than ``hours`` before a quote already seen in their partition.

    Lateness is judged on times and offsets alone; only the late records' prices are moved and decoded.
    """
    records = quotes.read_records(read_topic(spark, tables_dir))
    times = quotes.where_computed(_decoded(spark, tables_dir).select("partition", "offset", "quote_time", F.col("assets").isNotNull().alias("accepted")),
                                  F.col("accepted")).drop("accepted").checkpoint()
    times = max_before(times, ["partition"], ["offset"], offset_bucket(), "quote_time", "prior")
    gap = F.unix_micros("prior") - F.unix_micros("quote_time")
    late = times.where(gap > F.lit(hours * 3_600_000_000)).select(
        "partition", "offset", F.floor(gap / F.lit(1000)).cast("long").alias("lateness_ms"))
    late = quotes.decode_records(records.join(late, ["partition", "offset"]))
    t = quotes.conform_ticks(quotes.quote_ticks(late, keep=("partition", "offset", "lateness_ms")))
    t = t.select("partition", "offset", "name", F.col("quote_time").alias("timestamp"), "lateness_ms", "price")
    return quotes.where_computed(t, F.col("price").isNotNull()).drop("price")


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of create time: records, accepted quotes, ticks, rejects, keys and new keys."""
    prepare(spark)
    d = _decoded(spark, tables_dir).select(F.to_date("timestamp").alias("day"), "quote_time", F.col("assets").isNotNull().alias("accepted"),
                                           F.posexplode_outer("assets").alias("pos", "name", "value"))
    ticks = quotes.conform_ticks(d).select("day", F.coalesce(F.col("pos") == 0, F.lit(True)).alias("first"), "accepted",
                                           "name", "price", "timestamp").checkpoint()
    tick, good = F.col("name").isNotNull(), F.col("price").isNotNull()
    counts = ticks.groupBy("day").agg(
        F.count_if("first").alias("records"), F.count_if(F.col("first") & F.col("accepted")).alias("accepted"),
        F.count_if(tick).alias("ticks"), F.count_if(tick & ~good).alias("rejected"))
    store = read_price_store(spark, tables_dir).select("name", "price", "timestamp").distinct().withColumn("stored", F.lit(True))
    keys = ticks.where(tick & good).select("day", "name", "price", "timestamp").distinct().join(store, ["name", "price", "timestamp"], "left")
    keys = keys.groupBy("day").agg(F.count("*").alias("keys"), F.count_if(F.col("stored").isNull()).alias("new_keys"))
    return counts.join(keys, "day", "left").fillna(0, ["keys", "new_keys"]).select(
        "day", "records", "accepted", "ticks", "rejected", "keys", "new_keys")


def _trade_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.trade_prints(stock.stock_messages(_decoded(spark, tables_dir)))


def stock_trade_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid trade of every stock message, before any symbol filter."""
    return _trade_prints(spark, tables_dir)


def _first_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade prints of only the first copy (lowest partition, then offset) of each message value.

    The first copy per value is found with a partial aggregation and joined back on
    ``(value, partition, offset)``, so a value repeated very often is not gathered
    into one task. Messages that begin as an object are crypto quotes and are left out first.
    """
    records = quotes.read_records(read_topic(spark, tables_dir)).where(~F.col("value").cast("string").rlike(r"^\s*\{"))
    firsts = records.groupBy("value").agg(
        F.min(F.struct("partition", "offset")).alias("_first"))
    firsts = firsts.select("value", F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"))
    kept = records.join(firsts, ["value", "partition", "offset"], "left_semi")
    return stock.trade_prints(stock.stock_messages(quotes.decode_records(kept)))


def stock_symbol_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _first_copies(spark, tables_dir)
    return p.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"), F.min("timestamp").alias("first_seen"),
                                   F.max("timestamp").alias("last_seen"), F.min("price").alias("min_price"),
                                   F.max("price").alias("max_price"))


def stock_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _first_copies(spark, tables_dir)
    order = F.struct("timestamp", "partition", "offset", "pos", "price")
    return p.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.min(order)["price"].alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max(order)["price"].alias("close"), F.count(F.lit(1)).alias("trades"))


def outage_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks that the log holds for times when their feed landed no frame for over five minutes."""
    prepare(spark)
    ticks = market_ticks(quotes.read_records(read_topic(spark, tables_dir))).select("feed", "name", "price", F.col("quote_time").alias("timestamp"))
    return ticks_in_outages(ticks, feed_outages(read_feed_frames(spark, tables_dir), 300.0))


def _arrived_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored keys of the crypto quotes in the log, with the time ``arrived`` of the first record of each.

    A record arrived when the newest record of its partition up to it was created: create times alone may go back.
    """
    times = quotes.read_records(read_topic(spark, tables_dir)).select("partition", "offset", "timestamp").distinct()
    times = max_before(times, ["partition"], ["offset"], offset_bucket(), "timestamp", "prior")
    times = times.select("partition", "offset", F.greatest("timestamp", "prior").alias("arrived"))
    ticks = quotes.conform_ticks(quotes.quote_ticks(_decoded(spark, tables_dir)))
    ticks = quotes.where_computed(ticks.select("partition", "offset", "name", "price", "timestamp"), F.col("price").isNotNull())
    return ticks.join(times, ["partition", "offset"]).groupBy("name", "price", "timestamp").agg(F.min("arrived").alias("arrived"))


def prices_known_at(spark: SparkSession, tables_dir: str, moment: dt.datetime) -> DataFrame:
    """The stored keys that had arrived before ``moment``, whatever times they are stamped with."""
    return _arrived_keys(spark, tables_dir).where(F.col("arrived") < F.lit(moment)).drop("arrived")


def restated_daily_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name's daily close as known at the end of the day and as known now, and how many ticks came late."""
    return analytics.restated_closes(_arrived_keys(spark, tables_dir))
