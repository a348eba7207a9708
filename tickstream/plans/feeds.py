"""Jobs of the producers and over the landed frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import frames as FR
from tickstream.operators import quotes, stock
from tickstream.operators import log as L
from tickstream.plans.common import fresh_table, work_folder, write_beside
from tickstream.session import prepare
from tickstream.sources import read_feed_frames
from tickstream.sources.publish import publish_to_folder
from tickstream.sources.tables import frames_stream, spread
from tickstream.sources.topic import ENVELOPE, topic_stream
from tickstream.streaming import audit


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_feed_frames(spark, tables_dir)


def heartbeat_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.heartbeat_lines(_frames(spark, tables_dir))


def duplicate_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.duplicate_frames(_frames(spark, tables_dir))


def feed_frame_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.frame_summary(_frames(spark, tables_dir))


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.feed_outages(_frames(spark, tables_dir), 300.0)


def market_closed_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.market_closed_periods(_frames(spark, tables_dir), 300.0)


def unsubscribed_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.unsubscribed_assets(_frames(spark, tables_dir))


def crypto_frames_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stamped crypto messages to a log folder and return them (received_at, message)."""
    root = work_folder(spark, "crypto-publish")
    messages = FR.crypto_messages(_frames(spark, tables_dir))
    appended = publish_to_folder(spark, messages, f"{root}/topic")
    write_beside(L.receipts(appended), root, "receipts")
    return messages


def stock_frames_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish stamped stock messages, encoded twice, to a log folder; return them decoded once."""
    root = work_folder(spark, "stock-publish")
    frames = _frames(spark, tables_dir)
    messages = FR.stock_messages(frames)
    appended = publish_to_folder(spark, messages.withColumn("wire", FR.encode_twice(F.col("message"))),
                                 f"{root}/topic", encoded="wire")
    write_beside(L.receipts(appended), root, "receipts")
    write_beside(FR.heartbeat_lines(frames), root, "market_closed")
    return messages


def feeds_to_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds through stamping and one shared log, then the consumer into an empty price table."""
    root = work_folder(spark, "feeds-to-prices")
    frames = _frames(spark, tables_dir)
    log_dir = f"{root}/topic"
    publish_to_folder(spark, FR.crypto_messages(frames), log_dir)
    wire = FR.stock_messages(frames).withColumn("wire", FR.encode_twice(F.col("message")))
    publish_to_folder(spark, wire, log_dir, encoded="wire")
    log = spread(spark.read.schema(ENVELOPE).parquet(log_dir))
    decoded = quotes.decode_records(quotes.read_records(log))
    crypto_keys = quotes.stored_keys(decoded)
    stock_keys = stock.stock_keys(stock.trade_prints(stock.stock_messages(decoded), keep=()), ["AAPL"])
    table = fresh_table(spark, root, "prices")
    table.insert_if_absent(crypto_keys.unionByName(stock_keys))
    return table.read()


def delivery_audit(spark: SparkSession, frames_path: str, topic_path: str) -> DataFrame:
    """Every landed frame that should be in the log, with the number of its records there and whether it is lost."""
    root = work_folder(spark, "delivery-audit")
    running = [audit.start_expected(frames_stream(spark, frames_path), f"{root}/state", f"{root}/expected", available_now=True),
               audit.start_delivered(topic_stream(spark, topic_path), f"{root}/state", f"{root}/delivered", available_now=True)]
    for query in running:
        query.awaitTermination()
    return audit.deliveries(spark, f"{root}/state")
