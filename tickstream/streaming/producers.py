"""Continuous producers: landed frames to the message log.

Each micro-batch of frames is stamped with its receipt times and appended to the
log folder; heartbeats are diverted to a market-closed report beside it. Receipt
time comes from the data, so a batch replayed after a failure produces the same
messages. Appending is at-least-once (a batch that fails after its append is
published again); the consumer's keyed insert absorbs the copies, as it does for
the broker's redeliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators import frames as FR
from tickstream.sources.publish import publish_to_folder
from tickstream.streaming.state import BatchOutputs


def heartbeat_report(spark, report_dir: str) -> DataFrame:
    """The market-closed lines reported so far, one committed attempt per batch."""
    return BatchOutputs(spark, report_dir, "batch").read_all("received_at timestamp, line string")


def start_frame_publisher(frames: DataFrame, log_dir: str, report_dir: str, checkpoint: str,
                          available_now: bool = False, topic: str = "market_data") -> StreamingQuery:
    """Publish crypto and stock frames of a frame stream to ``log_dir``; report heartbeats to ``report_dir``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        crypto = FR.crypto_messages(batch)
        stock = FR.stock_messages(batch).withColumn("message", FR.encode_twice(F.col("message")))
        publish_to_folder(spark, crypto.unionByName(stock), log_dir, topic)
        BatchOutputs(spark, report_dir, "batch").write(FR.heartbeat_lines(batch), batch_id)

    w = frames.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
