"""Proof of delivery: which landed frames reached the message log.

Frames and log are two streams that neither wait for each other nor come in order: frames land hours
late, and so do records. A join of the streams would have to give up on a frame at some point, so each
stream instead keeps what it has seen, once per batch, and the report joins both whenever it is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators import frames as FR
from tickstream.operators.quotes import decode_text
from tickstream.sources.tables import spread
from tickstream.streaming.state import BatchOutputs

EXPECTED = "feed string, frame string, received_at timestamp, message binary"
DELIVERED = "feed string, message binary, records long"


def parsed_digest(parsed: Column) -> Column:
    """A digest of a parsed JSON value, which the order of keys and white space do not change."""
    return F.unhex(F.sha2(F.to_json(parsed), 256))


def _each_batch(source: DataFrame, keep, outputs: BatchOutputs, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = source.writeStream.foreachBatch(lambda batch, number: outputs.write(keep(spread(batch)), number)).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_expected(frames: DataFrame, state_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Note the message that each frame of a frame stream should have in the log; heartbeats and broken frames have none."""

    def keep(batch: DataFrame) -> DataFrame:
        columns = ("feed", "frame")
        messages = FR.crypto_messages(batch, keep=columns).unionByName(FR.stock_messages(batch, keep=columns))
        return messages.select("feed", "frame", "received_at", parsed_digest(F.try_parse_json("message")).alias("message"))

    return _each_batch(frames, keep, BatchOutputs(frames.sparkSession, f"{state_dir}/expected", "batch"), checkpoint, available_now)


def start_delivered(records: DataFrame, state_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Count the records of each message of a log stream; stock messages are those encoded twice."""

    def keep(batch: DataFrame) -> DataFrame:
        parsed = batch.select(F.try_parse_json(decode_text(F.col("value"))).alias("parsed"))
        inner = parsed.select("parsed", F.when(F.schema_of_variant("parsed") == "STRING", F.variant_get("parsed", "$", "string")).alias("inner"))
        message = F.when(F.col("inner").isNull(), F.col("parsed")).otherwise(F.try_parse_json("inner"))
        seen = inner.select(F.when(F.col("inner").isNull(), "crypto").otherwise("stock").alias("feed"), parsed_digest(message).alias("message"))
        return seen.where("message is not null").groupBy("feed", "message").agg(F.count("*").alias("records"))

    return _each_batch(records, keep, BatchOutputs(records.sparkSession, f"{state_dir}/delivered", "batch"), checkpoint, available_now)


def deliveries(spark: SparkSession, state_dir: str) -> DataFrame:
    """``feed, frame, received_at, records, lost`` of each distinct frame seen so far that should be in the log."""
    expected = BatchOutputs(spark, f"{state_dir}/expected", "batch").read_all(EXPECTED).dropDuplicates(["feed", "received_at", "frame"])
    delivered = BatchOutputs(spark, f"{state_dir}/delivered", "batch").read_all(DELIVERED).groupBy("feed", "message").agg(F.sum("records").alias("records"))
    found = expected.join(delivered, ["feed", "message"], "left")
    return found.select("feed", "frame", "received_at", F.coalesce("records", F.lit(0)).alias("records"), F.col("records").isNull().alias("lost"))
