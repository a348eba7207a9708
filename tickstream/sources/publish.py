"""Appending messages to the message log.

With a broker this is Spark's Kafka sink (``value`` bytes, no key). Where the log
is a folder of envelope files, publishing assigns each keyless message a
partition by hashing, numbers it after the partition's current last offset, and
appends the envelope rows in one write; the receipts are those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.sequence import hour_bucket, positions
from tickstream.session import exists
from tickstream.sources.topic import ENVELOPE


ENDS = "topic string, partition int, offset long"


def _current_ends(spark: SparkSession, topic_dir: str, topic: str) -> DataFrame | None:
    """The last offset of each partition, as earlier appends noted it; a log without notes is read once."""
    if not exists(spark, topic_dir):
        return None
    noted = exists(spark, f"{topic_dir}/_ends")
    existing = spark.read.schema(ENDS).parquet(f"{topic_dir}/_ends") if noted else spark.read.schema(ENVELOPE).parquet(topic_dir)
    return existing.where(F.col("topic") == topic).groupBy("partition").agg(F.max("offset").alias("_end"))


def envelope(messages: DataFrame, topic: str, partitions: int, ends: DataFrame | None = None,
             encoded: str = "message") -> DataFrame:
    """Envelope rows for ``messages`` (``received_at`` plus the text column ``encoded``)."""
    d = messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(encoded), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(encoded, "received_at"), F.lit(partitions)).cast("int").alias("partition"),
        F.date_trunc("millisecond", "received_at").alias("timestamp"),
        "received_at")
    d = positions(d, ["partition"], ["timestamp", "received_at", "value"], hour_bucket("timestamp"))
    if ends is not None:
        d = d.join(ends, "partition", "left")
        base = F.coalesce(F.col("_end") + 1, F.lit(0))
    else:
        base = F.lit(0)
    return d.select("key", "value", "topic", "partition", (base + F.col("pos") - 1).alias("offset"), "timestamp",
                    F.lit(0).alias("timestampType"),
                    F.lit(None).cast(ENVELOPE["headers"].dataType).alias("headers"))


def publish_to_folder(spark: SparkSession, messages: DataFrame, topic_dir: str, topic: str = "market_data",
                      partitions: int = 12, encoded: str = "message") -> DataFrame:
    """Append messages to a log folder of envelope Parquet files; return the appended envelope rows.

    The envelope is checkpointed (to ``spark.checkpoint.dir``) before it is
    appended: its offsets are numbered after the log's current end, so computing
    it again after the append would number differently. The returned rows are the
    receipts of this append.

    The new ends of the partitions are noted in the log's folder before the rows are written, so that the
    next append need not read the log. A failure in between leaves a gap in the offsets, never a repeated one.
    """
    ends = _current_ends(spark, topic_dir, topic)
    rows = envelope(messages, topic, partitions, ends, encoded).checkpoint(eager=True)
    last = rows.select("topic", "partition", "offset")
    if ends is not None:
        last = last.unionByName(ends.select(F.lit(topic).alias("topic"), "partition", F.col("_end").alias("offset")))
    last.groupBy("topic", "partition").agg(F.max("offset").alias("offset")).coalesce(1).write.mode("append").parquet(f"{topic_dir}/_ends")
    rows.write.mode("append").parquet(topic_dir)
    return rows


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = "market_data",
                     encoded: str = "message") -> None:
    """Append messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    (messages.select(F.encode(F.col(encoded), "UTF-8").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
