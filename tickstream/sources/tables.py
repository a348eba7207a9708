"""Batch readers for the three raw tables, each a Parquet dataset in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.sources.topic import exact_glob


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has cores.

    JSON parsing dominates the cost of reading frames and messages; a table stored
    as a single row group would otherwise be parsed by one task. A log of many
    files already arrives in many partitions and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def dealt(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Spread a scan so that a task gets about ``rows`` rows, for work that keeps much of them in memory."""
    tasks = -(-df.count() // rows)
    return df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df


def read_feed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feed, frame, received_at``: websocket frames as they landed."""
    return spread(spark.read.parquet(table_path(tables_dir, "feed_frames")))


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log in Spark's Kafka envelope schema."""
    return spread(spark.read.parquet(table_path(tables_dir, "market_topic")))


def read_price_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``name, price, timestamp``: the price table as it stands."""
    return spark.read.parquet(table_path(tables_dir, "price_store"))


FRAMES_SCHEMA = "feed string, frame string, received_at timestamp"


def frames_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed frames ``(feed, frame, received_at)`` from a Parquet file or a folder of them."""
    reader = spark.readStream.schema(FRAMES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path))
