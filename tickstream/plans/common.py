"""Shared setup for jobs: session settings, fresh work folders and tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators.store import PriceTable
from tickstream.session import prepare, scratch_root
from tickstream.sources import read_price_store


def work_folder(spark: SparkSession, label: str) -> str:
    prepare(spark)
    return scratch_root(spark, label)


def fresh_table(spark: SparkSession, root: str, label: str) -> PriceTable:
    """An empty price table under ``root``, registered under a unique name."""
    name = f"tickstream_{label}_{uuid.uuid4().hex[:10]}"
    return PriceTable.create(spark, name, f"{root}/{label}")


def table_from_store(spark: SparkSession, tables_dir: str, root: str) -> PriceTable:
    """A price table holding the distinct rows of ``price_store``."""
    table = fresh_table(spark, root, "prices")
    table.load(read_price_store(spark, tables_dir))
    return table


def write_beside(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table ``name`` under ``root`` and return it read back."""
    path = f"{root}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
