"""Model jobs over the price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import analytics as A
from tickstream.operators import models as M
from tickstream.session import prepare
from tickstream.sources import read_price_store


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_price_store(spark, tables_dir)


def asset_return_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.return_clusters(_prices(spark, tables_dir), k=6)


def return_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.return_forecast(_prices(spark, tables_dir), 0.8)


def price_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.tick_anomalies(_prices(spark, tables_dir), 6.0)


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.name_variants(_prices(spark, tables_dir))
