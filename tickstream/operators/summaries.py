"""Price quantiles for any range of days, from one stored sketch for each name and day.

Sketches merge without adding up their errors, so a year is answered as exactly as a day, and the price
rows are read only once. When a day gets new rows, its sketches are written anew and replace the old ones.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "name string, rows long, sketch binary, version long, day date"
SIZE = 2048
"""Values that a sketch keeps at its top level: ranks are then off by about a tenth of a percent."""


class DailySketches:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def renew(self, prices: DataFrame) -> None:
        """Summarise every day of ``prices``, which must hold all rows of these days; repeated rows count once."""
        rows = prices.select("name", "price", "timestamp").distinct().groupBy("name", F.to_date("timestamp").alias("day"))
        summed = rows.agg(F.count("*").alias("rows"), F.kll_sketch_agg_double("price", SIZE).alias("sketch"))
        summed.withColumn("version", F.lit(time.time_ns())).repartition("day").write.partitionBy("day").mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """The newest sketches of each day."""
        stored = self.spark.read.schema(SCHEMA).parquet(self.path)
        return stored.join(stored.groupBy("day").agg(F.max("version").alias("version")), ["day", "version"])

    def bands(self, days: int = 7, shares: tuple[float, ...] = (0.05, 0.5, 0.95)) -> DataFrame:
        """``day, name, rows, p05, p50, p95`` over the ``days`` days that end with each day on which a name has rows."""
        daily = self.read()
        spread = daily.withColumn("until", F.explode(F.sequence("day", F.date_add("day", days - 1))))
        merged = spread.groupBy("name", F.col("until").alias("day")).agg(
            F.sum("rows").alias("rows"), F.max(F.col("day") == F.col("until")).alias("present"), F.kll_merge_agg_double("sketch", SIZE).alias("sketch"))
        at = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(f"p{round(100 * share):02d}") for share in shares]
        return merged.where("present").select("day", "name", "rows", *at)
