"""Models learned from the price table with Spark MLlib.

* Return clusters: each name's profile of daily log returns, clustered with
  k-means (assignment and centroid steps repeated until the centres move less
  than a tolerance).
* Return forecast: a linear model predicting a name's next hourly log return from
  its last three returns and their recent volatility, trained on the earlier part
  of the timeline and scored on the later part against a zero forecast.
* Tick anomalies: per name, the median and interquartile range of tick log
  returns define normal behaviour; every tick gets a robust z-score.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.analytics import hourly_returns, tick_returns

def daily_returns(prices: DataFrame) -> DataFrame:
    closes = (prices.withColumn("day", F.to_date("timestamp")).groupBy("name", "day")
              .agg(F.max(F.struct("timestamp", "price"))["price"].alias("close")))
    prev = closes.select("name", F.date_add("day", 1).alias("day"), F.col("close").alias("prev_close"))
    r = closes.join(prev, ["name", "day"]).where((F.col("close") > 0) & (F.col("prev_close") > 0))
    return r.select("name", "day", F.ln(F.col("close") / F.col("prev_close")).alias("ret"))


_CLUSTER_SCHEMA = "name string, cluster int, days long, distance double"


def fit_return_clusters(prices: DataFrame, k: int = 6, seed: int = 7):
    """Fit k-means on daily return profiles; return ``(assignments, centres, days)``.

    A profile has one coordinate per calendar day with any return (0.0 where the
    name has none). Every name with a return is clustered; fewer distinct profiles than ``k`` give
    fewer clusters.
    """
    spark = prices.sparkSession
    r = daily_returns(prices)
    days = [row.day for row in r.select("day").distinct().orderBy("day").collect()]
    empty = spark.createDataFrame([], _CLUSTER_SCHEMA)
    if not days:
        return empty, [], days
    day_index = spark.createDataFrame([(d, i) for i, d in enumerate(days)], "day date, i int")
    r = r.join(F.broadcast(day_index), "day")
    profile = r.groupBy("name").agg(F.count(F.lit(1)).alias("days"),
                                    F.map_from_entries(F.collect_list(F.struct("i", "ret"))).alias("m"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(len(days) - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    data = profile.select("name", "days", array_to_vector(vec).alias("features")).checkpoint()
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6).fit(data)
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    centre_df = spark.createDataFrame(list(enumerate(centres)), "cluster int, centre array<double>")
    out = model.transform(data).withColumn("cluster", F.col("prediction").cast("int"))
    out = out.join(F.broadcast(centre_df), "cluster")
    dist = F.sqrt(F.aggregate(F.zip_with(vector_to_array("features"), "centre", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return out.select("name", "cluster", "days", dist.alias("distance")), centres, days


def return_clusters(prices: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster names by their return profile over all days."""
    return fit_return_clusters(prices, k, seed)[0]


def forecast_features(prices: DataFrame) -> DataFrame:
    """Per name and hour: the next hour's return (label) and lagged returns and volatility.

    The three lags are the returns of this hour and the two before it, and volatility covers six hours;
    hours without these neighbours are left out.
    """
    r = hourly_returns(prices)
    w = Window.partitionBy("name").orderBy("hour")
    d = r
    for i in (1, 2, 3):
        d = d.withColumn(f"lag{i}", F.lag("ret", i - 1).over(w))
    recent = Window.partitionBy("name").orderBy(F.unix_seconds("hour")).rangeBetween(-5 * 3600, 0)
    d = d.withColumn("vol", F.stddev_pop("ret").over(recent)).withColumn("first_hour", F.lag("hour", 2).over(w))
    d = d.withColumn("label", F.lead("ret", 1).over(w)).withColumn("next_hour", F.lead("hour", 1).over(w))
    seconds = lambda late, early: F.unix_seconds(late) - F.unix_seconds(early)
    return d.where((seconds("next_hour", "hour") == 3600) & (seconds("hour", "first_hour") == 2 * 3600))


def return_forecast(prices: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Fit on the earlier ``train_share`` of hours, score both parts: RMSE, MAE, R2 and a zero-forecast RMSE."""
    d = forecast_features(prices)
    cut = d.select(F.percentile_approx(F.unix_seconds("hour"), train_share).alias("c")).first()["c"]
    spark = prices.sparkSession
    if cut is None:
        return spark.createDataFrame([], "split string, rows long, rmse double, mae double, r2 double, zero_rmse double")
    d = VectorAssembler(inputCols=["lag1", "lag2", "lag3", "vol"], outputCol="features").transform(d)
    d = d.withColumn("split", F.when(F.unix_seconds("hour") <= F.lit(cut), "train").otherwise("test")).cache()
    train = d.where(F.col("split") == "train")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=1e-4).fit(train)
    scored = model.transform(d)
    rows = []
    for split in ("train", "test"):
        s = scored.where(F.col("split") == split)
        n = s.count()
        if n == 0:
            continue
        ev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
        zero = s.agg(F.sqrt(F.avg(F.col("label") * F.col("label")))).first()[0]
        rows.append((split, n, ev.setMetricName("rmse").evaluate(s), ev.setMetricName("mae").evaluate(s),
                     ev.setMetricName("r2").evaluate(s), float(zero)))
    d.unpersist()
    return spark.createDataFrame(rows, "split string, rows long, rmse double, mae double, r2 double, zero_rmse double")


def tick_anomalies(prices: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Robust z-score of each tick's log return against its name's median and interquartile range.

    One approximate-percentile pass per name gives the median and the quartiles;
    the scale is IQR / 1.349, which equals the standard deviation for normal
    returns and ignores the spikes it is meant to find.
    """
    r = tick_returns(prices).where(F.col("log_return").isNotNull())
    q = F.percentile_approx("log_return", [0.25, 0.5, 0.75], 10_000)
    stats = r.groupBy("name").agg(q.alias("q")).select(
        "name", F.col("q")[1].alias("median"), ((F.col("q")[2] - F.col("q")[0]) / F.lit(1.349)).alias("scale"))
    r = r.join(stats, "name")
    score = F.when(F.col("scale") > 0, F.abs(F.col("log_return") - F.col("median")) / F.col("scale"))
    return r.select("name", "price", "timestamp", "log_return", score.alias("score"),
                    F.coalesce(score > threshold, F.lit(False)).alias("anomalous"))
