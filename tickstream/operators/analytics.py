"""Read-side analytics over the price table ``(name, price, timestamp)``.

Series order for a name is ascending timestamp, then ascending price (the table
keeps every price seen at one instant). First/last values per group are taken as
the minimum/maximum of a ``(timestamp, price)`` struct, which aggregates
partially on the map side, so a hot name never has to meet in one task. Operators
that look at the previous row or a trailing window use the bucketed helpers of
:mod:`tickstream.operators.sequence`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.sequence import hour_bucket, max_before, positions, previous_row, trailing_window

SERIES = ["timestamp", "price"]
SUBSCRIBED = ["bitcoin", "ethereum", "monero", "litecoin", "dogecoin", "xrp"]


def _first(order=SERIES):
    return F.min(F.struct(*order))["price"]


def _last(order=SERIES):
    return F.max(F.struct(*order))["price"]


def ohlc(prices: DataFrame, unit: str) -> DataFrame:
    """Open, high, low, close and tick count per name and ``unit`` (``minute``, ``hour``)."""
    g = prices.withColumn(unit, F.date_trunc(unit, "timestamp")).groupBy("name", unit)
    return g.agg(_first().alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 _last().alias("close"), F.count(F.lit(1)).alias("ticks"))


def daily_ohlc(prices: DataFrame) -> DataFrame:
    """Daily bars per name with ``change = close / open - 1`` (NULL when open is 0)."""
    g = prices.withColumn("day", F.to_date("timestamp")).groupBy("name", "day")
    bars = g.agg(_first().alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 _last().alias("close"), F.count(F.lit(1)).alias("ticks"))
    return bars.withColumn("change", F.when(F.col("open") != 0, F.col("close") / F.col("open") - 1))


def top_movers_daily(prices: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with the largest absolute daily change per day (ties by name)."""
    bars = daily_ohlc(prices).where(F.col("open") != 0)
    w = Window.partitionBy("day").orderBy(F.abs("change").desc(), F.col("name").cast("binary"))
    ranked = bars.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int"), "name", "change")


def asset_catalog(prices: DataFrame) -> DataFrame:
    return prices.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))


def heavy_hitters(prices: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` names by row count with their share of all rows (a distributed top-k)."""
    counts = prices.groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    total = prices.count()
    top = counts.orderBy(F.col("rows").desc(), F.col("name").cast("binary")).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("name").cast("binary"))
    top = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return top.select("rank", "name", "rows", (F.col("rows") / F.lit(float(max(total, 1)))).alias("share"))


def same_instant_prices(prices: DataFrame) -> DataFrame:
    g = prices.groupBy("name", "timestamp").agg(
        F.count(F.lit(1)).alias("prices"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return g.where(F.col("prices") >= 2)


def rows_at_latest(prices: DataFrame) -> DataFrame:
    """Each name's rows at its greatest timestamp (all prices at that instant)."""
    latest = prices.groupBy("name").agg(F.max("timestamp").alias("timestamp"))
    return prices.join(latest, ["name", "timestamp"], "left_semi").select("name", "price", "timestamp")


def latest_price(prices: DataFrame) -> DataFrame:
    return rows_at_latest(prices)


def price_as_of(prices: DataFrame, instant: dt.datetime) -> DataFrame:
    """Each name's rows at its latest instant at or before ``instant``."""
    return rows_at_latest(prices.where(F.col("timestamp") <= F.lit(instant)))


def stale_names(prices: DataFrame, now: dt.datetime, max_age_seconds: int = 3600) -> DataFrame:
    """Names whose latest tick is more than ``max_age_seconds`` before ``now``."""
    last = prices.groupBy("name").agg(F.max("timestamp").alias("last_seen"))
    age = (F.unix_micros(F.lit(now)) - F.unix_micros("last_seen")) / F.lit(1e6)
    return last.withColumn("stale_seconds", age.cast("double")).where(F.col("stale_seconds") > max_age_seconds)


def newest_tick(prices: DataFrame):
    """The greatest timestamp in the table (one value)."""
    return prices.agg(F.max("timestamp").alias("now")).first()["now"]


def with_previous(prices: DataFrame) -> DataFrame:
    """Prices with ``prev_price`` and ``prev_timestamp`` of the previous row in series order."""
    return previous_row(prices, ["name"], SERIES, hour_bucket(), ["price", "timestamp"])


def price_spikes(prices: DataFrame, threshold: float = 0.10) -> DataFrame:
    d = with_previous(prices).withColumn("change", F.col("price") / F.col("prev_price") - 1)
    d = d.where((F.col("prev_price") > 0) & (F.abs("change") > threshold))
    return d.select("name", "price", "timestamp", "prev_price", "prev_timestamp", "change")


def tick_returns(prices: DataFrame) -> DataFrame:
    d = with_previous(prices).where(F.col("prev_timestamp").isNotNull())
    r = F.when((F.col("price") != 0) & (F.col("prev_price") != 0), F.ln(F.col("price") / F.col("prev_price")))
    return d.select("name", "price", "timestamp", "prev_price", "prev_timestamp", r.alias("log_return"))


def price_gaps(prices: DataFrame, min_hours: float = 6.0) -> DataFrame:
    """Silences longer than ``min_hours`` between consecutive distinct timestamps of a name."""
    times = prices.select("name", "timestamp").distinct()
    d = previous_row(times, ["name"], ["timestamp"], hour_bucket(), ["timestamp"])
    hours = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(3.6e9)
    d = d.withColumn("gap_hours", hours.cast("double")).where(F.col("gap_hours") > min_hours)
    return d.select("name", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"), "gap_hours")


def realized_volatility_hourly(prices: DataFrame) -> DataFrame:
    """sqrt of summed squared log returns between consecutive ticks inside each hour."""
    d = prices.withColumn("hour", F.date_trunc("hour", "timestamp"))
    w = Window.partitionBy("name", "hour").orderBy(*SERIES)
    d = d.withColumn("prev", F.lag("price").over(w))
    d = d.where((F.col("prev") > 0) & (F.col("price") > 0)).withColumn("r", F.ln(F.col("price") / F.col("prev")))
    return d.groupBy("name", "hour").agg(F.count(F.lit(1)).alias("returns"),
                                         F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("volatility"))


def series_positions(prices: DataFrame) -> DataFrame:
    return positions(prices, ["name"], SERIES, hour_bucket())


def moving_average(prices: DataFrame, n: int = 20, chunk: int = 200_000) -> DataFrame:
    """Trailing ``n``-row simple moving average per name, for every row."""
    d = trailing_window(series_positions(prices), ["name"], "pos", n - 1, chunk)
    w = Window.partitionBy("name", "_chunk").orderBy("pos").rowsBetween(-(n - 1), 0)
    d = d.withColumn("window_rows", F.count(F.lit(1)).over(w).cast("int")).withColumn("sma", F.avg("price").over(w))
    return d.where(~F.col("_halo")).select("name", "price", "timestamp", "window_rows", "sma")


def _chunk_starts(rows: DataFrame, alpha: float, chunk: int) -> DataFrame:
    """``name, _chunk, start``: the smoothed value just before each chunk but a name's first.

    A full chunk adds a weighted sum of its prices to what is left of the value before it, so only one
    row per chunk is carried forward.
    """
    left = F.pow(F.lit(1 - alpha), (F.col("_chunk") + 1) * chunk - F.col("pos"))
    weight = F.when(F.col("pos") == 1, F.lit(1.0)).otherwise(F.lit(alpha)) * left
    sums = rows.groupBy("name", "_chunk").agg(F.sum(F.col("price") * weight).alias("sum"), F.count("*").alias("n")).where(F.col("n") == chunk)

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, value, starts = pdf.sort_values("_chunk"), 0.0, []
        for part in pdf["sum"]:
            value = part + (1 - alpha) ** chunk * value
            starts.append(value)
        return pd.DataFrame({"name": pdf["name"], "_chunk": pdf["_chunk"] + 1, "start": starts})

    return sums.groupBy("name").applyInPandas(carry, "name string, _chunk long, start double")


def ewma(prices: DataFrame, alpha: float = 0.1, chunk: int = 200_000) -> DataFrame:
    """Exponentially weighted moving average per name: e0 = p0, e = alpha * p + (1 - alpha) * e_prev.

    Rows are cut into position chunks per name, so a hot name is spread over many tasks. Each chunk
    starts from the exact value at the end of the one before, and its sorted rows are streamed through
    pandas batch by batch.
    """
    rows = series_positions(prices).withColumn("_chunk", F.floor((F.col("pos") - 1) / chunk))
    rows = rows.join(_chunk_starts(rows, alpha, chunk), ["name", "_chunk"], "left")

    def smooth(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, value = None, None
        for pdf in frames:
            parts = []
            for found, part in pdf.groupby(["name", "_chunk"], sort=False, dropna=False):
                first = part["start"].iloc[0]
                before = value if found == key else part["price"].iloc[0] if pd.isna(first) else first
                smoothed = pd.concat([pd.Series([before]), part["price"]]).ewm(alpha=alpha, adjust=False).mean()
                parts.append(smoothed.iloc[1:])
                key, value = found, smoothed.iloc[-1]
            if parts:
                yield pdf[["name", "price", "timestamp"]].assign(ewma=pd.concat(parts).to_numpy())

    dealt = rows.repartition("name", "_chunk").sortWithinPartitions("name", "_chunk", "pos")
    return dealt.select("name", "_chunk", "start", "price", "timestamp").mapInPandas(smooth, "name string, price double, timestamp timestamp, ewma double")


def stored_positions(stored: DataFrame) -> DataFrame:
    """Position of each row within its name, read off files that keep the clustering order.

    ``stored`` reads Parquet files written by :func:`tickstream.operators.store.write_clustered`. A row's
    place in its file gives its position among the file's rows of the name; rows of the same name in
    earlier files are counted from one summary row per file and name, so the table is not shuffled again.
    The first row of a name in a file is its least there; it is taken by its place, as the minimum of a
    struct would sort all rows.
    """
    rows = stored.select("name", "price", "timestamp", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    parts = rows.groupBy("file", "name").agg(F.min("row").alias("start"), F.count("*").alias("n"), F.min_by("price", "row").alias("price"), F.min_by("timestamp", "row").alias("timestamp"))
    earlier = Window.partitionBy("name").orderBy("price", "timestamp", "file").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("file", "name", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start") + 1).alias("shift"))
    return rows.join(shifts, ["file", "name"]).select("name", "price", "timestamp", (F.col("row") + F.col("shift")).alias("pos"))


def history(prices: DataFrame, name: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One name's rows in ``[start, end)`` in series order with 1-based position."""
    rows = prices.where((F.col("name") == name) & (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    return positions(rows, ["name"], SERIES, hour_bucket()).select("price", "timestamp", "pos")


def minute_close_pivot(prices: DataFrame, names=SUBSCRIBED) -> DataFrame:
    """Wide table: one row per minute, one close column per name (no carry-over)."""
    closes = (prices.where(F.col("name").isin(names))
              .withColumn("minute", F.date_trunc("minute", "timestamp"))
              .groupBy("minute").pivot("name", list(names)).agg(_last()))
    return closes.select("minute", *[F.col(n).cast("double") for n in names])


def minute_grid(prices: DataFrame, start: dt.datetime, end: dt.datetime, names=SUBSCRIBED) -> DataFrame:
    """Per name and minute of ``[start, end)``: last known price (carried forward) and whether observed."""
    spark = prices.sparkSession
    minutes = int((end - start).total_seconds() // 60)
    grid = spark.range(minutes).select(
        F.timestamp_micros(F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)
                           + F.col("id") * F.lit(60_000_000)).alias("minute"),
        F.explode(F.array(*[F.lit(n) for n in names])).alias("name"))
    mine = prices.where(F.col("name").isin(list(names)) & (F.col("timestamp") < F.lit(end)))
    observed = (mine.where(F.col("timestamp") >= F.lit(start))
                .withColumn("minute", F.date_trunc("minute", "timestamp"))
                .groupBy("name", "minute").agg(_last().alias("close")))
    before = mine.where(F.col("timestamp") < F.lit(start)).groupBy("name").agg(_last().alias("opening"))
    g = grid.join(observed, ["name", "minute"], "left").join(F.broadcast(before), "name", "left")
    w = Window.partitionBy("name").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    carried = F.last("close", ignorenulls=True).over(w)
    return g.select("name", "minute", F.coalesce(carried, F.col("opening")).alias("price"),
                    F.col("close").isNotNull().alias("observed"))


def asof_join(prices: DataFrame, left_name: str = "AAPL", right_name: str = "bitcoin") -> DataFrame:
    """For each ``left_name`` row, the last ``right_name`` row in series order at or before it.

    Both sides are merged into one time-ordered stream (right rows first at equal
    times), bucketed by hour; the last right row is carried within a bucket by a
    window and across buckets from a per-hour summary.
    """
    both = prices.where(F.col("name").isin(left_name, right_name)).withColumn(
        "_side", F.when(F.col("name") == right_name, F.lit(0)).otherwise(F.lit(1)))
    both = both.withColumn("_right", F.when(F.col("_side") == 0, F.struct("timestamp", "price")))
    both = both.withColumn("_k", F.lit(0)).withColumn("_b", F.date_trunc("hour", "timestamp"))
    order = ["timestamp", "_side", "price"]
    upto = Window.partitionBy("_k", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = both.withColumn("_in", F.last("_right", ignorenulls=True).over(upto))
    per_bucket = both.groupBy("_k", "_b").agg(F.max("_right").alias("_m"))
    before = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_k", "_b", F.last("_m", ignorenulls=True).over(before).alias("_carry"))
    d = d.join(carry, ["_k", "_b"], "left").where(F.col("_side") == 1)
    m = F.coalesce(F.col("_in"), F.col("_carry"))
    return d.select("timestamp", "price", m["timestamp"].alias("btc_timestamp"), m["price"].alias("btc_price"))


def hourly_closes(prices: DataFrame) -> DataFrame:
    """``name, hour, close``: the last price of each name in each hour."""
    return prices.groupBy("name", F.date_trunc("hour", "timestamp").alias("hour")).agg(_last().alias("close"))


def hourly_returns(prices: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``ln(close(h) / close(h - 1 hour))`` per name where both hours have rows and closes > 0."""
    p = prices if names is None else prices.where(F.col("name").isin(names))
    closes = hourly_closes(p)
    prev = closes.select("name", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("close").alias("prev_close"))
    r = closes.join(prev, ["name", "hour"]).where((F.col("close") > 0) & (F.col("prev_close") > 0))
    return r.select("name", "hour", F.ln(F.col("close") / F.col("prev_close")).alias("ret"))


def pairwise_correlation(returns: DataFrame, names: list[str], min_n: int = 3) -> DataFrame:
    """Pearson correlation of hourly returns for every pair of ``names``.

    Each pair has a row. ``corr`` is null with fewer than ``min_n`` shared hours or without variation.
    """
    ordered = sorted(set(names), key=lambda name: name.encode())
    pairs = returns.sparkSession.createDataFrame([(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1:]], "asset_a string, asset_b string")
    mine = returns.where(F.col("name").isin(ordered))
    a = mine.select(F.col("name").alias("asset_a"), "hour", F.col("ret").alias("ra"))
    b = mine.select(F.col("name").alias("asset_b"), "hour", F.col("ret").alias("rb"))
    j = a.join(b, "hour").where(F.col("asset_a").cast("binary") < F.col("asset_b").cast("binary"))
    g = j.groupBy("asset_a", "asset_b").agg(F.count(F.lit(1)).alias("n"), F.corr("ra", "rb").alias("c"),
                                           F.stddev_pop("ra").alias("sa"), F.stddev_pop("rb").alias("sb"))
    ok = (F.col("n") >= min_n) & (F.col("sa") > 0) & (F.col("sb") > 0) & ~F.isnan("c")
    return pairs.join(g, ["asset_a", "asset_b"], "left").select(
        "asset_a", "asset_b", F.coalesce("n", F.lit(0)).alias("n"), F.when(ok, F.col("c")).alias("corr"))


def distinct_names_per_day(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per UTC day."""
    return prices.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("name", rsd).alias("names"))


def price_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of price per name (values from the data)."""
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    g = prices.groupBy("name").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return g.select("name", "rows", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


# Characters that render as nothing and are dropped when folding names:
# zero width space, zero width non-joiner, zero width joiner, byte order mark.
ZERO_WIDTH = "\u200b\u200c\u200d\ufeff"


def _folder(zero_width: str = ZERO_WIDTH):
    """A pandas function folding names: NFKC, full lower-casing, no white space or zero-width characters.

    Built as a closure so executors receive it by value, without importing this package.
    """

    def fold(names: pd.Series) -> pd.Series:
        import re
        import unicodedata

        drop = re.compile(r"[\s" + zero_width + r"]+")
        return names.map(lambda s: None if s is None else drop.sub("", unicodedata.normalize("NFKC", s).lower()))

    return fold


def name_variants(prices: DataFrame) -> DataFrame:
    """Distinct names whose folded form is shared with another distinct name (accents kept).

    Spark has no Unicode normalisation built in, so folding is a pandas UDF; it
    runs once per distinct name, after the rows have been counted per name.
    """
    from pyspark.sql.functions import pandas_udf

    fold = pandas_udf(_folder(), "string")
    names = prices.groupBy("name").agg(F.count(F.lit(1)).alias("rows")).withColumn("folded", fold("name"))
    shared = names.groupBy("folded").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return names.join(shared, "folded", "left_semi").select("folded", "name", "rows")


def time_weighted_price(prices: DataFrame, end: dt.datetime) -> DataFrame:
    """Average price per name, each price weighted by the time until the next one or until ``end``.

    ``prices`` holds the rows of the time range only. Of several prices at one instant the highest counts.
    """
    d = previous_row(prices, ["name"], SERIES, hour_bucket(), SERIES)
    seconds = lambda since, until: (F.unix_micros(until) - F.unix_micros(since)) / 1_000_000
    stop = F.lit(end).cast("timestamp")
    g = d.groupBy("name").agg(
        F.count("*").alias("ticks"), F.min("timestamp").alias("first"), F.max(F.struct(*SERIES)).alias("last"),
        F.sum(F.col("prev_price") * seconds(F.col("prev_timestamp"), F.col("timestamp"))).alias("held"))
    g = g.withColumn("seconds", seconds(F.col("first"), stop))
    total = F.coalesce("held", F.lit(0.0)) + F.col("last.price") * seconds(F.col("last.timestamp"), stop)
    return g.select("name", "ticks", "seconds", (total / F.col("seconds")).alias("twap"))


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Each name's deepest fall from an earlier peak, with both prices and times.

    Prices that are not finite and above 0 are left out. The first of equal falls counts, and a peak has
    the time at which it was first reached. A name that never fell has its first row as peak and trough.
    """
    p = prices.where((F.col("price") > 0) & (F.col("price") < float("inf")))
    p = p.withColumn("own", F.struct("price", (-F.unix_micros("timestamp")).alias("before")))
    d = max_before(p, ["name"], SERIES, hour_bucket(), "own", "prior").withColumn("peak", F.greatest("own", "prior"))
    deepest = F.min(F.struct((F.col("price") / F.col("peak.price") - 1).alias("change"), "timestamp", "price", "peak")).alias("d")
    return d.groupBy("name").agg(deepest).select(
        "name", F.abs("d.change").alias("drawdown"), F.col("d.peak.price").alias("peak_price"), F.timestamp_micros(-F.col("d.peak.before")).alias("peak_time"),
        F.col("d.price").alias("trough_price"), F.col("d.timestamp").alias("trough_time"))


def market_beta(prices: DataFrame, market: str = "bitcoin") -> DataFrame:
    """Slope and fit of each name's hourly returns on those of ``market``, over the hours that both have.

    Fewer than three shared hours, or returns that do not vary, give nulls.
    """
    returns = hourly_returns(prices).where(F.abs("ret") < float("inf"))
    base = returns.where(F.col("name") == market).select("hour", F.col("ret").alias("base"))
    g = returns.where(F.col("name") != market).join(base, "hour").groupBy("name").agg(
        F.count("*").alias("n"), F.regr_slope("ret", "base").alias("slope"), F.corr("ret", "base").alias("corr"),
        (F.min("base") < F.max("base")).alias("base_varies"), (F.min("ret") < F.max("ret")).alias("varies"))
    known = (F.col("n") >= 3) & F.col("base_varies")
    return g.select("name", "n", F.when(known, F.col("slope")).alias("beta"), F.when(known & F.col("varies"), F.col("corr") * F.col("corr")).alias("r2"))


def restated_closes(arrived: DataFrame) -> DataFrame:
    """Daily closes of ``name, price, timestamp, arrived`` as reported when the day ended and as they are now.

    ``reported_close`` and ``reported_time`` leave out what arrived at or after the end of the UTC day, which
    ``late_ticks`` counts; they are null if nothing had arrived by then.
    """
    in_time = F.col("arrived") < F.date_add("day", 1).cast("timestamp")
    tick = F.struct(*SERIES)
    g = arrived.withColumn("day", F.to_date("timestamp")).groupBy("day", "name").agg(
        F.max(F.when(in_time, tick)).alias("reported"), F.max(tick).alias("final"), F.count_if(~in_time).alias("late_ticks"))
    return g.select("day", "name", F.col("reported.price").alias("reported_close"), F.col("reported.timestamp").alias("reported_time"),
                    F.col("final.price").alias("final_close"), F.col("final.timestamp").alias("final_time"), "late_ticks")
