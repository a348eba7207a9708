"""Order-dependent operators per key (previous row, position, running values) that survive skew.

A window partitioned by name alone sends every row of a hot name to one task. Here
each key is also split by a *bucket* column that never decreases along the order
(for a time series, the hour of the tick). Windows run inside each
``(key, bucket)`` group, which is bounded by the bucket's width, and what has to
cross a bucket boundary (the last row, a count, a maximum) is taken from a small
per-bucket summary, carried across buckets with a window over buckets, and joined
back on ``(key, bucket)``. The big side is already hash-partitioned on those
columns by its window, so the join only moves the summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def hour_bucket(ts: str = "timestamp") -> Column:
    return F.date_trunc("hour", F.col(ts))


def previous_row(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
                 cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the row just before, in ``order``, within ``key``.

    The first row of each key gets NULLs. ``bucket`` must not decrease along ``order``.
    """
    key, order, cols = list(key), list(order), list(cols)
    d = df.withColumn(_B, bucket)
    inside = Window.partitionBy(*key, _B).orderBy(*order)
    for c in cols:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(inside))
    d = d.withColumn("_first_in_bucket", F.row_number().over(inside) == 1)
    last = (
        df.withColumn(_B, bucket)
        .groupBy(*key, _B)
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
    )
    across = Window.partitionBy(*key).orderBy(_B)
    carry = last.select(*key, _B, F.lag("_last").over(across).alias("_carry"))
    d = d.join(carry, key + [_B], "left")
    for c in cols:
        d = d.withColumn(
            prefix + c,
            F.when(F.col("_first_in_bucket"), F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")),
        )
    return d.drop(_B, "_first_in_bucket", "_carry", *[f"_lag_{c}" for c in cols])


def positions(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
              name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row within ``key`` in ``order`` (a total order)."""
    key, order = list(key), list(order)
    d = df.withColumn(_B, bucket)
    d = d.withColumn("_local", F.row_number().over(Window.partitionBy(*key, _B).orderBy(*order)))
    counts = df.withColumn(_B, bucket).groupBy(*key, _B).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*key, _B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    d = d.join(offsets, key + [_B], "left")
    return d.withColumn(name, (F.col("_before") + F.col("_local")).cast("long")).drop(_B, "_local", "_before")


def running_sum(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
                value: str, name: str) -> DataFrame:
    """Add the inclusive running sum of ``value`` within ``key`` in ``order``."""
    key, order = list(key), list(order)
    d = df.withColumn(_B, bucket)
    upto = Window.partitionBy(*key, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.sum(value).over(upto))
    sums = df.withColumn(_B, bucket).groupBy(*key, _B).agg(F.sum(value).alias("_s"))
    before = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*key, _B, F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_before"))
    d = d.join(offsets, key + [_B], "left")
    return d.withColumn(name, F.col("_before") + F.col("_local")).drop(_B, "_local", "_before")


def max_before(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
               value: str, name: str) -> DataFrame:
    """Add the greatest ``value`` among rows strictly before each row within ``key``, in ``order``."""
    key, order = list(key), list(order)
    d = df.withColumn(_B, bucket)
    prior = Window.partitionBy(*key, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(value).over(prior))
    maxima = df.withColumn(_B, bucket).groupBy(*key, _B).agg(F.max(value).alias("_m"))
    before = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(*key, _B, F.max("_m").over(before).alias("_carry"))
    d = d.join(carry, key + [_B], "left")
    return d.withColumn(name, F.greatest(F.col("_local"), F.col("_carry"))).drop(_B, "_local", "_carry")


def trailing_window(df: DataFrame, key: Sequence[str], pos: str, rows: int, chunk: int = 200_000) -> DataFrame:
    """Regroup rows that carry a position into chunks of ``chunk`` rows per key, with halo rows.

    Each row is placed in its own chunk and, when it is among the last ``rows``
    rows of a chunk, also copied into the next chunk as a halo row (``_halo``
    true). A window of up to ``rows`` preceding rows, partitioned by
    ``key + ["_chunk"]`` and ordered by ``pos``, then sees every row it needs;
    drop halo rows afterwards.
    """
    key = list(key)
    c = F.floor((F.col(pos) - 1) / F.lit(chunk))
    in_tail = ((F.col(pos) - 1) % F.lit(chunk)) >= F.lit(chunk - rows)
    targets = F.when(in_tail & F.lit(rows > 0), F.array(F.struct(c.alias("c"), F.lit(False).alias("h")),
                                                         F.struct((c + 1).alias("c"), F.lit(True).alias("h")))) \
        .otherwise(F.array(F.struct(c.alias("c"), F.lit(False).alias("h"))))
    d = df.withColumn("_t", F.explode(targets))
    return d.withColumn("_chunk", F.col("_t.c")).withColumn("_halo", F.col("_t.h")).drop("_t")
