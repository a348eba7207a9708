"""What an hourly price history shows: calm and turbulent periods, shapes that return, and how a trading rule did.

A name has at most one row an hour here, however many ticks it has, so its history fits one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LENGTH = 24
BLOCK = 1024
"""Stretches of one name that are compared with all its others in one piece."""


def regimes(returns: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where each regime ends, so that the summed ``n * ln(mean square) + penalty * ln(N)`` is smallest.

    Of equal splits the one with the fewest regimes counts, then that with the earliest boundaries.
    """
    n = len(returns)
    squares = np.concatenate([[0.0], np.cumsum(returns * returns)])
    best, split = np.full(n + 1, np.inf), [()] * (n + 1)
    best[0] = 0.0
    for end in range(least, n + 1):
        size = end - np.arange(end - least + 1)
        cost = best[: len(size)] + size * np.log(np.maximum((squares[end] - squares[: len(size)]) / size, 1e-12)) + penalty * np.log(n)
        equal = np.flatnonzero(cost <= cost.min() + 1e-9)
        start = equal[0] if len(equal) == 1 else min(equal, key=lambda s: (len(split[s]), split[s]))
        best[end], split[end] = cost[start], (*split[start], end)
    return list(split[n])


def volatility_regimes(returns: DataFrame, least: int = 24, penalty: float = 3.0) -> DataFrame:
    """``name, regime, start_hour, end_hour, returns, volatility`` from ``name, hour, ret``.

    Each name's returns are split into consecutive regimes of ``least`` returns or more (see
    :func:`regimes`); ``volatility`` is the root of a regime's mean square. Names with fewer returns give
    no row. The work grows with the square of a name's hours.
    """

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour")
        values, found, start = rows["ret"].to_numpy(), [], 0
        for number, end in enumerate(regimes(values, least, penalty) if len(rows) >= least else [], 1):
            part = values[start:end]
            found.append((rows["name"].iloc[0], number, rows["hour"].iloc[start], rows["hour"].iloc[end - 1], len(part), float(np.sqrt(np.mean(part * part)))))
            start = end
        return pd.DataFrame(found, columns=["name", "regime", "start_hour", "end_hour", "returns", "volatility"])

    return returns.select("name", "hour", "ret").groupBy("name").applyInPandas(
        split, "name string, regime long, start_hour timestamp, end_hour timestamp, returns long, volatility double")


def shapes(hours: np.ndarray, closes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First hour and shape of every run of ``length`` consecutive hours whose closes are not all equal."""
    if len(hours) < length:
        return hours[:0], np.empty((0, length))
    at = np.flatnonzero(hours[length - 1 :] - hours[: len(hours) - length + 1] == length - 1)
    runs = np.lib.stride_tricks.sliding_window_view(closes, length)[at]
    varied = runs.max(axis=1) > runs.min(axis=1)
    at, runs = at[varied], runs[varied]
    runs = runs - runs.mean(axis=1, keepdims=True)
    return hours[at], runs / np.sqrt((runs * runs).mean(axis=1, keepdims=True))


def nearest(starts: np.ndarray, found: np.ndarray, rows: slice, length: int) -> Iterator[tuple[int, int, float]]:
    """First hour, the match's first hour and the distance, for each of ``rows`` that has a partner."""
    best = [(np.inf, 0)] * len(starts[rows])
    for low in range(0, len(starts), BLOCK):
        some = found[low : low + BLOCK]
        square = 2 * length - 2 * found[rows] @ some.T
        square[np.abs(starts[rows][:, None] - starts[low : low + BLOCK]) < length] = np.inf
        for i, line in enumerate(square):
            near = np.flatnonzero(line <= line.min() + 1e-9) if np.isfinite(line.min()) else []
            if len(near):  # products are too coarse for nearly equal shapes
                exact = np.linalg.norm(some[near] - found[rows][i], axis=1)
                best[i] = min(best[i], (float(exact.min()), int(starts[low + near[exact.argmin()]])))
    return ((int(start), match, distance) for start, (distance, match) in zip(starts[rows], best) if np.isfinite(distance))


def recurring_shapes(closes: DataFrame, length: int = LENGTH) -> DataFrame:
    """``name, start_hour, match_hour, distance``: for each stretch of hourly closes the most similar other one.

    ``closes`` holds ``name, hour, close``. A stretch is ``length`` consecutive hours, its shape the closes
    less their mean by their standard deviation, and its partners are all stretches of the name that share
    no hour with it. Stretches without a partner, or of equal closes, have no row. Each task compares a
    block of a name's stretches with its whole history.
    """
    point = F.struct((F.unix_seconds("hour") / 3600).cast("long").alias("hour"), "close")
    series = closes.groupBy("name").agg(F.sort_array(F.collect_list(point)).alias("at"))
    blocks = series.select("name", F.col("at.hour").alias("hours"), F.col("at.close").alias("closes"), F.explode(F.sequence(F.lit(0), F.floor(F.size("at") / BLOCK))).alias("block"))

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, hours, prices, block in frame.itertuples(index=False):
                starts, found = shapes(np.asarray(hours), np.asarray(prices), length)
                rows = nearest(starts, found, slice(block * BLOCK, (block + 1) * BLOCK), length)
                yield pd.DataFrame([(name, *row) for row in rows], columns=["name", "start", "match", "distance"])

    hour = lambda c: F.timestamp_seconds(F.col(c) * 3600)
    found = blocks.repartition("name", "block").mapInPandas(compared, "name string, start long, match long, distance double")
    return found.select("name", hour("start").alias("start_hour"), hour("match").alias("match_hour"), "distance")


def crossover_backtest(closes: DataFrame, short: int = 24, long: int = 168) -> DataFrame:
    """``name, steps, held, entries, rule_return, hold_return`` of holding a name while its price trends up.

    From its ``long``-th close on, a name is held to the next close if the mean of the latest ``short``
    closes is above that of the latest ``long``; means that differ by no more than rounding are equal.
    """
    order = Window.partitionBy("name").orderBy("hour")
    mean = lambda n: F.avg("close").over(order.rowsBetween(1 - n, 0))
    moves = closes.select("name", "hour", "close", F.row_number().over(order).alias("n"), F.lead("close").over(order).alias("next"), (mean(short) > mean(long) * (1 + 1e-12)).alias("held"))
    moves = moves.where((F.col("n") >= long) & F.col("next").isNotNull())
    moves = moves.withColumn("enters", F.col("held") & ~F.lag("held", 1, False).over(order))
    return moves.groupBy("name").agg(
        F.count("*").alias("steps"), F.count_if("held").alias("held"), F.count_if("enters").alias("entries"),
        (F.product(F.when(F.col("held"), F.col("next") / F.col("close")).otherwise(1.0)) - 1).alias("rule_return"),
        (F.max_by("next", "n") / F.min_by("close", "n") - 1).alias("hold_return"))
