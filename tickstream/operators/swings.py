"""Rises and falls of each name's price, found without reading a long history in one task.

What decides the swings of an hour are its turning points, and of those only the ones that later or earlier
points do not outdo. They are picked hour by hour in parallel; one pass over the few points left then finds
the swings of each name.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Point = tuple[float, int]
"""Price and time in microseconds."""


def turning_points(points: Iterator[Point], least: float) -> list[Point]:
    """The points of a series that can matter to swings of ``least`` or more.

    Points between two others on the way up or down go, and so does a turn back by less than ``least`` that
    the series then leaves behind. Of equal prices the first stays.
    """
    kept: list[Point] = []
    for point in points:
        while len(kept) > 1 and (kept[-1][0] - kept[-2][0]) * (point[0] - kept[-1][0]) > 0:
            kept.pop()
        if kept and kept[-1][0] == point[0]:
            continue
        kept.append(point)
        while len(kept) > 3:
            a, b, c, d = (price for price, _ in kept[-4:])
            up = b > a
            small = c / b - 1 > -least if up else c / b - 1 < least
            if not small or (c < a if up else c > a) or (d < b if up else d > b):
                break
            if d == b:
                del kept[-2:]
            else:
                del kept[-3:-1]
    return kept


class SwingFinder:
    """Follows one series; ``start`` and ``end`` are the current swing's first point and its extreme so far."""

    def __init__(self, least: float):
        self.least, self.rising = least, None
        self.high = self.low = None

    def add(self, point: Point) -> tuple[bool, Point, Point] | None:
        """Take the next point; returns a swing (whether it rises, its start and end) if this point ends one."""
        if self.high is None:
            self.high = self.low = point
            return None
        self.high, self.low = (point if point[0] > self.high[0] else self.high), (point if point[0] < self.low[0] else self.low)
        falls = self.rising is not False and point[0] / self.high[0] - 1 <= -self.least
        rises = self.rising is not True and point[0] / self.low[0] - 1 >= self.least
        if not falls and not rises:
            return None
        ended = None if self.rising is None else (self.rising, *self.current())
        self.rising = rises
        self.start = self.low if rises else self.high
        if rises:
            self.high = point
        else:
            self.low = point
        return ended

    def current(self) -> tuple[Point, Point]:
        return self.start, self.high if self.rising else self.low


def price_swings(prices: DataFrame, least: float = 0.05) -> DataFrame:
    """Swings of at least ``least`` in each name's prices, in series order (time, then price).

    ``name, direction, start_time, start_price, end_time, end_price, change, ended``. A rise ends at its
    highest row once a row lies ``least`` below that, a fall likewise, and the next swing starts there. The last
    swing of a name has not ended. Prices that are not finite and above 0 are left out.
    """
    rows = prices.where((F.col("price") > 0) & (F.col("price") < float("inf"))).select("name", "price", F.unix_micros("timestamp").alias("at"))

    def runs(frames: Iterator[pd.DataFrame], key: list[str]) -> Iterator[tuple[tuple, list[Point]]]:
        """Consecutive points with the same key; a long run comes in several parts."""
        for frame in frames:
            for found, part in frame.groupby(key, sort=False):
                yield found, list(zip(part["price"].tolist(), part["at"].tolist()))

    def thinned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept = [(name, *point) for (name, _), points in runs(iter([frame]), ["name", "hour"]) for point in turning_points(iter(points), least)]
            yield pd.DataFrame(kept, columns=["name", "price", "at"])

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["name", "rises", "start_price", "start", "end_price", "end", "ended"]
        name, finder = None, SwingFinder(least)
        for (now,), points in runs(frames, ["name"]):
            swings = []
            if now != name:
                if finder.rising is not None:
                    swings.append((name, finder.rising, *finder.current()[0], *finder.current()[1], False))
                name, finder = now, SwingFinder(least)
            for point in points:
                if swing := finder.add(point):
                    swings.append((name, swing[0], *swing[1], *swing[2], True))
            if swings:
                yield pd.DataFrame(swings, columns=columns)
        if finder.rising is not None:
            yield pd.DataFrame([(name, finder.rising, *finder.current()[0], *finder.current()[1], False)], columns=columns)

    hours = rows.withColumn("hour", F.floor(F.col("at") / 3_600_000_000)).repartition("name", "hour").sortWithinPartitions("name", "at", "price")
    points = hours.mapInPandas(thinned, "name string, price double, at long")
    swings = points.repartition("name").sortWithinPartitions("name", "at", "price").mapInPandas(
        found, "name string, rises boolean, start_price double, start long, end_price double, end long, ended boolean")
    return swings.select("name", F.when(F.col("rises"), "rise").otherwise("fall").alias("direction"), F.timestamp_micros("start").alias("start_time"), "start_price",
                         F.timestamp_micros("end").alias("end_time"), "end_price", (F.col("end_price") / F.col("start_price") - 1).alias("change"), "ended")
