"""Groups of names whose hourly returns move together.

Every two names are compared, but never as rows: names are dealt to blocks, and each pair of blocks is one
task of a few matrix products. A task reports which of its names hang together, so what leaves it grows
with its names and not with their pairs. The work itself grows with the square of the number of names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256
HOURS_AT_ONCE = 4096


def _gathered(links: DataFrame, turn: int) -> DataFrame:
    """``id, place`` of every end of ``links``, with one place for each component.

    Every item moves to the neighbour, or itself, that comes first in an order drawn anew for each pass.
    That leaves a fraction of the places, and only links between these go on, so even long chains take few passes.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    drawn = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("draw"), F.col(c).alias("id"))
    moved = both.groupBy("a").agg(F.min(drawn("b")).alias("first")).select(F.col("a").alias("id"), F.least("first", drawn("a"))["id"].alias("place")).checkpoint()
    place = lambda end: moved.select(F.col("id").alias(end), F.col("place").alias("of_" + end))
    rest = links.join(place("a"), "a").join(place("b"), "b").where("of_a != of_b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct().checkpoint()
    if rest.isEmpty():
        return moved
    further = _gathered(rest, turn + 1).select(F.col("id").alias("place"), F.col("place").alias("last"))
    return moved.join(further, "place", "left").select("id", F.coalesce("last", "place").alias("place"))


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of every end of ``links`` (``a, b``): the smallest id that links lead to."""
    found = _gathered(links.select("a", "b"), 0).checkpoint()
    return found.join(found.groupBy("place").agg(F.min("id").alias("component")), "place").select("id", "component")


def linked(names: pd.DataFrame, least_hours: int, least_corr: float) -> np.ndarray:
    """Whether each name of the first block correlates with each of the second, over the hours that both have.

    ``names`` holds ``side`` (0, 1 or, for a block met with itself, 2), ``hours`` and ``returns``.
    """
    sides = [names[names["side"] != 1], names[names["side"] != 0]]
    hours = np.unique(np.concatenate(names["hours"].tolist()))
    sums = np.zeros((6, len(sides[0]), len(sides[1])))
    for start in range(0, len(hours), HOURS_AT_ONCE):
        some = hours[start : start + HOURS_AT_ONCE]
        values, held = [], []
        for side in sides:
            x, m = np.zeros((2, len(side), len(some)))
            for row, (at, returns) in enumerate(zip(side["hours"], side["returns"])):
                inside = (at >= some[0]) & (at <= some[-1])
                place = np.searchsorted(some, at[inside])
                x[row, place], m[row, place] = returns[inside], 1
            values.append(x)
            held.append(m)
        (x, y), (mx, my) = values, held
        sums += [mx @ my.T, x @ my.T, mx @ y.T, (x * x) @ my.T, mx @ (y * y).T, x @ y.T]
    n, x, y, xx, yy, xy = sums
    with np.errstate(invalid="ignore", divide="ignore"):
        varies_x, varies_y = xx - x * x / n, yy - y * y / n
        known = (n >= least_hours) & (varies_x > 1e-12 * xx) & (varies_y > 1e-12 * yy)
        return known & ((xy - x * y / n) / np.sqrt(varies_x * varies_y) >= least_corr)


def comovement_groups(returns: DataFrame, least_hours: int = 30, least_corr: float = 0.9) -> DataFrame:
    """``name, component, size`` of every name that is linked with another, from ``name, hour, ret``.

    Two names are linked if they share at least ``least_hours`` hours and their returns over these
    correlate by at least ``least_corr``; returns that do not vary correlate with nothing. ``component``
    is the smallest name that links lead to, and ``size`` the number of names in the component.
    """
    series = returns.select("name", F.struct((F.unix_seconds("hour") / 3600).cast("long").alias("hour"), "ret").alias("at")).groupBy("name").agg(F.sort_array(F.collect_list("at")).alias("at"))
    series = series.where(F.size("at") >= least_hours).select("name", F.col("at.hour").alias("hours"), F.col("at.ret").alias("returns")).checkpoint()
    blocks = max(1, -(-series.count() // BLOCK))
    dealt = series.withColumn("own", F.pmod(F.xxhash64("name"), F.lit(blocks))).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    met = dealt.select(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), side.alias("side"), "name", "hours", "returns")

    def forest(names: pd.DataFrame) -> pd.DataFrame:
        """Each name that is linked within the task, with the least name that it hangs together with."""
        found = linked(names, least_hours, least_corr)
        one, other = (names.loc[names["side"] != side, "name"].to_numpy() for side in (1, 0))
        parent: dict[str, str] = {}

        def top(name: str) -> str:
            while parent.setdefault(name, name) != name:
                parent[name] = name = parent[parent[name]]
            return name

        for row, column in zip(*np.nonzero(found)):
            if one[row] != other[column]:
                low, high = sorted((top(one[row]), top(other[column])))
                parent[high] = low
        return pd.DataFrame([(name, top(name)) for name in list(parent) if top(name) != name], columns=["a", "b"], dtype=object)

    links = met.groupBy("i", "j").applyInPandas(forest, "a string, b string").distinct().checkpoint()
    found = components(links)
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return found.join(sizes, "component").select(F.col("id").alias("name"), "component", "size")
