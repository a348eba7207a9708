"""Hard negatives: for each anchor and positive, the most similar rows of other labels that are not too similar.

Vectors get one more component that brings all of them to the same norm. They then lie on a sphere,
where the inner product with an anchor falls as the angle to it grows, and a cover tree can bound the
inner products below a node by the node's angle and radius. The upper level of the tree is a bounded set
of centres that deals the vectors to blocks; every block holds the tree below it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.graph import stored

BLOCK = 2048
"""Vectors whose tree is built in one piece; a centre with more of them has several blocks."""
MOST_CENTRES = 1024
MOST_TASKS = 10_000
LEAF = 32
SLACK = 1e-6
"""Angles are rounded by less than this."""
VECTOR = "id long, label string, vector array<double>"


def _filled(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, with zeros after the end of shorter ones."""
    if all(len(v) == width for v in vectors):
        return np.array(vectors.tolist(), dtype="f8").reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


@dataclass
class Sphere:
    """Vectors of at most ``norm`` and ``width`` components, lifted to that norm."""

    norm: float
    width: int

    def angles(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        lift = lambda x: np.sqrt(np.maximum(self.norm**2 - (x * x).sum(axis=1), 0))
        return np.arccos(np.clip((some @ others.T + np.outer(lift(some), lift(others))) / self.norm**2, -1, 1))

    def bounds(self, anchor: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of ``anchor`` with any vector within ``radii`` of ``centres``."""
        size = float(np.linalg.norm(anchor)) * self.norm
        angle = np.arccos(np.clip(centres @ anchor / size, -1, 1)) if size else np.zeros(len(centres))
        room = size * SLACK
        return size * np.cos(np.minimum(angle + radii + SLACK, np.pi)) - room, size * np.cos(np.maximum(angle - radii - SLACK, 0)) + room


@dataclass
class Node:
    """``rows`` hang here directly; ``children`` cover further rows within ``radii`` of their ``centres``."""

    rows: np.ndarray
    children: list[Node]
    centres: np.ndarray
    radii: np.ndarray


class CoverTree:
    """Each level halves the radius; a node's centres are further apart than the radius of its children."""

    def __init__(self, sphere: Sphere, rows: pd.DataFrame):
        rows = rows[~pd.DataFrame({"id": rows["id"], "v": [v.tobytes() for v in rows["vector"]]}, index=rows.index).duplicated()]
        self.sphere, self.ids, self.labels = sphere, rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = _filled(rows["vector"], sphere.width)
        self.root = self._node(np.arange(len(rows)), sphere.angles(self.vectors, self.vectors))

    def _node(self, rows: np.ndarray, angles: np.ndarray) -> Node:
        near = angles[rows[0], rows].max() / 2
        alone, groups = [], []
        if len(rows) <= LEAF or near < SLACK:
            alone = rows
        else:
            while len(rows):
                inside = angles[rows[0], rows] <= near
                inside[0] = True
                if np.count_nonzero(inside) > 1:
                    groups.append(rows[inside])
                else:
                    alone.append(rows[0])
                rows = rows[~inside]
        radii = np.array([angles[group[0], group].max() for group in groups])
        return Node(np.array(alone, dtype=int), [self._node(group, angles) for group in groups], self.vectors[[group[0] for group in groups]], radii)

    def best(self, anchor: np.ndarray, usable: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
        """For each window from low to high the ``k`` greatest inner products of usable rows within it.

        Nodes are visited by their upper bound, greatest first. One whose bounds lie outside what every
        window still needs is skipped with all below it. Results are ``(-score, id)`` in order.
        """
        found: list[list[tuple[float, int]]] = [[] for _ in lows]
        needed = lows.copy()
        heap, order = [(-np.inf, 0, self.root)], 0
        while heap and -heap[0][0] >= needed.min():
            node = heapq.heappop(heap)[2]
            rows = node.rows[usable[node.rows]]
            scores = self.vectors[rows] @ anchor
            for i, high in enumerate(highs):
                fits = np.flatnonzero((scores >= needed[i]) & (scores <= high))
                if len(fits):
                    first = fits[np.lexsort((self.ids[rows[fits]], -scores[fits]))[:k]]
                    found[i] = sorted([*found[i], *zip((-scores[first]).tolist(), self.ids[rows[first]].tolist())])[:k]
                    if len(found[i]) == k:
                        needed[i] = max(needed[i], -found[i][-1][0])
            if node.children:
                lower, upper = self.sphere.bounds(anchor, node.centres, node.radii)
                open_ = ((upper[:, None] >= needed) & (lower[:, None] <= highs)).any(axis=1)
                for child in np.flatnonzero(open_).tolist():
                    order += 1
                    heapq.heappush(heap, (-upper[child], order, node.children[child]))
        return found


class Index:
    """The vectors of a table, dealt to blocks by the nearest of a bounded number of centres."""

    def __init__(self, rows: DataFrame):
        square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
        n, norm, width = rows.agg(F.count("*"), F.sqrt(F.max(square)), F.max(F.size("vector"))).first()
        sphere = self.sphere = Sphere(norm or 1.0, width or 0)
        drawn = rows.orderBy(F.xxhash64(F.lit(29), "id"), "id").limit(max(1, min(MOST_CENTRES, -(-n // BLOCK)))).toPandas()
        centres = self.centres = _filled(drawn["vector"], sphere.width)

        def dealt(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    angles = sphere.angles(_filled(frame["vector"], sphere.width), centres)
                    yield frame.assign(centre=angles.argmin(axis=1), angle=angles.min(axis=1))

        self.rows = stored(rows.mapInPandas(dealt, VECTOR + ", centre int, angle double"))
        held = self.rows.groupBy("centre").agg(F.max("angle").alias("radius"), F.count("*").alias("n")).toPandas().set_index("centre").reindex(range(len(centres)))
        self.radii = held["radius"].fillna(0.0).to_numpy()
        self.blocks = np.ceil(held["n"].fillna(0).to_numpy() / BLOCK).astype(int)
        self.first = np.cumsum([0, *self.blocks])

    def search(self, asked: DataFrame, k: int, same_label: bool, where: str = "all") -> DataFrame:
        """``anchor, window, id, score``: the best ``k`` rows in each window of each anchor.

        ``asked`` holds ``id, label, vector, windows``, the last an array of ``window, low, high``. Anchors
        go only to the blocks whose bounds reach one of their windows; ``where`` narrows that to the
        blocks of the nearest centre (``home``) or to all others (``away``).
        """
        sphere, centres, radii, blocks, first = self.sphere, self.centres, self.radii, self.blocks, self.first

        def sent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                targets = []
                for vector, windows in zip(_filled(frame["vector"], sphere.width), frame["windows"]):
                    lower, upper = sphere.bounds(vector, centres, radii)
                    lows, highs = np.array([[w["low"], w["high"]] for w in windows]).T
                    reached = ((upper[:, None] >= lows) & (lower[:, None] <= highs)).any(axis=1)
                    home = sphere.angles(vector[None], centres)[0].argmin()
                    reached &= (np.arange(len(centres)) == home) == (where == "home") if where != "all" else True
                    targets.append([b for c in np.flatnonzero(reached) for b in range(first[c], first[c + 1])])
                yield frame.assign(block=targets)

        def answered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            current, held, tree = None, [], None
            for frame in frames:
                out = []
                for block, part in frame.groupby("block", sort=False):
                    if block != current:
                        current, held, tree = block, [], None
                    asking = part["windows"].notna()
                    if not asking.all():
                        held.append(part[~asking])
                    if asking.any() and held:
                        tree = tree or CoverTree(sphere, pd.concat(held))
                        part = part[asking]
                        for anchor, label, vector, windows in zip(part["id"], part["label"], _filled(part["vector"], sphere.width), part["windows"]):
                            usable = ((tree.labels == label) == same_label) & (tree.ids != anchor)
                            lows, highs = np.array([[w["low"], w["high"]] for w in windows]).T
                            for window, best in zip(windows, tree.best(vector, usable, lows, highs, k)):
                                out += [(anchor, window["window"], i, -score) for score, i in best]
                yield pd.DataFrame(out, columns=["anchor", "window", "id", "score"])

        window = "windows array<struct<window:long,low:double,high:double>>"
        part = F.pmod(F.xxhash64("id"), F.element_at(F.lit(np.maximum(blocks, 1).tolist()), F.col("centre") + 1))
        rows = self.rows.select((F.element_at(F.lit(first.tolist()), F.col("centre") + 1) + part).alias("block"), "id", "label", "vector", F.lit(None).cast(window.split(" ", 1)[1]).alias("windows"))
        asked = asked.select("id", "label", "vector", "windows").mapInPandas(sent, f"{VECTOR}, {window}, block array<long>")
        both = rows.unionByName(asked.withColumn("block", F.explode("block")))
        tasks = int(min(max(first[-1], 1), MOST_TASKS))
        dealt = both.repartitionById(tasks, F.pmod("block", F.lit(tasks)).cast("int")).sortWithinPartitions("block", F.col("windows").isNotNull())
        found = dealt.select("block", "id", "label", "vector", "windows").mapInPandas(answered, "anchor long, window long, id long, score double")
        return _ranked(found, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column | str, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vec_id, embedding, label``.

    Scores are inner products with the anchor, higher ones first, ties by smaller id. An anchor's
    positives are its first ``positives`` other rows of the same label. For each of them come the first
    ``negatives`` rows of other labels that score from ``least_percent`` to ``most_percent`` hundredths of
    the positive; a positive for which there are none has no row. Every row is searched, and where all
    components are integers the scores are exact.

    Rows with a null id or label, or a vector that is null or holds a null or non-finite component, take no
    part. Shorter vectors count as if filled up with zeros. Rows that repeat an id and its vector count
    once; an anchor's id with several vectors asks with the least of them. Other columns are not read.
    """
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("vector"), chosen.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & fine)
    index = Index(rows.drop("asks"))
    anchors = stored(rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.label", "v.vector"))

    asked = lambda low: F.array(F.struct(F.lit(0).cast("long").alias("window"), low.alias("low"), F.lit(float("inf")).alias("high")))
    near = stored(index.search(anchors.withColumn("windows", asked(F.lit(float("-inf")))), positives, True, "home"))
    reached = near.where(F.col("rank") == positives).select(F.col("anchor").alias("id"), "score")
    rest = anchors.join(reached, "id", "left").withColumn("windows", asked(F.coalesce("score", F.lit(float("-inf")))))
    found = near.unionByName(index.search(rest, positives, True, "away")).drop("rank")
    found = stored(_ranked(found, positives).select("anchor", F.col("id").alias("positive"), "score"))

    part = lambda percent: F.col("score") * percent / 100
    windows = found.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct(F.col("positive").alias("window"), part(least_percent).alias("low"), part(most_percent).alias("high"))).alias("windows"))
    mined = index.search(anchors.join(windows, "id"), negatives, False).withColumnsRenamed({"window": "positive", "id": "negative_id", "score": "negative_score"})
    return mined.join(found, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", "negative_id", F.col("score").alias("positive_score"), "negative_score"
    )
