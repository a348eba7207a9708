"""Near-duplicate vectors: cross-polytope hashing after fast Hadamard rotations.

A rotated vector hashes to its largest coordinate and that coordinate's sign. Each table joins a few
such hashes to a bucket, and near misses are probed as well: the buckets that the second largest
coordinates would give. Candidates are confirmed by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.graph import components_in_buckets, meetings, number_join, sharing, stored

TABLES, HASHES = 10, 3
BLOCK = 512
"""Vectors are compared in blocks of about this many: parts of a large component, or many small ones together."""


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, whose length is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x


def buckets(vectors: np.ndarray, tables: int = TABLES, hashes: int = HASHES) -> np.ndarray:
    """Per row and table the own bucket and ``hashes`` probed ones, as one row of numbers.

    Short vectors are padded to 32 coordinates, as few rotations differ in a space of few dimensions.
    """
    width = 1 << max(5, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width), dtype="f4")
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(23).choice(np.array([-1, 1], dtype="f4"), (tables * hashes, 3, width))
    rows, out = np.arange(len(vectors)), []
    for table in range(tables):
        best, second = [], []
        for three in signs[table * hashes : (table + 1) * hashes]:
            x = padded
            for sign in three:
                x = hadamard(x * sign)
            size = np.abs(x)
            code = lambda at, x=x: at * 2 + (x[rows, at] < 0)
            first = size.argmax(axis=1)
            best.append(code(first))
            size[rows, first] = -1
            second.append(code(size.argmax(axis=1)))
        for changed in range(-1, hashes):
            key = np.full(len(vectors), table, dtype="i8")
            for i in range(hashes):
                key = key * (2 * width) + (second[i] if i == changed else best[i])
            out.append(key)
    return np.array(out).T


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype="f8")
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pack(group: str, rows: int) -> Column:
    """A number that about ``BLOCK`` of the ``rows`` share, so that many small groups are compared in one call."""
    return F.pmod(F.xxhash64(group), F.lit(max(1, -(-rows // BLOCK)))).alias("pack")


def _counted(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of each vector to those of its component within one pair of blocks, weighted by how often the other vector occurs."""
    one, other = frame["i"].iloc[0], frame["j"].iloc[0]
    rows, columns = frame[frame["block"] == one], frame[frame["block"] == other]
    if not len(rows) or not len(columns):
        return pd.DataFrame({"id": [], "links": []}, dtype="int64")
    linked = (_unit(rows["vector"]) @ _unit(columns["vector"]).T >= least) & (rows["component"].to_numpy()[:, None] == columns["component"].to_numpy())
    if one == other:
        np.fill_diagonal(linked, False)
        return pd.DataFrame({"id": rows["id"], "links": linked @ columns["n"].to_numpy()})
    return pd.DataFrame({"id": [*rows["id"], *columns["id"]], "links": [*(linked @ columns["n"].to_numpy()), *(rows["n"].to_numpy() @ linked)]})


def _linked(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between the vectors of two blocks of the same group, one for each vector and component."""
    frame = frame.assign(team=frame.groupby(["main", "label"]).ngroup())
    one, other = frame[frame["block"] == frame["i"].iloc[0]], frame[frame["block"] == frame["j"].iloc[0]]
    if not len(one) or not len(other):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    own = other["c"].to_numpy()
    apart = (one["team"].to_numpy()[:, None] == other["team"].to_numpy()) & (one["c"].to_numpy()[:, None] != own)
    a, b = np.nonzero((_unit(one["vector"]) @ _unit(other["vector"]).T >= least) & apart)
    found = pd.DataFrame({"a": one["id"].to_numpy()[a], "b": other["id"].to_numpy()[b], "c": own[b]}).drop_duplicates(["a", "c"])
    return found[["a", "b"]]


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors of the same label are linked when their cosine, in double precision, is at least ``least``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id that links
    lead to, and the vector with that id is kept. Vectors that are null, zero or hold a null or
    non-finite component, and those without a label or id, are linked with nothing; vectors of different
    length neither. Rows that repeat a vector are linked with each other, so repeated rows count as
    vectors of their own. Other columns are not read.
    """
    x = F.col("vector")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), "label").withColumn(
        "usable", F.coalesce(fine & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    )
    classes = rows.where("usable").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")).checkpoint()

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, same in frame.groupby(frame["vector"].str.len()):
                found = buckets(_unit(same["vector"]))
                yield pd.DataFrame({"id": np.repeat(same["id"], found.shape[1]), "label": np.repeat(same["label"], found.shape[1]), "key": found.ravel(), "size": len(same["vector"].iloc[0])})

    def confirm(pairs: DataFrame) -> DataFrame:
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    frame = frame[[len(v) == len(w) for v, w in zip(frame["va"], frame["vb"])]]
                for _, same in frame.groupby(frame["va"].str.len()) if len(frame) else ():
                    yield same.loc[(_unit(same["va"]) * _unit(same["vb"])).sum(axis=1) >= least, ["a", "b"]]

        side = lambda c: classes.select(F.col("id").alias(c), F.col("label").alias("l" + c), F.col("vector").alias("v" + c))
        both = number_join(stored(pairs), side("a"), "a").join(side("b"), "b").where("la = lb")
        return both.select("a", "b", "va", "vb").mapInPandas(run, "a long, b long").distinct().checkpoint()

    def confirm_groups(groups: DataFrame) -> DataFrame:
        groups = stored(groups.withColumn("weight", F.lit(1)))
        rows = meetings(groups, BLOCK).join(classes.select("id", "label", F.size("vector").alias("size"), "vector"), "id")
        return stored(rows.withColumn("pack", _pack("main", groups.count())).groupBy("pack", "size", "i", "j").applyInPandas(lambda frame: _linked(frame, least), "a long, b long").distinct())

    members = classes.select("id", F.xxhash64("label").alias("label"), "vector").mapInPandas(hashed, "id long, label long, key long, size int")
    found = components_in_buckets(sharing(members.select(F.xxhash64("label", "key", "size").alias("bucket"), "id")), confirm, confirm_groups)

    # Every link lies within a component, so comparing components in blocks counts each link once.
    placed = stored(found.unionByName(found.select(F.col("component").alias("id"), "component").distinct()))
    total = placed.count()
    blocks = placed.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = number_join(placed, blocks, "component", total).join(classes, "id").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pairs = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        _pack("component", total), F.size("vector").alias("size"), F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "block", "component", "id", "n", "vector"
    )
    counted = pairs.groupBy("pack", "size", "i", "j").applyInPandas(lambda frame: _counted(frame, least), "id long, links long")
    links = counted.groupBy("id").agg(F.sum("links").alias("links"))
    classes = classes.join(found, "id", "left").join(links, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    usable = rows.where("usable").join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    rest = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable.unionByName(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
