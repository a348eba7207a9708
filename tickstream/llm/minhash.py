"""Near-duplicate documents: MinHash bands propose pairs, a sequential Bayesian test prunes them, and
full shingle sets decide.

Documents with equal shingle sets form a class that is compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.graph import components_in_buckets, meetings, number_join, sharing, stored

BANDS, ROWS = 32, 5
"""Pairs of similarity 0.8 share none of 32 bands of 5 hashes in 3 of a million cases."""
BATCH = 16
BLOCK, SLICE = 512, 2048
"""Documents of a large group are compared in blocks of about this many, by so many shingles at a time."""
LONG = 1 << 15
"""A text of this many bytes takes as much room in a block as two short ones, and so on."""
MISS = 1e-6
"""The Bayesian test drops a pair once its similarity reaches the threshold with less than this probability."""


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer words than
    a shingle has is one shingle; a text without words has none.
    """
    found = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").encode().lower().split()), dtype="u8")
    size = min(words, len(found))
    if not size:
        return found
    mixed = np.full(len(found) - size + 1, size, dtype="u8")
    for i in range(size):
        mixed = (mixed ^ found[i : len(found) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The least value of each random function over the set."""
    low = (hashes >> np.uint64(32)).astype("u4")
    parts = [(low[i : i + 4096, None] * seeds[0] + seeds[1]).min(axis=0) for i in range(0, len(low), 4096)]
    return np.min(parts, axis=0)


def buckets(signed: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    keys = np.arange(1, BANDS + 1, dtype="u8")
    for part in signed.astype("u8").reshape(BANDS, ROWS).T:
        keys = (keys ^ part) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view("i8")


def least_matches(share: float, hashes: int = BANDS * ROWS, batch: int = BATCH, miss: float = MISS) -> np.ndarray:
    """After each batch, the fewest equal hashes at which similarity ``share`` is still possible.

    With a flat prior, ``m`` of ``n`` equal hashes leave the similarity a Beta(m+1, n-m+1) posterior,
    whose upper tail is a binomial sum.
    """
    least = []
    for n in range(batch, hashes + 1, batch):
        tail = np.cumsum([comb(n + 1, k) * share**k * (1 - share) ** (n + 1 - k) for k in range(n + 1)])
        least.append(int(np.argmax(tail >= miss)))
    return np.array(least)


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """Each row's set size and digest, its bands' keys, and a sketch: the last byte of each hash.

    Bytes agree whenever hashes do, and for one in 256 others, so a sketch rules out no pair that the
    signature would keep.
    """
    seeds = np.random.default_rng(17).integers(0, 1 << 32, (2, BANDS * ROWS), dtype="u4")
    seeds[0] |= 1

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                found = shingles(text, words)
                signed = signature(found, seeds) if len(found) else None
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), *((None, None) if signed is None else (signed.astype("u1").tobytes(), buckets(signed)))))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_id", "sketch", "buckets"]).assign(doc_id=frame["doc_id"].values)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, n_shingles long, set_id binary, sketch binary, buckets array<long>")


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that the signatures do not rule out, compared batch by batch."""
    least = least_matches(percent / 100)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                one, other = (np.frombuffer(b"".join(frame[c]), dtype="u1").reshape(len(frame), -1) for c in ("sa", "sb"))
                rows, matches = np.arange(len(frame)), np.zeros(len(frame), dtype=int)
                for i, fewest in enumerate(least):
                    part = slice(i * BATCH, (i + 1) * BATCH)
                    matches = matches + (one[rows, part] == other[rows, part]).sum(axis=1)
                    rows, matches = rows[matches >= fewest], matches[matches >= fewest]
                frame = frame.iloc[rows]
            yield frame[["a", "b"]]

    side = lambda x: classes.select(F.col("id").alias(x), F.col("sketch").alias("s" + x))
    return number_join(stored(pairs), side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb").mapInPandas(run, "a long, b long")


def _links(pairs: DataFrame, texts: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose full shingle sets are similar enough."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, seen = None, None
        for frame in frames:
            frame, linked = frame.sort_values("a"), []
            for a, ta, tb in zip(frame["a"], frame["ta"], frame["tb"]):
                if last != (a, ta):
                    last, seen = (a, ta), shingles(ta, words)
                other = shingles(tb, words)
                both = len(np.intersect1d(seen, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(seen) + len(other) - both))
            yield frame.loc[linked, ["a", "b"]]

    side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias("t" + x))
    likely = stored(_likely(pairs, classes, percent))
    return stored(number_join(likely, side("a"), "a").join(side("b"), "b").select("a", "b", "ta", "tb").mapInPandas(run, "a long, b long").distinct())


def _linked(frame: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """Links between the documents of two blocks, one for each document and component.

    Set sizes and intersections come from products of document-by-shingle matrices, a slice of the
    shingles at a time.
    """
    block = frame["block"].to_numpy()
    one, other = np.flatnonzero(block == frame["i"].iloc[0]), np.flatnonzero(block == frame["j"].iloc[0])
    sets = [shingles(text, words) for text in frame["text"]]
    sizes = np.array([len(found) for found in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared, row = times[column] > 1, np.repeat(np.arange(len(sets)), sizes)
    number = np.cumsum(times > 1) - 1
    column, row = number[column[shared]], row[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    both = np.zeros((len(one), len(other)), dtype="f4")
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, SLICE):
        part = slice(*np.searchsorted(column, [start, start + SLICE]))
        holds = np.zeros((len(sets), SLICE), dtype="f4")
        holds[row[part], column[part] - start] = 1
        both += holds[one] @ holds[other].T
    ids, own = frame["id"].to_numpy(), frame["c"].to_numpy()
    near = 100 * both >= percent * (sizes[one][:, None] + sizes[other] - both)
    a, b = np.nonzero(near & (own[one][:, None] != own[other]))
    found = pd.DataFrame({"a": ids[one[a]], "b": ids[other[b]], "c": own[other[b]]}).drop_duplicates(["a", "c"])
    return found[["a", "b"]]


def _links_in_groups(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between components of the same group (``main, id, c``), whose documents meet in blocks."""
    weights = texts.groupBy(F.col("doc_id").alias("id")).agg(F.sum(1 + F.octet_length("text") / LONG).alias("weight"))
    met = meetings(stored(groups.join(weights, "id")), BLOCK)
    rows = met.join(texts.withColumnRenamed("doc_id", "id"), "id")
    return stored(rows.groupBy("main", "i", "j").applyInPandas(lambda frame: _linked(frame, words, percent), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs`` (``doc_id, text``).

    Documents are linked when the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``percent`` hundredths. ``component_id`` is the smallest id that links lead to; the document
    with that id is kept. Texts that are null or without words have no shingles and are linked with
    nothing. Rows that share an id are one document: they stay or go together, and links of any of
    their texts count. A row without an id has no component and is kept. Other columns are not read.
    """
    signed = stored(_signed(docs, words))
    classes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("id")))
    first = signed.select("set_id", F.col("doc_id").alias("id"), "sketch", "buckets").join(classes, ["set_id", "id"], "left_semi")
    members = sharing(first.select("id", F.explode("buckets").alias("bucket")))
    ids = stored(members.select("id").distinct())
    compared = stored(first.select("id", "sketch").join(ids, "id", "left_semi").dropDuplicates(["id", "sketch"]))
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi"))
    found = components_in_buckets(members, lambda pairs: _links(pairs, texts, compared, words, percent), lambda groups: _links_in_groups(groups, texts, words, percent))

    ids = signed.where("n_shingles > 0 and doc_id is not null").join(classes.select("set_id", "id"), "set_id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    return _with_components(signed, ids, found)


def _with_components(signed: DataFrame, ids: DataFrame, found: DataFrame) -> DataFrame:
    """Give every row the component of its class."""
    least = ids.join(found.withColumnRenamed("id", "b"), "b", "left").groupBy("a").agg(F.min(F.coalesce("component", "b")).alias("component_id"))
    return signed.join(least.withColumnRenamed("a", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those whose document is a near duplicate of one with a smaller id."""
    gone = near_duplicates(docs, words, percent).where("not kept").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"].cast("long") == gone["gone"], "left_anti")
