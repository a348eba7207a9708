"""Text quality on an ordered scale, by cumulative-link regression over hashed text.

One set of weights scores a text and ordered thresholds cut the score into grades: the probability of a
grade above k is the logistic function of the score less threshold k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.recipes import rolling_hash

BUCKETS = 1 << 13
SAMPLE = 4000
"""Most rated documents that a model is fitted on."""
LEAST_TAIL = 0.5
"""Texts are rejected below this probability of a grade above the lowest."""


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams; all zero for an empty text.

    The last bucket holds the share of passages of 16 bytes that the text has had before.
    """
    raw = np.frombuffer((text or "").encode(), dtype="u1")
    if not len(raw):
        return np.zeros(BUCKETS, dtype="f4")
    data = np.concatenate([raw, np.array([10, 10], dtype="u1")]).astype("u4")
    codes = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(2654435761)
    found = np.sqrt(np.bincount(codes >> np.uint32(19), minlength=BUCKETS) / len(codes)).astype("f4")
    passages = np.sort(rolling_hash(raw))
    found[-1] = np.count_nonzero(passages[1:] == passages[:-1]) / len(passages)
    return found


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[str | None]) -> np.ndarray:
        """Per text the probabilities of a grade above 0, above 1 and so on."""
        scores = np.array([features(text) @ self.weights for text in texts], dtype="f8").reshape(-1, 1)
        return _logistic(scores - self.thresholds)


def fit(x: np.ndarray, grades: np.ndarray, top: int, steps: int = 400, rate: float = 0.3, shrink: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood with an L2 penalty, by Adam on all rows.

    Thresholds are the first one plus positive gaps, which keeps them in order. Grades weigh equally
    in sum, however rare they are.
    """
    above = (grades[:, None] > np.arange(top)).astype("f8")
    share = np.bincount(grades, minlength=top + 1)
    each = (len(grades) / np.maximum(share, 1) / np.count_nonzero(share))[grades]
    state = np.concatenate([np.zeros(x.shape[1]), [0.0], np.zeros(top - 1)])
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        gaps = np.exp(state[x.shape[1] + 1 :])
        cuts = state[x.shape[1]] + np.concatenate([[0.0], np.cumsum(gaps)])
        tail = _logistic((x @ state[: x.shape[1]].astype("f4"))[:, None] - cuts)
        full = np.concatenate([np.ones((len(x), 1)), tail, np.zeros((len(x), 1))], axis=1)
        slope = np.concatenate([np.zeros((len(x), 1)), tail * (1 - tail), np.zeros((len(x), 1))], axis=1)
        rows = np.arange(len(x))
        chance = np.maximum(full[rows, grades] - full[rows, grades + 1], 1e-9)
        by_score = -each * (slope[rows, grades] - slope[rows, grades + 1]) / chance
        by_cut = np.zeros((len(x), top + 2))
        by_cut[rows, grades] += each * slope[rows, grades] / chance
        by_cut[rows, grades + 1] -= each * slope[rows, grades + 1] / chance
        by_cut = by_cut[:, 1:-1].mean(axis=0)
        pull = (by_score.astype("f4") @ x) / len(x) + shrink * state[: x.shape[1]]
        gradient = np.concatenate([pull, [by_cut.sum()], [by_cut[k + 1 :].sum() * g for k, g in enumerate(gaps)]])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        state -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(state[x.shape[1] + 1 :])
    return OrdinalModel(state[: x.shape[1]].astype("f4"), state[x.shape[1]] + np.concatenate([[0.0], np.cumsum(gaps)]))


def train(docs: DataFrame, ratings: DataFrame, top: int = 2, sample: int = SAMPLE) -> OrdinalModel:
    """Fit on at most ``sample`` rated documents, drawn by a hash of their id.

    ``ratings`` holds ``doc_id, grade`` with grades 0 to ``top``; other grades, nulls and ratings of
    unknown documents are left out. Without any rated text the model gives every text the same grade.
    """
    chosen = ratings.select(F.col("doc_id").cast("long"), F.col("grade").cast("int")).where(F.col("grade").between(0, top) & F.col("doc_id").isNotNull())
    chosen = chosen.orderBy(F.xxhash64(F.lit(3), "doc_id"), "doc_id", "grade").limit(sample)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [features(text) for text in frame["text"]]
            filled = [np.flatnonzero(f) for f in found]
            yield pd.DataFrame({"grade": frame["grade"], "at": [i.astype("i2") for i in filled], "value": [f[i] for f, i in zip(found, filled)]})

    texts = docs.where("text != ''").select(F.col("doc_id").cast("long"), "text")
    rows = texts.join(chosen, "doc_id").select("text", "grade").mapInPandas(run, "grade int, at array<short>, value array<float>").toPandas()
    x = np.zeros((len(rows), BUCKETS), dtype="f4")
    for i, (at, value) in enumerate(zip(rows["at"], rows["value"])):
        x[i, np.asarray(at)] = value
    return fit(x, rows["grade"].to_numpy(dtype=int), top) if len(rows) else OrdinalModel(np.zeros(BUCKETS, dtype="f4"), np.zeros(top))


def tails(spark: SparkSession, model: OrdinalModel, text: Column) -> Column:
    """An array column: the probability of a grade above 0, above 1 and so on."""
    shipped = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield pd.Series(list(shipped.value.tails(some.tolist())))

    return run(text)


def grade(docs: DataFrame, model: OrdinalModel, least_tail: float = LEAST_TAIL) -> DataFrame:
    """``doc_id, expected_grade, tail, accepted`` of every row of ``docs`` (``doc_id, text``).

    ``tail`` is the probability of a grade above the lowest, and texts with at least ``least_tail`` are
    accepted. The model is the same for every language and length. A null or empty text has grade 0
    and is rejected. Rows are judged one by one, so repeated rows get equal results.
    """
    scored = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scored = scored.select("doc_id", F.octet_length("text").alias("size"), tails(docs.sparkSession, model, F.col("text")).alias("tails"))
    some = F.col("size") > 0
    return scored.select(
        "doc_id", F.when(some, F.aggregate("tails", F.lit(0.0), lambda a, b: a + b)).otherwise(0.0).alias("expected_grade"),
        F.when(some, F.col("tails")[0]).otherwise(0.0).alias("tail"),
    ).withColumn("accepted", (F.col("tail") >= least_tail) & (F.col("tail") > 0))


def accepted(docs: DataFrame, model: OrdinalModel, least_tail: float = LEAST_TAIL) -> DataFrame:
    """The rows of ``docs`` whose text is accepted, with all their columns."""
    return docs.where((F.octet_length("text") > 0) & (tails(docs.sparkSession, model, F.coalesce(F.col("text"), F.lit("")))[0] >= least_tail))


def ratings(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from marks of quality and toxicity: 0 poor, 1 readable but toxic, 2 good."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))
