"""Groups that hold many items just below the threshold, and joins on a key that many rows share."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tickstream.llm import graph, minhash, vectors
from tickstream.llm.graph import spread_join


def chained(positions, reach):
    """Per item the first item that steps of at most ``reach`` lead to."""
    order, found = sorted(range(len(positions)), key=lambda i: positions[i]), {}
    group = []
    for before, i in zip([None, *order], order):
        if before is not None and positions[i] - positions[before] > reach:
            found |= dict.fromkeys(group, min(group))
            group = []
        group.append(i)
    return found | dict.fromkeys(group, min(group))


def test_rows_of_a_frequent_key_are_dealt_out(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 700).alias("key"))
    other = spark.range(-1, 500).select(F.col("id").alias("key"), (F.col("id") * 2).alias("twice"))
    got = spread_join(rows, other, "key")
    assert sorted(map(tuple, got.select("id", "key", "twice").collect())) == sorted(map(tuple, rows.join(other, "key").select("id", "key", "twice").collect()))
    assert spread_join(rows.limit(0), other, "key").count() == 0


@pytest.mark.parametrize("few", [0, graph.FEW])
def test_components_of_a_chain_a_hub_and_a_ring(spark, monkeypatch, few):
    monkeypatch.setattr(graph, "FEW", few)
    chain = [(i, i + 1) for i in range(10, 40)]
    hub = [(500, i) for i in range(501, 900)] + [(899, 450)]
    ring = [(1000, 1002), (1002, 1001), (1001, 1000), (1000, 1000), (1000, None)]
    links = spark.createDataFrame(chain[::-1] + hub + ring, "a long, b long")
    got = {r.id: r.component for r in graph.components(links).collect()}
    assert got == dict.fromkeys(range(11, 41), 10) | dict.fromkeys(range(500, 900), 450) | dict.fromkeys([1001, 1002], 1000)
    assert graph.components(links.limit(0)).count() == 0


def test_vectors_around_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    draw = random.Random(4)
    angles = [draw.uniform(0, 5.5) for _ in range(60)]
    table = spark.createDataFrame([(i, [math.cos(a), math.sin(a)], 1) for i, a in enumerate(angles)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.component_id, r.n_links) for r in vectors.near_vectors(table).collect()}
    reach = math.acos(0.98)
    groups = chained(angles, reach)
    assert len(set(groups.values())) > 2
    assert got == {i: (groups[i], sum(abs(a - b) <= reach for b in angles) - 1) for i, a in enumerate(angles)}


def test_small_groups_are_compared_together(spark, monkeypatch):
    calls = {name: spark.sparkContext.accumulator(0) for name in ("_counted", "_linked")}

    def counting(name):
        run, seen = getattr(vectors, name), calls[name]

        def counted(frame, least):
            seen.add(1)
            return run(frame, least)

        return counted

    for name in calls:
        monkeypatch.setattr(vectors, name, counting(name))
    # Made-up vectors, three for each way and label: two point almost the same way, the third just too far from them.
    draw = random.Random(6)
    ways = [[draw.gauss(0, 1) for _ in range(24)] for _ in range(100)]
    aside = [[x + draw.gauss(0, 0.3) for x in way] for way in ways]
    three = lambda i: (ways[i], [x + 0.001 for x in ways[i]], aside[i])
    rows = [(3 * i + k, vector, i // 100) for i in range(200) for k, vector in enumerate(three(i % 100))]
    got = {r.vec_id: (r.component_id, r.n_links) for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    cosine = lambda v, w: sum(x * y for x, y in zip(v, w)) / math.hypot(*v) / math.hypot(*w)
    want = {}
    for i in range(200):
        linked = [[cosine(v, w) >= 0.98 for w in three(i % 100)] for v in three(i % 100)]
        alone = not any(linked[2][:2])
        want |= {3 * i + k: (3 * i + 2 if k == 2 and alone else 3 * i, sum(linked[k]) - 1) for k in range(3)}
    assert got == want
    assert all(0 < seen.value < 20 for seen in calls.values())


def test_documents_around_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 16)
    draw = random.Random(5)
    starts = [draw.randrange(1500) for _ in range(150)]
    table = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(s, s + 101))) for i, s in enumerate(starts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(table, words=2).collect()}
    groups = chained(starts, 11)  # 100 pairs of words moved by 11 share 89 of 111
    assert len(set(groups.values())) > 5
    assert got == groups
