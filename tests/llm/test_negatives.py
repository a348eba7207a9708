"""Hard negatives against comparing every row with every anchor. All vectors are made up for the tests."""

import numpy as np
import pytest

from tickstream.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score int, block int"


def _expected(rows, step):
    fine = {}
    for i, v, label, *_ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v):
            fine[i] = (np.array([*v, *[0.0] * (12 - len(v))]), label)
    want = set()
    for a, (va, label) in fine.items():
        if a % step:
            continue
        scored = sorted((-float(v @ va), i, other) for i, (v, other) in fine.items() if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            fits = [(i, -n) for n, i, other in scored if other != label and -50 * s <= -100 * n <= -95 * s][:3]
            want |= {(a, p, rank, i, -s, n) for rank, (i, n) in enumerate(fits, 1)}
    return want


@pytest.mark.parametrize("kind", ["spread", "clusters", "copies"])
def test_equals_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(negatives, "BLOCK", 100)
    rng = np.random.default_rng(len(kind))
    x = rng.normal(size=(700, 12)) * 40
    if kind == "clusters":
        x = np.repeat(rng.normal(size=(14, 12)) * 90, 50, axis=0) + x / 8
    if kind == "copies":
        x[100:450] = x[0]
    rows = [(i, np.floor(v).tolist(), int(label), 0, 0) for i, (v, label) in enumerate(zip(x, rng.integers(0, 4, 700)))]
    rows += [(800, None, 1, 0, 0), (810, [float("nan")] * 12, 1, 0, 0), (820, [1.0, None], 1, 0, 0), (830, rows[0][1], None, 0, 0), (None, rows[0][1], 1, 0, 0)]
    rows += [(840, [0.0] * 12, 1, 0, 0), (850, [], 2, 0, 0), (860, [30.0, 5.0], 3, 0, 0)]
    table = spark.createDataFrame([*rows, *rows[:30]], SCHEMA)
    got = negatives.hard_negatives(table, "vec_id % 10 = 0").collect()
    want = _expected(rows, 10)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_without_rows_or_other_labels(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)], 1, 0, 0) for i in range(20)], SCHEMA)
    assert negatives.hard_negatives(table, "vec_id % 10 = 0").count() == 0
    assert negatives.hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0


def test_far_nodes_are_skipped():
    rng = np.random.default_rng(3)
    import pandas as pd

    x = np.repeat(rng.normal(size=(20, 12)), 60, axis=0) + rng.normal(size=(1200, 12)) / 50
    sphere = negatives.Sphere(float(np.linalg.norm(x, axis=1).max()), 12)
    tree = negatives.CoverTree(sphere, pd.DataFrame({"id": range(1200), "label": "a", "vector": list(x)}))
    lower, upper = sphere.bounds(x[0], tree.root.centres, tree.root.radii)
    for child, low, high in zip(tree.root.children, lower, upper):
        rows, nodes = [], [child]
        while nodes:
            node = nodes.pop()
            rows += node.rows.tolist()
            nodes += node.children
        assert ((x[rows] @ x[0] >= low) & (x[rows] @ x[0] <= high)).all()
    assert (upper < np.sort(x @ x[0])[-5]).any()
