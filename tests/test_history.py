"""Regimes, recurring shapes, the crossover rule and price bands against plain Python."""

import collections
import datetime as dt
import itertools
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickstream.operators import history
from tickstream.operators.summaries import DailySketches
from tickstream.plans import prices
from tickstream.session import scratch_root

HOUR = dt.timedelta(hours=1)


def _rows(tables_dir):
    rows = pq.read_table(f"{tables_dir}/price_store.parquet").to_pylist()
    return {(r["name"], r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None), r["price"]) for r in rows}


@pytest.fixture(scope="module")
def closes():
    known = {}

    def of(tables_dir):
        if tables_dir not in known:
            found = collections.defaultdict(dict)
            for name, at, price in sorted(_rows(tables_dir)):
                found[name][at.replace(minute=0, second=0, microsecond=0)] = price
            known[tables_dir] = {name: {h: c for h, c in hours.items() if c > 0 and math.isfinite(c)} for name, hours in found.items()}
        return known[tables_dir]

    return of


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_regimes_equal_trying_every_split():
    rng = np.random.default_rng(1)
    for scale in ([1, 1, 1], [1, 9, 1], [1, 0, 5], [0, 0, 0]):
        returns = np.concatenate([rng.normal(size=6) * s for s in scale])
        cost = lambda ends: sum((b - a) * math.log(max(np.mean(returns[a:b] ** 2), 1e-12)) + 3 * math.log(18) for a, b in zip((0, *ends), ends))
        splits = [(*cut, 18) for k in range(5) for cut in itertools.combinations(range(3, 16), k) if all(b - a >= 3 for a, b in zip((0, *cut), (*cut, 18)))]
        assert history.regimes(returns, 3, 3.0) == list(min(splits, key=lambda ends: (round(cost(ends), 7), len(ends), ends)))


def test_volatility_regimes(spark, tables_dir, closes):
    got = collections.defaultdict(list)
    for r in prices.volatility_regimes(spark, tables_dir).orderBy("name", "regime").collect():
        got[r.name].append((r.regime, _utc(r.start_hour), _utc(r.end_hour), r.returns))
    for name, hours in closes(tables_dir).items():
        at = sorted(h for h in hours if h - HOUR in hours)
        returns = np.array([math.log(hours[h] / hours[h - HOUR]) for h in at])
        ends = history.regimes(returns, 24, 3.0) if len(at) >= 24 else []
        assert got.pop(name, []) == [(i, at[a], at[b - 1], b - a) for i, (a, b) in enumerate(zip([0, *ends], ends), 1)]
    assert not got


@pytest.mark.parametrize("block", [50, 1024])
def test_recurring_shapes(spark, tables_dir, closes, monkeypatch, block):
    monkeypatch.setattr(history, "BLOCK", block)
    want = {}
    for name, hours in closes(tables_dir).items():
        found = {}
        for h in hours:
            run = [hours.get(h + i * HOUR) for i in range(24)]
            if None not in run and max(run) > min(run):
                found[h] = (np.array(run) - np.mean(run)) / np.std(run)
        for h, shape in found.items():
            far = [np.linalg.norm(shape - other) for o, other in found.items() if abs(o - h) >= 24 * HOUR]
            if far:
                want[name, h] = min(far)
    got = {(r.name, _utc(r.start_hour)): r.distance for r in prices.recurring_price_shapes(spark, tables_dir).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-7, abs_tol=1e-9) for k in want)


def test_crossover(spark, tables_dir, closes):
    want = {}
    for name, hours in closes(tables_dir).items():
        c = [close for _, close in sorted(hours.items())]
        if len(c) >= 169:
            held = [math.fsum(c[i - 23 : i + 1]) / 24 > math.fsum(c[i - 167 : i + 1]) / 168 * (1 + 1e-12) for i in range(167, len(c) - 1)]
            gain = math.prod(c[i + 1] / c[i] for i, h in enumerate(held, 167) if h)
            want[name] = (len(held), sum(held), sum(h and not before for before, h in zip([False, *held], held)), gain - 1, c[-1] / c[167] - 1)
    got = {r.name: tuple(r)[1:] for r in prices.crossover_backtest(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[n][:3] == want[n][:3] and np.allclose(got[n][3:], want[n][3:], atol=1e-9) for n in want)


def test_price_bands(spark, tables_dir):
    days = collections.defaultdict(lambda: collections.defaultdict(list))
    for name, at, price in _rows(tables_dir):
        days[name][at.date()].append(price)
    got = {(r.name, r.day): r for r in prices.weekly_price_bands(spark, tables_dir).collect()}
    assert got.keys() == {(name, day) for name, found in days.items() for day in found}
    for (name, day), r in got.items():
        held = np.sort([p for back in range(7) for p in days[name].get(day - dt.timedelta(days=back), [])])
        assert r.rows == len(held)
        for share, price in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            rank, low, high = math.ceil(round(share * len(held), 9)), np.searchsorted(held, price) + 1, np.searchsorted(held, price, "right")
            assert low <= high and max(low - rank, rank - high, 0) <= max(1, 0.01 * len(held))


def test_only_renewed_days_change(spark):
    made_up = lambda day, n: spark.range(n).select(F.lit("a").alias("name"), F.col("id").cast("double").alias("price"), F.timestamp_seconds(F.lit(day * 86400) + F.col("id")).alias("timestamp"))
    sketches = DailySketches(spark, scratch_root(spark, "bands"))
    sketches.renew(made_up(0, 101).unionByName(made_up(1, 11)))
    sketches.renew(made_up(1, 21))
    assert [(r.rows, r.p50) for r in sketches.bands(1).orderBy("day").collect()] == [(101, 50.0), (21, 10.0)]
