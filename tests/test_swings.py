"""Price swings against a plain pass over every row."""

import collections
import datetime as dt
import math
import random

import pyarrow.parquet as pq

from tickstream.operators.swings import turning_points
from tickstream.plans import prices


def _swings(points, least=0.05):
    """``rises, start, end, ended`` of (price, time) points, searching each swing's extreme anew at every row."""
    out, first, rising = [], 0, None
    for i in range(1, len(points)):
        seen = points[first : i + 1]
        high, low = max(p for p, _ in seen), min(p for p, _ in seen)
        top, bottom = (first + next(k for k, (p, _) in enumerate(seen) if p == x) for x in (high, low))
        down, up = points[i][0] / high - 1 <= -least, points[i][0] / low - 1 >= least
        if rising is not False and down:
            out += [(True, points[first], points[top], True)] * (rising is not None)
            rising, first = False, top
        elif rising is not True and up:
            out += [(False, points[first], points[bottom], True)] * (rising is not None)
            rising, first = True, bottom
    if rising is not None:
        seen = points[first:]
        extreme = (max if rising else min)(p for p, _ in seen)
        out.append((rising, points[first], next(x for x in seen if x[0] == extreme), False))
    return out


def test_price_table(spark, tables_dir):
    series = collections.defaultdict(list)
    for r in pq.read_table(f"{tables_dir}/price_store.parquet").to_pylist():
        if r["price"] > 0 and math.isfinite(r["price"]):
            series[r["name"]].append((r["timestamp"].astimezone(dt.timezone.utc), r["price"]))
    want = [(name, *s) for name, rows in series.items() for s in _swings([(p, t) for t, p in sorted(rows)])]
    utc = lambda t: t.astimezone(dt.timezone.utc)
    got = [(r.name, r.direction == "rise", (r.start_price, utc(r.start_time)), (r.end_price, utc(r.end_time)), r.ended) for r in prices.price_swings(spark, tables_dir).collect()]
    assert len(want) > 10 and sorted(got) == sorted(want)


def test_thinned_hours_keep_the_swings():
    rng = random.Random(6)
    for trial in range(1500):
        step, price, points = rng.choice([0.002, 0.02, 0.06]), 100.0, []
        for at in range(rng.randint(1, 120)):
            price = round(price * (1 + rng.uniform(-step, step)), rng.choice([0, 1]))
            points.append((price, at))
        hours = [points[i : i + 17] for i in range(0, len(points), 17)]
        thinned = [point for hour in hours for point in turning_points(iter(hour), 0.05)]
        assert _swings(thinned) == _swings(points), trial
    flat = [(100.0 + at % 2, at) for at in range(10_000)]
    assert len(turning_points(iter(flat), 0.05)) < 5
