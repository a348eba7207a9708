"""Bucketed order operators against brute force, and the approximate jobs within their bounds."""

import collections
import datetime as dt
import math
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tickstream.operators import analytics as A
from tickstream.operators.sequence import max_before, positions, previous_row, running_sum
from tickstream.plans import prices as P


def _series(spark, seed=3):
    # Made-up ticks: one hot key with most rows, a few sparse keys, ties in time.
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    rows = set()
    for _ in range(3000):
        name = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c"])
        rows.add((name, float(rnd.randint(1, 50)), t0 + dt.timedelta(minutes=rnd.randint(0, 600))))
    return sorted(rows), spark.createDataFrame(sorted(rows), "name string, price double, timestamp timestamp")


def test_previous_row_positions_running(spark):
    rows, df = _series(spark)
    bucket = F.date_trunc("minute", "timestamp")
    by = collections.defaultdict(list)
    for n, p, t in rows:
        by[n].append((t, p))
    want_prev, want_pos, want_sum, want_max = {}, {}, {}, {}
    for n, xs in by.items():
        xs.sort()
        total, best = 0.0, None
        for i, (t, p) in enumerate(xs):
            want_prev[(n, p, t)] = xs[i - 1] if i else (None, None)
            want_pos[(n, p, t)] = i + 1
            total += p
            want_sum[(n, p, t)] = total
            want_max[(n, p, t)] = best
            best = p if best is None else max(best, p)
    got = previous_row(df, ["name"], ["timestamp", "price"], bucket, ["price", "timestamp"]).collect()
    assert {(r.name, r.price, r.timestamp): (r.prev_timestamp, r.prev_price) for r in got} == want_prev
    got = positions(df, ["name"], ["timestamp", "price"], bucket).collect()
    assert {(r.name, r.price, r.timestamp): r.pos for r in got} == want_pos
    got = running_sum(df, ["name"], ["timestamp", "price"], bucket, "price", "s").collect()
    assert all(math.isclose(r.s, want_sum[(r.name, r.price, r.timestamp)]) for r in got)
    got = max_before(df, ["name"], ["timestamp", "price"], bucket, "price", "m").collect()
    assert {(r.name, r.price, r.timestamp): r.m for r in got} == want_max


def test_ewma_and_sma_across_chunks(spark):
    rows, df = _series(spark, seed=5)
    by = collections.defaultdict(list)
    for n, p, t in rows:
        by[n].append((t, p))
    want_e, want_s = {}, {}
    for n, xs in by.items():
        xs.sort()
        e = None
        for i, (t, p) in enumerate(xs):
            e = p if e is None else 0.1 * p + 0.9 * e
            want_e[(n, p, t)] = e
            window = [q for _, q in xs[max(0, i - 19): i + 1]]
            want_s[(n, p, t)] = (len(window), sum(window) / len(window))
    got = A.ewma(df, 0.1, chunk=1000).collect()
    assert len(got) == len(rows)
    assert all(math.isclose(r.ewma, want_e[(r.name, r.price, r.timestamp)], rel_tol=1e-12) for r in got)
    got = A.moving_average(df, 20, chunk=50).collect()
    assert len(got) == len(rows)
    for r in got:
        n, s = want_s[(r.name, r.price, r.timestamp)]
        assert r.window_rows == n and math.isclose(r.sma, s, rel_tol=1e-12)


def _store(tables_dir):
    rows = pq.read_table(f"{tables_dir}/price_store.parquet").to_pylist()
    return [(r["name"], r["price"], r["timestamp"]) for r in rows]


def test_distinct_names_within_bound(spark, tables_dir):
    exact = collections.defaultdict(set)
    for n, p, t in _store(tables_dir):
        exact[t.astimezone(dt.timezone.utc).date()].add(n)
    got = {r.day: r.names for r in P.distinct_names_approx(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    for day, names in exact.items():
        assert abs(got[day] - len(names)) <= max(0.05 * len(names), 2)


def test_price_quantiles_within_rank_bound(spark, tables_dir):
    by = collections.defaultdict(list)
    for n, p, t in _store(tables_dir):
        by[n].append(p)
    for r in P.price_quantiles_approx(spark, tables_dir).collect():
        xs = sorted(by[r.name])
        n = len(xs)
        assert r.rows == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            exact = math.ceil(q * n)
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            slack = max(1, 0.01 * n)
            assert lo - slack <= exact <= hi + slack, (r.name, q)


def test_ewma_job_matches_recurrence(spark, tables_dir):
    by = collections.defaultdict(list)
    for n, p, t in _store(tables_dir):
        by[n].append((t.astimezone(dt.timezone.utc).replace(tzinfo=None), p))
    want = []
    for n, xs in by.items():
        xs.sort()
        e = None
        for t, p in xs:
            e = p if e is None else 0.1 * p + 0.9 * e
            want.append((n, t, p, e))
    got = sorted((r.name, r.timestamp, r.price, r.ewma) for r in P.ewma_price(spark, tables_dir).collect())
    want.sort()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and math.isclose(g[3], w[3], rel_tol=1e-9), (g, w)


def test_models_run(spark, tables_dir):
    from tickstream.plans import models

    clusters = models.asset_return_clusters(spark, tables_dir).collect()
    assert all(0 <= r.cluster < 6 and r.distance >= 0 for r in clusters)
    metrics = models.return_forecast_model(spark, tables_dir).collect()
    assert all(r.rows > 0 and r.rmse >= 0 for r in metrics)
    scored = models.price_anomaly_model(spark, tables_dir)
    assert scored.count() > 0


def test_hot_name_is_spread_over_tasks(spark):
    # Made-up series: one name holds 95% of the rows over 200 hours.
    t0 = dt.datetime(2024, 1, 1)
    rows = [("hot" if i % 20 else f"n{i % 7}", float(i % 97 + 1), t0 + dt.timedelta(minutes=3 * i)) for i in range(20000)]
    df = spark.createDataFrame(rows, "name string, price double, timestamp timestamp")
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for out in (A.with_previous(df), A.series_positions(df)):
            made = F.count(F.coalesce(F.col(out.columns[-1]).cast("string"), F.lit("")))  # the window's column, so that it runs
            sizes = [r["n"] for r in out.groupBy(F.spark_partition_id().alias("p")).agg(made.alias("n")).collect()]
            assert max(sizes) < 0.5 * len(rows), sizes
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_anomaly_scores_match_brute_force(spark, tables_dir):
    from tickstream.plans import models

    by = collections.defaultdict(list)
    for n, p, t in _store(tables_dir):
        by[n].append((t.astimezone(dt.timezone.utc).replace(tzinfo=None), p))
    returns = collections.defaultdict(list)
    for n, xs in by.items():
        xs.sort()
        for (t0, p0), (t1, p1) in zip(xs, xs[1:]):
            if p0 != 0 and p1 != 0 and p1 / p0 > 0:
                returns[n].append(math.log(p1 / p0))

    def q(sorted_xs, p):
        return sorted_xs[max(0, math.ceil(p * len(sorted_xs)) - 1)]

    stats = {}
    for n, rs in returns.items():
        s = sorted(rs)
        stats[n] = (q(s, 0.5), (q(s, 0.75) - q(s, 0.25)) / 1.349)
    checked = 0
    for r in models.price_anomaly_model(spark, tables_dir).collect():
        med, scale = stats[r.name]
        if scale > 0:
            assert math.isclose(r.score, abs(r.log_return - med) / scale, rel_tol=1e-9, abs_tol=1e-12)
            assert r.anomalous == (r.score > 6.0)
            checked += 1
        else:
            assert r.score is None and not r.anomalous
    assert checked > 0


def test_return_clusters_assign_nearest_centre(spark, tables_dir):
    from tickstream.operators.models import fit_return_clusters
    from tickstream.sources import read_price_store

    assignments, centres, days = fit_return_clusters(read_price_store(spark, tables_dir), k=6)
    closes = {}
    for n, p, t in _store(tables_dir):
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        key = (n, t.date())
        if key not in closes or (t, p) > closes[key]:
            closes[key] = (t, p)
    profiles = collections.defaultdict(dict)
    for (n, d), (_, p) in closes.items():
        prev = closes.get((n, d - dt.timedelta(days=1)))
        if prev and p > 0 and prev[1] > 0:
            profiles[n][d] = math.log(p / prev[1])
    got = assignments.collect()
    assert {r.name for r in got} == set(profiles)
    for r in got:
        x = [profiles[r.name].get(d, 0.0) for d in days]
        dists = [math.dist(x, c) for c in centres]
        assert math.isclose(r.distance, dists[r.cluster], rel_tol=1e-9, abs_tol=1e-12)
        assert dists[r.cluster] <= min(dists) + 1e-9


def test_small_alpha_is_exact_across_chunks(spark):
    rows = [("a", float(i % 13 + 1), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)) for i in range(400)]
    df = spark.createDataFrame(rows + [("b", 5.0, dt.datetime(2024, 1, 1))], "name string, price double, timestamp timestamp")
    got = {(r.name, r.timestamp): r.ewma for r in A.ewma(df, 0.001, chunk=37).collect()}
    value = rows[0][1]
    for name, price, at in rows:
        value = 0.001 * price + 0.999 * value
        assert math.isclose(got[name, at], value, rel_tol=1e-12)
    assert got["b", dt.datetime(2024, 1, 1)] == 5.0 and len(got) == 401


def test_every_pair_of_assets_has_a_correlation_row(spark):
    from tickstream.operators.analytics import SUBSCRIBED, pairwise_correlation

    hour = lambda h: dt.datetime(2024, 1, 1, h)
    rows = [("bitcoin", hour(h), float(h % 3)) for h in range(6)] + [("ethereum", hour(h), -2.0 * (h % 3)) for h in range(6)] + [("xrp", hour(9), 1.0)]
    out = {(r.asset_a, r.asset_b): (r.n, r["corr"]) for r in pairwise_correlation(spark.createDataFrame(rows, "name string, hour timestamp, ret double"), SUBSCRIBED).collect()}
    assert len(out) == 15
    assert out["bitcoin", "ethereum"][0] == 6 and math.isclose(out["bitcoin", "ethereum"][1], -1.0)
    assert out["bitcoin", "xrp"] == (0, None) and out["dogecoin", "monero"] == (0, None)


def test_name_variants_share_a_folded_form(spark):
    rows = [("Bitcoin",), ("bitcoin ",), ("bit\u200bcoin",), ("bitcoin",), ("bitcoin",), ("xrp",), ("caf\u00e9",), ("cafe",)]
    out = sorted((r.folded, r.name, r.rows) for r in A.name_variants(spark.createDataFrame(rows, "name string")).collect())
    assert out == sorted([("bitcoin", "Bitcoin", 1), ("bitcoin", "bitcoin ", 1), ("bitcoin", "bit\u200bcoin", 1), ("bitcoin", "bitcoin", 2)])


def test_forecast_lags_are_consecutive_hours(spark):
    from tickstream.operators.models import forecast_features

    hours = [0, 1, 2, 3, 4, 5, 8, 9, 10, 11, 12]
    price = {h: 100.0 + (h * 7) % 5 for h in hours}
    df = spark.createDataFrame([("a", price[h], dt.datetime(2024, 1, 1, h)) for h in hours], "name string, price double, timestamp timestamp")
    ret = {h: math.log(price[h] / price[h - 1]) for h in hours if h - 1 in price}
    want = {h: (ret[h], ret[h - 1], ret[h - 2], ret[h + 1]) for h in ret if {h - 1, h - 2, h + 1} <= set(ret)}
    got = {r.hour.hour: (r.lag1, r.lag2, r.lag3, r.label) for r in forecast_features(df).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(x, y, abs_tol=1e-12) for h in want for x, y in zip(got[h], want[h]))
