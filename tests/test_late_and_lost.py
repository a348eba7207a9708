"""Outage backfill, restated closes and the delivery audit against Python statements of the rules."""

import collections
import datetime as dt

import log_oracle as L
import quote_oracle as O
from test_feeds import _frames, _naive
from tickstream.plans import ingest
from tickstream.streaming import audit

DAY = dt.timedelta(days=1)


def test_outage_backfill(spark, tables_dir):
    times = collections.defaultdict(set)
    for r in _frames(tables_dir):
        times[r["feed"]].add(r["received_at"])
    gaps = {feed: [(a, b) for a, b in zip(sorted(found), sorted(found)[1:]) if (b - a).total_seconds() > 300] for feed, found in times.items()}
    ticks = {("crypto", name, price, r["qt"]) for r, name, _, price, _ in L.ticks(tables_dir) if price is not None}
    ticks |= {("stock", symbol, price, t) for _, _, _, symbol, price, t in L.trade_prints(tables_dir)}
    want = {(*tick, a, b) for tick in ticks for a, b in gaps.get(tick[0], ()) if a < tick[3] < b}
    got = [(r.feed, r.name, r.price, *map(_naive, (r.timestamp, r.gap_start, r.gap_end))) for r in ingest.outage_backfill(spark, tables_dir).collect()]
    assert want and len(got) == len(want) and set(got) == want


def _arrivals(tables_dir):
    arrived, newest = {}, {}
    for r in sorted(L.records(tables_dir), key=lambda r: (r["partition"], r["offset"])):
        newest[r["partition"]] = max(newest.get(r["partition"], r["timestamp"]), r["timestamp"])
        for name, value in (r["assets"] or {}).items():
            price, _ = O.conform(value)
            if price is not None:
                key = (name, price, O.cut_ms(r["qt"]))
                arrived[key] = min(arrived.get(key, newest[r["partition"]]), newest[r["partition"]])
    return arrived


def test_restated_closes(spark, tables_dir):
    days = collections.defaultdict(list)
    arrived = _arrivals(tables_dir)
    for (name, price, at), when in arrived.items():
        days[at.date(), name].append((at, price, when))
    want = {}
    for (day, name), found in days.items():
        end = dt.datetime.combine(day, dt.time()) + DAY
        reported = max(((at, price) for at, price, when in found if when < end), default=(None, None))
        final = max((at, price) for at, price, _ in found)
        want[day, name] = (reported[1], reported[0], final[1], final[0], sum(when >= end for *_, when in found))
    got = {(r.day, r.name): (r.reported_close, r.reported_time and _naive(r.reported_time), r.final_close, _naive(r.final_time), r.late_ticks)
           for r in ingest.restated_daily_closes(spark, tables_dir).collect()}
    assert got == want
    moment = sorted(arrived.values())[len(arrived) // 2]
    known = ingest.prices_known_at(spark, tables_dir, moment.replace(tzinfo=dt.timezone.utc)).collect()
    assert {(r.name, r.price, _naive(r.timestamp)) for r in known} == {key for key, when in arrived.items() if when < moment}
