"""Producer jobs and frame statistics, checked against Python statements of the rules."""

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import quote_oracle as O

from tickstream.plans import feeds

SIX = ["bitcoin", "ethereum", "monero", "litecoin", "dogecoin", "xrp"]
PING = '{"type":"ping"}'


def _frames(tables_dir):
    rows = pq.read_table(f"{tables_dir}/feed_frames.parquet").to_pylist()
    for r in rows:
        r["received_at"] = r["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def _obj(frame):
    if frame is None:
        return None
    try:
        v = O.strict_loads(frame)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def canon(v) -> str:
    """JSON text with sorted keys and every number as a float, so equal parsed values compare equal."""
    def walk(x):
        if isinstance(x, dict):
            return {k: walk(y) for k, y in x.items()}
        if isinstance(x, list):
            return [walk(y) for y in x]
        return float(x) if O.is_number(x) else x
    return json.dumps(walk(v), sort_keys=True)


def _micros(t):
    return (t - O.EPOCH) // dt.timedelta(microseconds=1)


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def test_crypto_frames_publish(spark, tables_dir):
    want = collections.Counter()
    for r in _frames(tables_dir):
        obj = _obj(r["frame"]) if r["feed"] == "crypto" else None
        kept = {k: v for k, v in (obj or {}).items() if k in SIX}
        if kept:
            want[(r["received_at"], canon(kept))] += 1
    got = collections.Counter()
    for r in feeds.crypto_frames_publish(spark, tables_dir).collect():
        msg = json.loads(r.message)
        t = _naive(r.received_at)
        assert round(msg.pop("timestamp") * 1e6) == _micros(t)
        got[(t, canon(msg))] += 1
    assert got == want


def test_stock_frames_publish(spark, tables_dir):
    want = collections.Counter()
    for r in _frames(tables_dir):
        if r["feed"] != "stock" or r["frame"] == PING:
            continue
        obj = _obj(r["frame"])
        if obj is not None:
            obj.pop("timestamp", None)
            want[(r["received_at"], canon(obj))] += 1
    got = collections.Counter()
    for r in feeds.stock_frames_publish(spark, tables_dir).collect():
        msg = json.loads(r.message)
        t = _naive(r.received_at)
        assert msg.pop("timestamp") == (_micros(t) / 1e6) * 1000.0
        got[(t, canon(msg))] += 1
    assert got == want


def test_feeds_to_prices(spark, tables_dir):
    want = set()
    for r in _frames(tables_dir):
        obj = _obj(r["frame"])
        if obj is None:
            continue
        t = O.cut_ms(r["received_at"])
        if r["feed"] == "crypto":
            for k, v in obj.items():
                if k in SIX and O.conform(v)[0] is not None:
                    want.add((k, O.conform(v)[0], t))
        elif r["feed"] == "stock" and r["frame"] != PING and obj.get("type") == "trade" \
                and isinstance(obj.get("trades"), list):
            for el in obj["trades"]:
                if isinstance(el, dict) and el.get("symbol") == "AAPL" and "price" in el:
                    p = O.conform(el["price"])[0]
                    if p is not None:
                        want.add(("AAPL", p, t))
    got = collections.Counter((r.name, r.price, _naive(r.timestamp)) for r in feeds.feeds_to_prices(spark, tables_dir).collect())
    assert set(got) == want and max(got.values(), default=1) == 1


def test_unsubscribed_assets(spark, tables_dir):
    want = {}
    for r in _frames(tables_dir):
        obj = _obj(r["frame"]) if r["feed"] == "crypto" else None
        for k in obj or {}:
            if k != "timestamp" and k not in SIX:
                n, a, b = want.get(k, (0, r["received_at"], r["received_at"]))
                want[k] = (n + 1, min(a, r["received_at"]), max(b, r["received_at"]))
    got = {r.name: (r.frames, _naive(r.first_seen), _naive(r.last_seen))
           for r in feeds.unsubscribed_assets(spark, tables_dir).collect()}
    assert got == want


def test_feed_frame_summary(spark, tables_dir):
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    seen = set()
    for r in _frames(tables_dir):
        w = want[(r["feed"], r["received_at"].date())]
        w[0] += 1
        w[1] += r["frame"] == PING
        w[2] += _obj(r["frame"]) is None
        key = (r["feed"], r["frame"], r["received_at"])
        w[3] += key in seen
        seen.add(key)
    got = {(r.feed, r.day): [r.frames, r.heartbeats, r.unparsable, r.repeats]
           for r in feeds.feed_frame_summary(spark, tables_dir).collect()}
    assert got == dict(want)
