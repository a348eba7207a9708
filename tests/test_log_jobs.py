"""Jobs that read the message log, checked against a row-by-row Python statement of the rules."""

import collections
import datetime as dt
import json

import log_oracle as L
import quote_oracle as O

from tickstream.plans import ingest


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None and t.tzinfo else t


def test_topic_ticks(spark, tables_dir):
    got = {(r.partition, r.offset, r.name): (r.price, _naive(r.timestamp))
           for r in ingest.topic_ticks(spark, tables_dir).collect()}
    want = {(r["partition"], r["offset"], k): (v, r["qt"]) for r, k, v, p, rej in L.ticks(tables_dir)}
    assert got.keys() == want.keys()
    for key, (v, qt) in want.items():
        text, ts = got[key]
        assert ts == qt, key
        assert L.price_text_matches(text, v), (key, text, v)


def test_malformed_message_quarantine(spark, tables_dir):
    got = {(r.partition, r.offset): (r.reason, bytes(r.value) if r.value is not None else None)
           for r in ingest.malformed_message_quarantine(spark, tables_dir).collect()}
    want = {(r["partition"], r["offset"]): (r["reason"], r["value"]) for r in L.records(tables_dir) if r["reason"]}
    assert got == want


def test_rejected_tick_quarantine(spark, tables_dir):
    got = {(r.partition, r.offset, r.name): r.reason for r in ingest.rejected_tick_quarantine(spark, tables_dir).collect()}
    want = {(r["partition"], r["offset"], k): rej for r, k, v, p, rej in L.ticks(tables_dir) if rej}
    assert got == want


def test_price_batch_backfill_adds_only_new_keys(spark, tables_dir):
    got = collections.Counter((r.name, r.price, _naive(r.timestamp))
                              for r in ingest.price_batch_backfill(spark, tables_dir).collect())
    want = L.stored_keys(tables_dir) - L.price_store(tables_dir)
    assert set(got) == want and max(got.values(), default=1) == 1


def test_price_stream_ingest(spark, tables_dir):
    got = collections.Counter((r.name, r.price, _naive(r.timestamp))
                              for r in ingest.price_stream_ingest(spark, tables_dir).collect())
    assert set(got) == L.stored_keys(tables_dir) | L.price_store(tables_dir)
    assert max(got.values()) == 1


def test_stock_stream_ingest(spark, tables_dir):
    got = {(r.name, r.price, _naive(r.timestamp)) for r in ingest.stock_stream_ingest(spark, tables_dir).collect()}
    aapl = {("AAPL", p, O.cut_ms(t)) for _, _, _, s, p, t in L.trade_prints(tables_dir) if s == "AAPL"}
    assert got == aapl | L.price_store(tables_dir)


def _aapl(tables_dir, wanted=lambda partition, offset: True):
    return {("AAPL", p, O.cut_ms(t)) for part, off, _, s, p, t in L.trade_prints(tables_dir) if s == "AAPL" and wanted(part, off)}


def test_one_stream_for_both_feeds(spark, tables_dir):
    got = collections.Counter((r.name, r.price, _naive(r.timestamp))
                              for r in ingest.market_stream_ingest(spark, tables_dir).collect())
    assert set(got) == L.stored_keys(tables_dir) | _aapl(tables_dir) | L.price_store(tables_dir)
    assert max(got.values()) == 1


def test_replay_starts_at_each_partitions_first_record_since(spark, tables_dir):
    starts = {}
    for r in L.records(tables_dir):
        if r["timestamp"] >= dt.datetime(2024, 3, 5):
            starts[r["partition"]] = min(r["offset"], starts.get(r["partition"], r["offset"]))
    wanted = lambda partition, offset: partition in starts and offset >= starts[partition]
    want = {(k, p, O.cut_ms(r["qt"])) for r, k, _, p, _ in L.ticks(tables_dir) if p is not None and wanted(r["partition"], r["offset"])}
    got = collections.Counter((r.name, r.price, _naive(r.timestamp)) for r in ingest.replay_from_time(spark, tables_dir).collect())
    assert set(got) == (want | _aapl(tables_dir, wanted)) - L.price_store(tables_dir)
    assert max(got.values(), default=1) == 1


def test_stock_trade_prints(spark, tables_dir):
    got = sorted((r.partition, r.offset, r.pos, r.symbol, r.price, _naive(r.timestamp))
                 for r in ingest.stock_trade_prints(spark, tables_dir).collect())
    assert got == sorted(L.trade_prints(tables_dir))


def test_stock_symbol_catalog_and_bars(spark, tables_dir):
    prints = L.trade_prints(tables_dir, first_copies=True)
    by_symbol = collections.defaultdict(list)
    for p in prints:
        by_symbol[p[3]].append(p)
    got = {r.symbol: (r.trades, r.min_price, r.max_price) for r in ingest.stock_symbol_catalog(spark, tables_dir).collect()}
    assert got == {s: (len(v), min(x[4] for x in v), max(x[4] for x in v)) for s, v in by_symbol.items()}
    bars = {(r.symbol, r.day): (r.open, r.close, r.trades) for r in ingest.stock_daily_bars(spark, tables_dir).collect()}
    want = {}
    for s, v in by_symbol.items():
        days = collections.defaultdict(list)
        for x in v:
            days[x[5].date()].append(x)
        for d, xs in days.items():
            xs.sort(key=lambda x: (x[5], x[0], x[1], x[2]))
            want[(s, d)] = (xs[0][4], xs[-1][4], len(xs))
    assert bars == want


def test_key_collision_report(spark, tables_dir):
    groups = collections.defaultdict(list)
    for r, k, v, p, rej in L.ticks(tables_dir):
        if p is not None:
            groups[(k, p, O.cut_ms(r["qt"]))].append((r, v))
    want = {key: (len(v), len({(r["partition"], r["offset"]) for r, _ in v}), len({r["qt"] for r, _ in v}), len({t if isinstance(t, str) else repr(t) for _, t in v}))
            for key, v in groups.items() if len(v) >= 2}
    got = {(r.name, r.price, _naive(r.timestamp)): (r.ticks, r.records, r.micros, r.texts)
           for r in ingest.key_collision_report(spark, tables_dir).collect()}
    assert got == want


def test_late_ticks(spark, tables_dir):
    best = {}
    want = set()
    for r in sorted((r for r in L.records(tables_dir) if r["assets"] is not None),
                    key=lambda r: (r["partition"], r["offset"])):
        prior = best.get(r["partition"])
        if prior is not None and prior - r["qt"] > dt.timedelta(hours=1):
            for k, v in r["assets"].items():
                if O.conform(v)[0] is not None:
                    want.add((r["partition"], r["offset"], k, r["qt"], (prior - r["qt"]) // dt.timedelta(milliseconds=1)))
        best[r["partition"]] = max(prior, r["qt"]) if prior else r["qt"]
    got = {(r.partition, r.offset, r.name, _naive(r.timestamp), r.lateness_ms)
           for r in ingest.late_ticks(spark, tables_dir).collect()}
    assert got == want


def test_ingest_reconciliation(spark, tables_dir):
    days = collections.defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in L.records(tables_dir):
        d = days[r["timestamp"].date()]
        d[0] += 1
        if r["assets"] is not None:
            d[1] += 1
            for k, v in r["assets"].items():
                p, rej = O.conform(v)
                d[2] += 1
                d[3] += rej is not None
                if p is not None:
                    d[4].add((k, p, O.cut_ms(r["qt"])))
    store = L.price_store(tables_dir)
    want = {day: (a, b, c, e, len(k), len(k - store)) for day, (a, b, c, e, k) in days.items()}
    got = {r.day: (r.records, r.accepted, r.ticks, r.rejected, r.keys, r.new_keys)
           for r in ingest.ingest_reconciliation(spark, tables_dir).collect()}
    assert got == want


def test_parse_event_sql(spark, tables_dir):
    got = {(r.partition, r.offset): r.prices for r in ingest.parse_event_sql(spark, tables_dir).collect()}
    for r in L.records(tables_dir):
        text = got[(r["partition"], r["offset"])]
        if r["assets"] is None:
            assert text is None, r
            continue
        stamp = r["qt"].strftime("%Y-%m-%d %H:%M:%S.%f")
        raw = json.loads(r["value"].decode("utf-8"))
        pairs = json.loads(r["value"].decode("utf-8"), object_pairs_hook=lambda p: p)
        names = list(dict.fromkeys(k for k, _ in pairs if k != "timestamp"))
        want = [{"name": k, "price": raw[k], "timestamp": stamp} for k in names]
        assert json.loads(text) == want
