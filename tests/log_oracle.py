"""Expected results of the log-reading jobs, computed row by row in Python from the raw tables."""

from __future__ import annotations

import collections
import datetime as dt
import functools
import json

import pyarrow.parquet as pq

import quote_oracle as O


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@functools.lru_cache(maxsize=None)
def records(tables_dir: str):
    rows = pq.read_table(f"{tables_dir}/market_topic.parquet").to_pylist()
    out = []
    for r in rows:
        if r["topic"] != "market_data":
            continue
        reason, qt, assets = O.decode(r["value"])
        out.append(dict(r, timestamp=_naive(r["timestamp"]), reason=reason, qt=qt, assets=assets))
    return out


def ticks(tables_dir: str):
    """(record, name, value, price, reject) for each tick of each accepted quote."""
    out = []
    for r in records(tables_dir):
        if r["assets"] is None:
            continue
        for k, v in r["assets"].items():
            price, reject = O.conform(v)
            out.append((r, k, v, price, reject))
    return out


def stored_keys(tables_dir: str) -> set:
    return {(k, p, O.cut_ms(r["qt"])) for r, k, v, p, rej in ticks(tables_dir) if p is not None}


@functools.lru_cache(maxsize=None)
def price_store(tables_dir: str) -> set:
    rows = pq.read_table(f"{tables_dir}/price_store.parquet").to_pylist()
    return {(r["name"], r["price"], _naive(r["timestamp"])) for r in rows}


def trade_prints(tables_dir: str, first_copies: bool = False):
    out = []
    seen = {}
    recs = sorted(records(tables_dir), key=lambda r: (r["partition"], r["offset"]))
    for r in recs:
        if first_copies:
            if r["value"] in seen:
                continue
            seen[r["value"]] = True
        got = O.stock_trades(r["value"])
        if got is None:
            continue
        t, trades = got
        for pos, el in enumerate(trades):
            if not isinstance(el, dict) or not isinstance(el.get("symbol"), str):
                continue
            price, _ = O.conform(el.get("price")) if "price" in el else (None, None)
            if price is None:
                continue
            out.append((r["partition"], r["offset"], pos, el["symbol"], price, t))
    return out


def price_text_matches(text, value) -> bool:
    """Spark's text of a JSON value against the parsed value."""
    if value is None:
        return text is None
    if isinstance(value, str):
        return text == value
    if isinstance(value, bool):
        return text == json.dumps(value)
    if O.is_number(value):
        return text is not None and float(text) == float(value)
    return text is not None and json.loads(text) == value


def counter(rows):
    return collections.Counter(rows)
