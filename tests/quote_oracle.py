"""Row-at-a-time statement of the quote and conform rules, used only as a test oracle.

It decides each record independently with Python's json module, so it shares no
code with the Spark expressions it checks.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

MIN_T = -62135596800
END_T = 253402300800
DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
EPOCH = dt.datetime(1970, 1, 1)


def _no_constants(name):
    raise ValueError(name)


def strict_loads(text):
    """Exactly one strict JSON value, or raise."""
    return json.loads(text, parse_constant=_no_constants)


def to_instant(seconds: float) -> dt.datetime:
    frac, whole = math.modf(seconds)
    us = round(frac * 1e6)
    return EPOCH + dt.timedelta(seconds=int(whole), microseconds=us)


def cut_ms(t: dt.datetime) -> dt.datetime:
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def decode(value: bytes | None):
    """(reason, quote_time, assets) for one record value."""
    if value is None:
        return "null_value", None, None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None, None
    try:
        obj = strict_loads(text)
    except ValueError:
        return "not_json", None, None
    if isinstance(obj, str):
        return "json_string", None, None
    if not isinstance(obj, dict):
        return "not_object", None, None
    if "timestamp" not in obj:
        return "no_timestamp", None, None
    t = obj["timestamp"]
    if not is_number(t) or not (MIN_T <= float(t) < END_T):
        return "bad_timestamp", None, None
    assets = {k: v for k, v in obj.items() if k != "timestamp"}
    if not assets:
        return "no_assets", to_instant(float(t)), assets
    return None, to_instant(float(t)), assets


def conform(v):
    """(price, reject_reason)."""
    if v is None:
        return None, "null"
    if is_number(v):
        x = float(v)
        return (x, None) if math.isfinite(x) else (None, "not_numeric")
    if isinstance(v, str):
        if DECIMAL.match(v):
            x = float(v.strip())
            return (x, None) if math.isfinite(x) else (None, "not_numeric")
        return None, "not_numeric"
    return None, "wrong_type"


def stock_trades(value: bytes | None):
    """(trade_time, trades list) of a valid stock trade message, else None."""
    if value is None:
        return None
    try:
        outer = strict_loads(value.decode("utf-8"))
        if not isinstance(outer, str):
            return None
        inner = strict_loads(outer)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(inner, dict) or inner.get("type") != "trade":
        return None
    trades, m = inner.get("trades"), inner.get("timestamp")
    if not isinstance(trades, list) or not is_number(m) or not (MIN_T <= m / 1000 < END_T):
        return None
    return to_instant(m / 1000), trades
