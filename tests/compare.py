"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("feed_frames", "market_topic", "price_store", "price_files")


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("o", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "f" and isinstance(v, float):
            out.append((kind, v if v.is_integer() else float(f"{v:.9g}")))
        elif v is None:
            out.append((kind, ""))
        else:
            out.append((kind, v))
    return tuple((k, repr(x)) for k, x in out)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    g = sorted((tuple(norm(x) for x in r) for r in got), key=_sort_key)
    w = sorted((tuple(norm(x) for x in r) for r in want), key=_sort_key)
    if len(g) != len(w):
        return False, f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for (ka, va), (kb, vb) in zip(a, b):
            if ka == kb == "f" and isinstance(va, float) and isinstance(vb, float):
                if not math.isclose(va, vb, rel_tol=rel, abs_tol=1e-12):
                    return False, f"{a} != {b}"
            elif (ka, va) != (kb, vb):
                return False, f"{a} != {b}"
    return True, ""
