"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "invoice_lines", "product_sales", "indicator_feed", "gazetteer", "place_aliases",
    "credit_pages", "crop_production", "crop_prices",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def close(a, b, rel=1e-6, abs_tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_rows, duck_rows, columns) -> None:
    left, right = normalise(spark_rows), normalise(duck_rows)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        for c, a, b in zip(columns, x, y):
            assert close(a, b), f"row {i} column {c}: {a!r} != {b!r}\n{x}\n{y}"
