"""Run DuckDB SQL over the raw Parquet tables of a folder, for comparisons in tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLES = ["product_feed", "customer_feed", "order_feed", "order_units", "product_changes", "line_changes",
          "stock_requests"]


def run_sql(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def normal(value):
    """A comparable form of a value from either engine."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    return value


def normal_rows(rows) -> list[tuple]:
    out = [tuple(normal(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))
