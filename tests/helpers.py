"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["order_feed", "feed_batches", "feed_lines", "price_bands"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(spark_rows) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in spark_rows]


def _key(row: tuple) -> tuple:
    return tuple((0, round(v, 4)) if isinstance(v, float) else (1, "") if v is None else (2, str(v)) for v in row)


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def same_multiset(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return True, ""
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(sorted(a, key=_key), sorted(b, key=_key))):
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"spark-only {only_a}\nsql-only {only_b}\n(len {len(a)} vs {len(b)})"
