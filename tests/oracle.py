"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["yellow_tripdata", "green_tripdata", "trip_csv_lines", "landed_files", "taxi_zones", "product_responses"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, float):
        if v != v:
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def _sort_key(row):
    exact = tuple("" if isinstance(v, float) else repr(v) for v in row)
    rough = tuple(round(v, 4) if isinstance(v, float) else 0 for v in row)
    return exact + rough


def _close(a, b, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(df, con, sql: str, ordered: bool = False, abs_tol: float = 1e-9) -> None:
    got = rows_of(df)
    want = [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, abs_tol)]
    assert not bad, f"{len(bad)} rows differ, first {bad[:2]}"
