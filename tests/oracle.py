"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    """A sort key that ignores the last digits of floats (summation order)."""
    if isinstance(v, float):
        return float(f"{v:.4g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _sorted(rows):
    return sorted(rows, key=lambda r: repr(_coarse(r)))


def rows_of_spark(df):
    return _sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, _sorted(tuple(_norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    """Same columns, and the same rows as a multiset (floats to 1e-9 relative)."""
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    mismatches = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not mismatches, mismatches[:3]
