"""Comparison helpers: a Spark result against DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

def data_dir(name: str) -> str:
    """A test-table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_result(sql: str, tables_dir: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in sorted(os.listdir(tables_dir)):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, file)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, tuple):
        return list(v)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def _sort_key(row: dict, cols):
    return tuple((row[c] is None, _norm(row[c]) if row[c] is not None else 0) for c in cols)


def assert_same_rows(actual_df, expected: list[dict], key=None, columns=None):
    """Compare rows by column name, doubles within a relative 1e-9.

    Rows are matched after sorting by ``key`` (all columns when omitted).
    """
    columns = columns or actual_df.columns
    actual = [{c: _norm(r[c]) for c in columns} for r in actual_df.collect()]
    expected = [{c: _norm(r[c]) for c in columns} for r in expected]
    key = key or columns
    actual.sort(key=lambda r: _sort_key(r, key))
    expected.sort(key=lambda r: _sort_key(r, key))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for a, e in zip(actual, expected):
        for c in columns:
            assert _close(a[c], e[c]), f"column {c}: {a[c]!r} != {e[c]!r}\nactual {a}\nexpected {e}"
