"""Comparing job results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from importlib import resources

import duckdb

SQL_PACKAGE = "fjallstat.jobs.sql"


def job_sql(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text()


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", x) for x in map(_norm, row))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_rows_match(actual: list[tuple], expected: list[tuple], ordered: bool = False, tol: float = 1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y, tol), f"row {i} col {j}: {x!r} != {y!r}\n  actual={a}\n  expected={e}"


def assert_matches_sql(df, data_dir: str, sql: str, order_col: int | None = None, tol: float = 1e-9):
    """Same columns and rows as the SQL; with ``order_col``, also the same order.

    Rows whose ``order_col`` values agree within ``tol`` may appear in either
    order, since summation noise can reorder exact ties between engines.
    """
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    expected = [tuple(r) for r in expected]
    assert_rows_match(actual, expected, ordered=False, tol=tol)
    if order_col is not None:
        for i, (a, e) in enumerate(zip(actual, expected)):
            assert _close(a[order_col], e[order_col], tol), f"order differs at row {i}: {a} vs {e}"
            if not all(_close(x, y, tol) for x, y in zip(a, e)):
                block = [r for r in expected if _close(r[order_col], a[order_col], tol)]
                assert any(all(_close(x, y, tol) for x, y in zip(a, r)) for r in block), f"row {i} {a} out of order"
