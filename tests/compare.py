"""Result comparison for tests: Spark rows against reference rows, ignoring order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("answer_events", "answer_feedback", "workspace_users", "workspaces")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in an in-process DuckDB over the raw Parquet tables."""
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((0 if v is None else 2, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(expected: list[tuple], actual: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences between two row multisets (empty when equal)."""
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    problems = []
    if len(e) != len(a):
        problems.append(f"row count: expected {len(e)}, got {len(a)}")
    for i, (x, y) in enumerate(zip(e, a)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"row {i}: expected {x} got {y}")
            if len(problems) >= limit:
                break
    return problems
