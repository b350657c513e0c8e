"""Reference SQL for the queries, written for DuckDB over the raw tables.

Each query's statement is the shared staging prelude (``sql/prelude.sql``)
followed by the query's own body (``sql/<query>.sql``). The statements are an
independent second formulation of the same definitions, used by the tests to
check the Spark jobs; they read tables registered under their raw names.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "prelude"


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for one query."""
    prelude = _text(PRELUDE).rstrip()
    body = _text(name).strip()
    return f"{prelude}\n{body}\n"
