"""Reference SQL implementations of the jobs and reports.

In each package, ``sql/<function name>.sql`` defines that function's expected output, favoring clarity over
performance. The queries are written for DuckDB, read views named after the source tables, and share the
cleaned views in ``sources/sql/clean_views.sql``. They serve as documentation and as an independent test
oracle for the Spark code; no job runs them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_CLEAN_VIEWS_PATH = Path(__file__).parent / "sources" / "sql" / "clean_views.sql"


def wrap_with_clean_views(query: str) -> str:
    """Build a single statement that runs ``query`` with the shared cleaned views in scope."""
    return f"{_CLEAN_VIEWS_PATH.read_text()}\nSELECT * FROM (\n{query})"


def read_function_sql(func: Callable) -> str | None:
    """Read a function's SQL file. Return None if it has none because its result cannot be expressed in SQL."""
    path = Path(inspect.getfile(func)).parent / "sql" / f"{func.__name__}.sql"
    return path.read_text() if path.exists() else None


def get_sql_definition(func: Callable) -> str | None:
    """Return a function's full reference query over the claims tables, or None if it has none."""
    query = read_function_sql(func)
    return query and wrap_with_clean_views(query)
