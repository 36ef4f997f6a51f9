"""Load the reference SQL for each query, written in the DuckDB dialect.

The SQL is an independent implementation that the tests compare query results against. A query's
SQL lives at `sql/<name>.sql` in its package and may use the shared relations defined in
`plans/sql/shared_relations.sql`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_RELATIONS_PATH = Path(__file__).parent / "plans" / "sql" / "shared_relations.sql"


def get_sql_path(query: Callable) -> Path:
    """Return the path of a query function's SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def load_sql(query: Callable) -> str:
    """Load a query function's SQL, including the shared relations."""
    return with_shared_relations(get_sql_path(query).read_text(encoding="utf-8"))


def with_shared_relations(select_sql: str) -> str:
    """Wrap a SELECT statement so that it can reference the shared relations."""
    return f"{SHARED_RELATIONS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"
