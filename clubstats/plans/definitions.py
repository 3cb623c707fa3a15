"""Reference SQL queries for the jobs, in DuckDB's dialect.

Each query is named after its job and stored in the adjacent ``sql`` directory. Tests compare their results.
"""

from collections.abc import Callable
from importlib import resources


def get_sql_definition(job: Callable) -> str | None:
    """Return the reference query for ``job`` with its default parameters, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
