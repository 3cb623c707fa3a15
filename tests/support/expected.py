"""Reference checks for jobs that produce exact results."""

import pyarrow as pa

from clubstats.catalog import get_all_jobs
from clubstats.plans.definitions import get_sql_definition
from tests.support import by_hand
from tests.support.tables import assert_same_rows, run_sql

JOBS = get_all_jobs()
EXACT_JOBS = [
    name
    for name, job in JOBS.items()
    if get_sql_definition(job) or hasattr(by_hand, name)
]


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, omitting the time zone because engines name UTC differently."""
    return [(field.name, str(field.type).partition("=")[0]) for field in table.schema]


def assert_matches_reference(job_name: str, result: pa.Table, data_dir: str) -> None:
    """Assert that a job's result matches its SQL definition, or its Python reference implementation if it has no SQL."""
    query = get_sql_definition(JOBS[job_name])
    if query is None:
        assert_same_rows(result, getattr(by_hand, job_name)(data_dir))
        return
    expected = run_sql(query, data_dir)
    assert _normalize_schema(result) == _normalize_schema(
        expected
    ), f"got {_normalize_schema(result)}, expected {_normalize_schema(expected)}"
    assert_same_rows(result, expected)
