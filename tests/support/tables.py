"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clubstats.model import FEEDS, TABLES, get_table_spec


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(get_table_spec(table_name).schema)
    )


def frame(
    spark: SparkSession, table_name: str, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame with the schema of ``table_name`` from values for the space-separated ``columns``."""
    records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return spark.createDataFrame(make_arrow_table(table_name, records))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in TABLES + FEEDS:
        pq.write_table(
            make_arrow_table(spec.name, tables.get(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for spec in TABLES + FEEDS:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM read_parquet('{data_dir}/{spec.name}.parquet')"
            )
        return pa.table(connection.sql(query))


def records(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a result to a sorted list of tuples, with nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows, including duplicates, ignoring order."""
    actual = tuples(actual)
    expected = tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
