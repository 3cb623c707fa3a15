"""Clustered table layouts that enable data skipping, in place of a row store's secondary indexes."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.functions.periods import month_label
from clubstats.functions.text import fill_missing_label
from clubstats.sources.stored import StoredTable

MONTH_COLUMN = "month"


def month_partition_value(date_col: Column | str) -> Column:
    """Return the month partition value, such as ``2024-03``, or ``(none)`` for a null date."""
    return fill_missing_label(month_label(date_col))


def cluster_rows(
    df: DataFrame, sort_by: Sequence[str], date_col: str | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` so that each output file covers a narrow range of ``sort_by``.

    End ``sort_by`` with the primary key to spread a skewed date, class or member across many files.
    If ``date_col`` is given, it must be first in ``sort_by`` and is used to derive a ``month`` column.
    """
    partitioned_df = df.repartitionByRange(*sort_by)
    if date_col is None:
        return partitioned_df.sortWithinPartitions(*sort_by)
    return partitioned_df.withColumn(
        MONTH_COLUMN, month_partition_value(date_col)
    ).sortWithinPartitions(MONTH_COLUMN, *sort_by)


def write_clustered(
    df: DataFrame, path: str, sort_by: Sequence[str], date_col: str | None = None
) -> StoredTable:
    """Write ``df`` clustered by ``sort_by``, and partitioned by month if ``date_col`` is given.

    Filters on the leading sort column can then skip files and row groups using min/max statistics.
    """
    table = StoredTable(
        df.sparkSession, path, partition_by=MONTH_COLUMN if date_col else None
    )
    return table.replace(cluster_rows(df, sort_by, date_col))


def between(df: DataFrame, date_col: str, start: date, end: date) -> DataFrame:
    """Filter to ``start <= date_col < end``, with partition pruning if the table is partitioned by month."""
    filtered_df = df.where((F.col(date_col) >= start) & (F.col(date_col) < end))
    if MONTH_COLUMN not in df.columns:
        return filtered_df
    first_month = month_label(F.lit(start))
    last_month = month_label(F.lit(end - timedelta(days=1)))
    return filtered_df.where(F.col(MONTH_COLUMN).between(first_month, last_month)).drop(
        MONTH_COLUMN
    )
