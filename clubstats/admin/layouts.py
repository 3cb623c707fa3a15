"""Clustered table layouts for the three frequent lookups, and incremental refresh of month partitions."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.functions.numbers import to_money_total, isin_integers, null_to_zero
from clubstats.model import DATE, ID, MONEY, get_table_spec
from clubstats.operators.changes import latest, compute_net_changes
from clubstats.plans.lineage import materialize
from clubstats.session import prepare
from clubstats.sources.clustered import (
    MONTH_COLUMN,
    between,
    cluster_rows,
    month_partition_value,
)
from clubstats.sources.stored import StoredTable


class Layout(NamedTuple):
    sort_by: Sequence[str]
    month_of: str | None = None


LAYOUTS = {
    "payments": Layout(("paid_on", "payment_id"), month_of="paid_on"),
    "enrollments": Layout(("enrolled_on", "enrollment_id"), month_of="enrolled_on"),
    "schedules": Layout(("class_id", "schedule_id")),
}


def get_clustered_table(spark: SparkSession, root: str, table_name: str) -> StoredTable:
    """Return a handle to the clustered copy of ``table_name`` under ``root``."""
    layout = LAYOUTS[table_name]
    return StoredTable(
        spark,
        f"{root}/{table_name}_by_{layout.sort_by[0]}",
        MONTH_COLUMN if layout.month_of else None,
    )


def write_clustered_table(
    df: DataFrame, root: str, table_name: str, keep_existing: bool = False
) -> StoredTable:
    """Write ``df`` under ``root`` using the lookup layout defined for ``table_name``."""
    table = get_clustered_table(df.sparkSession, root, table_name)
    clustered_df = cluster_rows(df, *LAYOUTS[table_name])
    return (
        table.create_from(clustered_df)
        if keep_existing
        else table.replace(clustered_df)
    )


def collect_class_ids(classes: DataFrame) -> list[int]:
    """Collect the IDs of the given classes to the driver."""
    return [row.class_id for row in classes.select("class_id").collect()]


class ClusteredLookups:
    """Lookups on the tables that ``write_clustered_table`` wrote under ``root``, in this or an earlier session.

    Lookups are read-only and never scan the source tables. A missing or partially written
    table raises ``FileNotFoundError``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root

    def by_date(self, table_name: str, start_date: date, end_date: date) -> DataFrame:
        """Return payments or enrollments in the inclusive date range, pruning all other month partitions."""
        df = get_clustered_table(self.spark, self.root, table_name).read()
        return between(
            df, LAYOUTS[table_name].month_of, start_date, end_date + timedelta(days=1)
        )

    def by_class(self, class_ids: Iterable[int]) -> DataFrame:
        """Return schedules for ``class_ids``. The filter is pushed down to skip other classes, for any number of IDs."""
        return (
            get_clustered_table(self.spark, self.root, "schedules")
            .read()
            .where(isin_integers("class_id", class_ids))
        )


def format_lookup_result(lookup_name: str, table_name: str, df: DataFrame) -> DataFrame:
    """Project a lookup result onto the output schema shared by all three tables."""
    column_types = {"day": DATE, "member_id": ID, "class_id": ID, "amount": MONEY}
    df = df.withColumnRenamed(LAYOUTS[table_name].month_of or "day", "day")
    missing_columns = {
        column: F.lit(None).cast(data_type)
        for column, data_type in column_types.items()
        if column not in df.columns
    }
    return df.withColumns(missing_columns).select(
        F.lit(lookup_name).alias("lookup"),
        F.lit(table_name).alias("table_name"),
        F.col(get_table_spec(table_name).key).alias("row_id"),
        *column_types,
    )


def refresh_month_partitions(
    table: StoredTable, table_name: str, changes: DataFrame
) -> list[str]:
    """Apply ``changes`` to a month-partitioned table, rewriting only the affected partitions.

    Returns the changed months. Updating a row's date affects both its old and new month. All
    partitions are replaced atomically, so readers never see the row duplicated or missing.
    """
    layout = LAYOUTS[table_name]
    key = get_table_spec(table_name).key
    stored_df = table.read()
    net_changes = materialize(
        compute_net_changes(stored_df.drop(MONTH_COLUMN), latest(changes, [key]), [key])
    )
    row_images = net_changes.select(
        F.explode(F.array("before", "after")).alias("image")
    ).dropna()
    changed_months = [
        row[0]
        for row in row_images.select(month_partition_value(f"image.{layout.month_of}"))
        .distinct()
        .collect()
    ]
    if changed_months:
        unchanged_df = (
            stored_df.where(F.col(MONTH_COLUMN).isin(changed_months))
            .drop(MONTH_COLUMN)
            .join(net_changes, key, "left_anti")
        )
        upserts_df = net_changes.where(F.isnotnull("after")).select(key, "after.*")
        table.replace_partitions(
            cluster_rows(unchanged_df.unionByName(upserts_df), *layout), changed_months
        )
    return changed_months


def build_restatement_report(
    before_df: DataFrame, after_df: DataFrame, changed_months: Sequence[str]
) -> DataFrame:
    """Compare payment counts and revenue per month partition before and after a refresh."""

    def aggregate_by_month(payments: DataFrame, label: str) -> DataFrame:
        return payments.groupBy(MONTH_COLUMN).agg(
            F.count("*").alias(f"n_{label}"), F.sum("amount").alias(label)
        )

    return (
        aggregate_by_month(before_df, "before")
        .join(aggregate_by_month(after_df, "after"), MONTH_COLUMN, "full")
        .select(
            MONTH_COLUMN,
            null_to_zero("n_before").alias("n_before"),
            null_to_zero("n_after").alias("n_after"),
            to_money_total("before").alias("revenue_before"),
            to_money_total("after").alias("revenue_after"),
            F.col(MONTH_COLUMN).isin(list(changed_months)).alias("changed"),
        )
    )
