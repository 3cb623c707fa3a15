"""Maintenance jobs for the tables in ``data_dir``."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.admin import integrity, layouts, merge
from clubstats.functions.numbers import isin_integers
from clubstats.functions.text import ALL_LABEL
from clubstats.model import MEMBERS, PAYMENTS, TABLES
from clubstats.operators import changes
from clubstats.plans.actions import map_concurrently
from clubstats.plans.lineage import resolve_output_dir
from clubstats.sources.clustered import MONTH_COLUMN, between
from clubstats.sources.database import Database, payment_changes
from clubstats.sources.editions import SnapshotStore
from clubstats.sources.stored import publish
from clubstats.sources.warehouse import Warehouse

# Maps lookup name -> (table, start date, inclusive end date).
FREQUENT_PERIODS = {
    "december": ("payments", date(2024, 12, 1), date(2024, 12, 31)),
    "year": ("payments", date(2024, 1, 1), date(2024, 12, 31)),
    "week": ("enrollments", date(2024, 11, 25), date(2024, 12, 1)),
    "quarter": ("enrollments", date(2024, 10, 1), date(2024, 12, 31)),
}


def load_table(
    spark: SparkSession, data_dir: str, name: str = "finance.payments"
) -> DataFrame:
    """Read a table by ``namespace.table`` using its declared schema."""
    return Database(spark, data_dir)[name]


def bulk_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "operations.enrollments",
    mode: str = "replace",
) -> DataFrame:
    """Validate a table's schema and primary key, then overwrite or append to its warehouse table."""
    raw_df = Database(spark, data_dir).as_delivered(name)
    return (
        Warehouse(spark, resolve_output_dir(spark, out_dir))
        .bulk_load(raw_df, name, mode)
        .read()
    )


def create_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all eight tables into their namespaces, and return a catalogue of the stored columns."""
    db = Database(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    map_concurrently(
        spark,
        lambda spec: warehouse.bulk_load(db.as_delivered(spec.name), spec.name),
        TABLES,
    )
    return integrity.build_column_catalogue(warehouse)


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every foreign key violation in the database."""
    return integrity.find_foreign_key_violations(Database(spark, data_dir))


def write_clustered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write clustered copies of payments, enrollments and schedules, and count rows per month partition."""
    db = Database(spark, data_dir)
    root = resolve_output_dir(spark, out_dir)

    def write_and_count(table_name: str) -> DataFrame:
        stored_df = layouts.write_clustered_table(
            db[table_name], root, table_name
        ).read()
        month = (
            F.col(MONTH_COLUMN)
            if MONTH_COLUMN in stored_df.columns
            else F.lit(ALL_LABEL)
        )
        return stored_df.groupBy(
            F.lit(table_name).alias("table_name"), month.alias(MONTH_COLUMN)
        ).agg(F.count("*").alias("n_rows"))

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, write_and_count, layouts.LAYOUTS)
    )


def payments_between(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = date(2024, 1, 15),
    end: date = date(2024, 4, 10),
) -> DataFrame:
    """Write payments partitioned by month and sorted by date, then return those in ``[start, end)``."""
    table = layouts.write_clustered_table(
        Database(spark, data_dir)["payments"],
        resolve_output_dir(spark, out_dir),
        "payments",
    )
    return between(table.read(), "paid_on", start, end)


def enrollments_between(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = date(2023, 12, 20),
    end: date = date(2024, 3, 1),
) -> DataFrame:
    """Write enrollments partitioned by month and sorted by date, then return those in ``[start, end)``."""
    table = layouts.write_clustered_table(
        Database(spark, data_dir)["enrollments"],
        resolve_output_dir(spark, out_dir),
        "enrollments",
    )
    return between(table.read(), "enrolled_on", start, end)


def schedules_for_class(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    class_ids: Sequence[int] | None = None,
    category: str = "mind_body",
) -> DataFrame:
    """Write schedules sorted by class, then filter by ``class_ids`` if given, otherwise by ``category``."""
    db = Database(spark, data_dir)
    root = resolve_output_dir(spark, out_dir)
    layouts.write_clustered_table(db["schedules"], root, "schedules")
    class_filter = (
        F.col("category") == category
        if class_ids is None
        else isin_integers("class_id", class_ids)
    )
    return layouts.ClusteredLookups(spark, root).by_class(
        layouts.collect_class_ids(db["classes"].where(class_filter))
    )


def serve_lookups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    periods: Mapping[str, tuple[str, date, date]] = FREQUENT_PERIODS,
    categories: Sequence[str] = ("water", "combat"),
    arrange: bool = True,
) -> DataFrame:
    """Run date and class lookups against the clustered tables without rewriting them.

    Tables missing from ``out_dir`` are written first, unless ``arrange`` is False. ``write_clustered`` refreshes them.
    """
    db = Database(spark, data_dir)
    root = resolve_output_dir(spark, out_dir)
    if arrange:
        missing_tables = [
            name
            for name in layouts.LAYOUTS
            if not layouts.get_clustered_table(spark, root, name).exists()
        ]
        map_concurrently(
            spark,
            lambda name: layouts.write_clustered_table(db[name], root, name),
            missing_tables,
        )
    lookups = layouts.ClusteredLookups(spark, root)
    result_dfs = [
        layouts.format_lookup_result(name, period[0], lookups.by_date(*period))
        for name, period in periods.items()
    ]
    for category in categories:
        class_ids = layouts.collect_class_ids(
            db["classes"].where(F.col("category") == category)
        )
        result_dfs.append(
            layouts.format_lookup_result(
                category, "schedules", lookups.by_class(class_ids)
            )
        )
    return reduce(DataFrame.unionByName, result_dfs)


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview payments with the whole transaction log applied, without writing anything."""
    db = Database(spark, data_dir)
    return changes.apply_changes(
        db["payments"], payment_changes(db["change_log"]), PAYMENTS.key
    )


def apply_payment_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the transaction log into payments and replace the stored table with the result."""
    table = Warehouse(spark, resolve_output_dir(spark, out_dir)).table("payments")
    return table.replace(PAYMENTS.checked(apply_changes(spark, data_dir))).read()


def apply_member_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the front desk's partial updates into members and replace the stored table with the result.

    The stored table keeps all columns; the returned DataFrame omits the most sensitive ones.
    """
    db = Database(spark, data_dir)
    merged_df = MEMBERS.checked(
        changes.apply_edits(db["members"], db["member_edits"], MEMBERS.key)
    )
    stored_df = (
        Warehouse(spark, resolve_output_dir(spark, out_dir))
        .table("members")
        .replace(merged_df)
        .read()
    )
    return stored_df.select(
        "member_id", "member_name", "email", "segment", "joined_on", "balance"
    )


def merge_database_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all change logs into the eight tables, quarantine foreign key violations, and report each outcome.

    The tables, quarantined rows and report are committed together as the next ``merged_database`` snapshot.
    """
    db = Database(spark, data_dir)
    with SnapshotStore(
        spark, f"{resolve_output_dir(spark, out_dir)}/merged_database"
    ).next() as root:
        change_logs = {spec.name: db.changes(spec.name) for spec in TABLES}
        return publish(
            merge.merge_changes(db, change_logs, Warehouse(spark, root)), root, "report"
        )


def refresh_payment_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the month-partitioned payments table and report how each month was restated."""
    db = Database(spark, data_dir)
    table = layouts.write_clustered_table(
        db["payments"],
        resolve_output_dir(spark, out_dir),
        "payments",
        keep_existing=True,
    )
    before_df = table.read()
    changed_months = layouts.refresh_month_partitions(
        table, "payments", payment_changes(db["change_log"])
    )
    return layouts.build_restatement_report(before_df, table.read(), changed_months)
