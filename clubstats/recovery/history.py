"""Reconstruct payment version history from the initial snapshot and the transaction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.operators.changes import TIME_ORDER, UPDATE, is_delete, latest
from clubstats.operators.ordered import lead_value, group_and_sort, total
from clubstats.operators.skew import lookup


def _entries(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Union snapshot rows with deduplicated changes. Snapshot rows have a null timestamp, so they sort first."""
    distinct_changes = changes.select(
        *payments.columns, *TIME_ORDER, "op", "principal_id"
    ).distinct()
    return payments.withColumn("op", F.lit(UPDATE)).unionByName(
        distinct_changes, allowMissingColumns=True
    )


def payment_versions(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each payment, with the principal who wrote it and its validity interval."""
    value_cols = ["member_id", "paid_on", "amount"]
    return (
        group_and_sort(
            _entries(payments.select("payment_id", *value_cols), changes),
            ["payment_id"],
            TIME_ORDER,
        )
        .with_running(
            version=total((~is_delete()).cast("int")), valid_to=lead_value("ts")
        )
        .rows.where(~is_delete())
        .select(
            "payment_id",
            "version",
            *value_cols,
            F.col("principal_id").alias("changed_by"),
            F.col("ts").alias("valid_from"),
            "valid_to",
        )
    )


def find_deleted_payments(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the last version of each deleted payment, with who deleted it and when, ignoring redundant deletes."""
    tombstones = latest(
        changes.select("payment_id", *TIME_ORDER, "op"), ["payment_id"], TIME_ORDER
    ).where(is_delete())
    entries = lookup(
        _entries(payments, changes), tombstones, ["payment_id"], "left_semi"
    )
    versions = (
        group_and_sort(entries, ["payment_id"], TIME_ORDER)
        .with_running(
            deleted_at=lead_value("ts"), deleted_by=lead_value("principal_id")
        )
        .rows.where(~is_delete())
    )
    return latest(versions, ["payment_id"], TIME_ORDER).select(
        *payments.columns, "deleted_at", "deleted_by"
    )
