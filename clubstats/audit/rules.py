"""Audit event predicates for the three monitored risks, usable in both batch and streaming queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.sources.stored import StoredTable

WRITE_ACTIONS = ("INSERT", "UPDATE", "DELETE")
TRAIL_COLUMNS = (
    "ts",
    "principal_id",
    "role_name",
    "action",
    "table_name",
    "row_id",
    "succeeded",
    "client_host",
)


def is_login() -> Column:
    return F.col("action") == "LOGIN"


def is_failed_login() -> Column:
    return is_login() & ~F.col("succeeded")


def is_payment_write() -> Column:
    return (F.col("table_name") == "payments") & F.col("action").isin(*WRITE_ACTIONS)


def is_reception_payment_write() -> Column:
    return is_payment_write() & (F.col("role_name") == "reception")


def is_enrollment_delete() -> Column:
    return (F.col("table_name") == "enrollments") & (F.col("action") == "DELETE")


def is_critical() -> Column:
    return is_reception_payment_write() | is_enrollment_delete() | is_failed_login()


def get_deduplicated_events(
    events: DataFrame, condition: Column, *columns: Column | str
) -> DataFrame:
    """Select ``event_id`` and ``columns`` from events matching ``condition``, dropping duplicate deliveries."""
    return events.where(condition).select("event_id", *columns).distinct()


def audit_trail(events: DataFrame) -> DataFrame:
    """Return critical events with a ``tag`` of ``financial``, ``integrity`` or ``access``."""
    tag = (
        F.when(is_failed_login(), "access")
        .when(is_enrollment_delete(), "integrity")
        .otherwise("financial")
    )
    return get_deduplicated_events(events, is_critical(), *TRAIL_COLUMNS).withColumn(
        "tag", tag
    )


def append_to_audit_trail(trail: StoredTable, events: DataFrame) -> StoredTable:
    """Append critical events that are not already in the stored audit trail."""
    return trail.append_new(audit_trail(events), "event_id", near="ts")


def get_deleted_enrollment_ids(events: DataFrame) -> DataFrame:
    """Return the ``enrollment_id`` of every successful deletion. The result may contain duplicates."""
    deletions = events.where(
        is_enrollment_delete() & F.col("succeeded") & F.col("row_id").isNotNull()
    )
    return deletions.select(F.col("row_id").alias("enrollment_id"))
