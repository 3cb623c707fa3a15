"""Audit jobs over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from clubstats.audit import activity, logins, rules, writes
from clubstats.plans.lineage import resolve_output_dir
from clubstats.sources.database import Database
from clubstats.sources.stored import StoredTable


def audit_trail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append events for the three monitored risks to the stored audit trail."""
    trail = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/audit_trail")
    return rules.append_to_audit_trail(
        trail, Database(spark, data_dir)["audit_events"]
    ).read()


def audit_payment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment writes by reception staff, with the amounts before and after."""
    db = Database(spark, data_dir)
    return writes.get_reception_payment_changes(
        db["audit_events"], db["change_log"], db["payments"]
    )


def audit_enrollment_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report enrollment delete attempts with the acting account and the affected member and session."""
    db = Database(spark, data_dir)
    return writes.get_enrollment_delete_attempts(
        db["audit_events"], db["enrollments"], db["schedules"], db["classes"]
    )


def audit_failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed logins with account history to help distinguish typos from intrusion attempts."""
    return logins.get_failed_logins(Database(spark, data_dir)["audit_events"])


def staff_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize audit events and count the writes and failures in each session."""
    return activity.staff_sessions(Database(spark, data_dir)["audit_events"])


def reception_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily activity per reception account and flag days with unusually many payment corrections."""
    return activity.detect_reception_outliers(Database(spark, data_dir)["audit_events"])


def approx_busiest_logins(
    spark: SparkSession, data_dir: str, share: float = 0.02
) -> DataFrame:
    """Estimate each day's heavy-hitter accounts, which may indicate shared credentials or runaway clients."""
    return activity.estimate_busiest_logins(
        Database(spark, data_dir)["audit_events"], share
    )
