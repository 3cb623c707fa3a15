"""Streaming jobs over the feeds in ``data_dir``.

Each job processes the data that has arrived since its last run with the same ``out_dir``, and returns
its table. Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep it running instead. Set
``files_per_batch`` to limit the files per micro-batch; an interruption loses at most one batch of progress.
"""

from pyspark.sql import DataFrame, SparkSession

from clubstats.plans.lineage import resolve_output_dir
from clubstats.sources.database import Database
from clubstats.streaming import monitors
from clubstats.streaming.payments import LiveRevenue, PaymentImports, StandbyPayments
from clubstats.streaming.seats import SeatAvailability


def monitor_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming critical audit events to the audit trail exactly once."""
    monitor = monitors.AuditMonitor(
        spark, f"{resolve_output_dir(spark, out_dir)}/monitor_audit"
    )
    return monitor.run(
        Database(spark, data_dir).stream("audit_events", files_per_batch), every=every
    )


def failed_login_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    window: str = "1 hour",
    lateness: str = "10 minutes",
) -> DataFrame:
    """Publish failed login counts per account and window, with ``lateness`` as the watermark delay."""
    root = f"{resolve_output_dir(spark, out_dir)}/failed_login_counts"
    counts = monitors.FailedLoginCounts(spark, root, window, lateness)
    return counts.run(
        Database(spark, data_dir).stream("audit_events", files_per_batch), every=every
    )


def failed_login_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of hosts with repeated failed logins within minutes of each other."""
    events = Database(spark, data_dir).stream("audit_events", files_per_batch)
    bursts = monitors.FailedLoginBursts(
        spark, f"{resolve_output_dir(spark, out_dir)}/failed_login_bursts"
    )
    return bursts.run(events, every=every)


def login_after_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of suspected brute-force logins: many failures followed by a success."""
    events = Database(spark, data_dir).stream("audit_events", files_per_batch)
    alerts = monitors.LoginAlerts(
        spark, f"{resolve_output_dir(spark, out_dir)}/login_after_failures"
    )
    return alerts.run(events, every=every)


def unaudited_payment_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of staff changes that are in the transaction log but not in the audit feed."""
    db = Database(spark, data_dir)
    findings = monitors.UnauditedChanges(
        spark, f"{resolve_output_dir(spark, out_dir)}/unaudited_payment_changes"
    )
    return findings.run(
        *(db.stream(name, files_per_batch) for name in ("change_log", "audit_events")),
        every=every,
    )


def standby_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply the transaction log to a standby replica of payments to cover the hours without backups."""
    db = Database(spark, data_dir)
    standby = StandbyPayments(
        f"{resolve_output_dir(spark, out_dir)}/standby_payments", db["payments"]
    )
    return standby.run(db.stream("change_log", files_per_batch), every=every)


def live_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the dashboard's monthly revenue from incoming inserts, updates and deletes."""
    db = Database(spark, data_dir)
    revenue = LiveRevenue(
        f"{resolve_output_dir(spark, out_dir)}/live_monthly_revenue", db["payments"]
    )
    return revenue.run(db.stream("change_log", files_per_batch), every=every)


def import_payments_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming CSV files into a copy of payments; the most recently received file takes precedence."""
    db = Database(spark, data_dir)
    imports = PaymentImports(
        f"{resolve_output_dir(spark, out_dir)}/import_payments_stream", db["payments"]
    )
    return imports.run(db.stream("import_files", files_per_batch), every=every)


def live_seat_availability(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each session's available seats and waitlist length from enrollment requests and deletions."""
    db = Database(spark, data_dir)
    seats = SeatAvailability(
        f"{resolve_output_dir(spark, out_dir)}/live_seat_availability", db["schedules"]
    )
    return seats.run(
        *(db.stream(name, files_per_batch) for name in ("enrollments", "audit_events")),
        every=every,
    )
