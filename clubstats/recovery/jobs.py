"""Backup and recovery jobs over the tables in ``data_dir``. Backups are written to ``<out_dir>/backups``."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.model import PAYMENTS, TABLES, get_table_spec
from clubstats.operators.changes import state_at
from clubstats.plans.actions import map_concurrently
from clubstats.plans.lineage import next_pass, resolve_output_dir
from clubstats.recovery import drill, history
from clubstats.recovery.archive import LogArchive
from clubstats.recovery.backups import (
    TableBackups,
    build_control_report,
    dry_run_full_backup,
    take_differential_backups,
    take_full_backups,
)
from clubstats.recovery.policy import (
    DEFAULT_POLICY,
    FULL,
    BackupPolicy,
    as_utc,
    compute_rpo_exposure,
)
from clubstats.recovery.restore import restore
from clubstats.recovery.store import Backup, BackupStore, backups_to_df
from clubstats.sources.database import (
    Database,
    DatabaseSnapshot,
    payment_changes,
    with_source_file_id,
)
from clubstats.sources.stored import publish
from clubstats.sources.warehouse import Warehouse


def _get_backup_store(spark: SparkSession, out_dir: str | None) -> BackupStore:
    return BackupStore(spark, f"{resolve_output_dir(spark, out_dir)}/backups")


def _load_payments_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    db = Database(spark, data_dir)
    return db["payments"], payment_changes(db["change_log"])


def _get_payment_backups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    policy: BackupPolicy = DEFAULT_POLICY,
) -> TableBackups:
    db = Database(spark, data_dir)
    changes = payment_changes(with_source_file_id(db["change_log"]))
    return TableBackups(
        _get_backup_store(spark, out_dir),
        PAYMENTS.name,
        db["payments"],
        changes,
        policy,
    )


def _get_database_backup_store(spark: SparkSession, out_dir: str | None) -> BackupStore:
    """Return the store for backups that apply every table's change log. The default store applies only the payments log."""
    return BackupStore(spark, f"{resolve_output_dir(spark, out_dir)}/database_backups")


def _restore_all(store: BackupStore, root: str, at: datetime) -> DataFrame:
    """Restore all tables from verified backups and return control totals for the written data."""

    def restore_table(name: str) -> Backup:
        restored_df = (
            Warehouse(store.spark, root)
            .table(name)
            .replace(restore(store, name, at, keep=next_pass))
            .read()
        )
        return dry_run_full_backup(name, restored_df, at, with_checksum=False)

    return build_control_report(
        store.spark,
        map_concurrently(store.spark, restore_table, [spec.name for spec in TABLES]),
    )


def backup_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime = datetime(2025, 1, 1, tzinfo=UTC),
    end: datetime = datetime(2025, 2, 1, tzinfo=UTC),
    policy: BackupPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Take any missing payments backups scheduled from ``start`` through ``end``."""
    return backups_to_df(
        spark,
        _get_payment_backups(spark, data_dir, out_dir, policy).take_due(start, end),
    )


def snapshot_full(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime = datetime(2025, 1, 19, tzinfo=UTC),
) -> DataFrame:
    """Take and verify a full backup of all eight tables, and return its control totals."""
    db = Database(spark, data_dir)
    store = _get_backup_store(spark, out_dir)
    tables = {spec.name: db[spec.name] for spec in TABLES}
    tables[PAYMENTS.name] = state_at(
        *_load_payments_and_changes(spark, data_dir), PAYMENTS.key, as_utc(at)
    )
    report = build_control_report(spark, take_full_backups(store, tables, at))
    name_col, *total_cols = report.columns
    return report.select(
        name_col,
        F.lit(FULL).alias("kind"),
        F.lit(as_utc(at)).alias("backup_at"),
        *total_cols,
    )


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime = datetime(2025, 1, 22, tzinfo=UTC),
) -> DataFrame:
    """Take a differential backup of payments against the weekly full backup and return its rows."""
    backups = _get_payment_backups(spark, data_dir, out_dir)
    key_col, *value_cols = PAYMENTS.columns
    return backups.store.read([backups.take_differential(at)]).select(
        key_col, "change_kind", *value_cols
    )


def archive_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hours: Sequence[int] = DEFAULT_POLICY.log_hours,
) -> DataFrame:
    """Archive the change log, assigning each change to the next of the daily cutoff ``hours``."""
    archive = LogArchive(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/log_archive",
        BackupPolicy(log_hours=hours),
    )
    return archive.add(Database(spark, data_dir)["change_log"]).read()


def restore_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime = datetime(2025, 1, 22, 15, 30, tzinfo=UTC),
    take_backups: bool = True,
) -> DataFrame:
    """Restore payments as of ``at`` using only verified backups, and write the result.

    Any required backups that are missing are taken first. After real data loss, set
    ``take_backups=False`` so that ``data_dir`` is not accessed.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    if take_backups:
        _get_payment_backups(spark, data_dir, out_dir).take_for_restore(at)
    return publish(
        restore(_get_backup_store(spark, out_dir), PAYMENTS.name, at),
        out_dir,
        "restored_payments",
    )


def restore_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime = datetime(2025, 1, 19, tzinfo=UTC),
    take_backups: bool = True,
) -> DataFrame:
    """Restore all eight tables to ``restored`` from the full backup at ``at`` and return control totals.

    If the backup is missing, it is taken first unless ``take_backups`` is False.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    if take_backups:
        snapshot_full(spark, data_dir, out_dir, at)
    return _restore_all(_get_backup_store(spark, out_dir), f"{out_dir}/restored", at)


def backup_database_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime = datetime(2025, 1, 25, tzinfo=UTC),
) -> DataFrame:
    """Take a differential backup of all eight tables against the weekly full backup and list the changes per row.

    Both backups are written to ``<out_dir>/database_backups``. The full backup is taken first if it is missing.
    """
    db = Database(spark, data_dir)
    store = _get_database_backup_store(spark, out_dir)
    at = as_utc(at)
    full_at = DEFAULT_POLICY.last_full(at - timedelta.resolution)
    full_backups = take_full_backups(store, DatabaseSnapshot(db, full_at), full_at)
    diff_backups = take_differential_backups(
        store, DatabaseSnapshot(db, at), at, full_backups
    )

    def read_changes(diff: Backup) -> DataFrame:
        table_name = F.lit(diff.table).alias("table_name")
        row_id = F.col(get_table_spec(diff.table).key).alias("row_id")
        return store.read([diff]).select(
            table_name, row_id, "change_kind", "changed_columns"
        )

    return reduce(DataFrame.unionByName, map(read_changes, diff_backups))


def restore_database_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime = datetime(2025, 1, 25, tzinfo=UTC),
    take_backups: bool = True,
) -> DataFrame:
    """Restore all eight tables to ``restored`` from the differential at ``at`` and its base full backup.

    Return control totals. Missing backups are taken first unless ``take_backups`` is False.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    if take_backups:
        backup_database_diff(spark, data_dir, out_dir, at)
    return _restore_all(
        _get_database_backup_store(spark, out_dir), f"{out_dir}/restored", at
    )


def recovery_drill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crash_at: datetime = datetime(2025, 1, 23, 6, 30, tzinfo=UTC),
) -> DataFrame:
    """Simulate a crash with the latest nightly backup corrupted, and return the payments that would be lost."""
    return drill.run_recovery_drill(
        *_load_payments_and_changes(spark, data_dir),
        resolve_output_dir(spark, out_dir),
        crash_at,
    )


def rpo_exposure(
    spark: SparkSession, data_dir: str, policy: BackupPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each change's time to first backup with the recovery point objective (RPO)."""
    return compute_rpo_exposure(Database(spark, data_dir)["change_log"], policy)


def payment_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full version history of payments for point-in-time audit queries."""
    return publish(
        history.payment_versions(*_load_payments_and_changes(spark, data_dir)),
        out_dir,
        "payment_versions",
    )


def recover_deleted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last version of each deleted payment, with the login that deleted it and the deletion time."""
    return history.find_deleted_payments(*_load_payments_and_changes(spark, data_dir))
