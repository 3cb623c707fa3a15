"""Idempotent backup creation. Backups already published to the store are skipped."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.functions.numbers import isin_integers
from clubstats.model import get_table_spec
from clubstats.operators.changes import (
    TIME_ORDER,
    changed_columns,
    latest,
    compute_net_changes,
    state_at,
    stored_differences,
)
from clubstats.plans.actions import map_concurrently, run_concurrently
from clubstats.plans.lineage import materialize, next_pass
from clubstats.recovery.policy import (
    DEFAULT_POLICY,
    DIFF,
    FULL,
    LOG,
    BackupPolicy,
    as_utc,
    start_of_day,
)
from clubstats.recovery.restore import BackupChain, replay
from clubstats.recovery.store import (
    Backup,
    BackupStore,
    backups_to_df,
    compute_control_totals,
)
from clubstats.sources.database import SOURCE_FILE_COLUMN

REPORT_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "n_rows": pa.int64(),
        "min_key": pa.int64(),
        "max_key": pa.int64(),
        "money_total": pa.decimal128(28, 2),
    }
)


class BackupMismatchError(RuntimeError):
    """Raised when a written backup differs from its source."""


def dry_run_full_backup(
    name: str, df: DataFrame, backup_at: datetime, with_checksum: bool = True
) -> Backup:
    """Compute the control totals for a full backup of ``df`` without writing it."""
    full = Backup(name, FULL, as_utc(backup_at))
    totals = compute_control_totals(
        df.withColumn("backup_at", F.lit(full.at)), [full], with_checksum
    )
    return replace(full, **totals.get(full.at, {}))


def _take_backups_atomically(
    store: BackupStore,
    table_names: Iterable[str],
    kind: str,
    backup_at: datetime,
    write_backup: Callable[[str], Backup],
) -> list[Backup]:
    """Write the tables' missing backups concurrently and publish them atomically."""
    existing = [
        backup
        for backup in store.backups()
        if (backup.kind, backup.at) == (kind, backup_at) and backup.table in table_names
    ]
    written = map_concurrently(
        store.spark,
        write_backup,
        sorted(set(table_names) - {backup.table for backup in existing}),
    )
    if written:
        store.publish(written)
    return existing + written


def take_full_backups(
    store: BackupStore, tables: Mapping[str, DataFrame], backup_at: datetime
) -> list[Backup]:
    """Take full backups, verify each against a checksum of all its source values, then publish them atomically."""
    backup_at = as_utc(backup_at)

    def write_and_verify(name: str) -> Backup:
        df = tables[name]
        [backup], expected = run_concurrently(
            store.spark,
            lambda: store.write(
                [Backup(name, FULL, backup_at)],
                df.withColumn("backup_at", F.lit(backup_at)),
            ),
            lambda: dry_run_full_backup(name, df, backup_at),
        )
        if replace(backup, folder=None) != expected:
            raise BackupMismatchError(
                f"the copy of {name} in {store.path(backup)} differs from its source"
            )
        return backup

    return _take_backups_atomically(store, tables, FULL, backup_at, write_and_verify)


def _to_differential(name: str, changed_rows: DataFrame) -> DataFrame:
    _, *value_cols = get_table_spec(name).columns
    return changed_rows.select(
        "*", "after.*", changed_columns(value_cols).alias("changed_columns")
    )


def take_differential_backups(
    store: BackupStore,
    tables: Mapping[str, DataFrame],
    backup_at: datetime,
    full_backups: Sequence[Backup],
) -> list[Backup]:
    """Take differential backups by comparing tables with their ``full_backups``; no change log is needed.

    They are published atomically, after verifying that each full backup plus its differential restores the table.
    """
    backup_at, full_by_table = as_utc(backup_at), {
        full.table: full for full in full_backups
    }

    def write_and_restore(name: str, df: DataFrame) -> tuple[Backup, Backup]:
        full = full_by_table[name]
        base_rows = store.read([full]).drop("backup_at")
        diff_rows = _to_differential(
            name, stored_differences(base_rows, df, get_table_spec(name).key)
        )
        timestamped = diff_rows.withColumns(
            {"base_at": F.lit(full.at), "backup_at": F.lit(backup_at)}
        )
        [diff] = store.write([Backup(name, DIFF, backup_at, full.at)], timestamped)
        return diff, dry_run_full_backup(
            name,
            replay(
                store, BackupChain(full, diff, [], backup_at, backup_at), keep=next_pass
            ),
            backup_at,
        )

    def write_and_verify(name: str) -> Backup:
        df = tables[name]
        (diff, restored), expected = run_concurrently(
            store.spark,
            lambda: write_and_restore(name, df),
            lambda: dry_run_full_backup(name, df, backup_at),
        )
        if restored != expected:
            raise BackupMismatchError(
                f"the differential in {store.path(diff)} does not restore {name}"
            )
        return diff

    return _take_backups_atomically(store, tables, DIFF, backup_at, write_and_verify)


def build_control_report(
    spark: SparkSession, full_backups: Iterable[Backup]
) -> DataFrame:
    """Return audit control totals per table: row count, key range and the sum of its money column."""

    def to_report_row(full: Backup) -> dict:
        money_total = (
            Decimal(full.money_total or 0) if get_table_spec(full.table).money else None
        )
        return dict(
            zip(
                REPORT_SCHEMA.names,
                (full.table, full.n_rows, full.min_key, full.max_key, money_total),
            )
        )

    return spark.createDataFrame(
        pa.Table.from_pylist(list(map(to_report_row, full_backups)), REPORT_SCHEMA)
    )


class TableBackups:
    """Takes backups of the table ``name``, derived from ``initial_snapshot`` and the logged ``changes``.

    If the changes have a ``source_file`` column, log backups are read incrementally: only new files
    and the newest rows of already tracked files.
    """

    def __init__(
        self,
        store: BackupStore,
        name: str,
        initial_snapshot: DataFrame,
        changes: DataFrame,
        policy: BackupPolicy = DEFAULT_POLICY,
    ):
        self.store = store
        self.name = name
        self._key = get_table_spec(name).key
        self._opening = initial_snapshot
        self._changes = changes
        self._policy = policy

    def take_due(self, start: datetime, end: datetime) -> list[Backup]:
        """Take all backups scheduled by the policy from ``start`` through ``end``."""
        return self._take(self._policy.due(start, end))

    def take_differential(self, backup_at: datetime) -> Backup:
        """Take an ad hoc differential backup, first taking the week's full backup if it is missing."""
        base_at = self._policy.last_full(backup_at - timedelta.resolution)
        return self._take([(FULL, base_at), (DIFF, backup_at)])[-1]

    def take_for_restore(self, restore_at: datetime) -> list[Backup]:
        """Take only the backups needed for ``restore_at``: the week's full and the day's differential and logs."""
        same_day_backups = self._policy.due(
            start_of_day(restore_at), self._policy.covering_log(restore_at)
        )
        return self._take(
            [(FULL, self._policy.last_full(restore_at)), *same_day_backups]
        )

    def _take(self, requested: Iterable[tuple[str, datetime]]) -> list[Backup]:
        """Return the backups for the requested (kind, time) pairs, taking any that are missing.

        A differential with no preceding full backup is promoted to a full. Full backups are written and
        published individually, as they are the most expensive to retry. All log backups share one pass
        over the log, as do all differentials once their full backups exist.
        """
        plan = self._plan(requested)
        missing = {
            kind: [b for b in plan if b.kind == kind and b.folder is None]
            for kind in (FULL, DIFF, LOG)
        }
        map_concurrently(
            self.store.spark,
            self._write,
            [*([full] for full in missing[FULL]), missing[LOG]],
        )
        self._write(missing[DIFF])
        planned_keys = {(backup.kind, backup.at) for backup in plan}
        return [
            backup
            for backup in self.store.backups(self.name)
            if (backup.kind, backup.at) in planned_keys
        ]

    def _plan(self, requested: Iterable[tuple[str, datetime]]) -> list[Backup]:
        """Resolve each request to a published backup, or to a new one linked to its base."""
        backups_by_kind = {FULL: {}, DIFF: {}, LOG: {}}
        for backup in self.store.backups(self.name):
            backups_by_kind[backup.kind][backup.at] = backup

        def get_previous_time(kind: str, backup_at: datetime) -> datetime | None:
            return max(
                (ts for ts in backups_by_kind[kind] if ts < backup_at), default=None
            )

        plan = []
        for backup_at, kind in sorted(
            {(as_utc(backup_at), kind) for kind, backup_at in requested}
        ):
            if kind == DIFF and (
                backup_at in backups_by_kind[FULL]
                or get_previous_time(FULL, backup_at) is None
            ):
                kind = FULL
            base_at = {
                FULL: None,
                DIFF: get_previous_time(FULL, backup_at),
                LOG: get_previous_time(LOG, backup_at),
            }[kind]
            plan.append(
                backups_by_kind[kind].setdefault(
                    backup_at, Backup(self.name, kind, backup_at, base_at)
                )
            )
        return list(dict.fromkeys(plan))

    def _write(self, planned: Sequence[Backup]) -> None:
        """Write and publish a batch of backups of the same kind."""
        if planned:
            build_rows = {
                FULL: self._full_rows,
                DIFF: self._differential_rows,
                LOG: self._log_rows,
            }[planned[0].kind]
            written = self.store.write(planned, build_rows(planned))
            self.store.publish(
                self._vouching(written) if planned[0].kind == LOG else written
            )

    def _full_rows(self, planned: Sequence[Backup]) -> DataFrame:
        [full] = planned
        return state_at(self._opening, self._changes, self._key, full.at).withColumn(
            "backup_at", F.lit(full.at)
        )

    def _differential_rows(self, planned: Sequence[Backup]) -> DataFrame:
        """Find candidate rows in the change log and keep those that differ from the base full backup."""
        base_times = {backup.base_at for backup in planned}
        full_backups = [
            backup
            for backup in self.store.backups(self.name)
            if backup.kind == FULL and backup.at in base_times
        ]
        days_covered = backups_to_df(self.store.spark, planned).select(
            "base_at",
            "backup_at",
            F.explode(F.sequence(F.to_date("base_at"), F.to_date("backup_at"))).alias(
                "day"
            ),
        )
        changes_since_full = (
            self._changes.where(F.col("ts").between(min(base_times), planned[-1].at))
            .join(days_covered, F.to_date("ts") == F.col("day"))
            .where(
                (F.col("ts") >= F.col("base_at")) & (F.col("ts") < F.col("backup_at"))
            )
        )
        net_changes = compute_net_changes(
            self.store.read(full_backups).withColumnRenamed("backup_at", "base_at"),
            latest(changes_since_full, [self._key, "base_at", "backup_at"], TIME_ORDER),
            keys=[self._key, "base_at"],
            carry=["backup_at"],
        )
        return _to_differential(self.name, net_changes)

    def _logs_before(self, cutoff: datetime) -> list[Backup]:
        return [
            backup
            for backup in self.store.backups(self.name)
            if backup.kind == LOG and backup.at < cutoff
        ]

    def _known_files(self, cutoff: datetime) -> tuple[datetime | None, list[int]]:
        """Return the time of the last file-tracking log backup before ``cutoff``, and all files tracked by then."""
        tracking_logs = {
            log.at: log
            for log in self._logs_before(cutoff)
            if log.new_files is not None
        }
        files = []
        backup_at = max(tracking_logs, default=None)
        while backup_at:
            files.extend(tracking_logs[backup_at].new_files)
            backup_at = tracking_logs[backup_at].files_since
        return max(tracking_logs, default=None), files

    def _vouching(self, logs: Sequence[Backup]) -> Sequence[Backup]:
        """Record newly processed source files on the last of ``logs``, unless existing log backups lie between them."""
        first_at, last_at = logs[0].at, logs[-1].at
        if SOURCE_FILE_COLUMN not in self._changes.columns or self._logs_before(
            first_at
        ) != self._logs_before(last_at):
            return logs
        watermark, known_files = self._known_files(first_at)
        new_file_rows = (
            self._changes.where(~isin_integers(SOURCE_FILE_COLUMN, known_files))
            .select(SOURCE_FILE_COLUMN)
            .distinct()
            .collect()
        )
        return [
            *logs[:-1],
            replace(
                logs[-1],
                new_files=tuple(row[0] for row in new_file_rows),
                files_since=watermark,
            ),
        ]

    def _log_rows(self, planned: Sequence[Backup]) -> DataFrame:
        """Assign each change to the first log backup after it, skipping changes already in an earlier backup.

        A late-arriving change that missed its own backup is included in the next one taken.
        """
        first_at, last_at = planned[0].at, planned[-1].at
        changes = self._changes.where(F.col("ts") < last_at)
        watermark, known_files = self._known_files(first_at)
        if known_files and SOURCE_FILE_COLUMN in changes.columns:
            is_known_file = isin_integers(SOURCE_FILE_COLUMN, known_files)
            changes = changes.where(~is_known_file).union(
                changes.where(is_known_file & (F.col("ts") >= watermark))
            )
        changes = changes.drop(SOURCE_FILE_COLUMN).distinct()
        if prior_logs := [log for log in self._logs_before(first_at) if log.n_rows]:
            changes = materialize(changes)
            min_seq, max_seq = (
                changes.where(F.col("ts") < prior_logs[-1].at)
                .agg(F.min("seq"), F.max("seq"))
                .first()
            )
            if overlapping_logs := [
                log
                for log in prior_logs
                if min_seq is not None
                and log.min_key <= max_seq
                and min_seq <= log.max_key
            ]:
                changes = changes.join(
                    self.store.read(overlapping_logs).where(
                        F.col("seq").between(min_seq, max_seq)
                    ),
                    "seq",
                    "left_anti",
                )
        backup_at = F.greatest(self._policy.log_cut("ts"), F.lit(first_at))
        return changes.withColumn("backup_at", backup_at).join(
            backups_to_df(self.store.spark, planned), "backup_at", "left_semi"
        )
