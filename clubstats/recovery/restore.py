"""Point-in-time restore of a table using only its backups."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.model import ID, TIMESTAMP, get_table_spec
from clubstats.operators.changes import TIME_ORDER, merge_into_stored
from clubstats.operators.sieve import PersistFn
from clubstats.recovery.policy import DIFF, FULL, LOG, as_utc
from clubstats.recovery.store import Backup, BackupStore


class BrokenChainError(RuntimeError):
    """Raised when no chain of valid backups reaches the target time."""


class BackupChain(NamedTuple):
    """A full backup, an optional differential, and the log backups from ``logs_from`` to ``reaches``."""

    full: Backup
    diff: Backup | None
    logs: Sequence[Backup]
    logs_from: datetime
    reaches: datetime

    @property
    def backups(self) -> list[Backup]:
        return [backup for backup in (self.full, self.diff, *self.logs) if backup]


def _build_chain(
    full: Backup, diff: Backup | None, logs: Sequence[Backup], at: datetime
) -> BackupChain:
    """Build a chain from a snapshot towards ``at``, stopping at the first gap in ``logs`` (sorted oldest first).

    A later log backup may contain a late-arriving change that predates the snapshot. Replay then
    starts at that change; reapplying changes already in the snapshot is idempotent.
    """
    snapshot_at = (diff or full).at
    later_logs = [log for log in logs if log.at > snapshot_at and log.n_rows]
    # The initial log backup contains the entire history, so its earliest change does not indicate late arrival.
    start = end = min(
        [snapshot_at, *(log.earliest_change for log in later_logs if log.base_at)]
    )
    for log in logs:
        if end < min(at, log.at) and (log.base_at is None or log.base_at <= end):
            end = log.at
    if end < snapshot_at or end == start:
        return BackupChain(full, diff, [], snapshot_at, snapshot_at)
    logs_in_range = [log for log in logs if start < log.at <= end]
    logs_with_late_changes = [
        log for log in later_logs if log.earliest_change < end < log.at
    ]
    return BackupChain(
        full, diff, logs_in_range + logs_with_late_changes, start, min(end, at)
    )


def find_best_chain(backups: Sequence[Backup], at: datetime) -> BackupChain:
    """Return the chain that ends closest to ``at``: the latest usable snapshot and subsequent log backups."""
    full_backups = {backup.at: backup for backup in backups if backup.kind == FULL}
    logs = sorted(
        (backup for backup in backups if backup.kind == LOG),
        key=lambda backup: backup.at,
    )
    snapshots = [
        b
        for b in backups
        if b.at <= at
        and (b.kind == FULL or b.kind == DIFF and b.base_at in full_backups)
    ]
    if not snapshots:
        raise BrokenChainError(f"there is no sound full backup at or before {at}")
    # Any chain from an earlier snapshot would need a superset of these logs.
    latest = max(snapshots, key=lambda backup: backup.at)
    return (
        _build_chain(latest, None, logs, at)
        if latest.kind == FULL
        else _build_chain(full_backups[latest.base_at], latest, logs, at)
    )


def find_verified_chain(store: BackupStore, table: str, at: datetime) -> BackupChain:
    """Return the best chain whose backups all pass verification. Only backups in candidate chains are read."""
    candidates, checked = store.backups(table), set()
    while True:
        chain = find_best_chain(candidates, as_utc(at))
        damaged = store.damaged(
            [backup for backup in chain.backups if backup not in checked]
        )
        if not damaged:
            return chain
        checked.update(chain.backups)
        candidates = [backup for backup in candidates if backup not in damaged]


def replay(
    store: BackupStore, chain: BackupChain, keep: PersistFn | None = None
) -> DataFrame:
    """Return the table state just before ``chain.reaches``. ``keep`` is passed to ``merge_into_stored``."""
    base_df = store.read([chain.full]).drop("backup_at")
    change_dfs = []
    if chain.diff:
        # A null timestamp makes differential rows sort before every logged change.
        cdc_columns = {
            "op": F.col("change_kind"),
            "ts": F.lit(None).cast(TIMESTAMP),
            "seq": F.lit(None).cast(ID),
        }
        change_dfs.append(store.read([chain.diff]).withColumns(cdc_columns))
    if chain.logs:
        change_dfs.append(
            store.read(chain.logs).where(
                (F.col("ts") >= chain.logs_from) & (F.col("ts") < chain.reaches)
            )
        )
    if not change_dfs:
        return base_df
    changes = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), change_dfs
    )
    return merge_into_stored(
        base_df, changes, get_table_spec(chain.full.table).key, TIME_ORDER, keep=keep
    )


def restore(
    store: BackupStore, table: str, at: datetime, keep: PersistFn | None = None
) -> DataFrame:
    """Return the table state just before ``at``. Raise ``BrokenChainError`` if no valid chain reaches that time."""
    chain = find_verified_chain(store, table, at)
    if chain.reaches < as_utc(at):
        raise BrokenChainError(
            f"the backups of {table} reach only {chain.reaches}, not {at}"
        )
    return replay(store, chain, keep)
