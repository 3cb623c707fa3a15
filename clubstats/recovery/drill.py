"""Disaster recovery drill that simulates losing the database while its latest nightly backup is corrupt."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.model import PAYMENTS
from clubstats.operators.changes import DELETE, INSERT, differences, state_at
from clubstats.recovery.backups import TableBackups
from clubstats.recovery.policy import (
    DEFAULT_POLICY,
    HOUR,
    LOG,
    BackupPolicy,
    as_utc,
    start_of_day,
)
from clubstats.recovery.restore import replay, find_verified_chain
from clubstats.recovery.store import Backup, BackupStore
from clubstats.sources.folders import HadoopDirectory
from clubstats.sources.stored import publish


def _corrupt_backup(store: BackupStore, backup: Backup) -> None:
    backup_dir = HadoopDirectory(store.spark, store.path(backup))
    [filename] = backup_dir.names("part-*", last=1) or ["part-00000.parquet"]
    backup_dir.write(filename, b"spoiled for a recovery drill")


def run_recovery_drill(
    payments: DataFrame,
    changes: DataFrame,
    out_dir: str,
    crash_at: datetime,
    policy: BackupPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Restore from the intact backups into ``recovered_payments``, and report discrepancies.

    The drill takes its own backups in a new directory, so production backups are never affected. A payment
    is ``missing`` if it was not restored, ``undeleted`` if it was restored despite being deleted, and
    ``stale`` if its values are outdated.
    """
    crash_at = as_utc(crash_at)
    store = BackupStore(payments.sparkSession, f"{out_dir}/drill-{uuid.uuid4().hex}")
    week_start = policy.last_full(start_of_day(crash_at) - HOUR)
    backups = TableBackups(store, PAYMENTS.name, payments, changes, policy).take_due(
        week_start, crash_at
    )
    _corrupt_backup(store, [backup for backup in backups if backup.kind != LOG][-1])

    chain = find_verified_chain(store, PAYMENTS.name, crash_at)
    recovered = publish(replay(store, chain), out_dir, "recovered_payments")

    change_kind = F.col("change_kind")
    return differences(
        recovered, state_at(payments, changes, PAYMENTS.key, crash_at), PAYMENTS.key
    ).select(
        PAYMENTS.key,
        F.when(change_kind == INSERT, "missing")
        .when(change_kind == DELETE, "undeleted")
        .otherwise("stale")
        .alias("loss"),
        F.col("before.amount").alias("recovered_amount"),
        F.col("after.amount").alias("true_amount"),
        F.lit(chain.reaches).alias("recovered_to"),
    )
