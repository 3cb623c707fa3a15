"""Test backup and restore with interrupted, corrupt or incomplete backups and late-arriving changes."""

import hashlib
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clubstats.model import TABLES
from clubstats.operators import sieve
from clubstats.operators.changes import differences, state_at, stored_differences
from clubstats.plans.lineage import next_pass
from clubstats.recovery import jobs
from clubstats.recovery.archive import LogArchive
from clubstats.recovery.backups import (
    BackupMismatchError,
    TableBackups,
    dry_run_full_backup,
    take_differential_backups,
    take_full_backups,
)
from clubstats.recovery.policy import (
    DIFF,
    FULL,
    LOG,
    BackupPolicy,
    compute_rpo_exposure,
)
from clubstats.recovery.restore import (
    BrokenChainError,
    find_best_chain,
    restore,
    find_verified_chain,
)
from clubstats.recovery.store import Backup, BackupStore
from clubstats.session import prepare
from clubstats.sources.database import Database, payment_changes
from clubstats.sources.warehouse import Warehouse
from tests.support.by_hand import get_state_as_of
from tests.support.expected import assert_matches_reference
from tests.support.scans import count_rows_read, count_rows_shuffled
from tests.support.stops import stopped_before_commit
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    frame,
    tuples,
    utc,
    write_tables,
)

SUNDAY, MONDAY, TUESDAY = (utc(f"2025-01-{day}") for day in (12, 13, 14))


def at(day, hour: int, minute: int = 0):
    return day + timedelta(hours=hour, minutes=minute)


@pytest.fixture(scope="module")
def opening(spark):
    return frame(
        spark, "payments", "payment_id amount", [(1, Decimal(10)), (2, Decimal(20))]
    )


@pytest.fixture(scope="module")
def log(spark):
    return frame(
        spark,
        "change_log",
        "seq ts row_id op amount",
        [
            (1, at(MONDAY, 9, 10), 1, "U", None),
            (2, at(MONDAY, 10, 30), 2, "D", None),
            (3, at(MONDAY, 22, 30), 3, "U", Decimal(30)),
            (4, at(TUESDAY, 8, 15), 2, "U", Decimal(25)),
        ],
    )


@pytest.fixture
def store(spark, out, opening, log) -> BackupStore:
    """Return a store with backups from Sunday to Tuesday 09:00."""
    store = BackupStore(spark, out)
    TableBackups(store, "payments", opening, payment_changes(log)).take_due(
        SUNDAY, at(TUESDAY, 9)
    )
    return store


def restore_payment_amounts(store: BackupStore, timestamp) -> dict:
    return dict(
        tuples(restore(store, "payments", timestamp).select("payment_id", "amount"))
    )


def backup_at(store: BackupStore, timestamp) -> Backup:
    [backup] = [backup for backup in store.backups() if backup.at == timestamp]
    return backup


def find_backup_data_file(store: BackupStore, timestamp) -> Path:
    return next(Path(store.path(backup_at(store, timestamp))).glob("part-*"))


def test_restore_includes_only_changes_strictly_before_target_time(store):
    assert tuples(
        store.read([backup_at(store, TUESDAY)]).select(
            "payment_id", "change_kind", "base_at"
        )
    ) == [
        (1, "U", SUNDAY),
        (2, "D", SUNDAY),
        (3, "I", SUNDAY),
    ]
    assert restore_payment_amounts(store, SUNDAY) == {1: 10, 2: 20}
    assert restore_payment_amounts(store, at(TUESDAY, 8, 15)) == {1: None, 3: 30}
    assert restore_payment_amounts(store, at(TUESDAY, 8, 16)) == {1: None, 2: 25, 3: 30}
    for out_of_range_time in (at(SUNDAY, -1), at(TUESDAY, 9, 1)):
        with pytest.raises(BrokenChainError):
            restore(store, "payments", out_of_range_time)


def test_corrupt_differential_is_skipped_but_corrupt_log_breaks_chain(store):
    # Simulate corruption: truncate one backup and add an unexpected but readable file to another.
    find_backup_data_file(store, TUESDAY).write_bytes(b"PAR1")
    assert find_verified_chain(store, "payments", at(TUESDAY, 9)).diff.at == MONDAY
    assert restore_payment_amounts(store, at(TUESDAY, 9)) == {1: None, 2: 25, 3: 30}

    log_file = find_backup_data_file(store, at(MONDAY, 11))
    pq.write_table(
        pq.ParquetFile(log_file).read(), log_file.with_name("part-extra.parquet")
    )
    with pytest.raises(BrokenChainError, match="reach only 2025-01-13 10:00"):
        restore(store, "payments", at(TUESDAY, 9))


def test_restore_chain_uses_latest_full_and_differential_with_subsequent_logs():
    old_full = Backup("payments", FULL, at(SUNDAY, -168))
    full = Backup("payments", FULL, SUNDAY)
    diffs = [Backup("payments", DIFF, day, SUNDAY) for day in (MONDAY, TUESDAY)]
    cutoffs = [None, at(SUNDAY, 22), at(MONDAY, 7), at(MONDAY, 8), at(MONDAY, 9)]
    logs = [
        Backup("payments", LOG, cutoff, prev_cutoff)
        for prev_cutoff, cutoff in zip(cutoffs, cutoffs[1:])
    ]
    target_time = at(MONDAY, 7, 30)
    assert find_best_chain([old_full, full, *diffs, *logs], target_time) == (
        full,
        diffs[0],
        logs[1:3],
        MONDAY,
        target_time,
    )
    assert find_best_chain([old_full, *diffs, *logs], target_time) == (
        old_full,
        None,
        logs[:3],
        old_full.at,
        target_time,
    )
    assert find_best_chain([full, *diffs, logs[0], *logs[2:]], target_time) == (
        full,
        diffs[0],
        [],
        MONDAY,
        MONDAY,
    )


def test_late_change_is_captured_by_next_log_backup(spark, out, opening, log):
    store = BackupStore(spark, out)
    TableBackups(
        store, "payments", opening, payment_changes(log.where("seq <> 1"))
    ).take_due(SUNDAY, at(MONDAY, 12))
    backups = TableBackups(store, "payments", opening, payment_changes(log)).take_due(
        SUNDAY, at(MONDAY, 14)
    )
    assert [
        backup.at for backup in backups if backup.kind == LOG and backup.n_rows
    ] == [at(MONDAY, 11), at(MONDAY, 13)]
    assert restore_payment_amounts(store, at(MONDAY, 10)) == {1: None, 2: 20}


def test_late_change_missing_from_differential_is_restored(spark, out, opening, log):
    store = BackupStore(spark, out)
    TableBackups(
        store, "payments", opening, payment_changes(log.where("seq <> 1"))
    ).take_due(SUNDAY, TUESDAY)
    TableBackups(store, "payments", opening, payment_changes(log)).take_due(
        SUNDAY, at(TUESDAY, 9)
    )
    assert restore_payment_amounts(store, at(TUESDAY, 9)) == {1: None, 2: 25, 3: 30}


def test_backfilled_backups_are_complete_and_restore_without_source_tables(
    spark, out, opening, log
):
    backups = TableBackups(
        BackupStore(spark, f"{out}/backups"), "payments", opening, payment_changes(log)
    )
    backups.take_for_restore(at(TUESDAY, 8, 30))
    backups.take_due(SUNDAY, at(TUESDAY, 12))
    restored = jobs.restore_as_of(
        spark, f"{out}/lost", out, at(MONDAY, 12), take_backups=False
    )
    assert tuples(restored.select("payment_id", "amount")) == [(1, None)]


def test_interrupted_cycle_keeps_committed_backups_and_restores_match_log_replay(
    spark, awkward_dir, out
):
    with stopped_before_commit("backups", after=2):
        jobs.backup_cycle(spark, awkward_dir, out)
    store = BackupStore(spark, f"{out}/backups")
    committed = store.backups()
    assert_matches_reference(
        "backup_cycle",
        jobs.backup_cycle(spark, awkward_dir, out).toArrow(),
        awkward_dir,
    )
    assert set() < set(committed) < set(store.backups())

    db = Database(spark, awkward_dir)
    for timestamp in (
        "2025-01-01 00:00",
        "2025-01-18 23:59:57",
        "2025-01-19 00:00:02",
        "2025-01-22 22:05",
    ):
        replayed = state_at(
            db["payments"],
            payment_changes(db["change_log"]),
            "payment_id",
            utc(timestamp),
        )
        assert_same_rows(restore(store, "payments", utc(timestamp)), replayed)


def test_full_backup_that_differs_from_source_is_not_committed(spark, out, opening):
    store = BackupStore(spark, out)
    existing_backups = take_full_backups(store, {"payments": opening}, SUNDAY)
    original_write = store.write

    def lossy_write(planned, df):
        return original_write(
            planned,
            df.withColumn("amount", F.when(F.col("payment_id") > 1, F.col("amount"))),
        )

    with mock.patch.object(store, "write", lossy_write), pytest.raises(
        BackupMismatchError
    ):
        take_full_backups(store, {"payments": opening}, MONDAY)
    assert (
        store.backups()
        == existing_backups
        == take_full_backups(store, {"payments": opening}, SUNDAY)
    )
    assert store.damaged(existing_backups) == []


def test_verification_uses_xxhash64_instead_of_sha2(
    spark, out, opening, monkeypatch, capsys
):
    to_arrow = type(opening).toArrow

    def explain_and_collect(df):
        df.explain("formatted")
        return to_arrow(df)

    monkeypatch.setattr(type(opening), "toArrow", explain_and_collect)
    store = BackupStore(spark, out)
    assert store.damaged(take_full_backups(store, {"payments": opening}, SUNDAY)) == []
    plans = capsys.readouterr().out
    assert "xxhash64(" in plans and "sha2(" not in plans


def test_checksum_detects_moved_values_nulls_and_duplicates_but_ignores_row_order(
    spark,
):
    def compute_checksum(rows: list[tuple]) -> str:
        return dry_run_full_backup(
            "classes",
            frame(spark, "classes", "class_id class_name category", rows),
            SUNDAY,
        ).checksum

    other_row = (2, "c", None)
    tables = [
        [(1, *values), other_row]
        for values in [("ab", None), (None, "ab"), ("ab", ""), ("a", "b")]
    ]
    tables += [[(1, "c", None), (2, "ab", None)], [*tables[0], other_row, other_row]]
    assert len(set(map(compute_checksum, tables))) == len(tables)
    assert compute_checksum(tables[0][::-1]) == compute_checksum(tables[0])


def test_legacy_sha256_checksums_are_verified(spark, out):
    store = BackupStore(spark, out)
    tables = {"classes": frame(spark, "classes", "class_id", [(1,)])}
    [older], [newer] = (
        take_full_backups(store, tables, day) for day in (SUNDAY, MONDAY)
    )
    digest = hashlib.sha256(
        b'{"class_id":1,"backup_at":"2025-01-12 00:00:00.000000"}'
    ).hexdigest()
    valid_backup = replace(
        older, checksum=f"{int(digest[:12], 16)}:{int(digest[12:24], 16)}"
    )
    corrupt_backup = replace(older, checksum="1:2")
    assert store.damaged([valid_backup, newer]) == []
    assert store.damaged([newer, corrupt_backup]) == [corrupt_backup]


def test_differential_that_fails_verification_is_not_committed(spark, out, opening):
    store = BackupStore(spark, out)
    full_backups = take_full_backups(store, {"payments": opening}, SUNDAY)
    original_write = store.write
    with mock.patch.object(
        store, "write", lambda planned, df: original_write(planned, df.limit(0))
    ), pytest.raises(BackupMismatchError):
        take_differential_backups(
            store, {"payments": opening.where("payment_id = 1")}, MONDAY, full_backups
        )
    assert store.backups() == full_backups


def test_differential_restores_all_tables_without_source_tables(
    spark, awkward_dir, out
):
    with stopped_before_commit("database_backups", after=1):
        jobs.backup_database_diff(spark, awkward_dir, out)
    assert [
        backup.kind
        for backup in BackupStore(spark, f"{out}/database_backups").backups()
    ] == [FULL] * 8
    jobs.backup_database_diff(spark, awkward_dir, out)
    jobs.restore_database_diff(spark, f"{out}/lost", out, take_backups=False)
    for spec in TABLES:
        replayed = (
            row.values()
            for row in get_state_as_of(awkward_dir, spec.name, "2025-01-25").values()
        )
        assert_same_rows(Warehouse(spark, f"{out}/restored")[spec.name], replayed)


def test_only_snapshot_comparison_shuffles_full_table(spark, tmp_path, out):
    session = prepare(spark.newSession())
    n_rows = 20_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    changes = [
        dict(seq=n, ts=at(SUNDAY, n - 20), row_id=n, op="UD"[n % 2], concept="shop")
        for n in range(40)
    ]
    payments = [dict(payment_id=n) for n in range(n_rows)]
    db = Database(
        session, write_tables(tmp_path / "data", payments=payments, change_log=changes)
    )
    store = BackupStore(session, out)

    def run_backups() -> None:
        full_backups = take_full_backups(
            store, {"payments": db.state_at("payments", SUNDAY)}, SUNDAY
        )
        take_differential_backups(
            store, {"payments": db.state_at("payments", MONDAY)}, MONDAY, full_backups
        )

    assert count_rows_shuffled(session, run_backups) < 2.1 * n_rows
    assert [backup.n_rows for backup in store.backups()] == [n_rows - 10, 20]


@pytest.mark.parametrize("max_ranges, n_scans", [(sieve.MAX_RANGES, 1), (1, 2)])
def test_state_at_scans_once_unless_changed_keys_exceed_range_limit(
    spark, tmp_path, max_ranges, n_scans
):
    keys = [None, -(2**63), *range(-5000, 5000)]
    deleted_keys = [-(2**63), -513, -1, 0, 63, 64, 511, 512]
    actual = []
    changes = [
        dict(seq=n, ts=SUNDAY, row_id=key, op="D") for n, key in enumerate(deleted_keys)
    ]
    changes.append(dict(seq=99, ts=SUNDAY, row_id=2**63 - 1, op="U"))
    db = Database(
        spark,
        write_tables(
            tmp_path,
            payments=[dict(payment_id=key) for key in keys],
            change_log=changes,
        ),
    )
    with mock.patch.object(sieve, "MAX_RANGES", max_ranges):
        rows_read = count_rows_read(
            spark,
            lambda: actual.extend(
                tuples(db.state_at("payments", MONDAY, keep=next_pass))
            ),
        )
    assert [row[0] for row in actual] == [
        *(key for key in keys if key not in deleted_keys),
        2**63 - 1,
    ]
    assert rows_read < (n_scans + 0.1) * len(keys)


def test_log_is_replayed_once_per_backup_and_skipped_for_existing_backups(
    spark, tmp_path, out
):
    n_changes = 20_000
    changes = [
        dict(seq=n, ts=SUNDAY, row_id=n % 10, op="U", amount=Decimal(1))
        for n in range(n_changes)
    ]
    data_dir = write_tables(tmp_path / "data", change_log=changes)
    totals = []
    rows_read = count_rows_read(
        spark,
        lambda: totals.extend(tuples(jobs.restore_database_diff(spark, data_dir, out))),
    )
    assert ("payments", 10, 0, 9, 10) in totals and rows_read < 4.5 * n_changes
    assert (
        count_rows_read(spark, lambda: jobs.backup_database_diff(spark, data_dir, out))
        == 0
    )


def test_small_differential_shuffles_few_rows(spark, tmp_path, out):
    session = prepare(spark.newSession())
    n_rows = 20_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = write_tables(
        tmp_path / "data", payments=[dict(payment_id=n) for n in range(n_rows)]
    )
    store = BackupStore(session, out)
    payments = Database(session, data_dir)["payments"]
    full_backups = take_full_backups(store, {"payments": payments}, SUNDAY)
    updated = {"payments": payments.where("payment_id % 1000 <> 7")}
    assert (
        count_rows_shuffled(
            session,
            lambda: take_differential_backups(store, updated, MONDAY, full_backups),
        )
        < n_rows / 4
    )
    assert backup_at(store, MONDAY).n_rows == 20


@pytest.mark.parametrize("max_ranges", [sieve.MAX_RANGES, 1])
def test_key_range_diff_matches_full_diff(spark, monkeypatch, max_ranges):
    monkeypatch.setattr(sieve, "MAX_RANGES", max_ranges)
    common_rows = [(None, "a", None), *((key, "a", "b") for key in range(1000, 1100))]
    old_rows = [
        (1, "a", None),
        (100, "a", "b"),
        (200, "a", None),
        (201, "b", None),
        (-(2**63), None, None),
    ]
    new_rows = [
        (1, None, "a"),
        (100, "ab", ""),
        (200, "b", None),
        (201, "a", None),
        (2**63 - 1, None, None),
    ]
    before, after = (
        frame(spark, "classes", "class_id class_name category", rows)
        for rows in (
            common_rows + old_rows + [(300, "a", None)] * 2,
            new_rows + [(300, "A", None)] * 2 + common_rows[::-1],
        )
    )
    actual, expected = (
        tuples(
            compare(before, after, "class_id").select(
                "class_id", "change_kind", "before.*", "after.*"
            )
        )
        for compare in (stored_differences, differences)
    )
    assert actual == expected
    assert {row[0] for row in actual} == {
        None,
        1,
        100,
        200,
        201,
        300,
        -(2**63),
        2**63 - 1,
    }


def test_full_backup_of_empty_table_is_valid(spark, out, opening):
    store = BackupStore(spark, out)
    assert (
        store.damaged(take_full_backups(store, {"payments": opening.limit(0)}, SUNDAY))
        == []
    )
    assert restore_payment_amounts(store, SUNDAY) == {}


def test_incremental_log_backup_skips_most_history_and_captures_late_changes(
    spark, tmp_path, out
):
    log_dir = tmp_path / "data" / "change_log.parquet"
    log_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("payments", []), tmp_path / "data" / "payments.parquet"
    )

    def write_and_back_up(file_name: str, seconds: list[int], hour: int) -> list[tuple]:
        changes = [
            dict(seq=n, ts=SUNDAY + timedelta(seconds=n), row_id=n, op="U")
            for n in seconds
        ]
        pq.write_table(
            make_arrow_table("change_log", changes),
            log_dir / file_name,
            row_group_size=500,
        )
        return tuples(
            jobs.backup_cycle(
                spark, str(log_dir.parent), out, SUNDAY, at(SUNDAY, hour)
            ).select("backup_at", "n_rows")
        )

    write_and_back_up("past", [*range(0, 20 * 3600, 2), 20 * 3600 + 5], hour=20)
    backups = []
    rows_read = count_rows_read(
        spark,
        lambda: backups.extend(
            write_and_back_up("late", [40_000, 40_001, 20 * 3600 + 9], hour=21)
        ),
    )
    assert backups[-1] == (at(SUNDAY, 21), 3) and rows_read < 36_000 / 10
    assert write_and_back_up("late", [40_001, 7], hour=22)[-1] == (at(SUNDAY, 22), 1)


def test_only_overnight_changes_exceed_rpo(log):
    assert tuples(
        compute_rpo_exposure(log).select(
            "seq", "backup_kind", F.col("wait_seconds") / 60, "exceeds_target"
        )
    ) == [
        (1, LOG, 50, False),
        (2, LOG, 30, False),
        (3, DIFF, 90, True),
        (4, LOG, 45, False),
    ]
    assert (
        compute_rpo_exposure(log, BackupPolicy(log_hours=range(24)))
        .where("exceeds_target")
        .isEmpty()
    )


def test_log_archive_uses_policy_hours_and_filters_by_cutoff(spark, out, log):
    archive = (
        LogArchive(spark, out, BackupPolicy(log_hours=[12, 20]))
        .add(log.where("seq > 1"))
        .add(log)
    )
    assert tuples(archive.read().select("seq", "cut_at")) == [
        (1, at(MONDAY, 12)),
        (2, at(MONDAY, 12)),
        (3, at(TUESDAY, 12)),
        (4, at(TUESDAY, 12)),
    ]
    assert tuples(archive.read(at(TUESDAY, 12)).select("seq")) == [(3,), (4,)]


@pytest.mark.parametrize("hours", [[], [24]])
def test_backup_policy_rejects_invalid_log_hours(hours):
    with pytest.raises(ValueError):
        BackupPolicy(log_hours=hours)
