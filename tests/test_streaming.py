"""Streaming tables match the batch result even when input is split, late, duplicated or interrupted."""

import shutil
from datetime import timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from clubstats.audit.logins import count_failed_logins
from clubstats.sources.database import Database
from clubstats.sources.stored import StoredTable
from clubstats.streaming import jobs, ledger
from clubstats.streaming.payments import StandbyPayments
from tests.support.expected import JOBS, assert_matches_reference
from tests.support.scans import count_rows_read, count_rows_shuffled
from tests.support.tables import make_arrow_table, read_table, tuples, utc, write_tables

# Job name -> (streaming source tables, table written last in each micro-batch).
STREAMS = {
    "monitor_audit": (["audit_events"], "trail"),
    "failed_login_bursts": (["audit_events"], "bursts"),
    "login_after_failures": (["audit_events"], "alerts"),
    "unaudited_payment_changes": (["change_log", "audit_events"], "findings"),
    "standby_payments": (["change_log"], "payments"),
    "live_monthly_revenue": (["change_log"], "payments"),
    "import_payments_stream": (["import_files"], "payments"),
    "live_seat_availability": (["enrollments", "audit_events"], "requests"),
}

STATE_ROWS = 20_000


class FileStreamFeed:
    """A data directory whose streaming source tables start empty and gain one Parquet file per delivery."""

    def __init__(self, folder: Path, static_dir: str, streaming_tables: list[str]):
        self.data_dir = str(folder / "data")
        self.out_dir = str(folder / "out")
        self._folders = {
            name: folder / "data" / f"{name}.parquet" for name in streaming_tables
        }
        shutil.copytree(
            static_dir,
            self.data_dir,
            ignore=lambda *_: [path.name for path in self._folders.values()],
        )
        for path in self._folders.values():
            path.mkdir()

    def deliver(self, table_name: str, rows: list[dict]) -> None:
        table_dir = self._folders[table_name]
        pq.write_table(make_arrow_table(table_name, rows), table_dir / "_draft")
        (table_dir / "_draft").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )

    def deliver_share(self, source_dir: str, row_slice: slice) -> None:
        for table_name in self._folders:
            self.deliver(table_name, read_table(source_dir, table_name)[row_slice])


@pytest.fixture(scope="module")
def piecewise(spark, pool, awkward_dir, tmp_path_factory):
    """Return futures of each job's results on empty input and after each of three deliveries, restarting each time."""

    def run_incrementally(job_name: str, folder: Path) -> list[pa.Table]:
        feed = FileStreamFeed(folder, awkward_dir, STREAMS[job_name][0])
        results = [JOBS[job_name](spark, feed.data_dir, feed.out_dir).toArrow()]
        for offset in range(3):
            feed.deliver_share(awkward_dir, slice(offset, None, 3))
            results.append(JOBS[job_name](spark, feed.data_dir, feed.out_dir).toArrow())
        return results

    return {
        name: pool.submit(run_incrementally, name, tmp_path_factory.mktemp(name))
        for name in STREAMS
    }


def test_empty_source_returns_no_counts_and_missing_source_raises(
    spark, empty_dir, tmp_path
):
    feed = FileStreamFeed(tmp_path, empty_dir, ["audit_events"])
    assert jobs.failed_login_counts(spark, feed.data_dir).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.failed_login_counts(spark, str(tmp_path / "mistyped"))


def test_running_stream_processes_one_new_file_per_batch(spark, awkward_dir, tmp_path):
    feed = FileStreamFeed(tmp_path, awkward_dir, ["change_log"])
    db = Database(spark, feed.data_dir)
    standby = StandbyPayments(feed.out_dir, db["payments"])
    feed.deliver_share(awkward_dir, slice(100))
    query = standby.start(
        db.stream("change_log", files_per_batch=1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        feed.deliver_share(awkward_dir, slice(50, 300))
        feed.deliver_share(awkward_dir, slice(300, None))
        query.processAllAvailable()
    finally:
        query.stop()
    assert StoredTable(spark, f"{feed.out_dir}/payments").n_writes() == 4
    assert_matches_reference("standby_payments", standby.read().toArrow(), awkward_dir)


def make_login_event(minute: int, succeeded: bool = False) -> dict:
    """Build a synthetic login event ``minute`` minutes after 10:00 UTC."""
    ts = utc("2025-01-02 10:00") + timedelta(minutes=minute)
    return dict(
        event_id=minute,
        ts=ts,
        principal_id=1,
        client_host="desk",
        action="LOGIN",
        succeeded=succeeded,
    )


@pytest.fixture
def audit_feed(spark, tmp_path, empty_dir):
    """Return a function that delivers audit events, runs a job and collects the selected output columns."""
    feed = FileStreamFeed(tmp_path, empty_dir, ["audit_events"])

    def deliver_and_run(events: list[dict], job, *columns: str) -> list[tuple]:
        feed.deliver("audit_events", events)
        return tuples(job(spark, feed.data_dir, feed.out_dir).select(*columns))

    return deliver_and_run


def test_closed_windows_are_emitted_once_and_open_windows_survive_restarts(audit_feed):
    def process_failures(*minutes: int) -> list[tuple]:
        return audit_feed(
            [make_login_event(minute) for minute in minutes],
            jobs.failed_login_counts,
            "window_start",
            "n_failures",
        )

    ten_am = make_login_event(0)["ts"]
    eleven_am = make_login_event(60)["ts"]
    assert process_failures(5, 69) == []
    assert process_failures(5, 20, 70) == [(ten_am, 2)]
    assert process_failures(10, 70, 130) == [(ten_am, 2), (eleven_am, 2)]


def test_failures_before_1970_are_counted(audit_feed):
    pre_epoch_events = [
        make_login_event(n) | {"ts": utc(ts)}
        for n, ts in enumerate(["1969-12-31 23:30", "1601-01-01 00:00"], 1)
    ]
    counts = audit_feed(
        [*pre_epoch_events, make_login_event(0)],
        jobs.failed_login_counts,
        "window_start",
        "n_failures",
    )
    assert counts == [(utc("1601-01-01 00:00"), 1), (utc("1969-12-31 23:00"), 1)]


def test_batch_counts_include_windows_still_open_in_stream(spark, awkward_dir):
    closed_window_counts = set(tuples(jobs.failed_login_counts(spark, awkward_dir)))
    assert closed_window_counts < set(
        tuples(count_failed_logins(Database(spark, awkward_dir)["audit_events"]))
    )


def test_late_failure_merges_two_bursts(audit_feed):
    minutes = [0, 1, 2, 3, 4, 14, 15, 16, 17, 18]
    assert audit_feed(
        [make_login_event(minute) for minute in minutes],
        jobs.failed_login_bursts,
        "n_failures",
    ) == [(5,), (5,)]
    assert audit_feed(
        [make_login_event(9), make_login_event(4)],
        jobs.failed_login_bursts,
        "n_failures",
    ) == [(11,)]


def test_late_success_retracts_alert(audit_feed):
    brute_force_events = [make_login_event(minute) for minute in (0, 1, 2, 4, 5)] + [
        make_login_event(15, succeeded=True)
    ]
    assert audit_feed(brute_force_events, jobs.login_after_failures, "event_id") == [
        (15,)
    ]
    assert (
        audit_feed(
            [make_login_event(3, succeeded=True)], jobs.login_after_failures, "event_id"
        )
        == []
    )


def test_latest_received_file_takes_precedence_when_ingested_out_of_order(
    spark, tmp_path, empty_dir
):
    def make_import_file(file_id: int, day: int, lines: bytes) -> dict:
        metadata = dict(
            file_name=f"{file_id}.csv", target_table="payments", file_format="csv"
        )
        return metadata | dict(
            file_id=file_id,
            received_at=utc(f"2025-01-0{day}"),
            content=b"header\n" + lines,
        )

    feed = FileStreamFeed(tmp_path, empty_dir, ["import_files"])
    for import_file in (
        make_import_file(1, 3, b"1,1,,20\n2,1,,5\n2,1,,6"),
        make_import_file(2, 2, b"1,1,,99\n2,1,,7\noops"),
    ):
        feed.deliver("import_files", [import_file])
        payments_df = jobs.import_payments_stream(spark, feed.data_dir, feed.out_dir)
    assert tuples(payments_df.select("payment_id", "amount", "source_file_id")) == [
        (1, 20, 1),
        (2, 7, 2),
    ]
    quarantine_df = StoredTable(
        spark, f"{feed.out_dir}/import_payments_stream/quarantine"
    ).read()
    assert tuples(quarantine_df.select("file_name", "reason")) == [
        ("1.csv", "duplicate_key"),
        ("1.csv", "duplicate_key"),
        ("2.csv", "malformed"),
    ]


def test_ledger_compaction_preserves_versions_and_tombstones(spark, out, monkeypatch):
    def merge(batch_id: int, *changes: tuple) -> None:
        rows = [
            dict(zip(["key", "value", "version", "deleted"], change))
            for change in changes
        ]
        table.merge(spark.createDataFrame(pa.Table.from_pylist(rows)), batch_id)

    monkeypatch.setattr(ledger, "BATCHES_PER_CHECK", 2)
    table = ledger.Ledger(spark, out, ["key"])
    table.create_from(
        spark.createDataFrame(pa.table({"key": [1, 2, 3], "value": list("abc")}))
    )
    merge(0, (1, "gone", 9, True), (2, "old", 5, False))
    merge(1, (2, "new", 8, False), (4, "added", 7, False))
    assert StoredTable(spark, out).n_writes() == 1
    merge(2, (1, "stale", 2, False), (2, "stale", 6, False), (4, "added", 7, False))
    assert tuples(table.read()) == [(2, "new", 8), (3, "c", None), (4, "added", 7)]


def make_keys_df(spark, keys):
    return spark.createDataFrame(pa.table({"key": pa.array(keys, pa.int64())}))


def test_nearby_keys_merge_into_one_range_without_shuffling_every_key(spark):
    keys_df = spark.range(0, 60_000, 3, numPartitions=2)
    filters = []
    assert (
        count_rows_shuffled(
            spark, lambda: filters.append(ledger.build_key_range_filter(keys_df, "id"))
        )
        < 1000
    )
    assert spark.range(-10, 70_000).where(filters[0]).count() == 59_998


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [7, 7, None],
        [-(2**63), -501, -1, 0, 499, 2**63 - 1],
        [n**3 for n in range(-400, 400)],
    ],
)
def test_key_range_filter_matches_all_non_null_keys(slicing_spark, keys):
    keys_df = make_keys_df(slicing_spark, keys)
    assert tuples(keys_df.where(ledger.build_key_range_filter(keys_df, "key"))) == [
        (key,) for key in keys if key is not None
    ]


def test_key_range_filter_excludes_wide_gaps(spark):
    keys = range(0, 100_000, 1000)
    range_filter = ledger.build_key_range_filter(make_keys_df(spark, keys), "key")
    assert tuples(spark.range(-10, 110_000).toDF("key").where(range_filter)) == list(
        zip(keys)
    )


def test_empty_ledger_treats_upserts_as_inserts_without_shuffle(spark, out):
    table = ledger.Ledger(spark, out, ["key"]).create_from(make_keys_df(spark, []))
    effects = []
    changes_df = make_keys_df(spark, [None, 1, 2]).selectExpr(
        "key", "0L AS version", "key <=> 2 AS deleted"
    )
    assert (
        count_rows_shuffled(
            spark,
            lambda: effects.extend(
                tuples(table.effects(changes_df).select("key", "sign"))
            ),
        )
        == 0
    )
    assert effects == [(None, 1), (1, 1)]


def test_seat_requests_are_deduplicated_by_id_including_null(spark, tmp_path):
    requests = [(1, 1), (1, 1), (None, 1), (None, 1), (2, None), (3, 99)]
    data_dir = write_tables(
        tmp_path,
        enrollments=[
            dict(enrollment_id=enrollment_id, schedule_id=schedule_id)
            for enrollment_id, schedule_id in requests
        ],
        schedules=[dict(schedule_id=1, capacity=1), dict(schedule_id=None, capacity=2)],
    )
    assert tuples(jobs.live_seat_availability(spark, data_dir)) == [
        (None, 2, 0, 2, 0),
        (1, 1, 2, 0, 1),
    ]


def test_backlog_processing_respects_files_per_batch(spark, awkward_dir, tmp_path):
    feed = FileStreamFeed(tmp_path, awkward_dir, ["change_log"])
    for offset in range(4):
        feed.deliver_share(awkward_dir, slice(offset, None, 4))
    result_df = jobs.standby_payments(
        spark, feed.data_dir, feed.out_dir, files_per_batch=2
    )
    assert (
        StoredTable(spark, f"{feed.out_dir}/standby_payments/payments").n_writes() == 3
    )
    assert_matches_reference("standby_payments", result_df.toArrow(), awkward_dir)


def _make_feed_rows(keys: range, repeat: int) -> dict[str, list[dict]]:
    """Build synthetic source rows that update the state for ``keys``, with consecutive keys an hour apart."""
    row_specs = [
        (2 * key + repeat, key, utc("2020-01-01") + timedelta(hours=key))
        for key in keys
    ]
    login_events = [
        make_login_event(attempt, attempt == 5)
        | dict(event_id=6 * unique_id + attempt, ts=ts + timedelta(seconds=attempt))
        for unique_id, _, ts in row_specs
        for attempt in range(6)
    ]
    csv_bytes = "\n".join(["header", *(f"{key},1,,1" for key in keys)]).encode()
    import_file = dict(
        file_id=repeat,
        target_table="payments",
        file_format="csv",
        received_at=row_specs[0][2],
        content=csv_bytes,
    )
    return dict(
        audit_events=login_events,
        change_log=[
            dict(seq=unique_id, ts=ts, row_id=key, op="U", principal_id=1)
            for unique_id, key, ts in row_specs
        ],
        enrollments=[
            dict(enrollment_id=unique_id, schedule_id=key)
            for unique_id, key, _ in row_specs
        ],
        import_files=[import_file],
    )


@pytest.fixture(scope="module")
def long_history() -> dict[str, list[dict]]:
    return _make_feed_rows(range(STATE_ROWS), repeat=0)


@pytest.mark.parametrize(
    ("name", "touched"),
    [
        *product(
            (
                "live_monthly_revenue",
                "import_payments_stream",
                "live_seat_availability",
            ),
            [range(5, STATE_ROWS, 9990)],
        ),
        *product(
            (
                "failed_login_bursts",
                "login_after_failures",
                "unaudited_payment_changes",
            ),
            [range(7000, 7003)],
        ),
    ],
)
def test_small_batch_avoids_full_state_scan(
    spark, tmp_path, long_history, name, touched
):
    keys = range(STATE_ROWS)
    static_tables = dict(
        payments=[dict(payment_id=key) for key in keys],
        schedules=[dict(schedule_id=key) for key in keys],
    )
    feed = FileStreamFeed(
        tmp_path, write_tables(tmp_path / "static", **static_tables), STREAMS[name][0]
    )
    for rows_by_table in (long_history, _make_feed_rows(touched, repeat=1)):
        for table_name in STREAMS[name][0]:
            feed.deliver(table_name, rows_by_table[table_name])
        n_rows_read = count_rows_read(
            spark, lambda: JOBS[name](spark, feed.data_dir, feed.out_dir)
        )
    assert 0 < n_rows_read < STATE_ROWS / 3
