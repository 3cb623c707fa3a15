"""Test table storage, load validation, lookup layouts, and interrupted or rerun jobs."""

import re
import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from clubstats.admin import jobs as admin
from clubstats.admin import layouts
from clubstats.audit.jobs import audit_trail
from clubstats.billing.jobs import issue_missing_invoices
from clubstats.model import MEMBERS, SchemaMismatchError, UnknownTableError
from clubstats.people.jobs import delete_members
from clubstats.plans.lineage import get_checkpoint_dir
from clubstats.session import prepare
from clubstats.sources import stored
from clubstats.sources.database import Database
from clubstats.sources.editions import SnapshotStore
from clubstats.sources.folders import Manifest
from clubstats.sources.stored import StoredTable
from clubstats.sources.warehouse import Warehouse
from tests.support.expected import JOBS, assert_matches_reference
from tests.support.stops import stopped_before_commit
from tests.support.tables import (
    assert_same_rows,
    frame,
    read_table,
    records,
    tuples,
    write_tables,
)


def test_replace_and_append_are_atomic(spark, out):
    table = StoredTable(spark, out)
    with pytest.raises(FileNotFoundError):
        table.read()
    initial_df = table.replace(spark.range(2)).read()
    with stopped_before_commit("out"):
        table.replace(spark.range(50))
    with pytest.raises(Exception, match="task lost"):
        table.append(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('task lost')) AS id")
        )
    assert tuples(table.read()) == [(0,), (1,)]

    table.append(spark.range(5, 6)).replace(table.read().where("id > 0"))
    assert tuples(table.read()) == [(1,), (5,)]
    assert tuples(initial_df) == [(0,), (1,)]


def test_append_deduplicates_batches_and_enforces_schema(spark, out):
    table = (
        StoredTable(spark, out)
        .append(spark.range(1), batch_id=0)
        .append(spark.range(1, 2))
    )
    table.append(spark.range(1), batch_id=0).append(spark.range(2, 3), batch_id=1)
    assert tuples(table.read()) == [(0,), (1,), (2,)]
    with pytest.raises(SchemaMismatchError):
        table.append(spark.range(1).toDF("other"))


def test_repeated_appends_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr(stored, "APPENDS_PER_FOLD", 2)
    table = StoredTable(spark, out).replace(spark.range(-1, 0))
    for batch_id in range(5):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert [table.read(slice(n, n + 1)).count() for n in range(table.n_writes())] == [
        1,
        4,
        1,
    ]
    for folder in table.unused_folders():
        shutil.rmtree(folder)
    assert tuples(table.append(spark.range(9), batch_id=4).read()) == [
        (n,) for n in range(-1, 5)
    ]


def test_manifest_rejects_conflicting_commit(spark, out):
    Manifest(spark, out).add({"writer": "first"}, after=None)
    with pytest.raises(FileExistsError):
        Manifest(spark, out).add({"writer": "second"}, after=None)


def test_cluster_requires_explicit_checkpoint_dir():
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.conf.get.return_value = "hdfs://shared/scratch"
    assert get_checkpoint_dir(session) == "hdfs://shared/scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://shared/scratch"
    )


def test_bulk_load_overwrites_or_appends_and_validates_schema_and_keys(spark, out):
    def make_spaces(*ids):
        return frame(spark, "spaces", "space_id", [(space_id,) for space_id in ids])

    warehouse = Warehouse(spark, out)
    warehouse.bulk_load(make_spaces(9), "operations.spaces")
    warehouse.bulk_load(make_spaces(1, 2), "operations.spaces")
    warehouse.bulk_load(
        make_spaces(3).select("max_people", "space_name", "space_id"),
        "spaces",
        "append",
    )
    invalid_dfs = [
        make_spaces(4).drop("max_people"),
        make_spaces(4).withColumn("floor", F.lit(1)),
        make_spaces(4).withColumn("max_people", F.lit("12")),
        make_spaces(4, 4),
        make_spaces(None),
        make_spaces(2),
    ]
    for df in invalid_dfs:
        with pytest.raises(SchemaMismatchError):
            warehouse.bulk_load(df, "spaces", "append")
    assert tuples(warehouse["operations.spaces"].select("space_id")) == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("name", ["rooms", "finance.spaces", "../spaces"])
def test_unknown_table_raises(spark, out, name):
    for catalog in (Warehouse(spark, out), Database(spark, out)):
        with pytest.raises(UnknownTableError):
            catalog[name]


def get_scan_metric(df, metric: str) -> int:
    """Execute a single-scan query and return the requested scan metric."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric)
        .value()
    )


def test_date_lookup_prunes_month_partitions(spark, sample_dir, out):
    assert (
        get_scan_metric(admin.payments_between(spark, sample_dir, out), "numPartitions")
        == 4
    )
    cross_year_df = admin.enrollments_between(
        spark, sample_dir, out, date(2023, 12, 31), date(2024, 2, 1)
    )
    assert get_scan_metric(cross_year_df, "numPartitions") == 2
    assert StoredTable(spark, f"{out}/payments_by_paid_on").read().count() == len(
        read_table(sample_dir, "payments")
    )


def test_point_lookups_skip_most_rows(spark, sample_dir):
    # Disable coalescing so the sample tables are written to many files, as large tables would be.
    session = prepare(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    queries = {
        "schedules": admin.schedules_for_class(session, sample_dir, class_ids=[7]),
        "payments": JOBS["member_statements"](session, sample_dir).where(
            "member_id = 7"
        ),
        "enrollments": JOBS["trainer_rosters"](session, sample_dir).where(
            "trainer_id = 7"
        ),
    }
    for table, df in queries.items():
        assert (
            0
            < get_scan_metric(df, "numOutputRows")
            < len(read_table(sample_dir, table)) / 3
        )


def test_repeated_partition_overwrites_do_not_accumulate_writes(spark, out):
    def make_df(*partitions: str):
        return spark.range(1).select(
            "id", F.explode(F.lit(list(partitions))).alias("part")
        )

    table = StoredTable(spark, out, partition_by="part").replace(make_df("a", "b", "c"))
    for _ in range(3):
        table.replace_partitions(make_df("b", "b"), ["b", "c"])
    assert (table.n_writes(), tuples(table.read())) == (
        2,
        [(0, "a"), (0, "b"), (0, "b")],
    )


def test_lookups_reuse_clustered_tables_and_push_down_large_in_filters(
    spark, awkward_dir, out, capsys
):
    lookups = layouts.ClusteredLookups(spark, out)
    with stopped_before_commit("schedules_by_class_id"):
        admin.serve_lookups(spark, awkward_dir, out)
    with pytest.raises(FileNotFoundError):
        lookups.by_class([1])
    admin.serve_lookups(spark, awkward_dir, out)
    files = sorted(Path(out).rglob("*"))
    assert_matches_reference(
        "serve_lookups",
        admin.serve_lookups(spark, awkward_dir, out).toArrow(),
        awkward_dir,
    )
    assert sorted(Path(out).rglob("*")) == files

    lookups.by_class(range(5000)).explain("formatted")
    lookups.by_date("payments", date(2024, 2, 1), date(2024, 2, 29)).explain(
        "formatted"
    )
    plans = capsys.readouterr().out
    assert "PushedFilters: [In(class_id" in plans and re.search(
        "PartitionFilters.*>= 2024-02.*<= 2024-02", plans
    )
    assert awkward_dir not in plans


def test_refresh_rewrites_only_changed_partitions_and_recovers_from_interruption(
    spark, tmp_path, out
):
    def make_payment(payment_id: int, month: int | None) -> dict:
        return dict(
            payment_id=payment_id,
            paid_on=month and date(2024, month, 9),
            amount=Decimal(10),
        )

    changes = [
        (make_payment(2, 5), "U"),
        (make_payment(3, 3), "U"),
        (make_payment(4, 4), "D"),
        (make_payment(7, None), "U"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        payments=[
            make_payment(1, 1),
            make_payment(2, 2),
            make_payment(3, 3),
            make_payment(4, 4),
            make_payment(5, 4),
        ],
        change_log=[
            row | dict(seq=n, row_id=row["payment_id"], op=op)
            for n, (row, op) in enumerate(changes)
        ],
    )
    table = StoredTable(spark, f"{out}/payments_by_paid_on")

    def list_data_files() -> set[str]:
        return {path for (path,) in tuples(table.read().select(F.input_file_name()))}

    with stopped_before_commit("payments_by_paid_on", after=1):
        admin.refresh_payment_months(spark, data_dir, out)
    files_before = list_data_files()
    assert_matches_reference(
        "refresh_payment_months",
        admin.refresh_payment_months(spark, data_dir, out).toArrow(),
        data_dir,
    )
    files_after = list_data_files()
    assert {
        re.search("month=([^/]+)", path)[1] for path in files_before & files_after
    } == {"2024-01", "2024-03"}
    assert tuples(table.read().select("payment_id", "month")) == [
        (1, "2024-01"),
        (2, "2024-05"),
        (3, "2024-03"),
        (5, "2024-04"),
        (7, "(none)"),
    ]
    admin.refresh_payment_months(spark, data_dir, out)
    assert list_data_files() == files_after


def test_billing_retry_leaves_no_number_gaps_or_duplicate_invoices(
    spark, awkward_dir, out
):
    with stopped_before_commit("invoices", after=1):
        issue_missing_invoices(spark, awkward_dir, out)
    issued = issue_missing_invoices(spark, awkward_dir, out).toArrow()
    assert_matches_reference("issue_missing_invoices", issued, awkward_dir)
    assert issue_missing_invoices(spark, awkward_dir, out).isEmpty()
    assert (
        Warehouse(spark, out)["invoices"].count()
        == len(read_table(awkward_dir, "invoices")) + issued.num_rows
    )


def test_audit_trail_appends_only_new_events(spark, awkward_dir, tmp_path, out):
    initial_dir = write_tables(
        tmp_path / "early", audit_events=read_table(awkward_dir, "audit_events")[:700]
    )
    for data_dir in (initial_dir, awkward_dir, awkward_dir):
        assert_matches_reference(
            "audit_trail", audit_trail(spark, data_dir, out).toArrow(), data_dir
        )


def test_delete_members_cascades_to_enrollments_and_nulls_payment_references(
    spark, awkward_dir, out
):
    with stopped_before_commit("payments"):
        delete_members(spark, awkward_dir, out)
    deleted_ids = {
        row["member_id"] for row in records(delete_members(spark, awkward_dir, out))
    }
    warehouse = Warehouse(spark, out)
    assert deleted_ids
    for name in ("members", "enrollments"):
        rows = read_table(awkward_dir, name)
        assert_same_rows(
            warehouse[name],
            (row.values() for row in rows if row["member_id"] not in deleted_ids),
        )
    payments = read_table(awkward_dir, "payments")
    expected_payments = (
        row | {"member_id": None} if row["member_id"] in deleted_ids else row
        for row in payments
    )
    assert_same_rows(warehouse["payments"], (row.values() for row in expected_payments))


def test_apply_member_edits_preserves_schema(spark, awkward_dir, out):
    admin.apply_member_edits(spark, awkward_dir, out)
    assert Warehouse(spark, out)["members"].schema == MEMBERS.schema


@pytest.mark.parametrize(
    ("name", "folder", "last_table"),
    [
        ("merge_database_changes", "merged_database", "people/members"),
        ("consolidate_members", "consolidated", "finance/payments"),
        ("publish_dashboard_model", "dashboard_model", "fact_enrollments"),
    ],
)
def test_interrupted_publish_keeps_previous_snapshot_current(
    spark, awkward_dir, empty_dir, out, name, folder, last_table
):
    JOBS[name](spark, empty_dir, out)
    previous_snapshot = SnapshotStore(spark, f"{out}/{folder}").current()
    with stopped_before_commit(last_table):
        JOBS[name](spark, awkward_dir, out)
    assert SnapshotStore(spark, f"{out}/{folder}").current() == previous_snapshot
    assert StoredTable(spark, f"{previous_snapshot}/{last_table}").read().isEmpty()
    assert_matches_reference(
        name, JOBS[name](spark, awkward_dir, out).toArrow(), awkward_dir
    )
    assert SnapshotStore(spark, f"{out}/{folder}").current() != previous_snapshot


def test_merge_applies_valid_changes_and_quarantines_foreign_key_violations(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "data",
        members=[dict(member_id=1), dict(member_id=2)],
        payments=[dict(payment_id=10, member_id=1), dict(payment_id=20, member_id=2)],
        invoices=[dict(invoice_id=7, payment_id=20)],
        member_edits=[dict(seq=n, member_id=n, op=op) for n, op in enumerate("DDU", 1)],
        change_log=[
            dict(seq=row_id, row_id=row_id, op=op, member_id=member_id)
            for row_id, op, member_id in [
                (10, "D", None),
                (20, "D", None),
                (30, "U", 3),
                (40, "U", 4),
            ]
        ],
    )
    admin.merge_database_changes(spark, data_dir, out)
    root = SnapshotStore(spark, f"{out}/merged_database").current()
    assert tuples(Warehouse(spark, root)["members"].select("member_id")) == [(2,), (3,)]
    assert tuples(
        Warehouse(spark, root)["payments"].select("payment_id", "member_id")
    ) == [(20, 2), (30, 3)]
    quarantined_df = (
        StoredTable(spark, f"{root}/quarantine/payments")
        .read()
        .select("payment_id", "reason", "reference")
    )
    assert tuples(quarantined_df) == [
        (20, "referenced", "invoice_id=7"),
        (40, "orphan", "member_id=4"),
    ]
