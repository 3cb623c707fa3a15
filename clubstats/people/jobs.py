"""Member jobs over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from clubstats.people import consolidation, duplicates, profiles, removal
from clubstats.plans.lineage import materialize, resolve_output_dir
from clubstats.sources.database import Database
from clubstats.sources.editions import SnapshotStore
from clubstats.sources.stored import publish
from clubstats.sources.warehouse import Warehouse


def member_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spending and bookings for the front desk, with one row per member."""
    db = Database(spark, data_dir)
    return profiles.build_member_overview(
        db["members"], db["payments"], db["enrollments"], db["schedules"], db["classes"]
    )


def member_segment_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each member's segment (membership plan) history with validity intervals."""
    db = Database(spark, data_dir)
    return publish(
        profiles.segment_history(db["members"], db["member_edits"]),
        out_dir,
        "segment_history",
    )


def duplicate_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the member-to-person mapping, resolved from shared identifiers."""
    return publish(
        duplicates.resolve_identities(Database(spark, data_dir)["members"]),
        out_dir,
        "member_persons",
    )


def consolidate_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate member records and reassign their payments and enrollments to the surviving record.

    The three tables and ``retired_members`` are published together as the next ``consolidated`` snapshot.
    """
    db = Database(spark, data_dir)
    duplicate_records = duplicates.resolve_identities(db["members"]).where(
        "member_id <> person_id"
    )
    with SnapshotStore(
        spark, f"{resolve_output_dir(spark, out_dir)}/consolidated"
    ).next() as snapshot_dir:
        id_mapping = publish(
            duplicate_records.selectExpr("member_id", "person_id AS surviving_id"),
            snapshot_dir,
            "retired_members",
        )
        consolidation.consolidate(db, id_mapping, Warehouse(spark, snapshot_dir))
    return consolidation.build_consolidation_report(
        Warehouse(spark, snapshot_dir), id_mapping
    )


def similar_member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return possible duplicates for review: pairs with the same birth date and names within edit distance 1."""
    return duplicates.find_similar_names(Database(spark, data_dir)["members"])


def delete_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tables with deleted members removed, and report the affected records per member."""
    db = Database(spark, data_dir)
    deleted_members = materialize(
        removal.find_deleted_members(db["members"], db["member_edits"])
    )
    removal.remove_members(
        db, deleted_members, Warehouse(spark, resolve_output_dir(spark, out_dir))
    )
    return removal.build_removal_report(
        deleted_members, db["enrollments"], db["payments"]
    )
