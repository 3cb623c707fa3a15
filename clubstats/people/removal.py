"""Remove deleted members while preserving payment totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.functions.numbers import to_money_total, money_sum, null_to_zero
from clubstats.model import get_table_spec
from clubstats.operators.changes import is_delete, latest
from clubstats.plans.actions import map_concurrently
from clubstats.sources.database import Database
from clubstats.sources.warehouse import Warehouse


class IncompleteRemovalError(RuntimeError):
    """Raised when an output table still references a deleted member or the payment control totals have changed."""


def find_deleted_members(members: DataFrame, member_edits: DataFrame) -> DataFrame:
    """Return members whose latest edit is a delete, with its timestamp as ``deleted_at``."""
    latest_edits = latest(
        member_edits.select("member_id", "seq", "ts", "op"), ["member_id"]
    )
    return (
        latest_edits.where(is_delete())
        .join(members, "member_id", "left_semi")
        .select("member_id", F.col("ts").alias("deleted_at"))
    )


def remove_members(
    source: Database | Warehouse, deleted_members: DataFrame, target: Warehouse
) -> None:
    """Drop deleted members and their enrollments, null out their ids in payments, then write and validate."""
    deleted_ids = deleted_members.select("member_id", F.lit(True).alias("gone"))
    output_tables = {
        "members": source["members"].join(deleted_ids, "member_id", "left_anti"),
        "enrollments": source["enrollments"].join(
            deleted_ids, "member_id", "left_anti"
        ),
        "payments": source["payments"]
        .join(deleted_ids, "member_id", "left")
        .withColumn("member_id", F.when(F.isnull("gone"), F.col("member_id")))
        .drop("gone"),
    }
    expected_totals = _payment_control_totals(source["payments"])

    def write_and_validate(name: str) -> None:
        written = (
            target.table(name)
            .replace(get_table_spec(name).checked(output_tables[name]))
            .read()
        )
        if not written.join(deleted_ids, "member_id", "left_semi").isEmpty():
            raise IncompleteRemovalError(f"{name} still refers to a departed member")

    map_concurrently(deleted_members.sparkSession, write_and_validate, output_tables)
    if _payment_control_totals(target["payments"]) != expected_totals:
        raise IncompleteRemovalError("the number or the total of payments has changed")


def _payment_control_totals(payments: DataFrame) -> tuple:
    return tuple(payments.agg(F.count("*"), money_sum("amount")).first())


def build_removal_report(
    deleted_members: DataFrame, enrollments: DataFrame, payments: DataFrame
) -> DataFrame:
    """Summarize the enrollments removed and payments detached for each deleted member."""
    enrollment_counts = enrollments.groupBy("member_id").agg(
        F.count("*").alias("n_enrollments")
    )
    payment_totals = payments.groupBy("member_id").agg(
        F.count("*").alias("n_payments"), F.sum("amount").alias("paid")
    )
    return (
        deleted_members.join(enrollment_counts, "member_id", "left")
        .join(payment_totals, "member_id", "left")
        .select(
            "member_id",
            "deleted_at",
            null_to_zero("n_enrollments").alias("n_enrollments_removed"),
            null_to_zero("n_payments").alias("n_payments_detached"),
            to_money_total("paid").alias("amount_detached"),
        )
    )
