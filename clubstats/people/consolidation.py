"""Merge each person's duplicate member records into the record with the lowest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.functions.numbers import to_money_total, money_sum, null_to_zero
from clubstats.model import MEMBERS, get_table_spec
from clubstats.plans.actions import map_concurrently
from clubstats.sources.database import Database
from clubstats.sources.warehouse import Warehouse


class ConsolidationMismatchError(RuntimeError):
    """Raised when an output table still references a retired member or its control totals have changed."""


def _remap_member_ids(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    joined = df.join(id_mapping, "member_id", "left")
    return joined.withColumn(
        "member_id", F.coalesce("surviving_id", "member_id")
    ).select(*df.columns)


def _merge_member_records(members: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Merge records into one row per person, with the earliest join date and the sum of balances.

    Other columns take the non-null value from the newest record (highest id). The balance type is
    widened, since the sum may overflow the original type.
    """
    agg_exprs = {
        name: F.max_by(name, F.when(F.isnotnull(name), F.col("record_id")))
        for name in list(MEMBERS.columns)[1:]
    }
    agg_exprs |= {"joined_on": F.min("joined_on"), "balance": F.sum("balance")}
    affected_ids = id_mapping.select(
        F.explode(F.array("member_id", "surviving_id")).alias("member_id")
    ).distinct()
    records = members.join(affected_ids, "member_id", "left_semi").withColumn(
        "record_id", F.col("member_id")
    )
    merged = (
        _remap_member_ids(records, id_mapping)
        .groupBy("member_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return merged.unionByName(members.join(affected_ids, "member_id", "left_anti"))


def consolidate(
    source: Database | Warehouse, id_mapping: DataFrame, target: Warehouse
) -> None:
    """Write and validate members, payments and enrollments, mapping each retired ``member_id`` to ``surviving_id``."""
    control_aggs = {
        "members": [money_sum("balance")],
        "payments": [F.count("*"), money_sum("amount")],
        "enrollments": [F.count("*")],
    }

    def write_and_validate(name: str) -> None:
        df = (
            _merge_member_records(source[name], id_mapping)
            if name == MEMBERS.name
            else _remap_member_ids(source[name], id_mapping)
        )
        written = (
            target.table(name).replace(df.select(*get_table_spec(name).columns)).read()
        )
        joined = written.join(id_mapping, "member_id", "left")
        n_retired, *totals = joined.agg(
            F.count("surviving_id"), *control_aggs[name]
        ).first()
        if n_retired or totals != list(source[name].agg(*control_aggs[name]).first()):
            raise ConsolidationMismatchError(
                f"{name} names {n_retired} retired members, and has the totals {totals}"
            )

    map_concurrently(target.spark, write_and_validate, control_aggs)


def build_consolidation_report(
    consolidated: Warehouse, id_mapping: DataFrame
) -> DataFrame:
    """Return each surviving member with counts of their original records, payments and enrollments."""
    retired_counts = id_mapping.groupBy(
        F.col("surviving_id").alias("member_id")
    ).count()
    payment_totals = (
        consolidated["payments"]
        .groupBy("member_id")
        .agg(F.count("*").alias("n_paid"), F.sum("amount").alias("paid"))
    )
    enrollment_counts = (
        consolidated["enrollments"]
        .groupBy("member_id")
        .agg(F.count("*").alias("n_enrolled"))
    )
    return (
        consolidated["members"]
        .join(retired_counts, "member_id", "left")
        .join(payment_totals, "member_id", "left")
        .join(enrollment_counts, "member_id", "left")
        .select(
            "member_id",
            (null_to_zero("count") + 1).alias("n_records"),
            "member_name",
            "segment",
            "joined_on",
            "balance",
            null_to_zero("n_paid").alias("n_payments"),
            null_to_zero("n_enrolled").alias("n_enrollments"),
            to_money_total("paid").alias("total_paid"),
        )
    )
