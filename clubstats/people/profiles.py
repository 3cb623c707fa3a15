"""Per-member summaries and segment history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.booking.details import join_class_details
from clubstats.functions.numbers import to_money_total, null_to_zero
from clubstats.operators.changes import TIME_ORDER, is_delete
from clubstats.operators.ordered import (
    lead_value,
    group_and_sort,
    forward_fill,
    position,
    lag_value,
    total,
)
from clubstats.operators.skew import lookup
from clubstats.plans.lineage import materialize


def build_member_overview(
    members: DataFrame,
    payments: DataFrame,
    enrollments: DataFrame,
    schedules: DataFrame,
    classes: DataFrame,
) -> DataFrame:
    """Return one row per member with total spend, its overall dense rank, activity and favourite class."""
    payment_totals = payments.groupBy("member_id").agg(
        F.count("*").alias("n_payments"),
        F.sum("amount").alias("paid"),
        F.max("paid_on").alias("last_paid_on"),
    )
    spending = materialize(
        members.join(payment_totals, "member_id", "left").select(
            "member_id",
            "segment",
            null_to_zero("n_payments").alias("n_payments"),
            to_money_total("paid").alias("total_paid"),
            "last_paid_on",
        )
    )
    distinct_totals = spending.select("total_paid").distinct()
    ranks = (
        group_and_sort(distinct_totals, [], [-F.col("total_paid")])
        .with_running(spend_rank=position())
        .rows
    )

    class_sort_key = F.when(
        F.isnotnull("class_id"), F.struct(-F.col("n_enrollments"), "class_id")
    )
    activity = (
        join_class_details(enrollments, schedules, classes, how="left")
        .groupBy("member_id", "class_id")
        .agg(
            F.count("*").alias("n_enrollments"),
            F.max("enrolled_on").alias("last_enrolled_on"),
        )
        .groupBy("member_id")
        .agg(
            F.sum("n_enrollments").alias("n_enrollments"),
            F.max("last_enrolled_on").alias("last_enrolled_on"),
            F.count("class_id").alias("n_classes"),
            F.min(class_sort_key)["class_id"].alias("favourite_class_id"),
        )
    )
    overview = spending.join(activity, "member_id", "left").fillna(
        0, ["n_enrollments", "n_classes"]
    )
    return lookup(overview, ranks, ["total_paid"], "inner")


def segment_history(members: DataFrame, member_edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous period a member spent in a segment.

    The snapshot record has a null timestamp, so it sorts first. Edits with the same timestamp
    collapse to their final state, and a delete resets the segment.
    """
    snapshot = members.select("member_id", "segment", F.lit(True).alias("present"))
    edits = member_edits.select(
        "member_id", *TIME_ORDER, "segment", (~is_delete()).alias("present")
    ).distinct()
    is_present = F.col("present")
    segment = F.col("segment")
    segment_update = F.when(
        ~is_present | segment.isNotNull(),
        F.struct(F.when(is_present, segment).alias("segment")),
    )
    state = F.when(is_present, F.struct(F.col("plan.segment").alias("segment")))
    return (
        group_and_sort(
            snapshot.unionByName(edits, allowMissingColumns=True),
            ["member_id"],
            TIME_ORDER,
        )
        .with_running(plan=forward_fill(segment_update), next_ts=lead_value("ts"))
        .where(F.coalesce(F.col("next_ts") != F.col("ts"), F.lit(True)))
        .with_running(state_before=lag_value(state))
        .where(~state.eqNullSafe(F.col("state_before")))
        .with_running(version=total(is_present.cast("int")), valid_to=lead_value("ts"))
        .rows.where(is_present)
        .select(
            "member_id",
            "version",
            "plan.segment",
            F.col("ts").alias("valid_from"),
            "valid_to",
        )
    )
