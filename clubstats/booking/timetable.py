"""Timetable conflicts and utilization by trainer, room and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.booking.details import count_requests_per_session
from clubstats.functions.numbers import null_to_zero, percent
from clubstats.functions.periods import hours, period_length, period_start
from clubstats.functions.text import fill_missing_label
from clubstats.operators.admission import find_first_conflicts, find_rejected_items
from clubstats.operators.intervals import (
    compute_coverage,
    crowded_blocks,
    is_valid_interval,
    overlapping_pairs,
)
from clubstats.plans.lineage import materialize

RESOURCE_KEYS = ["resource", "resource_id"]
SESSION_PAIR_RENAMES = {"id_a": "schedule_a", "id_b": "schedule_b"}


def _explode_resource_bookings(sessions: DataFrame, *columns: str) -> DataFrame:
    """Explode each session into one row per assigned resource (trainer or room)."""
    resources = [
        F.struct(
            F.lit(resource).alias("resource"),
            F.col(f"{resource}_id").alias("resource_id"),
        )
        for resource in ("trainer", "space")
    ]
    bookings = sessions.select(
        *columns, "starts_at", "ends_at", F.inline(F.array(*resources))
    )
    return bookings.where(F.col("resource_id").isNotNull())


def find_schedule_conflicts(schedules: DataFrame) -> DataFrame:
    """Return pairs of overlapping sessions that share a trainer or room, one row per shared resource."""
    return (
        overlapping_pairs(
            _explode_resource_bookings(schedules, "schedule_id"),
            RESOURCE_KEYS,
            "schedule_id",
        )
        .withColumnsRenamed(SESSION_PAIR_RENAMES)
        .select(
            "resource",
            "schedule_a",
            "schedule_b",
            "resource_id",
            "overlap_from",
            "overlap_to",
        )
    )


def find_member_double_bookings(
    enrollments: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Return pairs of overlapping sessions requested by the same member."""
    member_sessions = (
        enrollments.select("member_id", "schedule_id")
        .dropna()
        .distinct()
        .join(schedules, "schedule_id")
    )
    return overlapping_pairs(
        member_sessions, ["member_id"], "schedule_id"
    ).withColumnsRenamed(SESSION_PAIR_RENAMES)


def repair_timetable(schedules: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Decide which sessions keep their slot, prioritizing those with more enrollments.

    A displaced session does not block others. Its ``blocked_by`` is the highest-priority kept
    session that conflicts with it.
    """
    sessions = materialize(
        schedules.join(
            count_requests_per_session(enrollments), "schedule_id", "left"
        ).select(
            F.col("schedule_id").alias("item"),
            (-null_to_zero("n_requests")).alias("priority"),
            "trainer_id",
            "space_id",
            "starts_at",
            "ends_at",
        )
    )
    blocks = crowded_blocks(
        _explode_resource_bookings(sessions, "item", "priority"), RESOURCE_KEYS, "item"
    )
    claims = blocks.withColumn("room", F.lit(1))
    slot_keys = [*RESOURCE_KEYS, "block"]
    return sessions.join(
        find_first_conflicts(claims, slot_keys, find_rejected_items(claims, slot_keys)),
        "item",
        "left",
    ).select(
        F.col("item").alias("schedule_id"),
        (-F.col("priority")).alias("n_enrollments"),
        F.col("rival").isNull().alias("kept"),
        F.col("rival.item").alias("blocked_by"),
    )


def compute_trainer_workload(
    trainers: DataFrame, schedules: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Aggregate sessions, hours taught, enrollments, distinct members and attendance per trainer and month."""
    group_keys = ["trainer_id", "month"]
    sessions = (
        schedules.where(is_valid_interval())
        .join(trainers, "trainer_id", "left_semi")
        .withColumn("month", period_start("starts_at", "month"))
    )
    duration_micros = (F.unix_micros("ends_at") - F.unix_micros("starts_at")).cast(
        "decimal(20,0)"
    )
    session_stats = sessions.groupBy(*group_keys).agg(
        F.count("*").alias("n_sessions"), hours(F.sum(duration_micros)).alias("hours")
    )
    enrollment_stats = (
        enrollments.join(sessions, "schedule_id")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_enrollments"),
            F.count_distinct("member_id").alias("n_members"),
            percent(F.count_if("attended"), F.count("attended")).alias(
                "attendance_pct"
            ),
        )
    )
    return session_stats.join(enrollment_stats, group_keys, "left").fillna(
        0, ["n_enrollments", "n_members"]
    )


def compute_space_utilization(spaces: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute booked hours, occupied hours and peak concurrent sessions per room and month."""
    months = F.sequence(
        period_start("starts_at", "month"),
        period_start("ends_at", "month"),
        period_length("month"),
    )
    monthly_intervals = (
        schedules.where(is_valid_interval())
        .join(spaces, "space_id", "left_semi")
        .withColumn("month", F.explode(months))
        .select(
            "space_id",
            "month",
            F.greatest("starts_at", F.col("month").cast("timestamp")).alias(
                "starts_at"
            ),
            F.least("ends_at", F.add_months("month", 1).cast("timestamp")).alias(
                "ends_at"
            ),
        )
    )
    return compute_coverage(monthly_intervals, ["space_id", "month"]).select(
        "space_id",
        "month",
        F.col("n_intervals").alias("n_sessions"),
        hours(F.col("total_micros")).alias("booked_hours"),
        hours(F.col("covered_micros")).alias("busy_hours"),
        F.col("max_open").alias("max_concurrent"),
    )


def compute_peak_hours(
    schedules: DataFrame, enrollments: DataFrame, classes: DataFrame
) -> DataFrame:
    """Aggregate seats, requests and unmet demand by class category, weekday (1 is Monday) and start hour."""
    n_requests = null_to_zero("n_requests")
    return (
        schedules.where(F.col("starts_at").isNotNull() & (F.col("capacity") > 0))
        .join(count_requests_per_session(enrollments), "schedule_id", "left")
        .join(classes, "class_id", "left")
        .groupBy(
            fill_missing_label("category").alias("category"),
            (F.weekday("starts_at") + 1).alias("weekday"),
            F.hour("starts_at").alias("start_hour"),
        )
        .agg(
            F.count("*").alias("n_sessions"),
            F.sum("capacity").alias("n_seats"),
            F.sum(n_requests).alias("n_requests"),
            F.sum(F.greatest(n_requests - F.col("capacity"), F.lit(0))).alias(
                "n_waitlisted"
            ),
        )
        .withColumn(
            "fill_pct",
            percent(F.col("n_requests") - F.col("n_waitlisted"), F.col("n_seats")),
        )
    )
