"""Seat allocation. Requests are ordered by date (nulls last), then by id. Null capacity means unlimited."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.operators.admission import (
    ADMISSION_ORDER,
    find_first_conflicts,
    find_rejected_items,
)
from clubstats.operators.intervals import crowded_blocks
from clubstats.operators.ordered import OrderedGroups, group_and_sort, position, total
from clubstats.operators.skew import lookup
from clubstats.plans.lineage import materialize

MAX_DAY_SENTINEL = 2**31


def _queue_day() -> Column:
    return F.coalesce(F.unix_date("enrolled_on").cast("long"), F.lit(MAX_DAY_SENTINEL))


def _build_session_queues(requests: DataFrame) -> OrderedGroups:
    return group_and_sort(requests, ["schedule_id"], [_queue_day(), "enrollment_id"])


def _requests(enrollments: DataFrame) -> DataFrame:
    return enrollments.select(
        "enrollment_id", "schedule_id", "member_id", "enrolled_on"
    )


def admit_reservations(enrollments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Rank requests within each session, confirming them up to capacity and waitlisting the rest."""
    sessions = schedules.select("schedule_id", "capacity", F.lit(True).alias("known"))
    status = (
        F.when(F.col("known").isNull(), "no_schedule")
        .when(F.col("place") > F.col("capacity"), "waitlisted")
        .otherwise("confirmed")
    )
    return (
        _build_session_queues(_requests(enrollments))
        .with_running(place=position())
        .rows.join(sessions, "schedule_id", "left")
        .select(
            "enrollment_id",
            "schedule_id",
            "member_id",
            F.when(F.col("known"), F.col("place")).alias("queue_position"),
            status.alias("status"),
        )
    )


def find_waitlist_promotions(
    enrollments: DataFrame, schedules: DataFrame, deleted_ids: DataFrame
) -> DataFrame:
    """Return waitlisted requests that get a seat once the enrollments in ``deleted_ids`` are removed."""
    deletion_flags = deleted_ids.select(
        "enrollment_id", F.lit(True).alias("deleted")
    ).distinct()
    is_active = F.col("deleted").isNull()
    capacity = F.col("capacity")
    capped_sessions = schedules.where(capacity.isNotNull()).select(
        "schedule_id", "capacity"
    )
    requests = (
        _requests(enrollments)
        .join(deletion_flags, "enrollment_id", "left")
        .join(capped_sessions, "schedule_id")
    )
    return (
        _build_session_queues(requests)
        .with_running(
            old_position=position(), new_position=total(is_active.cast("int"))
        )
        .rows.where(
            is_active
            & (F.col("old_position") > capacity)
            & (F.col("new_position") <= capacity)
        )
        .select(
            "enrollment_id", "schedule_id", "member_id", "old_position", "new_position"
        )
    )


def allocate_seats(enrollments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Allocate seats as if sequentially, without exceeding session capacity or double-booking a member.

    Seats are never released, so only a member's first request for a session can succeed. First
    requests are checked against session capacity and member availability, and the status of
    duplicate requests is derived from the result.
    """
    requests = enrollments.select(
        "enrollment_id", "member_id", "schedule_id", _queue_day().alias("day")
    )
    sort_key = F.struct(
        F.col("day").alias("priority"), F.col("enrollment_id").alias("item")
    )
    first_requests = materialize(
        requests.where(F.col("member_id").isNotNull())
        .groupBy("member_id", "schedule_id")
        .agg(F.min(sort_key).alias("turn"))
        .join(schedules, "schedule_id")
        .select(
            "turn.*", "member_id", "schedule_id", "starts_at", "ends_at", "capacity"
        )
    )

    # Block 0 represents a session's seats; blocks 1 and above represent a member's time slots.
    slot_keys = ["owner", "block"]
    seat_claims = (
        first_requests.where(F.col("capacity").isNotNull())
        .select(
            *ADMISSION_ORDER,
            F.col("schedule_id").alias("owner"),
            F.col("capacity").alias("room")
        )
        .withColumns({"block": F.lit(0), "whole": F.lit(True)})
    )
    member_intervals = first_requests.select(
        *ADMISSION_ORDER, "starts_at", "ends_at", F.col("member_id").alias("owner")
    )
    time_claims = crowded_blocks(member_intervals, ["owner"], "item").withColumn(
        "room", F.lit(1)
    )
    rejected = find_rejected_items(seat_claims.unionByName(time_claims), slot_keys)

    decisions = (
        first_requests.join(rejected.withColumn("refused", F.lit(True)), "item", "left")
        .join(find_first_conflicts(time_claims, slot_keys, rejected), "item", "left")
        .select("member_id", "schedule_id", "item", "refused", "rival")
    )
    has_seat = F.col("refused").isNull()
    status = (
        F.when(F.col("item").isNull(), "invalid")
        .when(has_seat & (F.col("item") == F.col("enrollment_id")), "confirmed")
        .when(has_seat, "repeat")
        .when(F.col("rival") < sort_key, "clash")
        .otherwise("waitlisted")
    )
    return lookup(requests, decisions, ["member_id", "schedule_id"]).select(
        "enrollment_id", "member_id", "schedule_id", status.alias("status")
    )
