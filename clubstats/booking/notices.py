"""Member notifications for changes to upcoming sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.operators.changes import TIME_ORDER, UPDATE, is_delete
from clubstats.operators.ordered import lead_value, group_and_sort, lag_value, total
from clubstats.operators.skew import explode_range
from clubstats.plans.lineage import next_pass

BOOKING_KEYS = ("schedule_id", "member_id")
NOTIFIABLE_COLUMNS = ("starts_at", "ends_at", "space_id", "trainer_id")


def _history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the deduplicated changes with each changed key's snapshot row, which has a null timestamp."""
    key = snapshot.columns[0]
    initial_rows = snapshot.join(
        changes.select(key).distinct(), key, "left_semi"
    ).withColumn("op", F.lit(UPDATE))
    return (
        changes.select(*snapshot.columns, *TIME_ORDER, "op")
        .distinct()
        .unionByName(initial_rows, allowMissingColumns=True)
    )


def find_notifiable_changes(schedules: DataFrame, changes: DataFrame) -> DataFrame:
    """Return cancellations and time, room or trainer changes made before a session starts, with their ``kind``."""
    before = F.col("before")

    def has_changed(name: str) -> Column:
        return ~before[name].eqNullSafe(F.col(name))

    change_kind = (
        F.when(is_delete(), "cancelled")
        .when(has_changed("starts_at") | has_changed("ends_at"), "moved")
        .when(has_changed("space_id"), "room")
        .when(has_changed("trainer_id"), "trainer")
    )
    return (
        group_and_sort(
            _history(schedules.select("schedule_id", *NOTIFIABLE_COLUMNS), changes),
            ["schedule_id"],
            TIME_ORDER,
        )
        .with_running(
            before=lag_value(F.when(~is_delete(), F.struct(*NOTIFIABLE_COLUMNS)))
        )
        .rows.where((before["starts_at"] > F.col("ts")) & change_kind.isNotNull())
        .select(
            "seq",
            "ts",
            "schedule_id",
            change_kind.alias("kind"),
            before["starts_at"].alias("old_starts_at"),
            F.when(~is_delete(), F.col("starts_at")).alias("new_starts_at"),
        )
    )


def _build_booking_intervals(enrollments: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each booking's validity interval from ``since`` to ``until``; null means unbounded."""
    snapshot = enrollments.select("enrollment_id", *BOOKING_KEYS)
    versions = (
        group_and_sort(_history(snapshot, changes), ["enrollment_id"], TIME_ORDER)
        .with_running(until=lead_value("ts"))
        .rows.where(~is_delete())
        .select(*BOOKING_KEYS, F.col("ts").alias("since"), "until")
    )
    unchanged = snapshot.join(
        changes.select("enrollment_id").distinct(), "enrollment_id", "left_anti"
    ).select(*BOOKING_KEYS)
    return versions.unionByName(unchanged, allowMissingColumns=True).dropna(
        subset=BOOKING_KEYS
    )


def build_change_notices(
    schedules: DataFrame,
    schedule_changes: DataFrame,
    enrollments: DataFrame,
    enrollment_changes: DataFrame,
) -> DataFrame:
    """Return one notice per notifiable change and member enrolled in the session just before it.

    Each session's changes from ``find_notifiable_changes`` are numbered in a single pass over a timeline
    that also holds its booking start and end points. Each booking then maps to a range of change
    numbers, so it is never joined to a change outside its validity interval.
    """
    changes = next_pass(find_notifiable_changes(schedules, schedule_changes))
    bookings = _build_booking_intervals(enrollments, enrollment_changes).join(
        changes.select("schedule_id").distinct(), "schedule_id"
    )
    start_event = F.struct(F.lit(False).alias("is_never"), F.col("since").alias("ts"))
    end_event = F.struct(
        F.isnull("until").alias("is_never"), F.col("until").alias("ts")
    )
    timeline = (
        next_pass(bookings.distinct())
        .select("*", F.inline(F.array(start_event, end_event)))
        .unionByName(
            changes.withColumn("is_never", F.lit(False)), allowMissingColumns=True
        )
    )
    # On timestamp ties the session change sorts first, so it uses the prior enrollment state.
    numbered_events = (
        group_and_sort(
            timeline,
            ["schedule_id"],
            ["is_never", "ts", "member_id", "seq", "since", "until"],
        )
        .with_running(number=total(F.isnotnull("seq").cast("int")))
        .rows
    )
    change_ranges = (
        numbered_events.where(F.isnull("seq"))
        .groupBy(*bookings.columns)
        .agg(F.min("number").alias("passed"), F.max("number").alias("reached"))
    )
    recipients = (
        explode_range(change_ranges, F.col("passed") + 1, F.col("reached"), "number")
        .select(*BOOKING_KEYS, "number")
        .distinct()
    )
    notices = recipients.join(
        numbered_events.where(F.isnotnull("seq")).drop("member_id"),
        ["schedule_id", "number"],
    )
    return notices.select("seq", "member_id", *changes.columns[1:])
