"""Joins that enrich enrollments and sessions with class, trainer and room details.

No broadcast hints are used: Spark broadcasts small tables based on their measured size, and
otherwise adaptive query execution splits partitions skewed by a popular session.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_class_details(
    enrollments: DataFrame,
    schedules: DataFrame,
    classes: DataFrame,
    *columns: str,
    how: str = "inner"
) -> DataFrame:
    """Add ``class_id`` and the given session or class ``columns`` to enrollments.

    Enrollments with no matching class are dropped, or kept with nulls if ``how`` is ``left``.
    """
    sessions = schedules.join(classes, "class_id").select(
        "schedule_id", "class_id", *columns
    )
    return enrollments.join(sessions, "schedule_id", how)


def count_requests_per_session(enrollments: DataFrame) -> DataFrame:
    """Return ``n_requests`` for each ``schedule_id`` with at least one enrollment."""
    return enrollments.groupBy("schedule_id").agg(F.count("*").alias("n_requests"))


def build_enrollment_detail(
    enrollments: DataFrame, schedules: DataFrame, classes: DataFrame
) -> DataFrame:
    """Join each enrollment to its session and class, dropping unmatched enrollments."""
    detail_columns = ["class_name", "category", "trainer_id", "starts_at"]
    return join_class_details(enrollments, schedules, classes, *detail_columns).select(
        "enrollment_id",
        "member_id",
        "schedule_id",
        "enrolled_on",
        "class_id",
        *detail_columns
    )


def build_schedule_detail(
    schedules: DataFrame, classes: DataFrame, trainers: DataFrame, spaces: DataFrame
) -> DataFrame:
    """Join each session to its class, trainer and room, and flag capacities above the room limit."""
    return (
        schedules.join(classes, "class_id", "left")
        .join(trainers, "trainer_id", "left")
        .join(spaces, "space_id", "left")
        .select(
            "schedule_id",
            "class_id",
            "class_name",
            "trainer_id",
            "trainer_name",
            "space_id",
            "space_name",
            "starts_at",
            "ends_at",
            "capacity",
            (F.col("capacity") > F.col("max_people")).alias("over_room_limit"),
        )
    )
