"""Booking and timetable jobs over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from clubstats.audit.rules import get_deleted_enrollment_ids
from clubstats.booking import details, notices, seats, timetable
from clubstats.sources.database import Database
from clubstats.sources.stored import publish


def enrollment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each enrollment to its session and class."""
    db = Database(spark, data_dir)
    return details.build_enrollment_detail(
        db["enrollments"], db["schedules"], db["classes"]
    )


def schedule_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timetable with class, trainer and room names."""
    db = Database(spark, data_dir)
    return details.build_schedule_detail(
        db["schedules"], db["classes"], db["trainers"], db["spaces"]
    )


def admit_reservations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each session's requests and write their confirmed or waitlisted status."""
    db = Database(spark, data_dir)
    return publish(
        seats.admit_reservations(db["enrollments"], db["schedules"]),
        out_dir,
        "reservations",
    )


def allocate_seats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate seats in request order, skipping duplicates and time conflicts, and write the results."""
    db = Database(spark, data_dir)
    return publish(
        seats.allocate_seats(db["enrollments"], db["schedules"]),
        out_dir,
        "seat_allocation",
    )


def waitlist_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests promoted from a waitlist because the audit feed shows earlier requests as deleted."""
    db = Database(spark, data_dir)
    return seats.find_waitlist_promotions(
        db["enrollments"],
        db["schedules"],
        get_deleted_enrollment_ids(db["audit_events"]),
    )


def schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trainer and room double bookings."""
    return timetable.find_schedule_conflicts(Database(spark, data_dir)["schedules"])


def member_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List overlapping sessions requested by the same member."""
    db = Database(spark, data_dir)
    return timetable.find_member_double_bookings(db["enrollments"], db["schedules"])


def repair_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve trainer and room double bookings in favour of sessions with more enrollments."""
    db = Database(spark, data_dir)
    return timetable.repair_timetable(db["schedules"], db["enrollments"])


def session_change_notices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write member notices for cancellations and time, room or trainer changes to upcoming sessions."""
    db = Database(spark, data_dir)
    change_notices = notices.build_change_notices(
        db["schedules"],
        db.changes("schedules"),
        db["enrollments"],
        db.changes("enrollments"),
    )
    return publish(change_notices, out_dir, "session_change_notices")


def trainer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate teaching hours and attendance per trainer and month."""
    db = Database(spark, data_dir)
    return timetable.compute_trainer_workload(
        db["trainers"], db["schedules"], db["enrollments"]
    )


def space_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked hours with occupied hours per room and month."""
    db = Database(spark, data_dir)
    return timetable.compute_space_utilization(db["spaces"], db["schedules"])


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fill rate and unmet demand by class category and hour of the week."""
    db = Database(spark, data_dir)
    return timetable.compute_peak_hours(
        db["schedules"], db["enrollments"], db["classes"]
    )
