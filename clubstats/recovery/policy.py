"""Backup scheduling and recovery point objective (RPO) exposure."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FULL, DIFF, LOG = "full", "diff", "log"
SUNDAY = 6
HOUR = timedelta(hours=1)


def as_utc(ts: datetime) -> datetime:
    """Convert ``ts`` to UTC. Naive datetimes are assumed to be in UTC."""
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def start_of_day(ts: datetime) -> datetime:
    return as_utc(ts).replace(hour=0, minute=0, second=0, microsecond=0)


def _next_scheduled_hour(hours: Iterable[int], ts: Column | str) -> Column:
    """Return the first hour boundary strictly after ``ts`` whose hour of day is in ``hours``."""
    hours_until_next = [
        min((hour - current_hour - 1) % 24 + 1 for hour in hours)
        for current_hour in range(24)
    ]
    return F.timestamp_add(
        "HOUR", F.lit(hours_until_next)[F.hour(ts)], F.date_trunc("hour", ts)
    )


@dataclass(frozen=True)
class BackupPolicy:
    """Backup schedule: a weekly full backup at midnight, differentials on other midnights, logs at ``log_hours``."""

    full_weekday: int = SUNDAY
    log_hours: Sequence[int] = tuple(range(7, 23))
    loss_target: timedelta = HOUR

    def __post_init__(self):
        if not self.log_hours or not set(self.log_hours) <= set(range(24)):
            raise ValueError("log_hours must name at least one hour from 0 to 23")

    def due(self, start: datetime, end: datetime) -> Iterator[tuple[str, datetime]]:
        """Yield the kind and time of each backup scheduled from ``start`` through ``end``, in order."""
        start, end, at = as_utc(start), as_utc(end), start_of_day(start)
        while at <= end:
            if at >= start and at.hour == 0:
                yield (FULL if at.weekday() == self.full_weekday else DIFF), at
            if at >= start and at.hour in self.log_hours:
                yield LOG, at
            at += HOUR

    def last_full(self, ts: datetime) -> datetime:
        """Return the time of the latest weekly full backup at or before ``ts``."""
        day = start_of_day(ts)
        return day - timedelta(days=(day.weekday() - self.full_weekday) % 7)

    def covering_log(self, ts: datetime) -> datetime:
        """Return the time of the first log backup that covers all changes before ``ts``."""
        return next(
            at for kind, at in self.due(ts, ts + timedelta(days=1)) if kind == LOG
        )

    def log_cut(self, ts: Column | str) -> Column:
        """Return the log backup cutoff time for a change made at ``ts``."""
        return _next_scheduled_hour(self.log_hours, ts)


DEFAULT_POLICY = BackupPolicy()


def compute_rpo_exposure(
    change_log: DataFrame, policy: BackupPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each change's next backup of any kind, the wait time until it, and whether that exceeds the RPO."""
    backup_at = F.col("next_backup_at")
    nightly_kind = F.when(F.weekday(backup_at) == policy.full_weekday, FULL).otherwise(
        DIFF
    )
    wait_micros = F.unix_micros(backup_at) - F.unix_micros("ts")
    return (
        change_log.select("seq", "ts")
        .distinct()
        .withColumn(
            "next_backup_at", _next_scheduled_hour({0, *policy.log_hours}, "ts")
        )
        .withColumns(
            {
                "backup_kind": F.when(F.hour(backup_at) == 0, nightly_kind).otherwise(
                    LOG
                ),
                "wait_seconds": wait_micros / 1_000_000,
                "exceeds_target": wait_micros
                > policy.loss_target // timedelta(microseconds=1),
            }
        )
    )
