"""Seat availability and waitlists, updated incrementally from enrollment requests and deletions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.audit.rules import get_deleted_enrollment_ids
from clubstats.plans.lineage import materialize
from clubstats.streaming.ledger import DELETED_COLUMN, VERSION_COLUMN, Ledger
from clubstats.streaming.live import MicroBatchTable


def _with_availability(sessions: DataFrame) -> DataFrame:
    remaining_capacity = F.when(
        F.isnotnull("capacity"), F.greatest("capacity", F.lit(0)) - F.col("n_requests")
    )
    return sessions.withColumns(
        {
            "seats_left": F.when(remaining_capacity < 0, 0).otherwise(
                remaining_capacity
            ),
            "n_waitlisted": F.when(
                remaining_capacity < 0, -remaining_capacity
            ).otherwise(0),
        }
    )


class SeatAvailability(MicroBatchTable):
    """Request count, available seats and waitlist length per session, from the enrollment and audit streams.

    A deletion has a higher version than its request, so it is applied once regardless of arrival
    order. Each batch writes only the sessions whose request count changed.
    """

    def __init__(self, root: str, schedules: DataFrame):
        super().__init__(schedules.sparkSession, root)
        initial_sessions = schedules.select(
            "schedule_id", "capacity", F.lit(0).cast("long").alias("n_requests")
        )
        self._sessions = Ledger(self.spark, f"{root}/availability", ["schedule_id"])
        self._sessions.create_from(_with_availability(initial_sessions))
        self._requests = Ledger(self.spark, f"{root}/requests", ["enrollment_id"])
        self._requests.create_from(
            self._no_rows("enrollment_id long, schedule_id long")
        )

    def relevant(self, enrollments: DataFrame, audit_events: DataFrame) -> DataFrame:
        requests = enrollments.select(
            "enrollment_id", "schedule_id", F.lit(False).alias(DELETED_COLUMN)
        )
        deletions = get_deleted_enrollment_ids(audit_events).withColumn(
            DELETED_COLUMN, F.lit(True)
        )
        return requests.unionByName(deletions, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(
            batch_df.groupBy("enrollment_id")
            .agg(
                F.max("schedule_id").alias("schedule_id"),
                F.bool_or(DELETED_COLUMN).alias(DELETED_COLUMN),
            )
            .withColumn(VERSION_COLUMN, F.col(DELETED_COLUMN).cast("long"))
        )
        deltas = (
            self._requests.effects(changes)
            .groupBy("schedule_id")
            .agg(F.sum("sign").alias("gain"))
        )
        nonzero_deltas = materialize(deltas.where(F.col("gain") != 0))
        updated_sessions = (
            self._sessions.read(among=nonzero_deltas)
            .join(nonzero_deltas, "schedule_id")
            .withColumns(
                {
                    "n_requests": F.col("n_requests") + F.col("gain"),
                    VERSION_COLUMN: F.lit(batch_id).cast("long"),
                    DELETED_COLUMN: F.lit(False),
                }
            )
        )
        # Write the sessions first, as they depend on the state of requests before this batch.
        self._sessions.merge(_with_availability(updated_sessions), batch_id)
        self._requests.merge(changes, batch_id)

    def read(self) -> DataFrame:
        return self._sessions.read().drop(VERSION_COLUMN)
