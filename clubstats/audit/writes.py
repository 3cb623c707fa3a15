"""Match audit events to payment changes and enrollment deletions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.audit.rules import (
    is_enrollment_delete,
    is_payment_write,
    is_reception_payment_write,
    get_deduplicated_events,
)
from clubstats.operators.as_of import as_of_join
from clubstats.operators.changes import is_delete
from clubstats.operators.ordered import group_and_sort, lag_value
from clubstats.plans.lineage import materialize

# An audit event matches a change log entry if their timestamps are at most five seconds apart.
MATCH_TOLERANCE_MICROS = 5_000_000
AUDIT_JOIN_KEYS = ["row_id", "principal_id"]


def get_reception_payment_changes(
    events: DataFrame, change_log: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return payment writes by reception staff, with before and after amounts where the change log has a match.

    Each successful event is matched to the nearest change in time for the same account and payment.
    """
    event_columns = ["ts", "principal_id", "action", "row_id", "succeeded"]
    writes = get_deduplicated_events(
        events, is_reception_payment_write(), *event_columns
    )
    changes = change_log.select(
        "seq",
        "ts",
        *AUDIT_JOIN_KEYS,
        F.when(~is_delete(), F.col("amount")).alias("amount"),
    ).distinct()
    first_change_per_ts = materialize(
        group_and_sort(changes, ["row_id"], ["seq"])
        .with_running(prior=lag_value(F.struct("amount")))
        .rows.groupBy(*AUDIT_JOIN_KEYS, "ts")
        .agg(F.min_by(F.struct("seq", "prior", "amount"), "seq").alias("change"))
    )

    def build_candidate(side: str) -> Column:
        distance = F.abs(F.unix_micros(f"{side}.ts") - F.unix_micros("ts"))
        return F.when(
            distance <= MATCH_TOLERANCE_MICROS,
            F.struct(distance.alias("distance"), f"{side}.change"),
        )

    change = F.col("change")
    prior = F.col("change.prior")
    nearest_change = F.least(build_candidate("before"), build_candidate("after"))[
        "change"
    ]
    amount_before = F.when(prior.isNotNull(), prior["amount"]).when(
        change.isNotNull(), F.col("amount")
    )
    return (
        as_of_join(
            writes,
            first_change_per_ts,
            AUDIT_JOIN_KEYS,
            at="ts",
            row_id="event_id",
            look_ahead=True,
        )
        .withColumn("change", F.when(F.col("succeeded"), nearest_change))
        .join(
            payments.select(F.col("payment_id").alias("row_id"), "amount"),
            "row_id",
            "left",
        )
        .select(
            "event_id",
            *event_columns,
            change["seq"].alias("seq"),
            amount_before.alias("amount_before"),
            change["amount"].alias("amount_after"),
        )
    )


def get_enrollment_delete_attempts(
    events: DataFrame, enrollments: DataFrame, schedules: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return enrollment delete attempts with the affected member and session, and whether it had started."""
    event_columns = ["ts", "principal_id", "role_name", "succeeded"]
    return (
        get_deduplicated_events(
            events,
            is_enrollment_delete(),
            *event_columns,
            F.col("row_id").alias("enrollment_id"),
        )
        .join(enrollments, "enrollment_id", "left")
        .join(schedules, "schedule_id", "left")
        .join(classes, "class_id", "left")
        .select(
            "event_id",
            *event_columns,
            "enrollment_id",
            "member_id",
            "schedule_id",
            "class_name",
            "starts_at",
            (F.col("ts") >= F.col("starts_at")).alias("after_start"),
        )
    )


def audited_acts(events: DataFrame) -> DataFrame:
    """Return the payment ID, account and timestamp of each successful payment write."""
    return (
        events.where(is_payment_write() & F.col("succeeded"))
        .select(*AUDIT_JOIN_KEYS, "ts")
        .dropna()
    )


def filter_by_audit_match(
    changes: DataFrame, audited_writes: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return changes that match an audited write or, with ``left_anti``, those that don't.

    Audited writes are aggregated into five-second buckets, each covering one contiguous time range.
    A change is compared with at most three buckets, regardless of how often its payment was written.
    """
    ts_micros = F.unix_micros("ts")
    bucket = ts_micros - F.pmod(ts_micros, MATCH_TOLERANCE_MICROS)
    match_ranges = (
        audited_writes.groupBy(*AUDIT_JOIN_KEYS, bucket.alias("_cell"))
        .agg(
            (F.min(ts_micros) - MATCH_TOLERANCE_MICROS).alias("_from"),
            (F.max(ts_micros) + MATCH_TOLERANCE_MICROS).alias("_to"),
        )
        .withColumn(
            "_cell",
            F.explode(
                F.array(
                    *(
                        F.col("_cell") + offset * MATCH_TOLERANCE_MICROS
                        for offset in (-1, 0, 1)
                    )
                )
            ),
        )
        .withColumnsRenamed({key: f"_{key}" for key in AUDIT_JOIN_KEYS})
    )
    key_conditions = [F.col(key) == F.col(f"_{key}") for key in AUDIT_JOIN_KEYS]
    return changes.join(
        match_ranges,
        [
            *key_conditions,
            bucket == F.col("_cell"),
            ts_micros.between(F.col("_from"), F.col("_to")),
        ],
        how,
    )
