"""Staff account activity per session and per day."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubstats.audit.rules import (
    WRITE_ACTIONS,
    is_failed_login,
    is_login,
    get_deduplicated_events,
)
from clubstats.operators.ordered import group_and_sort, forward_fill, lag_value

IDLE_TIMEOUT = timedelta(minutes=60)
OUTLIER_THRESHOLD = 5

# A frequent-items sketch of this size has a count error below 0.1% of the day's events.
MAX_TRACKED_LOGINS = 4096


def staff_sessions(
    events: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Sessionize events by account and host. A session starts at a login, or after a logout or idle timeout."""
    session_keys = ["principal_id", "client_host"]
    session_events = get_deduplicated_events(
        events,
        F.isnotnull("principal_id") & ~is_failed_login(),
        "ts",
        *session_keys,
        "action",
        "succeeded"
    )
    continues_session = (
        ~is_login()
        & (F.col("prior.action") != "LOGOUT")
        & (F.col("ts") <= F.col("prior.ts") + idle_timeout)
    )
    start_event_id = F.when(
        ~F.coalesce(continues_session, F.lit(False)), F.col("event_id")
    )
    return (
        group_and_sort(session_events, session_keys, ["ts", "event_id"])
        .with_running(prior=lag_value(F.struct("ts", "action")))
        .with_running(first_event_id=forward_fill(start_event_id))
        .rows.groupBy("first_event_id", *session_keys)
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.bool_or(is_login()).alias("has_login"),
            F.count("*").alias("n_events"),
            F.count_if(F.col("succeeded") & F.col("action").isin(*WRITE_ACTIONS)).alias(
                "n_writes"
            ),
            F.count_if(~F.col("succeeded")).alias("n_failed"),
        )
    )


def detect_reception_outliers(
    events: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Score each reception account's daily payment correction count against its median and flag outliers.

    The score is measured in median absolute deviations, so one outlier day doesn't inflate the baseline.
    Medians are computed over one row per day, regardless of the account's event volume.
    """
    is_correction = (
        F.col("succeeded")
        & (F.col("table_name") == "payments")
        & F.col("action").isin("UPDATE", "DELETE")
    )
    is_reception = (F.col("role_name") == "reception") & F.isnotnull("principal_id")
    account_window = Window.partitionBy("principal_id")
    deviation = F.col("n_changes") - F.col("usual")
    return (
        get_deduplicated_events(
            events,
            is_reception,
            "principal_id",
            F.to_date("ts").alias("day"),
            is_correction.alias("corrects"),
        )
        .groupBy("principal_id", "day")
        .agg(F.count_if("corrects").alias("n_changes"))
        .withColumn("usual", F.median("n_changes").over(account_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(account_window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
        .withColumn("flagged", F.col("score") > threshold)
    )


def estimate_busiest_logins(events: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Estimate which accounts have at least ``min_share`` of a day's events, including duplicate deliveries.

    Uses one small frequent-items sketch per day. The cutoff is 75% of ``min_share``, so sketch error
    cannot cause false negatives.
    """
    cutoff = min_share * 0.75
    k = int(1 / cutoff) + 1
    max_items_tracked = max(MAX_TRACKED_LOGINS, 20 * k)
    top_k = F.call_function(
        "approx_top_k", F.col("principal_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        events.where(F.isnotnull("principal_id"))
        .groupBy(F.to_date("ts").alias("day"))
        .agg(top_k.alias("top"), F.count("*").alias("n_day"))
        .select("day", F.inline("top").alias("principal_id", "approx_events"), "n_day")
        .where(F.col("approx_events") >= cutoff * F.col("n_day"))
    )
