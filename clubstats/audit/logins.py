"""Failed login analysis and brute-force detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.audit.rules import is_failed_login, is_login, get_deduplicated_events
from clubstats.operators.as_of import as_of_join
from clubstats.operators.ordered import (
    group_and_sort,
    forward_fill,
    backward_fill,
    lag_value,
)
from clubstats.operators.skew import lookup

BURST_GAP = timedelta(minutes=5)
BRUTE_FORCE_WINDOW = timedelta(minutes=15)
MIN_SUSPICIOUS_FAILURES = 5

# Unix epoch seconds for a time shortly before year 1.
MIN_TIME_SENTINEL = -63_000_000_000


def get_failed_logins(events: DataFrame) -> DataFrame:
    """Return failed logins with the account's last prior success and whether it had logged in from that host."""
    account_host_keys = ["principal_id", "client_host"]
    failures = get_deduplicated_events(
        events, is_failed_login(), "ts", *account_host_keys
    )
    successes = events.where(is_login() & F.col("succeeded"))
    success_times = successes.select("principal_id", "ts").distinct()
    first_logins = (
        successes.dropna(subset=account_host_keys)
        .groupBy(*account_host_keys)
        .agg(F.min("ts").alias("first_used_at"))
    )
    with_last_success = as_of_join(
        failures,
        success_times,
        ["principal_id"],
        at="ts",
        row_id="event_id",
        strict=True,
    )
    return lookup(with_last_success, first_logins, account_host_keys).select(
        *failures.columns,
        F.col("before.ts").alias("last_success_at"),
        F.coalesce(F.col("first_used_at") < F.col("ts"), F.lit(False)).alias(
            "known_host"
        ),
    )


def count_failed_logins(
    events: DataFrame,
    window_duration: str = "1 hour",
    watermark_delay: str = "10 minutes",
) -> DataFrame:
    """Count failed logins per account and tumbling window, for batch or streaming input.

    When streaming, a window accepts late events until it closes, ``watermark_delay`` after its end.
    The first aggregation deduplicates events. ``dropDuplicates`` would discard late events for windows
    that are still open, and would shuffle all duplicates of an event to one task.
    """
    # The watermark starts at the Unix epoch, so shift timestamps forward by whole windows and shift the bounds back.
    earliest_window = F.window(
        F.timestamp_seconds(F.lit(MIN_TIME_SENTINEL)), window_duration
    )
    offset_micros = (
        -events.sparkSession.range(1, numPartitions=1)
        .select(F.unix_micros(earliest_window["start"]))
        .first()[0]
    )

    def shift_timestamp(column: str, micros: int) -> Column:
        return F.timestamp_micros(F.unix_micros(column) + micros)

    return (
        events.where(is_failed_login())
        .select(
            "event_id", shift_timestamp("ts", offset_micros).alias("ts"), "principal_id"
        )
        .withWatermark("ts", watermark_delay)
        .groupBy(F.window("ts", window_duration), "principal_id", "event_id")
        .count()
        .groupBy("window", "principal_id")
        .agg(F.count("*").alias("n_failures"))
        .select(
            shift_timestamp("window.start", -offset_micros).alias("window_start"),
            "principal_id",
            shift_timestamp("window.end", -offset_micros).alias("window_end"),
            "n_failures",
        )
    )


def filter_failures_with_host(events: DataFrame) -> DataFrame:
    """Return deduplicated failed logins with a non-null ``client_host``."""
    return get_deduplicated_events(
        events,
        is_failed_login() & F.isnotnull("client_host"),
        "ts",
        "client_host",
        "principal_id",
    )


def bursts(failures: DataFrame, max_gap: timedelta = BURST_GAP) -> DataFrame:
    """Group each host's failed logins into bursts of any size, split at gaps longer than ``max_gap``.

    Expects the output of ``filter_failures_with_host``.
    """
    starts_burst = F.coalesce(F.col("ts") > F.col("ts_before") + max_gap, F.lit(True))
    return (
        group_and_sort(failures, ["client_host"], ["ts", "event_id"])
        .with_running(ts_before=lag_value("ts"))
        .with_running(first_at=forward_fill(F.when(starts_burst, F.col("ts"))))
        .rows.groupBy("client_host", "first_at")
        .agg(
            F.max("ts").alias("last_at"),
            F.count("*").alias("n_failures"),
            F.count_distinct("principal_id").alias("n_principals"),
            F.count_if(F.isnull("principal_id")).alias("n_unknown"),
        )
    )


def filter_logins_with_account(events: DataFrame) -> DataFrame:
    """Return deduplicated login attempts with a non-null ``principal_id``."""
    is_account_login = is_login() & F.isnotnull("principal_id")
    return get_deduplicated_events(
        events, is_account_login, "ts", "principal_id", "client_host", "succeeded"
    )


def find_successes_after_failures(
    logins: DataFrame,
    lookback: timedelta = BRUTE_FORCE_WINDOW,
    min_failures: int = MIN_SUSPICIOUS_FAILURES,
) -> DataFrame:
    """Find successful logins preceded by at least ``min_failures`` consecutive failures within ``lookback``.

    Expects the output of ``filter_logins_with_account``. Each failure counts toward its account's next success.
    """
    success = F.when(
        F.col("succeeded"), F.struct("event_id", "ts", "principal_id", "client_host")
    )
    return (
        group_and_sort(logins, ["principal_id"], ["ts", "event_id"])
        .with_running(success=backward_fill(success))
        .rows.where(
            ~F.col("succeeded") & (F.col("ts") >= F.col("success.ts") - lookback)
        )
        .select("success.*", F.col("ts").alias("failed_at"))
        .groupBy("event_id", "ts", "principal_id", "client_host")
        .agg(
            F.count("*").alias("n_failures"),
            F.min("failed_at").alias("first_failure_at"),
        )
        .where(F.col("n_failures") >= min_failures)
    )
