"""Streaming monitors for the audit feed.

The detectors store only the columns they need from past events. Each batch triggers a recompute
of just its accounts or hosts around its time range, using the same functions as the batch jobs.
A late event can therefore create, merge or retract a finding. Findings are keyed and sorted by
time first, so a batch reads only those around its own time range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clubstats.audit import logins, rules, writes
from clubstats.model import AUDIT_EVENTS
from clubstats.operators.skew import lookup
from clubstats.plans.lineage import materialize
from clubstats.sources.stored import StoredTable, build_range_filter
from clubstats.streaming.ledger import VERSION_COLUMN, Ledger
from clubstats.streaming.live import MicroBatchTable, LiveTable

LOGIN_COLUMNS = ("event_id", "ts", "principal_id", "client_host", "action", "succeeded")
ZERO_DURATION = timedelta()


def _spans(
    events: DataFrame,
    key: str,
    before: timedelta = ZERO_DURATION,
    after: timedelta = ZERO_DURATION,
) -> DataFrame:
    """Return each key's event time span as ``_from`` and ``_to``, padded by ``before`` and ``after``."""
    return events.groupBy(key).agg(
        (F.min("ts") - before).alias("_from"), (F.max("ts") + after).alias("_to")
    )


def _filter_overlapping_spans(
    df: DataFrame, spans: DataFrame, start_col: str = "ts", end_col: str = "ts"
) -> DataFrame:
    """Return the rows that overlap the time span for their key."""
    overlaps = (F.col(end_col) >= F.col("_from")) & (F.col(start_col) <= F.col("_to"))
    return (
        lookup(df, spans, spans.columns[:1], "inner")
        .where(overlaps)
        .select(*df.columns)
    )


def _build_time_range_filter(
    spans: DataFrame, start_col: str = "ts", end_col: str = "ts"
) -> Column:
    """Build a scan filter that skips data outside the overall time range of ``spans``."""
    return build_range_filter(
        spans.select(F.explode(F.array("_from", "_to")).alias("ts")),
        "ts",
        start_col,
        end_col,
    )


def _read_distinct_events(history: StoredTable, spans: DataFrame) -> DataFrame:
    """Read and deduplicate the stored events within ``spans``."""
    return materialize(
        _filter_overlapping_spans(
            history.read().where(_build_time_range_filter(spans)), spans
        ).distinct()
    )


class AuditMonitor(MicroBatchTable):
    """An audit trail that stores each critical event exactly once, despite late or duplicate delivery."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._trail = StoredTable(spark, f"{root}/trail")

    def relevant(self, events: DataFrame) -> DataFrame:
        return events.where(rules.is_critical()).select(
            "event_id", *rules.TRAIL_COLUMNS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        rules.append_to_audit_trail(self._trail, batch_df)

    def read(self) -> DataFrame:
        return (
            self._trail.read()
            if self._trail.exists()
            else rules.audit_trail(self._no_rows(AUDIT_EVENTS.schema))
        )


class FailedLoginCounts(LiveTable):
    """Failed logins per account and window. A window is appended once, when the watermark passes it."""

    SCHEMA = "window_start timestamp, principal_id long, window_end timestamp, n_failures long"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window: str = "1 hour",
        lateness: str = "10 minutes",
    ):
        super().__init__(spark, root)
        self._window = window
        self._lateness = lateness
        self._path = f"{root}/counts"

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        counts = logins.count_failed_logins(events, self._window, self._lateness)
        return (
            counts.writeStream.format("parquet")
            .outputMode("append")
            .option("path", self._path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self._path)


class FailedLoginBursts(MicroBatchTable):
    """Bursts of failed logins per host. Bursts below the threshold are stored too, as late events may extend them."""

    SCHEMA = (
        "client_host string, first_at timestamp, last_at timestamp, "
        "n_failures long, n_principals long, n_unknown long"
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._failures = StoredTable(spark, f"{root}/failures", sort_by=["ts"])
        self._bursts = Ledger(
            spark, f"{root}/bursts", ["last_at", "first_at", "client_host"]
        )
        self._bursts.create_from(self._no_rows(self.SCHEMA))

    def relevant(self, events: DataFrame) -> DataFrame:
        return events.where(rules.is_failed_login()).select(*LOGIN_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_failures = materialize(logins.filter_failures_with_host(batch_df))
        self._failures.append(new_failures, batch_id)
        search_spans = _spans(
            new_failures, "client_host", logins.BURST_GAP, logins.BURST_GAP
        )
        candidate_bursts = self._bursts.read(
            where=_build_time_range_filter(search_spans, "first_at", "last_at")
        )
        affected_bursts = materialize(
            _filter_overlapping_spans(
                candidate_bursts, search_spans, "first_at", "last_at"
            )
        )
        burst_bounds = affected_bursts.select(
            "client_host", F.explode(F.array("first_at", "last_at")).alias("ts")
        )
        affected_spans = _spans(
            new_failures.select("client_host", "ts").unionByName(burst_bounds),
            "client_host",
        )
        self._bursts.restate(
            affected_bursts,
            logins.bursts(_read_distinct_events(self._failures, affected_spans)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return (
            self._bursts.read()
            .where(F.col("n_failures") >= logins.MIN_SUSPICIOUS_FAILURES)
            .drop(VERSION_COLUMN)
        )


class LoginAlerts(MicroBatchTable):
    """Successful logins that closely follow repeated failures for the same account."""

    SCHEMA = (
        "event_id long, ts timestamp, principal_id long, client_host string, "
        "n_failures long, first_failure_at timestamp"
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._logins = StoredTable(spark, f"{root}/logins", sort_by=["ts"])
        self._alerts = Ledger(spark, f"{root}/alerts", ["ts", "event_id"]).create_from(
            self._no_rows(self.SCHEMA)
        )

    def relevant(self, events: DataFrame) -> DataFrame:
        return events.where(rules.is_login()).select(*LOGIN_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_logins = materialize(logins.filter_logins_with_account(batch_df))
        self._logins.append(new_logins, batch_id)
        # A login affects successful logins up to one window later, and each of those needs one window of lookback.
        affected_spans = _spans(
            new_logins, "principal_id", after=logins.BRUTE_FORCE_WINDOW
        )
        login_history = _read_distinct_events(
            self._logins,
            _spans(
                new_logins,
                "principal_id",
                logins.BRUTE_FORCE_WINDOW,
                logins.BRUTE_FORCE_WINDOW,
            ),
        )
        alerts = _filter_overlapping_spans(
            logins.find_successes_after_failures(login_history), affected_spans
        )
        self._alerts.restate(
            _filter_overlapping_spans(
                self._alerts.read(where=_build_time_range_filter(affected_spans)),
                affected_spans,
            ),
            alerts,
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop(VERSION_COLUMN)


class UnauditedChanges(MicroBatchTable):
    """Staff changes to payments without an audit event. A finding is retracted if its event arrives later."""

    SCHEMA = "seq long, ts timestamp, row_id long, op string, principal_id long, amount decimal(18,2)"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._acts = StoredTable(spark, f"{root}/audited_acts", sort_by=["ts"])
        self._findings = Ledger(spark, f"{root}/findings", ["ts", "seq"]).create_from(
            self._no_rows(self.SCHEMA)
        )

    def relevant(self, change_log: DataFrame, events: DataFrame) -> DataFrame:
        staff_changes = change_log.where(F.isnotnull("principal_id")).select(
            "seq", "ts", *writes.AUDIT_JOIN_KEYS, "op", "amount"
        )
        return staff_changes.unionByName(
            writes.audited_acts(events), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(batch_df.distinct())
        changes = deduped_df.where(F.isnotnull("seq"))
        audit_events = deduped_df.where(F.isnull("seq")).select(
            *writes.AUDIT_JOIN_KEYS, "ts"
        )
        self._acts.append(audit_events, batch_id)
        tolerance = timedelta(microseconds=writes.MATCH_TOLERANCE_MICROS)
        time_bounds = deduped_df.select(
            F.explode(F.array(F.col("ts") - tolerance, F.col("ts") + tolerance)).alias(
                "ts"
            )
        )
        time_filter = build_range_filter(time_bounds, "ts")
        unaudited = writes.filter_by_audit_match(
            changes, self._acts.read().where(time_filter), "left_anti"
        )
        self._findings.restate(
            writes.filter_by_audit_match(
                self._findings.read(where=time_filter), audit_events
            ),
            unaudited,
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._findings.read().drop(VERSION_COLUMN)
