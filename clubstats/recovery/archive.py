"""Long-term transaction log archive, partitioned by hourly cutoff."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.recovery.policy import DEFAULT_POLICY, BackupPolicy, as_utc
from clubstats.sources.stored import StoredTable

CUTOFF_COLUMN = "cut"


def _format_partition_value(cutoff: Column) -> Column:
    return F.date_format(cutoff, "yyyy-MM-dd'T'HH")


class LogArchive:
    """Archive with one partition per cutoff. Changes are partitioned by event time, however late they arrive."""

    def __init__(
        self, spark: SparkSession, path: str, policy: BackupPolicy = DEFAULT_POLICY
    ):
        self._table = StoredTable(spark, path, partition_by=CUTOFF_COLUMN)
        self._policy = policy

    def add(self, change_log: DataFrame) -> "LogArchive":
        """Deduplicate the changes and append those not yet archived."""
        changes = change_log.drop("logged_at").distinct()
        cutoff = self._policy.log_cut("ts")
        archive_rows = changes.select(
            "seq",
            cutoff.alias("cut_at"),
            *changes.columns[1:],
            _format_partition_value(cutoff).alias(CUTOFF_COLUMN)
        )
        self._table.append_new(archive_rows, "seq", near=CUTOFF_COLUMN)
        return self

    def read(self, cutoff: datetime | None = None) -> DataFrame:
        """Read all archived changes, or prune to a single partition if ``cutoff`` is given."""
        changes = self._table.read()
        if cutoff is not None:
            changes = changes.where(
                F.col(CUTOFF_COLUMN) == _format_partition_value(F.lit(as_utc(cutoff)))
            )
        return changes.drop(CUTOFF_COLUMN)
