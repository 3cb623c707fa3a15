"""A keyed merge-on-read table that a stream can update without a full rewrite per batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.operators.changes import latest
from clubstats.operators.ordered import lead_value, group_and_sort, lag_value
from clubstats.sources.stored import (
    FIRST_WRITE,
    LATER_WRITES,
    SORTED_PAGE_ROWS,
    StoredTable,
)

VERSION_COLUMN = "version"
DELETED_COLUMN = "deleted"

# How often to check whether the appended changes outnumber the base rows and need compaction.
BATCHES_PER_CHECK = 64

# Maximum number of key ranges pushed down to the scan for a batch.
MAX_KEY_RANGES = 256


def _exclude_gaps_sql(key: str, gaps: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate that excludes ``key`` values in the ascending ``gaps``, nested as a binary search."""
    if not gaps:
        return "true"
    middle = len(gaps) // 2
    gap_start, gap_end = gaps[middle]
    lower_sql = _exclude_gaps_sql(key, gaps[:middle])
    upper_sql = _exclude_gaps_sql(key, gaps[middle + 1 :])
    return f"({key} <= {gap_start}L AND {lower_sql} OR {key} >= {gap_end}L AND {upper_sql})"


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter that matches all values of the bigint ``key`` in ``df`` and skips the widest gaps between them.

    Keys are bucketed into page-sized blocks, because a gap narrower than a Parquet page allows no data skipping.
    """
    blocks = (
        df.where(F.isnotnull(key))
        .groupBy(F.expr(f"{key} div {SORTED_PAGE_ROWS}").alias("block"))
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
    )
    gap_size = F.col("low").cast("double") - F.col("before").cast("double")
    is_first_or_last = F.isnull("before") | F.isnull("after")
    boundaries = sorted(
        group_and_sort(blocks, [], ["block"])
        .with_running(before=lag_value("high"), after=lead_value("low"))
        .rows.orderBy(is_first_or_last.desc(), gap_size.desc())
        .select("low", "high", "before")
        .take(MAX_KEY_RANGES)
    )
    if not boundaries:
        return F.lit(False)
    gaps = [
        (block.before, block.low)
        for block in boundaries[1:]
        if block.low - block.before > SORTED_PAGE_ROWS
    ]
    return F.expr(
        f"{key} >= {boundaries[0].low}L AND {key} <= {boundaries[-1].high}L AND {_exclude_gaps_sql(key, gaps)}"
    )


class Ledger:
    """A merge-on-read table of base rows and appended changes. Reads return the highest ``version`` per key.

    A change has the table's columns, a ``version`` and a ``deleted`` flag. Deletes are kept as tombstones,
    so a late-arriving older change cannot restore a row. Each batch is a single atomic append.
    All files are sorted by key, so a batch scans little beyond its own keys.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._table = StoredTable(spark, path, sort_by=keys)
        self._keys = list(keys)

    def create_from(
        self, initial_df: DataFrame, version_type: str = "long"
    ) -> "Ledger":
        """Create the ledger from ``initial_df`` if it does not exist."""
        entries = initial_df.withColumns(
            {
                VERSION_COLUMN: F.lit(None).cast(version_type),
                DELETED_COLUMN: F.lit(False),
            }
        )
        self._table.create_from(entries.repartitionByRange(*self._keys))
        return self

    def read(
        self, among: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows with their version, which is null for rows from the initial load.

        To read a subset, pass a DataFrame of bigint keys as ``among``, or a predicate on the keys as ``where``.
        """
        return (
            self._entries(among, where)
            .where(~F.col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch of changes, periodically compacting if the appended rows outnumber the base rows."""
        table = self._table.append(changes.select(*self._table.schema.names), batch_id)
        compaction_check_due = (batch_id + 1) % BATCHES_PER_CHECK == 0
        if (
            compaction_check_due
            and table.read(LATER_WRITES).count() > table.read(FIRST_WRITE).count()
        ):
            table.replace(self._entries().repartitionByRange(*self._keys))

    def restate(
        self, stale_df: DataFrame, current_df: DataFrame, batch_id: int
    ) -> None:
        """Delete the rows in ``stale_df``, then upsert ``current_df``, which may have the same keys."""

        def with_change_metadata(
            df: DataFrame, version_offset: int, deleted: bool
        ) -> DataFrame:
            return df.withColumns(
                {
                    VERSION_COLUMN: F.lit(2 * batch_id + version_offset).cast("long"),
                    DELETED_COLUMN: F.lit(deleted),
                }
            )

        tombstones = with_change_metadata(stale_df.select(*self._keys), 0, True)
        upserts = with_change_metadata(current_df, 1, False)
        self.merge(upserts.unionByName(tombstones, allowMissingColumns=True), batch_id)

    def effects(self, changes: DataFrame) -> DataFrame:
        """Return the rows a merge would retract (``sign`` -1) and add (``sign`` +1). Expects one change per key."""
        row = F.struct(*self._table.schema.names)
        old = F.col("old")
        new = F.col("new")
        retraction = F.struct(old.alias("row"), F.lit(-1).alias("sign"))
        addition = F.struct(new.alias("row"), F.lit(1).alias("sign"))
        return (
            changes.select(*self._keys, row.alias("new"))
            .join(
                self._entries(among=changes).select(*self._keys, row.alias("old")),
                self._keys,
                "left",
            )
            .where(
                old[VERSION_COLUMN].isNull()
                | (new[VERSION_COLUMN] > old[VERSION_COLUMN])
            )
            .select(F.inline(F.array(retraction, addition)))
            .where(~F.col("row")[DELETED_COLUMN])
            .select("row.*", "sign")
        )

    def _entries(
        self, among: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the latest entry per key, including tombstones. The base is only joined, never aggregated."""

        def select_key_versions(entries: DataFrame) -> DataFrame:
            return entries.select(
                *(
                    F.col(name).alias(f"_{name}")
                    for name in (*self._keys, VERSION_COLUMN)
                )
            )

        base, appended = self._table.read(FIRST_WRITE), self._table.read(LATER_WRITES)
        if among is not None and self._table.n_writes() == 1 and base.isEmpty():
            # The first batch is often the whole backlog, so avoid sorting and joining its keys when the table is empty.
            return base.limit(0)
        if where is not None:
            base, appended = base.where(where), appended.where(where)
        if among is not None:
            key_filter = build_key_range_filter(among, self._keys[0])
            base, appended = (
                df.where(key_filter).join(among, self._keys, "left_semi")
                for df in (base, appended)
            )
        if self._table.n_writes() == 1:
            return base
        latest_changes = latest(appended, self._keys, [VERSION_COLUMN])
        version = F.col(VERSION_COLUMN)
        other_version = F.col(f"_{VERSION_COLUMN}")
        key_conditions = [F.col(key) == F.col(f"_{key}") for key in self._keys]
        unchanged = base.join(
            select_key_versions(latest_changes),
            [*key_conditions, version.isNull() | (version <= other_version)],
            "left_anti",
        )
        return unchanged.unionByName(
            latest_changes.join(
                select_key_versions(base),
                [*key_conditions, version < other_version],
                "left_anti",
            )
        )
