"""Skew-tolerant running aggregates over ordered groups of any size.

A window sends each group to one task, which fails when one session, member or login holds a third
of a table. Here a hot group is split into consecutive slices. The window runs within each slice, and
a one-row summary per slice carries the aggregate across slice boundaries. Other groups are one slice,
and without hot groups the plan is a plain window::

    group_and_sort(payments, ["member_id"], ["paid_on", "payment_id"]).with_running(
        line_no=position(), paid_to_date=total("amount"), previous_day=lag_value("paid_on")
    ).rows
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clubstats.functions.numbers import null_to_zero
from clubstats.operators.skew import (
    HotKeys,
    find_hot_keys,
    lookup,
    get_max_group_rows,
    get_shuffle_partitions,
)
from clubstats.plans.lineage import next_pass

SLICE_COLUMN = "_slice"
UNSLICED = -1

# Slices are hash-partitioned, so several small ones per task balance the load.
SLICES_PER_TASK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how a running aggregate is computed across slices.

    ``within`` computes it inside a slice, from the slice's ascending and descending windows.
    ``summary`` aggregates a whole slice, given the rows' sort key. ``fold`` aggregates the summaries
    of the earlier slices, or of the later ones if ``backward``. ``merge`` combines the value inside
    the slice with that fold.
    """

    within: Callable[[WindowSpec, WindowSpec], Column]
    summary: Callable[[Column], Column]
    fold: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    backward: bool = False


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def total(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum of ``value`` including the current row, treating null as 0."""
    return RunningAggregate(
        within=lambda asc, _: F.sum(null_to_zero(value)).over(_cumulative_frame(asc)),
        summary=lambda _: F.sum(value),
        fold=F.sum,
        merge=lambda local, carry: local + null_to_zero(carry),
    )


def position() -> RunningAggregate:
    """Return the 1-based row number within the group, as a bigint."""
    return total(F.lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum ``value`` over all preceding rows."""
    return RunningAggregate(
        within=lambda asc, _: F.max(value).over(_preceding_frame(asc)),
        summary=lambda _: F.max(value),
        fold=F.max,
        merge=F.greatest,
    )


def _nearest_non_null(value: Column, backward: bool) -> RunningAggregate:
    agg_fn = F.min_by if backward else F.max_by
    return RunningAggregate(
        within=lambda asc, desc: F.last(value, ignorenulls=True).over(
            _cumulative_frame(desc if backward else asc)
        ),
        summary=lambda sort_key: agg_fn(value, F.when(value.isNotNull(), sort_key)),
        fold=lambda summaries: F.last(summaries, ignorenulls=True),
        merge=F.coalesce,
        backward=backward,
    )


def forward_fill(value: Column | str) -> RunningAggregate:
    """Return the nearest non-null ``value`` at or before the current row."""
    return _nearest_non_null(_to_column(value), backward=False)


def backward_fill(value: Column | str) -> RunningAggregate:
    """Return the nearest non-null ``value`` at or after the current row."""
    return _nearest_non_null(_to_column(value), backward=True)


def _adjacent_value(value: Column | str, backward: bool) -> RunningAggregate:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this slice.
    wrapped = F.struct(_to_column(value).alias("value"))
    return replace(
        _nearest_non_null(wrapped, backward),
        within=lambda asc, _: (F.lead if backward else F.lag)(wrapped).over(asc),
        merge=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def lag_value(value: Column | str) -> RunningAggregate:
    """Return ``value`` from the previous row; null on the group's first row."""
    return _adjacent_value(value, backward=False)


def lead_value(value: Column | str) -> RunningAggregate:
    """Return ``value`` from the next row; null on the group's last row."""
    return _adjacent_value(value, backward=True)


def _window(keys: Sequence[str], order: Sequence[Column], backward: bool) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(column.desc() if backward else column for column in order)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in sorted groups, as returned by ``group_and_sort``. Chained passes share one shuffle."""

    sliced_rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]
    has_cuts: bool

    @property
    def rows(self) -> DataFrame:
        """The rows, with the running aggregates added so far."""
        return self.sliced_rows.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows for the next pass."""
        return replace(self, sliced_rows=self.sliced_rows.where(condition))

    def with_running(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add a column for each running aggregate. A later pass may use the columns of an earlier one."""
        df, partition_cols = self.sliced_rows, self.keys
        carry_cols = {name: f"_carried_{name}" for name in aggregates}
        if self.has_cuts:
            partition_cols = [*self.keys, SLICE_COLUMN]
            carry_df = self._carried_into_slices(
                {carry_cols[name]: aggregates[name] for name in aggregates}
            )
            # Safe to broadcast: at most one row per hot key and per slice boundary, and both counts are capped.
            df = lookup(df, F.broadcast(carry_df), partition_cols)
        asc = _window(partition_cols, self.order, backward=False)
        desc = _window(partition_cols, self.order, backward=True)
        columns = {
            name: agg.merge(
                agg.within(asc, desc),
                F.col(carry_cols[name]) if self.has_cuts else F.lit(None),
            )
            for name, agg in aggregates.items()
        }
        return replace(
            self, sliced_rows=df.withColumns(columns).drop(*carry_cols.values())
        )

    def _carried_into_slices(
        self, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        def build_carry_window(agg: RunningAggregate) -> WindowSpec:
            return _preceding_frame(
                _window(self.keys, [F.col(SLICE_COLUMN)], agg.backward)
            )

        sort_key = F.struct(*self.order)
        return (
            self.sliced_rows.where(F.col(SLICE_COLUMN) > UNSLICED)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *(agg.summary(sort_key).alias(name) for name, agg in aggregates.items())
            )
            .withColumns(
                {
                    name: agg.fold(name).over(build_carry_window(agg))
                    for name, agg in aggregates.items()
                }
            )
        )


def group_and_sort(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> OrderedGroups:
    """Group ``df`` by ``keys`` and sort each group by ``order``, ascending with nulls first.

    ``order`` must be unique within each group. Without keys, the whole DataFrame is one group.
    This scans the rows for hot keys. If there are any, a second scan materializes each row with its slice.
    """
    order = [_to_column(column) for column in order]
    hot_keys = find_hot_keys(df, keys, order)
    if hot_keys is None:
        return OrderedGroups(df, keys, order, has_cuts=False)
    return OrderedGroups(
        _slice_hot_groups(df, keys, order, hot_keys), keys, order, has_cuts=True
    )


def _compute_slice_boundaries(
    keys: Sequence[str], hot_keys: HotKeys, n_slices: int
) -> DataFrame:
    """Return each hot key's ascending slice boundaries as ``_cuts``: up to ``n_slices`` in total, plus one per key."""
    ranges = hot_keys.sample.repartitionByRange(n_slices, *keys, "identity")
    slice_starts = ranges.groupBy(*keys, F.spark_partition_id()).agg(
        F.min("identity").alias("start")
    )
    return slice_starts.groupBy(*keys).agg(
        F.sort_array(F.collect_list("start")).alias("_cuts")
    )


def _slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], hot_keys: HotKeys
) -> DataFrame:
    spark = df.sparkSession
    n_slices = SLICES_PER_TASK * min(
        math.ceil(hot_keys.n_rows / get_max_group_rows(spark)),
        get_shuffle_partitions(spark),
    )
    boundaries = _compute_slice_boundaries(keys, hot_keys, n_slices)
    df = (
        lookup(df, F.broadcast(boundaries), keys)
        if keys
        else df.withColumn("_cuts", boundaries.scalar())
    )

    # Unroll the binary search so that it runs in generated code.
    df = df.withColumns(
        {
            "_sort_key": F.struct(*order),
            SLICE_COLUMN: F.when(F.isnull("_cuts"), UNSLICED).otherwise(0),
        }
    )
    for bit in reversed(range(n_slices.bit_length())):
        candidate = F.col(SLICE_COLUMN) + (1 << bit)
        reaches_boundary = F.get("_cuts", candidate) <= F.col("_sort_key")
        df = df.withColumn(
            SLICE_COLUMN,
            F.when(reaches_boundary, candidate).otherwise(F.col(SLICE_COLUMN)),
        )
    # Later reads and retried tasks must see the same boundaries. Sorting lets the summaries skip unsliced rows.
    return next_pass(df.drop("_cuts", "_sort_key").sortWithinPartitions(SLICE_COLUMN))
