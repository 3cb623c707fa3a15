"""Overlaps among half-open time intervals ``[starts_at, ends_at)``.

All operators use a sweep line over sorted endpoints. Only intervals that overlap are paired, so
the work scales with the output size, regardless of interval lengths and group sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.operators.ordered import (
    OrderedGroups,
    lead_value,
    max_before,
    group_and_sort,
    lag_value,
    total,
)
from clubstats.operators.skew import explode_range
from clubstats.plans.lineage import materialize


def is_valid_interval() -> Column:
    """Return whether both endpoints are non-null and the start is before the end."""
    return F.col("starts_at") < F.col("ends_at")


def _explode_endpoints(intervals: DataFrame) -> DataFrame:
    start = F.struct(F.col("starts_at").alias("_at"), F.lit(1).alias("_step"))
    end = F.struct(F.col("ends_at").alias("_at"), F.lit(-1).alias("_step"))
    return (
        intervals.where(is_valid_interval())
        .select("*", F.inline(F.array(start, end)))
        .drop("starts_at", "ends_at")
    )


def _filter_overlapping(
    intervals: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Keep the intervals that overlap another in their group, usually a small fraction of the input."""
    return (
        group_and_sort(
            intervals.where(is_valid_interval()), keys, ["starts_at", row_id]
        )
        .with_running(_reach=max_before("ends_at"), _next_start=lead_value("starts_at"))
        .rows.where(
            (F.col("starts_at") < F.col("_reach"))
            | (F.col("_next_start") < F.col("ends_at"))
        )
        .select(*intervals.columns)
    )


def _sweep(intervals: DataFrame, keys: Sequence[str], row_id: str) -> OrderedGroups:
    overlapping = materialize(_filter_overlapping(intervals, keys, row_id))
    # Ends sort before starts at the same instant, so back-to-back intervals don't overlap.
    return group_and_sort(
        _explode_endpoints(overlapping), keys, ["_at", "_step", row_id]
    )


def overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Return each overlapping pair within a group: keys, ``id_a`` < ``id_b``, ``overlap_from``, ``overlap_to``.

    Intervals are numbered in start order. Each one then pairs with exactly the numbers assigned
    between its own start and end, which are fetched by an equi-join.
    """
    is_start = F.col("_step") == 1
    numbered = (
        _sweep(intervals.select(*keys, row_id, "starts_at", "ends_at"), keys, row_id)
        .with_running(_started=total(is_start.cast("int")), _open=total("_step"))
        .rows.groupBy(*keys, row_id)
        .agg(
            F.min("_at").alias("starts_at"),
            F.max("_at").alias("ends_at"),
            F.min("_started").alias("_number"),
            F.max("_started").alias("_reach"),
            F.bool_or(is_start & (F.col("_open") > 1)).alias("_joins_another"),
        )
    )
    earlier = explode_range(
        numbered, F.col("_number") + 1, F.col("_reach"), "_partner"
    ).select(
        *keys,
        F.col("_partner").alias("_number"),
        F.col(row_id).alias("_id"),
        F.col("ends_at").alias("_end"),
    )
    # Every number has a matching interval. The outer join only prevents Spark from broadcasting the
    # exploded side, whose size it cannot estimate.
    return earlier.join(
        numbered.where("_joins_another"), [*keys, "_number"], "left"
    ).select(
        *keys,
        F.least("_id", row_id).alias("id_a"),
        F.greatest("_id", row_id).alias("id_b"),
        F.col("starts_at").alias("overlap_from"),
        F.least("_end", "ends_at").alias("overlap_to"),
    )


def _with_peak_ranges(
    intervals: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Return the overlapping intervals, each with the range of peaks ``[_first, _end)`` that it spans.

    A peak is a start followed by an end in the sweep, with two or more intervals open.
    Peaks are numbered from 0 per group, and two intervals overlap if and only if they share one.
    """
    is_peak = (
        (F.col("_step") == -1) & (F.col("_step_before") == 1) & (F.col("_open") > 0)
    )
    return (
        _sweep(intervals, keys, row_id)
        .with_running(_open=total("_step"), _step_before=lag_value("_step"))
        .with_running(_peaks=total(is_peak.cast("int")))
        .rows.groupBy(
            *(
                name
                for name in intervals.columns
                if name not in ("starts_at", "ends_at")
            )
        )
        .agg(F.min("_peaks").alias("_first"), F.max("_peaks").alias("_end"))
    )


def crowded_blocks(intervals: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Explode each overlapping interval into one row per segment tree ``block``, keeping its non-endpoint columns.

    Blocks are numbered from 1 per group and span a power-of-two number of peaks. An interval is decomposed
    into blocks that it fully covers (``whole``), and has a partial claim on every other block containing its
    first peak. Two intervals overlap if and only if they share a block that one of them fully covers. So an
    interval has a logarithmic number of rows, however many others it overlaps.
    """
    peak_ranges = materialize(_with_peak_ranges(intervals, keys, row_id))
    n_levels = (
        peak_ranges.agg(F.max(F.col("_end") - F.col("_first"))).first()[0] or 1
    ).bit_length()
    first = F.col("_first")
    end = F.col("_end")
    width = F.col("_width")
    start_block, low, high = (
        F.call_function("div", peak, width) for peak in (first, first + width - 1, end)
    )
    # Emit a fully covered block unless it merges with its sibling into a larger one.
    full_blocks = [
        F.when((low < high) & (low % 2 == 1), low),
        F.when((low < high) & (high % 2 == 1), high - 1),
    ]
    partial_block = F.when(
        ~start_block.eqNullSafe(full_blocks[0])
        & ~start_block.eqNullSafe(full_blocks[1]),
        start_block,
    )
    return (
        peak_ranges.withColumn(
            "_width", F.explode(F.lit([1 << level for level in range(n_levels)]))
        )
        .select(
            "*",
            F.posexplode(F.array(*full_blocks, partial_block)).alias("_kind", "_index"),
        )
        .where(F.isnotnull("_index"))
        .withColumns(
            {
                "block": (2 * F.col("_index") + 1) * width,
                "whole": F.col("_kind") < len(full_blocks),
            }
        )
        .drop("_first", "_end", "_width", "_kind", "_index")
    )


def compute_coverage(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_intervals``, ``total_micros``, ``covered_micros`` and peak concurrency ``max_open`` per group."""
    deltas = (
        _explode_endpoints(intervals)
        .groupBy(*keys, "_at")
        .agg(
            F.sum("_step").alias("_net"),
            F.count_if(F.col("_step") == 1).alias("_starts"),
        )
    )
    duration_micros = F.unix_micros("_until") - F.unix_micros("_at")
    return (
        group_and_sort(deltas, keys, ["_at"])
        .with_running(_open=total("_net"), _until=lead_value("_at"))
        .rows.groupBy(*keys)
        .agg(
            F.sum("_starts").alias("n_intervals"),
            F.sum(duration_micros.cast("decimal(20,0)") * F.col("_open")).alias(
                "total_micros"
            ),
            F.sum(F.when(F.col("_open") > 0, duration_micros)).alias("covered_micros"),
            F.max("_open").alias("max_open"),
        )
    )
