"""Parallel greedy admission of items to capacity-limited slots, in priority order.

An item claims some slots, and is admitted if all of them have capacity left after the earlier items.
A rejection frees capacity for later items, so decisions form dependency chains. Two exact steps
are repeated until no items are pending:

1. Admit every item that would fit even if all pending items before it were admitted. This is
   fully parallel, and repeats for as long as it halves the pending claims.
2. Otherwise, split the rest into connected components of items that compete for slots. The first
   items of each component are processed sequentially in one task, which resolves long chains. If a
   component is too large for a task, its later items are deferred to the next iteration.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubstats.operators.graphs import connected_components
from clubstats.operators.ordered import (
    group_and_sort,
    forward_fill,
    position,
    lag_value,
    total,
)
from clubstats.operators.skew import lookup, get_max_group_rows, get_shuffle_partitions
from clubstats.plans.actions import pickle_by_value
from clubstats.plans.lineage import next_pass

ADMISSION_ORDER = ("priority", "item")
ITEMS_PER_BATCH = 10_000


def find_rejected_items(claims: DataFrame, slot: Sequence[str]) -> DataFrame:
    """Return the items that are not admitted, in the column ``item``.

    ``claims`` has one row per ``item`` (a bigint) and slot. The ``slot`` columns identify the slot and
    ``room`` is its capacity. Items are processed by ascending ``priority``, then ``item``. A ``whole`` claim
    uses one unit of capacity. Partial claims are only allowed on slots of capacity 1, and share that unit.
    """
    pending = claims
    rejected = []
    admit_fn = _find_uncontested_items
    n_previous = None
    while n_previous != 0:
        remaining = next_pass(_after_admitting(pending, admit_fn(pending, slot), slot))
        rejected.append(remaining.where("is_refused").select("item"))
        pending = remaining.where(~F.col("is_refused")).drop("is_refused")
        n_pending = pending.count()
        is_stalled = (
            admit_fn is _find_uncontested_items
            and n_previous is not None
            and 2 * n_pending > n_previous
        )
        admit_fn = _admit_first_batch if is_stalled else _find_uncontested_items
        n_previous = n_pending
    return reduce(DataFrame.unionByName, rejected).distinct()


def find_first_conflicts(
    claims: DataFrame, slot: Sequence[str], rejected: DataFrame
) -> DataFrame:
    """Return each rejected ``item`` with the first conflicting admitted item in its slots, as the struct ``rival``."""
    sort_key = F.struct(*ADMISSION_ORDER)
    is_whole = F.col("whole")
    first_admitted = (
        claims.join(rejected, "item", "left_anti")
        .groupBy(*slot)
        .agg(
            F.min(sort_key).alias("first"),
            F.min(F.when(is_whole, sort_key)).alias("first_whole"),
        )
    )
    return (
        lookup(
            claims.join(rejected, "item", "left_semi"), first_admitted, slot, "inner"
        )
        .groupBy("item")
        .agg(
            F.min(
                F.when(is_whole, F.col("first")).otherwise(F.col("first_whole"))
            ).alias("rival")
        )
    )


def _find_uncontested_items(claims: DataFrame, slot: Sequence[str]) -> DataFrame:
    """Return the items that fit in all their slots regardless of which other items are admitted."""
    required_capacity = F.col("n_whole") + (F.col("n_claims") > F.col("n_whole")).cast(
        "int"
    )
    return (
        group_and_sort(claims, slot, ADMISSION_ORDER)
        .with_running(n_claims=position(), n_whole=total(F.col("whole").cast("int")))
        .rows.groupBy("item")
        .agg(F.bool_and(required_capacity <= F.col("room")).alias("fits"))
        .where("fits")
        .select("item")
    )


def _with_conflict_components(claims: DataFrame, slot: Sequence[str]) -> DataFrame:
    """Add each claim's component ID as ``tangle``: the lowest item reachable through contested slots."""
    contested = claims.where("whole").groupBy(*slot).agg(F.min("item").alias("lowest"))
    roots = connected_components(
        lookup(claims, contested, slot, "inner").select("item", "lowest")
    )
    return claims.join(roots.toDF("item", "tangle"), "item", "left").withColumn(
        "tangle", F.coalesce("tangle", "item")
    )


def _admit_first_batch(claims: DataFrame, slot: Sequence[str]) -> DataFrame:
    """Return the admitted items among those whose claims start in the first task-sized batch of their component."""
    spark = claims.sparkSession
    is_first_claim = ~F.col("item").eqNullSafe(F.col("item_before"))
    return (
        group_and_sort(
            _with_conflict_components(claims, slot),
            ["tangle"],
            [*ADMISSION_ORDER, *slot],
        )
        .with_running(place=position(), item_before=lag_value("item"))
        .with_running(item_place=forward_fill(F.when(is_first_claim, F.col("place"))))
        .rows.where(F.col("item_place") <= get_max_group_rows(spark))
        .repartition(get_shuffle_partitions(spark), "tangle")
        .sortWithinPartitions("tangle", *ADMISSION_ORDER)
        .select("tangle", "item", "room", "whole", *slot)
        .mapInArrow(pickle_by_value(_admit_in_order), "item long")
    )


def _admit_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of admitted items from sorted claims with columns ``(tangle, item, room, whole, *slot)``."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    admitted = (
        item
        for _, component in groupby(rows, key=itemgetter(0))
        for item in _admit_component(component)
    )
    while chunk := list(islice(admitted, ITEMS_PER_BATCH)):
        yield pa.record_batch({"item": chunk})


def _admit_component(component: Iterator[tuple]) -> Iterator[int]:
    used = Counter()
    for item, rows in groupby(component, key=itemgetter(1)):
        capacities = {
            (is_whole, *slot): capacity for _, _, capacity, is_whole, *slot in rows
        }
        if all(
            used[True, *slot] + is_whole * used[False, *slot] < capacity
            for (is_whole, *slot), capacity in capacities.items()
        ):
            used.update(capacities.keys())
            yield item


def _after_admitting(
    claims: DataFrame, admitted: DataFrame, slot: Sequence[str]
) -> DataFrame:
    """Return the other items' claims with their remaining capacity. ``is_refused`` flags items that no longer fit."""
    flagged = claims.join(admitted.withColumn("admitted", F.lit(True)), "item", "left")
    is_admitted = F.isnotnull("admitted")
    is_whole = F.col("whole")
    slot_usage = flagged.groupBy(*slot).agg(
        F.count_if(is_admitted).alias("n_any"),
        F.count_if(is_admitted & is_whole).alias("n_whole"),
    )
    return (
        lookup(flagged.where(~is_admitted), slot_usage, slot)
        .withColumn(
            "room",
            F.col("room")
            - F.when(is_whole, F.col("n_any")).otherwise(F.col("n_whole")),
        )
        .select(
            *claims.columns,
            (F.min("room").over(Window.partitionBy("item")) <= 0).alias("is_refused"),
        )
    )
