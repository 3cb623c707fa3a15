"""Change data capture (CDC) merges and snapshot diffs for keyed tables.

A change has the table's columns, a log position ``seq``, a timestamp ``ts`` and an ``op``: ``D`` deletes
the row, anything else upserts it. Changes are partially aggregated before the shuffle, so neither
frequently updated keys nor duplicate deliveries cause skew.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.operators.sieve import (
    PersistFn,
    build_key_bitmap,
    split_by_candidate_keys,
    split_by_bitmap,
)
from clubstats.plans.lineage import next_pass

INSERT, UPDATE, DELETE = "I", "U", "D"
LOG_ORDER = ("seq",)
TIME_ORDER = ("ts", "seq")

# Stored snapshots are first compared in chunks of keys that differ only in this many low-order bits.
CHUNK_BITS = 4
NULL_KEY_CHUNK = 2**62

MergeFn = Callable[[DataFrame, DataFrame, str, Sequence[str]], DataFrame]


def is_delete() -> Column:
    """Return whether a change deletes its row."""
    return F.col("op") == DELETE


def latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest row by ``order`` for each key."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order))
    return df.groupBy(*keys).agg(latest_row.alias("_winner")).select(*keys, "_winner.*")


def apply_changes(
    table: DataFrame, changes: DataFrame, key: str, order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Apply inserts, full-row updates and deletes to ``table``. The operation is idempotent."""
    projected = changes.select(*dict.fromkeys([*table.columns, *order, "op"]))
    upserts = latest(projected, [key], order).where(~is_delete())
    unchanged = table.join(changes.select(key).distinct(), key, "left_anti")
    return unchanged.unionByName(upserts.select(*table.columns))


def merge_into_stored(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    order: Sequence[str] = LOG_ORDER,
    merge: MergeFn = apply_changes,
    keep: PersistFn | None = None,
) -> DataFrame:
    """Apply ``merge`` to a table that is cheap to scan twice, prefiltering so that unaffected rows skip the shuffle.

    ``keep`` persists everything derived from the changes, so each use of the result is one scan without a shuffle.
    """
    bitmap = build_key_bitmap(changes, key, keep) if keep else None
    candidates, unchanged = (
        split_by_candidate_keys(table, changes, key, keep)
        if bitmap is None
        else split_by_bitmap(table, bitmap, key)
    )
    if bitmap is not None and merge is apply_changes:
        # Each of these rows is fully replaced or deleted, so none needs to be read.
        candidates = candidates.limit(0)
    merged = merge(candidates, changes, key, order)
    return (keep(merged) if keep else merged).unionByName(unchanged)


def state_at(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    cutoff: datetime,
    merge: MergeFn = apply_changes,
    keep: PersistFn | None = None,
) -> DataFrame:
    """Apply the changes made strictly before ``cutoff`` to the stored ``table``, in timestamp order."""
    return merge_into_stored(
        table, changes.where(F.col("ts") < cutoff), key, TIME_ORDER, merge, keep
    )


def apply_edits(
    table: DataFrame, edits: DataFrame, key: str, order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Apply partial updates to ``table``, where a null field means "unchanged".

    A delete clears the row's values, and a later edit recreates the row from nulls. So each field
    takes its last edit after the last delete, or the stored value if there was neither.
    """
    fields = [name for name in table.columns if name != key]
    editable = [name for name in fields if name in edits.columns]
    sort_key = F.struct(*order)

    def get_latest_edit(name: str) -> Column:
        edit = F.struct(sort_key.alias("place"), F.col(name).alias("value"))
        return F.max(F.when(~is_delete() & F.col(name).isNotNull(), edit)).alias(
            f"_set_{name}"
        )

    net_edits = edits.groupBy(key).agg(
        F.max(sort_key).alias("_last_edit"),
        F.max(F.when(is_delete(), sort_key)).alias("_last_delete"),
        *map(get_latest_edit, editable),
    )
    never_deleted = F.col("_last_delete").isNull()

    def resolve_field(name: str) -> Column:
        stored = F.when(never_deleted, F.col(name))
        if name not in editable:
            return stored.alias(name)
        edit = F.col(f"_set_{name}")
        edit_applies = never_deleted | (edit["place"] > F.col("_last_delete"))
        return F.coalesce(F.when(edit_applies, edit["value"]), stored).alias(name)

    return (
        table.join(net_edits, key, "full")
        .where(never_deleted | (F.col("_last_edit") > F.col("_last_delete")))
        .select(key, *map(resolve_field, fields))
    )


def change_kind(before: Column, after: Column) -> Column:
    """Return ``I``, ``U`` or ``D`` for two row images, each a struct or null; null if they are equal."""
    kind = (
        F.when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    return F.when(~before.eqNullSafe(after), kind)


def changed_columns(fields: Sequence[str]) -> Column:
    """Return the comma-separated ``fields`` that an update changed; null for other kinds of change."""
    changed = (
        F.when(~F.col("before")[name].eqNullSafe(F.col("after")[name]), name)
        for name in fields
    )
    return F.when(F.col("change_kind") == UPDATE, F.concat_ws(",", *changed))


def differences(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the rows that differ between two snapshots: ``key``, ``change_kind`` and both row images.

    The images ``before`` and ``after`` are structs of the non-key columns, null where the row is absent.
    """
    image = F.struct(*(name for name in before.columns if name != key))
    return (
        before.select(key, image.alias("before"))
        .join(after.select(key, image.alias("after")), key, "full")
        .withColumn("change_kind", change_kind(F.col("before"), F.col("after")))
        .where(F.col("change_kind").isNotNull())
    )


def stored_differences(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Compute ``differences`` for snapshots that have an integer key and are cheap to scan twice.

    Each task sums 64-bit row hashes per chunk of keys, and only chunks whose checksums differ are compared row by row.
    Row order doesn't affect the result, but the closer it is to key order, the fewer partial sums are shuffled.
    """
    columns = before.columns
    # The hash skips nulls, so by itself it would miss a value that moved to a null column.
    row_hash = F.xxhash64(*columns, *(F.when(F.isnull(name), name) for name in columns))
    chunk_id = F.coalesce(F.shiftright(key, CHUNK_BITS), F.lit(NULL_KEY_CHUNK))
    snapshots = [
        snapshot.withColumn("_stretch", chunk_id) for snapshot in (before, after)
    ]
    before_hashes, after_hashes = [
        snapshot.select("_stretch", row_hash.alias("digest"), F.lit(sign).alias("sign"))
        for snapshot, sign in zip(snapshots, (-1, 1))
    ]
    high_diff, low_diff = (
        F.sum(F.col("sign") * F.shiftright(F.shiftleft("digest", shift), 32))
        for shift in (0, 32)
    )
    candidate_chunks = next_pass(
        before_hashes.union(after_hashes)
        .groupBy("_stretch")
        .agg(((high_diff != 0) | (low_diff != 0)).alias("differs"))
        .where(F.col("differs") | (F.col("_stretch") == NULL_KEY_CHUNK))
        .select("_stretch")
    )
    bitmap = build_key_bitmap(candidate_chunks, "_stretch", next_pass)

    def filter_candidates(snapshot: DataFrame) -> DataFrame:
        candidates, _ = (
            split_by_candidate_keys(snapshot, candidate_chunks, "_stretch")
            if bitmap is None
            else split_by_bitmap(snapshot, bitmap, "_stretch")
        )
        return candidates.drop("_stretch")

    return differences(*map(filter_candidates, snapshots), key)


def compute_net_changes(
    table: DataFrame,
    latest_changes: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the net effect of each change on ``table``, in the same format as ``differences``.

    This looks up the changed keys instead of diffing two full snapshots. The changes' ``carry`` columns are kept.
    """
    image = F.struct(*(name for name in table.columns if name not in keys))
    return (
        latest_changes.select(*keys, *carry, F.when(~is_delete(), image).alias("after"))
        .join(table.select(*keys, image.alias("before")), list(keys), "left")
        .withColumn("change_kind", change_kind(F.col("before"), F.col("after")))
        .where(F.col("change_kind").isNotNull())
    )
