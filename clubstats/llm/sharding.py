"""Size-balanced sharding using a fixed number of virtual hash slots.

Each document's text is hashed to a slot, so identical texts share a shard. A small versioned map assigns slots
to shards. Rebalancing or changing the shard count updates that map while reassigning few slots.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubstats.llm.corpus import (
    null_to_empty,
    row_hash,
    make_temp_column_names,
    materialize,
    text_id,
    with_running_totals,
)
from clubstats.sources.folders import Manifest
from clubstats.sources.stored import StoredTable

N_SLOTS = 4096

# Approximate total number of row-numbering buckets (lanes), so that no single task has to number a whole shard.
N_LANES = 16_384


@dataclass(frozen=True)
class ShardMap:
    """A slot-to-shard mapping, versioned by ``number``.

    ``scattered`` lists the hot texts, whose duplicates would fill over half a shard. Their rows are assigned
    to slots by row hash instead. There are fewer than ``2 * n_shards`` hot texts.
    """

    number: int
    n_shards: int
    owners: Sequence[int]
    scattered: Sequence[int]


def document_bytes() -> Column:
    """Return a document's size in a shard: the UTF-8 length of its text plus one separator byte."""
    return F.octet_length(null_to_empty()).cast("long") + 1


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _slot_expr(
    text_key: Column, row_key: Column, hot_text_ids: Sequence[int], n_slots: int
) -> Column:
    return F.pmod(
        F.when(text_key.isin(*hot_text_ids), row_key).otherwise(text_key),
        F.lit(n_slots),
    ).cast("int")


def _shard_expr(text_key: Column, row_key: Column, shard_map: ShardMap) -> Column:
    return F.get(
        _array_literal(shard_map.owners, "int"),
        _slot_expr(text_key, row_key, shard_map.scattered, len(shard_map.owners)),
    )


def rebalance_slots(
    owners: Sequence[int | None], slot_bytes: Sequence[int], n_shards: int
) -> list[int]:
    """Balance shard sizes while reassigning few slots.

    Shards above the mean size release the largest slots that fit within their excess. Released slots and slots
    without a valid owner go to the least-loaded shard, largest first. Empty slots are assigned round-robin.
    """
    owners = [
        owner if slot_bytes[slot] else slot % n_shards
        for slot, owner in enumerate(owners)
    ]
    loads = dict.fromkeys(range(n_shards), 0)
    mean_load = sum(slot_bytes) / n_shards
    for owner, n_bytes in zip(owners, slot_bytes, strict=True):
        if owner in loads:
            loads[owner] += n_bytes
    unassigned_slots = []
    for slot in sorted(
        filter(slot_bytes.__getitem__, range(len(owners))),
        key=lambda slot: -slot_bytes[slot],
    ):
        if owners[slot] not in loads:
            unassigned_slots.append(slot)
        elif loads[owners[slot]] - slot_bytes[slot] >= mean_load:
            loads[owners[slot]] -= slot_bytes[slot]
            unassigned_slots.append(slot)
    load_heap = sorted((load, shard) for shard, load in loads.items())
    for slot in unassigned_slots:
        load, owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], owners[slot]))
    return owners


def assign_by_shard_map(documents: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add or replace the ``shard`` column using ``shard_map``. Needs no shuffle and supports streaming DataFrames.

    Rows with the same id and text get the same shard here; only ``ShardSet.write`` can spread them across shards.
    """
    return documents.withColumn("shard", _shard_expr(text_id(), row_hash(), shard_map))


class ShardSet:
    """Shard files and their shard map history, stored under ``root``. Concurrent writers are not supported.

    Null and empty texts count as one byte and are treated as equal. Null ids and duplicate ids or rows are all kept,
    and heavily duplicated rows are spread like any other hot text. Texts larger than the target shard size are not
    split. Empty input produces an evenly distributed map and no rows.
    """

    def __init__(self, spark: SparkSession, root: str, n_slots: int = N_SLOTS):
        self._maps = Manifest(spark, f"{root}/maps")
        self._table = StoredTable(spark, f"{root}/documents", partition_by="shard")
        self._n_slots = n_slots

    def maps(self) -> list[ShardMap]:
        """Return all shard map versions, oldest first."""
        return [ShardMap(**record) for record in self._maps.records()]

    def read(self) -> DataFrame:
        """Read the latest write, with ``shard`` and ``position``. Filtering on ``shard`` prunes partitions."""
        return self._table.read()

    def rebalance(self, documents: DataFrame, n_shards: int) -> ShardMap:
        """Save and return a new shard map version balanced for ``documents``. The first fixes the slot count."""
        return self._rebalance(
            materialize(_compute_document_sizes(documents, row_hash())), n_shards
        )

    def _rebalance(self, sizes: DataFrame, n_shards: int) -> ShardMap:
        previous_map = self._maps.latest()
        owners = previous_map["owners"] if previous_map else [None] * self._n_slots
        if not 1 <= n_shards <= len(owners):
            raise ValueError(f"{len(owners)} slots cannot make {n_shards} shards")
        half_shard_bytes = _total_bytes(sizes) / (2 * n_shards)
        bytes_by_text = sizes.groupBy("text_id").agg(F.sum("n_bytes").alias("n_bytes"))
        hot_text_ids = sorted(
            row.text_id
            for row in bytes_by_text.where(
                F.col("n_bytes") > half_shard_bytes
            ).collect()
        )
        slot = _slot_expr(
            F.col("text_id"), F.col("row_hash"), hot_text_ids, len(owners)
        )
        bytes_by_slot = dict(sizes.groupBy(slot).agg(F.sum("n_bytes")).collect())
        owners = rebalance_slots(
            owners,
            [bytes_by_slot.get(slot, 0) for slot in range(len(owners))],
            n_shards,
        )
        shard_map = ShardMap(
            previous_map["number"] + 1 if previous_map else 1,
            n_shards,
            owners,
            hot_text_ids,
        )
        self._maps.add(asdict(shard_map), after=previous_map)
        return shard_map

    def write(self, documents: DataFrame, n_shards: int) -> "ShardSet":
        """Rebalance, then write all columns of ``documents`` partitioned by shard.

        ``position`` is the zero-based row number within a shard, ordered by hash to spread out duplicates.
        Existing ``shard`` and ``position`` columns are replaced.
        """
        hash_col, lane_col, offset_col = make_temp_column_names(
            documents, "order", "lane", "start"
        )
        hashed, sizes = _with_row_hashes(documents, hash_col)
        shard_map = self._rebalance(sizes, n_shards)
        n_lanes = max(1, N_LANES // n_shards)

        shard = _shard_expr(F.col("text_id"), F.col("row_hash"), shard_map).alias(
            "shard"
        )
        lane_counts = sizes.groupBy(
            shard, F.pmod("row_hash", F.lit(n_lanes)).alias(lane_col)
        ).count()
        lane_offset = F.sum("count").over(
            Window.partitionBy("shard").orderBy(lane_col)
        ) - F.col("count")
        # Small enough to broadcast: one row per lane, so at most max(N_LANES, n_shards) rows.
        offsets = F.broadcast(
            lane_counts.select("shard", lane_col, lane_offset.alias(offset_col))
        )
        position_in_lane = (
            F.row_number().over(Window.partitionBy("shard", lane_col).orderBy(hash_col))
            - 1
        )
        self._table.replace(
            hashed.withColumn(
                "shard", _shard_expr(text_id(), F.col(hash_col), shard_map)
            )
            .withColumn(lane_col, F.pmod(hash_col, F.lit(n_lanes)))
            .join(offsets, ["shard", lane_col])
            .withColumn("position", F.col(offset_col) + position_in_lane)
            .drop(hash_col, lane_col, offset_col)
        )
        return self


def _compute_document_sizes(documents: DataFrame, row_key: Column | str) -> DataFrame:
    return documents.select(text_id(), row_key, document_bytes()).toDF(
        "text_id", "row_hash", "n_bytes"
    )


def _total_bytes(sizes: DataFrame) -> int:
    return sizes.agg(F.sum("n_bytes")).first()[0] or 0


def _with_row_hashes(
    documents: DataFrame, hash_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with a row hash in ``hash_col``, and their sizes keyed by the same hashes.

    Rows with the same id and text would share a slot and a lane. If their total size exceeds an average slot,
    their hashes are salted with a row number to avoid skew. There are fewer than ``N_SLOTS`` such hot keys.
    """
    hashed = documents.withColumn(hash_col, row_hash())
    sizes = materialize(_compute_document_sizes(hashed, hash_col))
    is_hot = (F.count("*") > 1) & (F.sum("n_bytes") > _total_bytes(sizes) / N_SLOTS)
    flagged_keys = sizes.groupBy("row_hash").agg(is_hot.alias("is_heavy"))
    hot_keys = [row.row_hash for row in flagged_keys.where("is_heavy").collect()]
    if not hot_keys:
        return hashed, sizes
    [salt_col] = make_temp_column_names(hashed, "number")
    numbered = with_running_totals(
        hashed.where(F.col(hash_col).isin(hot_keys)), {salt_col: F.lit(1)}, [hash_col]
    )
    salted = numbered.withColumn(hash_col, F.xxhash64(hash_col, salt_col)).drop(
        salt_col
    )
    return (
        hashed.where(~F.col(hash_col).isin(hot_keys)).union(salted),
        sizes.where(~F.col("row_hash").isin(hot_keys)).union(
            materialize(_compute_document_sizes(salted, hash_col))
        ),
    )
