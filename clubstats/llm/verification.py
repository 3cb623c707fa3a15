"""Verify buckets of candidate texts and cluster near duplicates without enumerating candidate pairs.

Two texts match if they meet the similarity threshold. Matching texts that share a bucket always end up
in the same cluster, regardless of bucket size:

1. Prune a text from a large bucket if it has too many exclusive shingles to match any text there.
2. Assign each text to a pivot (``home``): the best-connected text that shares a bucket with it. Split each
   pivot's texts into blocks of bounded size, and replicate the pivot text to each block.
3. Find all matches within each block, and give connected texts the same label.
4. In each bucket, probe the other blocks with the texts that lack the bucket's most frequent label.

The cost is therefore linear in the size of a cluster of near duplicates, or of texts sharing a passage. Only a
text that survives pruning but stays outside the cluster is compared against all of the cluster's blocks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clubstats.llm.arrays import (
    map_texts,
    pack_arrays,
    concat_ranges,
    iter_record_batches,
    find_run_starts,
    iter_text_slices,
    unpack_arrays,
    value_counts,
)
from clubstats.llm.corpus import materialize
from clubstats.llm.shingles import SimilarityConfig, shingle_sets
from clubstats.operators.graphs import connected_components
from clubstats.operators.skew import lookup, get_shuffle_partitions

# Bytes of text that one task compares at a time. Each row adds ROW_BYTES of overhead to its text size.
BLOCK_BYTES = 1 << 20
ROW_BYTES = 256

# Buckets up to this size are collected into arrays, so those with identical members can be deduplicated.
SMALL_BUCKET_THRESHOLD = 32

# Target size of a shingle-counting shard, in bytes of source text. A task counts one shard at a time.
COUNTER_BYTES = 8 << 20

# The Bloom filter has up to 2**20 64-bit words, which keeps false positives low for about ten million candidates.
BLOOM_WORD_INDEX_BITS = 20

LABELS_SCHEMA = pa.schema(dict.fromkeys(("block", "text_id", "label"), pa.int64()))


class BlockEntry(NamedTuple):
    """A text in a block: either a member, or a probe that is compared against the members."""

    block: int
    is_probe: bool
    text_id: int
    label: int
    shingles: np.ndarray


class BlockIndex:
    """An inverted index for computing the exact distance from a shingle set to every block member.

    Each set is indexed as a delta: its symmetric difference from the shingles found in most members.
    This preserves distances and keeps the posting lists of near duplicates short.
    """

    def __init__(self, members: Sequence[BlockEntry], similarity: SimilarityConfig):
        self.members = members
        self._similarity = similarity
        self._sizes = np.array([len(member.shingles) for member in members])
        shingles, counts = value_counts(
            np.concatenate([member.shingles for member in members])
        )
        self._usual = shingles[2 * counts > len(members)]
        deltas = [self._oddities(member) for member in members]
        self._n_oddities = np.array([len(delta) for delta in deltas])
        postings = np.concatenate(deltas)
        order = np.argsort(postings)
        self._postings, self._holders = (
            postings[order],
            np.repeat(np.arange(len(members)), self._n_oddities)[order],
        )

    def _oddities(self, entry: BlockEntry) -> np.ndarray:
        return np.setxor1d(entry.shingles, self._usual, assume_unique=True)

    def links(self, entry: BlockEntry) -> np.ndarray:
        """Return a boolean mask of the members that match ``entry``."""
        delta = self._oddities(entry)
        starts = self._postings.searchsorted(delta)
        ends = self._postings.searchsorted(delta, "right")
        overlap_counts = np.bincount(
            self._holders[concat_ranges(starts, ends - starts)],
            minlength=len(self.members),
        )
        distances = self._n_oddities + len(delta) - 2 * overlap_counts
        return distances <= self._similarity.max_differences(
            self._sizes + len(entry.shingles)
        )


Comparison = Callable[[BlockIndex, Iterable[BlockEntry]], Iterator[tuple[int, int]]]


def _label_members(
    block: BlockIndex, homes: Iterable[BlockEntry]
) -> Iterator[tuple[int, int]]:
    """Label each member with a connected text's id, preferring the pivot because all of its blocks share it."""
    labels = np.array([member.label for member in block.members])
    for member in block.members[:-1]:
        matched_labels = labels[block.links(member)]
        if (matched_labels != matched_labels[0]).any():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    for pivot in homes:
        labels[np.isin(labels, labels[block.links(pivot)])] = pivot.text_id
    return zip((member.text_id for member in block.members), labels.tolist())


def _label_probes(
    block: BlockIndex, probes: Iterable[BlockEntry]
) -> Iterator[tuple[int, int]]:
    """Pair each probe's id with every distinct label among its matching members."""
    labels = np.array([member.label for member in block.members])
    return (
        (probe.text_id, label)
        for probe in probes
        for label in set(labels[block.links(probe)].tolist())
    )


def _iter_shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    for text_slice in iter_text_slices(texts.cast(pa.string())):
        hashes, offsets = shingle_sets(text_slice, n_words)
        yield from (hashes[start:end].copy() for start, end in pairwise(offsets))


def _compare_in_blocks(
    df: DataFrame, compare: Comparison, similarity: SimilarityConfig
) -> DataFrame:
    """Apply ``compare`` to each block. A task keeps one block's members in memory and streams its probes."""
    keys = BlockEntry._fields[:-1]

    def iter_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[BlockEntry]:
        for batch in batches:
            batch_shingles = _iter_shingle_sets(batch["text"], similarity.n_words)
            yield from map(
                BlockEntry, *(batch[key].to_pylist() for key in keys), batch_shingles
            )

    def iter_labels(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, int]]:
        for block_id, entries in groupby(
            iter_entries(batches), lambda entry: entry.block
        ):
            entries_by_role = groupby(entries, lambda entry: entry.is_probe)
            block = BlockIndex(list(next(entries_by_role)[1]), similarity)
            probes = (probe for _, group in entries_by_role for probe in group)
            yield from ((block_id, *result) for result in compare(block, probes))

    partitioned = df.select(*keys, "text").repartition(
        get_shuffle_partitions(df.sparkSession), "block"
    )
    return partitioned.sortWithinPartitions(*keys).mapInArrow(
        lambda batches: iter_record_batches(iter_labels(batches), LABELS_SCHEMA),
        from_arrow_schema(LABELS_SCHEMA),
    )


def _deduplicate_buckets(buckets: DataFrame) -> DataFrame:
    """Deduplicate small buckets by their members, and drop those with a single text."""
    is_small = F.col("max_size") <= SMALL_BUCKET_THRESHOLD
    member_lists = (
        buckets.where(is_small)
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_set("text_id")).alias("members"))
    )
    small_buckets = (
        member_lists.select("members")
        .where(F.size("members") > 1)
        .distinct()
        .select(F.xxhash64("members"), F.explode("members"), F.size("members"))
    )
    return (
        buckets.where(~is_small)
        .select("bucket", "text_id", "max_size")
        .union(small_buckets)
    )


def _semi_join_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Semi-join ``texts`` to ``candidates`` on ``text_id``.

    A fixed-size Bloom filter drops most non-candidates before the shuffle.
    """
    word_index = F.shiftrightunsigned("text_id", 64 - BLOOM_WORD_INDEX_BITS)
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(text_id >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = candidates.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    might_contain = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(bit_mask) == bit_mask
    )
    prefiltered = texts.join(
        F.broadcast(bloom_filter), might_contain, "left_semi"
    ).dropDuplicates(["text_id"])
    return prefiltered.join(
        candidates.select("text_id").distinct(), "text_id", "left_semi"
    )


def _count_exclusive_shingles(texts: DataFrame, n_words: int) -> DataFrame:
    """Count each text's shingles (``size``) and those that occur in no other text (``n_private``).

    Each batch emits every distinct shingle once to its shard, with the id of the text that contains it,
    or 0 if several do.
    """
    n_shards = 1 + (texts.agg(F.sum("n_bytes")).first()[0] or 0) // COUNTER_BYTES

    def shard_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_shingles = list(_iter_shingle_sets(batch["text"], n_words))
        shingles, first_idx, counts = np.unique(
            np.concatenate(batch_shingles), return_index=True, return_counts=True
        )
        text_ids = np.repeat(
            batch["text_id"].to_numpy(), list(map(len, batch_shingles))
        )[first_idx] * (counts == 1)
        shard_ids = (shingles % n_shards).view(np.int64)
        order = np.lexsort([text_ids, shard_ids])
        starts = find_run_starts(shard_ids[order])
        packed = {
            "shingles": pack_arrays(shingles[order], starts),
            "holders": pack_arrays(text_ids[order], starts),
        }
        return pa.record_batch({"counter": shard_ids[order[starts]], **packed})

    def count_exclusive(shard: pa.Table) -> pa.Table:
        _, first_idx, counts = np.unique(
            unpack_arrays(shard["shingles"], np.uint64)[0],
            return_index=True,
            return_counts=True,
        )
        text_ids = unpack_arrays(shard["holders"], np.int64)[0][first_idx[counts == 1]]
        return pa.table(
            list(value_counts(text_ids[text_ids != 0])), ["text_id", "n_private"]
        )

    sharded = texts.mapInArrow(
        lambda batches: map(shard_shingles, batches),
        "counter long, shingles binary, holders binary",
    )
    partial_counts = sharded.groupBy("counter").applyInArrow(
        count_exclusive, "text_id long, n_private long"
    )
    exclusive_counts = partial_counts.groupBy("text_id").agg(
        F.sum("n_private").alias("n_private")
    )
    n_shingles = map_texts(
        lambda text_slice: pa.array(np.diff(shingle_sets(text_slice, n_words)[1])),
        "long",
        "text",
    )
    return (
        texts.select("text_id", n_shingles.alias("size"))
        .join(exclusive_counts, "text_id", "left")
        .fillna(0)
    )


def _prune_large_buckets(
    buckets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove a text from a large bucket if an upper bound on its Jaccard similarity is below the threshold.

    The bound uses the text's exclusive shingle count and the size of the bucket's smallest text.
    """
    is_large = F.col("max_size") > SMALL_BUCKET_THRESHOLD
    large_buckets = buckets.where(is_large)
    large_bucket_texts = materialize(
        texts.join(large_buckets.select("text_id").distinct(), "text_id", "left_semi")
    )
    with_counts = large_buckets.join(
        materialize(_count_exclusive_shingles(large_bucket_texts, similarity.n_words)),
        "text_id",
    )
    min_sizes = with_counts.groupBy("bucket").agg(F.min("size").alias("smallest"))
    max_intersection = F.col("size") - F.col("n_private")
    min_union = F.col("smallest") + F.col("n_private")
    candidates = lookup(with_counts, min_sizes, ["bucket"], "inner").where(
        100 * max_intersection >= similarity.percent * min_union
    )
    return buckets.where(~is_large).unionByName(candidates.select(*buckets.columns))


def _assign_pivots(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Assign each text a pivot (``home``): among the texts in its buckets, the one with the largest total bucket size."""
    total_bucket_size = F.sum("max_size").over(Window.partitionBy("text_id"))
    scored = buckets.withColumn("company", total_bucket_size)
    bucket_pivots = scored.groupBy("bucket").agg(
        F.max(F.struct("company", "text_id")).alias("best")
    )
    pivots = (
        lookup(buckets, bucket_pivots, ["bucket"], "inner")
        .groupBy("text_id")
        .agg(F.max("best")["text_id"].alias("home"))
    )
    return pivots.join(texts.select("text_id", "n_bytes"), "text_id")


def _build_pivot_blocks(homes: DataFrame, block_bytes: int) -> DataFrame:
    block_counts = homes.groupBy("home").agg(
        F.ceil(F.sum("n_bytes") / block_bytes).alias("n_blocks")
    )
    block_id = F.xxhash64("home", F.pmod("text_id", "n_blocks"))
    assignments = lookup(homes, block_counts, ["home"], "inner").withColumn(
        "block", block_id
    )
    members = assignments.select("block", "text_id", F.lit(False).alias("is_probe"))
    return members.union(
        assignments.select("block", "home", F.lit(True)).distinct()
    ).withColumn("label", F.col("text_id"))


def _open_probes(buckets: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the ``text_id`` and target ``block`` of each remaining comparison.

    Of any two labels in a bucket, at least one is not the most frequent, so texts with the most frequent label
    do not need to probe.
    """
    bucket_members = buckets.join(labelled, "text_id")
    label_counts = bucket_members.groupBy("bucket", "label").count()
    top_labels = label_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "label"))["label"].alias("commonest")
    )
    probe_candidates = lookup(bucket_members, top_labels, ["bucket"], "inner").where(
        F.col("label") != F.col("commonest")
    )
    target_blocks = bucket_members.groupBy(
        "bucket", F.col("block").alias("target")
    ).agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"))
    return (
        lookup(probe_candidates, target_blocks, ["bucket"], "inner")
        .where(
            (F.col("target") != F.col("block"))
            & ~F.col("label").eqNullSafe(F.col("only_label"))
        )
        .select(F.col("target").alias("block"), "text_id", "label")
        .distinct()
    )


def _build_probe_blocks(
    probes: DataFrame, members: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Return each probed block's members and probes with their text, replicating it per ``block_bytes`` of probes."""
    probe_sizes = probes.join(texts.select("text_id", "n_bytes"), "text_id")
    replica_counts = probe_sizes.groupBy("block").agg(
        F.ceil(F.sum("n_bytes") / block_bytes).alias("n_copies")
    )
    entries = members.withColumn("is_probe", F.lit(False)).unionByName(
        probes.withColumn("is_probe", F.lit(True))
    )
    probe_salt = F.array(F.pmod(F.xxhash64("text_id"), "n_copies") + 1)
    all_salts = F.sequence(F.lit(1), "n_copies")
    return (
        lookup(entries, replica_counts, ["block"], "inner")
        .join(texts, "text_id")
        .withColumn(
            "copy",
            F.explode(F.when(F.col("is_probe"), probe_salt).otherwise(all_salts)),
        )
        .withColumn("block", F.xxhash64("block", "copy"))
    )


def _partition_into_blocks(
    buckets: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the pruned buckets, the candidate texts and the pivot block rows."""
    buckets = materialize(_deduplicate_buckets(buckets))
    texts = _semi_join_texts(texts, buckets)
    texts = materialize(
        texts.select(
            "text_id", "text", (F.octet_length("text") + ROW_BYTES).alias("n_bytes")
        )
    )
    buckets = materialize(_prune_large_buckets(buckets, texts, similarity))
    return (
        buckets,
        texts,
        _build_pivot_blocks(materialize(_assign_pivots(buckets, texts)), block_bytes),
    )


def linked_pairs(
    buckets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return every matching pair as ``text_a`` < ``text_b``.

    Takes the same inputs as ``cluster_similar_texts``, but each text probes all blocks of its buckets.
    """
    buckets, texts, pivot_blocks = _partition_into_blocks(
        buckets, texts, similarity, block_bytes
    )
    members = materialize(pivot_blocks.where(~F.col("is_probe")).drop("is_probe"))
    bucket_blocks = (
        buckets.join(members, "text_id").select("bucket", "block").distinct()
    )
    probes = lookup(buckets, bucket_blocks, ["bucket"], "inner").select(
        "block", "text_id", F.col("text_id").alias("label")
    )
    probe_blocks = _build_probe_blocks(
        materialize(probes.distinct()), members, texts, block_bytes
    )
    pairs = _compare_in_blocks(probe_blocks, _label_probes, similarity).where(
        F.col("text_id") < F.col("label")
    )
    return pairs.select("text_id", "label").toDF("text_a", "text_b")


def cluster_similar_texts(
    buckets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster texts by verified matches, mapping each non-root ``text_id`` to ``root``, its cluster's lowest id.

    ``buckets`` has ``bucket``, ``text_id`` and ``max_size``, an upper bound on the bucket's text count.
    ``texts`` has ``text_id`` and ``text``, and may contain duplicates. Texts in buckets must have at least one word.
    """
    buckets, texts, pivot_blocks = _partition_into_blocks(
        buckets, texts, similarity, block_bytes
    )
    labelled = materialize(
        _compare_in_blocks(
            pivot_blocks.join(texts, "text_id"), _label_members, similarity
        )
    )

    probe_blocks = _build_probe_blocks(
        materialize(_open_probes(buckets, labelled)), labelled, texts, block_bytes
    )
    cross_block_edges = _compare_in_blocks(probe_blocks, _label_probes, similarity)
    edges = labelled.unionByName(materialize(cross_block_edges)).select(
        "text_id", "label"
    )
    return connected_components(edges).withColumnRenamed("node", "text_id")


def with_component_ids(documents: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id`` (the lowest ``doc_id`` per root) to rows with ``text_id`` and ``has_words``.

    A document without words has a null root and is its own component.
    """
    root = F.when(F.col("has_words"), F.coalesce("root", "text_id"))
    with_roots = documents.join(roots, "text_id", "left").withColumn("root", root)
    component_ids = (
        with_roots.where("has_words")
        .groupBy("root")
        .agg(F.min("doc_id").alias("component_id"))
    )
    return lookup(with_roots, component_ids, ["root"]).withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
