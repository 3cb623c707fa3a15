"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Candidates are generated from PartEnum signatures (see ``partenum``), with no false negatives, and then
verified exactly (see ``verification``). Signatures outnumber words and few are shared, so they are
counted as packed arrays instead of rows. Distinct texts are hash-partitioned into chunks. Each chunk
sends its partial counts to reducers ("counters") that each own a range of signatures, and receives
only the shared signatures back. A counter gets one count per chunk and signature, regardless of how
many texts have that signature.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clubstats.functions.numbers import null_to_zero
from clubstats.llm import partenum
from clubstats.llm.arrays import (
    lookup_sorted_indices,
    lengths_to_offsets,
    pack_arrays,
    find_run_starts,
    iter_text_slices,
    unpack_arrays,
    value_counts,
)
from clubstats.llm.corpus import (
    null_to_empty,
    row_hash,
    make_temp_column_names,
    materialize,
    text_id,
)
from clubstats.llm.shingles import SimilarityConfig, shingle_sets
from clubstats.llm.verification import (
    BLOCK_BYTES,
    ROW_BYTES,
    linked_pairs,
    cluster_similar_texts,
    with_component_ids,
)
from clubstats.operators.skew import lookup, get_shuffle_partitions

# Target bytes of text per chunk. This also sizes the counters: each gets about one sixth as many signatures.
CHUNK_BYTES = 8 << 20

# A signature packs its counter ID above a 32-bit hash. Its rank adds the frequency level in the highest bits.
HASH_BITS = 32
LEVEL_SHIFT = 56
LEVELS_PER_DOUBLING = 2

COUNTS_SCHEMA = "counter int, sender int, hashes binary, counts binary"
RANKS_SCHEMA = "receiver int, ranks binary"
TEXT_SIGNATURES_SCHEMA = (
    "text_id long, n_shingles long, text string, buckets array<long>"
)


def _deduplicate_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in batches:
        new_indices = {
            text_hash: index
            for index, text_hash in enumerate(batch["text_id"].to_pylist())
            if text_hash not in seen
        }
        seen.update(new_indices)
        yield batch.take(pa.array(new_indices.values(), pa.int64()))


@dataclass(frozen=True)
class RareSignatureSelector:
    """Select each text's rarest signatures in three stages: ``count``, ``rank`` and ``choose``."""

    similarity: SimilarityConfig
    n_counters: int

    def _signed(
        self, chunk: pa.Table
    ) -> Iterator[tuple[pa.RecordBatch, partenum.Signatures, np.ndarray]]:
        """Yield slices of a chunk's distinct texts with ``n_shingles``, their signatures and compact signature keys."""
        for batch in _deduplicate_text_batches(chunk.to_batches()):
            for texts in iter_text_slices(batch["text"].cast(pa.string())):
                shingles, offsets = shingle_sets(texts, self.similarity.n_words)
                signatures = partenum.sign(shingles, offsets, self.similarity)
                columns = {
                    "text_id": batch["text_id"][: len(texts)],
                    "text": texts,
                    "n_shingles": np.diff(offsets),
                }
                keys = signatures.hashes % (self.n_counters << HASH_BITS)
                yield pa.record_batch(columns), signatures, keys.view(np.int64)
                batch = batch[len(texts) :]

    def count(self, chunk: pa.Table) -> pa.Table:
        """Count a chunk's signatures, returning one row per counter with the hashes and counts in its range."""
        signatures, counts = value_counts(
            np.concatenate([keys for _, _, keys in self._signed(chunk)])
        )
        starts = find_run_starts(signatures >> HASH_BITS)
        return pa.table(
            {
                "counter": (signatures[starts] >> HASH_BITS).astype(np.int32),
                "sender": pa.repeat(chunk["chunk"][0], len(starts)),
                "hashes": pack_arrays(signatures.astype(np.uint32), starts),
                "counts": pack_arrays(counts.astype(np.uint32), starts),
            }
        )

    def rank(self, partial_counts: pa.Table) -> pa.Table:
        """Merge partial counts, returning one row per sender with the ranks of its signatures found in multiple texts."""
        hashes, lengths = unpack_arrays(partial_counts["hashes"], np.uint32)
        counts, _ = unpack_arrays(partial_counts["counts"], np.uint32)
        order = np.argsort(hashes)
        starts = find_run_starts(hashes[order])
        totals = np.empty(len(hashes), np.int64)
        sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
        totals[order] = np.repeat(sums, np.diff(starts, append=len(hashes)))
        shared_indices = np.flatnonzero(totals > 1)
        levels = np.ceil(LEVELS_PER_DOUBLING * np.log2(totals[shared_indices])).astype(
            np.int64
        )
        ranks = (
            levels << LEVEL_SHIFT
            | partial_counts["counter"][0].as_py() << HASH_BITS
            | hashes[shared_indices]
        )
        senders = np.repeat(partial_counts["sender"].to_numpy(), lengths)[
            shared_indices
        ]
        starts = find_run_starts(senders)
        return pa.table(
            {"receiver": senders[starts], "ranks": pack_arrays(ranks, starts)}
        )

    def choose(self, chunk: pa.Table, signature_ranks: pa.Table) -> pa.Table:
        """Return one row per text with its shingle count and ``buckets``. ``text`` is null if it has no buckets."""
        shared_ranks, _ = unpack_arrays(signature_ranks["ranks"], np.int64)
        min_shared_rank = 1 << LEVEL_SHIFT
        shared_ranks = shared_ranks[np.argsort(shared_ranks % min_shared_rank)]
        shared_keys = shared_ranks % min_shared_rank
        levels = np.append(shared_ranks - shared_keys, 0)
        results = []
        for batch, signatures, keys in self._signed(chunk):
            row_indices, buckets = partenum.choose(
                signatures,
                keys + levels[lookup_sorted_indices(keys, shared_keys)],
                min_shared_rank,
            )
            n_buckets = np.bincount(row_indices, minlength=len(batch))
            texts = batch["text"].take(
                pa.array(np.arange(len(batch)), mask=n_buckets == 0)
            )
            batch = batch.drop_columns("text").append_column("text", texts)
            results.append(
                batch.append_column(
                    "buckets",
                    pa.ListArray.from_arrays(lengths_to_offsets(n_buckets), buckets),
                )
            )
        return pa.Table.from_batches(results)


def _compute_text_signatures(
    documents: DataFrame, n_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``text_id``, ``n_shingles``, ``buckets`` and ``text`` (null without buckets) for each distinct text."""
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    n_chunks = n_partitions * max(1, math.ceil(n_bytes / CHUNK_BYTES / n_partitions))
    selector = RareSignatureSelector(
        similarity, n_counters=min(n_chunks, 1 << LEVEL_SHIFT - HASH_BITS)
    )

    def group_round_robin(df: DataFrame, key: str) -> GroupedData:
        """Assign groups to partitions round-robin, since hash partitioning so few groups would cause skew."""
        return df.repartitionById(n_partitions, key).groupBy(key)

    texts = documents.select(text_id().alias("text_id"), null_to_empty().alias("text"))
    deduplicated = texts.mapInArrow(
        _deduplicate_text_batches, "text_id long, text string"
    )
    chunks = group_round_robin(
        deduplicated.withColumn(
            "chunk", F.pmod("text_id", F.lit(n_chunks)).cast("int")
        ),
        "chunk",
    )
    partial_counts = group_round_robin(
        chunks.applyInArrow(lambda chunk: selector.count(chunk), COUNTS_SCHEMA),
        "counter",
    )
    signature_ranks = group_round_robin(
        partial_counts.applyInArrow(lambda counts: selector.rank(counts), RANKS_SCHEMA),
        "receiver",
    )
    return chunks.cogroup(signature_ranks).applyInArrow(
        lambda chunk, ranks: selector.choose(chunk, ranks), TEXT_SIGNATURES_SCHEMA
    )


def _max_bucket_size(bucket: Column) -> Column:
    """Return an upper bound on the number of texts in a bucket, based on its frequency level.

    Negative buckets, used for crowded shingle sets, are not counted and so are unbounded.
    """
    level = F.shiftright(bucket, LEVEL_SHIFT)
    return F.when(bucket > 0, F.pow(2.0, level / LEVELS_PER_DOUBLING)).otherwise(
        math.inf
    )


def _candidates(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-document metadata, the buckets of the selected signatures, and the texts in those buckets."""
    n_bytes = (F.octet_length(null_to_empty()) + ROW_BYTES).alias("n_bytes")
    members = materialize(
        documents.select(
            "doc_id", text_id().alias("text_id"), row_hash().alias("row_hash"), n_bytes
        )
    )
    texts = materialize(
        _compute_text_signatures(
            documents, members.agg(F.sum("n_bytes")).first()[0] or 0, similarity
        )
    )
    buckets = texts.select("text_id", F.explode("buckets").alias("bucket"))
    shingle_counts = texts.select(
        "text_id", "n_shingles", (F.col("n_shingles") > 0).alias("has_words")
    )
    return (
        members.join(shingle_counts, "text_id"),
        buckets.withColumn("max_size", _max_bucket_size(F.col("bucket"))),
        texts.dropna(),
    )


def _assign_components(
    documents: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    members, buckets, texts = _candidates(documents, similarity)
    return with_component_ids(
        members, cluster_similar_texts(buckets, texts, similarity, block_bytes)
    )


class SimilarPairs(NamedTuple):
    """Similar text ``pairs`` (``text_a`` < ``text_b``) and per-row ``members`` (``doc_id``, ``text_id``, ``n_links``)."""

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> SimilarPairs:
    """Find all similar pairs of distinct texts, and count how many other documents each document matches.

    Exact duplicates are not expanded into pairs, but n near duplicates produce O(n^2) pairs;
    ``find_similar_groups`` avoids that cost. Edge cases are handled as in that function, and a text
    without words has no matches.
    """
    members, buckets, texts = _candidates(documents, similarity)
    pairs = materialize(linked_pairs(buckets, texts, similarity, block_bytes))
    doc_counts = (
        members.where("has_words").groupBy(F.col("text_id").alias("text_b")).count()
    )
    edges = pairs.union(pairs.select("text_b", "text_a")).union(
        doc_counts.select("text_b", "text_b")
    )
    match_counts = (
        lookup(edges, doc_counts, ["text_b"])
        .groupBy("text_a")
        .agg(F.sum("count"))
        .toDF("text_id", "n")
    )
    members_with_counts = lookup(members, match_counts, ["text_id"]).select(
        "doc_id", "text_id", null_to_zero(F.col("n") - 1).alias("n_links")
    )
    return SimilarPairs(pairs, members_with_counts)


def find_similar_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest ID in its connected component.

    A null, empty or blank text has no shingles and forms its own component. Texts are never truncated.
    Duplicate rows and IDs are preserved. Null IDs are ignored when choosing ``component_id``, which is
    null only if every ID in the component is null. Other columns are ignored, and empty input produces
    empty output. ``block_bytes`` controls how the work is split and does not affect the result.
    """
    return _assign_components(documents, similarity, block_bytes).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ID in each group from ``find_similar_groups``, preserving all columns.

    Null IDs sort last, and a row hash breaks ties. Rows without words are deduplicated by ID and text.
    """
    components = _assign_components(documents, similarity, BLOCK_BYTES)
    canonical_hash = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash"))[
        "row_hash"
    ]
    key_col, dedup_col = make_temp_column_names(documents, "key", "copy")
    canonical_keys = (
        components.groupBy(F.coalesce("root", "row_hash"))
        .agg(canonical_hash.alias(key_col))
        .select(key_col)
    )
    dedup_window = Window.partitionBy(key_col).orderBy(dedup_col)
    return (
        documents.withColumns(
            {
                key_col: row_hash(),
                dedup_col: F.xxhash64(F.to_json(F.struct(documents.drop("text")["*"]))),
            }
        )
        .withColumn(dedup_col, F.row_number().over(dedup_window))
        .where(F.col(dedup_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, dedup_col)
    )
