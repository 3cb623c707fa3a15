"""MinHash document fingerprints (Broder, 1997) and near-duplicate detection using LSH banding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm.arrays import map_texts, scramble
from clubstats.llm.corpus import WHITE_SPACE, null_to_empty, materialize, text_id
from clubstats.llm.shingles import SimilarityConfig, shingle_hashes
from clubstats.llm.verification import cluster_similar_texts, with_component_ids
from clubstats.operators.skew import lookup

# Number of hex digits per 32-bit MinHash value in a fingerprint.
DIGITS = 8


@dataclass(frozen=True)
class MinHash:
    """Configuration for ``n_hashes`` shingle hash permutations ``a * x + b`` mod 2**64, truncated to the top 32 bits.

    Texts with similarity ``s`` match on a band with probability ``s ** band_size``. With the defaults,
    the false negative rate is 1 in 870 at similarity 0.75, and 1 in 20,000 at 0.8.
    """

    n_hashes: int = 128
    band_size: int = 5
    similarity: SimilarityConfig = SimilarityConfig()
    seed: int = 1

    def __post_init__(self):
        if not 1 <= self.band_size <= self.n_hashes:
            raise ValueError("a band needs from one to all of the hashes")


def _compute_signatures(texts: pa.Array, config: MinHash) -> np.ndarray:
    """Return a matrix with one row per text and one column per permutation. Texts without shingles have all bits set."""
    hashes, offsets = shingle_hashes(texts, config.similarity.n_words)
    coefficients = scramble(
        np.arange(1, 2 * config.n_hashes + 1, dtype=np.uint64) + (config.seed << 32)
    )
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    starts = offsets[nonempty_rows]
    permuted = np.empty_like(hashes)
    min_hashes = np.full(
        (len(texts), config.n_hashes), np.iinfo(np.uint64).max, np.uint64
    )
    for hash_index, (multiplier, increment) in enumerate(
        zip(coefficients[::2] | 1, coefficients[1::2])
    ):
        np.multiply(hashes, multiplier, out=permuted)
        permuted += increment
        min_hashes[nonempty_rows, hash_index] = np.minimum.reduceat(permuted, starts)
    return min_hashes >> 32


def fingerprint(text: Column | str = "text", config: MinHash = MinHash()) -> Column:
    """Return the hex-encoded MinHash fingerprint of the full text, regardless of length.

    Identical texts have identical fingerprints. Null, empty and blank texts get an all-``f`` fingerprint.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                signature.tobytes().hex()
                for signature in _compute_signatures(texts, config).astype(">u4")
            ]
        )

    return map_texts(compute_fingerprints, "string", text)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching MinHash values in two fingerprint columns."""
    min_hashes = [
        F.regexp_extract_all(column, F.lit(f".{{{DIGITS}}}"), 0)
        for column in (left, right)
    ]
    matches = F.array_remove(F.zip_with(*min_hashes, lambda x, y: x == y), False)
    return F.size(matches) * DIGITS / F.length(left)


def _band_keys(config: MinHash) -> Column:
    """Return the LSH bucket keys for ``text``, hashing each band of its signature together with its position."""
    n_bands = config.n_hashes // config.band_size

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        positional_hashes = scramble(
            _compute_signatures(texts, config)
            | np.arange(config.n_hashes, dtype=np.uint64) << 32
        )
        keys = (
            positional_hashes[:, : n_bands * config.band_size]
            .reshape(-1, config.band_size)
            .sum(axis=1)
        )
        return pa.ListArray.from_arrays(
            n_bands * np.arange(len(texts) + 1), keys.view(np.int64)
        )

    return map_texts(compute_band_keys, "array<long>", "text")


def near_duplicates(documents: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``text_id`` and ``component_id``, the lowest ID in its connected component.

    Texts that match on a band are candidates, and are connected if their exact similarity meets the
    threshold. A null, empty or blank text forms its own component. Duplicate rows and IDs are preserved,
    and ``component_id`` is null only if every ID in the component is null. Other columns are ignored,
    and empty input produces empty output.
    """
    has_words = null_to_empty().rlike(f"[^{WHITE_SPACE}]").alias("has_words")
    members = materialize(
        documents.select("doc_id", text_id().alias("text_id"), has_words)
    )
    text_bands = documents.where(has_words).select(
        text_id().alias("text_id"), _band_keys(config).alias("bands")
    )
    bands = text_bands.dropDuplicates(["text_id"]).select(
        "text_id", F.explode("bands").alias("bucket")
    )
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(F.count("*").alias("max_size"))
        .where(F.col("max_size") > 1)
    )
    buckets = materialize(lookup(bands, shared_buckets, ["bucket"], "inner"))
    texts = documents.select(text_id().alias("text_id"), "text")
    roots = cluster_similar_texts(buckets, texts, config.similarity)
    return with_component_ids(members, roots).select(
        "doc_id", "text_id", "component_id"
    )
