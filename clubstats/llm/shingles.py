"""Word shingling and the Jaccard similarity threshold for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clubstats.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    scramble,
    get_utf8_buffers,
)

# An odd multiplier that makes shingle hashes sensitive to word order.
SHINGLE_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match when their sets of ``n_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``n_words`` is a single shingle.
    A text without words has no shingles and never matches. Shingles are compared by 64-bit hashes.
    """

    n_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def max_differences(self, size_sum):
        """Return the maximum symmetric difference size of two matching sets, given the sum of their sizes."""
        return size_sum * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, size):
        """Return the size of the largest set that can match a set of ``size`` shingles."""
        return size * 100 // self.percent


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash, computed in 8-byte chunks, and each text's word count."""
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    chunks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - n_remaining, 0)).view(np.uint64)
        return scramble(
            (chunks[positions] << excess_bits)
            + n_remaining.view(np.uint64) * SHINGLE_HASH_MULTIPLIER
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_index = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        word_index,
        hash_chunks(
            starts[word_index] + chunk_offsets, lengths[word_index] - chunk_offsets
        ),
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, including duplicates, and the per-text offsets."""
    word_hashes, word_counts = _hash_words(texts)
    # Zero padding after each text keeps shingles from crossing text boundaries and completes short shingles.
    starts = lengths_to_offsets(word_counts + n_words - 1)
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(n_words):
        window_hashes = (
            window_hashes * SHINGLE_HASH_MULTIPLIER
            + padded[shift : shift + len(window_hashes)]
        )
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    return scramble(
        window_hashes[concat_ranges(starts[:-1], n_shingles)]
    ), lengths_to_offsets(n_shingles)


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    hashes, offsets = shingle_hashes(texts, n_words)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)
