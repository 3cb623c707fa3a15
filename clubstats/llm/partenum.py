"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) of shingle sets.

Sets are compared in size bands bounded by consecutive powers of two. A pair belongs to the band of
its larger set, so each set gets signatures for its own band and every larger band a match could be in.
Each band splits the shingle hash space into groups of ``N_PARTS`` partitions. Every subset of all but
one of a group's partitions yields a signature: the hash of the set's shingles in that subset.

One differing shingle leaves one signature of its group intact; it takes two to invalidate them all. So
if invalidating some of a set's signatures takes more differences than the similarity threshold allows,
every match shares one of them. Each set keeps the shortest such prefix of its signatures, ordered
rarest first (prefix filtering). Two matching sets then both keep their rarest shared signature, and
common passages are seldom used.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from clubstats.llm.arrays import lengths_to_offsets, concat_ranges, scramble
from clubstats.llm.shingles import SimilarityConfig

N_PARTS = 3
SUBSETS = tuple(combinations(range(N_PARTS), N_PARTS - 1))

# Multiplier on the number of groups a band's largest sets need, so they can still choose among signatures.
GROUP_HEADROOM_FACTOR = 1.5
MIN_GROUPS = 32

# Rank for a subset with no shingles, which carries no information about a set. Sorts after every signature.
EMPTY_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets. Each entry is a (set, band) pair with a contiguous range of groups."""

    set_of_entry: np.ndarray
    band_of_entry: np.ndarray
    max_differences: np.ndarray
    group_offsets: np.ndarray
    # Mask with one row per group and one column per subset. ``hashes`` holds a value for each true cell.
    is_filled: np.ndarray
    hashes: np.ndarray


def _get_size_bands(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def sign(
    shingles: np.ndarray, offsets: np.ndarray, similarity: SimilarityConfig
) -> Signatures:
    """Compute all signatures of the sets in ``shingles``, delimited by ``offsets``. Empty sets have none."""
    sizes = np.diff(offsets)
    n_bands = np.where(
        sizes > 0,
        _get_size_bands(similarity.largest_partner(sizes)) - _get_size_bands(sizes) + 1,
        0,
    )
    set_ids = np.repeat(np.arange(len(sizes)), n_bands)
    bands = concat_ranges(_get_size_bands(sizes), n_bands)
    entry_sizes = sizes[set_ids]
    band_max_sizes = (1 << bands) - 1
    required_groups = similarity.max_differences(2 * band_max_sizes) // 2 + 1
    n_groups = np.maximum(
        (GROUP_HEADROOM_FACTOR * required_groups).astype(np.int64), MIN_GROUPS
    )
    group_offsets = lengths_to_offsets(n_groups)

    entry_shingles = shingles[concat_ranges(offsets[set_ids], entry_sizes)]
    partition = (entry_shingles >> 34).view(np.int64) * np.repeat(
        N_PARTS * n_groups, entry_sizes
    ) >> 30
    sums = np.zeros((group_offsets[-1], N_PARTS), np.uint64)
    np.add.at(
        sums.reshape(-1),
        np.repeat(N_PARTS * group_offsets[:-1], entry_sizes) + partition,
        entry_shingles,
    )
    subset_sums = np.column_stack(
        [sum(sums[:, part] for part in subset) for subset in SUBSETS]
    )
    salts = np.repeat(bands * len(SUBSETS), n_groups)[:, None] + np.arange(len(SUBSETS))
    is_filled = subset_sums != 0
    max_diffs = similarity.max_differences(
        entry_sizes
        + np.minimum(band_max_sizes, similarity.largest_partner(entry_sizes))
    )
    hashes = scramble((subset_sums + salts.view(np.uint64))[is_filled])
    return Signatures(set_ids, bands, max_diffs, group_offsets, is_filled, hashes)


def choose(
    signatures: Signatures, ranks: np.ndarray, first_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and rank of each signature selected for candidate pair generation.

    ``ranks`` gives the corpus-wide rank of each of ``signatures.hashes``. Ranks below ``first_shared``
    are unique to one set: they count towards its prefix but are not returned. A set whose shingles fall
    into too few partitions also gets its negated band as a fallback key shared by all such sets.
    """
    rank_matrix = np.full(signatures.is_filled.shape, EMPTY_SENTINEL)
    rank_matrix[signatures.is_filled] = ranks
    # Invalidating a prefix takes one more difference once it includes a group's min rank, and another at its max.
    rank_bounds = np.stack(
        [np.minimum.reduce(list(rank_matrix.T)), np.maximum.reduce(list(rank_matrix.T))]
    )
    min_diffs = np.diff(
        lengths_to_offsets((rank_bounds < first_shared).sum(axis=0))[
            signatures.group_offsets
        ]
    )

    candidate_entries = np.flatnonzero(min_diffs <= signatures.max_differences)
    selected = []
    for entry in candidate_entries:
        groups = slice(*signatures.group_offsets[entry : entry + 2])
        max_diffs = signatures.max_differences[entry]
        entry_ranks = rank_matrix[groups]
        cutoff = np.partition(rank_bounds[:, groups], max_diffs, axis=None)[max_diffs]
        prefix = entry_ranks[
            (entry_ranks >= first_shared)
            & (entry_ranks <= min(cutoff, EMPTY_SENTINEL - 1))
        ]
        selected.append(
            np.append(prefix, -signatures.band_of_entry[entry])
            if cutoff == EMPTY_SENTINEL
            else prefix
        )
    set_ids = np.repeat(
        signatures.set_of_entry[candidate_entries],
        np.fromiter(map(len, selected), np.int64),
    )
    return set_ids, np.concatenate([np.empty(0, np.int64), *selected])
