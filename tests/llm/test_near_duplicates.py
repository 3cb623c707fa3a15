"""Tests for shingling, PartEnum signatures, the exact Jaccard join, and MinHash."""

import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clubstats.llm import jobs, minhash, partenum, verification
from clubstats.llm.arrays import lengths_to_offsets
from clubstats.llm.corpus import text_id
from clubstats.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from clubstats.llm.shingles import SimilarityConfig, shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    reference_duplicate_groups,
    generate_near_duplicates,
    make_edge_case_rows,
    generate_text,
    extract_shingles,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, tuples

CONFLICTING_COLUMNS = "text_id n_shingles component_id root bucket buckets chunk row_hash has_words n_bytes bands"


def test_hashed_shingle_sets_preserve_sizes_and_overlaps():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        text for _, text in generate_near_duplicates(1, 2, 10)
    ]
    texts += [
        "a b c d e",
        "e d c b a",
        "É é",
        "é É",
        "abcdefgh",
        "abcdefgh\0",
        "abcdefghijklmnop",
        "ijklmnopabcdefgh",
    ]
    hashes, offsets = shingle_sets(pa.array(texts), 5)
    hashed_sets = [set(hashes[start:end].tolist()) for start, end in pairwise(offsets)]
    reference_sets = [extract_shingles(text) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in reference_sets]
    assert [len(a & b) for a, b in combinations(hashed_sets, 2)] == [
        len(a & b) for a, b in combinations(reference_sets, 2)
    ]


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
@pytest.mark.parametrize("hash_bits", [64, 58])
def test_sets_at_threshold_always_share_a_selected_signature(percent, hash_bits):
    """With fewer hash bits, all shingles fall into the first PartEnum partitions."""
    rng = random.Random(percent)
    similarity = SimilarityConfig(percent=percent)
    for n_common in [*range(1, 140), 255, 256, 1000, 3000]:
        n_different = n_common * (100 - percent) // percent
        n_left_only = rng.choice([0, n_different // 2, rng.randint(0, n_different)])
        hashes = [rng.getrandbits(hash_bits) for _ in range(n_common + n_different)]
        sets = [hashes[: n_left_only + n_common], hashes[n_left_only:]]
        signatures = partenum.sign(
            np.array(sum(sets, []), np.uint64),
            lengths_to_offsets(list(map(len, sets))),
            similarity,
        )
        _, inverse, counts = np.unique(
            signatures.hashes, return_inverse=True, return_counts=True
        )
        set_indices, buckets = partenum.choose(
            signatures, inverse + (counts[inverse] > 1) * 2**40, first_shared=2**40
        )
        assert set(buckets[set_indices == 0]) & set(buckets[set_indices == 1]), n_common


@pytest.mark.parametrize(
    ("seed", "similarity", "block_bytes"),
    [
        (1, SimilarityConfig(), 1 << 20),
        (2, SimilarityConfig(), 3000),
        (3, SimilarityConfig(2, 45), 3000),
        (4, SimilarityConfig(3, 90), 1),
    ],
)
def test_groups_match_brute_force(spark, seed, similarity, block_bytes):
    rows = generate_near_duplicates(seed)
    expected = reference_duplicate_groups(rows, similarity.n_words, similarity.percent)
    assert_same_rows(
        find_similar_groups(documents(spark, rows), similarity, block_bytes), expected
    )


def test_pairs_and_link_counts_match_brute_force(spark):
    rows = [*generate_near_duplicates(6), *make_edge_case_rows()]
    sets = [extract_shingles(row[1]) for row in rows]
    all_pairs = permutations(range(len(rows)), 2)
    links = [
        (a, b)
        for a, b in all_pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]) > 0
    ]
    docs = with_conflicting_columns(documents(spark, rows), CONFLICTING_COLUMNS)
    id_by_text = dict(tuples(docs.select("text", text_id())))
    pairs, members = find_similar_pairs(docs, block_bytes=3000)
    text_id_pairs = {(id_by_text[rows[a][1]], id_by_text[rows[b][1]]) for a, b in links}
    assert tuples(pairs) == sorted((a, b) for a, b in text_id_pairs if a < b)
    n_links = Counter(a for a, _ in links)
    assert_same_rows(
        members.drop("text_id"), [(row[0], n_links[i]) for i, row in enumerate(rows)]
    )


def test_default_jaccard_threshold_is_75_percent_inclusive(spark):
    words = [f"w{n}" for n in range(105)]
    rows = [
        (1, " ".join(words[:79])),
        (2, " ".join(words[:104])),
        (3, " ".join(words[30:104]).upper() + " " + "x " * 26),
    ]
    assert tuples(find_similar_groups(documents(spark, rows))) == [
        (1, 75, 1),
        (2, 100, 1),
        (3, 75, 3),
    ]


def test_sample_groups_match_sql_definition(spark, sample_dir):
    assert_matches_sql(jobs.near_duplicate_groups, spark, sample_dir, "documents")


def test_assigns_groups_to_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), CONFLICTING_COLUMNS)
    expected = reference_duplicate_groups(rows)
    assert_same_rows(find_similar_groups(docs), expected)
    minhash_groups = minhash.near_duplicates(docs).drop("text_id")
    assert_same_rows(
        minhash_groups, [(doc_id, component_id) for doc_id, _, component_id in expected]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (7, None),
        (8, ""),
        (None, generate_text(2, 9)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), CONFLICTING_COLUMNS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert tuples(deduplicated.select("doc_id", "text")) == [
        (None, generate_text(2, 9)),
        (2, text + " more"),
        (7, None),
        (8, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        drop_near_duplicates(docs).isEmpty() and minhash.near_duplicates(docs).isEmpty()
    )
    assert (
        docs.select(minhash.fingerprint()).isEmpty()
        and find_similar_pairs(docs).members.isEmpty()
    )


def test_large_group_is_split_into_blocks_without_extra_probes(spark, monkeypatch):
    """Near duplicates all link to their representative; texts that only share its passage are never compared."""
    stats = {}
    original_open_probes = verification._open_probes

    def spy_open_probes(buckets, labeled):
        probes = original_open_probes(buckets, labeled)
        stats.update(
            n_probes=probes.count(),
            largest=labeled.groupBy("block").count().agg(F.max("count")).first()[0],
        )
        return probes

    monkeypatch.setattr(verification, "_open_probes", spy_open_probes)
    passage = generate_text(1, 100)
    rows = [
        (
            n,
            f"{passage} {' '.join(f'own{n}-{k}' for k in range(3 if n < 1000 else 40))}",
        )
        for n in range(2000)
    ]
    groups = find_similar_groups(documents(spark, rows), block_bytes=50_000)
    assert tuples(groups.drop("n_shingles")) == [
        (n, 0 if n < 1000 else n) for n in range(2000)
    ]
    assert stats["n_probes"] == 0 and stats["largest"] < 100


def test_minhash_estimates_jaccard_similarity(spark):
    words = generate_text(1, 400).split()
    texts = [
        (" ".join(words), " ".join(words[n:] + generate_text(2, n).split()))
        for n in (0, 20, 60, 150, 400)
    ]
    pairs = spark.createDataFrame(texts, "one string, other string")
    fingerprints = pairs.withColumns(
        {"a": minhash.fingerprint("one"), "b": minhash.fingerprint("other")}
    )
    for left, right, estimate in fingerprints.select(
        "one", "other", minhash.estimate_jaccard("a", "b")
    ).collect():
        jaccard = len(extract_shingles(left) & extract_shingles(right)) / len(
            extract_shingles(left) | extract_shingles(right)
        )
        assert abs(estimate - jaccard) <= 3 * (jaccard * (1 - jaccard) / 128) ** 0.5


def test_fingerprints_depend_only_on_shingles(spark):
    rows = [
        *make_edge_case_rows(),
        (99, EDGE_CASE_TEXTS[-1] + " " + generate_text(9, 30_000)),
    ]
    docs = documents(spark, rows)
    fingerprints = tuples(docs.coalesce(1).select("text", minhash.fingerprint()))
    assert fingerprints == tuples(
        docs.repartition(7).select("text", minhash.fingerprint())
    )
    sets = {text: extract_shingles(text) for text, _ in fingerprints}
    assert all(
        (sets[a] == sets[b]) == (x == y)
        for (a, x), (b, y) in combinations(fingerprints, 2)
    )
    assert dict(fingerprints)[None] == "f" * 1024


def test_minhash_groups_match_brute_force(spark):
    rows = generate_near_duplicates(5)
    minhash_groups = minhash.near_duplicates(documents(spark, rows)).drop("text_id")
    assert_same_rows(
        minhash_groups,
        [
            (doc_id, component_id)
            for doc_id, _, component_id in reference_duplicate_groups(rows)
        ],
    )
