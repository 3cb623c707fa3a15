"""Tests for mixing sources to target weights."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clubstats.llm import jobs, mixing
from clubstats.session import setting
from tests.llm.support import (
    write_data_dir,
    make_document_table,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import assert_same_rows, records, tuples

pytestmark = pytest.mark.usefixtures("native_only")

SOURCES = ["hot", "hot", "hot", "Z", "é", "\U0001f600", "￿", None, "s10", "s9"]
ROWS = [
    *(
        (n, generate_text(n, n % 37), "en", SOURCES[n % 10] if n > 5 else "tiny")
        for n in range(3000)
    ),
    (-1, "", "en", "blank"),
]


def reference_targets(sizes, budget, max_repeats=2):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        size_per_weight = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > max_repeats * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * size_per_weight, max_repeats * sizes[source]
            )
    return targets


def _sizes(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


@pytest.mark.parametrize(
    ("bucket_bits", "n_histograms"),
    [(14, 3), (6, 5), (mixing.BUCKET_BITS, mixing.N_HISTOGRAMS)],
)
def test_threshold_sampling_matches_hash_sort_and_is_monotonic_in_budget(
    spark, monkeypatch, bucket_bits, n_histograms
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    monkeypatch.setattr(mixing, "N_HISTOGRAMS", n_histograms)
    docs = documents(spark, ROWS)
    budgets = [0, 0.3, 0.5, 1.5, 3]
    hash_by_id = dict(tuples(docs.select("doc_id", mixing.draw())))
    allocations = records(
        mixing.allocate_copies(
            docs.repartition(7), mixing.round_robin_weights([5, 2, 1]), budgets, 2
        )
    )
    sampled_sizes = {
        (row["budget"], row["doc_id"]): row["taken"] for row in allocations
    }
    for budget in budgets:
        targets = reference_targets(_sizes(ROWS), budget)
        assert {
            row["source"]: row["target"]
            for row in allocations
            if row["budget"] == budget
        } == pytest.approx(targets)
        expected, remaining = Counter(), dict(targets)
        for doc_id, text, _, source in 2 * sorted(
            ROWS, key=lambda row: hash_by_id[row[0]]
        ):
            size = len(split_words(text))
            expected[doc_id] += size * (2 * remaining[source] > size)
            remaining[source] -= size
        assert {doc_id: sampled_sizes[budget, doc_id] for doc_id in hash_by_id} == dict(
            expected
        )
    assert all(
        sampled_sizes[a, doc_id] <= sampled_sizes[b, doc_id]
        for a, b in zip(budgets, budgets[1:])
        for doc_id in hash_by_id
    )


def test_mix_repeats_whole_rows_and_skips_zero_or_null_weight_sources(spark):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "size draw target passes threshold budget weight"
    )
    weight = (
        F.when(F.col("source") == "Z", 3)
        .when(F.isnull("source"), 1)
        .when(F.col("source") == "hot", 0)
    )
    mixed = mixing.mix_documents(docs, weight, budget=0.25, max_repeats=4)
    assert mixed.columns == docs.columns
    total = sum(_sizes(ROWS).values())
    assert _sizes(row[:4] for row in tuples(mixed)) == pytest.approx(
        {"Z": total * 3 / 16, None: total / 16}, abs=18
    )


def test_meets_targets_when_duplicate_rows_are_a_third_of_a_source(spark):
    rows = [
        (n, generate_text(n, 30), "en", "web" if n % 2 else None) for n in range(2000)
    ]
    rows += [
        (7, generate_text(7, 30), "en", "web"),
        (None, generate_text(8, 30), "en", None),
    ] * 500
    docs = with_conflicting_columns(documents(spark, rows), "row number n_copies")
    budgets = [n / 7 for n in range(1, 14)]
    allocations = mixing.allocate_copies(docs, F.lit(1), budgets, 2)
    totals = tuples(
        allocations.groupBy("source", "target").agg(F.sum("taken"), F.count("*"))
    )
    assert len(totals) == 2 * len(budgets)
    assert all(
        abs(sampled_size - target) <= 15 and n_rows == len(rows) // 2
        for _, target, sampled_size, n_rows in totals
    )
    assert_same_rows(
        mixing.allocate_copies(docs.repartition(5), F.lit(1), budgets, 2), allocations
    )

    duplicates_by_budget = allocations.where(F.isnull("doc_id")).groupBy("budget")
    budget = next(
        budget
        for budget, n_distinct in tuples(
            duplicates_by_budget.agg(F.count_distinct("n_copies"))
        )
        if n_distinct == 2
    )
    copy_counts = tuples(
        allocations.where(F.col("budget") == budget).select("doc_id", "n_copies")
    )
    mixed = mixing.mix_documents(docs, F.lit(1), budget, 2)
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("doc_id"),
        [(doc_id,) for doc_id, n_copies in copy_counts for _ in range(n_copies)],
    )


def test_computes_targets_for_many_sources_across_partitions(spark):
    sizes = {f"host{n}": n * n % 1009 for n in range(20_000)} | {None: 10**7}
    sizes_df = spark.createDataFrame(
        pa.table({"source": list(sizes), "size": list(sizes.values())})
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        targets = mixing.compute_source_targets(
            sizes_df, mixing.round_robin_weights([5, 2, 1]), [0.5], 2
        )
        assert dict(tuples(targets.select("source", "target"))) == pytest.approx(
            reference_targets(sizes, 0.5)
        )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, None, "en", None)], []],
    ids=["odd", "wordless", "empty"],
)
def test_returns_allocation_for_every_row(spark, tmp_path, rows):
    result = jobs.mix_sources(
        spark, write_data_dir(tmp_path, documents=make_document_table(rows))
    )
    sizes = _sizes(rows)
    targets = reference_targets(sizes, 1.5)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, _, source in rows
    ]
    assert_same_rows(result.select("doc_id", "size", "source_size", "target"), expected)
    assert all(
        row["taken"] in (0, row["size"], 2 * row["size"]) for row in records(result)
    )
