"""Tests for text statistics, robust covariance estimation and the quality filter."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clubstats.llm import jobs
from clubstats.llm.quality import COUNT_COLUMNS, evaluate_quality
from clubstats.llm.robust_covariance import RobustCovariance, chi_square_quantile
from clubstats.llm.text_statistics import with_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import assert_same_rows, read_table, records

pytestmark = pytest.mark.usefixtures("native_only")


def reference_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a", "B", "😀#", " ", " ", "\n", "\r"], k=n % 60))
        for n in range(500)
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    stats = with_statistics(
        with_conflicting_columns(documents(spark, rows), "n_words N_SYMBOLS words")
    )
    assert_same_rows(
        stats.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )


def test_chi_square_quantiles_approximate_tabulated_values():
    assert chi_square_quantile(0.5, 5) == pytest.approx(4.351, rel=0.01)
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.833, rel=0.01)


def test_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 240, 0], [240, 225, -30], [0, -30, 100]])
    means = {"a": np.array([0, 0, 0]), None: np.array([500, -200, 40])}
    samples = [
        rng.multivariate_normal(mean, covariance, 3000) for mean in means.values()
    ]
    samples[0][:1000] += [90, -90, 0]
    x = np.rint(np.concatenate(samples))
    table = pa.table(
        {
            "key": [key for key in means for _ in range(3000)],
            **{f"x{i}": x[:, i] for i in range(3)},
        }
    )
    estimates = records(
        RobustCovariance(["key"], 3, ridge=1.0).fit(spark.createDataFrame(table))
    )
    assert {estimate["key"] for estimate in estimates} == set(means)
    for estimate in estimates:
        cholesky = np.array(
            [[estimate.get(f"l{i}_{j}", 0) for j in range(3)] for i in range(3)]
        )
        np.testing.assert_allclose(
            [estimate[f"m{i}"] for i in range(3)], means[estimate["key"]], atol=2
        )
        np.testing.assert_allclose(
            cholesky @ cholesky.T, covariance, rtol=0.15, atol=15
        )


def test_outliers_are_detected_per_source(spark):
    """Symbol-heavy text is normal in one source, but an outlier in another and in one too small to fit separately."""

    def generate_table_text(seed):
        return generate_text(seed, 200).replace(" ", " | ")

    rows = [(n, generate_text(n, 200), "en", None) for n in range(100)]
    rows += [(n, generate_table_text(n), "en", "tables") for n in range(100, 140)]
    rows += [
        (200, generate_table_text(0), "en", None),
        (201, generate_text(0, 200), "en", "tables"),
        (202, generate_table_text(1), "en", "rare"),
    ]
    rows += [
        (203, generate_text(0, 200).upper(), "en", None),
        (204, generate_text(0, 49), "en", None),
        (205, "a b " * 50, "en", None),
    ]
    rows += [
        (300, generate_text(1, 200), "en", "rare"),
        (301, generate_table_text(2), None, None),
    ]
    results_by_id = {
        row["doc_id"]: row for row in records(evaluate_quality(documents(spark, rows)))
    }
    assert sorted(
        doc_id for doc_id, row in results_by_id.items() if not row["kept"]
    ) == [200, 201, 202, 203, 204, 205]
    assert sorted(
        doc_id for doc_id, row in results_by_id.items() if row["distance"] is None
    ) == [204, 205, 301]


def test_quality_filter_handles_edge_cases_and_identical_rows(spark):
    rows = make_edge_case_rows() + [(50, generate_text(5, 50), None, None)] * 40
    result = evaluate_quality(
        with_conflicting_columns(
            documents(spark, rows), "kept distance x0 count is_pooled n_words"
        )
    )
    expected_counts = [(row[0], *reference_counts(row[1])) for row in rows]
    expected = [
        (*row, failed := row[1] < 50 or 2 * row[5] > row[1], not failed)
        for row in expected_counts
    ]
    assert_same_rows(result.drop("distance"), expected)
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_quality_filter_agrees_with_sample_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}
    base_passed_rows = [
        row
        for row in records(jobs.quality_verdicts(spark, sample_dir))
        if not row["base_failed"]
    ]
    pass_rates = {
        label: np.mean(
            [
                row["kept"]
                for row in base_passed_rows
                if labels.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    }
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.1
