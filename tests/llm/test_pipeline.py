"""Tests for the corpus pipeline. All personal data here is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from clubstats.llm import pieces
from clubstats.sources.stored import StoredTable
from tests.llm.support import (
    write_data_dir,
    make_document_table,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, tuples
from tests.test_executor_loss import simulate_executor_loss

CLEAN_ROWS = [
    (n, generate_text(n, 90, lang), lang, f"s{n % 3}")
    for n, lang in enumerate(["en", "fr"] * 30)
]
DIRTY_ROWS = [
    (100, CLEAN_ROWS[0][1], "en", "s0"),
    (101, CLEAN_ROWS[1][1] + " eau", "fr", "s0"),
    (102, "это не тот язык", None, "s0"),
    (103, None, "en", "s0"),
    (104, generate_text(104, 90) + " kim@example.org", None, "s0"),
]


def test_stage_outputs_are_correct_after_executor_loss(
    spark, tmp_path, out, monkeypatch
):
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args, **kwargs: (
            simulate_executor_loss(spark),
            original_write(*args, **kwargs),
        ),
    )
    data_dir = write_data_dir(
        tmp_path, documents=make_document_table(CLEAN_ROWS + DIRTY_ROWS)
    )
    result = corpus_pipeline.run(spark, data_dir, out)

    filtered, deduplicated, redacted, mixed = (
        StoredTable(spark, f"{out}/{name}").read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert [row[0] for row in tuples(filtered)] == [*range(60), 100, 101, 104]
    assert [row[0] for row in tuples(deduplicated)] == [*range(60), 104]
    assert_same_rows(
        redacted,
        make_document_table(
            [*CLEAN_ROWS, (104, generate_text(104, 90) + " [EMAIL]", "en", "s0")]
        ),
    )
    assert set(tuples(mixed)) <= set(tuples(redacted))
    assert Counter(row[3] for row in tuples(mixed)) == pytest.approx(
        {"s0": 42, "s1": 33, "s2": 16.5}, abs=0.6
    )
    assert_same_rows(
        pieces.decode(result, pieces.load_vocabulary()).select("doc_id", "decoded"),
        mixed.select("doc_id", "text"),
    )

    monkeypatch.setattr(DataFrameWriter, "parquet", None)
    assert_same_rows(corpus_pipeline.run(spark, data_dir, out), result)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_all_stages_handle_edge_cases_and_empty_input(spark, pool, rows):
    docs = with_conflicting_columns(
        documents(spark, rows), "score ids spans size old_length n_tokens"
    )
    results = list(
        pool.map(
            lambda stage: stage[1](spark, docs, "unused").toArrow(),
            corpus_pipeline.STAGES,
        )
    )
    assert all(
        result.schema.types == make_document_table([]).schema.types
        for result in results[:-1]
    )
    assert all(bool(result.num_rows) == bool(rows) for result in results)
    assert results[2].num_rows == results[4].num_rows == len(rows)
