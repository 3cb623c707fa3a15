"""Tests for PII detection with regex patterns and the semi-Markov CRF. All names, numbers and secrets are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pytest

from clubstats.llm import jobs
from clubstats.llm.pii import detection, semi_crf
from clubstats.llm.pii.examples import SPANS_TYPE, example
from clubstats.llm.pii.patterns import pattern_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    make_document_table,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_table, tuples


def _extract_digits(text):
    return re.sub("[^0-9]", "", text)


def _is_luhn_valid(digits):
    return (
        sum(
            int(d) if i % 2 == 0 else int("0246813579"[int(d)])
            for i, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(_extract_digits(value)) <= 19
        and _is_luhn_valid(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return detection.build_default_model(spark)


def test_optimized_patterns_match_reference():
    rng = random.Random(1)
    fragments = [
        *"@@..--++  ()_%é٣\n",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "0",
        "255",
        "256",
        "007",
        "1.2.",
        "4111 1111 ",
        "1111 1111",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(30_000)
    ]
    expected = [reference_spans(text) for text in texts]
    assert [pattern_spans(text) for text in texts] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(REFERENCE_RULES)


def _enumerate_segmentations(n_tokens, max_length, n_kinds, start=0):
    if start == n_tokens:
        yield []
        return
    yield from _enumerate_segmentations(n_tokens, max_length, n_kinds, start + 1)
    for end in range(start + 1, min(start + max_length, n_tokens) + 1):
        for kind in range(n_kinds):
            yield from (
                [(start, end, kind), *rest]
                for rest in _enumerate_segmentations(n_tokens, max_length, n_kinds, end)
            )


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, (6, 3, 2, 1))
    transition_scores = rng.normal(0, 2, (2, 2))
    scores[rng.random(scores.shape) < 0.3] = -np.inf

    def get_transitions(segmentation):
        return [
            (a[2], b[2]) for a, b in zip(segmentation, segmentation[1:]) if a[1] == b[0]
        ]

    def score_segmentation(segmentation):
        segment_score = sum(
            scores[a, b - a - 1, kind, 0] for a, b, kind in segmentation
        )
        return segment_score + sum(
            transition_scores[pair] for pair in get_transitions(segmentation)
        )

    segmentations = list(_enumerate_segmentations(6, 3, 2))
    total_scores = np.array(
        [score_segmentation(segmentation) for segmentation in segmentations]
    )
    segments = {
        (a, b, kind, scores[a, b - a - 1, kind, 0])
        for segmentation in segmentations
        for a, b, kind in segmentation
    }
    assert (
        semi_crf.viterbi_decode(list(segments), transition_scores)
        == segmentations[total_scores.argmax()]
    )

    marginals = np.zeros(scores.shape)
    transition_counts = np.zeros((2, 2))
    for segmentation, probability in zip(
        segmentations, np.exp(total_scores) / np.exp(total_scores).sum()
    ):
        for a, b, kind in segmentation:
            marginals[a, b - a - 1, kind] += probability
        for pair in get_transitions(segmentation):
            transition_counts[pair] += probability
    for actual, expected in zip(
        semi_crf.forward_backward(scores, transition_scores),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_predicts_exact_spans_and_labels_on_held_out_sentences(model):
    texts, labels = zip(*map(example, range(10**6, 10**6 + 1000)))
    predicted = semi_crf.predict(model, texts)
    n_correct = sum(
        len(set(actual) & set(expected)) for actual, expected in zip(predicted, labels)
    )
    assert n_correct >= 0.97 * max(sum(map(len, predicted)), sum(map(len, labels)))


def test_redacts_handwritten_sentences(spark, model):
    expected = {
        "Yesterday Dr. Quillfeather moved to 42 Elmwood Avenue.": "Yesterday Dr. [NAME] moved to [ADDRESS].",
        "Ask Maria Zubizarreta, or call (555) 010-4477!": "Ask [NAME], or call [LOCAL_PHONE]!",
        "😀 a.b@mail.example.com uses 10.0.0.1 and +1 (555) 010-9999": "😀 [EMAIL] uses [IP] and [PHONE]",
        "paid by 4111 1111 1111 1111, not by 4111 1111 1111 1112": "paid by [CARD], not by [ACCOUNT]",
        'set token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" first': 'set token = "[SECRET]" first',
        "write to kim [at] example [dot] org soon": "write to [SPELLED_EMAIL] soon",
        "They were born on 14 March 1975 (ssn: 000-12-3456).": "They were born on [BIRTH_DATE] (ssn: [NATIONAL_ID]).",
    }
    texts_without_pii = [
        "Licensed under the Apache License, Version 2.0.",
        "In 1999 New York spent $1,250,000, up 12%.",
        None,
        "",
    ]
    rows = list(enumerate([*expected, *texts_without_pii]))
    redacted = detection.redact(documents(spark, rows), model)
    assert tuples(redacted.select("doc_id", "text")) == list(
        enumerate([*expected.values(), *texts_without_pii])
    )


def test_detects_spans_at_end_of_long_texts(model):
    start_time = time.perf_counter()
    for body in (
        *EDGE_CASE_TEXTS[1:],
        "7" * 100_000,
        "1 " * 20_000,
        "a@" * 50_000,
        "Abc " * 20_000,
        "+1." * 10_000,
    ):
        text = f"{body}\nSigned: Laura Vandersloot, laura@example.org"
        [(_, spans)] = detection._detect_spans([text], model)
        assert {"Laura Vandersloot", "laura@example.org"} <= {
            text[start:end] for _, start, end in spans
        }
    assert time.perf_counter() - start_time < 60


def test_preserves_edge_case_rows_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "spans pattern_spans kind"
    )
    detected = detection.detect_pii(docs, model)
    assert sorted(detected.columns) == sorted(docs.columns)
    assert tuples(detected.select("spans", "pattern_spans", "kind")) == [
        ([], [], "clash")
    ] * len(make_edge_case_rows())
    assert_same_rows(detection.redact(docs, model), docs)
    assert detection.detect_pii(documents(spark, []), model).isEmpty()


def test_model_learns_custom_labels(spark):
    """The two labels can only be distinguished by the word preceding the code."""
    kind_by_word = {"bed": "patient", "row": "seat"}
    rows = [
        (f"{word} X{n} {generate_text(n, 2)}", [(kind, 4, 8)])
        for word, kind in kind_by_word.items()
        for n in range(100, 300)
    ]
    schema = f"text string, spans {SPANS_TYPE}"
    trained_model = semi_crf.train(
        spark.createDataFrame([*rows, (None, None), ("no anchor", [])], schema)
    )
    assert semi_crf.predict(trained_model, ["bed Y777 hely", "row Y777 hely"]) == [
        [("patient", 4, 8)],
        [("seat", 4, 8)],
    ]
    assert semi_crf.predict(
        semi_crf.train(spark.createDataFrame([], schema)), ["bed Y777"]
    ) == [[]]


def test_job_lists_pattern_spans_first_and_finds_no_pii_in_plain_text(
    spark, sample_dir, tmp_path
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")
    } | {-1: None}
    result = tuples(
        jobs.personal_data(
            spark,
            write_data_dir(tmp_path, documents=make_document_table(texts.items())),
        )
    )
    assert [row[0] for row in result] == sorted(texts)
    for doc_id, *counts, digest, serialized_spans in result:
        text = texts[doc_id] or ""
        expected = reference_spans(text)
        expected_prefix = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(
            expected_prefix.encode()
        ).hexdigest() and serialized_spans.startswith(expected_prefix)
        assert bool(serialized_spans) == bool(
            expected
            or re.search("[0-9A-Fa-f]{15}[0-9]|[0-9][0-9A-Fa-f]{15}|555-", text)
        )
