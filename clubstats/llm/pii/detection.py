"""Detect PII in documents and replace it with placeholders."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.llm.arrays import map_texts
from clubstats.llm.corpus import with_struct_fields
from clubstats.llm.pii.examples import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    generate_synthetic_examples,
)
from clubstats.llm.pii.patterns import PATTERN_KINDS, Span, pattern_spans
from clubstats.llm.pii.semi_crf import SpanModel, predict, train

# Most text has no candidate spans, so large slices are needed to fill the model's arrays.
DETECTION_SLICE_BYTES = 1 << 20


def build_default_model(spark: SparkSession) -> SpanModel:
    """Train a model for names, addresses, birth dates, ID and account numbers, secrets, and informal contact details.

    The training data is synthetic. A model trained on labelled text from the target corpus will perform better.
    """
    return train(generate_synthetic_examples(spark))


def _drop_contained_spans(
    matched: Sequence[Span], predicted: Sequence[Span]
) -> list[Span]:
    """Return the predicted spans that are not contained in any pattern match."""
    intervals = sorted(span[1:] for span in matched)
    starts = [start for start, _ in intervals]
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    return [
        (kind, start, end)
        for kind, start, end in predicted
        if end > max_ends[bisect_right(starts, start)]
    ]


def _detect_spans(
    texts: Sequence[str], model: SpanModel
) -> list[tuple[list[Span], list[Span]]]:
    """Return (pattern-matched spans, all spans) for each text."""
    kinds = [*PATTERN_KINDS, *model.kinds]
    detections = []
    for matched, predicted in zip(map(pattern_spans, texts), predict(model, texts)):
        spans = (
            matched + _drop_contained_spans(matched, predicted)
            if predicted
            else matched
        )
        detections.append(
            (matched, sorted(spans, key=lambda span: (kinds.index(span[0]), span[1])))
        )
    return detections


def detect_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``pattern_spans`` (pattern matches in each full ``text``) and ``spans`` (matches plus model predictions).

    Both are arrays of ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), ordered by kind
    (``PATTERN_KINDS``, then the model's) and start. The model never removes a match or adds a span
    inside one. Null or empty text has no spans, and runtime is linear in text length. All rows are
    preserved, and existing columns with these two names are overwritten.
    """
    result_type = pa.struct(
        [("pattern_spans", ARROW_SPANS_TYPE), ("spans", ARROW_SPANS_TYPE)]
    )

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans(texts.to_pylist(), model), result_type)

    schema = f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    return with_struct_fields(
        documents, map_texts(detect_batch, schema, "text", DETECTION_SLICE_BYTES)
    )


def _redact_text(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that ``detect_pii`` finds in ``text`` with its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first. Texts without spans,
    including nulls, are unchanged. All rows and other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        detections = _detect_spans(texts, model)
        redacted = [
            _redact_text(text, spans) if spans else None
            for text, (_, spans) in zip(texts, detections)
        ]
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text",
        F.coalesce(
            map_texts(redact_batch, "string", "text", DETECTION_SLICE_BYTES), "text"
        ),
    )
