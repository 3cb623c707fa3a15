"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A text is split into labelled segments of bounded length and single outside tokens. A segmentation's score
is the sum of its segments' feature weights, plus a transition weight for each pair of adjacent segments.
Outside tokens score zero, since their weight can be absorbed into the segment length feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.llm.corpus import materialize
from clubstats.llm.pii.patterns import Span
from clubstats.llm.pii.segments import (
    FEATURE_BITS,
    MAX_TOKENS,
    TokenWindow,
    TokenBatch,
    extract_token_windows,
)

MAX_TRAINING_ROWS = 20_000
N_SHARDS = 4
N_EPOCHS = 6
TRAIN_BATCH_SIZE = 64
LEARNING_RATE = 0.3

# Parameters below this magnitude do not affect predictions and make up most of a shard's model.
PRUNING_THRESHOLD = 0.02

# Number of start tokens whose candidates are scored in one batch.
TOKENS_PER_BATCH = 8192


@dataclass(frozen=True)
class SpanModel:
    """Feature weights ``weights[feature, kind]`` and transition weights ``touching[previous_kind, next_kind]``."""

    kinds: Sequence[str]
    parameters: np.ndarray

    @classmethod
    def untrained(cls, kinds: Sequence[str]) -> "SpanModel":
        return cls(
            kinds, np.zeros(((1 << FEATURE_BITS) + len(kinds), len(kinds)), np.float32)
        )

    @property
    def weights(self) -> np.ndarray:
        return self.parameters[: 1 << FEATURE_BITS]

    @property
    def touching(self) -> np.ndarray:
        return self.parameters[1 << FEATURE_BITS :]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each candidate's score for each kind."""
        return sum(self.weights.take(column, axis=0) for column in features.T)


def viterbi_decode(
    segments: Sequence[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the best segmentation of the scored ``segments`` as (first token, end, kind) tuples.

    The Viterbi recursion visits only positions where a segment starts or ends.
    Each path is a score and a linked list of segments. Ties go to the first path found.
    """
    paths_by_end: dict[int, dict[int, tuple]] = {end: {} for _, end, _, _ in segments}
    segments_by_start = {
        first: list(group)
        for first, group in groupby(sorted(segments), lambda segment: segment[0])
    }
    outside = (0.0, None)
    for position in sorted({*segments_by_start, *paths_by_end}):
        incoming = paths_by_end.pop(position, {})
        for first, end, kind, score in segments_by_start.get(position, ()):
            options = [
                outside,
                *(
                    (total + transitions[prev, kind], path)
                    for prev, (total, path) in incoming.items()
                ),
            ]
            total, path = max(options, key=lambda option: option[0])
            if (
                kind not in paths_by_end[end]
                or total + score > paths_by_end[end][kind][0]
            ):
                paths_by_end[end][kind] = (total + score, ((first, end, kind), path))
        outside = max([outside, *incoming.values()], key=lambda option: option[0])
    best_segments, path = [], outside[1]
    while path:
        segment, path = path
        best_segments.append(segment)
    return best_segments[::-1]


def predict(model: SpanModel, texts: Sequence[str]) -> list[list[Span]]:
    """Return the spans of each text's best segmentation, in text order."""
    predictions = [[] for _ in texts]
    row_windows = [
        (row, window)
        for row, text in enumerate(texts)
        for window in extract_token_windows(text)
    ]
    if not row_windows or not model.kinds:
        return predictions
    tokens = TokenBatch([window for _, window in row_windows])
    # Prune segments that cannot outscore outside tokens even with the best transitions on both sides.
    min_scores = -(
        model.touching.max(axis=0).clip(min=0) + model.touching.max(axis=1).clip(min=0)
    )
    viable_segments = []
    for start in range(0, len(tokens.real), TOKENS_PER_BATCH):
        candidates = tokens.candidates(tokens.real[start : start + TOKENS_PER_BATCH])
        scores = model.scores(candidates.features)
        rows, kinds = np.nonzero(scores > min_scores)
        first = candidates.first[rows]
        columns = (
            candidates.stretch[rows],
            first,
            first + candidates.n_tokens[rows],
            kinds,
            scores[rows, kinds],
        )
        viable_segments.extend(zip(*(column.tolist() for column in columns)))
    for window_id, segments in groupby(viable_segments, lambda segment: segment[0]):
        row, window = row_windows[window_id]
        for first, end, kind in viterbi_decode(
            [segment[1:] for segment in segments], model.touching
        ):
            predictions[row].append(
                (
                    model.kinds[kind],
                    int(window.spans[first, 0]),
                    int(window.spans[end - 1, 1]),
                )
            )
    return predictions


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = np.maximum(values.max(axis=axis, keepdims=True), -1e30)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(values - max_values).sum(axis=axis)) + max_values.squeeze(
            axis
        )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with the forward-backward algorithm.

    ``scores[first, length - 1, kind, sequence]`` is ``-inf`` where there is no candidate.
    """
    n_tokens, max_length, n_kinds, n_sequences = scores.shape
    # The last state represents an outside token or the start of the sequence.
    padded_transitions = np.pad(transitions, (0, 1))[:, :, None]
    forward = np.full((n_tokens + 1, n_kinds + 1, n_sequences), -np.inf)
    forward[0, -1] = 0
    incoming = np.empty_like(forward[:-1])
    for t in range(n_tokens):
        incoming[t] = _logsumexp(forward[t][:, None] + padded_transitions, 0)
        offsets = np.arange(min(max_length, t + 1))
        forward[t + 1, :-1] = _logsumexp(
            incoming[t - offsets, :-1] + scores[t - offsets, offsets], 0
        )
        forward[t + 1, -1] = incoming[t, -1]
    log_normalizer = _logsumexp(forward[-1], 0)

    backward = np.full((n_tokens + max_length, n_kinds + 1, n_sequences), -np.inf)
    backward[n_tokens] = -log_normalizer
    marginals = np.empty_like(scores)
    expected_transitions = np.zeros(transitions.shape)
    for t in reversed(range(n_tokens)):
        suffix_scores = scores[t] + backward[t + 1 : t + 1 + max_length, :-1]
        outgoing = padded_transitions + np.concatenate(
            [_logsumexp(suffix_scores, 0), backward[t + 1, -1:]]
        )
        backward[t] = _logsumexp(outgoing, 1)
        marginals[t] = np.exp(incoming[t, :-1] + suffix_scores)
        expected_transitions += np.exp(forward[t, :-1, None] + outgoing[:-1, :-1]).sum(
            axis=2
        )
    return marginals, expected_transitions


class _MiniBatch:
    """A mini-batch of labelled token windows for computing the log-likelihood gradient."""

    def __init__(
        self,
        examples: Sequence[tuple[TokenWindow, Sequence[dict]]],
        kinds: Sequence[str],
    ):
        tokens = TokenBatch([window for window, _ in examples])
        self._candidates = candidates = tokens.candidates(tokens.real)
        self._places = (
            candidates.first,
            candidates.n_tokens - 1,
            slice(None),
            candidates.stretch,
        )
        self._shape = (
            max(len(window.words) for window, _ in examples),
            MAX_TOKENS,
            len(kinds),
            len(examples),
        )
        features, self._feature_of = np.unique(candidates.features, return_inverse=True)
        self.rows = np.append(features, (1 << FEATURE_BITS) + np.arange(len(kinds)))

        targets = np.zeros(self._shape)
        self._true_touches = np.zeros((len(kinds), len(kinds)))
        for sequence, (window, spans) in enumerate(examples):
            starts, ends = (
                {offset: i for i, offset in enumerate(offsets)}
                for offsets in window.spans.T.tolist()
            )
            kind_by_last_token = {}
            for span in sorted(spans, key=lambda span: span["start"]):
                first = starts.get(span["start"])
                last = ends.get(span["end"])
                kind = kinds.index(span["kind"])
                if (
                    first is not None
                    and last is not None
                    and 0 <= last - first < MAX_TOKENS
                ):
                    (
                        targets[first, last - first, kind, sequence],
                        kind_by_last_token[last],
                    ) = (1, kind)
                    if first - 1 in kind_by_last_token:
                        self._true_touches[kind_by_last_token[first - 1], kind] += 1
        self._true = targets[self._places]

    def gradient(self, model: SpanModel) -> np.ndarray:
        """Return observed minus expected counts for the parameter rows in ``self.rows``."""
        scores = np.full(self._shape, -np.inf)
        scores[self._places] = model.scores(self._candidates.features)
        marginals, expected_transitions = forward_backward(scores, model.touching)
        errors = np.repeat(
            (self._true - marginals[self._places]).T, self._feature_of.shape[1], axis=1
        )
        feature_grad = np.column_stack(
            [
                np.bincount(self._feature_of.ravel(), kind_errors)
                for kind_errors in errors
            ]
        )
        return np.concatenate([feature_grad, self._true_touches - expected_transitions])


def _fit_shard(examples: pa.Table, kinds: Sequence[str], n_epochs: int) -> pa.Table:
    """Maximize one shard's likelihood with AdaGrad and return the parameters left after pruning."""
    rows = examples.sort_by("draw").to_pylist()
    labelled_windows = [
        (window, row["spans"])
        for row in rows
        for window in extract_token_windows(row["text"])
    ]
    starts = range(0, len(labelled_windows), TRAIN_BATCH_SIZE)
    batches = [
        _MiniBatch(labelled_windows[start : start + TRAIN_BATCH_SIZE], kinds)
        for start in starts
    ]
    model = SpanModel.untrained(kinds)
    squared_grad_sum = np.full(model.parameters.shape, 0.01)
    for epoch in range(n_epochs):
        for batch in batches:
            gradient = batch.gradient(model)
            squared_grad_sum[batch.rows] += gradient**2
            model.parameters[batch.rows] += (
                LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[batch.rows])
            )
        if epoch == 0:
            # Reset the accumulator so the untrained model's large gradients do not shrink all later updates.
            squared_grad_sum[:] = 0.01
    index = np.flatnonzero(np.abs(model.parameters) >= PRUNING_THRESHOLD)
    return pa.table({"index": index, "value": model.parameters.ravel()[index]})


def train(
    examples: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_shards: int = N_SHARDS,
    n_epochs: int = N_EPOCHS,
) -> SpanModel:
    """Train a model on the ``text`` and ``spans`` columns, using a hash-based sample of at most ``max_rows`` rows.

    Shards are trained in parallel and their parameters averaged (Mann et al., 2009). Training is deterministic.
    Rows with nulls and spans that are not candidates are ignored. Without any spans, the model predicts nothing.
    """
    hashed = examples.select(
        "text", "spans", F.xxhash64("text", "spans").alias("draw")
    ).dropna()
    sample = materialize(
        hashed.orderBy("draw")
        .limit(max_rows)
        .withColumn("shard", F.pmod("draw", F.lit(n_shards)))
    )
    labels = sample.select("shard", F.explode_outer("spans.kind").alias("kind"))
    kinds, shards = labels.agg(
        F.sort_array(F.collect_set("kind")), F.collect_set("shard")
    ).first()
    model = SpanModel.untrained(kinds)
    if kinds:
        by_shard = sample.repartitionByRange(n_shards, "shard").groupBy("shard")
        shard_params = by_shard.applyInArrow(
            lambda rows: _fit_shard(rows, kinds, n_epochs), "index long, value float"
        )
        param_sums = (
            shard_params.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
        )
        model.parameters.flat[param_sums["index"].to_numpy()] = param_sums[
            "value"
        ].to_numpy() / len(shards)
    return model
