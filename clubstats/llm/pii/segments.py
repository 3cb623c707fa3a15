"""Candidate segment generation and segment-level feature extraction.

A candidate is a sequence of up to ``MAX_TOKENS`` tokens on one line that contains an anchor: a digit, a
spelled-out @, or a capitalized word following another one or a title. Only text near an anchor is tokenized.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from clubstats.llm.arrays import lengths_to_offsets, concat_ranges, scramble
from clubstats.llm.pii.words import TITLES, WORD_CLASSES

MAX_TOKENS = 12
CONTEXT_TOKENS = 3
FEATURE_BITS = 18


def _build_letter_class(predicate) -> str:
    """Return the Basic Multilingual Plane letters matching ``predicate``, for use in a regex character class."""
    return "".join(filter(predicate, map(chr, range(0xD800))))


UPPER = _build_letter_class(str.isupper)
LOWER = _build_letter_class(str.islower)
AFTER_TITLE = "|".join(f"(?<={title}.)" for title in TITLES)

# The first pattern ends in its anchor, the second just before it. Both start with a character class for fast scanning.
ANCHOR_PATTERNS = (
    re.compile(r"[0-9\[(](?:(?<=[0-9])[^\W_]*|[aA][tT](?=[\])]))"),
    re.compile(rf"[{UPPER}][{LOWER}]++(?:\.(?:{AFTER_TITLE}))? (?=[{UPPER}][{LOWER}])"),
)
TOKEN = re.compile(r"[^\W_]+|\n|\S")

# Per-token attributes used to build features. The first three are hashes.
TOKEN_ATTRIBUTES = (
    "word",
    "shape",
    "word_class",
    "n_digits",
    "is_alnum",
    "is_line_end",
)


@dataclass(frozen=True)
class TokenWindow:
    """Consecutive tokens from one text, with their code point ranges and an anchor mask."""

    words: list[str]
    spans: np.ndarray
    is_anchor: np.ndarray


@dataclass(frozen=True)
class CandidateSegments:
    """Parallel arrays of each segment's window index, first token in that window, length and feature indices."""

    stretch: np.ndarray
    first: np.ndarray
    n_tokens: np.ndarray
    features: np.ndarray


def _reach(text: str, position: int, direction: int) -> int:
    """Return a window boundary far enough from an anchor to cover its longest segments and their context."""
    distance = 128
    while True:
        edge = min(max(position + direction * distance, 0), len(text))
        if (
            edge in (0, len(text))
            or len(TOKEN.findall(text, *sorted((position, edge))))
            > MAX_TOKENS + CONTEXT_TOKENS
        ):
            return edge
        distance *= 2


def extract_token_windows(text: str) -> Iterator[TokenWindow]:
    """Yield the token windows around a text's anchors. No candidate spans more than one window."""
    in_token, before_token = (
        [match.end() for match in pattern.finditer(text)] for pattern in ANCHOR_PATTERNS
    )
    anchors = sorted([end - 1 for end in in_token] + before_token)
    cursor = 0
    while cursor < len(anchors):
        first, cursor = cursor, cursor + 1
        while cursor < len(anchors) and _windows_overlap(
            text, anchors[cursor - 1], anchors[cursor]
        ):
            cursor += 1
        tokens = list(
            TOKEN.finditer(
                text,
                _reach(text, anchors[first], -1),
                _reach(text, anchors[cursor - 1], 1),
            )
        )
        spans = np.array([token.span() for token in tokens])
        is_anchor = np.zeros(len(tokens), bool)
        is_anchor[np.searchsorted(spans[:, 1], anchors[first:cursor], "right")] = True
        yield TokenWindow([token[0] for token in tokens], spans, is_anchor)


def _windows_overlap(text: str, left_anchor: int, right_anchor: int) -> bool:
    return right_anchor - left_anchor < 256 or _reach(text, left_anchor, 1) >= _reach(
        text, right_anchor, -1
    )


def _shape(word: str) -> str:
    if word.isdigit():
        return f"digits {min(len(word), 21)}"
    if word.isalpha():
        return (
            "lower"
            if word.islower()
            else "title" if word.istitle() else "upper" if word.isupper() else "mixed"
        )
    return f"code {min(len(word), 32).bit_length()}" if word.isalnum() else word


def _traits(word: str) -> tuple[int, ...]:
    lowercase, shape = word.lower(), _shape(word)
    n_digits = 0 if word.isalpha() else sum(map(str.isdigit, word))
    values = (
        shape if n_digits else lowercase,
        shape,
        WORD_CLASSES.get(lowercase, "" if word.isalnum() else word),
    )
    return (
        *(zlib.crc32(value.encode()) for value in values),
        n_digits,
        word.isalnum(),
        word == "\n",
    )


class TokenBatch:
    """Tokens from several windows, concatenated into arrays with newline padding between windows."""

    def __init__(self, parts: Sequence[TokenWindow]):
        padding = ["\n"] * CONTEXT_TOKENS
        words = [word for part in parts for word in (*padding, *part.words)] + [
            "\n"
        ] * (MAX_TOKENS + CONTEXT_TOKENS)
        vocabulary = {word: index for index, word in enumerate(dict.fromkeys(words))}
        attributes = np.array([_traits(word) for word in vocabulary], np.int64)[
            [vocabulary[word] for word in words]
        ]
        self._traits = dict(zip(TOKEN_ATTRIBUTES, attributes.T.copy()))

        lengths = np.array([len(part.words) for part in parts])
        self._starts = (
            lengths_to_offsets(lengths + CONTEXT_TOKENS)[:-1] + CONTEXT_TOKENS
        )
        self.real = concat_ranges(self._starts, lengths)
        self._spans = np.full((len(words), 2), -1)
        self._spans[self.real] = np.concatenate([part.spans for part in parts])
        self._traits["is_anchor"] = np.zeros(len(words), np.int64)
        self._traits["is_anchor"][self.real] = np.concatenate(
            [part.is_anchor for part in parts]
        )
        self._traits["is_glued"] = (
            self._spans[:, 0] == np.roll(self._spans[:, 1], 1)
        ).astype(np.int64)
        self._sums = {
            name: lengths_to_offsets(self._traits[name])
            for name in ("n_digits", "is_anchor", "is_line_end")
        }

    def _total(self, attribute: str, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._sums[attribute][end] - self._sums[attribute][first]

    def _sequence(
        self, attribute: str, first: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Compute an order-sensitive hash of one attribute over each segment's tokens."""
        hashes = np.zeros(len(first), np.int64)
        for i in range(MAX_TOKENS):
            hashes = np.where(
                first + i < end,
                hashes * 1_000_003 + self._traits[attribute][first + i] + 1,
                hashes,
            )
        return hashes

    def _features(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        word, shape, word_class, is_glued = (
            self._traits[name] for name in ("word", "shape", "word_class", "is_glued")
        )
        last = end - 1
        shapes = self._sequence("shape", first, end)
        classes = self._sequence("word_class", first, end)
        n_digits = np.minimum(self._total("n_digits", first, end), 21)
        n_chars = np.frexp(self._spans[last, 1] - self._spans[first, 0])[1]
        # Class of the nearest word before the segment, skipping punctuation.
        prev_class = np.zeros(len(first), np.int64)
        for offset in range(CONTEXT_TOKENS, 0, -1):
            prev_class = np.where(
                self._traits["is_alnum"][first - offset],
                word_class[first - offset],
                prev_class,
            )
        templates = (
            (),
            (end - first,),
            (n_digits,),
            (shapes,),
            (shapes, self._sequence("is_glued", first + 1, end)),
            (shapes, classes),
            (shapes, prev_class),
            (classes,),
            (prev_class,),
            (prev_class, word_class[first - 1], n_chars),
            (shape[first], word_class[first]),
            (shape[last], word_class[last]),
            (shape[first], shape[last], n_chars),
            (
                end - first > 1,
                word[first] == word[last],
                word[first - 1] == word[first],
                word[last] == word[end],
            ),
            (word_class[first - 1],),
            (word_class[first - 2], word_class[first - 1]),
            (shape[first - 1], is_glued[first], is_glued[first] & is_glued[first - 1]),
            (
                shape[end],
                is_glued[end],
                is_glued[end] & is_glued[end + 1] & self._traits["is_alnum"][end + 1],
            ),
            (word_class[end],),
            *((word[token],) for token in (first - 1, first, last, end)),
        )
        hashes = np.empty((len(first), len(templates)), np.uint64)
        for index, template in enumerate(templates):
            feature_hash = scramble(np.full(len(first), index + 1, np.uint64))
            for component in template:
                feature_hash = scramble(feature_hash + component.astype(np.uint64))
            hashes[:, index] = feature_hash
        return (hashes >> 64 - FEATURE_BITS).astype(np.int32)

    def candidates(self, start_indices: np.ndarray) -> CandidateSegments:
        """Return all candidates that start at ``start_indices``, a subset of ``real``, and end in a word or number."""
        first = np.repeat(start_indices, MAX_TOKENS)
        end = first + np.tile(np.arange(1, MAX_TOKENS + 1), len(start_indices))
        is_valid = (self._total("is_anchor", first, end) > 0) & (
            self._total("is_line_end", first, end) == 0
        )
        is_valid &= self._traits["is_alnum"][end - 1] == 1
        first, end = first[is_valid], end[is_valid]
        window_ids = np.searchsorted(self._starts, first, "right") - 1
        return CandidateSegments(
            window_ids,
            first - self._starts[window_ids],
            end - first,
            self._features(first, end),
        )
