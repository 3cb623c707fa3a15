"""SentencePiece byte-pair encoding through a table of prefixes, and decoding.

A sequence of tokens is what merging would make of its text exactly if each two neighbours are what
merging makes of their own text. So every prefix of a text has one possible last token: among the
pieces that an automaton finds ending there, the one that is compatible with the last token of the
prefix before it. The ids are then read off that table from the end.

Texts are first cut wherever no piece could reach across, and each distinct segment is encoded once.
"""

import math
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.llm.arrays import map_texts, get_utf8_buffers

MODEL_NAME = "piece_bpe_32k.model"

# How a model spells a space.
SPACE_MARKER = "▁"

# Long slices repeat more segments. A task forgets its segments and pairs once it knows this many.
ENCODE_SLICE_BYTES = 4 << 20
MAX_CACHE_SIZE = 400_000

# These come out differently under any other kind of model, normalization or handling of spaces.
PROBE_TEXTS = (
    "Unbelievably thorough tokenizers, 2024.",
    "  two  spaces\t\n",
    "ﬁne Ｗidth ①\U0001d518͸",
)


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces by id, with plain spaces. Only ``merge_ranks`` can match text; lower ranks merge first."""

    pieces: Sequence[str]
    merge_ranks: dict[str, float]
    byte_ids: Sequence[int]
    control_ids: Sequence[int]
    begin_id: int
    end_id: int


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Read a model file, by default ``MODEL_NAME`` in the folder that ``TOKENIZER_DIR`` names.

    It must be a byte-pair model with byte fallback that puts a space before a text and otherwise leaves
    it as it is. Any other raises ``ValueError``.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = list(range(model.get_piece_size()))
    pieces = [piece.replace(SPACE_MARKER, " ") for piece in model.id_to_piece(ids)]
    pieces[model.unk_id()] = model.decode([model.unk_id()])
    byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    control_ids = [
        token for token, is_control in enumerate(model.is_control(ids)) if is_control
    ]
    special = {model.unk_id(), *byte_ids, *control_ids}
    ranks = {
        pieces[token]: -score
        for token, score in enumerate(model.get_score(ids))
        if token not in special
    }
    vocabulary = Vocabulary(
        pieces, ranks, byte_ids, control_ids, model.bos_id(), model.eos_id()
    )
    encoded = Encoder(vocabulary).encode(pa.array(PROBE_TEXTS)).to_pylist()
    if model.unk_id() in byte_ids or encoded != model.encode(
        list(PROBE_TEXTS), add_bos=True, add_eos=True
    ):
        raise ValueError(
            f"{model_path} is not a byte-pair model with byte fallback and without normalization"
        )
    return vocabulary


class Encoder:
    """Encodes texts inside one task. Its tables are built on first use."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._histories: dict[str, list[tuple[str, str, float]]] = {}
        self._compatible: dict[tuple[str, str], bool] = {}
        self._segments: dict[str, tuple[int, ...]] = {}

    @cached_property
    def _ids(self) -> dict[str, int]:
        ranks = self._vocabulary.merge_ranks
        return {
            piece: token
            for token, piece in enumerate(self._vocabulary.pieces)
            if piece in ranks
        }

    @cached_property
    def _automaton(self) -> "ahocorasick.Automaton":
        """Finds the pieces of several characters; at each end, the longest comes first."""
        automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _can_cut(self) -> np.ndarray:
        """For each two bytes, whether a new character begins between them that no piece joins to the one before."""
        data, offsets = get_utf8_buffers(pa.array(list(self._ids)))
        inner = np.setdiff1d(np.arange(len(data)), offsets, assume_unique=True)
        can_cut = np.ones((256, 256), bool)
        can_cut[data[inner - 1], data[inner]] = False
        can_cut[:, 0x80:0xC0] = False
        return can_cut.ravel()

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """The first part, the last part and the rank of the next merge, at each step of merging a piece's text."""
        if piece not in self._histories:
            ranks = self._vocabulary.merge_ranks
            parts = list(piece)
            steps = []
            while not steps or steps[-1][2] < math.inf:
                merges = (
                    (ranks.get(left + right, math.inf), at)
                    for at, (left, right) in enumerate(pairwise(parts))
                )
                rank, at = min(merges, default=(math.inf, 0))
                steps.append((parts[0], parts[-1], rank))
                parts[at : at + 2] = ["".join(parts[at : at + 2])]
            self._histories[piece] = steps
        return self._histories[piece]

    def _is_compatible(self, left: str, right: str) -> bool:
        """Whether merging the text of two tokens gives those two. An empty ``left`` is the start of a segment."""
        on_right = self._history(right)
        if on_right[-1][0] != right or not left:
            return on_right[-1][0] == right
        on_left = self._history(left)
        left_step = 0
        right_step = 0
        # Replay both histories. Among merges of equal rank, the leftmost goes first.
        while True:
            (_, tail, left_rank), (head, _, right_rank) = (
                on_left[left_step],
                on_right[right_step],
            )
            across = self._vocabulary.merge_ranks.get(tail + head, math.inf)
            if across < left_rank and across <= right_rank:
                return False
            if right_rank < left_rank:
                right_step += 1
            elif left_rank < math.inf:
                left_step += 1
            else:
                return True

    def _encode_segment(self, segment: str) -> tuple[int, ...]:
        # A prefix ends in its last character, unless a longer piece proves compatible.
        last_token = ["", *segment]
        compatible = self._compatible
        settled = -1
        for end, piece in self._automaton.iter(segment):
            if end != settled:
                pair = last_token[end + 1 - len(piece)], piece
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._is_compatible(*pair)
                if fits:
                    last_token[end + 1], settled = piece, end

        ids, known, end = [], self._ids, len(segment)
        while token := last_token[end]:
            if token in known:
                ids.append(known[token])
            else:
                ids.extend(
                    self._vocabulary.byte_ids[byte] for byte in reversed(token.encode())
                )
            end -= len(token)
        self._segments[segment] = encoded = tuple(reversed(ids))
        return encoded

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, between the begin and end ids."""
        for memory in (self._segments, self._compatible):
            if len(memory) > MAX_CACHE_SIZE:
                memory.clear()
        spaced = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARKER, " "), " "
        )
        data, offsets = get_utf8_buffers(pc.if_else(pc.equal(texts, ""), "", spaced))
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()

        recall = self._segments.get
        encode = self._encode_segment
        distinct = [
            recall(segment) or encode(segment)
            for segment in segments.dictionary.to_numpy(False)
        ]
        encoded = pa.array(distinct, pa.list_(pa.int32())).take(segments.indices)
        bounds = encoded.offsets.to_numpy()[np.searchsorted(cuts, offsets)]
        marks = np.tile(
            [self._vocabulary.begin_id, self._vocabulary.end_id], len(texts)
        )
        ids = np.insert(encoded.values.to_numpy(), np.repeat(bounds, 2)[1:-1], marks)
        return pa.ListArray.from_arrays(bounds + 2 * np.arange(len(bounds)), ids)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``: each whole ``text`` as the sentencepiece library encodes it, with begin and end ids.

    A null or empty text gives just those two. Time is linear in the length of a text, even one
    without spaces. Every row stays, and a column named ``ids`` is replaced.
    """
    return documents.withColumn(
        "ids",
        map_texts(Encoder(vocabulary).encode, "array<int>", "text", ENCODE_SLICE_BYTES),
    )


def make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """A function that decodes lists of ids inside one task."""
    # Neither 0xFE nor 0xFF occurs in UTF-8, so the first can stand for both, and the second for a control id.
    surfaces = [piece.encode() for piece in vocabulary.pieces]
    for byte, token in enumerate(vocabulary.byte_ids):
        surfaces[token] = bytes([min(byte, 0xFE)])
    for token in vocabulary.control_ids:
        surfaces[token] = b"\xff"
    surfaces = pa.array(surfaces, pa.binary())
    opens_word = [
        piece.startswith(" ") and piece in vocabulary.merge_ranks
        for piece in vocabulary.pieces
    ]

    def text_of(tokens: np.ndarray, spelled: bytes) -> str:
        body = spelled.lstrip(b"\xff")
        if body and opens_word[tokens[len(spelled) - len(body)]]:
            body = body[1:]
        try:
            return body.rstrip(b"\xff").decode()
        except UnicodeDecodeError:
            return re.sub(
                "[\udc80-\udcfe]", "�", body.decode(errors="surrogateescape")
            ).replace("\udcff", "")

    def of_batch(lists: pa.Array) -> pa.Array:
        tokens = lists.flatten()
        if tokens.null_count:
            raise ValueError("a list of ids holds a null")
        data, offsets = get_utf8_buffers(surfaces.take(tokens))
        bounds, tokens = (
            np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()]),
            tokens.to_numpy(),
        )
        texts = [
            text_of(tokens[a:b], data[offsets[a] : offsets[b]].tobytes())
            for a, b in pairwise(bounds)
        ]
        return pa.array(texts, pa.string())

    return of_batch


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``: the text of the array ``ids``, as the sentencepiece library decodes it.

    A null or empty array gives the empty text, and each byte that is not valid UTF-8 gives U+FFFD. An
    id that is null or outside the vocabulary is an error. Every row stays, and ``decoded`` is replaced.
    """
    return rows.withColumn(
        "decoded", F.arrow_udf(make_decoder(vocabulary), "string")("ids")
    )
