"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import hashlib
import os
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import sentencepiece

from clubstats.llm import jobs, pieces
from tests.llm.support import (
    write_data_dir,
    make_document_table,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_table, tuples


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{pieces.MODEL_NAME}"
    )


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


def test_encode_matches_sentencepiece(library, vocabulary):
    rng = random.Random(1)
    tokens = list(vocabulary.merge_ranks)
    texts = [" " * n + suffix for n in range(70) for suffix in ("", "a", "\n")]
    texts += [character * n for character in "-=*.a\r▁" for n in range(50)]
    texts += ["<s>", "</s> <unk>", "<0x41>", "\0", "�", "a▁b ▁", "é \U0010ffff"]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(5000)]
    texts += [
        "".join(rng.choices("ab  \r\n;)eé漢😀͸", k=rng.randrange(40)))
        for _ in range(5000)
    ]
    assert pieces.Encoder(vocabulary).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts, add_bos=True, add_eos=True)


@pytest.mark.parametrize("seed", range(30))
def test_encoder_matches_naive_bpe_with_random_ranks(seed):
    """Random ranks cover ties, unreachable pieces, and pieces that outrank their own components."""
    rng = random.Random(seed)
    multichar_pieces = [
        "".join(letters)
        for n in (2, 3, 4)
        for letters in product("ab", repeat=n)
        if rng.random() < 0.6
    ]
    ranks = {piece: rng.randrange(5) for piece in [" ", "a", "b", *multichar_pieces]}
    tokens = ["<s>", "</s>", *ranks]

    def encode_naive_bpe(text):
        parts = list(text)
        while merges := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            pos = min(merges)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [0, *map(tokens.index, parts), 1]

    texts = [
        "".join(letters) for n in range(1, 10) for letters in product("ab", repeat=n)
    ]
    encoder = pieces.Encoder(pieces.Vocabulary(tokens, ranks, [], [0, 1], 0, 1))
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_naive_bpe(" " + text) for text in texts
    ]


def test_decode_matches_sentencepiece_on_random_ids(spark, library, vocabulary):
    rng = random.Random(1)
    candidate_ids = [
        0,
        1,
        2,
        *(
            vocabulary.byte_ids[byte]
            for byte in " é漢😀▁".encode() + b"\xfe\xff\xed\xa0"
        ),
        *library.encode("a  b c,"),
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(5000)]
    decoded = pieces.decode(
        spark.createDataFrame(pa.table({"n": range(5001), "ids": [*sequences, None]})),
        vocabulary,
    )
    assert tuples(decoded.select("n", "decoded")) == list(
        enumerate([*(library.decode(ids) for ids in sequences), ""])
    )


def test_tokenize_job_matches_sentencepiece_on_sample_and_edge_cases(
    spark, library, sample_dir, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *((row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")),
    ]

    def build_expected_row(doc_id, text, *_):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        contents = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )

    result = jobs.tokenize_documents(
        spark, write_data_dir(tmp_path, documents=make_document_table(rows))
    )
    assert_same_rows(result, [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize("rows", [[(1, None), (2, "")], []], ids=["blank", "empty"])
def test_conflicting_columns_are_overwritten(spark, vocabulary, rows):
    docs = with_conflicting_columns(documents(spark, rows), "ids decoded")
    result = pieces.decode(pieces.encode(docs, vocabulary), vocabulary)
    assert result.columns == docs.columns and tuples(
        result.select("ids", "decoded")
    ) == [([1, 2], "")] * len(rows)
