"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

Text is split into lowercase alphabetic words, each padded with a space on both sides, from which all
n-grams of one to three characters are extracted. A profile lists the most frequent n-grams, with ties
broken by code point order.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.llm.arrays import (
    lookup_sorted_indices,
    map_texts,
    concat_ranges,
    find_run_starts,
    iter_text_slices,
    get_utf8_buffers,
    value_counts,
)
from clubstats.llm.corpus import with_struct_fields

UNDETERMINED = "und"

LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300

# Below this score, most of a text's n-grams are missing from even the closest language profile.
MIN_SCORE = 0.4

# An n-gram is packed as three code points, right-padded with zeros. The higher bits hold its text's row index.
CHAR_BITS = 18
GRAM_BITS = 3 * CHAR_BITS
GRAM_MASK = (1 << GRAM_BITS) - 1
BLANK = ord(" ")

Profiles = Mapping[str, Sequence[str]]


def _pack_ngram(ngram: str) -> int:
    first, second, third = map(ord, ngram.ljust(3, "\0"))
    return (first << CHAR_BITS | second) << CHAR_BITS | third


def _unpack_ngram(ngram: int) -> str:
    return "".join(
        chr((ngram >> position * CHAR_BITS) % (1 << CHAR_BITS))
        for position in (2, 1, 0)
    ).rstrip("\0")


def _normalize_code_point(code_point: int) -> int:
    """Lowercase a letter or combining mark, and map anything else to a space."""
    is_word_char = (
        unicodedata.category(chr(code_point))[0] in "LM" and code_point < 1 << CHAR_BITS
    )
    return ord(chr(code_point).lower()[0]) if is_word_char else BLANK


def _sum_runs(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = find_run_starts(keys)
    return keys[starts], np.add.reduceat(counts, starts)


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams in ascending order and their counts, aggregated by ``group_ids``."""
    padded = pc.binary_join_element_wise("", texts, " ", " ")
    code_points = np.frombuffer(
        get_utf8_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    normalization_table = np.bincount(code_points)
    alphabet = np.flatnonzero(normalization_table)
    normalization_table[alphabet] = [
        _normalize_code_point(code_point) for code_point in alphabet.tolist()
    ]
    chars = normalization_table[code_points]
    group_bits = np.repeat(
        group_ids.astype(np.int64) << CHAR_BITS, pc.utf8_length(padded)
    )

    # Only trigrams need sorting to be counted; shorter n-grams are derived from their prefixes.
    trigrams, trigram_counts = value_counts(
        ((group_bits[:-2] | chars[:-2]) << CHAR_BITS | chars[1:-1]) << CHAR_BITS
        | chars[2:]
    )
    bigrams, bigram_counts = _sum_runs(trigrams >> CHAR_BITS, trigram_counts)
    unigrams, unigram_counts = _sum_runs(bigrams >> CHAR_BITS, bigram_counts)
    char_mask = (1 << CHAR_BITS) - 1
    bigram_mask = (1 << 2 * CHAR_BITS) - 1
    is_within_word = np.concatenate(
        [
            unigrams & char_mask != BLANK,
            bigrams & bigram_mask != BLANK << CHAR_BITS | BLANK,
            trigrams >> CHAR_BITS & char_mask != BLANK,
        ]
    )
    ngrams = np.concatenate(
        [unigrams << 2 * CHAR_BITS, bigrams << CHAR_BITS, trigrams]
    )[is_within_word]
    order = np.argsort(ngrams, kind="stable")
    return (
        ngrams[order],
        np.concatenate([unigram_counts, bigram_counts, trigram_counts])[is_within_word][
            order
        ],
    )


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, partial_counts = batch["lang"], []
        for texts in iter_text_slices(batch["text"].cast(pa.string())):
            languages = labels[: len(texts)].dictionary_encode()
            labels = labels[len(texts) :]
            ngrams, counts = _count_ngrams(texts, languages.indices.to_numpy())
            lang = languages.dictionary.take(ngrams >> GRAM_BITS)
            partial_counts.append(
                pa.table({"lang": lang, "gram": ngrams & GRAM_MASK, "n": counts})
            )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from totals.select(["lang", "gram", "n_sum"]).to_batches()


def learn_profiles(documents: DataFrame, size: int = LANGUAGE_PROFILE_SIZE) -> Profiles:
    """Return the ``size`` most frequent n-grams per ``lang``, counted over the full ``text`` of every document.

    Rows with a null in either column are skipped, and duplicate rows are counted each time. Empty input
    produces no profiles. Only the profiles are collected to the driver: ``size`` n-grams per language.
    """
    labelled = documents.select(F.col("lang").cast("string"), "text").dropna()
    counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram long, n_sum long"
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n_sum").alias("n"))
        .select("lang", rank.alias("rank"), "gram")
    )
    profiles = {}
    for lang, _, ngram in sorted(ranked.where(F.col("rank") <= size).collect()):
        profiles.setdefault(lang, []).append(_unpack_ngram(ngram))
    return profiles


def _build_document_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated profiles of all texts as packed n-grams, and the length of each profile."""
    ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    row_indices = ngrams >> GRAM_BITS
    # Each n-gram's index in ascending order breaks ties within a text, and is recovered from the sorted keys.
    sort_keys = np.sort(
        (row_indices * (counts.max(initial=0) + 1) - counts) * len(ngrams)
        + np.arange(len(ngrams))
    )
    starts = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    lengths = np.minimum(np.diff(starts), size)
    return (
        ngrams[sort_keys[concat_ranges(starts[:-1], lengths)] % len(ngrams)]
        & GRAM_MASK,
        lengths,
    )


def _predict_language(profiles: Profiles, size: int, penalty: int) -> Column:
    languages = sorted(profiles)
    labels = pa.array([*languages, UNDETERMINED])
    vocabulary = np.array(
        sorted(
            {_pack_ngram(ngram) for profile in profiles.values() for ngram in profile}
        ),
        np.int64,
    )
    # The last row is for out-of-vocabulary n-grams. The fill value gives missing n-grams the full penalty at any rank.
    language_ranks = np.full(
        (len(vocabulary) + 1, max(len(languages), 1)), penalty + size, np.int32
    )
    for lang_index, lang in enumerate(languages):
        language_ranks[
            np.searchsorted(
                vocabulary, [_pack_ngram(ngram) for ngram in profiles[lang]]
            ),
            lang_index,
        ] = range(len(profiles[lang]))

    def predict(texts: pa.Array) -> pa.Array:
        ngrams, lengths = _build_document_profiles(texts, size)
        doc_ranks = concat_ranges(0, lengths).astype(np.int32)[:, None]
        out_of_place = np.minimum(
            np.abs(
                language_ranks.take(lookup_sorted_indices(ngrams, vocabulary), axis=0)
                - doc_ranks
            ),
            penalty,
        )
        nonempty_rows = np.flatnonzero(lengths)
        distances = np.add.reduceat(
            out_of_place, (np.cumsum(lengths) - lengths)[nonempty_rows], dtype=np.int64
        )
        label_indices = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        label_indices[nonempty_rows] = distances.argmin(axis=1)
        scores[nonempty_rows] = 1 - distances.min(axis=1) / (
            penalty * lengths[nonempty_rows]
        )
        has_no_letters = np.array(
            [not any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        label_indices[has_no_letters], scores[has_no_letters] = len(languages), 0.0
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), pa.array(scores)], ["lang_pred", "score"]
        )

    return map_texts(predict, "lang_pred string, score double", "text")


def detect_language(
    documents: DataFrame,
    profiles: Profiles,
    size: int = DOCUMENT_PROFILE_SIZE,
    penalty: int = LANGUAGE_PROFILE_SIZE,
) -> DataFrame:
    """Add ``lang_pred``, the language with the smallest out-of-place distance to the full text, and its ``score``.

    Each of a text's ``size`` most frequent n-grams contributes its rank difference from the language
    profile, or ``penalty`` if it is missing. The score is 1 at zero distance and 0 if all n-grams are
    missing. Ties are broken by language name. The result is ``und`` with score 0 if the text is null or
    has no letters, or if there are no profiles. All rows are preserved, and existing ``lang_pred`` and
    ``score`` columns are replaced.
    """
    return with_struct_fields(documents, _predict_language(profiles, size, penalty))


def keep_known_languages(
    documents: DataFrame, profiles: Profiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop documents that ``detect_language`` labels ``und`` or scores below ``min_score``.

    A null ``lang`` is filled with the prediction. Without profiles, languages cannot be checked, so
    only documents with no letters are dropped.
    """
    predictions = detect_language(documents, profiles)
    if not profiles:
        return predictions.where(F.col("text").rlike(r"\p{L}"))
    confident_predictions = predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return confident_predictions.withColumn("lang", F.coalesce("lang", "lang_pred"))
