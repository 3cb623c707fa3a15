"""Tests for language identification."""

import unicodedata
import zlib
from collections import Counter

from clubstats.llm import jobs, language
from tests.llm.support import (
    write_data_dir,
    make_document_table,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_table, records, tuples

TRAINING_ROWS = [
    (n, generate_text(n, 100, lang), lang)
    for n, lang in enumerate(["en", "fr", "ru"] * 20)
]


def reference_profile(texts, size):
    letters = "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " "
        for c in " ".join(texts)
    )
    padded = [f" {word} " for word in letters.split()]
    ngram_counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del ngram_counts[" "]
    return sorted(ngram_counts, key=lambda ngram: (-ngram_counts[ngram], ngram))[:size]


def reference_prediction(text, profiles):
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    doc_profile = reference_profile([text], 300)
    distance, lang = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else 1000
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (1000 * len(doc_profile))


def test_profiles_and_predictions_match_reference(spark):
    rows = [
        *TRAINING_ROWS,
        *make_edge_case_rows(),
        (70, "́", "en"),
        *((n, "a", "fr") for n in range(100, 1400)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "lang_pred SCORE gram"
    ).coalesce(1)
    profiles = language.learn_profiles(docs, size=250)
    texts_by_lang = {
        lang: [row[1] or "" for row in rows if row[2] == lang]
        for lang in ("en", "fr", "ru")
    }
    assert profiles == {
        lang: reference_profile(texts, 250) for lang, texts in texts_by_lang.items()
    }
    predicted = language.detect_language(docs, profiles).select(
        "doc_id", "lang_pred", "score"
    )
    assert_same_rows(
        predicted, [(row[0], *reference_prediction(row[1], profiles)) for row in rows]
    )


def test_ties_break_alphabetically_and_missing_profiles_or_text_are_undetermined(spark):
    docs = documents(spark, [(1, "漢")])
    output_columns = ["lang_pred", "score"]
    assert tuples(
        language.detect_language(docs, {"b": ["x"], "a": ["y"]}).select(*output_columns)
    ) == [("a", 0.0)]
    assert language.learn_profiles(documents(spark, [])) == {}
    assert tuples(language.detect_language(docs, {}).select(*output_columns)) == [
        ("und", 0.0)
    ]
    assert tuples(
        language.detect_language(documents(spark, [(1, None)]), {"a": ["y"]}).select(
            *output_columns
        )
    ) == [("und", 0.0)]


def test_filter_drops_only_unknown_languages(spark):
    profiles = language.learn_profiles(documents(spark, TRAINING_ROWS))
    rows = [
        (1, generate_text(99, 3, "fr"), None),
        (2, "これは日本語です"),
        (3, "1 + 1"),
        (4, None),
        (5, generate_text(98, 50)),
    ]
    filtered = language.keep_known_languages(documents(spark, rows), profiles)
    assert tuples(filtered.select("doc_id", "lang")) == [(1, "fr"), (5, "en")]


def test_filter_keeps_unlabeled_corpus(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 50), None),
            (2, "漢", None),
            (3, "1 + 1", None),
            (4, None, None),
        ],
    )
    filtered = language.keep_known_languages(docs, language.learn_profiles(docs))
    assert tuples(filtered.select("doc_id", "lang")) == [(1, None), (2, None)]


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    sample = {row["doc_id"]: row for row in read_table(sample_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in sample if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    masked = [
        (doc_id, row["text"], "xx" if doc_id in held_out_ids else row["lang"])
        for doc_id, row in sample.items()
    ]
    result = jobs.identify_languages(
        spark, write_data_dir(tmp_path, documents=make_document_table(masked))
    )
    assert_same_rows(result, jobs.identify_languages(spark, sample_dir))
    held_out_rows = records(result.where("held_out"))
    assert {row["doc_id"] for row in held_out_rows} == held_out_ids
    assert sum(
        row["lang_pred"] == sample[row["doc_id"]]["lang"] for row in held_out_rows
    ) >= 0.98 * len(held_out_rows)
