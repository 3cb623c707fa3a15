"""Document-level text statistics, computed with built-in expressions that require no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm.corpus import WHITE_SPACE, null_to_empty, with_struct_fields

WORD = f"[^{WHITE_SPACE}]+"
SYMBOL = "[#*$%&|<>]"
UPPERCASE_LETTER = r"\p{Lu}"
WINDOW_WORDS = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), body)[0]


def _find_duplicate_elements(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose ``key`` is not unique. Sorting the elements must also order them by that key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, i: Column) -> Column:
            return (key(value) == key(F.get(sorted_values, i + 1))) | (
                key(value) == key(F.get(sorted_values, i - 1))
            )

        return F.filter(sorted_values, matches_neighbor)

    return _let(F.sort_array(values), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram is packed into a long for sorting, with its hash in the high bits and its position in the low bits.
    Only n-grams with a duplicate hash are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    packed_ngrams = F.transform(
        F.array_repeat(F.lit(0), F.size(words) - (WINDOW_WORDS - 1)),
        lambda _, start: F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32)
        + start,
    )
    candidates = F.transform(
        _find_duplicate_elements(
            packed_ngrams, lambda packed: F.shiftright(packed, 32)
        ),
        unpack_ngram,
    )
    starts = _find_duplicate_elements(candidates, lambda candidate: candidate["words"])[
        "start"
    ]
    positions = F.flatten(
        F.transform(
            starts,
            lambda start: F.array(*(start + offset for offset in range(WINDOW_WORDS))),
        )
    )
    return F.size(F.array_distinct(positions))


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("long")


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add statistics over the full ``text``, replacing columns with the same names. Null is treated as empty.

    - ``n_words``, ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``, ``n_capitals``: the number of symbols and of uppercase letters.
    - ``n_lines``, ``n_dup_lines``: the number of non-blank lines, and how many duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by trigrams that occur more than once.
    """
    text = null_to_empty()
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_capitals": F.regexp_count(text, F.lit(UPPERCASE_LETTER)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    return with_struct_fields(
        documents,
        _let(
            all_words,
            lambda words: _let(
                non_blank_lines, lambda lines: build_stats(words, lines)
            ),
        ),
    )
