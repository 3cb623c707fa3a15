"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.plans.definitions import get_sql_definition
from tests.support.tables import assert_same_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

SYLLABLES = {
    "en": ("th", "he", "in", "er", "an", "ed", "ing", "ly", "wh", "st"),
    "fr": ("eau", "é", "ou", "que", "le", "ment", "è", "aux", "oi", "ç"),
    "ru": ("ст", "но", "то", "на", "ен", "ов", "ни", "ра", "во", "ко"),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate words from random syllables, with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 15 + "\n") for word in words).strip()


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "Two words",
    "two  WORDS\n",
    "\0",
    "\xa0 ",
    "İß \U0001f600 漢字 é",
    "12 34",
    "x" * 200_000,
    "ab " * 30_000,
    generate_text(0, 30_000),
)


def make_edge_case_rows() -> list[tuple]:
    """Build ``(doc_id, text, lang, source)`` rows with nulls in every column, duplicate rows and ids, and edge-case texts."""
    rows = [(n, text, "en", "web") for n, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (-(2**63), generate_text(1, 80), "en", "")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (2**63 - 1, generate_text(2, 80), None, None),
        (3, generate_text(3, 80), "en", None),
        (None, generate_text(4, 80), "en", "web"),
        (None, generate_text(2, 80), "fr", "web"),
        (None, None, None, None),
    ]


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build a documents table from ``(doc_id, text)`` rows, optionally followed by ``lang`` and ``source``."""
    records = [
        {"lang": "en", "source": "web"} | dict(zip(DOCUMENT_SCHEMA.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [
            row | {"n_chars": row["text"] and len(row["text"]) or None}
            for row in records
        ],
        DOCUMENT_SCHEMA,
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def make_page_table(rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_page_table(rows))


def write_data_dir(data_dir, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add a string column for each space-separated name, plus some prone to name collisions or quoting errors."""
    edge_case_names = [
        "_fields",
        "_key",
        "_rule",
        "_lane",
        "_host",
        "_other_source",
        "with.dot",
    ]
    return df.withColumns(
        dict.fromkeys([*names.split(), *edge_case_names], F.lit("clash"))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_shingles(text: str | None, n_words: int = 5) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    )


def reference_duplicate_groups(
    rows: Sequence[Sequence], n_words: int = 5, percent: int = 75
) -> list[tuple]:
    """Compute ``(doc_id, n_shingles, component_id)`` by brute-force pairwise comparison."""
    sets = [extract_shingles(row[1], n_words) for row in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        n_common = len(sets[i] & sets[j])
        if n_common and 100 * n_common >= percent * (
            len(sets[i]) + len(sets[j]) - n_common
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    component_ids = {
        label: min(
            (
                row[0]
                for row, row_label in zip(rows, labels)
                if row_label == label and row[0] is not None
            ),
            default=None,
        )
        for label in set(labels)
    }
    return [
        (row[0], len(shingles), component_ids[label])
        for row, shingles, label in zip(rows, sets, labels)
    ]


def generate_near_duplicates(
    seed: int, n_clusters: int = 4, n_copies: int = 60
) -> list[tuple[int, str]]:
    """Generate clusters of edited, truncated and extended copies, many of them near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster in range(n_clusters):
        copies = [
            split_words(
                generate_text(100 * seed + cluster, rng.choice((7, 35, 70, 130)))
            )
        ]
        for _ in range(n_copies):
            words = list(rng.choice([copies[0], rng.choice(copies)]))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
            tail = split_words(
                generate_text(rng.randrange(10**6), rng.randrange(len(words) // 3 + 1))
            )
            copies.append(rng.choice([words, words + tail, words[len(tail) :]]))
        texts += map(" ".join, copies)
    rng.shuffle(texts)
    return list(enumerate(texts))


def assert_matches_sql(job, spark: SparkSession, data_dir: str, table: str) -> None:
    result = job(spark, data_dir).toArrow()
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
        expected = pa.table(connection.sql(get_sql_definition(job)))
    assert [(field.name, field.type) for field in result.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(result, expected)
