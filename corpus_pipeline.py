"""Five-stage pipeline that turns raw documents into training token ids. Each stage reads the previous one's full output.

A stage is a function of ``(spark, docs, sf_dir)``. All but the last return the ``documents`` schema.
The first stage filters out null and empty texts, but every stage accepts them, as well as nulls in other columns,
duplicate rows, very long texts and empty input. Extra columns are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.llm import jaccard_join, language, mixing, pieces
from clubstats.llm.corpus import SESSION_DEFAULTS, read_repartitioned
from clubstats.llm.jobs import MIX_BUDGET, MIX_MAX_REPEATS, MIX_WEIGHTS
from clubstats.llm.pii import detection
from clubstats.plans.lineage import resolve_output_dir
from clubstats.session import prepare
from clubstats.sources.stored import StoredTable

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _load_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    prepare(spark, SESSION_DEFAULTS)
    return docs.select(*DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match none of the languages in ``lang``, and fill in null ``lang`` values.

    If ``lang`` has no labels, all texts with letters are kept.
    """
    docs = _load_documents(spark, docs)
    return language.keep_known_languages(docs, language.learn_profiles(docs)).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of exact and near duplicates. Texts without words never count as duplicates."""
    return jaccard_join.drop_near_duplicates(_load_documents(spark, docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Documents without PII are unchanged."""
    docs = _load_documents(spark, docs).withColumn("old_length", F.length("text"))
    n_chars = F.when(
        F.length("text") != F.col("old_length"), F.length("text")
    ).otherwise(F.col("n_chars"))
    redacted = detection.redact(docs, detection.build_default_model(spark))
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the default source mix, emitting each document zero to two times. Null counts as its own source."""
    return mixing.mix_documents(
        _load_documents(spark, docs),
        mixing.round_robin_weights(MIX_WEIGHTS),
        MIX_BUDGET,
        MIX_MAX_REPEATS,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece ``ids``, wrapped in BOS and EOS. Null text is treated as empty."""
    encoded = pieces.encode(_load_documents(spark, docs), pieces.load_vocabulary())
    return encoded.select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, writing each output to Parquet for the next stage.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output_root}/{name}")
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs
