"""Jobs that run each training-data operator on a full table in a data directory."""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.llm import (
    jaccard_join,
    language,
    main_text,
    minhash,
    mixing,
    pieces,
    quality,
)
from clubstats.llm.arrays import map_texts
from clubstats.llm.corpus import null_to_empty, read_repartitioned, read_table
from clubstats.llm.pii import detection
from clubstats.llm.pii.patterns import PATTERN_KINDS
from clubstats.llm.sharding import ShardSet, document_bytes
from clubstats.llm.warc.archive import Archive
from clubstats.llm.warc.records import payload_digest
from clubstats.plans.lineage import resolve_output_dir

# Default data mix: round-robin source weights, budget as a multiple of corpus size, and maximum repeats.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2.0


def _format_spans(spans_col: str) -> Column:
    formatted = F.transform(
        spans_col,
        lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return F.array_join(formatted, ",")


def _count_spans_of_kind(kind: str) -> Column:
    return (
        F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of the pattern-matched spans."""
    detections = detection.detect_pii(
        read_repartitioned(spark, data_dir, "documents"),
        detection.build_default_model(spark),
    )
    return detections.select(
        "doc_id",
        *map(_count_spans_of_kind, PATTERN_KINDS),
        F.sha2(_format_spans("pattern_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word, symbol and repetition metrics per document, and reject outliers by language and source."""
    return quality.evaluate_quality(read_repartitioned(spark, data_dir, "documents"))


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to an indexed WARC archive, then fetch each one and return its record metadata."""
    archive = Archive(spark, f"{resolve_output_dir(spark, out_dir)}/archive").write(
        read_repartitioned(spark, data_dir, "pages")
    )
    return archive.fetch(
        archive.captures_of_urls(read_table(spark, data_dir, "pages"))
    ).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 8
) -> DataFrame:
    """Write the documents to shards balanced by byte size, and return each document's stored shard and ``slot``.

    Rerunning with the same ``out_dir`` updates the stored shard map, so few documents move between shards.
    The assignment after adding a shard depends on the data, so ``grown_shard`` is null.
    """
    shards = ShardSet(spark, f"{resolve_output_dir(spark, out_dir)}/shards")
    return (
        shards.write(read_table(spark, data_dir, "documents"), n_shards)
        .read()
        .select(
            "doc_id",
            document_bytes().alias("size"),
            F.crc32(null_to_empty()).alias("text_crc32"),
            F.lit("bytes").alias("law"),
            "shard",
            F.col("position").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75, with no false negatives."""
    return jaccard_join.find_similar_groups(read_table(spark, data_dir, "documents"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's MinHash fingerprint, for estimating similarity across corpora."""
    return read_repartitioned(spark, data_dir, "documents").select(
        "doc_id", minhash.fingerprint().alias("fingerprint")
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[int] = MIX_WEIGHTS,
    budget: float = MIX_BUDGET,
    max_repeats: float = MIX_MAX_REPEATS,
) -> DataFrame:
    """Compute each document's copy count, splitting ``budget`` times the total word count across sources by weight."""
    documents = read_repartitioned(spark, data_dir, "documents")
    return mixing.allocate_copies(
        documents, mixing.round_robin_weights(weights), [budget], max_repeats
    ).drop("budget")


def identify_languages(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Train language profiles with one fold held out, then predict the language of every document."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)
    documents = read_repartitioned(spark, data_dir, "documents")
    predictions = language.detect_language(
        documents, language.learn_profiles(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece, returning the token count and digests of the IDs and decoded text."""
    vocabulary = pieces.load_vocabulary(model_path)
    encode = pieces.Encoder(vocabulary).encode
    decode = pieces.make_decoder(vocabulary)

    # Encode and decode in one UDF to avoid serializing the token IDs to a second Python worker.
    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = encode(texts)
        columns = {
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ],
            "decoded_sha256": [
                hashlib.sha256(text.as_buffer()).hexdigest()
                for text in decode(token_ids)
            ],
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    result = map_texts(round_trip, schema, "text", pieces.ENCODE_SLICE_BYTES).alias(
        "result"
    )
    return (
        read_repartitioned(spark, data_dir, "documents")
        .select("doc_id", result)
        .select("doc_id", "result.*")
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text using the top-voted container paths for its host."""
    extracted = main_text.extract_article_text(
        read_repartitioned(spark, data_dir, "pages")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
