"""Mix sources to target weights using hash thresholds, without sorting documents.

Each source is repeated in full as many times as fits in its target. The remainder is sampled from
documents whose hash is below a threshold. A histogram of word counts over the leading hash bits locates
the bucket containing the threshold, and only that bucket is refined using the next bits. All budgets
use the same hash, so their mixes are nested: a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.functions.numbers import null_to_zero
from clubstats.llm.corpus import row_hash, materialize, with_running_totals
from clubstats.llm.text_statistics import word_count
from clubstats.operators.skew import lookup

# Five histograms of 256 buckets resolve 2**40 hash values, more than the document count of any source.
BUCKET_BITS = 8
N_HISTOGRAMS = 5


def draw(seed: int = 0) -> Column:
    """Return a sampling hash of each document's id and text, which defines a random order within its source."""
    return F.shiftrightunsigned(row_hash(seed), 64 - BUCKET_BITS * N_HISTOGRAMS)


def measure_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize ``doc_id``, ``source``, ``size`` in words and ``draw`` for every row. Null text has size 0."""
    return materialize(
        documents.select(
            "doc_id", "source", word_count().alias("size"), draw(seed).alias("draw")
        )
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, nulls last."""
    weight_index = (F.col("place") - 1) % len(weights)
    return F.get(F.lit([float(weight) for weight in weights]), weight_index.cast("int"))


def compute_source_targets(
    doc_stats: DataFrame, weight: Column, budgets: Sequence[float], max_repeats: float
) -> DataFrame:
    """Compute ``source_size`` and ``target`` per ``source`` and ``budget`` (a multiple of the total corpus size).

    ``weight`` is an expression over ``source``, which may be null, and ``place``, its 1-based rank in code
    point order, nulls last. Targets are capped at ``max_repeats`` times the source size. The excess is
    redistributed to the other sources by weight, and dropped once all are capped. A source with a null or
    non-positive weight gets a target of 0. Any number of sources is supported.
    """
    sources = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_running_totals(
        sources.orderBy(F.asc_nulls_last("source")), {"place": F.lit(1)}
    )
    weighted = ranked.select(
        "source",
        "source_size",
        F.when(weight > 0, weight).cast("double").alias("weight"),
    )
    size = F.col("source_size")
    weight = F.col("weight")

    # Water-filling: sources reach their cap in the reverse of this order. For any assumed set of capped sources,
    # the level (words per unit weight) of the rest is at most the true level, with equality for the correct set.
    by_capacity_desc = weighted.orderBy((size / weight).desc_nulls_first(), "source")
    cumulative = materialize(
        with_running_totals(
            by_capacity_desc, {"open_weight": weight, "open_size": size}
        )
    )
    n_words = cumulative.agg(F.sum(size)).first()[0] or 0
    budgeted = cumulative.withColumn(
        "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
    )
    remaining_budget = F.col("budget") * n_words - (
        n_words - F.col("open_size")
    ) * float(max_repeats)
    # Small enough to broadcast: one row per budget.
    levels = F.broadcast(
        budgeted.groupBy("budget").agg(
            F.max(F.try_divide(remaining_budget, "open_weight")).alias("top")
        )
    )
    target = F.least(size * float(max_repeats), null_to_zero(weight * F.col("top")))
    return budgeted.join(levels, "budget").select(
        "budget", "source", "source_size", target.alias("target")
    )


def _refine_boundary_buckets(
    doc_stats: DataFrame, plan: DataFrame, n_low_bits: int
) -> DataFrame:
    """Narrow each ``boundary`` bucket to the sub-bucket where the cumulative word count exceeds ``missing``."""
    keys = ["budget", "source"]
    bucket = F.shiftright("draw", n_low_bits)
    boundaries = plan.select(*keys, "boundary", "missing")
    bucketed = doc_stats.withColumn("boundary", F.shiftright(bucket, BUCKET_BITS))
    boundary_docs = lookup(bucketed, boundaries, ["source", "boundary"], "inner")
    aggregates = F.sum("size").alias("words"), F.count("*").alias("rows")
    histogram = boundary_docs.groupBy(*keys, "missing", bucket.alias("bucket")).agg(
        *aggregates
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy(*keys).orderBy("bucket")
    ) - F.col("words")
    threshold_buckets = (
        histogram.withColumn("left", F.col("missing") - preceding_words)
        .where((F.col("left") >= 0) & (F.col("left") < F.col("words")))
        .select(*keys, "bucket", "left", "words", "rows")
    )
    column_mapping = {
        "boundary": "bucket",
        "missing": "left",
        "boundary_size": "words",
        "boundary_rows": "rows",
    }
    updates = {name: null_to_zero(column) for name, column in column_mapping.items()}
    return (
        lookup(plan, threshold_buckets, keys)
        .withColumns(updates)
        .drop(*column_mapping.values())
    )


def find_thresholds(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to ``targets`` the number of full ``passes`` per source and the hash ``threshold`` for an extra copy.

    A boundary row is included if that brings the total closer to the target, so each source is within half a
    document of its target. Duplicate rows share a hash; ``n_tied`` of those at the threshold are also included.
    """
    passes = null_to_zero(F.floor(F.try_divide("target", "source_size")))
    remainder = F.greatest(F.col("target") - passes * F.col("source_size"), F.lit(0.0))
    plan = materialize(
        targets.withColumns(
            {"passes": passes, "missing": remainder, "boundary": F.lit(0).cast("long")}
        )
    )
    for level in reversed(range(N_HISTOGRAMS)):
        plan = materialize(
            _refine_boundary_buckets(doc_stats, plan, level * BUCKET_BITS)
        )
    n_rows = F.col("boundary_rows")
    n_selected = null_to_zero(
        F.ceil(F.try_divide(F.col("missing") * n_rows, "boundary_size") - 0.5)
    )
    all_selected = (n_selected > 0) & (n_selected == n_rows)
    threshold = F.col("boundary") + all_selected.cast("int")
    n_tied = F.when(all_selected, 0).otherwise(n_selected)
    return plan.select(
        *targets.columns, "passes", threshold.alias("threshold"), n_tied.alias("n_tied")
    )


def _with_copy_counts(df: DataFrame, place: Column, plan: DataFrame) -> DataFrame:
    """Return each row as a ``row`` struct, joined to its source's plan, with the resulting ``n_copies``."""

    def select_copy_counts(joined: DataFrame, has_extra_copy: Column) -> DataFrame:
        n_copies = (F.col("passes") + has_extra_copy.cast("int")).cast("int")
        return joined.select("row", *plan.columns, n_copies.alias("n_copies"))

    joined = lookup(
        df.select(F.struct("*").alias("row"), "source", place.alias("draw")),
        plan,
        ["source"],
        "inner",
    )
    is_below = F.col("draw") < F.col("threshold")
    has_ties = F.col("n_tied") > 0
    if plan.where(has_ties).isEmpty():
        return select_copy_counts(joined, is_below)
    is_tied = has_ties & (F.col("draw") == F.col("threshold"))
    tied = with_running_totals(
        joined.where(is_tied), {"number": F.lit(1)}, ["budget", "source", "row.doc_id"]
    )
    return select_copy_counts(joined.where(~is_tied), is_below).union(
        select_copy_counts(tied, F.col("number") <= F.col("n_tied"))
    )


def allocate_copies(
    documents: DataFrame,
    weight: Column,
    budgets: Sequence[float],
    max_repeats: float,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` words and ``n_copies`` per row and budget.

    See ``compute_source_targets`` and ``find_thresholds``. Documents are never split, and results are
    deterministic regardless of partitioning. Null ids and sources are treated as ordinary values. Rows with the
    same id, text and source are interchangeable: if the target is reached partway through them, only some get
    an extra copy. Other columns are ignored, and empty input produces empty output.
    """
    doc_stats = measure_documents(documents, seed)
    plan = find_thresholds(
        doc_stats, compute_source_targets(doc_stats, weight, budgets, max_repeats)
    )
    return _with_copy_counts(doc_stats, F.col("draw"), plan).select(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        (F.col("n_copies") * F.col("row.size")).alias("taken"),
        "n_copies",
        "source",
        "budget",
    )


def mix_documents(
    documents: DataFrame,
    weight: Column,
    budget: float,
    max_repeats: float,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset: each row with all its columns, repeated as determined by ``allocate_copies``."""
    doc_stats = measure_documents(documents, seed)
    plan = find_thresholds(
        doc_stats, compute_source_targets(doc_stats, weight, [budget], max_repeats)
    )
    copies = F.explode(F.array_repeat(F.lit(0), "n_copies"))
    return (
        _with_copy_counts(documents, draw(seed), plan)
        .select("row", copies)
        .select("row.*")
    )
