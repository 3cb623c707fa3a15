"""A quality filter that rejects documents whose statistics are outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm.corpus import materialize
from clubstats.llm.robust_covariance import RobustCovariance, chi_square_quantile
from clubstats.llm.text_statistics import with_statistics
from clubstats.operators.skew import lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Minimum number of documents needed for a usable covariance estimate.
MIN_GROUP_SIZE = 30

# Fraction of documents kept if the statistics were normally distributed. Real data has heavier tails.
INLIER_QUANTILE = 0.99999

# Features are quantized to integers, with this many steps per unit of a statistic's minimum scale.
STEPS_PER_SCALE_UNIT = 16

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _build_scaled_features() -> dict[str, Column]:
    """Build variance-stabilized (log or square root) ratio features, each quantized relative to its minimum scale."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(numerator, denominator)

    statistics = (
        (F.log(ratio("word_chars", "n_words")), 0.06),
        (F.sqrt(ratio("n_symbols", "n_words")), 0.06),
        (F.sqrt(ratio("n_capitals", "word_chars")), 0.06),
        (F.sqrt(ratio("n_dup_lines", "n_lines")), 0.12),
        (F.sqrt(ratio("n_repeat_words", "n_words")), 0.12),
    )
    return {
        f"x{i}": F.rint(value * (STEPS_PER_SCALE_UNIT / scale))
        for i, (value, scale) in enumerate(statistics)
    }


def evaluate_quality(
    documents: DataFrame,
    inlier_quantile: float = INLIER_QUANTILE,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the Mahalanobis ``distance`` for each row.

    A text fails the base checks if it is null or empty, has under 50 words, or has more than half its words
    in repeated windows. Other documents are kept unless they are outliers under the robust estimate for their
    ``lang`` and ``source`` (matched null-safely). A source with fewer than ``min_group_size`` passing documents
    in a language falls back to the pooled estimate for that language. If the language also has too few, its
    documents are kept with a null distance. Duplicate rows are each counted and get the same result. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    features = _build_scaled_features()
    keys = ["lang", "source", "is_pooled"]
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    text_stats = materialize(
        with_statistics(documents.select("doc_id", "lang", "source", "text")).drop(
            "text"
        )
    )
    featurized = text_stats.withColumns({"base_failed": base_failed, **features})

    def with_group_keys(df: DataFrame, is_pooled: Column) -> DataFrame:
        source_key = F.when(~F.col("is_pooled"), F.col("source"))
        return df.withColumn("is_pooled", is_pooled).withColumn("source", source_key)

    points = with_group_keys(
        featurized.where(~F.col("base_failed")), F.explode(F.lit([False, True]))
    )
    points = points.select(*keys, *features)
    eligible_groups = materialize(
        points.groupBy(*keys).count().where(F.col("count") >= min_group_size)
    )
    model = RobustCovariance(keys, len(features), ridge=STEPS_PER_SCALE_UNIT**2)
    estimates = model.fit(lookup(points, eligible_groups, keys, "left_semi"))

    with_counts = lookup(
        featurized,
        eligible_groups.where(~F.col("is_pooled")).drop("is_pooled"),
        ["lang", "source"],
    )
    scored = model.with_distance(
        lookup(with_group_keys(with_counts, F.isnull("count")), estimates, keys)
    )
    is_outlier = F.coalesce(
        F.col("distance") > chi_square_quantile(inlier_quantile, len(features)),
        F.lit(False),
    )
    return scored.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & ~is_outlier).alias("kept"),
        F.when(~F.col("base_failed"), F.sqrt("distance")).alias("distance"),
    )
