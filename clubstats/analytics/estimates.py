"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubstats.booking.details import join_class_details
from clubstats.functions.periods import period_label, period_start
from clubstats.functions.text import fill_missing_label
from clubstats.model import MONEY
from clubstats.plans.lineage import materialize

# 2^14 registers: distinct counts have a standard error of 0.8%.
MEMBER_SKETCH_BITS = 14
# 2^12 retained hashes: a Jaccard index has a standard error below 0.008.
AUDIENCE_SKETCH_BITS = 12
# Keeps the quantile rank error within about 0.1%.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def member_summaries(
    enrollments: DataFrame, schedules: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return the enrollment count and a HyperLogLog sketch of member IDs per class and month."""
    return (
        join_class_details(
            enrollments.dropna(subset=["member_id", "enrolled_on"]), schedules, classes
        )
        .groupBy("class_id", period_start("enrolled_on", "month").alias("month"))
        .agg(
            F.count("*").alias("n_enrollments"),
            F.hll_sketch_agg("member_id", MEMBER_SKETCH_BITS).alias("members"),
        )
    )


def estimate_active_members(summaries: DataFrame) -> DataFrame:
    """Estimate distinct members from ``summaries``, per class and across classes, by month, year and overall."""
    period_groupings = [["year", "month"], ["year"], []]
    return (
        summaries.withColumn("year", period_start("month", "year"))
        .groupingSets(
            period_groupings
            + [["class_id", *grouping] for grouping in period_groupings],
            "class_id",
            "year",
            "month",
        )
        .agg(
            F.sum("n_enrollments").alias("n_enrollments"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("approx_members"),
        )
        .select(
            "class_id",
            period_label("year", "month").alias("period"),
            "n_enrollments",
            "approx_members",
        )
    )


def estimate_payment_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of payment amounts per month and charge type.

    The sketch stores integer cents, so every estimate is an actual payment amount.
    """
    cents = (F.col("amount") * 100).cast("long")
    quantile_columns = [
        (
            F.kll_sketch_get_quantile_bigint("cents", F.lit(rank)).cast("decimal(20,0)")
            / 100
        )
        .cast(MONEY)
        .alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        payments.dropna(subset=["paid_on", "amount"])
        .groupBy(
            period_start("paid_on", "month").alias("month"),
            fill_missing_label("concept").alias("concept"),
        )
        .agg(
            F.count("*").alias("n_payments"),
            F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("cents"),
        )
        .select("month", "concept", "n_payments", *quantile_columns)
    )


def estimate_class_overlap(
    enrollments: DataFrame, schedules: DataFrame, classes: DataFrame
) -> DataFrame:
    """Estimate the Jaccard index of enrolled members for each pair of classes, using one theta sketch per class.

    Only the per-class sketches are paired, once per result row, which avoids a member-level self-join.
    """
    class_sketches = materialize(
        join_class_details(enrollments.dropna(subset=["member_id"]), schedules, classes)
        .groupBy("class_id")
        .agg(F.theta_sketch_agg("member_id", AUDIENCE_SKETCH_BITS).alias("audience"))
        .withColumn("place", F.row_number().over(Window.orderBy("class_id")))
    )
    index_pairs = (
        class_sketches.select(F.col("place").alias("place_b"))
        .where(F.col("place_b") > 1)
        .withColumn("place_a", F.explode(F.sequence(F.lit(1), F.col("place_b") - 1)))
        .repartition(enrollments.sparkSession.sparkContext.defaultParallelism)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("audience_a", "audience_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("audience_a", "audience_b", AUDIENCE_SKETCH_BITS + 2)
    )
    return (
        index_pairs.join(
            class_sketches.toDF("class_a", "audience_a", "place_a"), "place_a", "left"
        )
        .join(
            class_sketches.toDF("class_b", "audience_b", "place_b"), "place_b", "left"
        )
        .select(
            "class_a",
            "class_b",
            F.least(intersection_size / union_size, F.lit(1.0)).alias("approx_jaccard"),
        )
    )
