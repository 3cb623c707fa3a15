"""Time series of enrollments and active members. Undated enrollments are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubstats.functions.periods import GRAINS, period_start
from clubstats.operators.series import fill_missing_periods, with_growth


def compute_enrollment_trend(
    enrollments: DataFrame, grains: Sequence[str] = GRAINS, fill_gaps: bool = True
) -> DataFrame:
    """Count enrollments per period at each grain by rolling up daily counts."""
    daily_counts = (
        enrollments.where(F.col("enrolled_on").isNotNull())
        .groupBy("enrolled_on")
        .agg(F.count("*").alias("n_enrollments"))
    )
    if fill_gaps:
        daily_counts = fill_missing_periods(daily_counts, "enrolled_on", "day")
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("enrolled_on", grain).alias("period"),
        )
        for grain in grains
    ]
    return (
        daily_counts.select(F.inline(F.array(*periods)), "n_enrollments")
        .groupBy("grain", "period")
        .agg(F.sum("n_enrollments").alias("n_enrollments"))
    )


def compute_enrollment_growth(
    enrollments: DataFrame, grain: str = "month", fill_gaps: bool = True
) -> DataFrame:
    """Compute period-over-period enrollment growth."""
    trend = compute_enrollment_trend(enrollments, [grain], fill_gaps).drop("grain")
    return with_growth(trend, "period", "n_enrollments", "prev_enrollments")


def count_rolling_active_members(
    enrollments: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact daily counts of distinct members who enrolled within each trailing window.

    Each enrollment day starts an active interval that ends after the window length or on the
    member's next enrollment day, whichever comes first. A member's intervals never overlap, so a
    running sum of starts minus ends counts distinct members without exploding intervals into days.
    """
    member_days = (
        enrollments.select("member_id", F.col("enrolled_on").alias("day"))
        .dropna()
        .distinct()
        .withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy("member_id").orderBy("day")),
        )
    )
    interval_start = F.struct("day", F.lit(None).cast("int").alias("ended_span"))
    interval_ends = [
        F.struct(
            F.least(F.date_add("day", n_days), "next_day").alias("day"),
            F.lit(n_days).alias("ended_span"),
        )
        for n_days in window_days
    ]
    boundary_counts = (
        member_days.select(F.inline(F.array(interval_start, *interval_ends)))
        .groupBy("day")
        .agg(
            F.count_if(F.col("ended_span").isNull()).alias("started"),
            *(
                F.count_if(F.col("ended_span") == n_days).alias(f"ended_{n_days}")
                for n_days in window_days
            ),
        )
    )
    active_counts = [
        F.sum(F.col("started") - F.col(f"ended_{n_days}"))
        .over(Window.orderBy("day"))
        .alias(f"active_{n_days}d")
        for n_days in window_days
    ]
    last_enrollment_day = F.max(F.when(F.col("started") > 0, F.col("day"))).over(
        Window.partitionBy()
    )
    return (
        fill_missing_periods(boundary_counts, "day", "day")
        .select("day", *active_counts, last_enrollment_day.alias("last_visit"))
        .where(F.col("day") <= F.col("last_visit"))
        .drop("last_visit")
    )
