"""Forecast monthly enrollments per class after a cutoff.

Per-class counts are too noisy to estimate seasonality, but chain-wide totals are not. The forecast
is therefore top-down: the chain's seasonal total times the class's exponentially weighted share.
The decay half-life is selected by backtesting on earlier quarters.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubstats.analytics.popularity import monthly_class_counts
from clubstats.functions.numbers import null_to_zero
from clubstats.functions.periods import months_from
from clubstats.plans.lineage import materialize

HORIZON = range(3)
HALF_LIVES = (1, 2, 3, 6, 12)

# Forecast origins, as month offsets from the cutoff.
CURRENT_ORIGIN = 0
BACKTEST_ORIGINS = (-3, -6, -9)

LEVEL_MONTHS = 6
SEASON_YEARS = 3


def forecast_chain_total(
    totals: Mapping[int, int], origin: int, months_ahead: int
) -> float:
    """Forecast the chain total as its mean level before ``origin`` times a seasonal index from prior years."""

    def compute_level(end: int) -> float:
        observed_totals = [
            totals[month] for month in range(end - LEVEL_MONTHS, end) if month in totals
        ]
        return sum(observed_totals) / max(len(observed_totals), 1)

    prior_origins = [origin - 12 * years for years in range(1, SEASON_YEARS + 1)]
    valid_origins = [
        start
        for start in prior_origins
        if compute_level(start) and start + months_ahead in totals
    ]
    if not valid_origins:
        return compute_level(origin)
    return (
        compute_level(origin)
        * sum(totals[start + months_ahead] for start in valid_origins)
        / sum(map(compute_level, valid_origins))
    )


def _build_candidate_forecasts(history: DataFrame) -> DataFrame:
    """Return the forecast and observed count for each class, origin, half-life and horizon month."""
    month = F.col("month")
    origin = F.col("origin")
    count = F.col("count")
    totals = dict(history.groupBy("month").agg(F.sum("count")).collect())
    decayed_count = F.when(
        month < origin, count * F.pow(0.5, (origin - month) / F.col("half_life"))
    )
    share = F.try_divide(
        "weight",
        F.sum("weight").over(Window.partitionBy("origin", "half_life", "ahead")),
    )
    origins = [
        F.struct(
            F.lit(start).alias("origin"),
            F.lit(
                [
                    forecast_chain_total(totals, start, months_ahead)
                    for months_ahead in HORIZON
                ]
            ).alias("chain"),
        )
        for start in (CURRENT_ORIGIN, *BACKTEST_ORIGINS)
    ]
    return (
        history.select("*", F.inline(F.array(*origins)))
        .withColumn("half_life", F.explode(F.lit(list(HALF_LIVES))))
        .select("*", F.posexplode("chain").alias("ahead", "chain_total"))
        .groupBy("class_id", "origin", "half_life", "ahead", "chain_total")
        .agg(
            F.sum(decayed_count).alias("weight"),
            F.sum(F.when(month == origin + F.col("ahead"), count)).alias("seen"),
        )
        .withColumn("forecast", null_to_zero(share) * F.col("chain_total"))
    )


def forecast_demand(
    enrollments: DataFrame, schedules: DataFrame, classes: DataFrame, cutoff: date
) -> DataFrame:
    """Return ``forecast`` and ``actual`` enrollments per class and month, starting at ``cutoff``.

    ``last_count`` is the class's enrollment count in the month before the cutoff.
    """
    counts = materialize(
        monthly_class_counts(enrollments, schedules, classes).select(
            "class_id",
            months_from(cutoff, "month").alias("month"),
            F.col("n_enrollments").alias("count"),
        )
    )
    candidates = materialize(
        _build_candidate_forecasts(counts.where(F.col("month") < CURRENT_ORIGIN))
    )
    backtest_error = F.when(
        F.col("origin") != CURRENT_ORIGIN,
        F.abs(F.col("forecast") - null_to_zero("seen")),
    )
    best = (
        candidates.groupBy("half_life")
        .agg(F.sum(backtest_error).alias("error"))
        .orderBy("error", "half_life")
        .first()
    )
    forecasts = candidates.where(
        (F.col("origin") == CURRENT_ORIGIN)
        & (F.col("half_life") == (best.half_life if best else None))
    )
    actuals = counts.select(
        "class_id", F.col("month").alias("ahead"), F.col("count").alias("actual")
    )
    return (
        classes.select("class_id", F.explode(F.lit(list(HORIZON))).alias("ahead"))
        .join(forecasts, ["class_id", "ahead"], "left")
        .join(actuals, ["class_id", "ahead"], "left")
        .join(counts.where(F.col("month") == CURRENT_ORIGIN - 1), "class_id", "left")
        .select(
            "class_id",
            F.add_months(F.lit(cutoff), F.col("ahead")).alias("month"),
            null_to_zero("forecast").alias("forecast"),
            null_to_zero("actual").alias("actual"),
            null_to_zero("count").alias("last_count"),
        )
    )
