"""Predict member lapse (churn) and revenue for the quarter after a cutoff.

Both models are trained on point-in-time snapshots of every member at each earlier quarter start.
A snapshot pairs the features known at that date with the payments over the following three months.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.functions.numbers import to_money_total, null_to_zero
from clubstats.functions.periods import months_from
from clubstats.learning.models import (
    LABEL,
    Features,
    predict_with_saved_model,
    build_classifier,
    probability,
    train_and_save,
)
from clubstats.model import WALK_IN
from clubstats.plans.lineage import materialize

HORIZON_MONTHS = 3

# The snapshot to score, as a month offset from the cutoff. All earlier snapshots have known outcomes by then.
CURRENT_SNAPSHOT = 0

LAPSE_FEATURES = Features(
    numbers=(
        "log_days_unpaid",
        "log_days_unseen",
        "log_months_paid",
        "log_days_member",
        "age_decades",
        "paid_dues_last_month",
        "dues_months_of_3",
        "dues_months_of_12",
        "log_requests_1",
        "log_requests_3",
        "log_requests_12",
        "attendance",
    ),
    labels=("segment",),
)
REVENUE_FEATURES = Features(
    numbers=(
        "dues_if_current",
        "dues_if_recent",
        "dues_if_steady",
        "dues_if_attending",
        "paid_dues_last_month",
        "extras_if_current",
    ),
    labels=("current_segment",),
)


def _aggregate_per_snapshot(
    monthly_stats: DataFrame, **aggregations: Column
) -> DataFrame:
    """Aggregate monthly rows per member and snapshot; ``ago`` is 1 for the month before the snapshot.

    Snapshots are quarterly and go back to the member's first month. The input has at most one row per
    member and month. Rows are partitioned by member before the explode to avoid shuffling the copies.
    """
    earliest = F.least(
        F.min("month").over(Window.partitionBy("member_id")) + 1,
        F.lit(CURRENT_SNAPSHOT),
    )
    return (
        monthly_stats.withColumn("earliest", earliest)
        .withColumn(
            "snapshot",
            F.explode(
                F.sequence(F.lit(CURRENT_SNAPSHOT), "earliest", F.lit(-HORIZON_MONTHS))
            ),
        )
        .withColumn("ago", F.col("snapshot") - F.col("month"))
        .groupBy("member_id", "snapshot")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )


def _lookback_value(value: Column | str, months: int | None = None) -> Column:
    """Return ``value`` for rows in the ``months`` before the snapshot (default: all prior months), else null."""
    in_range = F.col("ago").between(1, months) if months else F.col("ago") >= 1
    return F.when(in_range, F.col(value) if isinstance(value, str) else value)


def _build_payment_history(payments: DataFrame, cutoff: date) -> DataFrame:
    amount = F.col("amount").cast("double")
    is_dues = F.col("concept").eqNullSafe("dues") & (amount > 0)
    monthly_stats = (
        payments.where(F.col("paid_on") < cutoff)
        .groupBy("member_id", months_from(cutoff, "paid_on").alias("month"))
        .agg(
            F.sum("amount").alias("paid"),
            F.max("paid_on").alias("last_day"),
            F.avg(F.when(is_dues, F.log(amount))).alias("log_dues"),
            F.count_if(~is_dues & (amount > 0)).alias("n_extras"),
        )
    )
    in_horizon = F.col("ago").between(1 - HORIZON_MONTHS, 0)
    return _aggregate_per_snapshot(
        monthly_stats,
        last_paid_on=F.max(_lookback_value("last_day")),
        months_paid=F.count(_lookback_value("last_day")),
        paid_last_month=F.count(_lookback_value("last_day", 1)) > 0,
        paid_dues_last_month=F.count(_lookback_value("log_dues", 1)),
        dues_months_of_3=F.count(_lookback_value("log_dues", 3)),
        dues_months_of_12=F.count(_lookback_value("log_dues", 12)),
        usual_dues=null_to_zero(F.exp(F.avg(_lookback_value("log_dues", 12)))),
        extras_of_12=null_to_zero(F.sum(_lookback_value("n_extras", 12))),
        pays_next=F.bool_or(in_horizon),
        paid_next=null_to_zero(F.sum(F.when(in_horizon, F.col("paid")))).cast("double"),
    ).where(F.col("months_paid") > 0)


def _build_booking_history(enrollments: DataFrame, cutoff: date) -> DataFrame:
    monthly_stats = (
        enrollments.where(F.col("enrolled_on") < cutoff)
        .groupBy("member_id", months_from(cutoff, "enrolled_on").alias("month"))
        .agg(
            F.count("*").alias("n_requests"),
            F.max("enrolled_on").alias("last_day"),
            F.count_if("attended").alias("n_attended"),
            F.count("attended").alias("n_recorded"),
        )
    )
    return _aggregate_per_snapshot(
        monthly_stats,
        last_enrolled_on=F.max(_lookback_value("last_day")),
        attendance=(F.sum(_lookback_value("n_attended", 6)) + 1)
        / (F.sum(_lookback_value("n_recorded", 6)) + 2),
        **{
            f"requests_{months}": F.sum(_lookback_value("n_requests", months))
            for months in (1, 3, 12)
        },
    )


def build_member_snapshots(
    members: DataFrame, payments: DataFrame, enrollments: DataFrame, cutoff: date
) -> DataFrame:
    """Build features and outcomes per member and snapshot from rows before ``cutoff``.

    Each snapshot includes only members with an earlier payment.
    """

    def log_days_since(date_col: str) -> Column:
        days = F.datediff(F.add_months(F.lit(cutoff), F.col("snapshot")), date_col)
        return F.log1p(F.greatest(F.least(days, F.lit(365)), F.lit(0)))

    age = F.datediff(F.lit(cutoff), "birth_date") / 365.25
    is_current = F.col("paid_dues_last_month")
    dues = F.col("usual_dues")
    return materialize(
        members.select("member_id", "segment", "joined_on", "birth_date")
        .join(_build_payment_history(payments, cutoff), "member_id")
        .join(
            _build_booking_history(enrollments, cutoff),
            ["member_id", "snapshot"],
            "left",
        )
        .withColumns(
            {
                "log_days_unpaid": log_days_since("last_paid_on"),
                "log_days_unseen": log_days_since("last_enrolled_on"),
                "log_days_member": log_days_since("joined_on"),
                "log_months_paid": F.log("months_paid"),
                "age_decades": F.when(age.between(10, 100), age).otherwise(40) / 10,
                "attendance": F.coalesce("attendance", F.lit(0.5)),
                **{
                    f"log_requests_{months}": F.log1p(
                        null_to_zero(f"requests_{months}")
                    )
                    for months in (1, 3, 12)
                },
                "dues_if_current": dues * is_current,
                "dues_if_recent": dues * F.col("dues_months_of_3"),
                "dues_if_steady": dues * is_current * F.col("dues_months_of_12"),
                "dues_if_attending": dues
                * F.least(null_to_zero("requests_1"), F.lit(1)),
                "extras_if_current": is_current * F.log1p("extras_of_12"),
                "current_segment": F.when(is_current > 0, F.col("segment")),
            }
        )
    )


def _aggregate_holdout_quarter(payments: DataFrame, cutoff: date) -> DataFrame:
    in_quarter = months_from(cutoff, "paid_on") < HORIZON_MONTHS
    return (
        payments.where((F.col("paid_on") >= cutoff) & in_quarter)
        .groupBy("member_id")
        .agg(F.count("*").alias("n_later"), F.sum("amount").alias("paid_later"))
    )


def predict_lapse(
    members: DataFrame,
    payments: DataFrame,
    enrollments: DataFrame,
    cutoff: date,
    model_dir: str,
) -> DataFrame:
    """Predict the probability of no payments next quarter for members who paid in the month before ``cutoff``."""
    payers = build_member_snapshots(members, payments, enrollments, cutoff).where(
        "paid_last_month"
    )
    examples = payers.where(F.col("snapshot") != CURRENT_SNAPSHOT).withColumn(
        LABEL, ~F.col("pays_next")
    )
    model_path = train_and_save(build_classifier(), examples, LAPSE_FEATURES, model_dir)
    return (
        predict_with_saved_model(
            model_path, payers.where(F.col("snapshot") == CURRENT_SNAPSHOT)
        )
        .select("member_id", probability().alias("lapse_probability"))
        .join(_aggregate_holdout_quarter(payments, cutoff), "member_id", "left")
        .select("member_id", "lapse_probability", F.isnull("n_later").alias("lapsed"))
    )


def forecast_revenue(
    members: DataFrame,
    payments: DataFrame,
    enrollments: DataFrame,
    cutoff: date,
    model_dir: str,
) -> DataFrame:
    """Forecast next quarter's revenue for each member with a payment history, excluding walk-ins."""
    snapshots = build_member_snapshots(
        members.where(~F.col("segment").eqNullSafe(WALK_IN)),
        payments,
        enrollments,
        cutoff,
    )
    examples = snapshots.where(F.col("snapshot") != CURRENT_SNAPSHOT).withColumn(
        LABEL, F.col("paid_next")
    )
    # Huber loss makes the fit robust to outliers such as mistyped amounts.
    regression = LinearRegression(loss="huber", maxIter=50)
    model_path = train_and_save(regression, examples, REVENUE_FEATURES, model_dir)
    return (
        predict_with_saved_model(
            model_path, snapshots.where(F.col("snapshot") == CURRENT_SNAPSHOT)
        )
        .select("member_id", F.greatest("prediction", F.lit(0.0)).alias("forecast"))
        .join(_aggregate_holdout_quarter(payments, cutoff), "member_id", "left")
        .select("member_id", "forecast", to_money_total("paid_later").alias("actual"))
    )
