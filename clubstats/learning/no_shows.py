"""Predict no-shows for booking requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.functions.numbers import null_to_zero
from clubstats.learning.models import (
    LABEL,
    Features,
    predict_with_saved_model,
    build_classifier,
    probability,
    train_and_save,
)
from clubstats.plans.lineage import materialize

FEATURES = Features(
    numbers=("habit", "weeks_ahead", "weeks_beyond_two", "untimed"),
    labels=("channel", "start_hour", "weekday", "category", "segment"),
)

# Pseudocount used to smooth each member's no-show rate toward the global rate.
PRIOR_REQUESTS = 6
MAX_WEEKS_AHEAD = 8


def predict_no_shows(
    enrollments: DataFrame,
    schedules: DataFrame,
    classes: DataFrame,
    members: DataFrame,
    cutoff: date,
    model_dir: str,
) -> DataFrame:
    """Predict the no-show probability of each request on or after ``cutoff``, training on earlier requests.

    Features include the member's no-show rate (``habit``), booking lead time and session attributes.
    In training, the rate excludes the request's own outcome to avoid target leakage.
    """
    before_cutoff = F.col("enrolled_on") < cutoff
    requests = enrollments.withColumn(
        LABEL, F.when(before_cutoff, (~F.col("attended")).cast("int"))
    )
    member_stats = materialize(
        requests.where(before_cutoff)
        .groupBy("member_id")
        .agg(F.count(LABEL).alias("n_known"), F.sum(LABEL).alias("n_missed"))
    )
    base_rate = member_stats.agg(
        (null_to_zero(F.sum("n_missed")) + 1) / (null_to_zero(F.sum("n_known")) + 2)
    ).first()[0]

    n_missed = null_to_zero("n_missed") - null_to_zero(LABEL)
    n_known = null_to_zero("n_known") - F.isnotnull(LABEL).cast("int")
    smoothed_rate = F.when(F.isnull("member_id"), base_rate).otherwise(
        (n_missed + PRIOR_REQUESTS * base_rate) / (n_known + PRIOR_REQUESTS)
    )
    weeks_ahead = F.least(
        F.greatest(F.datediff("starts_at", "enrolled_on") / 7, F.lit(0)),
        F.lit(MAX_WEEKS_AHEAD),
    )
    request_features = (
        requests.join(
            schedules.join(classes, "class_id", "left"), "schedule_id", "left"
        )
        .join(members.select("member_id", "segment"), "member_id", "left")
        .join(member_stats, "member_id", "left")
        .withColumns(
            {
                "habit": F.log(smoothed_rate / (1 - smoothed_rate)),
                "weeks_ahead": weeks_ahead,
                "weeks_beyond_two": F.greatest(weeks_ahead - 2, F.lit(0)),
                "untimed": F.isnull("starts_at").cast("int"),
                "start_hour": F.hour("starts_at").cast("string"),
                "weekday": F.weekday("starts_at").cast("string"),
            }
        )
    )
    model_path = train_and_save(
        build_classifier(),
        request_features.where(before_cutoff & F.isnotnull("attended")),
        FEATURES,
        model_dir,
    )
    return predict_with_saved_model(
        model_path, request_features.where(~before_cutoff)
    ).select(
        "enrollment_id",
        probability().alias("no_show_probability"),
        (~F.col("attended")).alias("no_show"),
    )
