"""Machine learning jobs over the tables in ``data_dir``.

Each prediction job writes its predictions to ``<name>``, its holdout metrics to
``<name>_quality``, and any fitted model under ``<name>_models``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.learning import anomalies, demand, member_value, no_shows, tastes
from clubstats.learning.models import evaluate_classification, evaluate_forecast
from clubstats.plans.lineage import resolve_output_dir
from clubstats.sources.database import Database
from clubstats.sources.stored import publish

CUTOFF = date(2024, 10, 1)


def predict_member_lapse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each current payer's risk of making no payments next quarter, so staff can reach out in time."""
    db = Database(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    predictions = member_value.predict_lapse(
        db["members"],
        db["payments"],
        db["enrollments"],
        cutoff,
        f"{out_dir}/member_lapse_models",
    )
    scores = publish(predictions, out_dir, "member_lapse")
    publish(
        evaluate_classification(scores, "lapse_probability", "lapsed"),
        out_dir,
        "member_lapse_quality",
    )
    return scores


def predict_no_shows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict the no-show probability of each new booking request."""
    db = Database(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    predictions = no_shows.predict_no_shows(
        db["enrollments"],
        db["schedules"],
        db["classes"],
        db["members"],
        cutoff,
        f"{out_dir}/no_shows_models",
    )
    scores = publish(predictions, out_dir, "no_shows")
    publish(
        evaluate_classification(scores, "no_show_probability", "no_show"),
        out_dir,
        "no_shows_quality",
    )
    return scores


def forecast_member_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast each member's payments for the next quarter. The baseline is the mean actual across members."""
    db = Database(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    predictions = member_value.forecast_revenue(
        db["members"],
        db["payments"],
        db["enrollments"],
        cutoff,
        f"{out_dir}/member_revenue_models",
    )
    forecasts = publish(predictions, out_dir, "member_revenue")
    mean_revenue = forecasts.agg(F.avg("actual").cast("double")).scalar()
    publish(
        evaluate_forecast(forecasts, mean_revenue), out_dir, "member_revenue_quality"
    )
    return forecasts


def forecast_class_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast each class's enrollments for the next three months. The baseline repeats last month's count."""
    db = Database(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    predictions = demand.forecast_demand(
        db["enrollments"], db["schedules"], db["classes"], cutoff
    )
    forecasts = publish(predictions, out_dir, "class_demand")
    publish(
        evaluate_forecast(forecasts, F.col("last_count")),
        out_dir,
        "class_demand_quality",
    )
    return forecasts.drop("last_count")


def recommend_classes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    k: int = 5,
) -> DataFrame:
    """Recommend ``k`` classes each member has not yet booked. The baseline ranks classes by popularity."""
    db = Database(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    recommender = tastes.Recommender(
        db["enrollments"], db["schedules"], db["classes"], db["members"], cutoff
    )
    recommendations = publish(recommender.recommend(k), out_dir, "recommendations")
    publish(recommender.quality(recommendations, k), out_dir, "recommendations_quality")
    return recommendations


def cluster_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 8
) -> DataFrame:
    """Assign members to ``k`` clusters by their mix of class categories, and publish the cluster profiles."""
    db = Database(spark, data_dir)
    assignments, clusters = tastes.cluster_members(
        db["enrollments"], db["schedules"], db["classes"], db["members"], k
    )
    publish(clusters, out_dir, "member_clusters")
    return assignments


def score_staff_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank daily staff activity by an anomaly score based on hours, machines, actions and volume."""
    return anomalies.rank_staff_anomalies(Database(spark, data_dir)["audit_events"])
