"""Reporting jobs over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from clubstats.analytics import (
    bundles,
    dashboard,
    estimates,
    popularity,
    revenue,
    star_schema,
    trends,
)
from clubstats.functions.periods import GRAINS, period_start
from clubstats.plans.lineage import resolve_output_dir
from clubstats.sources.database import Database
from clubstats.sources.editions import SnapshotStore
from clubstats.sources.stored import publish


def monthly_revenue(
    spark: SparkSession, data_dir: str, fill_gaps: bool = True
) -> DataFrame:
    """Sum revenue and count payments per calendar month."""
    return revenue.compute_revenue_series(
        Database(spark, data_dir)["payments"], "month", fill_gaps
    )


def revenue_mom(
    spark: SparkSession, data_dir: str, fill_gaps: bool = True
) -> DataFrame:
    """Compute month-over-month revenue growth."""
    return revenue.compute_revenue_growth(
        Database(spark, data_dir)["payments"], "month", fill_gaps
    )


def weekly_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week revenue growth to detect declines before the month ends."""
    return revenue.compute_revenue_growth(Database(spark, data_dir)["payments"], "week")


def payment_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each payment with its day, week, month, quarter and year for drill-down."""
    period_columns = [
        period_start("paid_on", grain).alias(f"{grain}_start") for grain in GRAINS
    ]
    return Database(spark, data_dir)["payments"].select(
        "payment_id", "amount", *period_columns
    )


def revenue_mom_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue growth per membership plan and charge type."""
    db = Database(spark, data_dir)
    return revenue.compute_revenue_growth_by_segment(db["payments"], db["members"])


def revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with month-to-date, year-to-date, trailing 28-day and prior-year-to-date totals."""
    return revenue.compute_revenue_to_date(Database(spark, data_dir)["payments"])


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly revenue changes to new payers, reactivation, expansion, contraction and churn."""
    return revenue.compute_revenue_bridge(Database(spark, data_dir)["payments"])


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of first-time payers."""
    return revenue.compute_cohort_retention(Database(spark, data_dir)["payments"])


def enrollment_trend(
    spark: SparkSession, data_dir: str, fill_gaps: bool = True
) -> DataFrame:
    """Count enrollments per day, week, month, quarter and year."""
    return trends.compute_enrollment_trend(
        Database(spark, data_dir)["enrollments"], GRAINS, fill_gaps
    )


def enrollment_growth(
    spark: SparkSession, data_dir: str, grain: str = "month"
) -> DataFrame:
    """Compute period-over-period enrollment growth."""
    return trends.compute_enrollment_growth(
        Database(spark, data_dir)["enrollments"], grain
    )


def rolling_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active members per day over trailing 1-, 7- and 30-day windows."""
    return trends.count_rolling_active_members(Database(spark, data_dir)["enrollments"])


def class_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments for every class in the catalogue."""
    db = Database(spark, data_dir)
    return popularity.class_popularity(
        db["enrollments"], db["schedules"], db["classes"]
    )


def class_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all classes by enrollment count."""
    db = Database(spark, data_dir)
    return popularity.class_ranking(db["enrollments"], db["schedules"], db["classes"])


def top_classes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the classes in the top ``k`` ranks, overall and per membership plan."""
    db = Database(spark, data_dir)
    ranking = popularity.segment_ranking(
        db["enrollments"], db["schedules"], db["classes"], db["members"]
    )
    return popularity.top_classes(ranking, k)


def class_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly class rankings and rank changes."""
    db = Database(spark, data_dir)
    return popularity.class_rank_movement(
        db["enrollments"], db["schedules"], db["classes"]
    )


def class_flow_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each class by incoming member transitions from other classes."""
    db = Database(spark, data_dir)
    return popularity.class_flow_ranking(
        db["enrollments"], db["schedules"], db["classes"]
    )


def class_bundles(spark: SparkSession, data_dir: str, one_in: int = 20) -> DataFrame:
    """Find frequent itemsets of two or three classes, with a minimum support of ``1 / one_in`` of members."""
    db = Database(spark, data_dir)
    return bundles.find_class_bundles(
        db["enrollments"], db["schedules"], db["classes"], one_in
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard's KPI summary table."""
    db = Database(spark, data_dir)
    return publish(
        dashboard.kpi_summary(db["payments"], db["enrollments"]), out_dir, "kpi_summary"
    )


def dashboard_enrollment_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the enrollment cube, which covers every combination of dashboard filters."""
    db = Database(spark, data_dir)
    cube = dashboard.enrollment_cube(
        db["enrollments"], db["schedules"], db["classes"], db["members"]
    )
    return publish(cube, out_dir, "enrollment_cube")


def publish_dashboard_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish payment and enrollment facts with their five dimensions as a new ``dashboard_model`` snapshot."""
    with SnapshotStore(
        spark, f"{resolve_output_dir(spark, out_dir)}/dashboard_model"
    ).next() as snapshot_dir:
        return star_schema.write_star_schema(Database(spark, data_dir), snapshot_dir)


def approx_active_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch of members per class and month, and estimate all roll-ups from the sketches."""
    db = Database(spark, data_dir)
    sketches = estimates.member_summaries(
        db["enrollments"], db["schedules"], db["classes"]
    )
    return estimates.estimate_active_members(
        publish(sketches, out_dir, "member_summaries")
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of payment amounts per month and charge type."""
    return estimates.estimate_payment_quantiles(Database(spark, data_dir)["payments"])


def approx_class_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of members shared by each pair of classes."""
    db = Database(spark, data_dir)
    return estimates.estimate_class_overlap(
        db["enrollments"], db["schedules"], db["classes"]
    )
