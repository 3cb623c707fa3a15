"""Aggregate tables for the management dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.booking.details import join_class_details
from clubstats.functions.numbers import money_sum, null_to_zero
from clubstats.functions.periods import month_label, period_label, period_start
from clubstats.functions.text import fill_rollup_label, escape_rollup_label

CUBE_DIMENSIONS = ("month", "category", "segment", "channel")


def kpi_summary(payments: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Aggregate revenue, payments, distinct paying members and enrollments by month, by year and overall."""
    monthly_payments = (
        payments.where(F.col("paid_on").isNotNull())
        .groupBy(period_start("paid_on", "month").alias("month"), "member_id")
        .agg(F.sum("amount").alias("revenue"), F.count("*").alias("n_payments"))
    )
    monthly_enrollments = (
        enrollments.where(F.col("enrolled_on").isNotNull())
        .groupBy(period_start("enrolled_on", "month").alias("month"))
        .agg(F.count("*").alias("n_enrollments"))
    )
    metrics = {
        "revenue": money_sum("revenue"),
        "n_payments": null_to_zero(F.sum("n_payments")),
        "n_paying_members": F.count_distinct("member_id"),
        "n_enrollments": null_to_zero(F.sum("n_enrollments")),
    }
    grain = (
        F.when(F.isnotnull("month"), "month")
        .when(F.isnotnull("year"), "year")
        .otherwise("all")
    )
    return (
        monthly_payments.unionByName(monthly_enrollments, allowMissingColumns=True)
        .withColumn("year", period_start("month", "year"))
        .rollup("year", "month")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            grain.alias("grain"),
            period_label("year", "month").alias("period"),
            *metrics
        )
    )


def _add_rollup_rows(df: DataFrame, dimension: str) -> DataFrame:
    """Emit each row twice: unchanged and with a null ``dimension``. Unlike ``cube``, this preserves partitioning."""
    return df.withColumn(dimension, F.explode(F.array(dimension, F.lit(None))))


def _sums(*column_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in column_names]


def enrollment_cube(
    enrollments: DataFrame, schedules: DataFrame, classes: DataFrame, members: DataFrame
) -> DataFrame:
    """Build a cube of enrollment, attendance and exact distinct member counts over four dimensions.

    A plain cube with a distinct count would shuffle every enrollment sixteen times. Instead, metrics are
    pre-aggregated to one row per member and dimension combination, repartitioned by member once, and
    rolled up within each partition, so a row count gives the distinct member count. Each member has one
    segment, so totals across segments are sums of the aggregated cells.
    """
    enrollment_dimensions = ["month", "category", "channel"]
    member_metrics = (
        join_class_details(enrollments, schedules, classes, "category", how="left")
        .groupBy(
            "member_id",
            period_start("enrolled_on", "month").alias("month"),
            "category",
            "channel",
        )
        .agg(
            F.count("*").alias("n_enrollments"),
            F.count_if("attended").alias("n_attended"),
        )
        .repartition("member_id")
        .join(members.select("member_id", "segment"), "member_id", "left")
        .withColumn("month", month_label("month"))
        .withColumns(
            {dimension: escape_rollup_label(dimension) for dimension in CUBE_DIMENSIONS}
        )
    )
    for dimension in enrollment_dimensions:
        member_metrics = _add_rollup_rows(member_metrics, dimension)
    cube_cells = (
        member_metrics.groupBy("member_id", *CUBE_DIMENSIONS)
        .agg(*_sums("n_enrollments", "n_attended"))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            *_sums("n_enrollments", "n_attended"),
            F.count("member_id").alias("n_members")
        )
    )
    return (
        _add_rollup_rows(cube_cells, "segment")
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*_sums("n_enrollments", "n_attended", "n_members"))
        .withColumns(
            {dimension: fill_rollup_label(dimension) for dimension in CUBE_DIMENSIONS}
        )
    )
