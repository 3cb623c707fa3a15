"""Revenue time series by payment date, net of refunds and excluding undated payments.

Payments are aggregated first, so window functions run over periods rather than individual payments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubstats.functions.numbers import to_money_total, money_sum, null_to_zero, percent
from clubstats.functions.periods import period_start
from clubstats.functions.text import fill_missing_label
from clubstats.operators.series import fill_missing_periods, with_growth

BRIDGE_COMPONENTS = ("new", "returning", "growth", "decline", "lost", "unassigned")


def _aggregate_revenue(payments: DataFrame, grain: str, *keys: str) -> DataFrame:
    return (
        payments.where(F.col("paid_on").isNotNull())
        .groupBy(*keys, period_start("paid_on", grain).alias(grain))
        .agg(money_sum("amount").alias("revenue"), F.count("*").alias("n_payments"))
    )


def compute_revenue_series(
    payments: DataFrame, grain: str = "month", fill_gaps: bool = True
) -> DataFrame:
    """Sum revenue and count payments per period. The period column is named after ``grain``."""
    series = _aggregate_revenue(payments, grain)
    return fill_missing_periods(series, grain, grain) if fill_gaps else series


def compute_revenue_growth(
    payments: DataFrame, grain: str = "month", fill_gaps: bool = True
) -> DataFrame:
    """Compute period-over-period revenue growth, skipping empty periods unless ``fill_gaps`` is set."""
    return with_growth(
        compute_revenue_series(payments, grain, fill_gaps),
        grain,
        "revenue",
        "prev_revenue",
    )


def compute_revenue_growth_by_segment(
    payments: DataFrame, members: DataFrame
) -> DataFrame:
    """Compare monthly revenue per plan and charge type with that group's previous month with payments."""
    group_keys = ["segment", "concept"]
    labelled_payments = payments.join(
        members.select("member_id", "segment"), "member_id", "left"
    ).withColumns({key: fill_missing_label(key) for key in group_keys})
    series = with_growth(
        _aggregate_revenue(labelled_payments, "month", *group_keys),
        "month",
        "revenue",
        "prev_revenue",
        group_keys,
    )
    prev_month = F.lag("month").over(Window.partitionBy(*group_keys).orderBy("month"))
    return series.select(
        *group_keys,
        "month",
        "revenue",
        prev_month.alias("prev_month"),
        "prev_revenue",
        "growth_pct",
    )


def compute_revenue_to_date(payments: DataFrame) -> DataFrame:
    """Compute daily revenue with month-to-date, year-to-date, trailing 28-day and prior-year-to-date totals."""

    def cumulative_window(grain: str):
        return Window.partitionBy(period_start("day", grain)).orderBy("day")

    daily_revenue = compute_revenue_series(payments, "day").select(
        "day",
        "revenue",
        to_money_total(F.sum("revenue").over(cumulative_window("month"))).alias(
            "month_to_date"
        ),
        to_money_total(F.sum("revenue").over(cumulative_window("year"))).alias(
            "year_to_date"
        ),
        to_money_total(
            F.sum("revenue").over(Window.orderBy("day").rowsBetween(-27, 0))
        ).alias("trailing_28_days"),
    )
    prior_year = daily_revenue.select(
        F.col("day").alias("prev_day"), F.col("year_to_date").alias("prev_year_to_date")
    )
    return daily_revenue.join(
        prior_year, F.add_months("day", -12) == F.col("prev_day"), "left"
    ).drop("prev_day")


def compute_revenue_bridge(payments: DataFrame) -> DataFrame:
    """Break down the month-over-month revenue change into ``BRIDGE_COMPONENTS``.

    Each member-month emits its own revenue change, plus a churn entry for the next month if the
    member has no payments then. This avoids generating a row for every inactive member-month.
    """
    member_window = Window.partitionBy("member_id").orderBy("month")
    revenue = F.col("revenue")
    next_month = F.add_months("month", 1)
    payer_months = _aggregate_revenue(payments, "month", "member_id").withColumns(
        {
            "active_before": F.lag("month").over(member_window),
            "revenue_before": F.lag("revenue").over(member_window),
            "active_next": F.lead("month").over(member_window),
        }
    )
    is_retained = F.col("active_before") == F.add_months("month", -1)
    revenue_change = revenue - null_to_zero(
        F.when(is_retained, F.col("revenue_before"))
    )
    unassigned_case = F.when(F.col("member_id").isNull(), "unassigned")
    current_component = (
        unassigned_case.when(F.col("active_before").isNull(), "new")
        .when(~is_retained, "returning")
        .when(revenue_change > 0, "growth")
        .otherwise("decline")
    )

    def build_entry(month, component, amount, paid: bool):
        return F.struct(
            month.alias("month"),
            component.alias("cause"),
            amount.alias("change"),
            F.lit(paid).alias("paid"),
        )

    current_entry = build_entry(
        F.col("month"), current_component, revenue_change, paid=True
    )
    churn_entry = build_entry(
        next_month, unassigned_case.otherwise("lost"), -revenue, paid=False
    )
    entries = F.when(
        F.col("active_next") == next_month, F.array(current_entry)
    ).otherwise(F.array(current_entry, churn_entry))
    bridge = (
        payer_months.select(F.inline(entries))
        .groupBy("month")
        .agg(
            *(
                money_sum(F.when(F.col("cause") == name, F.col("change"))).alias(
                    f"from_{name}"
                )
                for name in BRIDGE_COMPONENTS
            ),
            money_sum("change").alias("delta"),
            F.max(F.when(F.col("paid"), F.col("month"))).alias("last_paid"),
        )
        .withColumn("last_paid", F.max("last_paid").over(Window.partitionBy()))
    )
    return fill_missing_periods(
        bridge.where(F.col("month") <= F.col("last_paid")).drop("last_paid"),
        "month",
        "month",
    )


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative revenue for cohorts defined by first payment month."""
    cohort_activity = (
        _aggregate_revenue(
            payments.where(F.col("member_id").isNotNull()), "month", "member_id"
        )
        .withColumn("cohort", F.min("month").over(Window.partitionBy("member_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("n_active"), money_sum("revenue").alias("revenue"))
    )
    last_month = F.max("month").over(Window.partitionBy())
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    return (
        fill_missing_periods(
            cohort_activity, "month", "month", by=["cohort"], last=last_month
        )
        .withColumn("cohort_size", F.first("n_active").over(cohort_window))
        .select(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
            "cohort_size",
            "n_active",
            percent(F.col("n_active"), F.col("cohort_size")).alias("retention_pct"),
            to_money_total(F.sum("revenue").over(cohort_window)).alias(
                "cumulative_revenue"
            ),
        )
    )
