"""Test reports against hand-computed results on small tables."""

from datetime import date
from decimal import Decimal

import pytest
from clubstats.analytics.revenue import compute_revenue_growth, compute_revenue_to_date
from clubstats.analytics.trends import (
    compute_enrollment_growth,
    compute_enrollment_trend,
)
from clubstats.functions.periods import period_start
from tests.support.tables import frame, records, tuples


@pytest.fixture(scope="module")
def payments(spark):
    days = [
        "2023-12-31",
        "2024-01-01",
        "2024-01-31",
        "2024-03-01",
        "2024-04-15",
        "2024-04-16",
        None,
    ]
    amounts = [100, 100, 50, 80, 60, None, 999]
    rows = [
        (day and date.fromisoformat(day), amount and Decimal(amount))
        for day, amount in zip(days, amounts)
    ]
    return frame(spark, "payments", "paid_on amount", rows)


def test_missing_month_is_zero_filled_and_next_growth_rate_is_null(payments):
    assert tuples(compute_revenue_growth(payments)) == [
        (date(2023, 12, 1), 100, 1, None, None, None),
        (date(2024, 1, 1), 150, 2, 100, 50, 50.0),
        (date(2024, 2, 1), 0, 0, 150, -150, -100.0),
        (date(2024, 3, 1), 80, 1, 0, 80, None),
        (date(2024, 4, 1), 60, 2, 80, -20, -25.0),
    ]


def test_growth_without_gap_filling_uses_previous_month_with_data(payments):
    monthly_df = compute_revenue_growth(payments, fill_gaps=False).select(
        "month", "prev_revenue"
    )
    assert tuples(monthly_df)[1:3] == [(date(2024, 1, 1), 100), (date(2024, 3, 1), 150)]


def test_growth_by_quarter(payments):
    quarterly_df = compute_revenue_growth(payments, "quarter").select(
        "quarter", "delta"
    )
    assert tuples(quarterly_df) == [
        (date(2023, 10, 1), None),
        (date(2024, 1, 1), 130),
        (date(2024, 4, 1), -170),
    ]


def test_leap_day_is_compared_with_february_28_of_previous_year(spark):
    days = [date(2023, 2, 28), date(2023, 3, 1), date(2024, 3, 1)]
    daily_df = compute_revenue_to_date(
        frame(spark, "payments", "paid_on amount", [(day, Decimal(10)) for day in days])
    )
    assert tuples(daily_df.select("day", "prev_year_to_date"))[-4:] == [
        (date(2024, 2, 27), None),
        (date(2024, 2, 28), 10),
        (date(2024, 2, 29), 10),
        (date(2024, 3, 1), 20),
    ]


def test_enrollment_growth(spark):
    enrollments = frame(
        spark,
        "enrollments",
        "enrolled_on",
        [(date(2024, month, 9),) for month in (1, 1, 2, 2, 2, 4)],
    )
    growth = [
        (row[1], row[4]) for row in tuples(compute_enrollment_growth(enrollments))
    ]
    assert growth == [(2, None), (3, 50.0), (0, -100.0), (1, None)]


def test_week_starts_on_monday_across_year_boundary(spark):
    enrollments = frame(
        spark, "enrollments", "enrolled_on", [(date(2022, 1, 2),), (date(2022, 1, 17),)]
    )
    assert tuples(compute_enrollment_trend(enrollments, ["week"], fill_gaps=False)) == [
        ("week", date(2021, 12, 27), 1),
        ("week", date(2022, 1, 17), 1),
    ]


def test_period_start_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="grain"):
        period_start("paid_on", "fortnight")
