"""Column helpers for calendar periods."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_LENGTHS = {
    "day": "1 day",
    "week": "7 days",
    "month": "1 month",
    "quarter": "3 months",
    "year": "1 year",
}
GRAINS = tuple(PERIOD_LENGTHS)


def _validate_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return grain


def period_start(date_col: Column | str, grain: str) -> Column:
    """Truncate a date or timestamp to the start date of its day, week (Monday), month, quarter or year."""
    return (
        F.to_date(date_col)
        if _validate_grain(grain) == "day"
        else F.trunc(date_col, grain)
    )


def period_length(grain: str) -> Column:
    """Return the length of one period as an interval."""
    return F.expr(f"interval {PERIOD_LENGTHS[_validate_grain(grain)]}")


def months_from(origin: date, date_col: Column | str) -> Column:
    """Return the calendar month offset of ``date_col`` from ``origin``, which must be the first day of a month."""
    if origin.day != 1:
        raise ValueError(f"{origin} is not the first day of a month")
    return (F.year(date_col) - origin.year) * 12 + F.month(date_col) - origin.month


def month_label(date_col: Column | str) -> Column:
    """Format a date or timestamp as a month label, such as ``2024-03``."""
    return F.date_format(date_col, "yyyy-MM")


def period_label(year: Column | str, month: Column | str) -> Column:
    """Label a row of a rollup over year and month: ``2024-03``, ``2024`` or ``all``."""
    return F.coalesce(month_label(month), F.date_format(year, "yyyy"), F.lit("all"))


def hours(microseconds: Column) -> Column:
    """Convert microseconds to hours without rounding."""
    return microseconds.cast("double") / 3_600_000_000
