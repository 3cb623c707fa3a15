"""Exact money totals and percentages."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clubstats.model import MONEY_TOTAL


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def to_money_total(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return null_to_zero(amount).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 if there are none."""
    return to_money_total(F.sum(amount))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator * 100 / denominator``, unrounded, or null if ``denominator`` is null or 0."""
    return F.try_divide(numerator.cast("double") * 100, denominator.cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``, or null if ``previous`` is null or 0."""
    return percent(current - previous, previous)


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for integers using a single JVM call instead of one per value."""
    in_list = ", ".join(f"{value:d}L" for value in values)
    return F.expr(f"`{column}` IN ({in_list})") if in_list else F.lit(False)
