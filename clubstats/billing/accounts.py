"""Member payment history: statements, duplicate payments and dues coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubstats.functions.numbers import to_money_total, money_sum
from clubstats.model import WALK_IN
from clubstats.operators.as_of import as_of_join
from clubstats.operators.ordered import (
    group_and_sort,
    forward_fill,
    position,
    lag_value,
    total,
)

PAYMENT_ORDER = ("paid_on", "payment_id")

# Dues cover the payment date and the next 44 days: one month plus a grace period.
COVERAGE_DAYS = 45


def member_statements(payments: DataFrame, members: DataFrame) -> DataFrame:
    """Return each known member's dated payments as numbered statement lines with a running total."""
    statement_lines = (
        payments.select("payment_id", "member_id", "paid_on", "amount")
        .where(F.col("paid_on").isNotNull())
        .join(members, "member_id", "left_semi")
    )
    return (
        group_and_sort(statement_lines, ["member_id"], PAYMENT_ORDER)
        .with_running(
            line_no=position(), paid=total("amount"), day_before=lag_value("paid_on")
        )
        .rows.select(
            "payment_id",
            "member_id",
            "line_no",
            "paid_on",
            "amount",
            to_money_total("paid").alias("paid_to_date"),
            F.datediff("paid_on", "day_before").alias("days_since_previous"),
        )
    )


def find_duplicate_payments(
    payments: DataFrame, members: DataFrame, max_gap_days: int = 2
) -> DataFrame:
    """Find charges that repeat the same member, amount and charge type within ``max_gap_days``.

    Each duplicate references the first payment in its sequence. Walk-in guests are excluded because
    they share one member record, so identical charges don't indicate duplicates.
    """
    charges = (
        payments.select("payment_id", "member_id", "paid_on", "amount", "concept")
        .where(F.col("amount") > 0)
        .dropna(subset=["member_id", "paid_on"])
        .join(members.where(F.col("segment") == WALK_IN), "member_id", "left_anti")
    )
    is_duplicate = F.coalesce(
        F.datediff("paid_on", "day_before") <= max_gap_days, F.lit(False)
    )
    return (
        group_and_sort(charges, ["member_id", "amount", "concept"], PAYMENT_ORDER)
        .with_running(day_before=lag_value("paid_on"))
        .with_running(
            original=forward_fill(F.when(~is_duplicate, F.struct(*PAYMENT_ORDER)))
        )
        .rows.where(is_duplicate)
        .select(
            "payment_id",
            "member_id",
            "paid_on",
            "amount",
            F.col("original.payment_id").alias("first_payment_id"),
            F.datediff("paid_on", "original.paid_on").alias("days_after"),
        )
    )


def _filter_dues_payments(payments: DataFrame) -> DataFrame:
    dues_payments = payments.where((F.col("concept") == "dues") & (F.col("amount") > 0))
    return dues_payments.dropna(subset=["member_id", "paid_on"])


def compute_membership_spells(
    payments: DataFrame, coverage_days: int = COVERAGE_DAYS
) -> DataFrame:
    """Compute each member's continuous periods of dues coverage and the gap before each period.

    Dues are summed per day first, so each member's window partition has at most one row per calendar day.
    """
    member_window = Window.partitionBy("member_id").orderBy("paid_on")
    gap_days = (
        F.datediff("paid_on", F.lag("paid_on").over(member_window)) - coverage_days
    )
    return (
        _filter_dues_payments(payments)
        .groupBy("member_id", "paid_on")
        .agg(F.count("*").alias("n_payments"), F.sum("amount").alias("amount"))
        .withColumn("days_lapsed", F.when(gap_days > 0, gap_days))
        .withColumn("spell", F.count("days_lapsed").over(member_window))
        .groupBy("member_id", "spell")
        .agg(
            F.min("paid_on").alias("spell_start"),
            F.date_add(F.max("paid_on"), coverage_days - 1).alias("spell_end"),
            F.sum("n_payments").alias("n_payments"),
            money_sum("amount").alias("dues_paid"),
            F.max("days_lapsed").alias("days_lapsed"),
        )
        .drop("spell")
    )


def find_unpaid_enrollments(
    enrollments: DataFrame,
    payments: DataFrame,
    members: DataFrame,
    coverage_days: int = COVERAGE_DAYS,
) -> DataFrame:
    """Find enrollments made by known members on dates outside their dues coverage."""
    member_enrollments = (
        enrollments.where(F.col("enrolled_on").isNotNull())
        .join(members, "member_id", "left_semi")
        .select("enrollment_id", "member_id", F.col("enrolled_on").alias("day"))
    )
    dues_dates = (
        _filter_dues_payments(payments)
        .select("member_id", F.col("paid_on").alias("day"))
        .distinct()
    )
    days_since_dues = F.col("days_since_dues")
    return (
        as_of_join(
            member_enrollments,
            dues_dates,
            ["member_id"],
            at="day",
            row_id="enrollment_id",
        )
        .select(
            "enrollment_id",
            "member_id",
            F.col("day").alias("enrolled_on"),
            F.col("before.day").alias("last_dues_on"),
            F.datediff("day", "before.day").alias("days_since_dues"),
        )
        .where(days_since_dues.isNull() | (days_since_dues >= coverage_days))
    )
