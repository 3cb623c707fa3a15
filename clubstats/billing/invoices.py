"""Payment and invoice reconciliation. Invoices are aggregated per payment first, so joins are one-to-one."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.functions.numbers import to_money_total, null_to_zero
from clubstats.model import MONEY, MONEY_TOTAL
from clubstats.operators.ordered import group_and_sort, position
from clubstats.plans.lineage import materialize


def build_billing_detail(
    payments: DataFrame, invoices: DataFrame, members: DataFrame
) -> DataFrame:
    """Enrich each payment with its member details, invoice count and latest invoice."""
    invoice_summary = invoices.groupBy("payment_id").agg(
        F.count("*").alias("n_invoices"),
        F.max_by("issued_on", "invoice_id").alias("issued_on"),
        F.max_by("total", "invoice_id").alias("total"),
        F.max("invoice_id").alias("invoice_id"),
    )
    return (
        payments.join(invoice_summary, "payment_id", "left")
        .join(members, "member_id", "left")
        .select(
            "payment_id",
            "member_id",
            "member_name",
            "segment",
            "paid_on",
            "amount",
            F.col("n_invoices").isNotNull().alias("invoiced"),
            null_to_zero("n_invoices").alias("n_invoices"),
            "invoice_id",
            "issued_on",
            "total",
        )
    )


def reconcile_invoices(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return payments not matched by exactly one invoice of equal amount, and invoices without a payment.

    The ``difference`` column sums to the total paid minus the total invoiced.
    """
    invoice_summary = invoices.groupBy("payment_id").agg(
        F.count("*").alias("n_invoices"), F.sum("total").alias("invoiced")
    )
    discrepancy_type = (
        F.when(F.col("n_invoices").isNull(), "not_invoiced")
        .when(F.col("n_invoices") > 1, "invoiced_twice")
        .when(F.col("amount").isNull() | F.col("invoiced").isNull(), "missing_amount")
        .when(F.col("amount") != F.col("invoiced"), "amount_differs")
    )
    checked_payments = payments.join(invoice_summary, "payment_id", "left").select(
        F.lit("payment").alias("record_kind"),
        F.col("payment_id").alias("record_id"),
        discrepancy_type.alias("problem"),
        F.col("amount").alias("paid"),
        "invoiced",
    )
    unmatched_invoices = invoices.join(payments, "payment_id", "left_anti").select(
        F.lit("invoice").alias("record_kind"),
        F.col("invoice_id").alias("record_id"),
        F.lit("no_payment").alias("problem"),
        F.lit(None).cast(MONEY).alias("paid"),
        F.col("total").cast(MONEY_TOTAL).alias("invoiced"),
    )
    return (
        checked_payments.where(F.col("problem").isNotNull())
        .unionByName(unmatched_invoices)
        .withColumn(
            "difference",
            to_money_total(null_to_zero("paid") - null_to_zero("invoiced")),
        )
    )


def generate_missing_invoices(
    payments: DataFrame, invoices: DataFrame, issued_on: date
) -> DataFrame:
    """Generate invoices for uninvoiced payments with a date and amount, continuing the ID sequence without gaps."""
    max_invoice_id = invoices.agg(null_to_zero(F.max("invoice_id"))).first()[0]
    uninvoiced_payments = materialize(
        payments.select("payment_id", "paid_on", "amount")
        .dropna()
        .join(invoices.select("payment_id").distinct(), "payment_id", "left_anti")
    )
    return (
        group_and_sort(uninvoiced_payments, [], ["paid_on", "payment_id"])
        .with_running(place=position())
        .rows.select(
            (F.col("place") + max_invoice_id).alias("invoice_id"),
            "payment_id",
            F.lit(issued_on).alias("issued_on"),
            F.col("amount").alias("total"),
        )
    )
