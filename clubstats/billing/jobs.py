"""Billing jobs over the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clubstats.billing import accounts, invoices
from clubstats.model import INVOICES
from clubstats.plans.lineage import resolve_output_dir
from clubstats.sources.clustered import write_clustered
from clubstats.sources.database import Database
from clubstats.sources.stored import LAST_WRITE
from clubstats.sources.warehouse import Warehouse


def billing_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every payment to its member and its latest invoice."""
    db = Database(spark, data_dir)
    return invoices.build_billing_detail(db["payments"], db["invoices"], db["members"])


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments against invoices and list the discrepancies."""
    db = Database(spark, data_dir)
    return invoices.reconcile_invoices(db["payments"], db["invoices"])


def issue_missing_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    issued_on: date = date(2025, 1, 1),
) -> DataFrame:
    """Append invoices for unbilled payments to a copy of the invoices table and return the new rows.

    Unbilled payments and the next invoice number are derived from that copy, and the append is
    atomic, so the job is idempotent: a rerun issues either the same invoices or none.
    """
    db = Database(spark, data_dir)
    invoice_table = (
        Warehouse(spark, resolve_output_dir(spark, out_dir))
        .table("invoices")
        .create_from(db["invoices"])
    )
    invoice_table.append(
        INVOICES.checked(
            invoices.generate_missing_invoices(
                db["payments"], invoice_table.read(), issued_on
            )
        )
    )
    return invoice_table.read(LAST_WRITE).select(
        "payment_id", "invoice_id", "issued_on", "total"
    )


def duplicate_payments(
    spark: SparkSession, data_dir: str, within_days: int = 2
) -> DataFrame:
    """List likely duplicate payments to refund."""
    db = Database(spark, data_dir)
    return accounts.find_duplicate_payments(db["payments"], db["members"], within_days)


def member_statements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all member statements, clustered by member to enable data skipping."""
    db = Database(spark, data_dir)
    statement_lines = accounts.member_statements(db["payments"], db["members"])
    path = f"{resolve_output_dir(spark, out_dir)}/member_statements"
    return write_clustered(statement_lines, path, ["member_id", "line_no"]).read()


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive continuous membership periods and the gaps between them from dues payments."""
    return accounts.compute_membership_spells(Database(spark, data_dir)["payments"])


def unpaid_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List enrollments made while the member's dues had lapsed."""
    db = Database(spark, data_dir)
    return accounts.find_unpaid_enrollments(
        db["enrollments"], db["payments"], db["members"]
    )
