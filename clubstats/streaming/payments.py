"""Payment and revenue tables, updated incrementally from the transaction log and import files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.analytics.revenue import compute_revenue_series
from clubstats.etl.layouts import LAYOUTS
from clubstats.etl.staging import parse_csv_records, find_undecodable_files
from clubstats.etl.validation import conform, is_accepted, get_rejected_records
from clubstats.functions.numbers import money_sum
from clubstats.functions.periods import period_start
from clubstats.model import PAYMENTS
from clubstats.operators.changes import is_delete, latest
from clubstats.operators.series import fill_missing_periods, with_growth
from clubstats.plans.lineage import materialize
from clubstats.sources.database import payment_changes
from clubstats.sources.landing import split_csv_lines, matches_targets_and_formats
from clubstats.sources.stored import StoredTable
from clubstats.streaming.ledger import DELETED_COLUMN, VERSION_COLUMN, Ledger
from clubstats.streaming.live import MicroBatchTable

KEY_COLUMNS = [PAYMENTS.key]


def _to_versioned_changes(change_log: DataFrame) -> DataFrame:
    changes = payment_changes(change_log)
    return changes.select(
        *PAYMENTS.columns,
        F.col("seq").alias(VERSION_COLUMN),
        is_delete().alias(DELETED_COLUMN),
    )


class StandbyPayments(MicroBatchTable):
    """A replica of payments, updated from the transaction log stream."""

    def __init__(self, root: str, payments: DataFrame):
        super().__init__(payments.sparkSession, root)
        self._payments = Ledger(
            self.spark, f"{root}/payments", KEY_COLUMNS
        ).create_from(payments)

    def relevant(self, change_log: DataFrame) -> DataFrame:
        return _to_versioned_changes(change_log)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._payments.merge(latest(batch_df, KEY_COLUMNS, [VERSION_COLUMN]), batch_id)

    def read(self) -> DataFrame:
        return self._payments.read().withColumnRenamed(VERSION_COLUMN, "last_seq")


class LiveRevenue(MicroBatchTable):
    """Month-over-month revenue, updated incrementally from the transaction log stream.

    Each batch subtracts the old amounts of changed payments from the monthly totals and adds the
    new amounts. Unchanged payments are not re-aggregated.
    """

    def __init__(self, root: str, payments: DataFrame):
        super().__init__(payments.sparkSession, root)
        self._payments = Ledger(self.spark, f"{root}/payments", KEY_COLUMNS)
        self._payments.create_from(payments.select(*KEY_COLUMNS, "paid_on", "amount"))
        initial_revenue = self._with_growth(
            compute_revenue_series(self._payments.read(), "month", fill_gaps=False)
        )
        self._months = StoredTable(self.spark, f"{root}/monthly_revenue").create_from(
            initial_revenue
        )

    @staticmethod
    def _with_growth(monthly_totals: DataFrame) -> DataFrame:
        series = with_growth(
            fill_missing_periods(monthly_totals, "month", "month"),
            "month",
            "revenue",
            "prev_revenue",
        )
        return series.select("month", "revenue", "n_payments", "growth_pct")

    def relevant(self, change_log: DataFrame) -> DataFrame:
        return _to_versioned_changes(change_log).select(
            *KEY_COLUMNS, "paid_on", "amount", VERSION_COLUMN, DELETED_COLUMN
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(latest(batch_df, KEY_COLUMNS, [VERSION_COLUMN]))
        deltas = self._payments.effects(changes).select(
            period_start("paid_on", "month").alias("month"),
            (F.col("amount") * F.col("sign")).alias("revenue"),
            F.col("sign").alias("n_payments"),
        )
        monthly_totals = (
            self._months.read()
            .drop("growth_pct")
            .unionByName(deltas.where(F.isnotnull("month")))
            .groupBy("month")
            .agg(
                money_sum("revenue").alias("revenue"),
                F.sum("n_payments").alias("n_payments"),
            )
            .where(F.col("n_payments") > 0)
        )
        # Write the monthly totals first, as they depend on the state of payments before this batch.
        self._months.replace(self._with_growth(monthly_totals), batch_id)
        self._payments.merge(changes, batch_id)

    def read(self) -> DataFrame:
        return self._months.read()


class PaymentImports(MicroBatchTable):
    """A copy of payments into which a stream of CSV ``import_files`` is upserted.

    The most recently received file takes precedence, so a corrected file replaces its original
    regardless of processing order. Rejected records and unreadable files go to ``quarantine``.
    """

    def __init__(self, root: str, payments: DataFrame):
        super().__init__(payments.sparkSession, root)
        self._payments = Ledger(self.spark, f"{root}/payments", KEY_COLUMNS)
        self._payments.create_from(
            payments, version_type="struct<received_at:timestamp,file_id:long>"
        )
        self.quarantine = StoredTable(self.spark, f"{root}/quarantine")

    def relevant(self, import_files: DataFrame) -> DataFrame:
        return import_files.where(matches_targets_and_formats([PAYMENTS.name], ["csv"]))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        staged = materialize(parse_csv_records(split_csv_lines(batch_df)))
        records = materialize(conform(staged, PAYMENTS.name, unique_within=["file_id"]))
        unreadable_files = find_undecodable_files(batch_df).select(
            "file_id", "file_name", F.col("problem").alias("reason")
        )
        self.quarantine.append(
            get_rejected_records(records).unionByName(
                unreadable_files, allowMissingColumns=True
            ),
            batch_id,
        )
        import_columns = LAYOUTS[PAYMENTS.name]
        accepted = records.where(is_accepted()).select(
            *import_columns,
            F.struct("received_at", "file_id").alias(VERSION_COLUMN),
            F.lit(False).alias(DELETED_COLUMN),
        )
        upserts = materialize(latest(accepted, KEY_COLUMNS, [VERSION_COLUMN]))
        preserved_values = self._payments.read(among=upserts).drop(
            *import_columns[1:], VERSION_COLUMN
        )
        self._payments.merge(
            upserts.join(preserved_values, KEY_COLUMNS, "left"), batch_id
        )

    def read(self) -> DataFrame:
        return self._payments.read().select(
            *PAYMENTS.columns, F.col(VERSION_COLUMN)["file_id"].alias("source_file_id")
        )
