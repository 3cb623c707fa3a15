"""Migration jobs.

Each job reads from ``landing_dir``. If it is not set, the files in the ``import_files`` table
in ``data_dir`` are first extracted to a landing folder under the output directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.etl import validation
from clubstats.etl.layouts import FIELDS, LAYOUTS
from clubstats.etl.migration import MigrationResult, migrate
from clubstats.etl.staging import stage
from clubstats.plans.lineage import resolve_output_dir
from clubstats.sources.database import Database
from clubstats.sources.landing import (
    FORMATS,
    LandingFolder,
    matches_targets_and_formats,
)
from clubstats.sources.stored import publish

TARGETS = tuple(LAYOUTS)


def _prepare_landing_folder(
    db: Database,
    out_dir: str,
    landing_dir: str | None,
    targets: Sequence[str],
    formats: Sequence[str],
) -> LandingFolder:
    if landing_dir:
        return LandingFolder(db.spark, landing_dir)
    files = db["import_files"].where(matches_targets_and_formats(targets, formats))
    return LandingFolder(db.spark, f"{out_dir}/landing").deliver(files)


def _stage(
    db: Database,
    out_dir: str | None,
    landing_dir: str | None,
    targets: Sequence[str],
    formats: Sequence[str],
) -> DataFrame:
    out_dir = resolve_output_dir(db.spark, out_dir)
    return stage(
        _prepare_landing_folder(db, out_dir, landing_dir, targets, formats),
        out_dir,
        targets,
        formats,
    ).records


def _migrate(
    db: Database,
    out_dir: str | None,
    landing_dir: str | None,
    targets: Sequence[str],
    formats: Sequence[str],
) -> MigrationResult:
    out_dir = resolve_output_dir(db.spark, out_dir)
    return migrate(
        _prepare_landing_folder(db, out_dir, landing_dir, targets, formats),
        db,
        out_dir,
        targets,
        formats,
    )


def ingest_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage CSV lines as string fields using each file's charset and delimiter, keeping malformed lines."""
    records = _stage(Database(spark, data_dir), out_dir, landing_dir, TARGETS, ["csv"])
    malformed_line = F.when(F.col("malformed"), F.col("raw_text")).alias(
        "malformed_line"
    )
    return records.select(
        "file_id", "file_name", "target_table", *FIELDS, malformed_line
    )


def ingest_xlsx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage the rows of each workbook's data sheet as string fields and record unreadable workbooks."""
    records = _stage(Database(spark, data_dir), out_dir, landing_dir, TARGETS, ["xlsx"])
    return records.select("file_id", "row_no", "file_name", "target_table", *FIELDS)


def conform(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    target: str = "payments",
) -> DataFrame:
    """Parse and validate the records for one target table without loading them (dry run)."""
    records = _stage(Database(spark, data_dir), out_dir, landing_dir, [target], FORMATS)
    return validation.conform(records, target).select(
        "file_id", *LAYOUTS[target], validation.REJECT_REASON_COLUMN
    )


def migrate_payments_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load payments from CSV files, quarantine invalid lines, and return each line's outcome."""
    migration = _migrate(
        Database(spark, data_dir), out_dir, landing_dir, ["payments"], ["csv"]
    )
    return migration.outcomes("payments").drop("row_no")


def migrate_members_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load members from workbooks, quarantine invalid rows, and return each row's outcome."""
    return _migrate(
        Database(spark, data_dir), out_dir, landing_dir, ["members"], ["xlsx"]
    ).outcomes("members")


def migrate_enrollments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load CSV and XLSX enrollments whose member and session exist, and return each record's outcome."""
    migration = _migrate(
        Database(spark, data_dir), out_dir, landing_dir, ["enrollments"], FORMATS
    )
    return migration.outcomes("enrollments").drop("row_no")


def migrate_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load members, then payments and enrollments, from all files and write a per-file report."""
    out_dir = resolve_output_dir(spark, out_dir)
    migration = _migrate(
        Database(spark, data_dir), out_dir, landing_dir, TARGETS, FORMATS
    )
    return publish(migration.report(), out_dir, "migration_report")
