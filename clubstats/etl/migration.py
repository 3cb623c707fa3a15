"""Load files from a landing folder into tables, tracking the outcome of every record.

A migration never modifies the live tables. The first run snapshots them, and each run validates all
landed records against those initial snapshots, then replaces previously loaded rows with its accepted
rows. The tables therefore always match the latest report, regardless of file arrival order or the
number of runs.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.etl import validation
from clubstats.etl.layouts import LAYOUTS
from clubstats.etl.staging import StagingResult, stage
from clubstats.model import TABLES, get_table_spec
from clubstats.plans.actions import map_concurrently, run_concurrently
from clubstats.sources.database import Database
from clubstats.sources.landing import FORMATS, LandingFolder
from clubstats.sources.stored import FIRST_WRITE, publish
from clubstats.sources.warehouse import Warehouse

OUTCOMES = ("loaded", *validation.REJECT_REASONS)


class MigrationResult(NamedTuple):
    """The staged input and, per target table, every record with its ``reject_reason``."""

    staged: StagingResult
    verdicts: Mapping[str, DataFrame]

    def outcomes(self, target: str) -> DataFrame:
        """Return the source location, typed fields and ``outcome`` of each record for ``target``."""
        outcome = F.coalesce(validation.REJECT_REASON_COLUMN, F.lit("loaded")).alias(
            "outcome"
        )
        return self.verdicts[target].select(
            "file_id", "row_no", *LAYOUTS[target], outcome
        )

    def report(self) -> DataFrame:
        """Return one row per file with a ``readable`` flag and record counts by outcome."""
        outcome_dfs = (
            self.outcomes(target).select("file_id", "outcome")
            for target in self.verdicts
        )
        count_exprs = {"n_records": F.count("*")} | {
            f"n_{name}": F.count_if(F.col("outcome") == name) for name in OUTCOMES
        }
        counts_by_file = (
            reduce(DataFrame.unionByName, outcome_dfs)
            .groupBy("file_id")
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        )
        return (
            self.staged.files.join(
                self.staged.unreadable_files.select("file_id", "reason"),
                "file_id",
                "left",
            )
            .join(counts_by_file, "file_id", "left")
            .select(
                "file_id",
                "target_table",
                F.isnull("reason").alias("readable"),
                *count_exprs,
            )
            .fillna(0, list(count_exprs))
        )


def migrate(
    landing: LandingFolder,
    db: Database,
    out_dir: str,
    targets: Sequence[str] = tuple(LAYOUTS),
    formats: Sequence[str] = FORMATS,
) -> MigrationResult:
    """Load the landed files into copies of their target tables under ``out_dir``.

    Also writes ``staging``, ``verdicts/<target>`` and ``quarantine/<target>``.
    Tables without foreign keys are loaded first so that child tables can reference their new rows.
    """
    spark = db.spark
    warehouse = Warehouse(db.spark, out_dir)
    copy_tasks = (
        partial(warehouse.table(target).create_from, db[target]) for target in targets
    )
    staged, *_ = run_concurrently(
        spark, partial(stage, landing, out_dir, targets, formats), *copy_tasks
    )
    reference_tables = {spec.name: db[spec.name] for spec in TABLES}
    reference_tables.update(
        {target: warehouse.table(target).read(FIRST_WRITE) for target in targets}
    )

    def load_table(target: str) -> DataFrame:
        validated = validation.validate_key_constraints(
            validation.conform(staged.records, target), target, reference_tables
        )
        validation_results = publish(validated, out_dir, f"verdicts/{target}")
        accepted = validation.get_accepted_rows(validation_results, target)
        rejected = validation.get_rejected_records(validation_results)
        run_concurrently(
            spark,
            lambda: warehouse.table(target).replace_appends(accepted),
            lambda: publish(rejected, out_dir, f"quarantine/{target}"),
        )
        return validation_results

    parent_tables = [
        target for target in targets if not get_table_spec(target).references
    ]
    child_tables = [target for target in targets if target not in parent_tables]
    results_by_target = dict(
        zip(parent_tables, map_concurrently(spark, load_table, parent_tables))
    )
    reference_tables.update({target: warehouse[target] for target in parent_tables})
    results_by_target.update(
        zip(child_tables, map_concurrently(spark, load_table, child_tables))
    )
    return MigrationResult(staged, results_by_target)
