"""Merge changes into all tables while preserving referential integrity.

Upserts are validated parent tables first, so a row can reference one inserted in the same batch. Deletes
are validated child tables first, so a row can be deleted along with the rows that reference it.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.admin.integrity import find_foreign_key_violations
from clubstats.model import EDITED_TABLES, TABLES, get_table_spec
from clubstats.operators.changes import apply_edits, is_delete, latest
from clubstats.operators.skew import lookup
from clubstats.plans.actions import map_concurrently
from clubstats.plans.lineage import next_pass
from clubstats.sources.database import Database
from clubstats.sources.stored import publish
from clubstats.sources.warehouse import Warehouse

UPSERT_OUTCOMES = ("inserted", "updated")
REJECTED_OUTCOMES = ("orphan", "referenced")


class ReferentialIntegrityError(RuntimeError):
    """Raised when a merge introduces a foreign key violation that was not in the source tables."""


def _has_outcome(*outcomes: str) -> Column:
    return F.col("outcome").isin(*outcomes)


def _iter_dependency_levels() -> Iterator[tuple[str, ...]]:
    """Yield groups of table names in topological order. Each group references only earlier groups."""
    sorter = TopologicalSorter({spec.name: spec.references.values() for spec in TABLES})
    sorter.prepare()
    while level := sorter.get_ready():
        yield level
        sorter.done(*level)


def _get_latest_changes(
    table_name: str, base_df: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the latest ``seq`` and ``op`` per changed key, with the full resulting row and an ``existed`` flag."""
    spec = get_table_spec(table_name)
    if table_name in EDITED_TABLES:
        edited_df = apply_edits(
            base_df.join(changes, spec.key, "left_semi"), changes, spec.key
        )
        latest_df = latest(changes.select(spec.key, "seq", "op"), [spec.key]).join(
            edited_df, spec.key, "left"
        )
    else:
        latest_df = latest(changes.select(*spec.columns, "seq", "op"), [spec.key])
    spec.checked(latest_df.drop("seq", "op"))
    return latest_df.join(
        base_df.select(spec.key, F.lit(True).alias("existed")), spec.key, "left"
    )


def _validate_upserts(
    table_name: str, changes: DataFrame, known_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Set each upsert's ``outcome`` and record any violated foreign key in ``reference``. Deletes get a null outcome."""
    violation_exprs = [F.lit(None).cast("string")]
    joined_df = changes
    for foreign_key, parent_table in get_table_spec(table_name).references.items():
        joined_df = joined_df.join(
            known_keys[parent_table]
            .toDF(foreign_key)
            .withColumn(f"has_{foreign_key}", F.lit(True)),
            foreign_key,
            "left",
        )
        violation_exprs.append(
            F.when(
                F.isnull(f"has_{foreign_key}"),
                F.concat(F.lit(f"{foreign_key}="), F.col(foreign_key).cast("string")),
            )
        )
    reference = F.coalesce(*violation_exprs)
    outcome = (
        F.when(reference.isNotNull(), "orphan")
        .when(F.col("existed"), "updated")
        .otherwise("inserted")
    )
    return joined_df.select(
        *changes.columns,
        F.when(~is_delete(), outcome).alias("outcome"),
        reference.alias("reference"),
    )


def _validate_deletes(
    table_name: str, changes: DataFrame, target: Warehouse
) -> DataFrame:
    """Set each delete's ``outcome``. For rejected deletes, record the first referencing row in ``reference``."""
    key = get_table_spec(table_name).key
    reference_exprs = [F.lit(None).cast("string")]
    delete_keys = changes.where(is_delete()).select(key)
    joined_df = changes
    for child in (spec for spec in TABLES if spec.references.get(key) == table_name):
        first_reference = F.concat(
            F.lit(f"{child.key}="), F.min(child.key).cast("string")
        ).alias(f"in_{child.name}")
        joined_df = lookup(
            joined_df,
            target[child.name]
            .join(delete_keys, key, "left_semi")
            .groupBy(key)
            .agg(first_reference),
            [key],
        )
        reference_exprs.append(F.col(f"in_{child.name}"))
    reference = F.coalesce(*reference_exprs)
    outcome = (
        F.when(F.isnull("existed"), "absent")
        .when(reference.isNotNull(), "referenced")
        .otherwise("deleted")
    )
    result_columns = {
        "outcome": F.coalesce("outcome", outcome),
        "reference": F.when(is_delete(), reference).otherwise(F.col("reference")),
    }
    return (
        joined_df.withColumns(result_columns).select(*changes.columns).drop("existed")
    )


def merge_changes(
    source: Database | Warehouse, changes: Mapping[str, DataFrame], target: Warehouse
) -> DataFrame:
    """Write all tables with valid ``changes`` applied, send rejects to ``quarantine/<table>``, and verify foreign keys.

    Returns the ``outcome`` for each changed key. An upsert is an ``orphan`` if it references a row that is
    neither in ``source`` nor inserted. A delete is ``referenced`` if a row still references it after the merge.
    """
    spark = target.spark
    dependency_levels = list(_iter_dependency_levels())
    known_keys = {}
    staged_changes = {}
    validated_changes = {}

    def stage_changes(table_name: str) -> None:
        key = get_table_spec(table_name).key
        staged_changes[table_name] = next_pass(
            _validate_upserts(
                table_name,
                _get_latest_changes(
                    table_name, source[table_name], changes[table_name]
                ),
                known_keys,
            )
        )
        known_keys[table_name] = (
            source[table_name]
            .select(key)
            .union(
                staged_changes[table_name].where(_has_outcome("inserted")).select(key)
            )
        )

    def merge_table(table_name: str) -> None:
        spec = get_table_spec(table_name)
        validated_changes[table_name] = validated_df = next_pass(
            _validate_deletes(table_name, staged_changes[table_name], target)
        )
        unchanged_df = source[table_name].join(
            validated_df.where(_has_outcome(*UPSERT_OUTCOMES, "deleted")),
            spec.key,
            "left_anti",
        )
        upserts_df = validated_df.where(_has_outcome(*UPSERT_OUTCOMES)).select(
            *spec.columns
        )
        target.table(table_name).replace(
            spec.checked(unchanged_df.unionByName(upserts_df))
        )
        rejected_df = validated_df.where(
            _has_outcome(*REJECTED_OUTCOMES)
        ).withColumnRenamed("outcome", "reason")
        publish(rejected_df, target.root, f"quarantine/{table_name}")

    for level in dependency_levels:
        map_concurrently(spark, stage_changes, level)
    for level in reversed(dependency_levels):
        map_concurrently(spark, merge_table, level)
    if (
        violation := find_foreign_key_violations(target)
        .exceptAll(find_foreign_key_violations(source))
        .first()
    ):
        raise ReferentialIntegrityError(f"the merge has broken {violation}")

    report_dfs = (
        validated_df.select(
            F.lit(table_name).alias("table_name"),
            F.col(get_table_spec(table_name).key).alias("row_id"),
            "seq",
            "outcome",
        )
        for table_name, validated_df in validated_changes.items()
    )
    return reduce(DataFrame.unionByName, report_dfs)
