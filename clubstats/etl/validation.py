"""Type conversion and validation of staged records. No record is dropped, and results are order-independent."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats import model
from clubstats.etl.layouts import FIELDS, LAYOUTS, get_required_columns
from clubstats.functions.parsing import parse_date, parse_id, parse_money, trim_to_null
from clubstats.operators.skew import lookup

REJECT_REASON_COLUMN = "reject_reason"

# Listed in validation order; a record gets the first reason that applies.
REJECT_REASONS = (
    "malformed",
    "bad_type",
    "missing_required",
    "duplicate_key",
    "orphan",
)

PARSERS = {
    model.ID: parse_id,
    model.DATE: lambda text: parse_date(
        text, serials_allowed=F.col("file_format") == "xlsx"
    ),
    model.MONEY: parse_money,
    model.STRING: lambda text: text,
}


def is_accepted() -> Column:
    return F.isnull(REJECT_REASON_COLUMN)


def _reject(records: DataFrame, condition: Column, reason: str) -> DataFrame:
    return records.withColumn(
        REJECT_REASON_COLUMN,
        F.coalesce(REJECT_REASON_COLUMN, F.when(condition, reason)),
    )


def _reject_by_match(
    records: DataFrame, keys: DataFrame, when_found: bool, reason: str
) -> DataFrame:
    """Reject records that match ``keys`` if ``when_found``, otherwise unmatched ones. Keys must be distinct."""
    joined = lookup(records, keys.withColumn("_found", F.lit(True)), keys.columns)
    return _reject(joined, F.isnotnull("_found") == when_found, reason).drop("_found")


def conform(
    staged: DataFrame, target: str, unique_within: Sequence[str] = ()
) -> DataFrame:
    """Parse a target's staged records into typed columns and add ``reject_reason`` (null if valid).

    Fields are trimmed, and blank or invalid values become null. Otherwise valid records with duplicate
    keys, globally or per ``unique_within`` group, are all rejected because the correct one is unknown.
    """
    spec = model.get_table_spec(target)
    trimmed_fields = {
        name: trim_to_null(field) for name, field in zip(LAYOUTS[target], FIELDS)
    }
    has_bad_type = reduce(
        or_,
        (text.isNotNull() & F.isnull(name) for name, text in trimmed_fields.items()),
    )
    is_missing_required = reduce(or_, map(F.isnull, get_required_columns(target)))
    reason = (
        F.when(F.col("malformed"), "malformed")
        .when(has_bad_type, "bad_type")
        .when(is_missing_required, "missing_required")
    )
    typed_records = (
        staged.where(F.col("target_table") == target)
        .withColumns(
            {
                name: PARSERS[spec.columns[name]](text)
                for name, text in trimmed_fields.items()
            }
        )
        .withColumn(REJECT_REASON_COLUMN, reason)
    )
    duplicate_keys = (
        typed_records.groupBy(*unique_within, spec.key)
        .agg(F.count_if(is_accepted()).alias("n_sound"))
        .where(F.col("n_sound") > 1)
        .drop("n_sound")
    )
    return _reject_by_match(
        typed_records, duplicate_keys, when_found=True, reason="duplicate_key"
    )


def validate_key_constraints(
    conformed: DataFrame, target: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reject records whose primary key already exists in the target, then those with an unmatched foreign key."""
    spec = model.get_table_spec(target)
    validated = _reject_by_match(
        conformed,
        tables[target].select(spec.key),
        when_found=True,
        reason="duplicate_key",
    )
    for foreign_key, parent in spec.references.items():
        parent_keys = tables[parent].select(
            F.col(model.get_table_spec(parent).key).alias(foreign_key)
        )
        validated = _reject_by_match(
            validated, parent_keys, when_found=False, reason="orphan"
        )
    return validated


def get_accepted_rows(records: DataFrame, target: str) -> DataFrame:
    """Return accepted records in the target schema, with nulls for columns missing from the source files."""
    spec = model.get_table_spec(target)
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in spec.columns.items()
        if name not in LAYOUTS[target]
    }
    return spec.checked(
        records.where(is_accepted())
        .select(*LAYOUTS[target])
        .withColumns(missing_columns)
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected records with their raw fields and reject reason, for correction and resubmission."""
    return records.where(~is_accepted()).select(
        "file_id",
        "file_name",
        "row_no",
        *FIELDS,
        "raw_text",
        F.col(REJECT_REASON_COLUMN).alias("reason")
    )
