"""Parse CSV and XLSX files into a common staging schema, keeping source fields as strings.

A staged record has its file metadata, ``field_1`` to ``field_6``, and a ``malformed`` flag.
CSV records also have ``raw_text``, and workbook records have ``row_no``.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.etl.layouts import DATA_SHEET, FIELDS, LAYOUTS
from clubstats.functions.parsing import is_known_charset, split_csv
from clubstats.functions.text import empty_to_null
from clubstats.sources.landing import FORMATS, LandingFolder
from clubstats.sources.stored import publish
from clubstats.sources.workbooks import read_sheet_rows

FILE_METADATA_COLUMNS = (
    "file_id",
    "file_name",
    "target_table",
    "file_format",
    "received_at",
)


class StagingResult(NamedTuple):
    files: DataFrame
    records: DataFrame
    unreadable_files: DataFrame


def _width() -> Column:
    field_counts = F.create_map(
        *(
            F.lit(item)
            for target, fields in LAYOUTS.items()
            for item in (target, len(fields))
        )
    )
    return field_counts[F.col("target_table")]


def _fields(is_valid_row: Column) -> list[Column]:
    return [
        F.when(
            is_valid_row & (_width() > index), empty_to_null(F.get("cells", index))
        ).alias(name)
        for index, name in enumerate(FIELDS)
    ]


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """Split CSV lines into fields. Lines with the wrong field count are flagged malformed, with null fields."""
    matches_layout = F.size("cells") == _width()
    return lines.withColumn(
        "cells", split_csv(F.col("line"), F.coalesce("sep", F.lit(",")))
    ).select(
        *FILE_METADATA_COLUMNS,
        F.lit(None).cast("long").alias("row_no"),
        *_fields(matches_layout),
        (~matches_layout).alias("malformed"),
        F.col("line").alias("raw_text"),
        F.lit(None).cast("string").alias("problem"),
    )


def find_undecodable_files(files: DataFrame) -> DataFrame:
    """Return CSV files whose charset is unknown, with an error message in ``problem``."""
    error_message = F.concat(F.lit("unknown charset "), "charset").alias("problem")
    return files.where(~is_known_charset(F.col("charset"))).select(
        *FILE_METADATA_COLUMNS, error_message
    )


def _read_csv_records(landing: LandingFolder, targets: Sequence[str]) -> DataFrame:
    unreadable_files = find_undecodable_files(landing.files(targets, ["csv"]))
    return parse_csv_records(landing.csv_lines(targets)).unionByName(
        unreadable_files, allowMissingColumns=True
    )


def _read_workbook_records(
    landing: LandingFolder, targets: Sequence[str], sheet: str
) -> DataFrame:
    """Return the non-empty rows below the header, plus one row with a ``problem`` per unreadable workbook."""
    files = landing.files(targets, ["xlsx"])
    workbooks = landing.workbooks(targets)
    missing_files = files.join(workbooks, "file_id", "left_anti").select(
        "file_id", F.lit("the file is empty or missing").alias("problem")
    )
    return (
        read_sheet_rows(workbooks, sheet, len(FIELDS))
        .unionByName(missing_files, allowMissingColumns=True)
        .join(files, "file_id")
        .select(
            *FILE_METADATA_COLUMNS,
            "row_no",
            *_fields(F.col("row_no") > 1),
            F.lit(False).alias("malformed"),
            F.lit(None).cast("string").alias("raw_text"),
            "problem",
        )
        .where(F.coalesce(*FIELDS, "problem").isNotNull())
    )


def stage(
    landing: LandingFolder,
    out_dir: str,
    targets: Sequence[str] = tuple(LAYOUTS),
    formats: Sequence[str] = FORMATS,
    sheet: str = DATA_SHEET,
) -> StagingResult:
    """Parse the landed files once into the ``staging`` table and record failures in ``unreadable_files``.

    If a file fails partway through, the rows already read remain in ``staging`` but are excluded
    from the returned records.
    """
    readers = {
        "csv": lambda: _read_csv_records(landing, targets),
        "xlsx": lambda: _read_workbook_records(landing, targets, sheet),
    }
    parsed = publish(
        reduce(DataFrame.unionByName, (readers[fmt]() for fmt in formats)),
        out_dir,
        "staging",
    )
    unreadable_files = parsed.where(F.isnotnull("problem")).select(
        *FILE_METADATA_COLUMNS, F.col("problem").alias("reason")
    )
    unreadable_files = publish(unreadable_files, out_dir, "quarantine/unreadable_files")
    records = parsed.drop("problem").join(unreadable_files, "file_id", "left_anti")
    return StagingResult(landing.files(targets, formats), records, unreadable_files)
