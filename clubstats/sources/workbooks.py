"""Read one sheet from many xlsx workbooks, parsing each file on the executors."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from clubstats.plans.actions import pickle_by_value

ROWS_PER_BATCH = 10_000

# Errors that a truncated, encrypted or non-xlsx file can raise at any stage of parsing.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)


def read_sheet_rows(workbooks: DataFrame, sheet: str, width: int) -> DataFrame:
    """Return ``row_no`` and the first ``width`` ``cells``, as raw strings, for each row of the named sheet.

    ``workbooks`` must have ``file_id`` and ``content`` columns. A corrupt workbook yields the rows parsed
    before the failure, then a row with the error in ``problem``. Each task holds one file and its shared
    strings in memory; sheet rows are streamed regardless of sheet size.
    """
    parse_batches = partial(
        pickle_by_value(_parse_workbook_batches), sheet=sheet, width=width
    )
    return workbooks.select("file_id", "content").mapInArrow(
        parse_batches, "file_id long, row_no long, cells array<string>, problem string"
    )


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch], sheet: str, width: int
) -> Iterator[pa.RecordBatch]:
    files = (
        file
        for batch in batches
        for file in zip(batch["file_id"].to_pylist(), batch["content"])
    )
    rows = (
        row
        for file_id, content in files
        for row in _parse_workbook_rows(file_id, content.as_py(), sheet, width)
    )
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, ROW_SCHEMA)


def _parse_workbook_rows(
    file_id: int, content: bytes, sheet: str, width: int
) -> Iterator[dict]:
    try:
        for row_no, cells in _read_sheet(content, sheet, width):
            yield {"file_id": file_id, "row_no": row_no, "cells": cells}
    except CORRUPT_WORKBOOK_ERRORS as error:
        yield {"file_id": file_id, "problem": f"{type(error).__name__}: {error}"}


def _read_sheet(
    content: bytes, sheet: str, width: int
) -> Iterator[tuple[int, list[str | None]]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, string_parts = _find_parts(archive, sheet)
        shared_strings = [
            _rich_text(item)
            for part in string_parts
            for item in _iter_elements(archive, part, "si")
        ]
        row_no = 0
        for row in _iter_elements(archive, sheet_part, "row"):
            # Row and cell addresses are optional and default to the next position.
            row_no = int(row.get("r", row_no + 1))
            cells, column = [None] * width, 0
            for cell in row.iterfind("{*}c"):
                column = _column_number(cell.get("r", "")) or column + 1
                if column <= width:
                    cells[column - 1] = _cell_text(cell, shared_strings)
            yield row_no, cells


def _find_parts(archive: zipfile.ZipFile, sheet: str) -> tuple[str, list[str]]:
    """Return the archive paths of the named sheet and of the shared string tables."""
    rels = list(ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")))
    parts = {
        rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target", "")))[
            1:
        ]
        for rel in rels
    }
    string_parts = [
        parts[rel.get("Id")]
        for rel in rels
        if rel.get("Type", "").endswith("/sharedStrings")
    ]
    for entry in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        if entry.get("name") == sheet:
            attributes = {
                name.rpartition("}")[2]: value for name, value in entry.items()
            }
            return parts[attributes["id"]], [
                part for part in string_parts if part in archive.namelist()
            ]
    raise LookupError(f"no sheet is named {sheet!r}")


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements matching ``tag``, clearing each after use."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _column_number(address: str) -> int:
    """Return the column number of a cell address: 1 for ``A7``, 27 for ``AA7``, 0 if empty."""
    number = 0
    for letter in filter(str.isalpha, address.upper()):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _rich_text(item: ElementTree.Element) -> str:
    return "".join(
        node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        return "".join(map(_rich_text, cell.iterfind("{*}is")))
    raw_value = cell.findtext("{*}v")
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )
