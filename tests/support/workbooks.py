"""Helpers for building xlsx workbooks and parsing them independently of the library under test."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_workbook_from_xml(
    sheets: Mapping[str, str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build a workbook from the row XML of each sheet and the XML of each shared string."""
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(sheets, 1)
    )
    rels = [
        (f"rId{n}", "worksheet", f"worksheets/part{len(sheets) - n}.xml")
        for n in range(1, len(sheets) + 1)
    ]
    parts = {
        f"xl/{target}": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        for (_, _, target), rows_xml in zip(rels, sheets.values())
    }
    if shared_strings:
        rels.append(("rIdStrings", "sharedStrings", "/xl/sharedStrings.xml"))
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{SPREADSHEET_NS}">'
            + "".join(f"<si>{s}</si>" for s in shared_strings)
            + "</sst>"
        )
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in rels
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{rels_xml}</Relationships>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_workbook(rows: Sequence[Sequence[str | None]], sheet: str = "Datos") -> bytes:
    """Build a workbook with a header and ``rows`` on its second sheet, mixing numbers, inline and shared strings."""
    shared_strings, xml_rows = [], []
    for row_no, row in enumerate([["header"], *rows], 1):
        cells = []
        for column, text in enumerate(row):
            if text is None:
                continue
            cell_ref = f'r="{"ABCDEFGH"[column]}{row_no}"'
            variant = (row_no + column) % 3
            text_runs = (
                f"<r><t>{escape(text[:1])}</t></r><r><t>{escape(text[1:])}</t></r>"
            )
            if variant and re.fullmatch(r"-?[0-9.]+", text):
                cells.append(f"<c {cell_ref}><v>{text}</v></c>")
            elif variant == 1:
                cells.append(f'<c {cell_ref} t="inlineStr"><is>{text_runs}</is></c>')
            else:
                shared_strings.append(
                    text_runs if variant else f"<t>{escape(text)}</t>"
                )
                cells.append(
                    f'<c {cell_ref} t="s"><v>{len(shared_strings) - 1}</v></c>'
                )
        xml_rows.append(f'<row r="{row_no}">{"".join(cells)}</row>' if cells else "")
    return make_workbook_from_xml(
        {"Notas": '<row r="2"><c r="A2"><v>1</v></c></row>', sheet: "".join(xml_rows)},
        shared_strings,
    )


def read_sheet(
    content: bytes, sheet: str = "Datos"
) -> dict[int, dict[str, str]] | None:
    """Return cell text by row number and column letter, or None if the archive is invalid or the sheet is missing."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for match in element.getElementsByTagName(tag)
            for node in match.childNodes
        )

    rel_ids = {
        entry.getAttribute("name"): entry.getAttribute("r:id")
        for entry in find_elements("xl/workbook.xml", "sheet")
    }
    if sheet not in rel_ids:
        return None
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    [part] = [
        rel.getAttribute("Target")
        for rel in rels
        if rel.getAttribute("Id") == rel_ids[sheet]
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = {}
    for cell in find_elements(f"xl/{part}", "c"):
        column, row_no = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        raw_value = get_text(cell, "v") + get_text(cell, "t")
        rows.setdefault(int(row_no), {})[column] = (
            shared_strings[int(raw_value)]
            if cell.getAttribute("t") == "s"
            else raw_value
        )
    return rows
