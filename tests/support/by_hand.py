"""Row-by-row Python reference implementations of jobs that cannot be expressed in SQL.

Each implementation is named after its job, takes the data directory and returns the expected rows.
"""

import csv
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

from clubstats.model import LOGS_BY_TABLE, TABLES, get_table_spec
from tests.support.awkward import FIELD_KINDS
from tests.support.tables import read_table, utc
from tests.support.workbooks import read_sheet


def _read_rows_by_key(data_dir: str, name: str) -> dict[int, dict]:
    return {next(iter(row.values())): row for row in read_table(data_dir, name)}


def _intervals_overlap(a: dict, b: dict) -> bool:
    times = [a["starts_at"], b["starts_at"], a["ends_at"], b["ends_at"]]
    return None not in times and max(times[:2]) < min(times[2:])


def allocate_seats(data_dir: str):
    sessions = _read_rows_by_key(data_dir, "schedules")
    bookings_by_member = defaultdict(list)
    confirmed_counts = Counter()
    enrollments = read_table(data_dir, "enrollments")
    for enrollment in sorted(
        enrollments, key=lambda r: (r["enrolled_on"] or date.max, r["enrollment_id"])
    ):
        member_id, schedule_id = enrollment["member_id"], enrollment["schedule_id"]
        session = sessions.get(schedule_id)
        if member_id is None or session is None:
            status = "invalid"
        elif schedule_id in bookings_by_member[member_id]:
            status = "repeat"
        elif any(
            _intervals_overlap(session, sessions[booked_id])
            for booked_id in bookings_by_member[member_id]
        ):
            status = "clash"
        elif (
            session["capacity"] is not None
            and confirmed_counts[schedule_id] >= session["capacity"]
        ):
            status = "waitlisted"
        else:
            status = "confirmed"
            bookings_by_member[member_id].append(schedule_id)
            confirmed_counts[schedule_id] += 1
        yield enrollment["enrollment_id"], member_id, schedule_id, status


def repair_timetable(data_dir: str):
    demand = Counter(
        enrollment["schedule_id"] for enrollment in read_table(data_dir, "enrollments")
    )
    ranked = sorted(
        read_table(data_dir, "schedules"),
        key=lambda s: (-demand[s["schedule_id"]], s["schedule_id"]),
    )
    accepted_ranks = defaultdict(list)
    for rank, session in enumerate(ranked):
        resources = [
            (column, session[column])
            for column in ("trainer_id", "space_id")
            if session[column] is not None
        ]
        conflicts = [
            other
            for resource in resources
            for other in accepted_ranks[resource]
            if _intervals_overlap(session, ranked[other])
        ]
        for resource in [] if conflicts else resources:
            accepted_ranks[resource].append(rank)
        blocker_id = ranked[min(conflicts)]["schedule_id"] if conflicts else None
        yield session["schedule_id"], demand[
            session["schedule_id"]
        ], not conflicts, blocker_id


def get_class_visits(data_dir: str) -> list[dict]:
    """Inner join enrollments to classes through schedules, returning the enrollment and class columns."""
    sessions = _read_rows_by_key(data_dir, "schedules")
    classes = _read_rows_by_key(data_dir, "classes")
    enrollments = read_table(data_dir, "enrollments")
    joined = (
        (row, sessions.get(row["schedule_id"], {}).get("class_id"))
        for row in enrollments
    )
    return [row | classes[class_id] for row, class_id in joined if class_id in classes]


def class_flow_ranking(data_dir: str):
    classes = list(_read_rows_by_key(data_dir, "classes"))
    visits = [
        (v["member_id"], v["enrolled_on"], v["enrollment_id"], v["class_id"])
        for v in get_class_visits(data_dir)
    ]
    ordered = sorted(visit for visit in visits if None not in visit)
    edges = [
        (a[3], b[3]) for a, b in pairwise(ordered) if a[0] == b[0] and a[3] != b[3]
    ]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    weights = Counter(edges)
    pagerank = {node: 1 / len(classes) for node in classes}
    for _ in range(250):
        dangling_mass = sum(pagerank[node] for node in classes if not out_degree[node])
        contributions = {node: dangling_mass / len(classes) for node in classes}
        for (src, dst), weight in weights.items():
            contributions[dst] += pagerank[src] * weight / out_degree[src]
        pagerank = {
            node: 0.15 / len(classes) + 0.85 * contributions[node] for node in classes
        }
    return [
        (node, in_degree[node], out_degree[node], pagerank[node]) for node in classes
    ]


def create_database(data_dir: str):
    for spec in TABLES:
        rows = read_table(data_dir, spec.name)
        for ordinal, (column, data_type) in enumerate(spec.columns.items(), 1):
            n_null = sum(row[column] is None for row in rows)
            yield spec.qualified_name, column, ordinal, data_type.simpleString(), len(
                rows
            ), n_null


def _read_change_log(
    data_dir: str, name: str, *order_by: str
) -> list[tuple[int, dict]]:
    """Return a table's (row key, change) pairs, deduplicated by `seq` and sorted by `order_by`."""
    changes = {
        change["seq"]: change
        for change in read_table(data_dir, LOGS_BY_TABLE[name].name)
    }.values()
    ordered = sorted(
        changes, key=lambda change: [change[column] for column in order_by]
    )
    keyed = [
        (change.get("row_id", change.get(get_table_spec(name).key)), change)
        for change in ordered
    ]
    return [(key, change) for key, change in keyed if key is not None]


def _replay_changes(
    data_dir: str, name: str, changes: list[tuple[int, dict]]
) -> dict[int, dict]:
    rows = _read_rows_by_key(data_dir, name)
    spec = get_table_spec(name)
    for key, change in changes:
        old_row = rows.pop(key, {})
        if change["op"] != "D":
            unchanged = {
                column: old_row[column]
                for column in old_row
                if name == "members" and change.get(column) is None
            }
            rows[key] = (
                {column: change.get(column) for column in spec.columns}
                | unchanged
                | {spec.key: key}
            )
    return rows


def get_state_as_of(data_dir: str, name: str, day: str) -> dict[int, dict]:
    """Return a table's rows by primary key as of the start of `day`."""
    return _replay_changes(
        data_dir,
        name,
        [
            entry
            for entry in _read_change_log(data_dir, name, "ts", "seq")
            if entry[1]["ts"] < utc(day)
        ],
    )


def backup_database_diff(data_dir: str):
    for spec in TABLES:
        before, after = (
            get_state_as_of(data_dir, spec.name, day)
            for day in ("2025-01-19", "2025-01-25")
        )
        for key in before.keys() ^ after.keys():
            yield spec.name, key, "I" if key in after else "D", None
        for key in before.keys() & after.keys():
            if changed := [
                column
                for column in spec.columns
                if before[key][column] != after[key][column]
            ]:
                yield spec.name, key, "U", ",".join(changed)


def restore_database_diff(data_dir: str):
    for spec in TABLES:
        rows = get_state_as_of(data_dir, spec.name, "2025-01-25")
        total_amount = (
            sum(row[spec.money] or 0 for row in rows.values()) if spec.money else None
        )
        yield spec.name, len(rows), min(rows, default=None), max(
            rows, default=None
        ), total_amount


def merge_database_changes(data_dir: str):
    load_order = [
        "members",
        "classes",
        "trainers",
        "spaces",
        "payments",
        "schedules",
        "invoices",
        "enrollments",
    ]
    tables = {name: _read_rows_by_key(data_dir, name) for name in load_order}
    deletes = defaultdict(list)

    def is_orphan(key: int | None, name: str) -> bool:
        return key is not None and key not in tables[name]

    for name in load_order:
        changes = _read_change_log(data_dir, name, "seq")
        target_rows, references = (
            _replay_changes(data_dir, name, changes),
            get_table_spec(name).references.items(),
        )
        for key, change in dict(changes).items():
            if change["op"] == "D":
                deletes[name].append((key, change["seq"]))
            elif any(
                is_orphan(target_rows[key][column], parent)
                for column, parent in references
            ):
                yield name, key, change["seq"], "orphan"
            else:
                yield name, key, change["seq"], (
                    "updated" if key in tables[name] else "inserted"
                )
                tables[name][key] = target_rows[key]
    for name in reversed(load_order):
        column = get_table_spec(name).key
        referenced_keys = {
            row.get(column)
            for other in load_order
            if other != name
            for row in tables[other].values()
        }
        for key, seq in deletes[name]:
            outcome = (
                "absent"
                if key not in tables[name]
                else "referenced" if key in referenced_keys else "deleted"
            )
            if outcome == "deleted":
                del tables[name][key]
            yield name, key, seq, outcome


@dataclass
class _Record:
    file: dict
    row_no: int | None
    line: str | None
    fields: list[str] | None
    values: list | None = None
    outcome: str | None = None


def _files(data_dir: str, targets=FIELD_KINDS, formats=("csv", "xlsx")) -> list[dict]:
    files = read_table(data_dir, "import_files")
    return [
        file
        for file in files
        if file["target_table"] in targets and file["file_format"] in formats
    ]


def _records(file: dict):
    n_fields = len(FIELD_KINDS[file["target_table"]])
    if file["file_format"] == "xlsx":
        for row_no, cells in (read_sheet(file["content"]) or {}).items():
            fields = [cells.get(column, "") for column in "ABCDEF"[:n_fields]]
            if row_no > 1 and any(fields):
                yield _Record(file, row_no, None, fields)
        return
    for line in (
        file["content"].decode(file["charset"] or "utf-8", "replace").split("\n")[1:]
    ):
        line = line.removesuffix("\r")
        if line.strip():
            [fields] = csv.reader([line], delimiter=file["sep"] or ",")
            yield _Record(file, None, line, fields if len(fields) == n_fields else None)


def _parse_field(kind: str, text: str, in_workbook: bool):
    if kind == "text":
        return text or None
    if kind == "id" and re.fullmatch("[0-9]{1,18}", text):
        return int(text)
    if kind == "money" and re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]+)?", text):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if kind == "date" and in_workbook and re.fullmatch("[0-9]{1,5}", text):
        return date(1899, 12, 30) + timedelta(days=int(text))
    if kind == "date" and re.fullmatch("[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        try:
            return datetime.strptime(text, "%d/%m/%Y").date()
        except ValueError:
            return None
    return None


def _conform_records(files: list[dict]) -> list[_Record]:
    records = [record for file in files for record in _records(file)]
    for record in records:
        kinds = FIELD_KINDS[record.file["target_table"]]
        texts = [field.strip(" ") for field in record.fields or [""] * len(kinds)]
        record.values = [
            _parse_field(kind, text, record.line is None)
            for kind, text in zip(kinds, texts)
        ]
        if record.fields is None:
            record.outcome = "malformed"
        elif any(text and value is None for text, value in zip(texts, record.values)):
            record.outcome = "bad_type"
        elif any(
            kind == "id" and value is None for kind, value in zip(kinds, record.values)
        ):
            record.outcome = "missing_required"
    key_counts = Counter(record.values[0] for record in records if not record.outcome)
    for record in records:
        if not record.outcome and key_counts[record.values[0]] > 1:
            record.outcome = "duplicate_key"
    return records


def _migrate_records(data_dir: str, targets, formats) -> list[_Record]:
    existing_keys = {
        name: set(_read_rows_by_key(data_dir, name))
        for name in (*FIELD_KINDS, "schedules")
    }
    parents = {
        "members": [],
        "payments": ["members"],
        "enrollments": ["members", "schedules"],
    }
    results = []
    for target in targets:
        for record in _conform_records(_files(data_dir, [target], formats)):
            key, *other_values = record.values
            if not record.outcome and key in existing_keys[target]:
                record.outcome = "duplicate_key"
            if not record.outcome and any(
                value not in existing_keys[name]
                for value, name in zip(other_values, parents[target])
            ):
                record.outcome = "orphan"
            if not record.outcome:
                record.outcome = "loaded"
                existing_keys[target].add(key)
            results.append(record)
    return results


def _staged_fields(record: _Record) -> list[str | None]:
    return [field or None for field in ((record.fields or []) + [""] * 6)[:6]]


def ingest_csv(data_dir: str):
    for file in _files(data_dir, formats=["csv"]):
        for record in _records(file):
            malformed = None if record.fields else record.line
            yield file["file_id"], file["file_name"], file[
                "target_table"
            ], *_staged_fields(record), malformed


def ingest_xlsx(data_dir: str):
    for file in _files(data_dir, formats=["xlsx"]):
        for record in _records(file):
            yield file["file_id"], record.row_no, file["file_name"], file[
                "target_table"
            ], *_staged_fields(record)


def conform(data_dir: str):
    return [
        (r.file["file_id"], *r.values, r.outcome)
        for r in _conform_records(_files(data_dir, ["payments"]))
    ]


def migrate_payments_csv(data_dir: str):
    return [
        (r.file["file_id"], *r.values, r.outcome)
        for r in _migrate_records(data_dir, ["payments"], ["csv"])
    ]


def migrate_members_workbooks(data_dir: str):
    return [
        (r.file["file_id"], r.row_no, *r.values, r.outcome)
        for r in _migrate_records(data_dir, ["members"], ["xlsx"])
    ]


def migrate_enrollments(data_dir: str):
    return [
        (r.file["file_id"], *r.values, r.outcome)
        for r in _migrate_records(data_dir, ["enrollments"], ["csv", "xlsx"])
    ]


def migrate_database(data_dir: str):
    outcome_counts = Counter(
        (r.file["file_id"], r.outcome)
        for r in _migrate_records(data_dir, FIELD_KINDS, ["csv", "xlsx"])
    )
    outcomes = (
        "loaded",
        "malformed",
        "bad_type",
        "missing_required",
        "duplicate_key",
        "orphan",
    )
    for file in _files(data_dir):
        counts = [outcome_counts[file["file_id"], outcome] for outcome in outcomes]
        readable = (
            file["file_format"] == "csv" or read_sheet(file["content"]) is not None
        )
        yield file["file_id"], file["target_table"], readable, sum(counts), *counts


def import_payments_stream(data_dir: str):
    table = {
        key: [*row.values(), None]
        for key, row in _read_rows_by_key(data_dir, "payments").items()
    }
    for file in sorted(
        _files(data_dir, ["payments"], ["csv"]),
        key=lambda f: (f["received_at"], f["file_id"]),
    ):
        for record in _conform_records([file]):
            if not record.outcome:
                preserved_values = table.get(record.values[0], [None] * 6)[4:6]
                table[record.values[0]] = [
                    *record.values,
                    *preserved_values,
                    file["file_id"],
                ]
    return table.values()
