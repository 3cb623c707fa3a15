"""Small synthetic tables of edge cases that still satisfy the declared key constraints.

Values are sampled from low-cardinality pools, so ties, boundary values, nulls, orphaned foreign keys
and duplicate deliveries are common. Most columns are skewed, with one value in about a third of the rows.
"""

import csv
import io
import random
from collections import ChainMap
from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from tests.support.tables import utc
from tests.support.workbooks import make_workbook

MEMBER_IDS = [1, 0, -5, 2**63 - 1, *range(2, 70)]
STAFF = [1, 2, 3, 4, 99]
SEGMENTS = [
    "basic",
    "Basic",
    "basic ",
    "",
    "walk_in",
    "plus",
    "(none)",
    "(all)",
    "(all)*",
]
EMAILS = [
    "none@example.test",
    "",
    " ",
    *(f"m{n}@example.test" for n in range(40)),
    " M1@Example.test",
]
CATEGORIES = ["mind_body", "water", "a.b`", ""]
CONCEPTS = ["dues", "dues", "Dues", "shop", ""]
AMOUNTS = [
    Decimal(text)
    for text in ("20.00", "0.00", "-20.00", "0.01", "35.50", "9999999999999999.99")
]
NAMES = [
    "Ana Núñez",
    " ANA  NUNEZ ",
    "Ana Núñez",
    "Ana Nunes",
    "Anna Nunez",
    "Ana\tNune",
    "Aan Nunez",
    "Ana Nunez💪",
    "Ana Nunez🏊",
    "a",
    "b",
    "",
    "  ",
    "́",
    "Øle",
    "Ole",
]
DAYS = [
    date(2023, 12, 20) + timedelta(days=offset)
    for offset in (
        26,
        -295,
        -294,
        -1,
        0,
        1,
        3,
        6,
        25,
        51,
        71,
        72,
        111,
        112,
        158,
        200,
        260,
        285,
        286,
        300,
        377,
    )
]
TIMESTAMPS = [
    utc(text)
    for text in (
        "2025-01-22 15:30",
        "2024-12-31 23:00",
        "2025-01-01 00:00",
        "2025-01-05 00:00",
        "2025-01-18 22:00",
        "2025-01-19 00:00",
        "2025-01-20 07:00",
        "2025-01-22 00:00",
        "2025-01-22 22:00",
        "2025-01-23 06:30",
        "2025-02-01 00:00",
    )
]
OFFSET_SECONDS = [
    0,
    -5.000001,
    -5,
    -2,
    -0.000001,
    2,
    5,
    10,
    300,
    300.000001,
    600,
    900,
    900.000001,
    3600,
    4500.000001,
]
FIELD_TEXTS = {
    "id": [
        "1",
        "2",
        "3",
        " 7 ",
        "007",
        "500",
        "501",
        "502",
        "",
        "  ",
        "-1",
        "1.0",
        "x",
        "٣",
        "1" * 18,
        "1" * 19,
    ],
    "date": [
        "15/01/2024",
        "29/02/2024",
        " 10/10/1582",
        "29/02/2023",
        "31/04/2024",
        "1/1/2024",
        "2024-01-15",
        "01/01/0000",
        "45306",
        "0",
        "99999",
        "100000",
        "45306.5",
        "",
    ],
    "money": [
        "25.50",
        "-0.005",
        "0.004999",
        "24.899999999999999",
        " 7",
        "1." + "9" * 60,
        "9" * 15 + ".995",
        "9" * 16,
        "1,50",
        ".5",
        "5.",
        "+5",
        "1e3",
        "-",
        "",
    ],
    "text": [
        "Núñez",
        " padded ",
        "a,b",
        "a;b",
        'say "hi"',
        '"',
        "back\\slash",
        "#note",
        "\ttab",
        "NULL",
        "",
    ],
}
FIELD_KINDS = {
    "members": ["id", "text", "text", "text", "date", "money"],
    "payments": ["id", "id", "date", "money"],
    "enrollments": ["id", "id", "id", "date"],
}


class _RecordFactory:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one(self, values: Sequence):
        return values[0] if self.random.random() < 0.3 else self.random.choice(values)

    def maybe(self, values: Sequence):
        return None if self.random.random() < 0.1 else self.one(values)

    def moment(self):
        return self.one(TIMESTAMPS) + timedelta(
            seconds=self.random.choice(OFFSET_SECONDS)
        )

    def delivered(self, rows: list[dict]) -> list[dict]:
        """Simulate out-of-order, at-least-once delivery, with some rows sent twice and one sent many times."""
        rows = [
            row | {"logged_at": row["ts"] + timedelta(hours=self.one([0, 1, 60]))}
            for row in rows
        ]
        rows += self.random.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)
        self.random.shuffle(rows)
        return rows

    def member_values(self) -> dict:
        return dict(
            member_name=self.maybe(NAMES),
            email=self.maybe(EMAILS),
            segment=self.maybe(SEGMENTS),
            balance=self.maybe(AMOUNTS),
        )

    def member(self, member_id: int) -> dict:
        return self.member_values() | dict(
            member_id=member_id,
            national_id=self.maybe([None, " ZZ-1", *(f"zz-{n}" for n in range(80))]),
            phone=self.maybe(["no phone", *(f"+0 {n}" for n in range(70)), "0-1", "٣"]),
            birth_date=self.maybe(
                [date(1990, 5, 1), date(1900, 1, 1), date(2000, 2, 29)]
            ),
            joined_on=self.maybe(DAYS),
            notes=self.maybe(["", "two\nlines"]),
        )

    def payment_values(self) -> dict:
        return dict(
            member_id=self.maybe([*MEMBER_IDS[:20], 999]),
            paid_on=self.maybe(DAYS),
            amount=self.maybe(AMOUNTS),
            pay_method=self.maybe(["card"]),
            concept=self.maybe(CONCEPTS),
        )

    def invoice(self, invoice_id: int) -> dict:
        return dict(
            invoice_id=invoice_id,
            payment_id=self.maybe(range(1, 420)),
            issued_on=self.maybe(DAYS),
            total=self.maybe(AMOUNTS),
        )

    def schedule(self, schedule_id: int) -> dict:
        start = utc("2024-01-31 18:00") + timedelta(
            minutes=30 * self.random.choice([0, *range(24), 1400, 1401])
        )
        minutes = self.one(
            [
                60,
                30,
                30,
                90,
                0,
                -60,
                0.001,
                45,
                120,
                60 * 24 * self.random.choice([0, 0, 1, 40]),
            ]
        )
        return dict(
            schedule_id=schedule_id,
            class_id=self.maybe([*range(1, 11), 999]),
            trainer_id=self.maybe([*STAFF, *range(5, 12)]),
            space_id=self.maybe([*range(1, 9), 999]),
            starts_at=self.maybe([start]),
            ends_at=self.maybe([start + timedelta(minutes=minutes)]),
            capacity=self.maybe([3, 0, -1, 1, 2, 8, 2**31 - 1]),
        )

    def enrollment(self, enrollment_id: int) -> dict:
        return dict(
            enrollment_id=enrollment_id,
            member_id=self.maybe([*MEMBER_IDS[:30], 999]),
            schedule_id=self.maybe([*range(1, 56), 999]),
            enrolled_on=self.maybe(DAYS),
            channel=self.maybe(["app", "desk", "App"]),
            attended=self.maybe([True, False]),
        )

    def audit_event(self, event_id: int) -> dict:
        action = self.one(
            [
                "LOGIN",
                "LOGIN",
                "LOGOUT",
                "SELECT",
                "INSERT",
                "UPDATE",
                "DELETE",
                "DELETE",
                "delete",
            ]
        )
        table = self.maybe(
            [
                "payments",
                "enrollments",
                "enrollments",
                "trainers",
                "members",
                "Payments",
            ]
        )
        return dict(
            event_id=event_id,
            ts=self.moment(),
            principal_id=self.maybe(STAFF),
            role_name=self.maybe(["reception", "manager", "trainer", "Reception"]),
            action=action,
            table_name=table,
            row_id=self.maybe(range(1, 500) if table == "enrollments" else range(1, 4)),
            succeeded=self.random.random() < (0.15 if action == "LOGIN" else 0.85),
            client_host=self.maybe(["desk", "Desk", "", "outside"]),
        )

    def change(self, seq: int) -> dict:
        return self.payment_values() | dict(
            seq=seq,
            ts=self.moment(),
            row_id=self.one([1, 2, 2, 3, *range(4, 40), *range(900, 915)]),
            op=self.one(["U", "D", "d", "I"]),
            principal_id=self.maybe(STAFF),
        )

    def logged(self, rows: Sequence[dict]) -> list[dict]:
        """Build a change log that upserts or deletes these rows, with timestamps out of sequence order."""
        return self.delivered(
            [
                row
                | dict(
                    seq=3 * n - 7,
                    ts=self.moment(),
                    row_id=next(iter(row.values())),
                    op=self.one("UDd"),
                )
                for n, row in enumerate(rows)
            ]
        )

    def office_row(self) -> dict:
        """Generate a row that usually belongs to one of the three back-office tables, and sometimes to two or none."""
        rows = [
            self.invoice(self.one([0, 3, 6, *range(1, 40)])),
            dict(trainer_id=self.one(range(1, 17)), trainer_name=self.maybe(NAMES)),
            dict(
                space_id=self.one(range(1, 13)),
                space_name=self.maybe(["Hall"]),
                max_people=self.maybe([2, 3]),
            ),
        ]
        return {
            "invoice_id": None,
            **ChainMap(*self.random.sample(rows, self.one([1, 1, 1, 0, 2]))),
        }

    def coming_session(self) -> dict:
        start = self.maybe([utc("2025-02-02 10:00"), *TIMESTAMPS[-3:]])
        return self.schedule(self.one([1, 2, 3, *range(50, 64)])) | dict(
            starts_at=start, ends_at=self.maybe([start])
        )

    def import_file(self, file_id: int) -> dict:
        target = self.random.choice(list(FIELD_KINDS))
        file_format = self.random.choice(["csv", "csv", "xlsx"])
        rows = []
        for _ in range(self.random.choice([0, 20, 40])):
            row = [
                (
                    self.one(FIELD_TEXTS[kind])
                    if self.random.random() < 0.4
                    else FIELD_TEXTS[kind][0]
                )
                for kind in FIELD_KINDS[target]
            ]
            row[0] = self.random.choice(
                [row[0], *[str(self.random.randrange(495, 700))] * 3]
            )
            rows.append(
                self.random.choice(
                    [
                        *[row] * 12,
                        row[:-1],
                        [*row, ""],
                        [*row, "x"],
                        [],
                        [""] * len(row),
                    ]
                )
            )
        charset = self.maybe(["UTF-8", "ISO-8859-1"])
        sep = self.maybe([",", ";"])
        if file_format == "xlsx":
            content = self.random.choice(
                [
                    *[make_workbook(rows)] * 6,
                    make_workbook(rows, "Hoja1"),
                    make_workbook(rows)[:300],
                    b"",
                ]
            )
        else:
            buffer = io.StringIO()
            csv.writer(
                buffer, delimiter=sep or ",", lineterminator=self.one(["\n", "\r\n"])
            ).writerows([["Nº"], *rows])
            codec = (
                "latin-1"
                if charset == "ISO-8859-1"
                else self.one(["utf-8-sig", "utf-8"])
            )
            content = buffer.getvalue().encode(codec, "replace")
            content = self.random.choice(
                [*[content] * 4, content.rstrip(), content[:-9], content + b"  \n", b""]
            )
        return dict(
            file_id=file_id,
            file_name=self.one(["same name.csv", f"_ñ/{file_id}:*", ""]),
            target_table=self.random.choice([*[target] * 15, "invoices", "../up"]),
            file_format=self.random.choice([*[file_format] * 20, "pdf"]),
            charset=charset,
            sep=sep,
            received_at=self.one(TIMESTAMPS),
            content=content,
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    factory = _RecordFactory(seed)
    return dict(
        members=[factory.member(member_id) for member_id in MEMBER_IDS],
        payments=[factory.payment_values() | dict(payment_id=n) for n in range(1, 400)],
        invoices=[factory.invoice(n * 3) for n in range(400)],
        trainers=[
            dict(trainer_id=n, trainer_name=factory.maybe(NAMES)) for n in range(1, 14)
        ],
        classes=[
            dict(
                class_id=n,
                class_name=factory.maybe(["Yoga", "yoga "]),
                category=factory.maybe(CATEGORIES),
            )
            for n in range(1, 13)
        ],
        spaces=[
            dict(
                space_id=n,
                space_name=factory.maybe(["Hall"]),
                max_people=factory.maybe([2, 3]),
            )
            for n in range(1, 10)
        ],
        schedules=[factory.schedule(n) for n in range(1, 61)],
        enrollments=[factory.enrollment(n) for n in range(1, 500)],
        audit_events=factory.delivered([factory.audit_event(n) for n in range(1500)]),
        change_log=factory.delivered(
            [factory.change(n * 10**12) for n in range(-5, 400)]
        ),
        member_edits=factory.delivered(
            [
                factory.member_values()
                | dict(
                    seq=n,
                    ts=factory.one(TIMESTAMPS),
                    member_id=factory.one([*MEMBER_IDS[:40], 700, 701]),
                    op=factory.one("UDd"),
                )
                for n in range(-5, 200)
            ]
        ),
        import_files=[factory.import_file(n) for n in range(-2, 60)],
        class_log=factory.logged(
            [
                dict(
                    class_id=factory.one([*range(1, 15), 999]),
                    class_name=factory.maybe(["Yoga", "yoga "]),
                )
                for _ in range(40)
            ]
        ),
        schedule_log=factory.logged([factory.coming_session() for _ in range(150)]),
        enrollment_log=factory.logged(
            [factory.enrollment(factory.one([1, *range(450, 520)])) for _ in range(250)]
        ),
        office_log=factory.logged([factory.office_row() for _ in range(200)]),
    )
