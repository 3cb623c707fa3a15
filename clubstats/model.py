"""Schemas, primary keys and foreign keys of the database's tables and feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


class UnknownTableError(LookupError):
    """No table is declared under the given name."""


class SchemaMismatchError(ValueError):
    """A DataFrame does not match the declared schema of its target table."""


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and foreign keys. The first column is the primary key."""

    namespace: str
    name: str
    columns: Mapping[str, DataType]
    references: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def money(self) -> str | None:
        """The monetary column used for control totals, if there is one."""
        return next(
            (name for name, dtype in self.columns.items() if dtype == MONEY), None
        )

    @property
    def qualified_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def checked(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` and return it in declared column order. Raises on missing, extra or mistyped columns."""
        expected_dtypes = {
            (name, dtype.simpleString()) for name, dtype in self.columns.items()
        }
        if sorted(df.dtypes) != sorted(expected_dtypes):
            raise SchemaMismatchError(
                f"{self.qualified_name}: missing {sorted(expected_dtypes - set(df.dtypes))}, "
                f"unexpected {sorted(set(df.dtypes) - expected_dtypes)}"
            )
        return df.select(*self.columns)


MEMBERS = TableSpec(
    "people",
    "members",
    dict(
        member_id=ID,
        member_name=STRING,
        national_id=STRING,
        email=STRING,
        phone=STRING,
        birth_date=DATE,
        segment=STRING,
        joined_on=DATE,
        balance=MONEY,
        notes=STRING,
    ),
)
PAYMENTS = TableSpec(
    "finance",
    "payments",
    dict(
        payment_id=ID,
        member_id=ID,
        paid_on=DATE,
        amount=MONEY,
        pay_method=STRING,
        concept=STRING,
    ),
    references=dict(member_id="members"),
)
INVOICES = TableSpec(
    "finance",
    "invoices",
    dict(invoice_id=ID, payment_id=ID, issued_on=DATE, total=MONEY),
    references=dict(payment_id="payments"),
)
TRAINERS = TableSpec(
    "staff",
    "trainers",
    dict(trainer_id=ID, trainer_name=STRING, specialty=STRING, hired_on=DATE),
)
CLASSES = TableSpec(
    "operations", "classes", dict(class_id=ID, class_name=STRING, category=STRING)
)
SPACES = TableSpec(
    "operations", "spaces", dict(space_id=ID, space_name=STRING, max_people=INT)
)
SCHEDULES = TableSpec(
    "operations",
    "schedules",
    dict(
        schedule_id=ID,
        class_id=ID,
        trainer_id=ID,
        space_id=ID,
        starts_at=TIMESTAMP,
        ends_at=TIMESTAMP,
        capacity=INT,
    ),
    references=dict(class_id="classes", trainer_id="trainers", space_id="spaces"),
)
ENROLLMENTS = TableSpec(
    "operations",
    "enrollments",
    dict(
        enrollment_id=ID,
        member_id=ID,
        schedule_id=ID,
        enrolled_on=DATE,
        channel=STRING,
        attended=BOOLEAN,
    ),
    references=dict(member_id="members", schedule_id="schedules"),
)

# Feeds have at-least-once delivery: rows with the same key are duplicates.
AUDIT_EVENTS = TableSpec(
    "feeds",
    "audit_events",
    dict(
        event_id=ID,
        ts=TIMESTAMP,
        principal_id=ID,
        role_name=STRING,
        action=STRING,
        table_name=STRING,
        row_id=ID,
        succeeded=BOOLEAN,
        client_host=STRING,
        statement_text=STRING,
        logged_at=TIMESTAMP,
    ),
)
CHANGE_LOG = TableSpec(
    "feeds",
    "change_log",
    dict(
        seq=ID,
        ts=TIMESTAMP,
        row_id=ID,
        op=STRING,
        principal_id=ID,
        member_id=ID,
        paid_on=DATE,
        amount=MONEY,
        pay_method=STRING,
        concept=STRING,
        logged_at=TIMESTAMP,
    ),
)
MEMBER_EDITS = TableSpec(
    "feeds",
    "member_edits",
    dict(
        seq=ID,
        ts=TIMESTAMP,
        member_id=ID,
        op=STRING,
        member_name=STRING,
        email=STRING,
        segment=STRING,
        balance=MONEY,
        logged_at=TIMESTAMP,
    ),
)
IMPORT_FILES = TableSpec(
    "feeds",
    "import_files",
    dict(
        file_id=ID,
        file_name=STRING,
        target_table=STRING,
        file_format=STRING,
        charset=STRING,
        sep=STRING,
        received_at=TIMESTAMP,
        content=BINARY,
    ),
)


def _build_log_spec(name: str, **row: DataType) -> TableSpec:
    return TableSpec(
        "feeds", name, dict(seq=ID, ts=TIMESTAMP, **row, logged_at=TIMESTAMP)
    )


def _row_image_columns(table: TableSpec) -> dict[str, DataType]:
    return dict(row_id=ID, op=STRING) | {
        name: dtype for name, dtype in table.columns.items() if name != table.key
    }


CLASS_LOG = _build_log_spec("class_log", **_row_image_columns(CLASSES))
SCHEDULE_LOG = _build_log_spec("schedule_log", **_row_image_columns(SCHEDULES))
ENROLLMENT_LOG = _build_log_spec("enrollment_log", **_row_image_columns(ENROLLMENTS))
OFFICE_LOG = _build_log_spec(
    "office_log", op=STRING, **INVOICES.columns, **TRAINERS.columns, **SPACES.columns
)

TABLES = (
    MEMBERS,
    PAYMENTS,
    INVOICES,
    TRAINERS,
    CLASSES,
    SPACES,
    SCHEDULES,
    ENROLLMENTS,
)
FEEDS = (
    AUDIT_EVENTS,
    CHANGE_LOG,
    MEMBER_EDITS,
    IMPORT_FILES,
    CLASS_LOG,
    SCHEDULE_LOG,
    ENROLLMENT_LOG,
    OFFICE_LOG,
)

# The CDC feed for each table. It identifies the changed row by ``row_id`` or by the table's primary key.
LOGS_BY_TABLE = dict(
    members=MEMBER_EDITS,
    payments=CHANGE_LOG,
    invoices=OFFICE_LOG,
    trainers=OFFICE_LOG,
    classes=CLASS_LOG,
    spaces=OFFICE_LOG,
    schedules=SCHEDULE_LOG,
    enrollments=ENROLLMENT_LOG,
)

# Tables whose changes are partial updates, carrying only the fields they set. All others carry full row images.
EDITED_TABLES = (MEMBERS.name,)

# The membership plan of the single placeholder member that represents all walk-in guests.
WALK_IN = "walk_in"


def get_table_spec(name: str) -> TableSpec:
    """Look up a table or feed spec by unqualified name or by ``namespace.table``."""
    for spec in TABLES + FEEDS:
        if name in (spec.name, spec.qualified_name):
            return spec
    raise UnknownTableError(f"no table is declared as {name!r}")
