"""Per-role extracts with row-level filtering and column masking."""

from collections.abc import Iterable
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.access.masking import PLAIN_METHODS, MaskingRule, mask_columns
from clubstats.access.policy import (
    DEFAULT_POLICY,
    AccessDeniedError,
    Grant,
    Policy,
    find_grant,
    require_grant,
)
from clubstats.model import TABLES, get_table_spec
from clubstats.plans.actions import map_concurrently
from clubstats.sources.clustered import cluster_rows
from clubstats.sources.database import Database
from clubstats.sources.folders import HadoopDirectory, Manifest
from clubstats.sources.stored import StoredTable

# For row-level filtering: the ID of the trainer allowed to read the row.
RECIPIENT_COLUMN = "for_trainer_id"

MANIFEST_SCHEMA = pa.schema(
    {
        "role_name": pa.string(),
        "table_name": pa.string(),
        "allowed": pa.bool_(),
        "n_rows": pa.int64(),
        "n_columns": pa.int32(),
    }
)


class StaleExtractsError(AccessDeniedError):
    """Raised when extracts from a previous run contain data that the policy no longer grants."""


def _get_rows_per_trainer(db: Database, table_name: str) -> DataFrame:
    """Return a table's rows, once for each known trainer whose sessions they belong to."""
    schedules = (
        db["schedules"]
        .join(db["trainers"], "trainer_id", "left_semi")
        .withColumn(RECIPIENT_COLUMN, F.col("trainer_id"))
    )
    if table_name == "schedules":
        return schedules
    enrollments = db["enrollments"].join(
        schedules.select("schedule_id", RECIPIENT_COLUMN), "schedule_id"
    )
    if table_name == "enrollments":
        return enrollments
    if table_name == "members":
        return db["members"].join(
            enrollments.select("member_id", RECIPIENT_COLUMN).distinct(), "member_id"
        )
    raise ValueError(f"rows of {table_name} don't belong to a trainer")


def build_role_view(
    db: Database, role: str, table_name: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the rows and columns a role may read. Trainer-scoped views include ``for_trainer_id``."""
    grant = require_grant(policy, role, table_name)
    spec = get_table_spec(table_name)
    rules = (
        {name: MaskingRule(name) for name in spec.columns}
        if grant.columns is None
        else grant.columns
    )
    if grant.own_rows:
        return mask_columns(
            _get_rows_per_trainer(db, spec.name),
            {RECIPIENT_COLUMN: MaskingRule(RECIPIENT_COLUMN), **rules},
        )
    return mask_columns(db[table_name], rules)


def filter_for_principal(view: DataFrame, principal_id: int | None) -> DataFrame:
    """Filter a role's view to the rows that the given principal may read."""
    if RECIPIENT_COLUMN not in view.columns:
        return view
    if principal_id is None:
        raise AccessDeniedError(
            "these rows are given only to the trainer they belong to"
        )
    return view.where(F.col(RECIPIENT_COLUMN) == principal_id).drop(RECIPIENT_COLUMN)


class RoleExtracts:
    """Role views stored under ``<root>/<role>/<table>``, so directory permissions can be set per role.

    Files from previous runs remain readable by their role. If the policy revokes access, publishing is
    blocked until the affected directories are removed; ``StaleExtractsError`` lists them.
    """

    def __init__(self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY):
        self.spark = spark
        self.root = root
        self.policy = policy

    def _table(self, role: str, table_name: str) -> StoredTable:
        require_grant(self.policy, role, table_name)
        return StoredTable(
            self.spark, f"{self.root}/{role}/{get_table_spec(table_name).name}"
        )

    def _grants(self, role: str, table_name: str) -> Manifest:
        """Return the history of grants an extract was written under. Each grant covers all earlier ones."""
        return Manifest(self.spark, f"{self.root}/{role}/{table_name}/grants")

    def _refuse_stale(self, role_table_pairs: Iterable[tuple[str, str]]) -> None:
        def is_stale(role: str, table_name: str) -> bool:
            grant = find_grant(self.policy, role, table_name)
            latest_entry = self._grants(role, table_name).latest()
            return grant is None or not grant.covers(
                Grant(**latest_entry["grant"]) if latest_entry else Grant()
            )

        if stale_paths := [
            f"{self.root}/{role}/{table_name}"
            for role, table_name in role_table_pairs
            if is_stale(role, table_name)
        ]:
            raise StaleExtractsError(
                f"remove these folders, which hold more than the policy grants: {', '.join(stale_paths)}"
            )

    def fetch(
        self, role: str, table_name: str, principal_id: int | None = None
    ) -> DataFrame:
        """Read a stored extract, filtered to the principal's rows if it is trainer-scoped."""
        extract_df = self._table(role, table_name).read()
        self._refuse_stale([(role, get_table_spec(table_name).name)])
        return filter_for_principal(extract_df, principal_id)

    def write(self, db: Database) -> DataFrame:
        """Write all granted extracts and return a manifest of the written counts per role and table."""
        root_dir = HadoopDirectory(self.spark, self.root)
        self._refuse_stale(
            (role, table_name)
            for role in root_dir.names("*")
            for table_name in root_dir.names(f"{role}/*")
        )

        def write_if_granted(role_table_pair: tuple[str, str]) -> dict:
            role, table_name = role_table_pair
            grant = find_grant(self.policy, role, table_name)
            n_rows, n_columns = (
                self._write_one(db, role, table_name, grant) if grant else (0, 0)
            )
            return dict(
                zip(
                    MANIFEST_SCHEMA.names,
                    (role, table_name, grant is not None, n_rows, n_columns),
                )
            )

        entries = map_concurrently(
            self.spark,
            write_if_granted,
            [(role, spec.name) for role in self.policy for spec in TABLES],
        )
        return self.spark.createDataFrame(
            pa.Table.from_pylist(entries, MANIFEST_SCHEMA)
        )

    def _write_one(
        self, db: Database, role: str, table_name: str, grant: Grant
    ) -> tuple[int, int]:
        view = build_role_view(db, role, table_name, self.policy)
        if grant.own_rows:
            view = cluster_rows(view, sort_by=view.columns[:2])
        grant_history = self._grants(role, table_name)
        grant_history.add({"grant": asdict(grant)}, after=grant_history.latest())
        written_df = (
            self._table(role, table_name).replace(view).read().drop(RECIPIENT_COLUMN)
        )
        return written_df.count(), len(written_df.columns)


def trainer_rosters(
    trainers: DataFrame,
    schedules: DataFrame,
    enrollments: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Return the enrollments in each known trainer's sessions, with the member's segment and redacted name."""
    masked_name = PLAIN_METHODS["redact"](F.col("member_name")).alias("masked_name")
    return (
        enrollments.join(
            schedules.join(trainers, "trainer_id", "left_semi"), "schedule_id"
        )
        .join(members.select("member_id", masked_name, "segment"), "member_id", "left")
        .select(
            "enrollment_id",
            "trainer_id",
            "schedule_id",
            "starts_at",
            "member_id",
            "masked_name",
            "segment",
        )
    )
