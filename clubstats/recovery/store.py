"""Backup storage: one Parquet directory per backup and a manifest of completed backups."""

import threading
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clubstats.model import ID, TIMESTAMP, STRING, get_table_spec
from clubstats.operators.skew import spread
from clubstats.plans.actions import map_concurrently
from clubstats.recovery.policy import DIFF, FULL, LOG
from clubstats.session import prepare
from clubstats.sources.folders import HadoopDirectory, Manifest

# Metadata columns that each kind of backup adds to the table schema.
EXTRA_COLUMNS = {
    FULL: {"backup_at": TIMESTAMP},
    DIFF: {
        "change_kind": STRING,
        "changed_columns": STRING,
        "base_at": TIMESTAMP,
        "backup_at": TIMESTAMP,
    },
    LOG: {
        "seq": ID,
        "ts": TIMESTAMP,
        "op": STRING,
        "principal_id": ID,
        "backup_at": TIMESTAMP,
    },
}
TIME_FIELDS = ("at", "base_at", "earliest_change", "files_since")

# Checksums are prefixed with the algorithm name. Legacy checksums have no prefix and are sums of SHA-256 digests.
CHECKSUM_METHOD = "xxh64"


@dataclass(frozen=True)
class Backup:
    """Metadata for a planned or written backup. ``folder`` and the control totals are set once it is written.

    ``base_at`` is the time of a differential's base full backup or, for a log, of the previous log backup.
    ``min_key`` and ``max_key`` are the range of the primary key or, for a log, of the sequence numbers.
    A log backup with ``new_files`` guarantees that all changes before its time have been backed up from
    those source files, and from the files covered by the log backup at ``files_since``.
    """

    table: str
    kind: str
    at: datetime
    base_at: datetime | None = None
    folder: str | None = None
    n_rows: int = 0
    checksum: str | None = None
    earliest_change: datetime | None = None
    min_key: int | None = None
    max_key: int | None = None
    money_total: str | None = None
    new_files: tuple[int, ...] | None = None
    files_since: datetime | None = None

    def to_json(self) -> dict:
        fields = asdict(self)
        return fields | {
            name: fields[name].isoformat() for name in TIME_FIELDS if fields[name]
        }

    @classmethod
    def from_json(cls, fields: dict) -> "Backup":
        parsers = dict.fromkeys(TIME_FIELDS, datetime.fromisoformat) | {
            "new_files": tuple
        }
        parsed = {
            name: parse(fields[name])
            for name, parse in parsers.items()
            if fields[name] is not None
        }
        return cls(**fields | parsed)

    @property
    def has_sha256_checksum(self) -> bool:
        return self.checksum is not None and not self.checksum.startswith(
            CHECKSUM_METHOD
        )

    @property
    def schema(self) -> StructType:
        schema = get_table_spec(self.table).schema
        for name, data_type in EXTRA_COLUMNS[self.kind].items():
            schema.add(name, data_type)
        return schema


def backups_to_df(spark: SparkSession, backups: Sequence[Backup]) -> DataFrame:
    """Return a DataFrame with the ``backup_at``, ``kind``, ``base_at`` and ``n_rows`` of each backup."""
    timestamp_type = pa.timestamp("us", "UTC")
    schema = pa.schema(
        {
            "backup_at": timestamp_type,
            "kind": pa.string(),
            "base_at": timestamp_type,
            "n_rows": pa.int64(),
        }
    )
    records = [asdict(backup) | {"backup_at": backup.at} for backup in backups]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def _xxhash_checksum(schema: StructType) -> tuple[dict[str, Column], Column]:
    """Return two 64-bit row digests and an aggregate that sums their 32-bit halves to avoid overflowing a long."""
    values = [F.col(field.name).cast(field.dataType) for field in schema]
    # xxhash64 skips nulls, so without a null bitmask it would miss a value that moved to a null column.
    null_mask = sum(
        F.isnull(name).cast("long") * (1 << index)
        for index, name in enumerate(schema.names)
    )
    digests = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), null_mask, *values)
        for seed in range(2)
    }
    halves = [
        F.shiftright(F.shiftleft(name, shift), 32)
        for name in digests
        for shift in (0, 32)
    ]
    return digests, F.concat_ws(":", F.lit(CHECKSUM_METHOD), *map(F.sum, halves))


def _sha256_checksum(schema: StructType) -> tuple[dict[str, Column], Column]:
    """Return the SHA-256 digest of the JSON-serialized row and an aggregate that sums its first 96 bits."""
    digest = F.sha2(
        F.to_json(
            F.struct(*schema.names), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        ),
        256,
    )
    high, low = (
        F.conv(F.substring("digest", start, 12), 16, 10).cast("decimal(28,0)")
        for start in (1, 13)
    )
    return {"digest": digest}, F.concat_ws(":", F.sum(high), F.sum(low))


def compute_control_totals(
    df: DataFrame, backups: Sequence[Backup], with_checksum: bool = True
) -> dict[datetime, dict]:
    """Compute the manifest's control totals per ``backup_at`` for ``backups`` of the same table and kind.

    The checksum is a sum of row digests, so two datasets can be compared by value, including nulls
    and duplicates, without a shuffle. If the backups already have checksums, the same algorithm is used.
    """
    first = backups[0]
    spec = get_table_spec(first.table)
    is_log = first.kind == LOG
    digests, checksum = (
        _sha256_checksum if first.has_sha256_checksum else _xxhash_checksum
    )(first.schema)
    df = df.withColumns(digests)
    # Aggregate a single backup globally: with grouping keys, Spark deserializes and reserializes the wide decimal sum per row.
    grouped = (
        df.groupBy("backup_at")
        if len(backups) > 1
        else df.where(F.col("backup_at") == first.at).groupBy()
    )
    totals = grouped.agg(
        F.count("*").alias("n_rows"),
        (checksum if with_checksum else F.lit(None).cast(STRING)).alias("checksum"),
        F.min("ts" if is_log else F.lit(None).cast(TIMESTAMP)).alias("earliest_change"),
        F.min("seq" if is_log else spec.key).alias("min_key"),
        F.max("seq" if is_log else spec.key).alias("max_key"),
        F.sum(spec.money or F.lit(None)).cast("string").alias("money_total"),
    )
    return {
        row.pop("backup_at", first.at): row
        for row in totals.toArrow().to_pylist()
        if row["n_rows"]
    }


def _get_backup_dir(batch_dir: str, backup: Backup) -> str:
    return f"{batch_dir}/at={backup.at:%Y%m%dT%H%M%S}"


class BackupStore:
    """Stores backups under ``root``. Each write uses new directories, so existing backups are never modified."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root
        self._manifest = Manifest(spark, root)
        self._listing = threading.Lock()

    def backups(self, table: str | None = None) -> list[Backup]:
        """Return the completed backups, oldest first, optionally filtered by ``table``."""
        with self._listing:
            records = self._manifest.records()
        published = (
            Backup.from_json(fields)
            for record in records
            for fields in record["backups"]
        )
        return sorted(
            (backup for backup in published if table in (None, backup.table)),
            key=lambda backup: backup.at,
        )

    def path(self, backup: Backup) -> str:
        return f"{self.root}/{backup.folder}"

    def write(self, planned: Sequence[Backup], df: DataFrame) -> list[Backup]:
        """Write backups of the same table and kind in one pass, partitioned by ``backup_at``.

        The returned control totals are computed from the written files. A backup is neither
        listed nor used until it is published.
        """
        first = planned[0]
        batch_dir = f"{first.table}/{first.kind}-{uuid.uuid4().hex}"
        if first.kind == FULL and len(planned) == 1:
            return [self._write_full(first, df, batch_dir)]
        output_df = df.select(
            *first.schema.names,
            F.date_format("backup_at", "yyyyMMdd'T'HHmmss").alias("at"),
        )
        if len(planned) > 1:
            output_df = spread(output_df, "at", get_table_spec(first.table).key)
        output_df.write.partitionBy("at").parquet(f"{self.root}/{batch_dir}")
        totals = compute_control_totals(
            self.spark.read.schema(output_df.schema).parquet(
                f"{self.root}/{batch_dir}"
            ),
            planned,
        )
        return [
            replace(
                backup,
                folder=_get_backup_dir(batch_dir, backup),
                **totals.get(backup.at, {}),
            )
            for backup in planned
        ]

    def _write_full(self, full: Backup, df: DataFrame, batch_dir: str) -> Backup:
        """Write directly to the backup directory, since ``partitionBy`` would make Spark sort the whole table."""
        full, df = replace(full, folder=_get_backup_dir(batch_dir, full)), df.select(
            *full.schema.names
        )
        df.write.parquet(self.path(full))
        totals = compute_control_totals(
            self.spark.read.schema(df.schema).parquet(self.path(full)), [full]
        )
        # Spark creates the directory even with no rows, but an empty backup must point to a nonexistent path.
        return replace(full, **totals.get(full.at, {"folder": f"{batch_dir}/empty"}))

    def publish(self, backups: Sequence[Backup]) -> None:
        """Atomically commit written backups to the manifest."""
        with self._listing:
            self._manifest.add(
                {"backups": [backup.to_json() for backup in backups]},
                after=self._manifest.latest(),
            )

    def read(self, backups: Sequence[Backup], **options: bool) -> DataFrame:
        """Read one or more backups of the same table and kind."""
        paths = [self.path(backup) for backup in backups if backup.n_rows]
        return (
            self.spark.read.schema(backups[0].schema).options(**options).parquet(*paths)
        )

    def damaged(self, backups: Sequence[Backup]) -> list[Backup]:
        """Verify backups of one table and return those whose files no longer match the manifest's control totals."""
        # A backup's directory must exist if and only if the backup is non-empty.
        dir_mismatches = [
            b
            for b in backups
            if HadoopDirectory(self.spark, self.path(b)).exists() != bool(b.n_rows)
        ]
        groups = defaultdict(list)
        for backup in backups:
            if backup.n_rows and backup not in dir_mismatches:
                groups[backup.kind, backup.has_sha256_checksum].append(backup)

        def find_corrupted(group: Sequence[Backup]) -> list[Backup]:
            actual_totals = compute_control_totals(
                self.read(group, ignoreCorruptFiles=True), group
            )
            return [
                b
                for b in group
                if b.at not in actual_totals or replace(b, **actual_totals[b.at]) != b
            ]

        return dir_mismatches + [
            backup
            for corrupted in map_concurrently(
                self.spark, find_corrupted, groups.values()
            )
            for backup in corrupted
        ]
