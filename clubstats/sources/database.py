"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet`` under a common root."""

from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.model import EDITED_TABLES, LOGS_BY_TABLE, TABLES, get_table_spec
from clubstats.operators.changes import apply_changes, apply_edits, state_at
from clubstats.operators.sieve import PersistFn
from clubstats.plans.lineage import next_pass
from clubstats.session import prepare
from clubstats.sources.folders import HadoopDirectory

SOURCE_FILE_COLUMN = "source_file"


class Database:
    """Typed access to the tables and feeds under ``root``, by unqualified name or as ``namespace.table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root

    def _path(self, name: str) -> str:
        return f"{self.root}/{get_table_spec(name).name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(get_table_spec(name).schema).parquet(
            self._path(name)
        )

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for validation against the declared schema."""
        return self.spark.read.parquet(self._path(name))

    def changes(self, name: str) -> DataFrame:
        """Read a table's change log: ``seq``, ``ts``, ``op`` and the table columns present in the log."""
        spec = get_table_spec(name)
        log = (
            self[LOGS_BY_TABLE[spec.name].name]
            .withColumnRenamed("row_id", spec.key)
            .where(F.isnotnull(spec.key))
        )
        return log.select(
            "seq",
            "ts",
            "op",
            *(column for column in spec.columns if column in log.columns),
        )

    def state_at(
        self, name: str, at: datetime, keep: PersistFn | None = None
    ) -> DataFrame:
        """Return a table with its logged changes from strictly before ``at`` applied in timestamp order."""
        spec = get_table_spec(name)
        merge_fn = apply_edits if spec.name in EDITED_TABLES else apply_changes
        return state_at(self[name], self.changes(name), spec.key, at, merge_fn, keep)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        spec = get_table_spec(name)
        path = self._path(name)
        reader = self.spark.readStream.schema(spec.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if HadoopDirectory(self.spark, self.root).holds_file(f"{spec.name}.parquet"):
            # The file stream source rejects a single-file path but accepts a glob that matches it.
            path = f"{self.root}/{{{spec.name}}}.parquet"
        return reader.parquet(path)


class DatabaseSnapshot(Mapping[str, DataFrame]):
    """Point-in-time view of all tables. Each lookup applies the change log once, however often the result is read."""

    def __init__(self, db: Database, at: datetime):
        self._db = db
        self._at = at

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        return self._db.state_at(name, self._at, keep=next_pass)

    def __contains__(self, name: object) -> bool:
        return name in iter(self)

    def __iter__(self) -> Iterator[str]:
        return (spec.name for spec in TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def payment_changes(change_log: DataFrame) -> DataFrame:
    """Return the transaction log with ``row_id`` renamed to ``payment_id`` and ``logged_at`` dropped."""
    return change_log.withColumnRenamed("row_id", "payment_id").drop("logged_at")


def with_source_file_id(scan_df: DataFrame) -> DataFrame:
    """Add ``source_file``, a file metadata hash that changes if the file is rewritten. Filters on it prune files."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    return scan_df.withColumn(SOURCE_FILE_COLUMN, F.xxhash64(*metadata_cols))
