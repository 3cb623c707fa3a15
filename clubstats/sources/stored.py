"""Result tables with atomic writes, so an interrupted job cannot leave partial output.

Every write goes to a new Parquet directory and is then committed by a manifest record that lists
the table's directories. Readers see either the previous snapshot or the next one, and a job may
read the table that it is replacing. Nothing is overwritten or deleted.
"""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clubstats.model import SchemaMismatchError
from clubstats.operators.skew import spread
from clubstats.plans.lineage import materialize, resolve_output_dir
from clubstats.sources.folders import HadoopDirectory, Manifest

ALL_WRITES = slice(None)
FIRST_WRITE = slice(1)
LATER_WRITES = slice(1, None)
LAST_WRITE = slice(-1, None)

# Tiered compaction merges this many appends into one write, then this many of those writes, and so on.
# This keeps a streaming table's directory count low while rewriting each row only a few times.
APPENDS_PER_FOLD = 16

# Rows per Parquet page in a sorted table. A filter on the first sort column skips non-matching pages.
SORTED_PAGE_ROWS = 500


def build_range_filter(
    df: DataFrame, column: str, first: str | None = None, last: str | None = None
) -> Column:
    """Build a data-skipping filter that restricts ``column`` to its min/max range in ``df``.

    With ``first`` and ``last``, match rows whose interval between those two columns overlaps that range.
    """
    [bounds] = (
        df.agg(F.min(column).alias("low"), F.max(column).alias("high"))
        .toArrow()
        .to_pylist()
    )
    return (F.col(last or column) >= bounds["low"]) & (
        F.col(first or column) <= bounds["high"]
    )


def _supersede_partitions(
    writes: Sequence[dict], partitions: Sequence[str]
) -> list[dict]:
    """Mark partitions as superseded in earlier writes, and drop writes known to be fully superseded."""
    marked = [
        write | {"superseded": sorted({*write["superseded"], *partitions})}
        for write in writes
    ]
    return [
        write
        for write in marked
        if not write["partitions"]
        or set(write["partitions"]) - set(write["superseded"])
    ]


class StoredTable:
    """A Parquet table under ``path`` that supports one writer at a time.

    Set ``partition_by`` to partition the data by a non-null string column.
    Alternatively, set ``sort_by`` to sort each file for lookups.
    Writes with a streaming ``batch_id`` are idempotent: an already committed batch is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.sort_by = sort_by
        self.partition_by = partition_by
        self._manifest = Manifest(spark, path)

    def exists(self) -> bool:
        return self._manifest.latest() is not None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._current()["schema"])

    def n_writes(self) -> int:
        """Return the number of writes in the current snapshot."""
        return len(self._current()["writes"])

    def unused_folders(self) -> list[str]:
        """List directories left by old snapshots and interrupted writes. They are safe to delete while no job runs."""
        referenced = {write["folder"] for write in self._current()["writes"]}
        return [
            f"{self.path}/{name}"
            for name in HadoopDirectory(self.spark, self.path).names("data-*")
            if name not in referenced
        ]

    def read(self, writes: slice = ALL_WRITES) -> DataFrame:
        """Read the current snapshot, or a slice of its writes. Later writes don't affect the result."""
        snapshot = self._current()
        schema = StructType.fromJson(snapshot["schema"])
        reader = self.spark.read.schema(schema)
        selected_writes = snapshot["writes"][writes]
        if not snapshot["partition_by"] or not selected_writes:
            return reader.parquet(
                *(f"{self.path}/{write['folder']}" for write in selected_writes)
            )
        partition_col = F.col(snapshot["partition_by"])
        dfs = [
            reader.parquet(f"{self.path}/{write['folder']}").where(
                ~partition_col.isin(write["superseded"])
            )
            for write in selected_writes
        ]
        return reduce(DataFrame.unionByName, dfs).select(
            *(f"`{name}`" for name in schema.names)
        )

    def create_from(self, df: DataFrame) -> "StoredTable":
        """Create the table from ``df`` if it does not exist."""
        return self if self.exists() else self.replace(df)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> "StoredTable":
        """Replace the table's contents with ``df``."""
        return self._write(df, keep=slice(0), batch_id=batch_id)

    def replace_partitions(
        self, df: DataFrame, partition_values: Sequence[str]
    ) -> "StoredTable":
        """Replace the given partitions with ``df`` without rewriting the others."""
        return self._write(df, keep=ALL_WRITES, partitions=partition_values)

    def replace_appends(self, df: DataFrame) -> "StoredTable":
        """Replace all writes except the first with ``df``."""
        return self._write(df, keep=FIRST_WRITE)

    def append(self, df: DataFrame, batch_id: int | None = None) -> "StoredTable":
        """Append ``df`` as the table's latest write."""
        self._fold_appends()
        return self._write(df, keep=ALL_WRITES, batch_id=batch_id, n_appends=1)

    def append_new(
        self, df: DataFrame, key: str, near: str | None = None
    ) -> "StoredTable":
        """Append only the rows whose ``key`` is not already in the table, so reruns are idempotent.

        Duplicates must have the same value in the ``near`` column, which defaults to the key. The
        scan of existing rows is limited to that column's range in ``df``.
        """
        if self.exists():
            df = materialize(df)
            existing_keys = (
                self.read().where(build_range_filter(df, near or key)).select(key)
            )
            df = df.join(existing_keys, key, "left_anti").select(*df.columns)
        return self.append(
            spread(df, self.partition_by, key) if self.partition_by else df
        )

    def _current(self) -> dict:
        snapshot = self._manifest.latest()
        if snapshot is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return snapshot

    def _fold_appends(self) -> None:
        older_writes = slice(-APPENDS_PER_FOLD)
        recent_writes = slice(-APPENDS_PER_FOLD, None)
        while self.exists():
            append_counts = [
                write["n_appends"] for write in self._current()["writes"][recent_writes]
            ]
            if (
                not append_counts[0]
                or append_counts != append_counts[:1] * APPENDS_PER_FOLD
            ):
                return
            self._write(
                self.read(recent_writes),
                keep=older_writes,
                n_appends=sum(append_counts),
            )

    def _write(
        self,
        df: DataFrame,
        keep: slice,
        batch_id: int | None = None,
        partitions: Sequence[str] = (),
        n_appends: int = 0,
    ) -> "StoredTable":
        """Write ``df`` to a new directory, then commit it to the manifest after the writes selected by ``keep``."""
        latest_record = self._manifest.latest()
        previous = latest_record or {"writes": [], "partition_by": None, "batch_id": -1}
        if batch_id is not None and batch_id <= previous["batch_id"]:
            return self
        retained_writes = _supersede_partitions(previous["writes"][keep], partitions)
        if (
            retained_writes
            and (
                stored_schema := StructType.fromJson(previous["schema"]).simpleString()
            )
            != df.schema.simpleString()
        ):
            raise SchemaMismatchError(
                f"{self.path} holds {stored_schema}, not {df.schema.simpleString()}"
            )

        folder = f"data-{uuid.uuid4().hex}"
        partition_by = previous["partition_by"] if latest_record else self.partition_by
        writer = df.write
        if self.sort_by:
            writer = df.sortWithinPartitions(*self.sort_by).write
            writer.option("parquet.page.row.count.limit", SORTED_PAGE_ROWS)
        writer.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        new_write = {
            "folder": folder,
            "n_appends": n_appends,
            "partitions": list(partitions),
            "superseded": [],
        }
        record = {
            "schema": df.schema.jsonValue(),
            "partition_by": partition_by,
            "writes": [*retained_writes, new_write],
            "batch_id": previous["batch_id"] if batch_id is None else batch_id,
        }
        self._manifest.add(record, after=latest_record)
        return self


def publish(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Replace the table ``name`` in a job's output directory with ``df``, and read it back."""
    spark = df.sparkSession
    return (
        StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/{name}")
        .replace(df)
        .read()
    )
