"""Snapshots for replacing multiple tables atomically."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from clubstats.sources.folders import Manifest


class SnapshotStore:
    """Snapshot directories under ``root``, each with a full set of tables. Readers use the latest committed one."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._manifest = Manifest(spark, root)

    def current(self) -> str:
        """Return the directory of the latest committed snapshot. Later commits never modify it."""
        record = self._manifest.latest()
        if record is None:
            raise FileNotFoundError(f"no edition has been finished under {self.root}")
        return f"{self.root}/{record['folder']}"

    @contextmanager
    def next(self) -> Iterator[str]:
        """Yield a new output directory and commit it as the current snapshot if the block exits without an error."""
        previous_record = self._manifest.latest()
        snapshot_dir = f"edition-{uuid.uuid4().hex}"
        yield f"{self.root}/{snapshot_dir}"
        self._manifest.add({"folder": snapshot_dir}, after=previous_record)
