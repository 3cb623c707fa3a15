"""Small metadata files on any Hadoop-compatible file system that Spark writes to."""

import json
import re
import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, so that paths resolve as they do in Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    @property
    def arrow_uri(self) -> str:
        """The URI that tasks use to open the directory with PyArrow, which expects ``s3`` instead of ``s3a``."""
        return re.sub("^s3a:", "s3:", self.uri)

    def exists(self) -> bool:
        return self._files.isDirectory(self._path)

    def holds_file(self, name: str) -> bool:
        return self._files.isFile(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def names(self, pattern: str, last: int | None = None) -> list[str]:
        """List the names matching a glob pattern in ascending order, optionally only the final ``last`` entries."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        start = max(0, len(statuses) - last) if last else 0
        return [
            statuses[index].getPath().getName() for index in range(start, len(statuses))
        ]

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._child(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write(temp_name, content)
        if self.holds_file(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")


def _record_file_name(number: int) -> str:
    return f"{number:012d}.json"


class Manifest:
    """An append-only log of numbered JSON records that tracks committed data directories."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = HadoopDirectory(spark, f"{root}/_manifest")
        self._seen: dict | None = None
        self._records: list[dict] = []

    def _load(self, name: str) -> dict:
        return json.loads(self._folder.read(name))

    def records(self) -> list[dict]:
        """Return all records in order. Each is read once and cached."""
        while self._folder.holds_file(
            name := _record_file_name(len(self._records) + 1)
        ):
            self._records.append(self._load(name))
        return list(self._records)

    def latest(self) -> dict | None:
        """Return the latest record. Once one is cached, probe for the next number instead of listing the directory."""
        record = self._seen or next(
            map(self._load, self._folder.names("*.json", last=1)), None
        )
        while record and self._folder.holds_file(
            name := _record_file_name(record["number"] + 1)
        ):
            record = self._load(name)
        self._seen = record
        return record

    def add(self, record: dict, after: dict | None) -> None:
        """Append the record that follows ``after``. Raise ``FileExistsError`` if another writer committed first."""
        number = after["number"] + 1 if after else 1
        self._folder.publish(
            _record_file_name(number), json.dumps({**record, "number": number}).encode()
        )
