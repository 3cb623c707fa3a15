"""Landing zone for files from the legacy system.

Files are stored at ``<path>/<format>/<target table>/<file id>.<format>``. The ``index`` table
alongside them records each file's id, original name, target, format, charset, separator and
receipt time. Only indexed files are ingested, so a partial delivery is never loaded, and
empty files, which Spark's readers would skip, are still accounted for.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.functions.parsing import decode_text
from clubstats.plans.actions import pickle_by_value
from clubstats.sources.folders import HadoopDirectory
from clubstats.sources.stored import StoredTable

FORMATS = ("csv", "xlsx")

# Make the CSV reader return whole lines, byte for byte: ISO-8859-1 maps every byte to a character,
# and the separator, quote and escape characters are outside its range.
RAW_LINE_CSV_OPTIONS = {
    "header": True,
    "encoding": "ISO-8859-1",
    "lineSep": "\n",
    "sep": "␀",
    "quote": "␁",
    "escape": "␂",
}

# A file's first line is its header, even if it is blank. Spark would skip a blank header and drop the first record
# instead, so this marker is prepended to headers that start with whitespace.
HEADER_MARKER = b"-"


def _file_id() -> Column:
    return (
        F.substring_index("_metadata.file_name", ".", 1)
        .try_cast("long")
        .alias("file_id")
    )


def _records(lines: DataFrame) -> DataFrame:
    """Drop blank lines and strip the carriage return left by CRLF line endings."""
    line = F.col("line")
    ends_with_cr = F.endswith("line", F.lit("\r"))
    non_blank_lines = lines.where(F.ltrim(line, F.lit(" \t\r")) != "")
    return non_blank_lines.withColumn(
        "line", F.when(ends_with_cr, F.left(line, F.length(line) - 1)).otherwise(line)
    )


def split_csv_lines(files: DataFrame) -> DataFrame:
    """Explode the ``content`` of each CSV file into one row per record ``line``.

    The lines are rebalanced across partitions so that a large file is not parsed by a single task.
    """
    lines = F.split(decode_text(F.col("content"), F.col("charset")), "\n")
    numbered_lines = files.select("*", F.posexplode(lines).alias("line_index", "line"))
    return _records(
        numbered_lines.where(F.col("line_index") > 0)
        .drop("content", "line_index")
        .hint("rebalance")
    )


def read_import_directory(
    spark: SparkSession, path: str, target: str, charset: str = "UTF-8", sep: str = ","
) -> DataFrame:
    """Read the non-empty ``.csv`` and ``.xlsx`` files in a plain directory as ``import_files`` rows.

    A file's id is a hash of its path, so redelivering the same directory adds only new files.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.xxhash64("path").alias("file_id"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.lit(target).alias("target_table"),
            F.lower(F.substring_index("path", ".", -1)).alias("file_format"),
            F.lit(charset).alias("charset"),
            F.lit(sep).alias("sep"),
            F.col("modificationTime").alias("received_at"),
            "content",
        )
    )
    return files.where(matches_targets_and_formats([target], FORMATS))


class LandingFolder:
    """Writes and reads files in the landing zone at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._index = StoredTable(spark, f"{path}/index")

    def deliver(self, files: DataFrame) -> "LandingFolder":
        """Write new ``import_files`` rows as files on the executors, then add them to the index."""
        if self._index.exists():
            files = files.join(self._index.read(), "file_id", "left_anti")
        write_fn = partial(
            pickle_by_value(_write_files),
            root=HadoopDirectory(self.spark, self.path).arrow_uri,
        )
        self._index.append(files.mapInArrow(write_fn, files.drop("content").schema))
        return self

    def files(
        self, targets: Iterable[str], formats: Iterable[str] = FORMATS
    ) -> DataFrame:
        """Return the index entries for the given target tables and formats."""
        return self._index.read().where(matches_targets_and_formats(targets, formats))

    def csv_lines(self, targets: Iterable[str]) -> DataFrame:
        """Return one row per CSV record ``line``, with its file metadata. Large files are split across tasks."""
        reader = self.spark.read.schema("line string").options(**RAW_LINE_CSV_OPTIONS)
        lines = _records(
            reader.csv(self._folders("csv", targets)).select(_file_id(), "line")
        )
        return lines.join(self.files(targets, ["csv"]), "file_id").withColumn(
            "line",
            decode_text(
                F.encode("line", RAW_LINE_CSV_OPTIONS["encoding"]), F.col("charset")
            ),
        )

    def workbooks(self, targets: Iterable[str]) -> DataFrame:
        """Return the ``file_id`` and ``content`` of workbooks in the landing zone, excluding zero-byte files."""
        workbooks_df = self.spark.read.format("binaryFile").load(
            self._folders("xlsx", targets)
        )
        return workbooks_df.select(_file_id(), "content")

    def _folders(self, file_format: str, targets: Iterable[str]) -> list[str]:
        paths = (f"{self.path}/{file_format}/{target}" for target in targets)
        return [path for path in paths if HadoopDirectory(self.spark, path).exists()]


def matches_targets_and_formats(
    targets: Iterable[str], formats: Iterable[str]
) -> Column:
    """Return a predicate matching files with one of the given target tables and one of the given formats."""
    return F.col("target_table").isin(list(targets)) & F.col("file_format").isin(
        list(formats)
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's content to a temporary file and rename it, so that task retries are idempotent."""
    filesystem, base_path = fs.FileSystem.from_uri(root)
    for batch in batches:
        for file in batch.select(
            ["file_id", "file_format", "target_table", "content"]
        ).to_pylist():
            if not (
                file["file_format"].isidentifier()
                and file["target_table"].isidentifier()
            ):
                raise ValueError(
                    f"file {file['file_id']}: format and target must be plain names"
                )
            target_dir = f"{base_path}/{file['file_format']}/{file['target_table']}"
            temp_path = f"{target_dir}/_draft-{uuid.uuid4().hex}"
            filesystem.create_dir(target_dir)
            with filesystem.open_output_stream(temp_path) as stream:
                if file["file_format"] == "csv" and file["content"][:1] <= b" ":
                    stream.write(HEADER_MARKER)
                stream.write(file["content"])
            filesystem.move(
                temp_path, f"{target_dir}/{file['file_id']}.{file['file_format']}"
            )
        yield batch.drop_columns("content")
