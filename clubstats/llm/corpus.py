"""Corpus table readers and DataFrame helpers shared by all corpus operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubstats.functions.numbers import null_to_zero
from clubstats.plans.lineage import next_pass
from clubstats.session import prepare, setting
from clubstats.sources.folders import HadoopDirectory

# Word delimiters, formatted for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

SESSION_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# A Parquet file up to this size is usually one row group, which only one task can read.
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents`` or ``pages`` table from a data directory."""
    return prepare(spark, SESSION_DEFAULTS).read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but repartition a small single-file table across all cores for expensive per-row work."""
    df = read_table(spark, data_dir, name)
    if (
        len(df.inputFiles()) == 1
        and HadoopDirectory(spark, data_dir).size_of(f"{name}.parquet")
        <= ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_id() -> Column:
    """Return a 64-bit hash that identifies a text. Expect about one collision among six billion distinct texts."""
    return F.xxhash64(null_to_empty())


def row_hash(seed: int = 0) -> Column:
    """Return a 64-bit hash of a document's ID and text, to distinguish documents with null or duplicate IDs."""
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), text_id())


def make_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names, prefixed with enough underscores to avoid collisions with columns of ``df``."""
    max_underscores = max(
        (len(column) - len(column.lstrip("_")) for column in df.columns), default=0
    )
    return ["_" * (max_underscores + 1) + name for name in names]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column with the same name."""
    [struct_col] = make_temp_column_names(df, "fields")
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its upstream shuffle files, and read it back."""
    with (
        setting(
            df.sparkSession,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ),
        setting(df.sparkSession, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        return next_pass(df)


def with_running_totals(
    df: DataFrame, values: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add an inclusive running total for each of ``values``, grouped by ``keys`` and treating null as 0.

    Totals follow the existing row order, so sort first if order matters. Each partition is aggregated
    separately into one subtotal per key, so no task has to process an entire group. Rows are materialized
    with their positions, so task retries produce the same totals.
    """
    group_col, partition_col, row_id_col, *offset_cols = make_temp_column_names(
        df, "group", "part", "serial", *(f"before_{name}" for name in values)
    )
    key_exprs = {
        group_col: F.struct(*keys) if keys else F.lit(0),
        partition_col: F.spark_partition_id(),
    }
    indexed = materialize(
        df.withColumns({**key_exprs, row_id_col: F.monotonically_increasing_id()})
    )

    offset_window = (
        Window.partitionBy(group_col)
        .orderBy(partition_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = (
        indexed.groupBy(group_col, partition_col)
        .agg(*map(F.sum, values.values()))
        .toDF(group_col, partition_col, *offset_cols)
    )
    offsets = subtotals.withColumns(
        {
            offset_col: F.sum(offset_col).over(offset_window)
            for offset_col in offset_cols
        }
    )

    running_window = (
        Window.partitionBy(group_col, partition_col)
        .orderBy(row_id_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: null_to_zero(offset_col) + null_to_zero(F.sum(value).over(running_window))
        for (name, value), offset_col in zip(values.items(), offset_cols)
    }
    return (
        indexed.join(offsets, [group_col, partition_col])
        .withColumns(totals)
        .drop(group_col, partition_col, row_id_col, *offset_cols)
    )
