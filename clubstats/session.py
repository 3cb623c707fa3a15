"""Spark session settings that the jobs rely on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied to any session that opens the tables, unless already set explicitly.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# These can only be set at session startup.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_parallelism_defaults(spark: SparkSession) -> dict[str, int]:
    cores = spark.sparkContext.defaultParallelism
    return {
        # Spark's default of 200 partitions is too many for one machine and too few for a large cluster.
        "spark.sql.shuffle.partitions": (
            2 * cores if is_local(spark) else max(200, 4 * cores)
        ),
        # List many small directories with one task per core rather than one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
    }


def prepare(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Set the session time zone to UTC, which all date and time logic assumes, and apply the defaults."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in {
        **RUNTIME_DEFAULTS,
        **_get_parallelism_defaults(spark),
        **(extra_defaults or {}),
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of a ``with`` block, unless it is already set explicitly."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("clubstats").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())
