"""Data skew utilities: hot key detection and skew-aware joins, range expansion and writes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.plans.lineage import materialize

# Session config: the maximum number of rows per group that a single task processes sequentially.
MAX_GROUP_ROWS_CONF = "spark.clubstats.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Caps the number of hot keys. Any key beyond the cap holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a group exactly at the hot key threshold.
SAMPLE_ROWS_AT_THRESHOLD = 200

# Block size for range expansion: the maximum number of values exploded from one block.
EXPANSION_BLOCK = 10_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is considered hot."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Up to ``MAX_HOT_KEYS`` hot keys, their estimated total row count, and a materialized sample of their rows."""

    keys: DataFrame
    n_rows: int
    sample: DataFrame


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], identity_cols: Sequence[Column | str]
) -> HotKeys | None:
    """Return the keys of ``df`` whose groups are too large for one task, or None if there are none.

    Group sizes are estimated in one scan, by sampling on a hash of the keys and ``identity_cols``.
    Unlike random sampling, this filter is pushed down through unions and deduplication to the scan,
    so very little data is shuffled. The sample contains the keys and an ``identity`` struct. It only
    affects partitioning, never results.
    """
    threshold = get_max_group_rows(df.sparkSession)
    fraction = min(1.0, SAMPLE_ROWS_AT_THRESHOLD / threshold)
    sampled_rows = df.where(
        F.xxhash64(*keys, *identity_cols) / 2.0**64 + 0.5 <= fraction
    )
    sample = sampled_rows.select(
        *keys, F.struct(*identity_cols).alias("identity")
    ).persist()
    hot_groups = (
        sample.groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_n_rows"))
        .where(F.col("_n_rows") > threshold)
        .orderBy(F.desc("_n_rows"))
        .limit(MAX_HOT_KEYS)
    )
    try:
        hot_groups_arrow = hot_groups.toArrow()
        if not hot_groups_arrow.num_rows:
            return None
        hot_keys = df.sparkSession.createDataFrame(
            hot_groups_arrow, hot_groups.schema
        ).select(*keys)
        hot_sample = (
            lookup(sample, F.broadcast(hot_keys), keys, "left_semi") if keys else sample
        )
        return HotKeys(
            hot_keys,
            int(sum(hot_groups_arrow["_n_rows"].to_pylist())),
            materialize(hot_sample),
        )
    finally:
        sample.unpersist()


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to a DataFrame with one row per key, such as an aggregate.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a
    shuffle, which an aggregate on the join key does not. Null-safe keys hash differently from plain
    ones, so ``lookup_df`` gets its own shuffle and the hot keys of ``df`` can be split.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [F.col(key).eqNullSafe(F.col(key_aliases[key])) for key in keys]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def explode_range(
    df: DataFrame, low: Column, high: Column, output_col: str
) -> DataFrame:
    """Explode each row over the integers ``low`` through ``high``, splitting long ranges across partitions."""
    block_start = F.col("_block")
    return (
        df.where(low <= high)
        .withColumn(
            "_block",
            F.explode(F.sequence(low, high, F.lit(EXPANSION_BLOCK).cast("long"))),
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            output_col,
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + (EXPANSION_BLOCK - 1), high)
                )
            ),
        )
        .drop("_block")
    )


def spread(df: DataFrame, partition_col: str, key: str) -> DataFrame:
    """Repartition by range for a partitioned write, splitting skewed partitions across tasks by ``key``."""
    return df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), partition_col, key
    )
