"""Checkpointing and lineage truncation, using shared storage that survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from clubstats.session import is_local


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clubstats-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a unique path under the checkpoint directory."""
    return out_dir or f"{get_checkpoint_dir(spark)}/clubstats-{uuid.uuid4().hex}"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory for this application's intermediate tables, safe to delete once the application ends."""
    return f"{get_checkpoint_dir(spark)}/scratch-{spark.sparkContext.applicationId}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, so that executor loss cannot change them through recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def next_pass(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet for a loop's next iteration, giving Spark accurate size statistics.

    A checkpoint inherits its plan's size estimate, which joins multiply. The number of digits in that
    estimate would grow exponentially across iterations, until planning takes longer than execution.
    """
    spark = rows.sparkSession
    path = f"{get_scratch_dir(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
