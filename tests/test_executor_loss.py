"""Tests that jobs produce the same results after executor loss."""

import pytest

from tests.support.expected import JOBS, assert_matches_reference


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when its executors are lost."""
    env = spark._jsc.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        env.blockManager().master().removeRdd(cached_rdd.id(), True)


@pytest.mark.parametrize(
    "name",
    ["member_statements", "staff_sessions", "duplicate_members", "repair_timetable"],
)
def test_recovers_from_executor_loss_after_each_checkpoint_and_collect(
    slicing_spark, awkward_dir, monkeypatch, name
):
    dataframe_cls = type(slicing_spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(slicing_spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    result_df = JOBS[name](slicing_spark, awkward_dir)
    for _ in range(2):
        assert_matches_reference(name, result_df.toArrow(), awkward_dir)
        simulate_executor_loss(slicing_spark)
