"""Test query plan properties that determine whether jobs scale to large tables."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from clubstats.operators.skew import lookup
from clubstats.session import prepare
from tests.support.expected import JOBS

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "out_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering AQE size thresholds."""
    session = prepare(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    return session


@pytest.fixture(scope="module")
def built(large_spark, pool, awkward_dir):
    return {
        name: pool.submit(JOBS[name], large_spark, awkward_dir)
        for name in READ_ONLY_JOBS
    }


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_join_forced_broadcast_or_row_wise_udf(name, built, plan):
    assert not re.search(
        "CartesianProduct|Broadcast|BatchEvalPython", plan(built[name].result())
    )


def test_monthly_revenue_scans_two_columns_once(spark, sample_dir, plan):
    query_plan = plan(JOBS["revenue_mom"](spark, sample_dir))
    assert re.findall("ReadSchema: (.*)", query_plan) == [
        "struct<paid_on:date,amount:decimal(18,2)>"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "audit_failed_logins",
        "audit_enrollment_deletes",
        "staff_sessions",
        "role_violations",
    ],
)
def test_audit_jobs_push_down_filters_and_prune_statement_text(
    spark, sample_dir, plan, name
):
    query_plan = plan(JOBS[name](spark, sample_dir))
    assert "statement_text" not in query_plan
    assert re.search(r"PushedFilters: \[.*(action|table_name)", query_plan)


def test_class_id_filter_is_pushed_down(spark, sample_dir, plan):
    assert "PushedFilters: [In(class_id" in plan(
        JOBS["schedules_for_class"](spark, sample_dir)
    )


def test_lookup_against_own_aggregate_uses_skew_join(large_spark, plan):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = large_spark.range(200_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )
    joined = lookup(df, df.groupBy("key").count(), ["key"]).agg(
        F.max(F.col("value") % F.col("count"))
    )
    joined.collect()
    assert "skew=true" in plan(joined)
