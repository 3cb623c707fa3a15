"""Tests for the helpers shared by the training-data operators."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from clubstats.llm.corpus import with_running_totals
from tests.llm.support import with_conflicting_columns
from tests.support.tables import assert_same_rows

pytestmark = pytest.mark.usefixtures("native_only")


def test_running_totals_accumulate_per_key_across_partitions(spark):
    df = spark.range(0, 100, numPartitions=7).withColumn(
        "key", F.nullif(F.col("id") % 3, F.lit(0))
    )
    df = with_conflicting_columns(df, "_group _part _serial _before_place")
    values = {"place": F.lit(1), "late": F.when(F.col("id") > 40, F.col("id"))}
    totals = with_running_totals(df, values, ["key"])
    assert totals.columns == [*df.columns, *values]
    expected = [
        (n, n // 3 + 1, running_total)
        for ids in (range(key, 100, 3) for key in range(3))
        for n, running_total in zip(ids, accumulate(n * (n > 40) for n in ids))
    ]
    assert_same_rows(totals.select("id", *values), expected)
