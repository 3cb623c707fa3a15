"""Calendar time series. Rows are pre-aggregated, so the number of periods bounds every window here."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.functions.numbers import pct_change
from clubstats.functions.periods import period_length


def fill_missing_periods(
    series: DataFrame,
    period_col: str,
    grain: str,
    by: Sequence[str] = (),
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add the missing periods of each series, with 0 for every metric.

    ``series`` has one row per ``by`` and ``period_col``; its other columns are metrics. Each series
    runs from ``first`` to ``last``, by default its own first and last period. Each row is exploded to
    fill the gap that follows it, so the input is computed only once.
    """
    period = F.col(period_col)
    step = period_length(grain)
    window = Window.partitionBy(*by).orderBy(period_col)
    spans = series.withColumns(
        {
            "_from": (
                period
                if first is None
                else F.when(F.lag(period).over(window).isNull(), first).otherwise(
                    period
                )
            ),
            "_until": F.coalesce(
                (F.lead(period).over(window) - step).cast("date"),
                period if last is None else last,
            ),
        }
    )
    metrics = {
        name: F.when(F.col("_period") == period, F.col(name)).otherwise(
            F.lit(0).cast(dtype)
        )
        for name, dtype in series.dtypes
        if name not in (period_col, *by)
    }
    return (
        spans.withColumn("_period", F.explode(F.sequence("_from", "_until", step)))
        .withColumns({**metrics, period_col: F.col("_period")})
        .select(*series.columns)
    )


def with_growth(
    series: DataFrame,
    period_col: str,
    metric_col: str,
    previous_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the previous row's metric as ``previous_col``, and the change from it as ``delta`` and ``growth_pct``."""
    current = F.col(metric_col)
    previous = F.col(previous_col)
    return series.withColumn(
        previous_col,
        F.lag(metric_col).over(Window.partitionBy(*by).orderBy(period_col)),
    ).withColumns(
        {
            "delta": (current - previous).cast(series.schema[metric_col].dataType),
            "growth_pct": pct_change(current, previous),
        }
    )
