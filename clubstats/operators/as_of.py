"""As-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.operators.ordered import group_and_sort, forward_fill, backward_fill


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    at: str,
    row_id: str,
    strict: bool = False,
    look_ahead: bool = False,
) -> DataFrame:
    """Add to each left row the latest right row with the same keys at or before its time, as the struct ``before``.

    With ``strict``, the right row must be strictly earlier. With ``look_ahead``, the next right row
    is added as ``after``. ``right`` must be unique by keys and time, and null keys never match.
    Both sides are unioned into one timeline, which avoids generating candidate pairs.
    """
    right_struct = F.struct(*(name for name in right.columns if name not in keys))
    timeline = left.withColumn("_tie", F.lit(0)).unionByName(
        right.dropna(subset=[*keys, at]).select(
            *keys,
            at,
            right_struct.alias("_mark"),
            F.lit(1 if strict else -1).alias("_tie")
        ),
        allowMissingColumns=True,
    )
    nearest = {"before": forward_fill("_mark")}
    if look_ahead:
        nearest["after"] = backward_fill("_mark")
    return (
        group_and_sort(timeline, keys, [at, "_tie", row_id])
        .with_running(**nearest)
        .rows.where(F.col("_tie") == 0)
        .select(*left.columns, *nearest)
    )
