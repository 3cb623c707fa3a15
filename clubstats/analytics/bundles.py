"""Market basket analysis of classes that members take together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.booking.details import join_class_details
from clubstats.operators.baskets import find_frequent_itemsets
from clubstats.plans.lineage import materialize

MAX_BUNDLE_SIZE = 3
MIN_MEMBERS = 2


def build_member_baskets(
    enrollments: DataFrame, schedules: DataFrame, classes: DataFrame
) -> DataFrame:
    """Collect each member's distinct classes into ``items``. Basket size is bounded by the number of classes."""
    member_classes = join_class_details(
        enrollments.dropna(subset=["member_id"]), schedules, classes
    ).select("member_id", "class_id")
    return materialize(
        member_classes.distinct()
        .groupBy("member_id")
        .agg(F.collect_list("class_id").alias("items"))
    )


def find_class_bundles(
    enrollments: DataFrame,
    schedules: DataFrame,
    classes: DataFrame,
    support_denominator: int = 20,
) -> DataFrame:
    """Find pairs and triples of classes with a support of at least ``1 / support_denominator``.

    ``lift`` is the ratio of observed support to the support expected if members chose classes independently.
    """
    baskets = build_member_baskets(enrollments, schedules, classes)
    n_members = baskets.count()
    itemsets = find_frequent_itemsets(
        baskets, max(MIN_MEMBERS, -(-n_members // support_denominator)), MAX_BUNDLE_SIZE
    )
    support = F.try_divide("n_baskets", F.lit(n_members))
    item_support_df = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("class_id"), support.alias("share")
    )
    return (
        itemsets.where(F.size("items") > 1)
        .withColumn("class_id", F.explode("items"))
        .join(item_support_df, "class_id")
        .groupBy("items", "n_baskets")
        .agg(F.product("share").alias("by_chance"))
        .select(
            F.array_join(F.col("items").cast("array<string>"), ",").alias("class_ids"),
            F.size("items").alias("n_classes"),
            F.col("n_baskets").alias("n_members"),
            (support / F.col("by_chance")).alias("lift"),
        )
    )
