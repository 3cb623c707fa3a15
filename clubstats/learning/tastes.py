"""Class recommendations and member clustering based on booking history."""

from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.analytics.bundles import build_member_baskets
from clubstats.booking.details import join_class_details
from clubstats.operators.baskets import recommend_top_k_items, count_extensions
from clubstats.plans.actions import map_concurrently
from clubstats.plans.lineage import materialize

# The ridge penalty of the recommender, per member.
SHRINKAGE = 0.1

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
CLUSTER_SEEDS = (1, 2, 3)


def _collect_catalogue_values(classes: DataFrame, column: str) -> list:
    """Collect the sorted, distinct, non-null values of ``column`` to the driver.

    The catalogue doesn't grow with the business, so these models can keep a parameter per class or category.
    """
    return sorted(
        row[0] for row in classes.select(column).dropna().distinct().collect()
    )


class Recommender:
    """A linear model that predicts each class from a member's other classes (EASE; Steck, 2019).

    It has a closed-form solution and needs only the class co-occurrence matrix, computed in one pass
    over the baskets. Scoring is a matrix product per batch, without a shuffle.
    Each task uses eight bytes of memory per pair of classes in the catalogue.
    """

    def __init__(
        self,
        enrollments: DataFrame,
        schedules: DataFrame,
        classes: DataFrame,
        members: DataFrame,
        cutoff: date,
    ):
        before_cutoff = F.col("enrolled_on") < cutoff
        self._history = build_member_baskets(
            enrollments.where(before_cutoff).join(members, "member_id", "left_semi"),
            schedules,
            classes,
        )
        self._held_out = join_class_details(
            enrollments.where(~before_cutoff), schedules, classes
        ).select("member_id", "class_id")
        self._ids = np.array(
            _collect_catalogue_values(classes, "class_id"), dtype=np.int64
        )
        pair_counts = count_extensions(
            self._history, self._ids[:, None], self._ids
        ).toArrow()
        pair_indices = np.searchsorted(
            self._ids, pair_counts["items"].combine_chunks().flatten()
        ).reshape(-1, 2)
        self._shared = np.zeros((len(self._ids), len(self._ids)))
        self._shared[pair_indices[:, 0], pair_indices[:, 1]] = pair_counts["n_baskets"]

    def _top(self, weights: np.ndarray, k: int) -> DataFrame:
        return recommend_top_k_items(
            self._history, "member_id", self._ids, weights, k
        ).withColumnRenamed("item", "class_id")

    def recommend(self, k: int = 5) -> DataFrame:
        """Return the top ``k`` classes each member has not yet booked, with the rank in ``place``."""
        identity = np.eye(len(self._ids))
        ridge = (1 + SHRINKAGE * self._history.count()) * identity
        # Avoid ``inv``: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark's has.
        precision = np.linalg.pinv(self._shared + ridge, hermitian=True)
        return self._top(identity - precision / np.diag(precision), k)

    def most_popular(self, k: int = 5) -> DataFrame:
        """Return the popularity baseline: the top ``k`` classes each member has not yet booked, by member count."""
        return self._top(np.tile(np.diag(self._shared), (len(self._ids), 1)), k)

    def quality(self, recommendations: DataFrame, k: int = 5) -> DataFrame:
        """Return one row comparing model and baseline hits (recommendations booked on or after the cutoff)."""
        combined = recommendations.withColumn("learned", F.lit(True)).unionByName(
            self.most_popular(k).withColumn("learned", F.lit(False))
        )
        return (
            combined.join(
                self._held_out.distinct(), ["member_id", "class_id"], "left_semi"
            )
            .agg(
                F.count_if("learned").alias("hits"),
                F.count_if(~F.col("learned")).alias("baseline_hits"),
            )
            .withColumn("hit_ratio", F.try_divide("hits", "baseline_hits"))
        )


def cluster_members(
    enrollments: DataFrame,
    schedules: DataFrame,
    classes: DataFrame,
    members: DataFrame,
    k: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Cluster members with k-means on their share of bookings per class category.

    Returns two DataFrames: each member's cluster and distance to its centroid, and each cluster's
    size and mean share per category.
    """
    categories = _collect_catalogue_values(classes, "category")
    count = F.count("*")

    def to_double_array(values: Iterable[Column]) -> Column:
        return F.array(*values).cast("array<double>")

    profiles = materialize(
        join_class_details(
            enrollments, schedules, classes.where(F.isnotnull("category")), "category"
        )
        .groupBy("member_id")
        .agg(
            count.alias("n_enrollments"),
            to_double_array(
                F.count_if(F.col("category") == name) / count for name in categories
            ).alias("profile"),
        )
        .join(members, "member_id", "left_semi")
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_id", F.lit(0))
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        estimators = [
            KMeans(k=k, seed=seed, predictionCol="cluster_id") for seed in CLUSTER_SEEDS
        ]
        models = map_concurrently(
            points.sparkSession, lambda estimator: estimator.fit(points), estimators
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    # The fitted centers lag the final assignments by one iteration, so recompute the centroids.
    centroid = to_double_array(
        F.avg(F.col("profile")[i]) for i in range(len(categories))
    )
    clusters = materialize(
        clustered.groupBy("cluster_id").agg(
            count.alias("n_members"), centroid.alias("mean")
        )
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    assignments = clustered.join(F.broadcast(clusters), "cluster_id").select(
        "member_id", "n_enrollments", "cluster_id", distance.alias("distance")
    )
    shares = F.explode(
        F.map_from_arrays(F.lit(categories).cast("array<string>"), "mean")
    )
    return assignments, clusters.select(
        "cluster_id", "n_members", shares.alias("category", "mean_share")
    )
