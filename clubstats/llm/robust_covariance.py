"""Minimum-covariance-determinant estimates (Rousseeuw and Van Driessen, 1999) for many groups at once.

A concentration step refits a group on its points nearest to the current estimate. Here that takes no
sort: moments are summed per narrow ring of distance, and the innermost rings are added up. So a step
is one pre-aggregated pass, whatever the size of a group. Everything is a built-in expression.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.llm.corpus import materialize
from clubstats.operators.skew import lookup

BINS_PER_DOUBLING = 32

# Steps end when no group's log-determinant falls by more than this.
TOLERANCE = 0.01

# After the search, each group is refitted on its points within this quantile of the distances.
REWEIGHTING_QUANTILE = 0.975


def chi_square_quantile(probability: float, degrees: int) -> float:
    """By the Wilson-Hilferty approximation, like ``chi_square_probability``."""
    return degrees * _wilson_hilferty_distribution(degrees).inv_cdf(probability) ** 3


def chi_square_probability(value: float, degrees: int) -> float:
    return _wilson_hilferty_distribution(degrees).cdf((value / degrees) ** (1 / 3))


def _wilson_hilferty_distribution(degrees: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * degrees), math.sqrt(2 / (9 * degrees)))


def _total(terms) -> Column:
    return reduce(add, terms, F.lit(0.0))


@dataclass(frozen=True)
class RobustCovariance:
    """Estimates for points with the columns ``x0``, ``x1`` and so on, grouped by ``keys``, which may be null.

    An estimate is a mean ``m<i>`` and the Cholesky factor ``l<i>_<j>`` of a covariance, fitted to the
    ``support`` share of its group. ``ridge`` is added to each variance, so that a coordinate on which most
    points agree still has a scale. With whole-numbered coordinates the sums are exact, and reruns agree.
    """

    keys: Sequence[str]
    n_dimensions: int
    ridge: float
    support: float = 0.6
    max_steps: int = 20

    @property
    def _axes(self) -> range:
        return range(self.n_dimensions)

    def with_distance(self, rows: DataFrame) -> DataFrame:
        """Add ``distance``, the squared Mahalanobis distance, to rows that hold a point and an estimate."""
        for i in self._axes:
            explained = _total(F.col(f"l{i}_{j}") * F.col(f"z{j}") for j in range(i))
            rows = rows.withColumn(
                f"z{i}",
                (F.col(f"x{i}") - F.col(f"m{i}") - explained) / F.col(f"l{i}_{i}"),
            )
        whitened = [f"z{i}" for i in self._axes]
        return rows.withColumn(
            "distance", _total(F.col(z) * F.col(z) for z in whitened)
        ).drop(*whitened)

    def _moments(self) -> dict[str, Column]:
        x = [F.col(f"x{i}") for i in self._axes]
        products = {
            f"s{i}_{j}": x[i] * x[j]
            for j, i in combinations_with_replacement(self._axes, 2)
        }
        return {"n": F.lit(1.0), **{f"s{i}": x[i] for i in self._axes}, **products}

    def _sums(self) -> list[Column]:
        return [F.sum(moment).alias(name) for name, moment in self._moments().items()]

    def _estimates(self, sums: DataFrame, share: float) -> DataFrame:
        """Estimates and ``log_det`` from the moments of each group's innermost ``share``, widened to fit it all."""
        radius = (
            chi_square_quantile(share, self.n_dimensions) if share < 1 else math.inf
        )
        widening = share / chi_square_probability(radius, self.n_dimensions + 2)
        rows = sums.withColumns(
            {f"m{i}": F.col(f"s{i}") / F.col("n") for i in self._axes}
        )

        def residual(i: int, j: int) -> Column:
            covariance = (
                F.col(f"s{i}_{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")
            ) * widening
            return covariance - _total(
                F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)
            )

        for j in self._axes:
            pivot = F.sqrt(residual(j, j) + self.ridge)
            rows = rows.withColumns(
                {
                    f"l{i}_{j}": residual(i, j) / pivot if i > j else pivot
                    for i in self._axes[j:]
                }
            )
        return rows.withColumn(
            "log_det", 2 * _total(F.log(f"l{i}_{i}") for i in self._axes)
        ).drop(*self._moments())

    def _starts(self, points: DataFrame) -> DataFrame:
        """Two starting estimates per group: that of all its points, and a ball around its median."""
        medians = [F.median(f"x{i}").alias(f"median{i}") for i in self._axes]
        plain = self._estimates(
            points.groupBy(*self.keys).agg(*self._sums(), *medians), share=1
        )
        ball = {f"m{i}": F.col(f"median{i}") for i in self._axes}
        for j, i in combinations_with_replacement(self._axes, 2):
            ball[f"l{i}_{j}"] = F.lit(math.sqrt(self.ridge) if i == j else 0.0)
        is_ball = F.col("start") == "ball"
        return (
            plain.withColumns(
                {"start": F.explode(F.lit(["all", "ball"])), "log_det": F.lit(math.inf)}
            )
            .withColumns(
                {
                    name: F.when(is_ball, value).otherwise(F.col(name))
                    for name, value in ball.items()
                }
            )
            .drop(*(f"median{i}" for i in self._axes))
        )

    def _measured(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        return self.with_distance(lookup(points, estimates, self.keys, "inner"))

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        search = [*self.keys, "start", "log_det_before"]
        ring = F.floor(F.log2(F.col("distance") + 1e-6) * BINS_PER_DOUBLING).alias(
            "ring"
        )
        measured = self._measured(points, estimates).withColumn(
            "log_det_before", F.col("log_det")
        )
        group = Window.partitionBy(*search)
        share_inside = (F.sum("n").over(group.orderBy("ring")) - F.col("n")) / F.sum(
            "n"
        ).over(group)
        innermost = (
            measured.groupBy(*search, ring)
            .agg(*self._sums())
            .withColumn("share_inside", share_inside)
            .where(F.col("share_inside") < self.support)
        )
        sums = innermost.groupBy(*search).agg(
            *(F.sum(name).alias(name) for name in self._moments())
        )
        return self._estimates(sums, self.support)

    def fit(self, points: DataFrame) -> DataFrame:
        """One estimate per group. ``points`` is read once per step, so it should be a stored table."""
        estimates = materialize(self._starts(points))
        for _ in range(self.max_steps):
            estimates = materialize(self._concentrate(points, estimates))
            if estimates.where(
                F.col("log_det_before") - F.col("log_det") > TOLERANCE
            ).isEmpty():
                break
        rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy("log_det", "start")
        )
        best = estimates.withColumn("rank", rank).where(F.col("rank") == 1)
        limit = chi_square_quantile(REWEIGHTING_QUANTILE, self.n_dimensions)
        regular = self._measured(points, best).where(F.col("distance") <= limit)
        return materialize(
            self._estimates(
                regular.groupBy(*self.keys).agg(*self._sums()), REWEIGHTING_QUANTILE
            )
        )
