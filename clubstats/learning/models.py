"""Train, save and evaluate linear models."""

import math
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.plans.lineage import materialize, next_pass

LABEL = "label"

# Categorical features are hashed, which needs no pass over the data and handles values unseen in training.
NUM_HASH_FEATURES = 512

# Maximum training rows per partition. A task holds and scans all of them on every iteration.
MAX_PART_ROWS = 200_000

# Below this many rows per partition, task overhead outweighs the benefit of more parallelism.
MIN_PARTITION_ROWS = 20_000

# Scores are binned to bound the number of rows used to compute the ROC curve.
NUM_SCORE_BINS = 10_000


class Features(NamedTuple):
    """Model input columns: non-null numeric features (``numbers``) and categorical strings (``labels``)."""

    numbers: Sequence[str]
    labels: Sequence[str]


def build_classifier() -> LogisticRegression:
    return LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4)


def probability() -> Column:
    """Extract the positive-class probability from a classifier's output."""
    return vector_to_array("probability")[1]


def _repartition_evenly(examples: DataFrame) -> DataFrame:
    """Materialize the examples in balanced partitions of bounded size, adding partitions as the data grows.

    Partitions are sized by row count because training vectors take several times the shuffled bytes.
    """
    spark = examples.sparkSession
    materialized = next_pass(examples)
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", advisory_size.lower()).groups()
    advisory_rows = (
        int(number)
        * 1024 ** "bkmgtp".index(unit or "b")
        / (8 * len(materialized.columns))
    )
    n_rows = materialized.count()
    partitions_by_size = n_rows / min(advisory_rows, MAX_PART_ROWS)
    partitions_by_cores = min(
        n_rows / MIN_PARTITION_ROWS, spark.sparkContext.defaultParallelism
    )
    return materialize(
        materialized.repartition(
            math.ceil(max(partitions_by_size, partitions_by_cores)),
            F.monotonically_increasing_id(),
        )
    )


def train_and_save(
    estimator: Estimator, examples: DataFrame, features: Features, model_dir: str
) -> str:
    """Fit a pipeline to predict ``label``, save it in a new subdirectory of ``model_dir`` and return its path."""
    # Add one blank example per outcome as a Laplace prior, so a model can be fitted even without history.
    prior = examples.sparkSession.range(2, numPartitions=1).toDF(LABEL)
    training_data = _repartition_evenly(
        examples.select(
            *features.numbers, *features.labels, F.col(LABEL).cast("double")
        )
        .unionByName(prior, allowMissingColumns=True)
        .fillna(0, list(features.numbers))
    )
    stages = [
        FeatureHasher(
            inputCols=list(features.labels),
            outputCol="hashed",
            numFeatures=NUM_HASH_FEATURES,
        ),
        VectorAssembler(inputCols=[*features.numbers, "hashed"], outputCol="features"),
        estimator,
    ]
    model_path = f"{model_dir}/model-{uuid.uuid4().hex}"
    Pipeline(stages=stages).fit(training_data).save(model_path)
    return model_path


def predict_with_saved_model(model_path: str, df: DataFrame) -> DataFrame:
    return PipelineModel.load(model_path).transform(df)


def evaluate_classification(
    predictions: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Return one row of metrics for labeled predictions: count, actual and predicted positive rates, and AUC.

    ``binned_auc`` is the area under the ROC curve over ``NUM_SCORE_BINS`` bins, treating scores in a bin as ties.
    """
    bins = (
        predictions.where(F.isnotnull(label_col))
        .groupBy(F.floor(F.col(score_col) * NUM_SCORE_BINS).alias("step"))
        .agg(
            F.count_if(label_col).alias("yes"),
            F.count_if(~F.col(label_col)).alias("no"),
            F.sum(score_col).alias("expected"),
        )
        .withColumn(
            "no_below", F.sum("no").over(Window.orderBy("step")) - F.col("no") / 2
        )
    )
    n_pos, n_neg = F.sum("yes"), F.sum("no")
    return bins.agg(
        F.coalesce(n_pos + n_neg, F.lit(0)).alias("n_held_out"),
        F.try_divide(n_pos, n_pos + n_neg).alias("actual_rate"),
        F.try_divide(F.sum("expected"), n_pos + n_neg).alias("predicted_rate"),
        F.try_divide(
            F.sum(F.col("yes") * F.col("no_below")), n_pos.cast("double") * n_neg
        ).alias("binned_auc"),
    )


def evaluate_forecast(forecasts: DataFrame, baseline: Column) -> DataFrame:
    """Return one row comparing the total absolute errors of ``forecast`` and a baseline against ``actual``."""
    actual = F.col("actual").cast("double")
    return (
        forecasts.withColumn("baseline", baseline)
        .agg(
            F.count("*").alias("n_forecasts"),
            F.sum(F.abs(F.col("forecast") - actual)).alias("error"),
            F.sum(F.abs(F.col("baseline") - actual)).alias("baseline_error"),
        )
        .withColumn("error_ratio", F.try_divide("error", "baseline_error"))
    )
