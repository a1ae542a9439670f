"""Random-forest training, scoring and feature importances.

A forest fit makes many passes over its input, so the training rows are laid
out once (hash-partitioned on a unique key, sorted inside each partition) and
cached for the fits.  The fixed layout also makes fits repeatable: the same
rows, layout and seed give the same trees whatever order the files were read
in.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.vectors import class_sum, to_array

# Settings of the production credit-default forest: 40 trees of depth 5,
# 40 bins, every feature considered at each split, seed 42.
TRAINER_SETTINGS = {"numTrees": 40, "maxBins": 40, "maxDepth": 5, "featureSubsetStrategy": "all", "seed": 42}


# Target rows per training partition: about 40 MB of 16-slot rows.
ROWS_PER_PARTITION = 500_000


def stable_layout(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition on a unique ``key`` and sort inside partitions, for repeatable fits.

    Without ``partitions`` the count follows the row count (one partition per
    :data:`ROWS_PER_PARTITION` rows), so the same input always gets the same
    layout, small inputs are not spread over many near-empty tasks, and large
    inputs spread over as many partitions as they need.
    """
    if partitions is None:
        partitions = max(1, math.ceil(df.count() / ROWS_PER_PARTITION))
    return df.repartition(partitions, key).sortWithinPartitions(key)


def fit_forest(
    train: DataFrame, label: str = "label", features: str = "features", **settings
) -> RandomForestClassificationModel:
    """Fit a random-forest classifier with ``settings`` (Spark parameter names)."""
    params = {**TRAINER_SETTINGS, **settings}
    forest = RandomForestClassifier(labelCol=label, featuresCol=features, **params)
    return forest.fit(train)


def scored_columns(scored: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Votes and probabilities as arrays, their per-row sums, and the prediction."""
    raw, prob = to_array("rawPrediction"), to_array("probability")
    return scored.select(
        *keep,
        raw.alias("raw_prediction"),
        prob.alias("probability"),
        F.col("prediction"),
    ).select(
        *keep,
        "raw_prediction",
        "probability",
        "prediction",
        class_sum("raw_prediction").alias("raw_prediction_sum"),
        class_sum("probability").alias("probability_sum"),
    )


def save_model(model, path: str) -> str:
    """Overwrite ``path`` with the fitted model."""
    model.write().overwrite().save(path)
    return path


def load_forest(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def importance_runs(
    spark: SparkSession,
    train: DataFrame,
    iterations: int,
    label: str = "label",
    features: str = "features",
    seed: int = 42,
    seed_step: int = 1,
    **settings,
) -> DataFrame:
    """Slot importances of ``iterations`` fits, fit ``i`` seeded ``seed + i * seed_step``.

    Returns one row per (iteration, slot).  Each fit's importances are
    non-negative and sum to 1.  ``train`` should be cached by the caller.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    rows = []
    for i in range(iterations):
        model = fit_forest(train, label, features, **{**settings, "seed": seed + i * seed_step})
        rows += [(i, slot, float(v)) for slot, v in enumerate(model.featureImportances.toArray())]
    return spark.createDataFrame(rows, "iteration int, slot int, importance double")


def mean_importances(runs: DataFrame) -> DataFrame:
    """Mean importance per slot over the runs of :func:`importance_runs`."""
    return runs.groupBy("slot").agg(F.avg("importance").alias("importance"))
