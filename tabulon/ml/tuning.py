"""Cross-validated tuning of an encode-and-forest pipeline.

Folds come from a seeded hash of each row's key, so they do not depend on
partitioning or on the Python process; every stage (index, one-hot,
assembly, forest) is refit inside each fold, and the best setting is refit on
all rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.ml.measurements import encoding_stages

# The tuned grid: one point of 20 trees, default subset, gini, 32 bins, depth 7.
DEFAULT_GRID = {
    "numTrees": [20],
    "featureSubsetStrategy": ["auto"],
    "impurity": ["gini"],
    "maxBins": [32],
    "maxDepth": [7],
}
STAGE_KINDS = ("index", "one_hot", "assemble", "forest")


def fold_column(key: str, folds: int, seed: int) -> Column:
    """Fold number in [0, folds) from a seeded hash of ``key``."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(folds)).cast("int")


def forest_pipeline(label: str = "label", seed: int = 42) -> tuple[Pipeline, RandomForestClassifier]:
    forest = RandomForestClassifier(labelCol=label, featuresCol="features", seed=seed)
    return Pipeline(stages=[*encoding_stages(), forest]), forest


def param_grid(forest: RandomForestClassifier, grid: Mapping[str, Sequence]) -> list:
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(forest.getParam(name), list(values))
    return builder.build()


def auc_evaluator(label: str = "label") -> BinaryClassificationEvaluator:
    """ROC area of the raw score against the label."""
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction", metricName="areaUnderROC")


def cross_validate(
    rows: DataFrame,
    key: str = "id",
    grid: Mapping[str, Sequence] = DEFAULT_GRID,
    folds: int = 4,
    seed: int = 42,
    label: str = "label",
    parallelism: int | None = None,
) -> tuple[CrossValidatorModel, list[dict]]:
    """Cross-validate the pipeline over ``grid``; return the model and the grid points.

    Fold fits are independent Spark jobs; ``parallelism`` (default: one per
    fold and grid point, at most 8) submits them together so that small fits
    share the cluster instead of queueing.  Results do not depend on it.
    """
    pipeline, forest = forest_pipeline(label, seed)
    maps = param_grid(forest, grid)
    parallelism = parallelism or max(1, min(8, folds * len(maps)))
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=maps,
        evaluator=auc_evaluator(label),
        numFolds=folds,
        foldCol="fold",
        seed=seed,
        parallelism=parallelism,
    )
    model = cv.fit(rows.withColumn("fold", fold_column(key, folds, seed)))
    points = [{p.name: v for p, v in m.items()} for m in maps]
    return model, points


def describe_pipeline(model) -> list[tuple[str, str]]:
    """Stage kinds in order and the forest's five tuned settings as text."""
    stages = model.stages
    forest = stages[-1]
    settings = [
        ("num_trees", str(forest.getNumTrees)),
        ("subset_strategy", forest.getFeatureSubsetStrategy()),
        ("impurity", forest.getImpurity()),
        ("max_bins", str(forest.getMaxBins())),
        ("max_depth", str(forest.getMaxDepth())),
    ]
    kinds = {
        "StringIndexerModel": "index",
        "OneHotEncoderModel": "one_hot",
        "VectorAssembler": "assemble",
        "RandomForestClassificationModel": "forest",
    }
    return [*settings, ("stages", ",".join(kinds.get(type(s).__name__, type(s).__name__) for s in stages))]
