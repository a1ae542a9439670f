"""Least-squares regression from a formula or from ready-made vectors.

Both fits use Spark's normal-equation solver with an intercept and no
penalty: the features' Gram matrix is summed across tasks and solved on the
driver, so the cost is one pass over the rows and the answer is the exact
least-squares solution.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame


def least_squares(features: str = "features", label: str = "label") -> LinearRegression:
    """Ordinary least squares with an intercept, no penalty."""
    return LinearRegression(
        featuresCol=features, labelCol=label, regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal"
    )


def formula_pipeline(formula: str) -> Pipeline:
    """R-style formula (e.g. ``y ~ x``) followed by least squares."""
    return Pipeline(stages=[RFormula(formula=formula), least_squares()])


def fit_formula(df: DataFrame, formula: str) -> PipelineModel:
    """Fit ``formula`` on ``df``; rows the formula cannot use must be dropped first."""
    return formula_pipeline(formula).fit(df)


def fit_vectors(df: DataFrame, features: str = "features", label: str = "label") -> LinearRegressionModel:
    """Fit least squares on a vector column."""
    return least_squares(features, label).fit(df)
