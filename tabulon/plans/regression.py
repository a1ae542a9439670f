"""Least-squares jobs over points read from tab-separated text and ready vectors.

``point_lines`` holds the raw lines of a headerless tab-separated file of
points ``dummy x y``; parsing binds the cells to a declared schema and turns
bad cells into nulls.  The formula ``y ~ x`` is fitted by least squares as one
saved pipeline.  ``vector_points`` holds a label and a ready feature array.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.vectors import to_array
from tabulon.ml import regression as lsq
from tabulon.sources.files import PLAIN_DECIMAL, parse_delimited, write_run_parquet
from tabulon.sources.storage import job_path, new_run_id, path_exists, tables_run_id
from tabulon.sources.tables import read_table

POINT_LINES = "point_lines"
VECTOR_POINTS = "vector_points"
POINT_SCHEMA = "dummy double, x double, y double"
FORMULA = "y ~ x"

_CELL = "CASE WHEN regexp_matches(cells[{i}], '" + PLAIN_DECIMAL + "') THEN CAST(cells[{i}] AS DOUBLE) END"
TSV_DECLARED_READ_SQL = f"""
WITH l AS (SELECT regexp_replace(line, '\\r$', '') AS line FROM point_lines),
c AS (SELECT string_split(line, chr(9)) AS cells FROM l WHERE line <> '')
SELECT {_CELL.format(i=1)} AS dummy, {_CELL.format(i=2)} AS x, {_CELL.format(i=3)} AS y FROM c
"""

_POINTS_SQL = f"SELECT x, y FROM ({TSV_DECLARED_READ_SQL}) WHERE x IS NOT NULL AND y IS NOT NULL"

FORMULA_FEATURES_SQL = f"SELECT y AS label, [x] AS features FROM ({_POINTS_SQL})"

FORMULA_REGRESSION_SQL = f"""
SELECT regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, count(*) AS rows FROM ({_POINTS_SQL})
"""

_FIT_SQL = f"""
WITH p AS ({_POINTS_SQL}),
f AS (SELECT regr_intercept(y, x) AS a, regr_slope(y, x) AS b, avg(y) AS m FROM p)
"""

REGRESSION_METRICS_SQL = f"""{_FIT_SQL}
SELECT sqrt(avg((y - a - b * x) * (y - a - b * x))) AS rmse,
       1 - sum((y - a - b * x) * (y - a - b * x)) / sum((y - m) * (y - m)) AS r2
FROM p CROSS JOIN f
"""

REGRESSION_PREDICTIONS_SQL = f"""{_FIT_SQL}
SELECT x, y AS label, a + b * x AS prediction FROM p CROSS JOIN f
"""


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed points: one row per non-empty line, bad cells null."""
    return parse_delimited(read_table(spark, tables_dir, POINT_LINES), POINT_SCHEMA, sep="\t")


def usable_points(points: DataFrame) -> DataFrame:
    """Points the formula can use: both x and y present."""
    return points.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def fit_and_save(spark: SparkSession, points: DataFrame, path: str) -> PipelineModel:
    """Fit formula and least squares as one pipeline and save it to ``path``."""
    model = lsq.fit_formula(usable_points(points), FORMULA)
    model.write().overwrite().save(path)
    return model


def _fit(spark: SparkSession, tables_dir: str, refit: bool = False) -> tuple[DataFrame, PipelineModel]:
    """Usable points and the ``y ~ x`` pipeline saved for these tables (fitted once per run)."""
    points = read_points(spark, tables_dir)
    path = f"{job_path(spark, 'formula_regression')}/{tables_run_id(tables_dir)}"
    if not refit and path_exists(spark, f"{path}/metadata"):
        model = PipelineModel.load(path)
    else:
        model = fit_and_save(spark, points, path)
    return usable_points(points), model


def tsv_declared_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tab-separated points bound to ``dummy, x, y`` doubles; bad cells become null."""
    return read_points(spark, tables_dir)


def formula_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and feature vector derived from ``y ~ x`` for every usable point."""
    usable = usable_points(read_points(spark, tables_dir))
    framed = RFormula(formula=FORMULA).fit(usable).transform(usable)
    return framed.select("label", to_array("features").alias("features"))


def formula_regression(spark: SparkSession, tables_dir: str, refit: bool = False) -> DataFrame:
    """Intercept, slope and rows used of the least-squares line ``y ~ x``.

    The pipeline is fitted and saved once per tables folder and run; ``refit``
    fits it again and overwrites the saved one.
    """
    points, model = _fit(spark, tables_dir, refit)
    fitted = model.stages[-1]
    return points.agg(
        F.lit(float(fitted.intercept)).alias("intercept"),
        F.lit(float(fitted.coefficients[0])).alias("slope"),
        F.count(F.lit(1)).alias("rows"),
    )


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error (over the row count) and R² of the fitted line.

    One aggregation over the residuals; the total sum of squares comes from
    the population variance, which Spark accumulates in a numerically stable
    way across tasks.
    """
    points, model = _fit(spark, tables_dir)
    residual = F.col("label") - F.col("prediction")
    stats = model.transform(points).agg(
        F.avg(residual * residual).alias("_mse"),
        F.sum(residual * residual).alias("_sse"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"),
    )
    return stats.select(F.sqrt("_mse").alias("rmse"), (1 - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"))


def regression_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable point with the fitted line's prediction."""
    points, model = _fit(spark, tables_dir)
    return model.transform(points).select("x", "label", "prediction")


def vector_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients on ready feature vectors; predictions are stored.

    Every input row gets a prediction, written as Parquet to the run folder;
    the returned table has one row per term: the intercept, then ``f0``...
    """
    rows = read_table(spark, tables_dir, VECTOR_POINTS).select(
        "label", array_to_vector("features").alias("features")
    )
    model = lsq.fit_vectors(rows)
    predicted = model.transform(rows).select("label", to_array("features").alias("features"), "prediction")
    write_run_parquet(predicted, job_path(spark, "vector_regression"), new_run_id())
    terms = [("intercept", float(model.intercept))]
    terms += [(f"f{i}", float(c)) for i, c in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(terms, "term string, coefficient double")
