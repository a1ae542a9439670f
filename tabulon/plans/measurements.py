"""Pass/fail model jobs over ``measure_codes`` and ``measure_values``.

The two tables hold categorical and numeric measurements of manufactured
parts, keyed by part id.  The jobs join and fill them, index and one-hot
encode the code, assemble feature vectors, and cross-validate a forest over
the whole encode-and-classify pipeline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.ml import measurements as mm
from tabulon.ml import tuning
from tabulon.ml.forest import scored_columns, stable_layout
from tabulon.sources.storage import job_path, path_exists, tables_run_id
from tabulon.sources.tables import read_table

CODES = "measure_codes"
VALUES = "measure_values"

MEASURE_TRAINING_ROWS_SQL = """
SELECT c.id, CAST(v.response AS DOUBLE) AS label, coalesce(c.st22_f545, 'NA') AS st22_f545,
       coalesce(v.st0_f0, 0.0) AS st0_f0, coalesce(v.st0_f2, 0.0) AS st0_f2, coalesce(v.st0_f4, 0.0) AS st0_f4
FROM measure_codes c JOIN measure_values v ON c.id = v.id
"""

POSITIVE_LABEL_ROWS_SQL = f"SELECT * FROM ({MEASURE_TRAINING_ROWS_SQL}) WHERE label <> 0"

CATEGORY_INDEX_SQL = f"""
WITH c AS (SELECT st22_f545 AS category, count(*) AS rows FROM ({MEASURE_TRAINING_ROWS_SQL}) GROUP BY 1)
SELECT category, rows, CAST(row_number() OVER (ORDER BY rows DESC, category) - 1 AS DOUBLE) AS code_index FROM c
"""

_ENCODED_SQL = f"""
WITH r AS ({MEASURE_TRAINING_ROWS_SQL}),
idx AS ({CATEGORY_INDEX_SQL}),
n AS (SELECT count(*) AS c FROM idx)
SELECT r.id, r.label, i.code_index, r.st0_f0, r.st0_f2, r.st0_f4,
       list_transform(range(CAST(n.c - 1 AS BIGINT)),
                      lambda x: CASE WHEN x = i.code_index THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS encoded
FROM r JOIN idx i ON r.st22_f545 = i.category CROSS JOIN n
"""

ONE_HOT_ENCODE_SQL = f"SELECT id, code_index, encoded FROM ({_ENCODED_SQL})"

ASSEMBLE_FEATURES_SQL = f"""
SELECT id, label, list_concat(encoded, [st0_f0, st0_f2, st0_f4]) AS features FROM ({_ENCODED_SQL})
"""

DESCRIBE_MODEL_SQL = """
SELECT * FROM (VALUES ('num_trees', '20'), ('subset_strategy', 'auto'), ('impurity', 'gini'),
                      ('max_bins', '32'), ('max_depth', '7'), ('stages', 'index,one_hot,assemble,forest'))
AS t(setting, value)
"""


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mm.measurement_rows(read_table(spark, tables_dir, CODES), read_table(spark, tables_dir, VALUES))


def measure_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts in both tables with label and filled measurements."""
    return _rows(spark, tables_dir)


def positive_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled measurement rows of failed parts only."""
    return _rows(spark, tables_dir).where(F.col("label") != 0)


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement codes with row counts, numbered by falling frequency."""
    return mm.category_index(_rows(spark, tables_dir))


def _encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir)
    model = Pipeline(stages=mm.encoding_stages()).fit(rows)
    return model.transform(rows)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each part's code index and its one-hot encoding (last category dropped)."""
    return _encoded(spark, tables_dir).select("id", "code_index", vector_to_array("encoded").alias("encoded"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each part's feature vector: one-hot code, then three measurements."""
    return _encoded(spark, tables_dir).select("id", "label", vector_to_array("features").alias("features"))


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stable_layout(_rows(spark, tables_dir), "id")


def cross_validated(
    spark: SparkSession, tables_dir: str, folds: int = 4, seed: int = 42, refit: bool = False
) -> CrossValidatorModel:
    """The cross-validated encode-and-forest model for these tables, fitted once per run.

    The fitted model (best pipeline refit on all rows, plus each grid point's
    mean fold metric) is saved under the run folder; later calls load it, so
    the scores, the metrics and the description all come from one fit.
    ``refit`` fits again and overwrites it.
    """
    path = f"{job_path(spark, 'forest_cv')}/{tables_run_id(tables_dir)}-folds-{folds}-seed-{seed}"
    if not refit and path_exists(spark, f"{path}/metadata"):
        return CrossValidatorModel.load(path)
    rows = _training(spark, tables_dir).cache()
    try:
        model, _ = tuning.cross_validate(rows, folds=folds, seed=seed)
    finally:
        rows.unpersist()
    model.write().overwrite().save(path)
    return model


def forest_cv_tuning(
    spark: SparkSession, tables_dir: str, folds: int = 4, seed: int = 42, refit: bool = False
) -> DataFrame:
    """Cross-validate encode-and-forest, refit the best setting, score failed parts.

    Returns the scored rows whose label is not 0, with votes, probabilities,
    prediction and the class sums.
    """
    model = cross_validated(spark, tables_dir, folds, seed, refit)
    scored = model.bestModel.transform(_rows(spark, tables_dir)).where(F.col("label") != 0)
    return scored_columns(scored, ["id", "label"])


def cv_fold_metrics(spark: SparkSession, tables_dir: str, folds: int = 4, seed: int = 42) -> DataFrame:
    """Mean cross-validated ROC area of each grid setting."""
    model = cross_validated(spark, tables_dir, folds, seed)
    out = []
    for point, metric in zip(model.getEstimatorParamMaps(), model.avgMetrics):
        p = {param.name: value for param, value in point.items()}
        out.append(
            (
                int(p["numTrees"]),
                str(p["featureSubsetStrategy"]),
                str(p["impurity"]),
                int(p["maxBins"]),
                int(p["maxDepth"]),
                float(metric),
            )
        )
    schema = "num_trees int, subset_strategy string, impurity string, max_bins int, max_depth int, avg_auc double"
    return spark.createDataFrame(out, schema)


def describe_model(spark: SparkSession, tables_dir: str, folds: int = 4, seed: int = 42) -> DataFrame:
    """Stage kinds and the forest's five settings of the fitted measurement model."""
    model = cross_validated(spark, tables_dir, folds, seed)
    return spark.createDataFrame(tuning.describe_pipeline(model.bestModel), "setting string, value string")
