"""Model scores turned into rates of positive outcomes, learned from earlier dates."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources.storage import run_path
from tabulon.sources.tables import read_table

#: Outcomes before this day are learned from; scores from it on get a rate.
FIRST_DAY = "2024-03-01"


def with_rates(learning: DataFrame, scored: DataFrame) -> DataFrame:
    """``scored`` with ``rate``: the rising function of ``score`` that fits ``target`` in ``learning`` best.

    The fit (isotonic regression) has the least squared error of all functions that never
    fall.  Rows with one score are first summed up, which changes nothing in it, and
    neighbouring scores are pooled within tasks, so few points reach the driver.  Between
    learned scores the rate follows a straight line; it stays the same beyond them.  A row
    without a usable score has no rate, and no row has one if there is nothing to learn.
    """
    usable = "score IS NOT NULL AND NOT isnan(score)"
    points = learning.where(f"target IS NOT NULL AND {usable}").groupBy("score").agg(
        F.avg("target").alias("target"), F.count("*").cast("double").alias("rows")
    )
    if points.isEmpty():
        return scored.withColumn("rate", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="target", weightCol="rows", predictionCol="rate").fit(points)
    rated = model.setFeaturesCol("_score").transform(scored.withColumn("_score", F.expr(f"if({usable}, score, 0D)")))
    return rated.withColumn("rate", F.expr(f"if({usable}, rate, NULL)")).drop("_score")


def calibration_errors(rated: DataFrame) -> DataFrame:
    """Mean squared difference of ``score`` and of ``rate`` from the outcome, where all three are known."""
    known = rated.where("target IS NOT NULL AND rate IS NOT NULL")
    error = lambda name: F.avg(F.pow(F.col(name) - F.col("target"), 2)).alias(f"{name}_error")
    return known.agg(F.count("*").alias("rows"), error("score"), error("rate"))


def calibrated_scores(spark: SparkSession, tables_dir: str, first_day: str = FIRST_DAY, show: bool = True) -> DataFrame:
    """Scored subscribers from ``first_day`` on, with the rate of positives that earlier days show for their score.

    With ``show`` the errors of score and rate are stored under the run folder of
    ``calibration_errors`` and shown.
    """
    rows = read_table(spark, tables_dir, "scored_population").select("msisdn_hash", "request_date", "score", "target")
    day = F.lit(first_day).cast("date")
    rated = with_rates(rows.where(F.col("request_date") < day), rows.where(F.col("request_date") >= day))
    if show:
        path = run_path(spark, "calibration_errors")
        calibration_errors(rated).write.parquet(path)
        spark.read.parquet(path).show()
    return rated
