"""A points table for credit default that a lender can read and explain."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.evaluation import roc_auc
from tabulon.operators.ranking import global_rank
from tabulon.sources.storage import run_path
from tabulon.sources.tables import read_table

SLOTS, BINS = 16, 5
TABLE_SCHEMA = "slot int, feature string, bin int, upper double, rows long, defaults long, woe double, points double"


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows of all segments that have a number for every feature."""
    rows = read_table(spark, tables_dir, "training_rows").select("mapping_id", "segment", "default_flag", "selected")
    return rows.where((F.size("selected") == SLOTS) & F.forall("selected", lambda x: x.isNotNull() & ~F.isnan(x)))


def bin_cuts(rows: DataFrame, count: int) -> list[list[float]]:
    """For each feature the values that end its bins: fifths of the ``count`` rows, without repeats and the greatest value."""
    values = rows.select(F.posexplode("selected").alias("slot", "value"))
    ranked = global_rank(values, [F.col("slot"), F.col("value")], "rank").withColumn("place", F.col("rank") - F.col("slot") * count)
    places = [-(-count * i // BINS) for i in range(1, BINS)]
    found = ranked.where(F.col("place").isin([*places, count])).select("slot", "place", "value").collect()
    at = {(row.slot, row.place): row.value for row in found}
    return [sorted({at[slot, place] for place in places} - {at[slot, count]}) for slot in range(SLOTS)]


def bins_of(cuts: list[list[float]]) -> Column:
    """An array with the bin of each feature, from 1; a cut belongs to the bin it ends."""
    above = lambda slot: sum((F.when(F.col("selected")[slot] > cut, 1).otherwise(0) for cut in cuts[slot]), F.lit(1))
    return F.array(*(above(slot) for slot in range(SLOTS)))


def _looked_up(table: list[list[float]]) -> Column:
    """An array with each feature's entry in ``table`` for its bin."""
    return F.array(*(F.array(*map(F.lit, row))[F.col("bins")[slot] - 1] for slot, row in enumerate(table)))


def default_scorecard(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """Points for every bin of every feature; a row's score is the sum of its bins' points, more being riskier.

    Bins hold about a fifth of the rows of segment ``train``.  ``woe`` compares a bin's odds
    of default with the overall odds.  Each feature's points are its ``woe`` times a weight
    from a logistic regression, never below zero, so more defaults never mean fewer points.
    The table is stored under the run folder; with ``show`` the areas under the ROC curve
    on segments ``test`` and ``oot`` are stored beside it and shown.
    """
    folder = run_path(spark, "default_scorecard")
    complete = complete_rows(spark, tables_dir)
    train = complete.where("segment = 'train'")
    count, defaults = train.agg(F.count("*"), F.sum(F.when(F.col("default_flag") == 1, 1).otherwise(0))).first()
    if not count:
        return spark.createDataFrame([], TABLE_SCHEMA)
    cuts = bin_cuts(train, count)
    binned = train.select("default_flag", bins_of(cuts).alias("bins"))
    counts = binned.select("default_flag", F.posexplode("bins").alias("slot", "bin")).groupBy("slot", "bin")
    counts = counts.agg(F.count("*").alias("rows"), F.sum(F.when(F.col("default_flag") == 1, 1).otherwise(0)).alias("defaults")).collect()
    held = {(row.slot, row.bin): (row.rows, row.defaults) for row in counts}
    odds = lambda n, d: math.log((d + 0.5) / (defaults + 0.5)) - math.log((n - d + 0.5) / (count - defaults + 0.5))
    woe = [[odds(*held[slot, i + 1]) for i in range(len(cuts[slot]) + 1)] for slot in range(SLOTS)]
    weights = [0.0] * SLOTS
    if 0 < defaults < count:
        features = binned.select(F.col("default_flag").cast("double").alias("label"), array_to_vector(_looked_up(woe)).alias("features"))
        model = LogisticRegression(regParam=1e-4, lowerBoundsOnCoefficients=DenseMatrix(1, SLOTS, [0.0] * SLOTS))
        weights = model.fit(features).coefficients.toArray().tolist()
    points = [[weight * w for w in row] for weight, row in zip(weights, woe)]
    names = {row.slot: row.name for row in read_table(spark, tables_dir, "feature_slots").select("slot", "name").collect()}
    table = [
        (slot, names.get(slot), i + 1, cuts[slot][i] if i < len(cuts[slot]) else None, *held[slot, i + 1], woe[slot][i], points[slot][i])
        for slot in range(SLOTS)
        for i in range(len(cuts[slot]) + 1)
    ]
    spark.createDataFrame(table, TABLE_SCHEMA).write.parquet(f"{folder}/points")
    if show:
        score = F.aggregate(_looked_up(points), F.lit(0.0), lambda total, x: total + x).alias("score")
        for segment in ("test", "oot"):
            rows = complete.where(F.col("segment") == segment).withColumn("bins", bins_of(cuts))
            roc_auc(rows.select(score, F.col("default_flag").alias("target"))).write.parquet(f"{folder}/areas/segment={segment}")
        spark.read.parquet(f"{folder}/areas").show()
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{folder}/points")
