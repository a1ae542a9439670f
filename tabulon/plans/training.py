"""Credit-default model jobs over ``training_rows`` and ``feature_slots``.

``training_rows`` holds one labelled 16-slot feature array per subscriber row
(``segment`` says train, test or oot); ``feature_slots`` names the slots.  The
jobs count labels, pick slots, name slots, train and save a forest, score
with the saved forest, and average feature importances over several fits.
Models and scores are written under the run folder of the session's shared
folder; by default the run is named after the tables folder, so the scoring
jobs reuse the forest trained on the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.vectors import pick_dense, pick_sparse, slot_names as read_slot_names, to_array, with_slot_names
from tabulon.ml import forest as rf
from tabulon.operators.evaluation import auc_by_group
from tabulon.sources.files import write_run_parquet
from tabulon.sources.storage import job_path, list_subfolders, new_run_id, path_exists, tables_run_id
from tabulon.sources.tables import read_table

TRAINING_ROWS = "training_rows"
FEATURE_SLOTS = "feature_slots"
SPARSE_ROWS = "sparse_rows"
TRAIN_SEGMENT = "train"
DENSE_PICKS = (13, 4, 0, 12, 4)
SPARSE_PICKS = (3, 97, 41, 41, 0, 66)

SEGMENT_LABEL_COUNTS_SQL = """
SELECT segment, count(*) AS rows, count(*) FILTER (WHERE default_flag = 1) AS positives,
       CAST(count(*) FILTER (WHERE default_flag = 1) AS DOUBLE) / count(*) AS rate
FROM training_rows
GROUP BY segment
"""

SELECT_SLOTS_DENSE_SQL = (
    "SELECT mapping_id, CAST([" + ", ".join(f"selected[{p + 1}]" for p in DENSE_PICKS) + "] AS DOUBLE[]) AS picked "
    "FROM training_rows"
)

SELECT_SLOTS_SPARSE_SQL = (
    "SELECT row_id, CASE WHEN indices IS NULL OR \"values\" IS NULL THEN NULL ELSE CAST(["
    + ", ".join(f"coalesce(\"values\"[list_position(indices, {p})], 0.0)" for p in SPARSE_PICKS)
    + "] AS DOUBLE[]) END AS picked FROM sparse_rows"
)

SLOT_NAMES_SQL = "SELECT slot, name, attr_group FROM feature_slots"


def slot_table(spark: SparkSession, tables_dir: str) -> list[tuple[int, str, str]]:
    """The slot names, one entry per vector slot (a fixed-width table)."""
    return [(r.slot, r.name, r.attr_group) for r in read_table(spark, tables_dir, FEATURE_SLOTS).collect()]


def training_frame(spark: SparkSession, tables_dir: str, named: bool = False) -> DataFrame:
    """Training rows with ``label`` and a ``features`` vector.

    With ``named`` the vector carries the slot names and attribute groups as
    column metadata.  Models are trained without it: a slot marked nominal
    would otherwise be read as a categorical feature.
    """
    rows = read_table(spark, tables_dir, TRAINING_ROWS)
    framed = rows.select(
        "mapping_id",
        "msisdn_hash",
        "segment",
        "default_flag",
        F.col("default_flag").cast("double").alias("label"),
        array_to_vector("selected").alias("features"),
    )
    return with_slot_names(framed, "features", slot_table(spark, tables_dir)) if named else framed


def _train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = training_frame(spark, tables_dir).where(F.col("segment") == TRAIN_SEGMENT)
    return rf.stable_layout(train, "mapping_id")


def segment_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positive labels and positive rate per segment (exact segment text)."""
    rows = read_table(spark, tables_dir, TRAINING_ROWS)
    counts = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("default_flag") == 1, 1)).alias("positives")
    )
    return counts.withColumn("rate", F.col("positives") / F.col("rows"))


def select_slots_dense(spark: SparkSession, tables_dir: str, picks: Sequence[int] = DENSE_PICKS) -> DataFrame:
    """Chosen slots, in the given order, of every training vector."""
    rows = read_table(spark, tables_dir, TRAINING_ROWS)
    return rows.select("mapping_id", pick_dense("selected", picks).alias("picked"))


def select_slots_sparse(spark: SparkSession, tables_dir: str, picks: Sequence[int] = SPARSE_PICKS) -> DataFrame:
    """Chosen slots, in the given order, of every sparse vector (null stays null)."""
    rows = read_table(spark, tables_dir, SPARSE_ROWS)
    return rows.select("row_id", pick_sparse("size", "indices", "values", picks).alias("picked"))


def slot_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slot of the training vector named from the vector's own metadata."""
    framed = training_frame(spark, tables_dir, named=True)
    names = read_slot_names(framed, "features")
    return spark.createDataFrame(names, "slot int, name string, attr_group string")


def forest_train_score(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, show: bool = True
) -> DataFrame:
    """Train the 40-tree forest on the train segment, save it, score the same rows.

    The model is saved under the run id (overwriting) and the scored rows are
    written as Parquet under the run id; the stored rows are returned.
    """
    run_id = run_id or tables_run_id(tables_dir)
    train = _train_rows(spark, tables_dir).cache()
    try:
        model = rf.fit_forest(train)
        rf.save_model(model, f"{job_path(spark, 'forest_model')}/{run_id}")
        scored = rf.scored_columns(model.transform(train), ["mapping_id", "msisdn_hash", "default_flag"])
        path = write_run_parquet(scored, job_path(spark, "forest_scores"), run_id)
    finally:
        train.unpersist()
    stored = spark.read.parquet(path)
    if show:
        stored.orderBy("mapping_id").show(20, truncate=False)
    return stored


def _model_path(spark: SparkSession, run_id: str) -> str:
    return f"{job_path(spark, 'forest_model')}/{run_id}"


def forest_score_saved(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Score rows outside the train segment with the forest saved for the run."""
    run_id = run_id or tables_run_id(tables_dir)
    if not path_exists(spark, f"{_model_path(spark, run_id)}/metadata"):
        forest_train_score(spark, tables_dir, run_id, show=False)
    model = rf.load_forest(_model_path(spark, run_id))
    rows = training_frame(spark, tables_dir).where(F.col("segment") != TRAIN_SEGMENT)
    return model.transform(rows).select(
        "mapping_id",
        "segment",
        "default_flag",
        to_array("probability")[1].alias("probability_1"),
        "prediction",
    )


def forest_score_sums(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Per scored training row: vote sum, probability sum and prediction, by mapping_id."""
    run_id = run_id or tables_run_id(tables_dir)
    path = f"{job_path(spark, 'forest_scores')}/{run_id}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        forest_train_score(spark, tables_dir, run_id, show=False)
    scored = spark.read.parquet(path)
    return scored.select("mapping_id", "raw_prediction_sum", "probability_sum", "prediction").orderBy("mapping_id")


def _mean_importance(spark: SparkSession, tables_dir: str, iterations: int) -> DataFrame:
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    train = _train_rows(spark, tables_dir).cache()
    try:
        runs = rf.importance_runs(spark, train, iterations)
    finally:
        train.unpersist()
    return rf.mean_importances(runs)


def _report_folder(spark: SparkSession, tables_dir: str, iterations: int) -> str | None:
    """The newest stored importance report of these tables for ``iterations`` fits."""
    base = job_path(spark, "forest_importances")
    prefix, suffix = f"{tables_run_id(tables_dir)}-", f"-iterations-{iterations}"
    done = [
        name
        for name in list_subfolders(spark, base)
        if name.startswith(prefix) and name.endswith(suffix) and path_exists(spark, f"{base}/{name}/_SUCCESS")
    ]
    return f"{base}/{max(done)}" if done else None


def forest_importance_report(spark: SparkSession, tables_dir: str, iterations: int = 1) -> DataFrame:
    """Mean forest importance per named slot over ``iterations`` fits, stored as Parquet.

    Fit ``i`` uses seed ``42 + i``.  The report is written to a folder named by
    the tables, the time and the iteration count.
    """
    mean = _mean_importance(spark, tables_dir, iterations)
    names = read_table(spark, tables_dir, FEATURE_SLOTS).select("slot", F.col("name").alias("feature_name"))
    report = mean.join(names, "slot").select("feature_name", F.col("importance").alias("feature_importance"))
    run = f"{tables_run_id(tables_dir)}-{new_run_id()}-iterations-{iterations}"
    path = write_run_parquet(report, job_path(spark, "forest_importances"), run)
    return spark.read.parquet(path)


def important_slots(spark: SparkSession, tables_dir: str, m: int) -> list[tuple[int, str]]:
    """Slot and name of the ``m`` most important slots, most important first.

    Importances come from the newest single-fit importance report of these
    tables (made first if there is none).
    """
    path = _report_folder(spark, tables_dir, 1)
    report = spark.read.parquet(path) if path else forest_importance_report(spark, tables_dir, 1)
    slots = read_table(spark, tables_dir, FEATURE_SLOTS).select("slot", F.col("name").alias("feature_name"))
    ranked = report.join(slots, "feature_name").orderBy(F.col("feature_importance").desc(), F.col("slot").asc())
    return [(r.slot, r.feature_name) for r in ranked.limit(m).collect()]


def reduce_to_important_slots(spark: SparkSession, tables_dir: str, m: int = 8) -> DataFrame:
    """Each training vector cut to its ``m`` most important slots, most important first."""
    top = important_slots(spark, tables_dir, m)
    names = F.array(*[F.lit(name) for _, name in top]).cast("array<string>")
    rows = read_table(spark, tables_dir, TRAINING_ROWS)
    return rows.select("mapping_id", names.alias("names"), pick_dense("selected", [s for s, _ in top]).alias("picked"))


def forest_reduced_check(spark: SparkSession, tables_dir: str, m: int = 8, run_id: str | None = None) -> DataFrame:
    """The full forest against one that sees only the ``m`` most important slots, by segment.

    Both are trained on the train segment, where the slots are ranked too, and
    score every row.  The reduced model is saved under the run id (overwriting)
    with a first stage that picks its slots in order, so it takes whole vectors.
    ``auc`` is null for a segment with only one kind of label.
    """
    if not 1 <= m <= 16:
        raise ValueError("m must be between 1 and 16")
    run_id = run_id or tables_run_id(tables_dir)
    slots = [slot for slot, _ in important_slots(spark, tables_dir, m)]
    picker = VectorSlicer(inputCol="features", outputCol="picked", indices=slots)
    train = _train_rows(spark, tables_dir).cache()
    try:
        full = rf.fit_forest(train)
        reduced = PipelineModel([picker, rf.fit_forest(picker.transform(train), features="picked")])
    finally:
        train.unpersist()
    rf.save_model(reduced, f"{job_path(spark, 'forest_reduced_model')}/{run_id}")
    width = len(slot_table(spark, tables_dir))
    rows = training_frame(spark, tables_dir)
    scored = None
    for name, size, model in (("full", width, full), ("reduced", len(slots), reduced)):
        probability = to_array("probability")[1]
        part = model.transform(rows).select(F.lit(name).alias("model"), "segment", F.lit(size).alias("slots"), "default_flag", probability.alias("p"))
        scored = part if scored is None else scored.union(part)
    return auc_by_group(scored.withColumn("positive", F.col("default_flag") == 1), ["model", "segment", "slots"], "p", "positive")
