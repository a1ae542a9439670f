"""Feature, forest and regression jobs: SQL where exact, laws and quality floors otherwise."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tabulon.functions.vectors import pick_sparse, select_slots, slot_names, with_slot_names
from tabulon.operators.evaluation import auc_by_group, roc_auc
from tabulon.plans import measurements, regression, training
from tabulon.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows

EXACT = [
    (measurements.measure_training_rows, measurements.MEASURE_TRAINING_ROWS_SQL),
    (measurements.positive_label_rows, measurements.POSITIVE_LABEL_ROWS_SQL),
    (measurements.category_index, measurements.CATEGORY_INDEX_SQL),
    (measurements.one_hot_encode, measurements.ONE_HOT_ENCODE_SQL),
    (measurements.assemble_features, measurements.ASSEMBLE_FEATURES_SQL),
    (training.segment_label_counts, training.SEGMENT_LABEL_COUNTS_SQL),
    (training.select_slots_dense, training.SELECT_SLOTS_DENSE_SQL),
    (training.select_slots_sparse, training.SELECT_SLOTS_SPARSE_SQL),
    (training.slot_names, training.SLOT_NAMES_SQL),
    (regression.tsv_declared_read, regression.TSV_DECLARED_READ_SQL),
    (regression.formula_features, regression.FORMULA_FEATURES_SQL),
]

VECTOR_SCHEMA = StructType([StructField("v", VectorUDT(), True)])

FITTED = [
    (regression.formula_regression, regression.FORMULA_REGRESSION_SQL),
    (regression.regression_metrics, regression.REGRESSION_METRICS_SQL),
    (regression.regression_predictions, regression.REGRESSION_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("job,sql", FITTED, ids=[j.__name__ for j, _ in FITTED])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fits_match_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql, rel=1e-6)


def test_describe_model(spark, small_dir):
    assert_same_rows(measurements.describe_model(spark, small_dir), small_dir, measurements.DESCRIBE_MODEL_SQL)


def test_vector_regression_matches_lstsq(spark, small_dir):
    got = {r.term: r.coefficient for r in regression.vector_regression(spark, small_dir).collect()}
    _, rows = duck_rows(small_dir, "SELECT label, features FROM vector_points")
    x = np.array([[1.0, *f] for _, f in rows])
    y = np.array([label for label, _ in rows])
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    assert list(got) == ["intercept", "f0", "f1", "f2"]
    for term, want in zip(got, coef):
        assert got[term] == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_sparse_picks_and_errors(spark):
    df = spark.createDataFrame(
        [(6, [1, 3], [10.0, 30.0]), (6, None, None), (6, [], [])], "size int, indices array<int>, values array<double>"
    )
    got = [r.p for r in df.select(pick_sparse("size", "indices", "values", [3, 0, 1, 1]).alias("p")).collect()]
    assert got == [[30.0, 0.0, 10.0, 10.0], None, [0.0, 0.0, 0.0, 0.0]]
    with pytest.raises(Exception):
        df.select(pick_sparse("size", "indices", "values", [6]).alias("p")).collect()


def test_vector_selection_keeps_sparsity(spark):
    df = spark.createDataFrame(
        [(Vectors.sparse(6, {1: 10.0, 3: 30.0}),), (Vectors.dense([1, 2, 3, 4, 5, 6]),), (None,)], VECTOR_SCHEMA
    )
    out = [r.o for r in select_slots(df, "v", [3, 0, 1], "o").collect()]
    assert out[0].toArray().tolist() == [30.0, 0.0, 10.0] and type(out[0]).__name__ == "SparseVector"
    assert out[1].toArray().tolist() == [4.0, 1.0, 2.0]
    assert out[2] is None
    repeated = [r.o for r in select_slots(df, "v", [5, 1, 1], "o").collect()]
    assert repeated[0].toArray().tolist() == [0.0, 10.0, 10.0]
    with pytest.raises(Exception):
        select_slots(df, "v", [1, 9], "o").collect()


def test_vector_selection_uses_declared_width(spark):
    df = spark.createDataFrame([(Vectors.sparse(6, {1: 10.0, 3: 30.0}),)], VECTOR_SCHEMA)
    named = with_slot_names(df, "v", [(i, f"s{i}", "numeric") for i in range(6)])
    assert [r.o.toArray().tolist() for r in select_slots(named, "v", [3, 1], "o").collect()] == [[30.0, 10.0]]
    with pytest.raises(ValueError):
        select_slots(named, "v", [6], "o")


def test_slot_names_follow_index_not_position(spark):
    df = spark.createDataFrame([(Vectors.dense([0.0, 1.0, 2.0]),)], VECTOR_SCHEMA)
    named = with_slot_names(df, "v", [(2, "amount", "numeric"), (0, "region_a", "nominal"), (1, "flag", "binary")])
    assert slot_names(named, "v") == [(0, "region_a", "nominal"), (1, "flag", "binary"), (2, "amount", "numeric")]


def _auc(df, score, label):
    return roc_auc(df.select(F.col(score).alias("score"), F.col(label).alias("target"))).collect()[0].auc


def test_forest_train_score_laws_and_quality(spark, mid_dir):
    scored = training.forest_train_score(spark, mid_dir, show=False)
    rows = scored.collect()
    _, n = duck_rows(mid_dir, "SELECT count(*) FROM training_rows WHERE segment = 'train'")
    assert len(rows) == n[0][0]
    for r in rows:
        assert r.raw_prediction_sum == pytest.approx(40.0, abs=1e-9)
        assert r.probability_sum == pytest.approx(1.0, abs=1e-9)
        assert r.prediction == (1.0 if r.probability[1] > r.probability[0] else 0.0)
    with_p1 = scored.withColumn("p1", F.col("probability")[1])
    assert _auc(with_p1, "p1", "default_flag") >= 0.75
    again = training.forest_train_score(spark, mid_dir, run_id="repeat", show=False)
    assert sorted(again.select("mapping_id", "probability").collect()) == sorted(
        scored.select("mapping_id", "probability").collect()
    )


def test_saved_forest_scores_other_segments(spark, mid_dir):
    saved = training.forest_score_saved(spark, mid_dir)
    segments = {r.segment for r in saved.select("segment").distinct().collect()}
    assert "train" not in segments and "oot" in segments
    assert _auc(saved.where("segment = 'oot'"), "probability_1", "default_flag") >= 0.72
    sums = training.forest_score_sums(spark, mid_dir).collect()
    assert [r.mapping_id for r in sums] == sorted(r.mapping_id for r in sums)
    assert all(r.raw_prediction_sum == pytest.approx(40.0) for r in sums)


def test_importance_report(spark, mid_dir):
    report = {r.feature_name: r.feature_importance for r in training.forest_importance_report(spark, mid_dir, 2).collect()}
    assert len(report) == 16 and sum(report.values()) == pytest.approx(1.0, abs=1e-9)
    planted = ["late_pay_cnt_6m", "tenure_months", "is_prepaid", "arpu_trend", "region_south"]
    assert sum(report[name] for name in planted) > 0.5
    with pytest.raises(ValueError):
        training.forest_importance_report(spark, mid_dir, 0)


def test_reduce_to_important_slots(spark, small_dir):
    rows = training.reduce_to_important_slots(spark, small_dir, m=4).collect()
    names = rows[0].names
    assert len(names) == 4 and all(r.names == names for r in rows)
    slots = {r.name: r.slot for r in read_table(spark, small_dir, "feature_slots").collect()}
    source = {r.mapping_id: r.selected for r in read_table(spark, small_dir, "training_rows").collect()}
    for r in rows[:50]:
        assert r.picked == [source[r.mapping_id][slots[n]] for n in names]


def test_cross_validated_forest(spark, mid_dir):
    metrics = measurements.cv_fold_metrics(spark, mid_dir).collect()
    assert len(metrics) == 1
    m = metrics[0]
    assert (m.num_trees, m.subset_strategy, m.impurity, m.max_bins, m.max_depth) == (20, "auto", "gini", 32, 7)
    assert m.avg_auc >= 0.8
    tuned = measurements.forest_cv_tuning(spark, mid_dir).collect()
    _, n = duck_rows(mid_dir, f"SELECT count(*) FROM ({measurements.POSITIVE_LABEL_ROWS_SQL})")
    assert len(tuned) == n[0][0]
    assert all(r.raw_prediction_sum == pytest.approx(20.0) and r.probability_sum == pytest.approx(1.0) for r in tuned)


def test_encoding_edge_cases(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    from tabulon.ml.measurements import category_index, indexer, one_hot

    rows = spark.createDataFrame([(1, "b"), (2, "a"), (3, "NA"), (4, "NA")], "id long, st22_f545 string")
    index = {r.category: (r.rows, r.code_index) for r in category_index(rows).collect()}
    assert index == {"NA": (2, 0.0), "a": (1, 1.0), "b": (1, 2.0)}
    model = Pipeline(stages=[indexer(), one_hot()]).fit(rows)
    encoded = model.transform(rows).select("id", vector_to_array("encoded").alias("e"))
    got = {r.id: r.e for r in encoded.collect()}
    assert got == {1: [0.0, 0.0], 2: [0.0, 1.0], 3: [1.0, 0.0], 4: [1.0, 0.0]}
    unseen = spark.createDataFrame([(5, "zz"), (6, None), (7, "a")], "id long, st22_f545 string")
    assert [r.id for r in model.transform(unseen).collect()] == [7]


def test_tsv_cells(spark):
    from tabulon.sources.files import parse_delimited

    # made-up lines covering each kind of bad cell
    lines = ["1.0\t2.0\t3.0", "", "   ", "1.0\tNA\t5", "1.0\t0,5\t4.0\r", "1.0\t2.5", "1\t-2.\t.5\t9", "1e5\t2\t3"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in parse_delimited(df, "dummy double, x double, y double").collect()]
    assert got == [
        (1.0, 2.0, 3.0),
        (None, None, None),
        (1.0, None, 5.0),
        (1.0, None, 4.0),
        (1.0, 2.5, None),
        (1.0, -2.0, 0.5),
        (None, 2.0, 3.0),
    ]


def test_auc_by_group_matches_pairs(spark):
    rows = [("a", 0.1, False), ("a", 0.4, True), ("a", 0.4, False), ("a", 0.9, True), ("b", 0.5, True), (None, 0.2, False), (None, 0.3, True)]
    got = auc_by_group(spark.createDataFrame(rows, "g string, s double, y boolean"), ["g"], "s", "y").collect()
    assert {r.g: (r.rows, r.positives, r.auc) for r in got} == {"a": (4, 2, 0.875), "b": (1, 1, None), None: (2, 1, 1.0)}


def test_reduced_forest_keeps_up_with_the_full_one(spark, small_dir):
    report = {(r.model, r.segment): r for r in training.forest_reduced_check(spark, small_dir).collect()}
    segments = {r.segment for r in read_table(spark, small_dir, "training_rows").select("segment").distinct().collect()}
    assert {segment for _, segment in report} == segments
    assert {r.slots for (model, _), r in report.items() if model == "reduced"} == {8}
    for segment in ("test", "oot"):
        full, reduced = report["full", segment], report["reduced", segment]
        assert (full.rows, full.positives) == (reduced.rows, reduced.positives)
        if full.positives >= 300:
            assert min(full.auc, reduced.auc) >= 0.72 and reduced.auc >= full.auc - 0.03


def test_reduced_forest_checks_the_number_of_slots(spark, small_dir):
    with pytest.raises(ValueError):
        training.forest_reduced_check(spark, small_dir, m=17)
