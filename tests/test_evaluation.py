"""Evaluation jobs against their SQL statements and against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabulon.operators import evaluation as ev
from tabulon.plans import evaluation as plans
from tests.conftest import assert_same_rows, duck_rows

EXACT = [
    (plans.scored_holdout_join, plans.SCORED_HOLDOUT_JOIN_SQL),
    (plans.holdout_prior_scores, plans.HOLDOUT_PRIOR_SCORES_SQL),
    (plans.precision_at_k, plans.PRECISION_AT_K_SQL),
    (plans.precision_at_k_curve, plans.PRECISION_AT_K_CURVE_SQL),
    (plans.precision_at_k_per_date, plans.PRECISION_AT_K_PER_DATE_SQL),
    (plans.score_auc, plans.SCORE_AUC_SQL),
    (plans.hard_prediction_auc, plans.HARD_PREDICTION_AUC_SQL),
    (plans.target_rate_by_date, plans.TARGET_RATE_BY_DATE_SQL),
    (plans.top_scores, plans.TOP_SCORES_SQL),
    (plans.holdout_coverage, plans.HOLDOUT_COVERAGE_SQL),
    (plans.score_lift_by_decile, plans.SCORE_LIFT_BY_DECILE_SQL),
    (plans.score_stability_by_date, plans.SCORE_STABILITY_BY_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_precision_uses_top_k_plan(spark, small_dir):
    plan = plans.precision_at_k(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan


def test_precision_edge_cases(spark):
    schema = "msisdn_hash string, request_date date, score double, target int"
    scored = spark.createDataFrame(
        [
            ("a", None, 0.9, 1),
            ("b", None, 0.8, None),
            ("c", None, 0.8, 0),
            ("d", None, None, 1),
            ("e", None, 0.5, 1),
        ],
        schema,
    ).withColumn("request_date", F.to_date(F.lit("2024-01-01")))
    holdout = scored.select("msisdn_hash", "request_date").union(
        scored.where("msisdn_hash = 'e'").select("msisdn_hash", "request_date")
    )
    joined = ev.scored_holdout_join(scored, holdout)
    # k=3 keeps a (1), b (null), c (0): one positive over two labelled rows
    assert ev.precision_at_k(joined, 3).collect()[0][0] == pytest.approx(0.5)
    # k beyond the row count keeps everything, e twice: 4 positives of 5 labelled
    assert ev.precision_at_k(joined, 100).collect()[0][0] == pytest.approx(0.8)
    empty = joined.where("false")
    assert ev.precision_at_k(empty, 5).collect() == [(None,)]
    curve = {r.k: r for r in ev.precision_at_k_curve(joined, [1, 2, 10]).collect()}
    assert (curve[1].kept, curve[1].positives, curve[1].precision) == (1, 1, 1.0)
    assert (curve[2].kept, curve[2].precision) == (2, 1.0)
    assert curve[10].kept == 6


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_roc_auc_brute_force(spark, buckets):
    rng = random.Random(7)
    rows = [(float(rng.randint(0, 30)) / 10, rng.randint(0, 1)) for _ in range(300)]
    rows += [(None, 1), (0.5, None)]
    df = spark.createDataFrame(rows, "score double, target int")
    got = ev.roc_auc(df, buckets=buckets).collect()[0]
    kept = [(s, y) for s, y in rows if s is not None and y is not None]
    assert got.auc == pytest.approx(_brute_auc(kept), rel=1e-12)
    assert got.positives == sum(1 for _, y in kept if y == 1)
    binned = ev.roc_auc_binned(df, num_bins=1000).collect()[0].auc
    assert binned == pytest.approx(got.auc, rel=0.01)


def test_roc_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "score double, target int")
    assert ev.roc_auc(df).collect()[0].auc is None
    assert ev.roc_auc_binned(df).collect()[0].auc is None


def test_binned_auc_close_to_exact(spark, mid_dir):
    exact = plans.score_auc(spark, mid_dir).collect()[0].auc
    binned = plans.score_auc_binned(spark, mid_dir).collect()[0].auc
    assert binned == pytest.approx(exact, rel=0.01)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_approx_precision_bound(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    k = 500
    row = plans.approx_precision_at_k(spark, tables_dir, k=k).collect()[0]
    _, n = duck_rows(tables_dir, f"WITH j AS ({plans._JOINED_SQL}) SELECT count(score) FROM j")
    n = n[0][0]
    assert abs(row.kept - min(k, n)) <= 0.01 * n
    _, exact = duck_rows(
        tables_dir,
        f"WITH j AS ({plans._JOINED_SQL}) SELECT count(*), "
        f"CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / NULLIF(count(target), 0) "
        f"FROM j WHERE score >= {row.threshold!r}",
    )
    assert exact[0][0] == row.kept
    assert row.precision == pytest.approx(exact[0][1], rel=1e-12)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_deciles_rank_bound(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = plans.score_deciles_approx(spark, tables_dir).orderBy("quantile").collect()
    assert [round(r.quantile, 1) for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    _, vals = duck_rows(tables_dir, "SELECT score FROM scored_population WHERE score IS NOT NULL ORDER BY score")
    scores = [v[0] for v in vals]
    n = len(scores)
    for r in got:
        target = -(-int(round(r.quantile * n * 1e6)) // 10**6)
        ranks = [i + 1 for i, s in enumerate(scores) if s == r.score]
        assert ranks, r
        assert min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_deciles_empty_input(spark):
    df = spark.createDataFrame([(None,)], "score double")
    rows = ev.approx_quantiles(df, "score", [0.1, 0.5]).collect()
    assert [(r.quantile, r.score) for r in rows] == [(0.1, None), (0.5, None)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_large_k_path_matches_in_memory_path(spark, request, folder):
    from tabulon.operators.ranking import score_order, top_k_ranked

    tables_dir = request.getfixturevalue(folder)
    joined = plans._joined(spark, tables_dir)
    for k in (1, 37, 100000):
        small = ev.precision_at_k(joined, k).collect()
        ranked = ev.precision_at_k(joined, k, in_memory_limit=0).collect()
        assert small == ranked, k
    curve = ev.precision_at_k_curve(joined, [5, 50, 500], in_memory_limit=0).orderBy("k").collect()
    assert curve == ev.precision_at_k_curve(joined, [5, 50, 500]).orderBy("k").collect()
    scored = spark.read.parquet(f"{tables_dir}/scored_population.parquet")
    a = top_k_ranked(scored, score_order(), 300).collect()
    b = top_k_ranked(scored, score_order(), 300, in_memory_limit=0).orderBy("rank").collect()
    assert a == b


@pytest.mark.parametrize("total", [1, 7, 10, 23, 100])
def test_ntile_of_rank_matches_sql_ntile(spark, total):
    from tabulon.operators.ranking import ntile_of_rank

    df = spark.range(1, total + 1).select(
        ntile_of_rank(F.col("id"), F.lit(total), 10).alias("g"),
        F.ntile(10).over(Window.orderBy("id")).alias("want"),
    )
    assert all(r.g == r.want for r in df.collect())


def test_global_rank_spreads_identical_rows(spark):
    from tabulon.operators.ranking import global_rank, score_order

    # a third of the rows are copies of one row
    copies = [("hot", None, 0.5, 1)] * 3000
    others = [(f"k{i}", None, i / 6000.0, i % 2) for i in range(6000)]
    df = spark.createDataFrame(copies + others, "msisdn_hash string, request_date date, score double, target int")
    # tiny data would otherwise be coalesced into one partition
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = global_rank(df.repartition(8), score_order())
        sizes = [r[1] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 3000
    ranks = sorted(r._rank for r in ranked.select("_rank").collect())
    assert ranks == list(range(1, 9001))


def test_roc_auc_with_nan_scores(spark):
    rows = [(float("nan"), 1), (float("nan"), 0), (0.9, 0), (0.1, 1), (0.5, 1), (0.5, 0), (float("inf"), 0)]
    df = spark.createDataFrame(rows, "score double, target int")

    def key(s):
        return (1, 0.0) if s != s else (0, s)

    pos = [key(s) for s, y in rows if y == 1]
    neg = [key(s) for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    for buckets in (1, 4):
        got = ev.roc_auc(df, buckets=buckets).collect()[0]
        assert got.auc == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)
