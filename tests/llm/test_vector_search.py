"""Vector search against computing every distance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import vector_search

COLUMNS = "vec_id long, embedding array<float>, rank int, score string"


def plain_nearest(ids, vectors, query, k):
    away = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
    order = [i for i in np.lexsort((ids, away)) if i != query][:k]
    return [(int(ids[i]), away[i]) for i in order]


def table(spark, vectors):
    rows = [(i, vector.tolist(), 1, "x") for i, vector in enumerate(vectors)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


def by_query(result):
    found = {}
    for row in result.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    return found


@pytest.mark.parametrize("relax", [1.0, vector_search.RELAX])
def test_random_and_clustered_vectors(spark, relax):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 64))
    close = centres[rng.integers(5, size=1000)] + rng.normal(size=(1000, 64)) * 0.05
    vectors = np.concatenate([rng.normal(size=(2000, 64)), close, np.repeat(close[:2], 200, 0)]).astype(np.float32)
    ids = np.arange(len(vectors))
    found = by_query(vector_search.nearest_vectors(table(spark, vectors), F.col("vec_id") % 20 == 0, relax=relax, shard_rows=400))
    assert set(found) == set(range(0, len(vectors), 20))
    hits = 0
    for query, near in found.items():
        truth = plain_nearest(ids, vectors.astype(float), query, 10)
        assert [rank for rank, _, _ in near] == list(range(1, 11))
        if relax == 1:
            assert [name for _, name, _ in near] == [name for name, _ in truth]
            assert np.allclose([score for *_, score in near], [away for _, away in truth], rtol=1e-12, atol=0)
        hits += len({name for _, name, _ in near} & {name for name, _ in truth})
    assert hits >= 0.95 * 10 * len(found)


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 0.0], 1, "a"),
        (1, None, 1, "a"),
        (2, [0.0, 0.0], 1, "a"),
        (3, [float("nan"), 1.0], 1, "a"),
        (4, [float("inf"), 1.0], 1, "a"),
        (5, [None, 1.0], 1, "a"),
        (6, [3.0, 0.0], 1, "a"),
        (7, [1.0, 0.0], 1, "a"),
        (7, [1.0, 0.0], 1, "a"),
        (8, [1.0, 2.0, 3.0], 1, "a"),
        (9, [1.0, 2.0, 4.0], 1, "a"),
        (10, [], 1, "a"),
        (None, [1.0, 0.0], 1, "a"),
    ]
    found = by_query(vector_search.nearest_vectors(spark.createDataFrame(rows, COLUMNS), F.lit(True)))
    assert found == {0: [(1, 7, 0.0), (2, 6, 2.0)], 7: [(1, 0, 0.0), (2, 6, 2.0)], 6: [(1, 0, 2.0), (2, 7, 2.0)], 8: [(1, 9, 1.0)], 9: [(1, 8, 1.0)]}


def test_no_vectors(spark):
    assert vector_search.nearest_vectors(spark.createDataFrame([], COLUMNS), F.lit(True)).count() == 0
