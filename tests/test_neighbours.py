"""Similar vectors against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest

from tabulon.operators import neighbours

COLUMNS = "vec_id long, embedding array<float>, label int"


def by_id(result):
    found = {}
    for row in result.orderBy("vec_id", "rank").collect():
        found.setdefault(row.vec_id, []).append((row.rank, row.other_id, row.similarity))
    return found


@pytest.mark.parametrize("recall", [1.0, 0.95])
def test_random_and_clustered_vectors(spark, recall):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 24))
    close = centres[rng.integers(8, size=900)] + rng.normal(size=(900, 24)) * 0.1
    vectors = np.concatenate([rng.normal(size=(300, 24)), close, close[:1].repeat(300, 0)]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], COLUMNS).repartition(3)
    found = by_id(neighbours.nearest_vectors(table, recall=recall, cell_rows=150))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    scores = unit @ unit.T
    np.fill_diagonal(scores, -2)
    assert set(found) == set(range(len(vectors)))
    hits = 0
    for i, near in found.items():
        last = np.sort(scores[i])[-10]
        assert [rank for rank, *_ in near] == list(range(1, 11)) and len({other for _, other, _ in near} - {i}) == 10
        assert np.allclose([scores[i, other] for _, other, _ in near], [s for *_, s in near], atol=1e-12)
        hits += sum(s >= last - 1e-12 for *_, s in near)
    assert hits >= (1 if recall == 1 else 0.93) * 10 * len(found)
    copies = [i for i in range(len(vectors)) if (vectors[i] == close[0].astype(np.float32)).all()]
    assert [other for _, other, _ in found[copies[5]]] == [i for i in copies if i != copies[5]][:10]


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0], 0), (2, [5.0, 0.0], 0), (3, [0.0, 1e-30], 0), (4, None, 0), (5, [], 0), (6, [0.0, 0.0], 0),
        (7, [float("nan"), 1.0], 0), (8, [None, 1.0], 0), (9, [float("inf"), 1.0], 0), (10, [1.0, 1.0, 1.0], 0),
    ]
    found = by_id(neighbours.nearest_vectors(spark.createDataFrame(rows, COLUMNS)))
    assert found == {1: [(1, 2, 1.0), (2, 3, 0.0)], 2: [(1, 1, 1.0), (2, 3, 0.0)], 3: [(1, 1, 0.0), (2, 2, 0.0)]}
    assert neighbours.nearest_vectors(spark.createDataFrame([], COLUMNS)).count() == 0
