"""Property tests: slot picks agree across layouts; upserts are order-free and idempotent."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulon.functions.columns import SALES_SCHEMA
from tabulon.functions.vectors import pick_dense, pick_sparse
from tabulon.sources.keyed import KeyedTable

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@st.composite
def sparse_vectors(draw):
    size = draw(st.integers(min_value=1, max_value=12))
    slots = sorted(draw(st.sets(st.integers(min_value=0, max_value=size - 1), max_size=size)))
    values = [draw(st.floats(min_value=-5, max_value=5, allow_nan=False)) for _ in slots]
    return size, slots, values


@SLOW
@given(vectors=st.lists(sparse_vectors(), min_size=1, max_size=6), data=st.data())
def test_sparse_and_dense_picks_agree(spark, vectors, data):
    width = min(size for size, _, _ in vectors)
    picks = data.draw(st.lists(st.integers(min_value=0, max_value=width - 1), max_size=5))
    rows = []
    for size, slots, values in vectors:
        dense = [0.0] * size
        for s, v in zip(slots, values):
            dense[s] = v
        rows.append((size, slots, values, dense))
    df = spark.createDataFrame(rows, "size int, indices array<int>, values array<double>, dense array<double>")
    out = df.select(
        pick_sparse("size", "indices", "values", picks).alias("s"), pick_dense("dense", picks).alias("d")
    ).collect()
    for r, (_, _, _, dense) in zip(out, rows):
        assert r.s == r.d == [dense[p] for p in picks]


KEYS = st.sampled_from(["100", "101", "101 ", "C102"])
CODES = st.sampled_from(["A1", "a1", "B2"])


@st.composite
def sales_rows(draw):
    # made-up sales lines drawn from a few keys, so keys collide often
    return (
        draw(KEYS),
        draw(CODES),
        draw(st.sampled_from(["X", "Y ", "Z  Z"])),
        draw(st.integers(min_value=-3, max_value=3)),
        draw(st.sampled_from([None, "2023-01-01 10:00:00", "1/2/2023 9:05"])),
        draw(st.sampled_from([0.0, 1.5, -2.0])),
        17.0,
        "X",
        draw(st.sampled_from(["f1", "f2", "f3"])),
    )


@SLOW
@given(batches=st.lists(st.lists(sales_rows(), min_size=1, max_size=8), min_size=1, max_size=3), data=st.data())
def test_upsert_order_free_and_idempotent(spark, batches, data):
    schema = SALES_SCHEMA + ", source_file string"
    frames = [spark.createDataFrame(b, schema) for b in batches]
    root = tempfile.mkdtemp(prefix="kt-")
    whole = KeyedTable(spark, os.path.join(root, "whole"), buckets=2)
    everything = frames[0]
    for f in frames[1:]:
        everything = everything.unionByName(f)
    whole.load(everything)
    expected = sorted(whole.read().collect())
    order = data.draw(st.permutations(range(len(frames))))
    step = KeyedTable(spark, os.path.join(root, "step"), buckets=2)
    for i in order:
        step.absorb(frames[i])
    step.absorb(frames[order[0]])
    assert sorted(step.read().collect()) == expected
    keys = {(r.invoice_no, r.stock_code) for r in expected}
    assert len(keys) == len(expected) and all(k[0] is not None for k in keys)
    assert whole.read().where(F.col("invoice_no").isNull()).count() == 0
