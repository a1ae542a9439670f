"""Shards are near their share, and rows move only where weights changed."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from tabulon.llm import sharding as sh


def placed(spark, tree, n=20_000):
    rows = sh.with_shard(spark.range(n), "id", tree, "shard").collect()
    return {row.id: row.shard for row in rows}


def test_rows_follow_weights(spark):
    tree = [[[1, 3], [2]], [[0, 4]]]
    counts = Counter(placed(spark, tree).values())
    assert 3 not in counts
    for shard, weight in ((0, 1), (1, 3), (2, 2), (4, 4)):
        assert abs(counts[shard] / 20_000 - weight / 10) < 0.015


def test_moves_stay_in_subtrees_that_became_heavier(spark):
    before, after = placed(spark, [[[1, 1], [1, 1]], [[1, 1]]]), placed(spark, [[[1, 1], [1, 2]], [[1, 1]]])
    moved = {(before[key], after[key]) for key in before if before[key] != after[key]}
    assert moved and all(new in (2, 3) if old < 4 else new < 4 for old, new in moved)


def test_a_new_shard_takes_rows_only_into_itself(spark):
    for shards in (1, 8, 11, 40):
        tree = sh.even_tree(shards)
        assert sum(len(rack) for region in tree for rack in region) == shards
        before, after = placed(spark, tree), placed(spark, sh.with_new_shard(tree))
        moved = [after[key] for key in before if before[key] != after[key]]
        assert set(moved) == {shards} and abs(len(moved) / 20_000 - 1 / (shards + 1)) < 0.02


def test_odd_documents(odd_documents, no_documents, monkeypatch):
    monkeypatch.setattr(sh, "SLOT_ROWS", 3)
    rows = sh.assign_shards(odd_documents, sh.even_tree(3), sh.even_tree(4)).collect()
    data = lambda text: (text or "").encode()
    expected = Counter((d.doc_id, len(data(d.text)) + sh.RECORD_BYTES, zlib.crc32(data(d.text))) for d in odd_documents.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == expected
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.grown_shard for r in sh.assign_shards(odd_documents, sh.even_tree(3)).collect()} == {None}
    assert sh.assign_shards(no_documents, sh.even_tree(3)).count() == 0
