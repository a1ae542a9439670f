"""Near-duplicate groups against comparing every pair."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tabulon.llm import simhash
from tabulon.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    nodes, component = sorted(nodes), {}
    for node in nodes:
        if node not in component:
            stack = [node]
            while stack:
                at = stack.pop()
                if at not in component:
                    component[at] = node
                    stack += [other for other in nodes if other not in component and linked(at, other)]
    return component


def test_odd_documents(odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    value = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    assert len(rows) == odd_documents.count()
    for document in odd_documents.collect():
        assert value[document.doc_id] == plain_fingerprint(document.text or "")
    named = {doc: v for doc, v in value.items() if doc is not None}
    component = plain_components(named, lambda a, b: (named[a] ^ named[b]).bit_count() <= 2)
    assert {row.doc_id: row.component_id for row in rows if row.doc_id is not None} == component


def test_only_the_first_of_a_group_stays(odd_documents):
    kept = simhash.keep_first_of_groups(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [row.doc_id for row in kept.collect()]
    assert 8 not in ids and 4 not in ids and ids.count(7) == 2 and None in ids


def test_no_documents(no_documents):
    assert simhash.near_duplicates(no_documents).count() == 0


def test_links_in_ordinary_and_crowded_cells(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)}
    for value in list(values)[:20]:  # clusters of neighbours
        values |= {value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(15)}
    values = {simhash.signed(v) for v in values} | {0, -1}
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    near = lambda a, b: ((a ^ b) & 2**64 - 1).bit_count() <= 2
    expected = plain_components(values, near)
    for crowded in (1, 5, 1000):
        links = simhash.near_fingerprints(distinct, 2, crowded)
        assert all(near(a, b) for a, b in links.collect())
        found = {row.node: row.component for row in connected_components(links).collect()}
        assert {v: found.get(v, v) for v in values} == expected


def test_components_of_chains_hubs_and_nothing(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(400, 450)] + [(7, 7), (None, 1), (600, 601), (601, 600)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys([*range(400, 450), 500], 400), 600: 600, 601: 600}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_manhattan_distance_is_a_lower_bound(spark):
    rng = np.random.default_rng(1)
    rows = [(int(a), int(b)) for a, b in rng.integers(-(2**63), 2**63 - 1, (200, 2))]
    steps = F.bit_count(simhash.segment_counts(F.col("a")).bitwiseXOR(simhash.segment_counts(F.col("b"))))
    for a, b, found in spark.createDataFrame(rows, "a long, b long").select("a", "b", steps).collect():
        counts = [[(v >> s & 3).bit_count() for s in range(0, 64, 2)] for v in (a, b)]
        assert found == sum(abs(x - y) for x, y in zip(*counts)) <= ((a ^ b) & 2**64 - 1).bit_count()
