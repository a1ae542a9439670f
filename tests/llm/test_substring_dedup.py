"""Repeated passages against comparing every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tabulon.llm import substring_dedup as sd


def plain_kept(docs: list[tuple]) -> list[tuple]:
    words = [(doc, (text or "").encode().split()) for doc, text in docs]
    size, starts = sd.WINDOW_WORDS, Counter()
    for doc, text in words:
        if doc is not None:
            starts.update(tuple(text[i : i + size]) for i in range(len(text) - size + 1))
    result = []
    for doc, text in words:
        covered = set()
        for i in range(len(text) - size + 1 if doc is not None else 0):
            if starts[tuple(text[i : i + size])] > 1:
                covered.update(range(i, i + size))
        kept = b" ".join(w for i, w in enumerate(text) if i not in covered).decode()
        result.append((doc, len(text), len(covered), kept))
    return sorted(result, key=lambda row: (row[0] is None, row))


def found(docs) -> list[tuple]:
    return sorted(map(tuple, sd.remove_repeated_passages(docs).collect()), key=lambda row: (row[0] is None, row))


def test_cover_has_every_difference():
    assert {(a - b) % sd.PERIOD for a in sd.COVER for b in sd.COVER} == set(range(sd.PERIOD))


@pytest.mark.parametrize("seed", range(3))
def test_against_every_window(spark, seed):
    rng = random.Random(seed)
    new = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passages = [new(n) for n in (34, 35, 36, 50, 90)]
    docs = []
    for doc in range(60):
        text = new(rng.randrange(40))
        for _ in range(rng.randrange(4)):
            text += rng.choice(passages) + new(rng.randrange(3))
        docs.append((doc, " ".join(text)))
    docs += [(100 + i, docs[i][1]) for i in range(5)] + [(200, " ".join(["same"] * 80))]
    assert found(spark.createDataFrame(docs, "doc_id long, text string").repartition(7)) == plain_kept(docs)


def test_odd_documents(odd_documents, no_documents):
    assert found(odd_documents) == plain_kept([(d.doc_id, d.text) for d in odd_documents.collect()])
    assert found(no_documents) == []
