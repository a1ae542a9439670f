"""Packed sequences hold every piece once, without gaps, and are few."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tabulon.llm import packing


def check_packed(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_of_odd_documents(odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = packing.pack_documents(odd_documents, path, capacity=100).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for document in odd_documents.collect():
        ids = tokenizer.encode(document.text or "", add_special_tokens=False).ids + [packing.END_ID]
        for piece, start in enumerate(range(0, len(ids), 100)):
            part = np.array(ids[start : start + 100], "<u4")
            expected.append((document.doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted((tuple(row[:5]) for row in rows), key=order) == sorted(expected, key=order)
    assert check_packed(rows, 100) - -(-sum(e[3] for e in expected) // 100) <= 1


def test_no_documents(no_documents, tokenizer_dir):
    assert packing.pack_documents(no_documents, os.path.join(tokenizer_dir, "word_bpe_49k.json")).count() == 0


def triplets(n: int, seed: int) -> np.ndarray:
    """Lengths that fill ``n`` sequences of 1000 exactly, three in each."""
    rng = np.random.default_rng(seed)
    first = rng.integers(380, 490, n)
    second = rng.integers(251, (1000 - first) // 2 + 1)
    return np.concatenate([first, second, 1000 - first - second])


def test_evolution_beats_best_fit_where_it_falls_short():
    lengths = triplets(40, 1)
    first = np.full(len(lengths), -1)
    packing.best_fit(first, np.argsort(-lengths).tolist(), lengths.tolist(), {}, 1000)
    population = [first]
    for seed in range(30):
        population = packing.evolve(lengths, population, 1000, seed)
    best = population[0]
    assert np.bincount(best, lengths).max() <= 1000
    assert packing.fitness(best, lengths, 1000) > packing.fitness(first, lengths, 1000)


def test_crossover_keeps_every_piece_once():
    lengths, rng = triplets(20, 2), np.random.default_rng(3)
    parents = packing.evolve(lengths, [], 1000, 1)
    for _ in range(50):
        child = packing.cross(parents[0], parents[-1], lengths, 1000, rng)
        assert child.min() == 0 and len(child) == len(lengths)
        assert np.bincount(child, lengths).max() <= 1000


def test_islands_share_their_best_packing(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 60)
    pieces = [(i, int(n), "x") for i, n in enumerate(triplets(60, 4))]
    pieces = spark.createDataFrame(pieces, "piece long, length long, uid string")
    rows = packing.pack_pieces(pieces, 1000).collect()
    assert sorted(row.piece for row in rows) == list(range(180)) and {row.uid for row in rows} == {"x"}
    assert check_packed(rows, 1000) <= 66
