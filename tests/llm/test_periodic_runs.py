"""Periodic runs against trying every period at every word."""

from __future__ import annotations

import hashlib
import random

from tabulon.llm import periodic_runs


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)  # the shortest period comes first
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_kept(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def looping_words(rng, size, letters):
    words = rng.choices(letters, k=size)
    for _ in range(rng.randrange(4)):
        at, period = rng.randrange(size), rng.randrange(1, max(2, size // 3))
        for i in range(at + period, min(size, at + rng.randrange(2, 5) * period + rng.randrange(3))):
            words[i] = words[i - period]
    return words


def test_random_texts_in_small_tiles(spark):
    rng = random.Random(3)
    texts = [looping_words(rng, rng.randrange(1, 400), "ab" if i % 3 else "abcdefghij") for i in range(120)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    for tile_words in (32, periodic_runs.TILE_WORDS):
        rows = periodic_runs.collapse_runs(docs, tile_words).collect()
        assert len(rows) == len(texts)
        for row in rows:
            words = texts[row.doc_id]
            runs = plain_runs(words)
            assert [tuple(run) for run in row.runs] == runs
            kept = plain_kept(words, runs)
            assert row.kept == (kept if runs else None)
            assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_report_names_the_longest_run(spark):
    text = " one\ttwo " * 7 + "three " + "a b c d " * 4 + "e"
    docs = spark.createDataFrame([(1, text), (2, "no loop here"), (3, None)], "doc_id long, text string")
    rows = {row.doc_id: row for row in periodic_runs.run_report(docs).collect()}
    one = rows[1]
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 15, 16, 4, 4000)
    assert one.runs_sha256 == hashlib.sha256(b"0,14,2\n15,16,4\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"one two three a b c d e").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[2])[1:7] == (0, None, None, None, None, nothing)
    assert rows[3].collapsed_sha256 == nothing


def test_odd_documents(odd_documents):
    rows = periodic_runs.collapse_runs(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    long = next(row for row in rows if row.doc_id == 6)
    assert [tuple(run) for run in long.runs] == [(0, 30_000, 1)] and long.kept == "long tail"
    assert sum(row.doc_id == 7 for row in rows) == 2 and sum(row.doc_id is None for row in rows) == 1


def test_no_documents(no_documents):
    assert periodic_runs.run_report(no_documents).count() == 0
