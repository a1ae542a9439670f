"""Benchmark items in documents, exact and edited, against plain edit distance."""

from __future__ import annotations

import random

import pytest

from tabulon.llm import decontamination as dc

rng = random.Random(2)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(3000)]
ITEMS = [" ".join(rng.choices(WORDS, k=30)) for _ in range(5)]


def least_distance(item: str, text: str) -> int:
    """Edits between the item and the part of the text that it fits best."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(text, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return min(row)


def test_bit_parallel_distance():
    for _ in range(500):
        item = "".join(rng.choices("abc", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 120)))
        assert dc.Pattern(item, 0).distance(text) == least_distance(item, text)


def filler(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def edited(text: str, edits: int) -> str:
    chars = list(text)
    for at in rng.sample(range(len(chars)), edits):
        chars[at] = "z"
    return "".join(chars)


@pytest.fixture(scope="module")
def benchmark_table(spark):
    rows = [*enumerate(ITEMS), (9, None), (10, "short item"), (None, ITEMS[0]), (11, "")]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_exact_and_edited_copies(spark, benchmark_table, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_CHARS", 400)  # several passes
    texts = {
        1: f"{filler(50)} {ITEMS[0]} {filler(50)}",
        2: f"{filler(5)} {ITEMS[1].upper().replace(' ', ',  ')}",
        3: ITEMS[2][:60],
        4: filler(300),
        5: f"{edited(ITEMS[3], int(len(ITEMS[3]) * dc.EDIT_SHARE))} {ITEMS[4]}",
        6: f"{filler(9)} {edited(ITEMS[3], len(ITEMS[3]) // 4)}",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in dc.benchmark_matches(docs, benchmark_table).collect()}
    expected = {}
    for doc, text in texts.items():
        for item, passage in enumerate(ITEMS):
            edits = least_distance(dc.normal(passage), dc.normal(text))
            if edits <= int(len(dc.normal(passage)) * dc.EDIT_SHARE):
                expected[doc, item] = edits
    assert found == expected and {doc for doc, _ in found} == {1, 2, 5}
    assert {r.doc_id for r in dc.remove_contaminated(docs, benchmark_table).collect()} == {3, 4, 6}


def test_short_items_match_unchanged_whole_words(spark):
    items = [(1, "Who wrote Faust?"), (2, "日本の首都はどこですか"), (3, "?!")]
    texts = ["Quiz: who wrote  FAUST", "who wrote faustus", "次の問題日本の首都はどこですか答え", "who wrote fausd", "?!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = dc.benchmark_matches(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0), (2, 2, 0)]
    assert {r.doc_id for r in dc.remove_contaminated(docs, benchmark).collect()} == {1, 3, 4}


def test_odd_documents(odd_documents, no_documents, benchmark_table):
    assert dc.benchmark_matches(odd_documents, benchmark_table).count() == 0
    assert dc.remove_contaminated(odd_documents, benchmark_table).count() == odd_documents.count()
    assert dc.benchmark_matches(no_documents, benchmark_table).count() == 0
    assert dc.benchmark_matches(odd_documents, benchmark_table.where("item_id > 99")).count() == 0
