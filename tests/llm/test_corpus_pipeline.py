"""The corpus pipeline on documents with known faults."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_fault_is_removed_and_clean_documents_stay(spark, scratch):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
    prose = lambda: "\n".join(" ".join(word() for _ in range(20)) for _ in range(6))
    clean = {i: prose() for i in range(10)}
    item = " ".join(word() for _ in range(40))
    footer = "all of our offers end on the last day of the month"
    faulty = {20: clean[1], 21: f"{prose()}\n{item}", 22: "too short", 23: None, 24: "spam " * 100, 25: f"{prose()}\n{footer}", 26: f"{prose()}\n{footer}"}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in {**clean, **faulty}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {row.doc_id: row for row in docs.collect()}
    assert {i: left[i].text for i in clean} == clean
    assert footer in left[25].text and footer not in left[26].text and left[26].n_chars == len(left[26].text)
    assert not {21, 22, 23, 24} & set(left)

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {row.doc_id for row in packed} == set(left)
