"""Repeated lines against comparing every pair of lines."""

from __future__ import annotations

import random

from tabulon.llm import line_dedup
from tabulon.sources.storage import job_path, list_subfolders


def edit_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def plain_repeats(docs) -> set:
    lines = sorted({(doc, n, tuple(line.encode().split())) for doc, text in docs if doc is not None and text for n, line in enumerate(text.split("\n"))})
    gone = set()
    for i, (doc, n, words) in enumerate(lines):
        if words:
            for _, _, other in lines[:i]:
                shorter = min(len(words), len(other))
                near = shorter >= 5 and edit_distance(words, other) <= max(1, shorter // 10)
                if other == words or near:
                    gone.add((doc, n))
    return gone


def test_against_every_pair(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    lines = [[rng.choice(words) for _ in range(rng.choice((1, 3, 5, 9, 10, 11, 12, 14)))] for _ in range(25)]
    docs = []
    for doc in range(40):
        text = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(lines))
            change, at = rng.random(), rng.randrange(len(line))
            if change < 0.3:
                line[at] = rng.choice(words)
            elif change < 0.45:
                del line[at]
            elif change < 0.6:
                line.insert(at, rng.choice(words))
            text.append(rng.choice((" ", "  ", "\t")).join(line))
        docs.append((doc, "\n".join(text)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = line_dedup.repeated_lines(table).collect()
    assert {(r.doc_id, r.line) for r in found} == plain_repeats(docs)
    assert len(found) == len({(r.doc_id, r.line) for r in found})
    text = dict(docs)
    for r in found:
        one, other = (text[d].split("\n")[n].split() for d, n in ((r.doc_id, r.line), (r.first_doc_id, r.first_line)))
        assert (r.first_doc_id, r.first_line) < (r.doc_id, r.line) and edit_distance(one, other) <= r.edits


def test_longer_lines_may_have_more_edits(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    lines = [[rng.choice(words) for _ in range(n)] for n in (5, 7, 19, 20, 21, 29, 30, 44, 60, 101)]
    docs = []
    for doc in range(150):
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, len(line) // 12 + 1)):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
        docs.append((doc, " ".join(line)))
    found = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line) for r in found} == plain_repeats(docs)
    text = dict(docs)
    assert all(edit_distance(text[r.doc_id].split(), text[r.first_doc_id].split()) == r.edits for r in found)
    assert max(r.edits for r in found) > 5


def test_short_lines_repeat_and_blank_lines_stay(spark):
    text = "All rights reserved.\n\nEnd\n \nAll  rights reserved.\nAll rights deserved."
    docs = spark.createDataFrame([(1, text), (2, "End\n\nNew")], "doc_id long, text string")
    found = line_dedup.repeated_lines(docs).select("doc_id", "line", "edits", "first_doc_id", "first_line").collect()
    assert sorted(map(tuple, found)) == [(1, 4, 0, 1, 0), (2, 0, 0, 1, 2)]
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}[2] == "\nNew"


def test_odd_documents_keep_rows_and_columns(odd_documents):
    shorter = line_dedup.remove_repeated_lines(odd_documents)
    assert shorter.schema == odd_documents.schema
    gone = plain_repeats([(d.doc_id, d.text) for d in odd_documents.collect()])
    assert gone
    key = lambda pair: (pair[0] is None, pair[0] or 0, pair[1] or "")
    expected = [
        (d.doc_id, d.text and "\n".join(line for n, line in enumerate(d.text.split("\n")) if (d.doc_id, n) not in gone))
        for d in odd_documents.collect()
    ]
    assert sorted(((d.doc_id, d.text) for d in shorter.collect()), key=key) == sorted(expected, key=key)


def test_no_documents(no_documents):
    assert line_dedup.repeated_lines(no_documents).count() == 0
    assert line_dedup.remove_repeated_lines(no_documents).count() == 0


def test_keys_of_all_lines_go_when_used(spark):
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "one two three four six")], "doc_id long, text string")
    found = line_dedup.repeated_lines(docs)
    assert list_subfolders(spark, job_path(spark, "line_keys")) == []
    assert [(r.doc_id, r.edits) for r in found.collect()] == [(2, 1)]
