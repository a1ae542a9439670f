"""Quality counts against plain loops; verdicts on made-up good and poor texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tabulon.llm import quality
from tabulon.llm.quality import BASE_RULES, FURTHER_RULES, Cascade, TextFacts

rng = random.Random(1)
GOOD = " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(200))


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed


def test_counts_of_odd_documents(odd_documents):
    rows = quality.quality_report(odd_documents).collect()
    key = lambda row: (row[0] is None, row[0])
    expected = sorted(((d.doc_id, *plain_counts(d.text or "")) for d in odd_documents.collect()), key=key)
    assert sorted((tuple(row[:7]) for row in rows), key=key) == expected
    assert not any(row.kept and row.base_failed for row in rows)


def test_poor_texts_go_and_good_ones_stay(spark):
    poor = [GOOD.upper(), GOOD.replace(" ", " | "), GOOD.replace(" ", "%% "), "\n".join([GOOD[:300]] * 2 + ["one two"] * 9), GOOD[:60], "spam " * 99]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate([GOOD, *poor])], "id int, text string")
    assert [row.id for row in quality.keep_good_documents(docs).collect()] == [0]


def test_order_of_rules_never_changes_the_verdict():
    rules = BASE_RULES | FURTHER_RULES
    texts = [GOOD, GOOD.upper(), GOOD[:60], "spam " * 99, GOOD.replace(" ", " | ")] * 8
    cascade = Cascade(rules, measured=10)
    for text in texts:
        assert cascade.keeps(TextFacts(text)) == (not any(rule(TextFacts(text)) for rule in rules.values()))


def test_rules_that_reject_more_for_their_cost_come_first():
    cascade = Cascade({"never": lambda facts: False, "always": lambda facts: True}, measured=5)
    first = cascade.rules[1]
    for _ in range(5):
        cascade.keeps(TextFacts("x"))
    assert cascade.rules[0] is first


def test_no_documents(no_documents):
    assert quality.quality_report(no_documents).count() == 0
    assert quality.keep_good_documents(no_documents).columns == no_documents.columns
