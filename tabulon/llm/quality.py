"""Quality rules applied as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules changes the
time but never the outcome.  Each task runs every rule on its first documents,
notes what a rule costs and how many documents it rejects, and from then on
applies the rules in falling order of rejections per second, stopping at the
first that rejects.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Mapping
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabulon.llm.tables import filter_texts, map_texts
from tabulon.sources.tables import read_table

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents on which each task measures the rules.
MEASURED = 100


class TextFacts:
    """Counts over one text, each computed when first asked for.  Words are parted by ASCII white space."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside three-word windows that occur at least twice."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        found = Counter(windows)
        covered = np.zeros(len(self.words), bool)
        again = np.fromiter((found[w] > 1 for w in windows), bool, len(windows))
        for i in range(3):
            covered[i : i + len(windows)] |= again
        return int(covered.sum())


def mostly_upper_case(facts: TextFacts) -> bool:
    upper = sum(map(str.isupper, facts.text))
    return upper > 0.3 * facts.word_chars


def few_words_with_letters(facts: TextFacts) -> bool:
    return sum(any(map(str.isalpha, word)) for word in facts.text.split()) < 0.7 * len(facts.words)


Rule = Callable[[TextFacts], bool]

#: Each rule tells whether it rejects a text.
BASE_RULES: dict[str, Rule] = {
    "few words": lambda facts: len(facts.words) < MIN_WORDS,
    "repeated words": lambda facts: 100 * facts.repeated_words > MAX_REPEATED_PERCENT * len(facts.words),
}
FURTHER_RULES: dict[str, Rule] = {
    "symbols": lambda facts: facts.symbols > 0.1 * len(facts.words),
    "short or long words": lambda facts: not 3 * len(facts.words) <= facts.word_chars <= 12 * len(facts.words),
    "repeated lines": lambda facts: facts.repeated_lines > 0.4 * len(facts.lines),
    "words without letters": few_words_with_letters,
    "upper case": mostly_upper_case,
}


class Cascade:
    """Applies rules until one rejects, in an order learnt from the first texts."""

    def __init__(self, rules: Mapping[str, Rule], measured: int = MEASURED):
        self.rules = list(rules.values())
        self.left = measured
        self.seconds = [1e-9] * len(self.rules)
        self.rejected = [0] * len(self.rules)

    def _measure(self, text: str) -> bool:
        verdicts = []
        for i, rule in enumerate(self.rules):
            began = time.perf_counter()
            verdicts.append(rule(TextFacts(text)))
            self.seconds[i] += time.perf_counter() - began
            self.rejected[i] += verdicts[-1]
        self.left -= 1
        if not self.left:
            order = sorted(range(len(self.rules)), key=lambda i: -(self.rejected[i] + 0.01) / self.seconds[i])
            self.rules = [self.rules[i] for i in order]
        return not any(verdicts)

    def keeps(self, facts: TextFacts) -> bool:
        if self.left:
            return self._measure(facts.text)
        return not any(rule(facts) for rule in self.rules)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that no quality rule rejects, with all their columns.

    Null and empty texts have too few words and go.  Repeated rows are judged alike.
    """

    def make_test() -> Callable[[str], bool]:
        cascade = Cascade(BASE_RULES | FURTHER_RULES)
        return lambda text: cascade.keeps(TextFacts(text))

    return filter_texts(docs, make_test)


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few or mostly
    repeated words) and ``kept``.  The further rules judge only what passes the
    base rules.  A null text counts as empty.  Further columns are not looked at.
    """
    cascade = Cascade(FURTHER_RULES)

    def report(text: str) -> tuple:
        facts = TextFacts(text)
        failed = any(rule(facts) for rule in BASE_RULES.values())
        counts = len(facts.words), facts.word_chars, facts.symbols, facts.repeated_lines, facts.repeated_words
        return *counts, failed, not failed and cascade.keeps(facts)

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_texts(docs, report, f"{counts}, base_failed boolean, kept boolean")


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return quality_report(read_table(spark, tables_dir, "documents"))
