"""Documents that contain test items of a benchmark, exactly or with some edits.

An item may differ from its copy in a share of its characters.  Cut into one
piece more than the edits allowed, it keeps at least one piece unchanged in
every such copy.  All pieces are searched at once with an Aho-Corasick
automaton; around each hit, Myers' bit-parallel algorithm finds the true
edit distance of the whole item.  Short items have to stand in the text unchanged
and as whole words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.tables import filter_texts, map_texts
from tabulon.sources.tables import read_table

#: Edits allowed per character of an item.
EDIT_SHARE = 0.08
#: Shorter items say too little to tell an edited copy from chance, so they must be unchanged.
EDITED_CHARS = 50
#: Characters of items that one pass over the documents searches for.
BLOCK_CHARS = 1_000_000
WORD = re.compile(r"\w+")
#: Letters of scripts that put no spaces between words: Thai to Myanmar, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

Items = list[tuple[int, str]]


def normal(text: str) -> str:
    """Lower-cased words parted by single spaces: case, punctuation and layout don't count."""
    return " ".join(WORD.findall(text.lower()))


def whole_words(text: str, start: int, end: int) -> bool:
    """True if no word of the normal ``text`` is cut at ``start`` or ``end``."""
    return all(
        at in (0, len(text)) or " " in text[at - 1 : at + 1] or UNSPACED.search(text, at - 1, at + 1)
        for at in (start, end)
    )


class Pattern:
    """An item prepared for approximate search."""

    def __init__(self, text: str, edits: int):
        self.size, self.edits = len(text), edits
        self.places: dict[str, int] = defaultdict(int)
        for i, char in enumerate(text):
            self.places[char] |= 1 << i

    def distance(self, text: str) -> int:
        """The least edit distance between the item and any part of ``text``."""
        full, last = (1 << self.size) - 1, 1 << (self.size - 1)
        up, down = full, 0  # where the column of distances rises and falls
        score = best = self.size
        for char in text:
            same = self.places.get(char, 0)
            diagonal = (((same & up) + up) ^ up) | same | down
            rises = down | ~(diagonal | up) & full
            falls = up & diagonal
            if rises & last:
                score += 1
            elif falls & last:
                score -= 1
                best = min(best, score)
            rises, falls = rises << 1 & full, falls << 1 & full
            up = falls | ~(same | down | rises) & full
            down = rises & (same | down)
        return best


class ItemSearch:
    """Finds all items of a block in a text."""

    def __init__(self, items: Items, edit_share: float):
        import ahocorasick

        self.patterns, self.short = {}, set()
        pieces = defaultdict(list)
        for item, text in items:
            if len(text) < EDITED_CHARS:
                self.short.add(item)
                pieces[text].append((item, len(text)))
                continue
            edits = int(len(text) * edit_share)
            self.patterns[item] = Pattern(text, edits)
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((item, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Each item that the text contains, with its edit distance."""
        text = normal(text)
        starts, unchanged = defaultdict(set), set()
        for at, places in self.automaton.iter(text):
            for item, end in places:
                if item not in self.short:
                    starts[item].add(at + 1 - end)
                elif item not in unchanged and whole_words(text, at + 1 - end, at + 1):
                    unchanged.add(item)
                    yield item, 0
        for item, found in starts.items():
            pattern = self.patterns[item]
            reach = pattern.size + pattern.edits
            stretches: list[list[int]] = []  # hits close to each other are searched together
            for start in sorted(found):
                if stretches and start - pattern.edits <= stretches[-1][1]:
                    stretches[-1][1] = start + reach
                else:
                    stretches.append([max(0, start - pattern.edits), start + reach])
            edits = min(pattern.distance(text[begin:end]) for begin, end in stretches)
            if edits <= pattern.edits:
                yield item, edits


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items in normal form, in blocks of bounded size."""
    block, size = [], 0
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    for item, text in items.toLocalIterator():
        text = normal(text)
        if text:
            if block and size + len(text) > BLOCK_CHARS:
                yield block
                block, size = [], 0
            block.append((item, text))
            size += len(text)
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Every pair of a document and a test item that it contains: ``doc_id``, ``item_id``, ``edits``.

    ``benchmark`` (``item_id``, ``text``) is searched in blocks, each in one pass
    over the documents; nothing is shuffled, so common passages do no harm.
    Items shorter than ``EDITED_CHARS`` match only unchanged and as whole words; those
    that are null or have no word are not searched.  Null and
    empty texts match nothing; repeated rows match alike; further columns are
    not looked at.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, items array<long>, edits array<long>")
    for block in item_blocks(benchmark):
        search = _search_for(block, edit_share)

        def matches(text: str, search=search) -> tuple[list[int], list[int]]:
            pairs = list(search().find(text))
            return [item for item, _ in pairs], [edits for _, edits in pairs]

        found = found.union(map_texts(docs, matches, "items array<long>, edits array<long>").where("size(items) > 0"))
    pair = F.explode(F.arrays_zip("items", "edits")).alias("pair")
    item, edits = F.col("pair.items").alias("item_id"), F.col("pair.edits").alias("edits")
    return found.select("doc_id", pair).select("doc_id", item, edits)


def _search_for(items: Items, edit_share: float) -> Callable[[], ItemSearch]:
    """A function that makes the search on its first call in each task."""
    made: list[ItemSearch] = []

    def search() -> ItemSearch:
        if not made:
            made.append(ItemSearch(items, edit_share))
        return made[0]

    return search


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents, with all their columns, that contain no test item (see ``benchmark_matches``)."""
    for block in item_blocks(benchmark):
        search = _search_for(block, edit_share)
        docs = filter_texts(docs, lambda search=search: lambda text: next(search().find(text), None) is None)
    return docs


def benchmark_matches_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items that it contains."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
