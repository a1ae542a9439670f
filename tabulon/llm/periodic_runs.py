"""Periodic runs: stretches of a text where the same few words come again and again.

Scraped and generated texts often get stuck in a loop.  A run is a stretch of
consecutive words in which words one period apart are equal, at least two periods and
``LEAST_WORDS`` words long, that can't be made longer on either side.

Every text is cut into overlapping tiles, one set for each range of periods: the
longer the period, the longer the tile, so a text costs about the same for every
octave of periods.  Tiles are solved on their own.  A run of period p holds, together
with the word p further on, one of the boundaries set at every octave's step; the
Z-functions there (how far the text from the boundary on equals the text from p words
later on, forwards and backwards) give its ends within the tile.  These fragments are
shuffled by text and period, and those that overlap by a period or more are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.tables import map_texts, record_batch, stored

#: Words of the shortest run.
LEAST_WORDS = 12
#: Words of the smallest tiles, a power of two; these look for periods below a quarter of it.
TILE_WORDS = 4096
FACTOR = 0x9E3779B97F4A7C15


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for equal words."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))


def may_repeat(numbers: np.ndarray) -> bool:
    """Whether half the shortest run's words occur twice in a row anywhere; every text with a run does so."""
    size = LEAST_WORDS // 2
    count = len(numbers) - size + 1
    if count < 2:
        return False
    grams = np.zeros(count, np.uint64)
    for i in range(size):
        grams = grams * np.uint64(FACTOR) + numbers[i : i + count].astype(np.uint64)
    grams.sort()
    return bool((grams[1:] == grams[:-1]).any())


def tiles_of(words: int, tile_words: int = TILE_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """Tiles for a text of so many words: first word, end, least period, and the period that is too long.

    Neighbours share twice the longest period, so one of them holds two periods of every run.
    """
    least, most = 1, tile_words // 4
    while 2 * least <= words:
        for first in range(0, max(1, words - 2 * most), 2 * most):
            yield first, min(words, first + 4 * most), least, most
        least, most = most, 2 * most


def ranks_of(numbers: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words: a number for the words that start at each place, as long as any are equal."""
    ranks, size = [np.unique(numbers, return_inverse=True)[1]], 1
    while 2 * size <= len(numbers):
        pairs = ranks[-1][:-size] * len(numbers) + ranks[-1][size:]
        distinct, pairs = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            break
        ranks.append(pairs)
        size *= 2
    return ranks


def equal_ahead(ranks: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Values of the Z-functions: how many words from ``one`` on equal those from ``other``, a later place, on."""
    length = np.zeros(len(one), np.int64)
    for k in reversed(range(len(ranks))):
        rank = ranks[k]
        at = other + length
        same = (at < len(rank)) & (rank[np.minimum(one + length, len(rank) - 1)] == rank[np.minimum(at, len(rank) - 1)])
        length += same.astype(np.int64) << k
    return length


def equal_behind(ranks: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words before ``one`` equal those before ``other``, a later place."""
    length = np.zeros(len(one), np.int64)
    for k in reversed(range(len(ranks))):
        rank = ranks[k]
        at = one - length - (1 << k)
        same = (at >= 0) & (rank[np.maximum(at, 0)] == rank[np.clip(other - length - (1 << k), 0, len(rank) - 1)])
        length += same.astype(np.int64) << k
    return length


def fragments_in(numbers: np.ndarray, least: int, most: int) -> np.ndarray:
    """Rows of start, end and period: runs within a tile with a period from ``least`` to below ``most``."""
    n, places, periods = len(numbers), [], []
    octave = least
    while octave < most and 2 * octave <= n:
        at = np.arange(0, n, octave)[:, None]
        period = np.arange(octave, min(2 * octave, n))[None, :]
        there = at + period
        row, column = np.nonzero((there < n) & (numbers[at] == numbers[np.minimum(there, n - 1)]))
        places.append(at[row, 0])
        periods.append(period[0, column])
        octave *= 2
    if not sum(map(len, places)):
        return np.empty((0, 3), np.int64)
    place, period, ranks = np.concatenate(places), np.concatenate(periods), ranks_of(numbers)
    start = place - equal_behind(ranks, place, place + period)
    end = place + period + equal_ahead(ranks, place, place + period)
    long = end - start >= np.maximum(2 * period, LEAST_WORDS)
    found = np.unique(np.stack([start[long], end[long], period[long]], 1), axis=0)
    first = np.ones(len(found), bool)  # of one stretch's periods, the shortest comes first
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    return found[first]


def looping_texts(docs: DataFrame) -> DataFrame:
    """A stored row for each row of ``docs``, with a ``row`` number of its own.

    ``kept_sha256`` is the hash of the words joined by one space.  ``words`` has these
    words only where a run is possible, so later steps leave all other texts alone.
    """

    def measure(text: str) -> tuple[str, str | None]:
        words = text.encode().split()
        joined = b" ".join(words)
        loops = may_repeat(word_numbers(words))
        return hashlib.sha256(joined).hexdigest(), joined.decode() if loops else None

    texts = map_texts(docs, measure, "kept_sha256 string, words string")
    return stored(texts.withColumn("row", F.monotonically_increasing_id()), "looping_texts")


def fragments(texts: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Fragments of runs by ``row``, from tiles that are dealt out to all tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"row": pa.int64(), "first": pa.int64(), "least": pa.int64(), "most": pa.int64(), "numbers": pa.binary()}
        for batch in batches:
            for row, words in zip(*batch.columns):
                numbers = word_numbers(words.as_py().encode().split(b" ")).astype("<i4")
                for first, end, least, most in tiles_of(len(numbers), tile_words):
                    yield record_batch([(row.as_py(), first, least, most, numbers[first:end].tobytes())], **kinds)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, first, least, most, numbers in zip(*batch.columns):
                tile = np.frombuffer(numbers.as_py(), "<i4").astype(np.int64)
                found = fragments_in(tile, least.as_py(), most.as_py())
                if len(found):
                    columns = np.full(len(found), row.as_py()), *(found[:, :2] + first.as_py()).T, found[:, 2]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["row", "start", "end", "period"])

    looping = texts.where("words IS NOT NULL").select("row", "words")
    tiles = looping.mapInArrow(cut, "row long, first long, least long, most long, numbers binary")
    return tiles.repartition("row", "first", "least").mapInArrow(solve, "row long, start long, end long, period long")


def stitched(parts: DataFrame) -> DataFrame:
    """Whole runs: fragments of one period joined where they overlap by it, each with its smallest period."""
    before = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached - F.col("period") >= F.col("start"), 0).otherwise(1)
    runs = parts.withColumn("begins", begins).withColumn("number", F.sum("begins").over(before))
    whole = runs.groupBy("row", "period", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    smallest = whole.groupBy("row", "start", "end").agg(F.min("period").alias("period"))
    return smallest.select("row", "start", (F.col("end") - F.col("start")).alias("length"), "period")


def without_loops(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """``words`` without those that a run (start, length, period) holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def collapse_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """The periodic runs of each document, and what is left without their repeats.

    One row per row of ``docs``: ``doc_id``; ``runs``, an array of ``start`` (word
    number from 0), ``length`` and ``period`` in this order, all counted in words;
    ``kept``, the words left, joined by single spaces, where there are runs, else null;
    ``kept_sha256``, the hash of the words left, runs or not.  A word goes if a run holds
    it after its first period.  Words are parted by ASCII white space.  Null texts
    have no words.  Rows that share a ``doc_id`` or have none are judged on their
    own, other columns aren't read, and an empty table gives no rows.
    """
    texts = looping_texts(docs.select("doc_id", "text"))
    run = F.struct("start", "period", "length")
    runs = stitched(fragments(texts, tile_words)).groupBy("row").agg(F.sort_array(F.collect_list(run)).alias("runs"))
    runs = runs.withColumn("runs", F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for words, found in zip(batch.column("words"), batch.column("runs")):
                found = [(run["start"], run["length"], run["period"]) for run in found.as_py()]
                kept.append(" ".join(without_loops(words.as_py().split(" "), found)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("runs"), pa.array(kept, pa.string())], ["row", "runs", "kept"])

    kind = "array<struct<start: bigint, length: bigint, period: bigint>>"
    looped = texts.where("words IS NOT NULL").select("row", "words").join(runs, "row")
    kept = looped.select("row", "words", F.col("runs").cast(kind)).mapInArrow(drop, f"row long, runs {kind}, kept string")
    return texts.select("row", "doc_id", "kept_sha256").join(kept, "row", "left").select(
        "doc_id",
        F.coalesce("runs", F.array().cast(kind)).alias("runs"),
        "kept",
        F.coalesce(F.sha2("kept", 256), "kept_sha256").alias("kept_sha256"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and hashes of all runs and of the words left.

    The longest run (of equally long ones the first, then the one with the shorter
    period) has four nulls where there is none; ``exponent_milli`` tells how many
    thousandths of its period it lasts.
    """
    longest = F.element_at(
        F.sort_array(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("n")))), 1
    )
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    runs = collapse_runs(docs).withColumn("longest", F.when(F.size("runs") > 0, longest))
    return runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        F.col("longest.n").alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("1000 * longest.n div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.col("kept_sha256").alias("collapsed_sha256"),
    )
