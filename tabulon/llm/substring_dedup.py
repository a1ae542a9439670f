"""Removal of long word passages that occur more than once in a corpus.

Every word covered by a window of ``WINDOW_WORDS`` words that also starts
elsewhere is removed.  Hashing all windows of a corpus is not needed.  The places
of a text are taken modulo ``PERIOD``, and short anchors are hashed only at the
remainders in ``COVER``.  Any two remainders can be moved into the cover by the
same number of steps, fewer than the period, so two equal windows share an anchor
at the same distance from their start.  Only windows around anchors that occur
more than once are then compared in full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.tables import record_batch, stored
from tabulon.sources.tables import read_table

WINDOW_WORDS = 35
PERIOD = 21
COVER = (0, 1, 6, 8, 18)
FACTOR = 0x9E3779B97F4A7C15
PLACES = "doc_id long, hash long, place long"


def window_hashes(text: str, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; equal runs have equal hashes wherever they stand.

    The words' hashes times powers of FACTOR are summed up modulo 2**64, so each
    run is a difference of two sums, brought back to the same power.
    """
    words = text.encode().split()
    n = len(words)
    if n < size:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(n, FACTOR, np.uint64))
        back = np.cumprod(np.full(n - size + 1, pow(FACTOR, -1, 1 << 64), np.uint64))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n) * powers, out=sums[1:])
        return (sums[size:] - sums[:-size]) * back


def candidate_starts(anchors: np.ndarray, windows: int) -> np.ndarray:
    """Starts of the windows that hold one of the ``anchors`` fewer than ``PERIOD`` words after their start."""
    edges = np.zeros(windows + 1, np.int64)
    np.add.at(edges, np.clip(anchors - PERIOD + 1, 0, windows), 1)
    np.add.at(edges, np.minimum(anchors + 1, windows), -1)
    return np.flatnonzero(np.cumsum(edges[:-1]) > 0)


def _places(texts: DataFrame, choose: Callable[[str, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``hash`` and ``place`` of what ``choose`` picks from each text and its ``anchors``.

    A hash that one batch of texts holds several times is known to repeat.  One
    of these rows stands for the batch; the others get a negative place and a
    hash of their own, so a passage that very many texts share does not gather
    in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, hashes, places = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for doc, text, anchors in zip(*batch.columns):
                chosen, at = choose(text.as_py(), np.array(anchors.as_py() or [], np.int64))
                hashes.append(chosen)
                places.append(at)
                docs.append(np.full(len(at), doc.as_py(), np.int64))
            doc, value, place = map(np.concatenate, (docs, hashes, places))
            _, first = np.unique(value, return_index=True)
            again = np.ones(len(value), bool)
            again[first] = False
            with np.errstate(over="ignore"):
                own = (doc.view(np.uint64) + place.view(np.uint64) * np.uint64(FACTOR)) * np.uint64(FACTOR)
            columns = doc, np.where(again, own, value).view(np.int64), np.where(again, -1 - place, place)
            # The row that stands for the batch must count as repeated too: it is sent twice.
            twice = np.flatnonzero(np.isin(value, value[again]) & ~again)
            columns = [np.concatenate([c, c[twice]]) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "hash", "place"])

    return texts.select("doc_id", "text", "anchors").mapInArrow(run, PLACES)


def _by_document(places: DataFrame, repeated: bool, name: str) -> DataFrame:
    """The places of each document whose hash occurs more than once, or only once, as a list."""
    counted = places.withColumn("n", F.count("*").over(Window.partitionBy("hash")))
    wanted = F.expr("place < 0 OR n > 1") if repeated else F.expr("place >= 0 AND n = 1")
    place = F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place"))
    return counted.where(wanted).groupBy("doc_id").agg(F.collect_set(place.cast("int")).alias(name))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """What is left of every document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, its words joined by spaces.

    Words are parted by ASCII white space.  Windows are judged on the input, the
    same document included, not on what is left of it.  Null texts count as
    empty.  A document without ``doc_id`` loses nothing and counts nowhere else.
    Repeated rows are copies of each other.  Further columns are not looked at.
    """
    return _judge(docs, window, lambda words: b" ".join(words).decode(), "kept")


def _judge(docs: DataFrame, window: int, finish: Callable[[list[bytes]], str], name: str) -> DataFrame:
    anchor = window - PERIOD + 1
    if anchor < 1:
        raise ValueError(f"windows need at least {PERIOD} words")
    # All branches below read the same rows, so their texts are shuffled only once.
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    nameless = docs.where("doc_id IS NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    # Texts that occur more than once repeat as a whole; only the first of them is compared with others.
    same = F.xxhash64("text"), F.crc32("text"), F.length("text")
    hashed = texts.select("doc_id", *(h.alias(f"h{i}") for i, h in enumerate(same)))
    groups = hashed.groupBy("h0", "h1", "h2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    # As a table of its own, so the join can be split where one text has very many copies.
    groups = stored(groups.where("n > 1"), "copied_texts")
    is_first = (F.col("doc_id") == F.col("first")).alias("is_first")
    copied = hashed.join(groups, ["h0", "h1", "h2"]).select("doc_id", is_first).distinct()
    texts = texts.join(copied, "doc_id", "left")
    compared = texts.where("coalesce(is_first, true)")

    def anchors(text: str, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes(text, anchor)
        at = np.flatnonzero(np.isin(np.arange(len(hashes)) % PERIOD, COVER))
        return hashes[at], at

    def windows(text: str, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes(text, window)
        at = candidate_starts(shared, len(hashes))
        return hashes[at], at

    nothing = F.lit(None).cast("array<int>")
    shared = _by_document(_places(compared.withColumn("anchors", nothing), anchors), True, "anchors")
    single = _by_document(_places(compared.join(shared, "doc_id"), windows), False, "single")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, copied, shared, single in zip(*batch.columns[1:]):
                words = text.as_py().encode().split()
                n = len(words)
                if copied.as_py() is not None and n >= window:
                    words = []
                elif shared.as_py() and n >= window:
                    repeated = np.zeros(n - window + 1, bool)
                    repeated[candidate_starts(np.array(shared.as_py()), len(repeated))] = True
                    repeated[single.as_py() or []] = False
                    edges = np.zeros(n + 1, np.int64)
                    edges[: len(repeated)] += repeated
                    edges[window:] -= repeated
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                rows.append((n, n - len(words), finish(words)))
            made = record_batch(rows, **{"n_words": pa.int64(), "n_removed": pa.int64(), name: pa.string()})
            yield pa.RecordBatch.from_arrays([batch.column(0), *made.columns], ["doc_id", *made.schema.names])

    judged = texts.join(shared, "doc_id", "left").join(single, "doc_id", "left")
    facts = F.lit(None).cast("boolean").alias("is_first"), nothing.alias("anchors"), nothing.alias("single")
    schema = f"doc_id long, n_words long, n_removed long, {name} string"
    found = judged.select("doc_id", "text", "is_first", "anchors", "single").mapInArrow(run, schema)
    return found.union(nameless.select("doc_id", "text", *facts).mapInArrow(run, schema))


def passages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of all documents before and after, with the SHA-256 of the words kept."""
    docs = read_table(spark, tables_dir, "documents")
    return _judge(docs, WINDOW_WORDS, lambda words: hashlib.sha256(b" ".join(words)).hexdigest(), "kept_sha256")
