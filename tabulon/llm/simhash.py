"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's fingerprint has a bit set where more than half of the hashes of
its word shingles have it set.  Fingerprints that differ in at most
``max_bits`` bits are found in a grid.  Each fingerprint becomes a point: the
bit counts of its 32 two-bit segments.  Changing one bit moves a point by one
step along one axis, so the Manhattan distance of two points is a lower bound of
the number of differing bits, and two near points agree on all axes but a few.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.components import connected_components
from tabulon.llm.tables import free_name, map_texts, stored
from tabulon.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
#: A grid cell with more fingerprints than this is searched by shared neighbours instead of by pairs.
CROWDED = 50
HASHES_AT_ONCE = 50_000
LOW_BITS = 0x5555555555555555


def signed(value: int) -> int:
    """An unsigned 64-bit number as the long with the same bits."""
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's lower-cased word shingles as a signed long; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
    else:
        words = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    set_in = np.zeros(64, np.int64)
    for start in range(0, len(words), HASHES_AT_ONCE):
        some = words[start : start + HASHES_AT_ONCE]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, some, repeat(42)), "<u8", len(some))
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(2 * set_in > len(words), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""
    return map_texts(docs, lambda text: (fingerprint(text, shingle_words),), "fingerprint long")


def segment_counts(fp: Column) -> Column:
    """The bit counts of the 32 two-bit segments, each written in two bits as 00, 01 or 11.

    In this notation the Manhattan distance of two points is the number of bits in which they differ.
    """
    shifted = F.shiftrightunsigned(fp, 1)
    some = fp.bitwiseOR(shifted).bitwiseAND(F.lit(LOW_BITS))
    both = fp.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def cell_masks(max_bits: int) -> list[int]:
    """Masks that each keep the axes of all but ``max_bits`` of ``max_bits + 3`` groups of segments.

    Two points at most ``max_bits`` steps apart agree on every axis that at least one mask keeps.
    """
    groups = max_bits + 3
    members = [sum(3 << 2 * s for s in range(32) if s * groups // 32 == g) for g in range(groups)]
    return [signed(sum(kept)) for kept in combinations(members, groups - max_bits)]


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of ``fingerprint`` at most ``max_bits`` apart.

    ``distinct`` holds each fingerprint once.  In an ordinary grid cell, pairs
    are compared by Manhattan distance and then bit by bit.  The points of a
    crowded cell are linked through shared neighbours: values at most
    ``max_bits / 2`` flips away.  Two fingerprints share one exactly if they are
    at most ``max_bits`` apart, and each neighbour has few fingerprints
    around it, so a cluster of any size gives a number of links in proportion.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number")
    point = segment_counts(F.col("fingerprint"))
    cells = F.array(*(point.bitwiseAND(F.lit(mask)) for mask in cell_masks(max_bits)))
    placed = distinct.select("fingerprint", F.posexplode(cells).alias("grid", "cell"))
    sizes = placed.groupBy("grid", "cell").agg(F.count("*").alias("size")).where("size > 1")
    placed = stored(placed.join(sizes, ["grid", "cell"]), "simhash_cells")
    few = placed.where(F.col("size") <= crowded)
    one, other = (few.select("grid", "cell", F.col("fingerprint").alias(name)) for name in "ab")
    bits_apart = lambda x, y: F.bit_count(x.bitwiseXOR(y))
    pairs = (
        one.join(other, ["grid", "cell"])
        .where("a < b")
        .where(bits_apart(segment_counts(F.col("a")), segment_counts(F.col("b"))) <= max_bits)
        .where(bits_apart(F.col("a"), F.col("b")) <= max_bits)
        .select("a", "b")
    )
    flipped = (bits for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n))
    flips = [signed(sum(1 << bit for bit in bits)) for bits in flipped]
    around = (
        placed.where(F.col("size") > crowded)
        .select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour"))
        .agg(F.collect_list("fingerprint").alias("near"))
        .where(F.size("near") > 1)
        .select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
        .where("a != b")
    )
    return pairs.union(around).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links reach.  Null
    and wordless texts have fingerprint zero and are linked like any other.  A
    row without ``doc_id`` gets the component of its fingerprint but names none.
    Repeated rows are kept.  Other columns of ``docs`` are not looked at.
    """
    known = stored(fingerprints(docs, shingle_words), "simhash_fingerprints")
    first = known.groupBy("fingerprint").agg(F.min("doc_id").alias("doc"))
    links = near_fingerprints(first.select("fingerprint"), max_bits)
    merged = connected_components(links)
    # Components are named by fingerprints so far; name them by their least document.
    member = first.join(merged, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "doc", F.coalesce("component", "fingerprint").alias("component")
    )
    named = member.groupBy("component").agg(F.min("doc").alias("component_id"))
    component = member.join(named, "component").select("fingerprint", "component_id")
    return known.join(component, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first_of_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs``, all columns, without the rows that ``near_duplicates`` groups with a smaller ``doc_id``.

    Rows that share the smallest ``doc_id`` all stay, and so do rows without one.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    key = free_name(docs, "later_doc_id")
    later = groups.where("doc_id > component_id").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(later, F.col("doc_id") == F.col(key), "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
