"""Packing documents into training sequences with few gaps, by a grouping genetic algorithm.

Documents become token ids with an end id; longer ones than a sequence are cut.
The pieces are dealt into shards of bounded size.  For each shard, several
islands evolve packings: a child takes whole well-filled sequences from one
parent, drops the other parent's sequences that hold the same pieces, and places
the pieces that lost their sequence by best fit.  Between epochs each island
sends its best packing to the next one.  What the shards leave in poorly filled
sequences is pooled and packed again in the same way.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.encoding import text_encoder
from tabulon.llm.tables import free_name, map_texts, stored
from tabulon.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
SHARD_PIECES = 8192
ISLANDS = 3
EPOCHS = 4
POPULATION = 4
GENERATIONS = 8
#: Sequences of a shard with less than this share filled go back into the pool.
WELL_FILLED = 0.98

Packing = np.ndarray  # the sequence number of each piece, from 0


def document_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """The token pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Only documents of more than ``capacity`` ids (with the end id) are cut.  A
    null text counts as empty and gives one piece that holds the end id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(text: str) -> tuple[int, list[int]]:
        ids = text_encoder(tokenizer_path).encode(text) + end
        return len(ids) // 4, [zlib.crc32(ids[at : at + 4 * capacity]) for at in range(0, len(ids), 4 * capacity)]

    cuts = map_texts(docs, cut, "n_tokens long, crcs array<long>")
    start = F.col("piece").cast("long") * capacity
    length = F.least(F.lit(capacity), F.col("n_tokens") - start)
    return cuts.select("doc_id", "n_tokens", F.posexplode("crcs").alias("piece", "ids_crc32")).select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids_crc32"
    )


def best_fit(packing: Packing, pieces: list[int], lengths: list[int], room: dict[int, int], capacity: int) -> None:
    """Place ``pieces`` in the given order, each where it leaves the least room; open sequences as needed.

    ``room`` maps sequence numbers to their free tokens and is brought up to date.
    """
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    sizes = 0  # bit r is set while a sequence has room r
    for sequence, free in room.items():
        with_room[free].append(sequence)
        sizes |= 1 << free
    unused = max(room, default=-1) + 1
    for piece in pieces:
        length = lengths[piece]
        if fitting := sizes >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[free].pop()
            if not with_room[free]:
                sizes ^= 1 << free
        else:
            free, sequence, unused = capacity, unused, unused + 1
        packing[piece] = sequence
        free = room[sequence] = free - length
        with_room[free].append(sequence)
        sizes |= 1 << free


def fitness(packing: Packing, lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better, then fuller ones: unlike gaps leave room that can be used."""
    filled = np.bincount(packing, lengths)
    filled = filled[filled > 0]
    return -len(filled), float(np.square(filled / capacity).sum())


def cross(one: Packing, other: Packing, lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> Packing:
    """A child of two packings: well-filled sequences of ``other`` whole, the rest from ``one``."""
    filled = np.bincount(other, lengths)
    chosen = (filled >= np.quantile(filled[filled > 0], 0.5)) & (rng.random(len(filled)) < 0.5)
    injected = chosen[other]
    broken = np.zeros(one.max() + 1, bool)
    broken[one[injected]] = True
    # Some of the worst-filled sequences are broken up too, which gives best fit a choice.
    left = np.bincount(one, lengths)
    broken |= (left < capacity) & (rng.random(len(left)) < 0.1)
    child = np.where(injected, other + len(broken), one)
    displaced = np.flatnonzero(broken[one] & ~injected)
    child[displaced] = -1
    numbers, dense = np.unique(child, return_inverse=True)
    child = dense - int(numbers[0] == -1)
    placed = child >= 0
    room = capacity - np.bincount(child[placed], lengths[placed]).astype(int)
    order = displaced[np.argsort(-lengths[displaced], kind="stable")]
    best_fit(child, order.tolist(), lengths.tolist(), dict(enumerate(room.tolist())), capacity)
    return child


def evolve(lengths: np.ndarray, packings: list[Packing], capacity: int, seed: int) -> list[Packing]:
    """Improve a population of packings, best first; stops at the fewest sequences that the total allows."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    score = lambda packing: fitness(packing, lengths, capacity)
    while len(packings) < POPULATION and not any(-score(p)[0] == least for p in packings):
        # The first packing of an island takes long pieces first, the others nearly so.
        noise = rng.uniform(0.7, 1.0, len(lengths)) if packings or seed % ISLANDS else 1.0
        packing = np.full(len(lengths), -1)
        best_fit(packing, np.argsort(-lengths * noise, kind="stable").tolist(), lengths.tolist(), {}, capacity)
        packings.append(packing)
    packings.sort(key=score, reverse=True)
    for _ in range(GENERATIONS):
        if -score(packings[0])[0] == least:
            break
        one, other = rng.choice(len(packings), 2, replace=False)
        children = [cross(packings[a], packings[b], lengths, capacity, rng) for a, b in ((one, other), (other, one))]
        packings = sorted([*packings, *children], key=score, reverse=True)[:POPULATION]
    return packings


def _evolve_islands(capacity: int, epoch: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                lengths = np.asarray(row.lengths, np.int64)
                population = [np.asarray(p, np.int64) for p in row.packings]
                population = evolve(lengths, population, capacity, (epoch << 40) + row.shard * ISLANDS + row.island)
                score = fitness(population[0], lengths, capacity)
                done = -score[0] == -(-int(lengths.sum()) // capacity)
                packings, total = [p.tolist() for p in population], score[0] + score[1] / (len(lengths) + 1)
                names = ["shard", "island", "lengths", "packings", "score", "done"]
                yield pd.DataFrame([(row.shard, row.island, row.lengths, packings, total, done)], columns=names)

    return run


def _pack_shards(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack the rows of ``pieces`` (``uid``, ``length``) shard by shard; adds ``shard`` and ``sequence``."""
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    members = stored(
        pieces.groupBy(F.pmod(F.xxhash64("uid"), F.lit(shards)).alias("shard")).agg(
            F.sort_array(F.collect_list(F.struct("length", "uid")), asc=False).alias("members")
        ),
        "packing_shards",
    )
    state = "shard long, island int, lengths array<int>, packings array<array<int>>, score double, done boolean"
    islands = members.select(
        "shard",
        F.lit(0).alias("island"),
        F.col("members.length").cast("array<int>").alias("lengths"),
        F.array().cast("array<array<int>>").alias("packings"),
    )
    # Small rows, much work: a fixed number of tasks keeps them from being run together.
    tasks = min(shards * ISLANDS, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    finished = None
    for epoch in range(EPOCHS):
        spread = islands.repartition(tasks, "shard", "island")
        islands = stored(spread.mapInPandas(_evolve_islands(capacity, epoch), state), "packing_islands")
        best = islands.groupBy("shard").agg(
            F.max_by(F.element_at("packings", 1), "score").alias("packing"), F.max("done").alias("done")
        )
        last = epoch == EPOCHS - 1
        ended = best if last else best.where("done")
        finished = ended if finished is None else finished.union(ended)
        if last or not best.where("NOT done").limit(1).count():
            break
        rest = islands.join(best.where("NOT done").select("shard"), "shard")
        if epoch == 0:  # best fit alone is enough for most shards; the others get all their islands
            numbers = F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island")
            islands = rest.select("shard", numbers, "lengths", F.slice("packings", 1, 1).alias("packings"))
            continue
        # The best packing of each island moves on to the next island of the shard.
        following = F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island")
        elite = islands.select("shard", following, F.slice("packings", 1, 1).alias("elite"))
        islands = rest.join(elite, ["shard", "island"]).select(
            "shard", "island", "lengths", F.concat("elite", "packings").alias("packings")
        )
    return (
        finished.join(members, "shard")
        .select("shard", F.explode(F.arrays_zip("members", "packing")).alias("at"))
        .select("at.members.uid", "at.members.length", "shard", F.col("at.packing").alias("sequence"))
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces in sequences of at most ``capacity``: adds ``sequence_id`` and ``offset``.

    ``pieces`` needs ``length`` (1 to ``capacity``); other columns are kept and
    must not have the names of the new ones.
    The pieces of a sequence fill it from 0 without gaps.  Full pieces get a
    sequence of their own.  An empty table gives an empty result.
    """
    key = free_name(pieces, "piece_key")
    known = stored(pieces.withColumn(key, F.monotonically_increasing_id()), "packing_pieces")
    sizes = known.select(F.col(key).alias("uid"), "length")
    full = sizes.where(F.col("length") == capacity).select(
        "uid", (-1 - F.col("uid")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    sequence = Window.partitionBy("shard", "sequence")
    in_order = sequence.orderBy("uid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = lambda pool: ((F.col("shard") * 2 + pool) * SHARD_PIECES * 4 + F.col("sequence")).alias("sequence_id")
    offset = (F.sum("length").over(in_order) - F.col("length")).alias("offset")

    first = _pack_shards(sizes.where(F.col("length") < capacity), capacity)
    first = stored(first.withColumn("filled", F.sum("length").over(sequence)), "packing_first")
    loose = F.col("filled") < WELL_FILLED * capacity
    tight = first.where(~loose).select("uid", number(0), offset)
    pooled = _pack_shards(first.where(loose).select("uid", "length"), capacity).select("uid", number(1), offset)
    return known.join(full.union(tight).union(pooled).withColumnRenamed("uid", key), key).drop(key)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Encode, cut and pack all documents: one row per piece with its sequence and place there.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``.  Null and empty texts hold only the end id;
    repeated rows are packed as often as they occur; a null ``doc_id`` stays
    null; further columns are not looked at.
    """
    return pack_pieces(document_pieces(docs, tokenizer_path, capacity, end_id), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, with the word tokenizer of ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path)
