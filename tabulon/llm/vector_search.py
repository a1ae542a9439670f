"""Nearest neighbours by Euclidean distance, from vantage-point trees over shards of the vectors.

A node of a vantage-point tree holds one vector and a radius; what lies within the radius
is on one side, the rest on the other.  By the triangle inequality a side can hold no
vector within reach of a query if the query's own distance from the radius is greater.
``relax`` divides the reach in this test: at 1 the search is exact, above it more sides
are passed over at the risk of missing a neighbour.

A small tree over a sample deals all vectors out to shards, so close ones share a shard,
and each shard gets a tree of its own.  A query first searches its own shard.  The
distance of its last neighbour there then tells which other shards it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.tables import stored
from tabulon.sources.tables import read_table

NEIGHBOURS = 10
#: Recall on random vectors of 64 dimensions, for which pruning is hardest, is about 0.98 at 3.
RELAX = 3.0
#: Vectors of a shard, all of which one task holds.
SHARD_ROWS = 16_384
#: Vectors from which the tree over shards is made.
SAMPLE_ROWS = 16_384
LEAF_ROWS = 256
#: Queries that one task answers in a shard; more are dealt out, each part with the shard's vectors.
TASK_QUERIES = 100_000


class Node:
    """Part of a vantage-point tree: a leaf with ``rows``, or a vantage point between two sides."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, leaf_rows: int):
        self.rows = rows
        self.point = None
        if len(rows) > leaf_rows:
            point = vectors[rows[len(rows) // 2]]
            away = distances(vectors[rows], point)
            radius = float(np.median(away))
            near = away <= radius
            if not near.all():
                self.point, self.radius, self.rows = point, radius, None
                self.sides = Node(rows[near], vectors, leaf_rows), Node(rows[~near], vectors, leaf_rows)

    def leaves(self) -> list[Node]:
        return [self] if self.point is None else [leaf for side in self.sides for leaf in side.leaves()]

    def home(self, query: np.ndarray) -> Node:
        """The leaf on whose side of every radius the query lies."""
        node = self
        while node.point is not None:
            node = node.sides[int(distances(node.point[None], query)[0] > node.radius)]
        return node

    def near(self, query: np.ndarray, reach, relax: float) -> Iterator[Node]:
        """The leaves that may hold a vector within ``reach()``, which may shrink meanwhile, closest side first."""
        stack = [(0.0, self)]
        while stack:
            gap, node = stack.pop()
            if gap * relax > reach() * (1 + 1e-9):
                continue
            if node.point is None:
                yield node
            else:
                beyond = float(distances(node.point[None], query)[0]) - node.radius
                own, other = node.sides[int(beyond > 0)], node.sides[int(beyond <= 0)]
                stack += [(max(gap, abs(beyond)), other), (gap, own)]


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    away = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", away, away))


def nearest_in(tree: Node, ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, reach: float, k: int, relax: float):
    """The ``k`` vectors nearest to a query, of those within ``reach``: their ids and distances; ties go to smaller ids."""
    found = np.empty(0, np.int64), np.empty(0)
    last = lambda: found[1][-1] if len(found[1]) == k else reach
    for leaf in tree.near(query, last, relax):
        rows = leaf.rows[ids[leaf.rows] != query_id]
        away = distances(vectors[rows], query)
        close = away <= last()
        if close.any():
            names, away = np.append(found[0], ids[rows[close]]), np.append(found[1], away[close])
            best = np.lexsort((names, away))[:k]
            found = names[best], away[best]
    return found


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, only finite numbers, and one that isn't zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def searched(shards: DataFrame, queries: DataFrame, k: int, relax: float) -> DataFrame:
    """Neighbours of ``queries`` (``query_id``, ``vector``, ``reach``, ``shard``) within the shard that each names.

    A shard's vectors come before its queries, so a task keeps one shard and answers its
    queries batch by batch.
    """
    parts = queries.groupBy("shard").agg(F.ceil(F.count("*") / TASK_QUERIES).cast("int").alias("parts"))
    parts = stored(parts, "shard_queries")
    part = F.pmod(F.xxhash64("query_id"), F.col("parts")).cast("int").alias("part")
    held = shards.join(F.broadcast(parts), "shard").select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(None).cast("double").alias("reach"), "vec_id", "vector"
    )
    asked = queries.join(F.broadcast(parts), "shard").select("shard", part, "reach", F.col("query_id").alias("vec_id"), "vector")
    rows = held.union(asked).repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("reach").asc_nulls_first())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, tree, ids, vectors = None, None, [], []
        for batch in batches:
            places = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], 1)
            is_query = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((places[1:] != places[:-1]).any(1) | (is_query[1:] != is_query[:-1])) + 1
            out = []
            for first, end in zip([0, *cuts], [*cuts, len(places)]):
                if first == end:
                    continue
                if tuple(places[first]) != at:
                    at, tree, ids, vectors = tuple(places[first]), None, [], []
                names, numbers = batch.column(3).to_numpy()[first:end], matrix(batch.column(4).slice(first, end - first))
                if not is_query[first]:
                    ids.append(names)
                    vectors.append(numbers)
                    continue
                if tree is None and ids:
                    ids, vectors = np.concatenate(ids), np.concatenate(vectors)
                    tree = Node(np.arange(len(ids)), vectors, LEAF_ROWS)
                if tree is not None:
                    for name, query, reach in zip(names, numbers, batch.column(2).to_numpy(zero_copy_only=False)[first:end]):
                        near = nearest_in(tree, ids, vectors, name, query, reach, k, relax)
                        out.append((np.full(len(near[0]), name), *near))
            columns = [np.concatenate(column) for column in zip(*out)] if out else [np.empty(0, kind) for kind in (np.int64, np.int64, float)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, "query_id long, vec_id long, score double")


def nearest_of_one_length(vectors: DataFrame, queries: DataFrame, k: int, relax: float, shard_rows: int) -> DataFrame:
    """``nearest_vectors`` for vectors that are usable and of one length."""
    # No query takes more than k equal vectors beside itself, so the smallest ids of each stand for all.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    kept = vectors.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    kept = stored(kept, "distinct_vectors")
    rows = kept.count()
    sample = kept.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow()
    sample = matrix(sample.column(0).combine_chunks()) if rows else np.zeros((0, 1))
    tree = Node(np.arange(len(sample)), sample, max(1, len(sample) * shard_rows // max(1, rows)))
    for number, leaf in enumerate(tree.leaves()):
        leaf.number = number

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            homes = np.fromiter((tree.home(v).number for v in matrix(batch.column("vector"))), np.int64, batch.num_rows)
            yield batch.append_column("leaf", pa.array(homes))

    dealt = stored(kept.mapInArrow(deal, "vec_id long, vector array<double>, leaf long"), "dealt_vectors")
    # A leaf with more vectors than a task should hold is several shards, all of them within the same bounds.
    sizes = dealt.groupBy("leaf").agg(F.ceil(F.count("*") / shard_rows).cast("long").alias("pieces"))
    sizes = stored(sizes, "leaf_sizes")
    shard = F.struct("leaf", F.pmod(F.xxhash64("vec_id", F.lit("piece")), F.col("pieces")).alias("piece"))
    number = lambda place: (place["leaf"] * (1 << 32) + place["piece"]).alias("shard")
    shards = dealt.join(F.broadcast(sizes), "leaf").select(number(shard), "vec_id", "vector")

    asked = queries.select(F.col("vec_id").alias("query_id"), "vector")
    everywhere = F.lit(float("inf")).alias("reach")
    homes = queries.select("vec_id", "vector").mapInArrow(deal, "vec_id long, vector array<double>, leaf long")
    homes = homes.join(F.broadcast(sizes), "leaf").withColumn("piece", F.pmod(F.xxhash64("vec_id", F.lit("piece")), F.col("pieces")))
    homes = stored(homes.select(F.col("vec_id").alias("query_id"), "vector", everywhere, number(F.struct("leaf", "piece"))), "queries_at_home")
    first = stored(searched(shards, homes, k, relax), "neighbours_at_home")

    reach = first.groupBy("query_id").agg(F.count("*").alias("n"), F.max("score").alias("last"))
    reach = reach.select("query_id", F.when(F.col("n") >= k, F.col("last")).otherwise(float("inf")).alias("reach"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reaches = batch.column("reach").to_numpy()
            leaves = [[leaf.number for leaf in tree.near(v, lambda r=r: r, relax)] for v, r in zip(matrix(batch.column("vector")), reaches)]
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    kind = "query_id long, vector array<double>, home long, reach double"
    routed = homes.select("query_id", "vector", F.col("shard").alias("home")).join(reach, "query_id", "left").fillna(float("inf"), ["reach"])
    routed = routed.mapInArrow(route, f"{kind}, leaves array<long>").withColumn("leaf", F.explode("leaves")).join(F.broadcast(sizes), "leaf")
    routed = routed.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    others = routed.select("query_id", "vector", "reach", number(F.struct("leaf", "piece")), "home").where("shard != home").drop("home")
    return first.union(searched(shards, stored(others, "queries_elsewhere"), k, relax))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, relax: float = RELAX, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """The ``k`` vectors nearest to each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` tells which of its rows to
    search for, among all rows but those with the same id.  Ties go to the smaller id.
    Distances are those of the original vectors in double precision.  With ``relax`` 1
    the result is exact.

    Vectors that are null, zero or hold anything but finite numbers take no part, nor do
    rows without ``vec_id``.  Vectors of different lengths aren't compared.  Of rows that
    share an id, the one with the least vector counts.  Other columns aren't read.
    """
    known = vectors.withColumn("asks", is_query).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "asks")
    known = known.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    known = stored(known.groupBy("vec_id").agg(F.min(F.struct("vector", "asks")).alias("row")).select("vec_id", "row.*"), "usable_vectors")
    lengths = [row.length for row in known.select(F.size("vector").alias("length")).distinct().collect()]
    found = []
    for length in lengths:
        alike = known.where(F.size("vector") == length)
        found.append(nearest_of_one_length(alike.drop("asks"), alike.where("asks"), k, relax, shard_rows))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbours_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every hundredth stored vector."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
