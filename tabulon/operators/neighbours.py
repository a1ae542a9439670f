"""The most similar vectors of every vector, by an inverted index over clusters.

Vectors are dealt out to cells, each around a cluster centre.  Every vector then looks for
its neighbours in the cells nearest to it.  How many cells that takes is measured: for a
few hundred vectors the true neighbours are found by comparing them with all others, and
as many cells are searched as it takes to find the wanted share of these.  Scores are
matrix products of blocks of vectors, made by numpy within tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.sources.storage import run_path

#: Vectors that a task holds at once; larger cells are searched in pieces.
CELL_ROWS = 16_384
#: Vectors from which cluster centres are made, at least so many for each.
SAMPLE_ROWS, ROWS_A_CENTRE = 20_000, 20
#: Vectors whose true neighbours are used to choose the number of cells searched.
TEST_ROWS = 200
QUERY_BLOCK = 256


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def comparable(vector: Column) -> Column:
    """Whether a vector has an angle to others: finite numbers only, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows of length one."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=0)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` greatest scores of each row, in any order."""
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _cells(rows: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` cells nearest to each row, nearest first."""
    return np.argsort(-(rows @ centres.T), axis=1, kind="stable")[:, :count]


def _top(pairs: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("key").orderBy(F.desc("similarity"), "other")
    return pairs.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k).drop("_place")


def _centres(vectors: DataFrame, rows: int, cell_rows: int) -> np.ndarray:
    cells = min(-(-rows // cell_rows), SAMPLE_ROWS // ROWS_A_CENTRE)
    if cells < 2:
        return np.zeros((1, 1))
    sample = vectors.orderBy(F.xxhash64("key")).limit(SAMPLE_ROWS).select(array_to_vector(F.col("vector").cast("array<double>")).alias("features"))
    model = KMeans(k=cells, seed=7, distanceMeasure="cosine", maxIter=10).fit(sample)
    return np.array(model.clusterCenters())


def _cells_needed(vectors: DataFrame, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of a vector's nearest cells hold ``recall`` of the true neighbours of some vectors."""
    if len(centres) == 1 or recall >= 1:
        return len(centres)
    tests = vectors.orderBy(F.xxhash64("key", F.lit("test"))).limit(TEST_ROWS).toArrow()
    names, tests = tests.column("key").to_numpy(), _units(tests.column("vector").combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, others = _units(batch.column("vector")), batch.column("key").to_numpy()
                scores = tests @ rows.T
                scores[names[:, None] == others] = -2
                near = _best(scores, k)
                test = np.repeat(np.arange(len(tests)), near.shape[1])
                home = _cells(rows, centres, 1)[near.ravel(), 0]
                columns = test, others[near.ravel()], scores[test, near.ravel()], home
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "other", "similarity", "home"])

    found = _top(vectors.mapInArrow(compare, "key long, other long, similarity double, home long"), k).toArrow()
    order = _cells(tests, centres, len(centres))[found.column("key").to_numpy()]
    place = np.sort((order == found.column("home").to_numpy()[:, None]).argmax(1))
    return int(place[int(np.ceil(recall * len(place))) - 1]) + 1


def _similar_keys(vectors: DataFrame, k: int, recall: float, cell_rows: int) -> DataFrame:
    """``key``, ``other`` and ``similarity``: the most similar ones of different vectors of one length."""
    rows = vectors.count()
    centres = _centres(vectors, rows, cell_rows)
    probes = _cells_needed(vectors, centres, k, recall)
    kind = vectors.schema["vector"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(centres) == 1:
                cells = np.zeros((batch.num_rows, 1), np.int64)
            else:
                cells = _cells(_units(batch.column("vector")), centres, probes)
            yield batch.append_column("cells", pa.array(list(cells), pa.list_(pa.int64())))

    dealt = _stored(vectors.mapInArrow(deal, f"key long, vector {kind}, cells array<long>"), "vector_cells")
    home = F.col("cells")[0].alias("cell")
    pieces = dealt.groupBy(home).agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("pieces"))
    pieces = F.broadcast(_stored(pieces, "cell_pieces"))  # a row for each cell
    hashed = lambda of: F.pmod(F.xxhash64("key"), of).cast("int").alias("piece")
    held = dealt.select("key", "vector", home).join(pieces, "cell").select("cell", hashed(F.col("pieces")), F.lit(False).alias("asks"), "key", "vector")
    asked = dealt.select("key", "vector", F.explode("cells").alias("cell")).join(pieces, "cell")
    asked = asked.select("cell", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), F.lit(True).alias("asks"), "key", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A cell's vectors come first, then those that look for neighbours in it."""
        at, names, matrix = None, [], []
        for batch in batches:
            places = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], 1)
            asks = batch.column(2).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((places[1:] != places[:-1]).any(1) | (asks[1:] != asks[:-1])) + 1
            for first, end in zip([0, *cuts], [*cuts, len(places)]):
                if first == end:
                    continue
                if tuple(places[first]) != at:
                    at, names, matrix = tuple(places[first]), [], []
                keys, rows = batch.column(3).to_numpy()[first:end], _units(batch.column(4).slice(first, end - first))
                if not asks[first]:
                    names.append(keys)
                    matrix.append(rows)
                    continue
                if isinstance(names, list):
                    if not names:
                        continue
                    names, matrix = np.concatenate(names), np.concatenate(matrix)
                for i in range(0, len(keys), QUERY_BLOCK):
                    scores = rows[i : i + QUERY_BLOCK] @ matrix.T
                    scores[keys[i : i + QUERY_BLOCK, None] == names] = -2
                    near = _best(scores, k)
                    key = np.repeat(keys[i : i + QUERY_BLOCK], near.shape[1])
                    similarity = np.take_along_axis(scores, near, 1).ravel()
                    others = similarity >= -1.5
                    columns = key[others], names[near.ravel()][others], np.clip(similarity[others], -1, 1)
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "other", "similarity"])

    together = held.union(asked).repartition("cell", "piece").sortWithinPartitions("cell", "piece", "asks")
    return _top(together.mapInArrow(search, "key long, other long, similarity double"), k)


def nearest_vectors(vectors: DataFrame, k: int = 10, recall: float = 0.95, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` vectors at the smallest angle to each: ``vec_id``, ``rank``, ``other_id``, ``similarity`` (the cosine).

    ``vectors`` has ``vec_id`` and ``embedding``.  At least about ``recall`` of the true
    neighbours are found; with 1 every cell is searched and all are.  Ranks go by
    similarity, then id.  Rows whose vector is null, empty or zero or holds anything but
    finite numbers take no part; vectors of different lengths aren't compared.

    Equal vectors are searched for once, and none needs more of them than ``k + 1``, so
    very many copies of one vector are no burden.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector")).where(F.col("vec_id").isNotNull() & comparable(F.col("vector")))
    keys = _stored(rows.groupBy("vector").agg(F.min("vec_id").alias("key")), "different_vectors")
    members = _stored(rows.join(keys, "vector").select("key", "vec_id"), "vector_members")
    lengths = [row.length for row in keys.select(F.size("vector").alias("length")).distinct().collect()]
    own = keys.select("key", F.col("key").alias("other"), F.lit(1.0).alias("similarity"))
    alike = [_similar_keys(keys.where(F.size("vector") == length).select("key", "vector"), k, recall, cell_rows) for length in lengths]

    first = Window.partitionBy("key").orderBy("vec_id")
    copies = members.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= k + 1)
    copies = copies.select(F.col("key").alias("other"), F.col("vec_id").alias("other_id"))
    found = reduce(DataFrame.union, alike, own).join(copies, "other").select("key", F.col("other_id").alias("other"), "similarity")
    near = F.sort_array(F.collect_list(F.struct((-F.col("similarity")).alias("minus"), "other")))
    near = _stored(_top(found, k + 1).groupBy("key").agg(near.alias("near")), "similar_vectors")
    others = F.slice(F.filter("near", lambda x: x["other"] != F.col("vec_id")), 1, k)
    ranked = members.join(near, "key").select("vec_id", F.posexplode(others).alias("place", "found"))
    return ranked.select(
        "vec_id", (F.col("place") + 1).alias("rank"), F.col("found.other").alias("other_id"), (-F.col("found.minus")).alias("similarity")
    )
