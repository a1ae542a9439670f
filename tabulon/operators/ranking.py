"""Orderings and top-K selection.

A top-K up to :data:`IN_MEMORY_TOP_K` rows is written as
``orderBy(...).limit(k)`` so that Spark plans it as ``TakeOrderedAndProject``:
every task keeps only its own best K rows and a single task merges those
lists, so memory is bounded by K and the input is never fully sorted.

A larger K would make that one task hold K rows.  Beyond the limit the rows
are ranked instead: a range-partitioned global sort (pinned by a reliable
checkpoint so the ranges cannot change between passes), per-partition row
counts turned into offsets, and each row's rank = its partition's offset plus
its position inside the partition.  Every step is distributed; only one row
per partition reaches a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.sources.storage import shared_root

# Largest K taken with the bounded-memory top-K plan.
IN_MEMORY_TOP_K = 1_000_000


def score_order(
    score: str = "score",
    tie_keys: Sequence[str] = ("msisdn_hash", "request_date"),
    label: str | None = "target",
) -> list[Column]:
    """Best score first (nulls last), then the tie keys ascending, then the label.

    Breaking ties on every column makes the order total: rows that still tie
    are identical, so which of them is kept never changes a result.
    """
    order = [F.col(score).desc_nulls_last()]
    order += [F.col(k).asc_nulls_first() for k in tie_keys]
    if label is not None:
        order.append(F.col(label).asc_nulls_first())
    return order


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "_rank") -> DataFrame:
    """Every row of ``df`` with its 1-based position under ``order``.

    The sort is range-partitioned across the cluster and checkpointed to the
    shared folder, so partition ``p`` holds the ``p``-th range, in order, on
    every later pass.  A seeded random last key lets the range partitioner
    split a large group of identical rows over several tasks; identical rows
    are interchangeable, so no rank-based result changes.
    """
    shared_root(df.sparkSession)
    ordered = df.orderBy(*order, F.rand(seed=17)).checkpoint(eager=True)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_pid", F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    ranked = tagged.join(F.broadcast(offsets), "_pid").withColumn(rank_col, F.col("_before") + inside + 1)
    return ranked.drop("_pid", "_mid", "_before")


def ntile_of_rank(rank: Column, total: Column, groups: int) -> Column:
    """Group number 1..``groups`` of a 1-based ``rank`` among ``total`` rows, as SQL ``ntile``.

    Groups differ in size by at most one row, the larger groups first.
    """
    q = F.floor(total / groups)
    r = total - q * groups
    big = r * (q + 1)
    return (
        F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((rank - big - 1) / q) + 1)
        .cast("int")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, in_memory_limit: int = IN_MEMORY_TOP_K) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order`` (all rows if fewer)."""
    if k < 0:
        raise ValueError("k must be at least 0")
    if k <= in_memory_limit:
        return df.orderBy(*order).limit(k)
    return global_rank(df, order).where(F.col("_rank") <= k).drop("_rank")


def top_k_ranked(
    df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank", in_memory_limit: int = IN_MEMORY_TOP_K
) -> DataFrame:
    """Top ``k`` rows with their 1-based rank under ``order``.

    For a bounded K the rank window runs over the at most ``k`` rows left by
    the limit, so its single partition is bounded by the parameter.
    """
    if k < 0:
        raise ValueError("k must be at least 0")
    if k <= in_memory_limit:
        top = df.orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)
    ranked = global_rank(df, order, "_rank").where(F.col("_rank") <= k)
    return ranked.select(F.col("_rank").cast("int").alias(rank_col), *df.columns)
