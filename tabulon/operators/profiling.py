"""Table profiles: group sizes, partition sizes and the most frequent values.

These answer "how is the data spread?" before a job depends on it: how big
is the biggest group, how evenly did the engine split the input, which key
values carry most rows.  All of them are aggregations that combine on the map
side, so a hot value never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_profile(df: DataFrame, group: str, distinct_col: str) -> DataFrame:
    """Largest group's row count and largest distinct count of ``distinct_col``.

    Always one row; on empty input both values are null.
    """
    per = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.col(distinct_col)).alias("_dates")
    )
    return per.agg(F.max("_rows").cast("long").alias("max_rows"), F.max("_dates").cast("long").alias("max_dates"))


def partition_profile(df: DataFrame, distinct_col: str) -> DataFrame:
    """How the engine split ``df``: partition count, largest partition, its spread.

    ``partitions`` is the number of input partitions (empty ones included);
    ``max_rows`` the most rows in one partition and ``max_dates`` the most
    distinct ``distinct_col`` values in one partition.  Empty input gives
    nulls for the two maxima.
    """
    partitions = df.rdd.getNumPartitions()
    per = df.groupBy(F.spark_partition_id().alias("_p")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.col(distinct_col)).alias("_dates")
    )
    return per.agg(
        F.lit(partitions).cast("long").alias("partitions"),
        F.max("_rows").cast("long").alias("max_rows"),
        F.max("_dates").cast("long").alias("max_dates"),
    )


def top_values(df: DataFrame, col: str, k: int, count_name: str = "rows") -> DataFrame:
    """The ``k`` most frequent values of ``col`` with rank and share of all rows.

    One roll-up produces the per-value counts and the grand total together;
    ties go to the smaller value.  Only the ``k + 1`` kept rows are ranked.
    """
    counts = df.rollup(col).agg(F.count(F.lit(1)).alias(count_name), F.grouping(col).alias("_total"))
    order = [F.col("_total").desc(), F.col(count_name).desc(), F.col(col).asc()]
    top = counts.orderBy(*order).limit(k + 1)
    total = F.max(F.when(F.col("_total") == 1, F.col(count_name))).over(Window.partitionBy(F.lit(0)))
    ranked = top.select("*", total.alias("_all")).where(F.col("_total") == 0)
    rank = F.row_number().over(Window.orderBy(F.col(count_name).desc(), F.col(col).asc()))
    return ranked.select(
        rank.cast("int").alias("rank"),
        F.col(col),
        F.col(count_name),
        (F.col(count_name) / F.col("_all")).alias("share"),
    )
