"""Distinct counts over any range of days from one stored sketch per day.

A sketch (HyperLogLog) is a summary of fixed size of the values of a day.  Sketches can
be merged, so the distinct values of a week are counted without the week's rows.  The
store is a folder of Parquet files to which every load appends; a day may have several
rows, since merging a value twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Logarithm of a sketch's number of registers: 64 KB a day, and a standard error of 0.4%.
REGISTERS_LOG = 16


def add_days(events: DataFrame, day: Column, value: str, path: str) -> None:
    """Append a sketch of the distinct values of each day in ``events`` to the store at ``path``."""
    daily = events.groupBy(day.alias("day")).agg(F.hll_sketch_agg(value, F.lit(REGISTERS_LOG)).alias("values"))
    daily.where("day IS NOT NULL").write.mode("append").parquet(path)


def distinct_over_days(spark: SparkSession, path: str, spans: dict[str, int]) -> DataFrame:
    """Distinct values of each day together with the days before it, from the store alone.

    ``spans`` maps each output column to its number of days.  There is a row for every
    calendar day from the first stored one to the last, with 0 where a span has no values.
    """
    stored = spark.read.schema("day date, values binary").parquet(path)
    reach = F.explode(F.sequence(F.lit(0), F.lit(max(spans.values()) - 1))).alias("age")
    aged = stored.select("day", "values", reach).select(F.date_add("day", F.col("age")).alias("day"), "age", "values")
    merged = aged.groupBy("day").agg(
        *(F.hll_union_agg(F.when(F.col("age") < days, F.col("values"))).alias(name) for name, days in spans.items())
    )
    ends = stored.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(merged, "day", "left").select(
        "day", *(F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("long").alias(name) for name in spans)
    )
