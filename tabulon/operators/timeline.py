"""Operators over timed events: pairs within a span, visits, and paths of steps.

Times are compared as wall-clock times, so the session's time zone doesn't matter.
A user may have most of all events: pairs meet in time bins, and visits are first
summed up by user and bin, so no task has to go through all events of a user.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)


def micros(time: str | Column) -> Column:
    """Microseconds from 1970 to a wall-clock time."""
    time = F.col(time) if isinstance(time, str) else time
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time.cast("timestamp_ntz"))


def _bin(time: Column, width: int) -> Column:
    """Number of the stretch of ``width`` microseconds that a time lies in."""
    return F.floor(micros(time) / width)


def pairs_within(later: DataFrame, earlier: DataFrame, key: str, time: str, span: timedelta) -> DataFrame:
    """Rows of ``later`` with the rows of ``earlier`` that have the same key and lie up to ``span`` before.

    Both ends of the span count.  Each side becomes one struct column, ``later`` and
    ``earlier``; rows with a null key or time pair with nothing.  Time is cut into bins
    as wide as the span: what a row can pair with lies in its own bin or the one before,
    so the join has key and bin to deal rows out by.
    """
    width = max(1, span // MICROSECOND)
    own = _bin(F.col(time), width)
    late = later.select(F.col(key).alias("_key"), F.explode(F.array(own, own - 1)).alias("_bin"), F.struct("*").alias("later"))
    early = earlier.select(F.col(key).alias("_key"), own.alias("_bin"), F.struct("*").alias("earlier"))
    before = micros(F.col("later")[time]) - micros(F.col("earlier")[time])
    return late.join(early, ["_key", "_bin"]).where(before.between(0, span // MICROSECOND)).select("later", "earlier")


def sessions(events: DataFrame, user: str, time: str, gap: timedelta, last: list[str]) -> DataFrame:
    """Visits of each user: stretches of events that follow each other by at most ``gap``.

    One row per visit: the user, ``start``, ``end``, ``events`` and ``last``, a struct of the time
    and the ``last`` columns of its last event (of those at one time, the greatest).
    Events in a bin as wide as the gap always belong together, so they are summed up
    first; only these sums are put in order, as many per user as the time has bins.
    """
    step = F.struct(time, *last)
    bins = events.groupBy(user, _bin(F.col(time), max(1, gap // MICROSECOND)).alias("_bin")).agg(
        F.min(time).alias("start"), F.max(step).alias("last"), F.count(F.lit(1)).alias("events")
    )
    in_order = Window.partitionBy(user).orderBy("_bin")
    since = micros("start") - micros(F.lag(F.col("last")[time]).over(in_order))
    opens = F.when(since <= gap // MICROSECOND, 0).otherwise(1)
    numbered = bins.withColumn("_opens", opens).withColumn("_number", F.sum("_opens").over(in_order))
    visits = numbered.groupBy(user, "_number").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.sum("events").alias("events")
    )
    return visits.select(user, "start", F.col("last")[time].alias("end"), "events", "last")


def frequent_paths(visits: DataFrame, steps: str, least_share: float) -> DataFrame:
    """Lists of steps that at least ``least_share`` of all visits contain in this order.

    ``steps`` is a column with each visit's steps as an array of strings; other steps may
    lie between those of a path.  Columns: ``path``, ``visits`` and ``share``.  Paths grow
    step by step, each time only in what is left of the visits that have them (prefix
    projection), so a path that is too rare is never made longer.
    """
    sequences = visits.select(F.transform(steps, lambda step: F.array(step)).alias("sequence"))
    total = sequences.count()
    # A touch below the share, lest rounding asks for one visit too many; the exact test follows.
    miner = PrefixSpan(minSupport=least_share * (1 - 1e-9), maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sequences)
    share = F.col("freq") / F.lit(max(1, total))
    path = F.transform("sequence", lambda items: items[0])
    return found.select(path.alias("path"), F.col("freq").alias("visits"), share.alias("share")).where(F.col("share") >= least_share)
