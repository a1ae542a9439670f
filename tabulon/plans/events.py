"""Reports over the stream of user events: what leads to purchases, visits, active users, paths, properties.

Every job takes ``(spark, tables_dir)`` and reads the table ``events``.  Rows that are
equal in every column are one event; rows without a user or a time take no part, except
in the profile of properties.  The SQL constants state the exact results.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.json_profile import json_profile
from tabulon.operators.sketches import add_days, distinct_over_days
from tabulon.operators.timeline import frequent_paths, micros, pairs_within, sessions
from tabulon.sources.storage import run_path
from tabulon.sources.tables import read_table

EVENTS = "events"
HALF_HOUR = timedelta(minutes=30)
_KNOWN_SQL = "SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL"

EVENTS_BEFORE_PURCHASE_SQL = f"""
WITH e AS (SELECT *, row_number() OVER () AS n FROM ({_KNOWN_SQL}))
SELECT p.user_id, p.event_id AS purchase_id, e.event_id, e.event_type,
       (epoch_us(p.ts) - epoch_us(e.ts)) / 1e6 AS seconds_before
FROM e p JOIN e ON e.user_id = p.user_id AND e.ts BETWEEN p.ts - INTERVAL 30 MINUTE AND p.ts AND e.n != p.n
WHERE p.event_type = 'purchase'
"""

USER_SESSIONS_SQL = f"""
WITH e AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM ({_KNOWN_SQL})),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM e),
l AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, number
                               ORDER BY ts DESC, event_id DESC, event_type DESC NULLS LAST) AS from_end
  FROM s)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds, count(*) AS events,
       max(event_type) FILTER (WHERE from_end = 1) AS last_type
FROM l GROUP BY user_id, number
"""


def known_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with a user and a time, each once."""
    return read_table(spark, tables_dir, EVENTS).where("user_id IS NOT NULL AND ts IS NOT NULL").distinct()


def events_before_purchase(spark: SparkSession, tables_dir: str, span: timedelta = HALF_HOUR) -> DataFrame:
    """Each purchase with the same user's other events up to ``span`` before it, one row per pair.

    Events that agree in all that is shown are counted before they are paired, so the
    join moves four narrow columns; the counts then give each pair its rows.
    """
    shown = ["user_id", "ts", "event_id", "event_type"]
    events = known_events(spark, tables_dir).groupBy(*shown).agg(F.count(F.lit(1)).alias("alike"))
    pairs = pairs_within(events.where("event_type = 'purchase'"), events, "user_id", "ts", span)
    is_itself = (F.col("later") == F.col("earlier")).cast("int")
    times = F.col("later.alike") * (F.col("earlier.alike") - F.coalesce(is_itself, F.lit(0)))
    return pairs.withColumn("pair", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select(
        "later.user_id",
        F.col("later.event_id").alias("purchase_id"),
        F.col("earlier.event_id").alias("event_id"),
        F.col("earlier.event_type").alias("event_type"),
        ((micros("later.ts") - micros("earlier.ts")) / 1e6).alias("seconds_before"),
    )


def user_sessions(spark: SparkSession, tables_dir: str, gap: timedelta = HALF_HOUR) -> DataFrame:
    """Each user's visits, parted by more than ``gap`` without events, with length, events and last step."""
    visits = sessions(known_events(spark, tables_dir), "user_id", "ts", gap, ["event_id", "event_type"])
    return visits.select(
        "user_id",
        F.col("start").alias("session_start"),
        F.col("end").alias("session_end"),
        ((micros("end") - micros("start")) / 1e6).alias("seconds"),
        "events",
        F.col("last.event_type").alias("last_type"),
    )


def active_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users of each day, of the 7 days and of the 30 days up to it, from stored daily sketches.

    Counts are within about 1%.  Days are added to the same store by ``add_days`` as they arrive.
    """
    store = f"{run_path(spark, 'active_users_by_day')}/daily"
    add_days(read_table(spark, tables_dir, EVENTS).where("user_id IS NOT NULL"), F.to_date("ts"), "user_id", store)
    return distinct_over_days(spark, store, {"day_users": 1, "week_users": 7, "month_users": 30})


def frequent_event_paths(spark: SparkSession, tables_dir: str, least_share: float = 0.01) -> DataFrame:
    """Step orders that at least ``least_share`` of all visits follow; a visit is a user's calendar day."""
    events = known_events(spark, tables_dir).where("event_type IS NOT NULL")
    steps = F.sort_array(F.collect_list(F.struct("ts", "event_id", "event_type")))
    visits = events.groupBy("user_id", F.to_date("ts").alias("day")).agg(steps.alias("steps"))
    return frequent_paths(visits.select(F.col("steps.event_type").alias("steps")), "steps", least_share)


def event_property_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key of the events' free-form properties with its types, counts and range of numbers."""
    return json_profile(read_table(spark, tables_dir, EVENTS), "props")
