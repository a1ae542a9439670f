"""Event reports against their SQL statements and plain Python over made-up events."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabulon.operators.json_profile import json_profile
from tabulon.operators.sketches import add_days, distinct_over_days
from tabulon.plans import events
from tests.conftest import assert_same_rows

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
EXACT = [
    (events.events_before_purchase, events.EVENTS_BEFORE_PURCHASE_SQL),
    (events.user_sessions, events.USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Made-up events at full minutes, so that ties and exact bounds are common; one user has most of them."""
    rng = random.Random(2)
    start = dt.datetime(2024, 3, 30, 12)
    rows = []
    for i in range(900):
        minutes = rng.randrange(4000) if i % 3 else rng.randrange(40) * 30
        kind = rng.choice(["purchase", "view", "click", None])
        rows.append((i // 2, start + dt.timedelta(minutes=minutes), rng.choice([1, 1, 1, 2, 3]), kind, float(i % 2), None))
    rows += rows[:50] + [(1, None, 1, "purchase", 1.0, None), (2, start, None, "purchase", 1.0, None)]
    folder = str(tmp_path_factory.mktemp("busy"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(os.path.join(folder, "events.parquet"))
    return folder, [row for row in dict.fromkeys(rows) if row[1] and row[2]]


def test_events_before_purchase_by_nested_loop(spark, busy_dir):
    folder, rows = busy_dir
    expected = Counter(
        (p[2], p[0], e[0], e[3], (p[1] - e[1]).total_seconds())
        for p, e in itertools.product(rows, rows)
        if p is not e and p[3] == "purchase" and p[2] == e[2] and dt.timedelta(0) <= p[1] - e[1] <= dt.timedelta(minutes=30)
    )
    assert Counter(map(tuple, events.events_before_purchase(spark, folder).collect())) == expected


def test_user_sessions_by_sorted_loop(spark, busy_dir):
    folder, rows = busy_dir
    visits, last = [], {}
    for row in sorted(rows, key=lambda row: (row[1], row[0], row[3] or "")):
        visit = last.get(row[2])
        if visit is None or row[1] - visit[-1][1] > dt.timedelta(minutes=30):
            visits.append(visit := [])
            last[row[2]] = visit
        visit.append(row)
    expected = {(v[0][2], v[0][1], v[-1][1], (v[-1][1] - v[0][1]).total_seconds(), len(v), v[-1][3]) for v in visits}
    assert set(map(tuple, events.user_sessions(spark, folder).collect())) == expected


def test_active_users(spark, mid_dir):
    rows = spark.read.parquet(os.path.join(mid_dir, "events.parquet")).select(F.to_date("ts").alias("day"), "user_id").distinct().collect()
    counts = events.active_users_by_day(spark, mid_dir).collect()
    assert len(counts) == (max(r.day for r in rows) - min(r.day for r in rows)).days + 1
    for row in counts:
        for days, found in ((1, row.day_users), (7, row.week_users), (30, row.month_users)):
            exact = len({r.user_id for r in rows if 0 <= (row.day - r.day).days < days})
            assert abs(found - exact) <= max(1, 0.03 * exact)


def test_a_new_day_joins_the_stored_ones(spark, scratch):
    store = os.path.join(scratch, "daily")
    users = lambda day, *ids: spark.createDataFrame([(day, i) for i in ids], "day string, user long").withColumn("day", F.to_date("day"))
    add_days(users("2024-02-27", 1, 2, 2), F.col("day"), "user", store)
    add_days(users("2024-03-01", 2, 3), F.col("day"), "user", store)
    add_days(users("2024-03-01", 3, 4), F.col("day"), "user", store)  # late events of a stored day
    rows = distinct_over_days(spark, store, {"one": 1, "three": 3}).orderBy("day").collect()
    assert [(str(r.day), r.one, r.three) for r in rows] == [
        ("2024-02-27", 2, 2), ("2024-02-28", 0, 2), ("2024-02-29", 0, 2), ("2024-03-01", 3, 3)
    ]


def test_frequent_paths_by_listing_all(spark, busy_dir):
    folder, rows = busy_dir
    visits = {}
    for row in sorted((row for row in rows if row[3]), key=lambda row: (row[1], row[0], row[3])):
        visits.setdefault((row[2], row[1].date()), []).append(row[3])
    contains = lambda visit, path: all(step in it for it in [iter(visit)] for step in path)
    expected, level = {}, [()]
    while level:
        level = [path + (step,) for path in level for step in ("purchase", "view", "click")]
        counts = {path: sum(contains(v, path) for v in visits.values()) for path in level}
        level = [path for path in level if counts[path] / len(visits) >= 0.7 and len(path) <= 6]
        expected |= {path: counts[path] for path in level}
    found = {tuple(r.path): r.visits for r in events.frequent_event_paths(spark, folder, 0.7).where(F.size("path") <= 6).collect()}
    assert found == expected and len(found) > 10


def test_json_profile(spark):
    texts = [
        '{"a": 1, "b": {"c": [1, {"d": 2}], "a": null}}', '{"a": -2.5, "A": "x", "b": {"b": {"b": true}}}', '{"a": "1"}', " {} ",
        "[1, 2]", "null", "3e2", "7", None, None, "", "{a: 1}", '{"a": 1, "a": 2}', '{"b": {"c": 1, "c": 1}}', '{"a": 1} x', "1, 0] ", '1, "x": 2', "1} ",
    ]
    counts, numbers = Counter(), {}
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}

    def no_repeats(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def enter(path, value):
        kind = names[type(value)]
        counts[path, kind] += 1
        if kind == "number":
            numbers.setdefault(path, []).append(value)
        for key, inner in value.items() if kind == "object" else ():
            enter((*path, key), inner)

    for text in texts:
        try:
            enter((), json.loads(text, object_pairs_hook=no_repeats))
        except TypeError:
            counts[(), "missing"] += 1
        except ValueError:
            counts[(), "invalid"] += 1
    rows = json_profile(spark.createDataFrame([(t, 1) for t in texts], "props string, value int"), "props").collect()
    assert {(tuple(r.path), r.type): r.rows for r in rows} == counts
    for row in rows:
        assert row.share == row.rows / len(texts)
        known = numbers[tuple(row.path)] if row.type == "number" else None
        assert (row.min_value, row.max_value) == ((min(known), max(known)) if known else (None, None))


def test_no_events(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(scratch, "events.parquet"))
    jobs = events.events_before_purchase, events.user_sessions, events.active_users_by_day, events.frequent_event_paths, events.event_property_profile
    assert [job(spark, scratch).count() for job in jobs] == [0] * 5
