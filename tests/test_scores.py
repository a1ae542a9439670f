"""Score storage and export against their SQL statements and edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tabulon.functions.columns import format_score, parse_request_date
from tabulon.plans import scores
from tests.conftest import assert_same_rows

EXACT = [
    (scores.scores_store, scores.SCORES_STORE_SQL),
    (scores.scores_export, scores.SCORES_EXPORT_SQL),
    (scores.score_date_rejects, scores.SCORE_DATE_REJECTS_SQL),
    (scores.daily_score_stats, scores.DAILY_SCORE_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


DATES = [
    ("2024-01-15", dt.date(2024, 1, 15)),
    (" 2024-01-15 ", dt.date(2024, 1, 15)),
    ("2024-1-5", dt.date(2024, 1, 5)),
    ("2024-01-15T00:00:00", dt.date(2024, 1, 15)),
    ("2024-01-15 08:30", dt.date(2024, 1, 15)),
    ("2024-01-15 08:30\nnote\n", dt.date(2024, 1, 15)),
    ("2024-01-15\nnote", None),
    ("2024-02-30", None),
    ("2024/01/15", None),
    ("15.01.2024", None),
    ("", None),
    ("unknown", None),
    ("2024-01-15x", None),
]


def test_parse_request_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    assert [r.d for r in df.select(parse_request_date("t").alias("d")).collect()] == [d for _, d in DATES]


FORMATS = [
    (1.0, "1.0"),
    (1234567.5, "1234567.5"),
    (1e-7, "0.0"),
    (-1e-9, "-0.0"),
    (0.0078125, "0.007812"),
    (0.0234375, "0.023438"),
    (0.000479, "0.000479"),
    (None, None),
]


def test_format_score(spark):
    df = spark.createDataFrame([(v,) for v, _ in FORMATS], "v double")
    assert [r.s for r in df.select(format_score("v").alias("s")).collect()] == [s for _, s in FORMATS]


def test_export_writes_null_as_empty_field(spark, scratch):
    rows = spark.createDataFrame([(dt.date(2020, 10, 27), "k4", None), (dt.date(2020, 10, 28), "k1", 0.000479)],
                                 scores.STORED_SCHEMA)
    out = os.path.join(scratch, "export")
    scores.export_scores(spark, rows, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert "2020-10-27,k4,\n" in text and "2020-10-28,k1,0.000479\n" in text
    assert text.startswith("request_date,msisdn_hash,dummy_score\n")
