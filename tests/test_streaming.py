"""Streaming jobs: stop and restart must neither lose nor repeat input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabulon.functions.columns import SALES_SCHEMA
from tabulon.plans import sales, scores
from tabulon.sources.files import csv_options, read_bracketed_text
from tabulon.sources.keyed import KeyedTable
from tabulon.streaming import revenue
from tabulon.streaming.revenue import daily_revenue, late_lines, update_revenue_stream
from tabulon.streaming.sales import line_totals_stream, load_sales_stream
from tabulon.streaming.scores import RAW_SCORE_SCHEMA, export_scores_stream

# made-up daily sales files for the test
DAYS = {
    "2023-01-01": [
        ("100", "A1", "THING", 1, "2023-01-01 10:00:00", 1.5, 17.0, "X"),
        ("100", "A1", "THING", 3, "2023-01-01 10:00:00", 1.5, 17.0, "X"),
        ("101", "B2", None, 2, "2023-01-01 11:00:00", 2.0, 18.0, "X"),
    ],
    "2023-01-02": [
        ("100", "A1", "THING", 2, "2023-01-01 10:00:00", 1.5, 17.0, "X"),
        ("102", "C3", "OTHER  ", 5, "1/2/2023 9:05", -1.0, 19.0, "Y"),
    ],
    "2023-01-03": [
        ("103", "A1 ", 'LATE\nor "later"\\', 1, None, 0.0, 20.0, "Y"),
        ("100", "A1", "THING", 2, "2023-01-01 10:00:00", 1.5, 17.0, "X"),
    ],
}


def _stage(spark, root, days):
    for day in days:
        df = spark.createDataFrame(DAYS[day], SALES_SCHEMA)
        df.coalesce(1).write.options(**csv_options()).csv(os.path.join(root, f"{day}.csv"))


def test_sales_stream_resumes_and_matches_batch_load(spark, scratch):
    files = os.path.join(scratch, "files")
    table_root = os.path.join(scratch, "table")
    checkpoint = os.path.join(scratch, "checkpoint")
    _stage(spark, files, ["2023-01-01", "2023-01-02"])
    load_sales_stream(spark, files, table_root, checkpoint).awaitTermination()
    first = KeyedTable(spark, table_root).rows().collect()
    assert {(r.invoice_no, r.stock_code): r.quantity for r in first} == {("100", "A1"): 2, ("102", "C3"): 5}
    _stage(spark, files, ["2023-01-03"])
    load_sales_stream(spark, files, table_root, checkpoint).awaitTermination()
    streamed = sorted(KeyedTable(spark, table_root).rows().collect())
    batch = sorted(sales.load_sales_files(spark, files, os.path.join(scratch, "batch")).collect())
    assert streamed == batch
    assert [r.description for r in streamed if r.invoice_no == "103"] == ['LATE\nor "later"\\']
    # a restart with nothing new changes nothing
    load_sales_stream(spark, files, table_root, checkpoint).awaitTermination()
    assert sorted(KeyedTable(spark, table_root).rows().collect()) == batch


def test_line_totals_stream_exactly_once(spark, scratch):
    files = os.path.join(scratch, "files")
    out = os.path.join(scratch, "out")
    checkpoint = os.path.join(scratch, "checkpoint")
    _stage(spark, files, ["2023-01-01"])
    line_totals_stream(spark, files, out, checkpoint).awaitTermination()
    _stage(spark, files, ["2023-01-02", "2023-01-03"])
    line_totals_stream(spark, files, out, checkpoint, files_per_batch=2).awaitTermination()
    line_totals_stream(spark, files, out, checkpoint).awaitTermination()
    got = sorted(r.line_total for r in read_bracketed_text(spark, out, "line_total double").collect())
    want = sorted(r.line_total for r in sales.line_totals_from_files(spark, files, os.path.join(scratch, "b")).collect())
    assert got == want and len(got) == 6


def test_score_export_stream(spark, scratch):
    folder = os.path.join(scratch, "batches")
    out = os.path.join(scratch, "out")
    checkpoint = os.path.join(scratch, "checkpoint")
    # made-up subscriber ids and scores for the test
    first = [("2020-10-28", "k1", 0.000479), ("2020-10-27", "k4", None)]
    second = [("2020-13-01", "k5", 1.0), (" 2020-10-27", "k3", 0.0001)]
    spark.createDataFrame(first, RAW_SCORE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "b1"))
    export_scores_stream(spark, folder, out, checkpoint).awaitTermination()
    spark.createDataFrame(second, RAW_SCORE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "b2"))
    export_scores_stream(spark, folder, out, checkpoint).awaitTermination()
    back = spark.read.schema(scores.EXPORTED_SCHEMA).option("header", True).csv(out)
    got = sorted((str(r.request_date), r.msisdn_hash, r.dummy_score) for r in back.collect())
    assert got == [
        ("2020-10-27", "k3", "0.0001"),
        ("2020-10-27", "k4", None),
        ("2020-10-28", "k1", "0.000479"),
        ("None", "k5", "1.0"),
    ]


def test_sales_stream_watches_its_folder(spark, scratch):
    files = os.path.join(scratch, "files")
    table_root = os.path.join(scratch, "table")
    os.makedirs(files)
    query = load_sales_stream(
        spark, files, table_root, os.path.join(scratch, "checkpoint"), available_now=False, interval="1 second"
    )
    try:
        _stage(spark, files, ["2023-01-01"])
        query.processAllAvailable()
        assert KeyedTable(spark, table_root).rows().count() == 1
        _stage(spark, files, ["2023-01-02", "2023-01-03"])
        query.processAllAvailable()
    finally:
        query.stop()
    streamed = sorted(KeyedTable(spark, table_root).rows().collect())
    batch = sorted(sales.load_sales_files(spark, files, os.path.join(scratch, "batch")).collect())
    assert streamed == batch


def test_daily_revenue_whatever_the_batches(spark, scratch):
    # Made-up lines: corrected, sent again, a week late, more than a week late, and without a readable day.
    line = lambda invoice, quantity, day: (invoice, "A1", "THING", quantity, day, 2.0, 17.0, "X")
    days = {
        "2023-01-01": [line("1", 1, "2023-01-01 10:00:00"), line("1", 3, "2023-01-01 10:00:00"), line("2", 1, "1/1/2023 9:05")],
        "2023-01-02": [line("2", 5, "1/1/2023 9:05"), line("3", 1, "2023-01-02 08:00:00"), line("4", 1, "soon")],
        "2023-01-08": [line("5", 7, "2023-01-01 11:00:00"), line("1", 9, "2023-01-08 10:00:00")],
        "2023-01-09": [line("1", 8, "2023-01-01 10:00:00"), line("1", 8, "2023-01-01 10:00:00"), line("6", 1, "2022-12-01 10:00:00")],
    }
    expected = {("2023-01-01", 3, 30.0, 2), ("2023-01-02", 1, 2.0, 0), ("2023-01-08", 1, 18.0, 0), ("2022-12-01", 0, 0.0, 1), ("None", 0, 0.0, 1)}
    for files_per_batch, halves in ((1, 2), (10, 1)):
        root = os.path.join(scratch, str(files_per_batch))
        files, store, checkpoint = (os.path.join(root, name) for name in ("files", "store", "checkpoint"))
        for part in range(halves):  # the second half arrives after a stop
            for day, rows in list(days.items())[part::halves]:
                spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1).write.options(**csv_options()).csv(os.path.join(files, f"{day}.csv"))
            update_revenue_stream(spark, files, store, checkpoint, files_per_batch).awaitTermination()
        assert {(str(r.invoice_day), r.lines, r.revenue, r.late_rows) for r in daily_revenue(spark, store).collect()} == expected
        assert sorted(r.invoice_no for r in late_lines(spark, store).collect()) == ["1", "1", "4", "6"]


def test_a_repeated_batch_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([("1", "A1", "THING", 2, "2023-01-01 10:00:00", 2.0, 17.0, "X")], SALES_SCHEMA)
    rows = rows.withColumn("source_file", F.lit("2023-01-02.csv"))
    for number in (0, 0, 1, 1):
        revenue._add_lines(scratch, rows, number)
    assert [tuple(r)[1:] for r in daily_revenue(spark, scratch).collect()] == [(1, 4.0, 0)]
