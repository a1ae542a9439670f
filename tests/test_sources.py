"""Readers and writers: inferred CSV, declared daily CSV, previews, run folders, storage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabulon.functions.columns import SALES_SCHEMA
from tabulon.sources.files import (
    csv_options,
    preview,
    read_csv_inferred,
    read_daily_csv,
    schema_table,
    write_run_parquet,
)
from tabulon.sources.storage import list_subfolders, new_run_id, path_exists, run_path, shared_root


def test_inferred_csv_and_preview(spark, scratch):
    path = os.path.join(scratch, "day.csv")
    # made-up sales lines for the test
    with open(path, "w") as f:
        f.write("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n")
        for i in range(30):
            f.write(f"5{i:05d},8512{i % 3},WHITE HANGING HEART,{i},2023-01-0{1 + i % 9} 08:26:00,2.55,17850,United Kingdom\n")
    df = read_csv_inferred(spark, path)
    kinds = {r.column: r.type for r in schema_table(spark, df).collect()}
    assert kinds["Quantity"] == "int" and kinds["UnitPrice"] == "double" and kinds["Country"] == "string"
    head = preview(df, 5, lambda d: d.where(F.col("Quantity") > 10)).collect()
    assert len(head) == 5 and all(r.Quantity > 10 for r in head)


def test_daily_csv_binds_by_position_and_tags_files(spark, scratch):
    rows = [("1", "A", "X", 1, "2023-01-01 10:00:00", 1.0, 5.0, "Z")]
    for day in ("2023-01-02", "2023-01-01"):
        df = spark.createDataFrame(rows, SALES_SCHEMA).toDF(*[f"header_{i}" for i in range(8)])
        df.coalesce(1).write.options(**csv_options()).csv(os.path.join(scratch, "by-day", f"{day}.csv"))
    read = read_daily_csv(spark, os.path.join(scratch, "by-day"))
    assert read.columns[:8] == [c.split()[0] for c in SALES_SCHEMA.split(", ")]
    files = sorted(r.source_file for r in read.collect())
    assert len(files) == 2 and "2023-01-01.csv" in files[0] and "2023-01-02.csv" in files[1]


def test_run_folders(spark, scratch):
    root = shared_root(spark)
    assert root and path_exists(spark, root)
    a, b = new_run_id(), new_run_id()
    assert a != b
    folder = run_path(spark, "unit", a)
    assert folder.endswith(f"/tabulon/unit/{a}")
    path = write_run_parquet(spark.range(3), os.path.join(scratch, "runs"), "r1")
    write_run_parquet(spark.range(5), os.path.join(scratch, "runs"), "r1")
    assert spark.read.parquet(path).count() == 5
    assert list_subfolders(spark, os.path.join(scratch, "runs")) == ["r1"]


def test_read_delimited_file(spark, scratch):
    from tabulon.sources.files import read_delimited

    path = os.path.join(scratch, "points.tsv")
    # made-up points, one per kind of awkward line
    with open(path, "w", newline="") as f:
        f.write("1.0\t2.0\t3.0\n\n   \n1.0\tNA\t5\r\n1.0\t2.5\n1.0\t1\t2\t9\n")
    got = [tuple(r) for r in read_delimited(spark, path, "dummy double, x double, y double").collect()]
    assert got == [(1.0, 2.0, 3.0), (None, None, None), (1.0, None, 5.0), (1.0, 2.5, None), (1.0, 1.0, 2.0)]
