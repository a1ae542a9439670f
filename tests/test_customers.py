"""The repeat-purchase model on made-up customers, and its ranking on held-out days."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tabulon.functions.columns import SALES_SCHEMA
from tabulon.operators.evaluation import roc_auc
from tabulon.plans import customers


def write_sales(spark, folder, sales):
    rows = [(f"{i}", "A", "THING", 2, f"{day} 10:00:00", 1.5, customer, "X", "2023-12-31.csv") for i, (customer, day) in enumerate(sales)]
    rows.append(("C9", "A", "THING", -2, "2023-06-30 10:00:00", 1.5, 1.0, "X", "2023-12-31.csv"))
    rows.append(("99", "A", "THING", 2, "soon", 1.5, 1.0, "X", "2023-12-31.csv"))
    spark.createDataFrame(rows, SALES_SCHEMA + ", source_file string").write.parquet(os.path.join(folder, "invoice_lines.parquet"))


@pytest.mark.parametrize("second,chance", [("2023-04-20", 1.0), ("2023-03-01", 0.0)])
def test_all_did_the_same(spark, scratch, second, chance):
    write_sales(spark, scratch, [(1.0, "2023-01-01"), (1.0, second), (2.0, "2023-05-01")])
    rows = customers.repeat_purchase_model(spark, scratch).orderBy("customer_id").collect()
    last = (dt.date(2023, 5, 1) - dt.date.fromisoformat(second)).days
    assert list(map(tuple, rows)) == [(1.0, last, 2, 6.0, chance), (2.0, 0, 1, 3.0, chance)]


def test_nothing_to_learn_from(spark, scratch):
    write_sales(spark, scratch, [(1.0, "2023-01-01")])
    assert [tuple(row) for row in customers.repeat_purchase_model(spark, scratch).collect()] == [(1.0, 0, 1, 3.0, None)]


def test_ranks_about_as_well_as_the_number_of_invoices(spark, mid_dir):
    purchases = customers.dated_purchases(spark, mid_dir)
    day = purchases.agg(F.max("day")).first()[0] - dt.timedelta(days=30)
    scored = customers.repeat_purchase_model(spark, mid_dir, day)
    again = purchases.where(F.col("day") > F.lit(day)).select("customer_id", F.lit(1).alias("target")).distinct()
    judged = scored.join(again, "customer_id", "left").fillna(0, ["target"]).cache()
    area = lambda name: roc_auc(judged.select(F.col(name).cast("double").alias("score"), "target")).first()[0]
    assert judged.count() > 50 and area("probability") >= area("invoices") - 0.05
