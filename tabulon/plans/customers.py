"""Which customers will buy again soon, learned from what earlier customers did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import line_total
from tabulon.functions.vectors import to_array
from tabulon.plans.sales import invoice_day, keyed_sales
from tabulon.sources.storage import run_path

#: Days within which a customer has to buy again.
AHEAD_DAYS = 30
HABITS = ("recency_days", "invoices", "spend")


def dated_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the keyed sales table that are no cancellations and whose day can be read."""
    rows = keyed_sales(spark, tables_dir).read(columns=["invoice_no", "quantity", "invoice_date", "unit_price", "customer_id"])
    bought = rows.where(~F.col("invoice_no").startswith("C")).withColumn("day", invoice_day())
    return bought.where("day IS NOT NULL").select("customer_id", "invoice_no", "day", line_total().alias("total"))


def habits(purchases: DataFrame, day: dt.date) -> DataFrame:
    """Per customer with purchases up to ``day``: days since the latest one, invoices and spend."""
    return purchases.where(F.col("day") <= F.lit(day)).groupBy("customer_id").agg(
        F.datediff(F.lit(day), F.max("day")).alias("recency_days"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("total").alias("spend"),
    )


def _on_log_scale(customers: DataFrame) -> DataFrame:
    """The habits as model input: a day more or less counts for much only where there are few."""
    return customers.withColumns({f"_{name}": F.signum(name) * F.log1p(F.abs(name)) for name in HABITS})


def repeat_purchase_model(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Each customer's habits up to ``day`` (default: the latest) and chance to buy within the 30 days after it.

    A logistic regression learns from the habits of 30 days earlier and who bought since.
    It is saved under the run folder.  If all of these customers did the same, there is
    nothing to fit and the chance is 1 or 0; without any it is null.
    """
    purchases = dated_purchases(spark, tables_dir)
    day = day or purchases.agg(F.max("day")).first()[0] or dt.date.today()
    before = day - dt.timedelta(days=AHEAD_DAYS)
    since = purchases.where((F.col("day") > F.lit(before)) & (F.col("day") <= F.lit(day)))
    known = habits(purchases, before).join(since.select("customer_id", F.lit(1.0).alias("again")).distinct(), "customer_id", "left")
    known = known.fillna(0.0, ["again"])
    customers = habits(purchases, day)
    least, most = known.agg(F.min("again"), F.max("again")).first()
    if least == most:
        return customers.withColumn("probability", F.lit(least).cast("double"))
    features = VectorAssembler(inputCols=[f"_{name}" for name in HABITS], outputCol="features")
    model = Pipeline(stages=[features, LogisticRegression(labelCol="again", regParam=1e-4)]).fit(_on_log_scale(known))
    model.save(f"{run_path(spark, 'repeat_purchase_model')}/model")
    scored = model.transform(_on_log_scale(customers))
    return scored.select("customer_id", *HABITS, to_array("probability")[1].alias("probability"))
