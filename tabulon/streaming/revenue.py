"""Revenue per invoice day, kept up to date as daily sales files arrive.

Lines may come in up to a week after their invoice day; then the day is closed, and
later lines are set aside in a table of their own.  Whether a line is late depends on
its own file and invoice day alone, not on what else has arrived, so the result is the
same however many files are taken at once and in whatever order.

Micro-batch n writes three folders under the store, each named for n, so a batch that is
repeated after a failure replaces what it wrote before:

* ``lines/batch=n``: the lines that count of every day the batch has lines for, one per
  invoice and stock code.  A batch reads and rewrites only these days; closed days
  are never touched again.
* ``totals/batch=n``: lines and revenue of these days.  The latest batch of a day holds.
* ``late/batch=n``: the batch's late lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulon.functions.columns import SALES_KEYS, SALES_SCHEMA, line_total
from tabulon.plans.sales import SALES_CLEAN_WITH_SOURCE_SQL, SALES_WINNER_ORDER_SQL, clean_sales, file_day, invoice_day
from tabulon.sources.keyed import KeyedTable, pick_winners
from tabulon.sources.storage import path_exists
from tabulon.streaming.sales import sales_file_stream

#: Days after its invoice day until which a line counts.
OPEN_DAYS = 7
LINES_SCHEMA = f"{SALES_SCHEMA}, source_file string, invoice_day date, batch long"
TOTALS_SCHEMA = "invoice_day date, lines long, revenue double, batch long"

DAILY_REVENUE_SQL = f"""
WITH clean AS (
  SELECT *,
         CAST(coalesce(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'),
                       try_strptime(invoice_date, '%m/%d/%Y %H:%M')) AS DATE) AS invoice_day,
         CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.csv$', 1) AS DATE) AS file_day
  FROM ({SALES_CLEAN_WITH_SOURCE_SQL})),
judged AS (SELECT *, coalesce(file_day > invoice_day + {OPEN_DAYS}, true) AS late FROM clean),
kept AS (
  SELECT invoice_day, quantity * unit_price AS total FROM judged WHERE NOT late
  QUALIFY row_number() OVER (PARTITION BY invoice_day, invoice_no, stock_code ORDER BY {SALES_WINNER_ORDER_SQL}) = 1),
parts AS (
  SELECT invoice_day, 1 AS lines, total, 0 AS late FROM kept
  UNION ALL
  SELECT invoice_day, 0, 0, 1 FROM judged WHERE late)
SELECT invoice_day, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(total) AS DOUBLE) AS revenue, CAST(sum(late) AS BIGINT) AS late_rows
FROM parts GROUP BY invoice_day
"""


def _latest(rows: DataFrame) -> DataFrame:
    """The rows of each invoice day's latest batch."""
    newest = F.max("batch").over(Window.partitionBy("invoice_day"))
    return rows.withColumn("_newest", newest).where("batch = _newest").drop("_newest")


def _add_lines(store: str, batch: DataFrame, number: int) -> None:
    """Take one micro-batch of raw sales lines into the store."""
    spark = batch.sparkSession
    table = KeyedTable(spark, store)
    lines = clean_sales(batch).withColumn("invoice_day", invoice_day()).persist()
    is_late = F.coalesce(F.datediff(file_day(), "invoice_day") > OPEN_DAYS, F.lit(True))
    try:
        lines.where(is_late).write.mode("overwrite").parquet(f"{store}/late/batch={number}")
        fresh = lines.where(~is_late)
        if path_exists(spark, f"{store}/lines"):
            days = [row.invoice_day for row in fresh.select("invoice_day").distinct().collect()]
            stored = spark.read.schema(LINES_SCHEMA).parquet(f"{store}/lines")
            earlier = stored.where(F.col("invoice_day").isin(days) & (F.col("batch") < number))
            totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{store}/totals").where(F.col("batch") < number)
            newest = _latest(totals).select("invoice_day", "batch")
            fresh = fresh.unionByName(earlier.join(newest, ["invoice_day", "batch"], "left_semi").drop("batch"))
        kept = pick_winners(fresh.dropna(subset=list(SALES_KEYS)), ["invoice_day", *SALES_KEYS], table.order)
        path = f"{store}/lines/batch={number}"
        kept.repartition("invoice_day").write.mode("overwrite").partitionBy("invoice_day").parquet(path)
    finally:
        lines.unpersist()
    written = spark.read.schema(LINES_SCHEMA).option("basePath", f"{store}/lines").parquet(path)
    sums = written.groupBy("invoice_day").agg(F.count(F.lit(1)).alias("lines"), F.sum(line_total()).alias("revenue"))
    sums.write.mode("overwrite").parquet(f"{store}/totals/batch={number}")


def update_revenue_stream(
    spark: SparkSession,
    folder: str,
    store: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start taking the daily files that arrive under ``folder`` into the revenue store at ``store``."""
    writer = sales_file_stream(spark, folder, files_per_batch).writeStream
    writer = writer.foreachBatch(lambda batch, number: _add_lines(store, batch, number))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def late_lines(spark: SparkSession, store: str) -> DataFrame:
    """Lines that came too late for their day, or whose day can't be read, as they came."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{store}/late").drop("batch")


def daily_revenue(spark: SparkSession, store: str) -> DataFrame:
    """Per invoice day the lines that count, their revenue, and how many lines came too late."""
    if not path_exists(spark, f"{store}/totals"):
        return spark.createDataFrame([], "invoice_day date, lines long, revenue double, late_rows long")
    none = F.lit(0).cast("long")
    totals = _latest(spark.read.schema(TOTALS_SCHEMA).parquet(f"{store}/totals"))
    late = late_lines(spark, store).groupBy("invoice_day").agg(F.count(F.lit(1)).alias("late_rows"))
    parts = totals.select("invoice_day", "lines", "revenue", none.alias("late_rows")).union(
        late.select("invoice_day", none, F.lit(0.0), "late_rows")
    )
    return parts.groupBy("invoice_day").agg(*(F.sum(name).alias(name) for name in ("lines", "revenue", "late_rows")))
