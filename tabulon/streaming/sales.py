"""Daily sales files processed as they arrive (Structured Streaming).

A file source watches the folder of daily CSV files with the declared sales
schema.  The query's checkpoint records which files were taken in which
micro-batch, so a stopped job resumes where it stopped: no file is lost and
none is applied twice.

* :func:`load_sales_stream` upserts every micro-batch into the keyed sales
  table.  Micro-batch ``n`` writes table version ``n + 1`` from the newest
  version below it, so replaying a batch after a failure rewrites the same
  version from the same input.  Rows compete on their file's path, so the
  final table equals a one-shot load whatever the batch boundaries.
* :func:`line_totals_stream` appends one ``[total]`` text line per clean row
  through the file sink, whose commit log makes the output exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulon.functions.columns import SALES_SCHEMA, bracketed, line_total
from tabulon.plans.sales import clean_sales
from tabulon.sources.files import CSV_READ
from tabulon.sources.keyed import KeyedTable


def sales_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of the rows of daily CSV files under ``folder``, tagged with their file."""
    return (
        spark.readStream.schema(SALES_SCHEMA)
        .options(**CSV_READ)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(folder)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def load_sales_stream(
    spark: SparkSession,
    folder: str,
    table_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start upserting the daily files under ``folder`` into the keyed table.

    With ``available_now`` the query processes the files present now, in
    micro-batches of ``files_per_batch`` files, and stops; otherwise it keeps
    watching the folder, looking for new files every ``interval``.
    """
    table = KeyedTable(spark, table_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.absorb(clean_sales(batch), version=batch_id + 1)

    writer = sales_file_stream(spark, folder, files_per_batch).writeStream.foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def line_totals_stream(
    spark: SparkSession,
    folder: str,
    out_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start appending ``[line_total]`` text lines for clean rows of arriving files."""
    rows = clean_sales(sales_file_stream(spark, folder, files_per_batch), keep_source=False)
    lines = rows.select(bracketed([line_total()]).alias("value"))
    writer = lines.writeStream.format("text").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
