"""Daily score batches exported to CSV as they arrive (Structured Streaming).

Each arriving Parquet batch of raw score rows is typed (request date parsed,
unreadable dates null) and its scores printed as plain decimal text, then
appended to a CSV folder with a header.  The file sink's commit log and the
query checkpoint make a restart resume without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabulon.plans.scores import formatted_scores, type_scores
from tabulon.sources.files import csv_options

RAW_SCORE_SCHEMA = "request_date_str string, msisdn_hash string, dummy_score float"


def score_batch_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of raw score rows from Parquet files arriving under ``folder``."""
    return (
        spark.readStream.schema(RAW_SCORE_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def export_scores_stream(
    spark: SparkSession,
    folder: str,
    out_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start exporting arriving score batches as CSV (header, null score empty)."""
    rows = formatted_scores(type_scores(score_batch_stream(spark, folder, files_per_batch)))
    writer = rows.writeStream.format("csv").options(**csv_options())
    writer = writer.option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
