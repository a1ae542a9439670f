"""Score handling: type daily score rows, store them, export them as text.

Daily scores arrive as ``(request_date_str, msisdn_hash, dummy_score)`` with
the date as text.  Storing parses the date (unreadable text becomes null, it
never fails the job) and writes Parquet into a run folder; exporting prints
each score as plain decimal text and writes CSV.  Functions taking
``(spark, tables_dir)`` read the ``score_batches`` table of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import format_score, parse_request_date
from tabulon.sources.files import CSV_READ, write_csv, write_run_parquet
from tabulon.sources.storage import job_path, new_run_id, run_path
from tabulon.sources.tables import read_table

SCORE_BATCHES = "score_batches"
STORED_SCHEMA = "request_date date, msisdn_hash string, dummy_score float"
EXPORTED_SCHEMA = "request_date date, msisdn_hash string, dummy_score string"

_DATE_SQL = r"(?s)^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T].*)?$"
_TYPED_SQL = rf"""
WITH t AS (
  SELECT regexp_replace(request_date_str, '^\s+|\s+$', '', 'g') AS s, request_date_str, msisdn_hash, dummy_score
  FROM score_batches)
SELECT CASE WHEN regexp_matches(s, '{_DATE_SQL}')
            THEN try_cast(regexp_extract(s, '{_DATE_SQL}', 1) || '-' || lpad(regexp_extract(s, '{_DATE_SQL}', 2), 2, '0')
                          || '-' || lpad(regexp_extract(s, '{_DATE_SQL}', 3), 2, '0') AS DATE) END AS request_date,
       request_date_str, msisdn_hash, dummy_score
FROM t
"""

SCORES_STORE_SQL = f"SELECT request_date, msisdn_hash, dummy_score FROM ({_TYPED_SQL})"

SCORE_DATE_REJECTS_SQL = f"SELECT request_date_str, msisdn_hash, dummy_score FROM ({_TYPED_SQL}) WHERE request_date IS NULL"

SCORES_EXPORT_SQL = f"""
SELECT request_date, msisdn_hash,
       regexp_replace(printf('%.6f', CAST(dummy_score AS DOUBLE)), '0{{1,5}}$', '') AS dummy_score
FROM ({SCORES_STORE_SQL})
"""

DAILY_SCORE_STATS_SQL = f"""
SELECT request_date, count(*) AS rows, count(dummy_score) AS scored,
       avg(CAST(dummy_score AS DOUBLE)) AS mean_score
FROM ({SCORES_STORE_SQL})
GROUP BY request_date
"""


def type_scores(raw: DataFrame) -> DataFrame:
    """Score rows with the request date parsed; every input row is kept."""
    return raw.select(
        parse_request_date("request_date_str").alias("request_date"),
        F.col("msisdn_hash"),
        F.col("dummy_score").cast("float").alias("dummy_score"),
    )


def date_rejects(raw: DataFrame) -> DataFrame:
    """Raw score rows whose request date text is not a readable date, unchanged."""
    return raw.where(parse_request_date("request_date_str").isNull()).select(
        "request_date_str", "msisdn_hash", "dummy_score"
    )


def store_scores(spark: SparkSession, raw: DataFrame, base: str, run_id: str | None = None) -> DataFrame:
    """Type ``raw`` score rows and overwrite ``<base>/<run_id>`` with them as Parquet."""
    path = write_run_parquet(type_scores(raw), base, run_id or new_run_id())
    return spark.read.parquet(path)


def formatted_scores(stored: DataFrame) -> DataFrame:
    """Stored scores with ``dummy_score`` printed as plain decimal text."""
    return stored.select("request_date", "msisdn_hash", format_score("dummy_score").alias("dummy_score"))


def export_scores(spark: SparkSession, stored: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the formatted scores as CSV; read the export back."""
    write_csv(formatted_scores(stored), path)
    return spark.read.schema(EXPORTED_SCHEMA).options(**CSV_READ).csv(path)


def daily_stats(stored: DataFrame) -> DataFrame:
    """Rows, scored rows and mean score per request date (null dates grouped)."""
    return stored.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("dummy_score").alias("scored"),
        F.avg(F.col("dummy_score").cast("double")).alias("mean_score"),
    )


def scores_store(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Typed score rows stored as Parquet in a run folder, read back."""
    return store_scores(spark, read_table(spark, tables_dir, SCORE_BATCHES), job_path(spark, "scores_store"), run_id)


def scores_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scores exported as CSV with plain decimal score text, read back."""
    folder = run_path(spark, "scores_export")
    stored = store_scores(spark, read_table(spark, tables_dir, SCORE_BATCHES), folder, "stored")
    return export_scores(spark, stored, f"{folder}/export")


def score_date_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows set aside because their request date cannot be read."""
    return date_rejects(read_table(spark, tables_dir, SCORE_BATCHES))


def daily_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request date: rows, scored rows and mean score of the typed rows."""
    return daily_stats(type_scores(read_table(spark, tables_dir, SCORE_BATCHES)))
