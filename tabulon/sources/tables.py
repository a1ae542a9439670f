"""Named Parquet tables in one folder, and typed tables built from rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Parquet keeps the schema in the file footer, and the scan prunes columns
    and pushes filters down, so callers select only what they need.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def from_rows(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Build a typed table from in-memory rows (tuples or dicts) and a schema."""
    return spark.createDataFrame(list(rows), schema=schema)


def read_format(
    spark: SparkSession, fmt: str, options: Mapping[str, str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Scan a table through any data source (``parquet``, a connector's format name, ...).

    Selecting ``columns`` right away lets the source prune the rest.
    """
    df = spark.read.format(fmt).options(**dict(options)).load()
    return df.select(*columns) if columns else df
