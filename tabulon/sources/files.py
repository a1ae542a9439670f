"""File readers and writers: CSV, delimited text, Parquet run folders, text.

Schemas are declared wherever the layout is known: inference costs an extra
pass over the files and guesses types (an ISO date becomes a timestamp, a
customer number an integer) that the tables do not use.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, _parse_datatype_string

from tabulon.functions.columns import SALES_SCHEMA, bracketed

# A plain decimal number: optional sign, digits, optional '.' and fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


#: How to read CSV whose values may hold line breaks, quotes and backslashes: quotes
#: within a value are doubled.  Such files aren't split, so each is read by one task.
CSV_READ = {"header": "true", "multiLine": "true", "escape": '"'}


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header line and inferred column types."""
    return spark.read.options(**CSV_READ).option("inferSchema", True).csv(path)


def read_daily_csv(
    spark: SparkSession, path: str, schema: str | StructType = SALES_SCHEMA, source_col: str = "source_file"
) -> DataFrame:
    """Read every CSV file under ``path`` as one table with a declared schema.

    Columns are bound by position, so the header's spelling does not matter.
    Each row is tagged with the file it came from; a daily file's path sorts
    by its day, which makes it usable as the row's load order.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_READ)
        .option("recursiveFileLookup", True)
        .csv(path)
        .withColumn(source_col, F.col("_metadata.file_path"))
    )


def csv_options() -> dict[str, str]:
    """Writer options that keep values exactly: no trimming, null as empty field."""
    return {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
    }


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write CSV with a header; a null becomes an empty, unquoted field."""
    df.write.mode(mode).options(**csv_options()).csv(path)
    return path


def _cell_cast(cell, kind: DataType):
    name = kind.simpleString()
    if name in ("double", "float") or name.startswith("decimal"):
        return F.when(cell.rlike(PLAIN_DECIMAL), cell.cast(kind))
    if name in ("int", "bigint", "smallint", "tinyint"):
        return F.when(cell.rlike(PLAIN_INTEGER), cell.try_cast(kind))
    return cell.cast(kind)


def parse_delimited(lines: DataFrame, schema: str | StructType, sep: str = "\t", line_col: str = "line") -> DataFrame:
    """Split text lines into cells and bind them to a declared schema.

    Empty lines give no row; every other line gives one row.  A line-ending
    carriage return is not part of the last cell.  A missing cell, or a
    numeric cell that is not a plain decimal with '.', is null on its own,
    leaving the row's other cells intact.  Cells past the schema are ignored.
    """
    struct = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    line = F.regexp_replace(F.col(line_col), r"\r\z", "")
    body = lines.select(line.alias("_line")).where(F.col("_line") != "")
    cells = F.split(F.col("_line"), _regex_literal(sep), -1)
    return body.select(
        *[_cell_cast(F.try_element_at(cells, F.lit(i + 1)), f.dataType).alias(f.name) for i, f in enumerate(struct.fields)]
    )


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def read_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str = "\t") -> DataFrame:
    """Read a headerless delimited text file with a declared schema."""
    return parse_delimited(spark.read.text(path).withColumnRenamed("value", "line"), schema, sep)


def write_run_parquet(df: DataFrame, base: str, run_id: str) -> str:
    """Overwrite ``<base>/<run_id>`` with ``df`` as Parquet; return the folder."""
    path = f"{base.rstrip('/')}/{run_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_bracketed_text(df: DataFrame, path: str, cols: Sequence[str], mode: str = "errorifexists") -> str:
    """Write one text line ``[v1,v2,...]`` per row.

    By default the write fails if ``path`` exists, so an earlier result is
    never replaced by accident.
    """
    df.select(bracketed(list(cols)).alias("value")).write.mode(mode).text(path)
    return path


def read_bracketed_text(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read lines written by :func:`write_bracketed_text` back into typed columns."""
    struct = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    inner = F.regexp_extract(F.col("value"), r"^\[(.*)\]$", 1)
    parts = F.split(inner, ",", -1)
    cells = [F.try_element_at(parts, F.lit(i + 1)) for i in range(len(struct.fields))]
    return spark.read.text(path).select(
        *[F.when(c != "null", c).cast(f.dataType).alias(f.name) for c, f in zip(cells, struct.fields)]
    )


def preview(df: DataFrame, n: int = 20, transform: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The first ``n`` rows of ``df``, optionally after ``transform``."""
    out = df.transform(transform) if transform is not None else df
    return out.limit(n)


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows (position, column, type)."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column string, type string")
