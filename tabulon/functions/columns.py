"""Row-level column expressions, all native Spark functions (no Python UDFs).

They stay inside whole-stage code generation, so they cost the same per row
whether the table has thousands or billions of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Eight columns of the keyed sales table, in file order: name and Spark type.
SALES_COLUMNS = (
    ("invoice_no", "string"),
    ("stock_code", "string"),
    ("description", "string"),
    ("quantity", "int"),
    ("invoice_date", "string"),
    ("unit_price", "double"),
    ("customer_id", "double"),
    ("country", "string"),
)
SALES_NAMES = tuple(name for name, _ in SALES_COLUMNS)
SALES_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in SALES_COLUMNS)
SALES_KEYS = ("invoice_no", "stock_code")
# Columns that must be present for a sales row to be loaded.
SALES_REQUIRED = ("description", "customer_id")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Quantity times unit price as a double, unrounded."""
    return _col(quantity).cast("double") * _col(unit_price).cast("double")


def all_present(cols: Sequence[str]) -> Column:
    """True when every named column is non-null (NaN counts as present)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where all ``cols`` are non-null.

    Unlike ``dropna``, a NaN value is kept: only missing values are dropped.
    """
    return df.where(all_present(cols))


def conform_columns(df: DataFrame, schema: StructType | Sequence[tuple[str, str]]) -> list[Column]:
    """The first columns of ``df`` bound by position to ``schema``'s names and types."""
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields] if isinstance(schema, StructType) else list(schema)
    if len(df.columns) < len(fields):
        raise ValueError(f"expected at least {len(fields)} columns, got {len(df.columns)}")
    return [F.col(f"`{src}`").cast(kind).alias(name) for src, (name, kind) in zip(df.columns, fields)]


def conform(df: DataFrame, schema: StructType | Sequence[tuple[str, str]]) -> DataFrame:
    """Bind the first columns of ``df`` by position to ``schema``'s names and types."""
    return df.select(*conform_columns(df, schema))


def fill_missing(defaults: Mapping[str, object]) -> list[Column]:
    """Columns with nulls replaced by a default; NaN is left as it is."""
    return [F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in defaults.items()]


# A date as year-month-day with 1- or 2-digit month and day, optionally
# followed by a space or 'T' and anything (a time of day, usually), line breaks included.
_DATE_TEXT = r"(?s)^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?\z"


def parse_request_date(text: str | Column) -> Column:
    """Read a request date from text, or null when it is not a calendar date.

    Surrounding white space is ignored.  Text that does not follow
    ``YYYY-M-D`` (optionally followed by a time) or names no real day, such as
    2024-02-30, gives null instead of failing the job.  One anchored extract
    pulls out the date part (empty when the text does not match) and a
    strict parse turns it into a date.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.try_to_date(F.regexp_extract(trimmed, _DATE_TEXT, 1), "yyyy-M-d")


def format_score(score: str | Column) -> Column:
    """Plain decimal text with 1 to 6 fraction digits, half-even rounding.

    No exponent, no grouping, '.' as separator, sign kept (``-0.0``).  A float
    is widened to double first.  Null stays null.
    """
    return F.call_function("format_number", _col(score).cast("double"), F.lit("0.0#####"))


def bracketed(values: Sequence[str | Column]) -> Column:
    """Text ``[v1,v2,...]`` of the values cast to string, null spelt ``null``."""
    parts = [F.coalesce(_col(v).cast("string"), F.lit("null")) for v in values]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
