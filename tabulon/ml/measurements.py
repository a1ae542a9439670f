"""Encoding of per-part measurements for a pass/fail classifier.

Categorical codes and numeric measurements of each manufactured part are
joined on the part id, missing values are filled with defaults, the code is
indexed by falling frequency and one-hot encoded, and the code's encoding is
assembled with three numeric measurements into the feature vector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import fill_missing

CODE_COL = "st22_f545"
NUMERIC_COLS = ("st0_f0", "st0_f2", "st0_f4")
# Defaults for missing measurements: the code 'NA', a measurement 0.0.
MEASURE_DEFAULTS = {CODE_COL: "NA", "st0_f0": 0.0, "st0_f2": 0.0, "st0_f4": 0.0}


def measurement_rows(codes: DataFrame, values: DataFrame, label: str = "response") -> DataFrame:
    """Parts present in both tables with label and filled measurements.

    Missing values get :data:`MEASURE_DEFAULTS`; a NaN measurement is kept.
    """
    joined = codes.select("id", CODE_COL).join(values.select("id", label, *NUMERIC_COLS), "id", "inner")
    return joined.select("id", F.col(label).cast("double").alias("label"), *fill_missing(MEASURE_DEFAULTS))


def category_index(rows: DataFrame, col: str = CODE_COL) -> DataFrame:
    """Each distinct value with its row count and frequency rank from 0.0.

    Ties go to the smaller value, the order ``StringIndexer`` uses with
    ``frequencyDesc``.  Only the distinct values are ranked.
    """
    counts = rows.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("category")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("category").asc())) - 1
    return counts.select("category", "rows", rank.cast("double").alias("code_index"))


def indexer(col: str = CODE_COL, out: str = "code_index") -> StringIndexer:
    """Index by falling frequency; unseen and null values drop their row."""
    return StringIndexer(inputCol=col, outputCol=out, handleInvalid="skip", stringOrderType="frequencyDesc")


def one_hot(col: str = "code_index", out: str = "encoded") -> OneHotEncoder:
    """n categories in n - 1 slots; the last category encodes as all zeros."""
    return OneHotEncoder(inputCols=[col], outputCols=[out], dropLast=True)


def assembler(inputs: Sequence[str] = ("encoded", *NUMERIC_COLS), out: str = "features") -> VectorAssembler:
    """Concatenate the encoding and the numeric measurements, NaN kept."""
    return VectorAssembler(inputCols=list(inputs), outputCol=out, handleInvalid="keep")


def encoding_stages() -> list:
    """The three feature stages, in pipeline order."""
    return [indexer(), one_hot(), assembler()]
