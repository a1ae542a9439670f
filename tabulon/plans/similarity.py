"""Lookups of similar items over the stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.operators import neighbours
from tabulon.sources.tables import read_table


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most similar vectors of every stored vector."""
    return neighbours.nearest_vectors(read_table(spark, tables_dir, "embeddings"), k)
