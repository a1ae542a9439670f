"""What free-form JSON columns hold: every key with its types, counts and range of numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.sources.storage import run_path

#: Starts of the type names that Spark gives to parsed values, and the JSON types they stand for.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def parsed(text: str) -> Column:
    """The JSON value of a text, or null if anything in the text isn't part of one valid value.

    Spark's parser stops after the first value and passes over what follows.  Within an
    object and within an array, though, what follows is an error in one of the two.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(text), F.lit("}")))
    in_array = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.v", "variant"))


def json_type(value: Column) -> Column:
    """The JSON type of a parsed value."""
    kind = F.schema_of_variant(value)
    named = F.lit("number")
    for start, name in JSON_TYPES.items():
        named = F.when(kind.startswith(start), name).otherwise(named)
    return named


def json_profile(df: DataFrame, text: str) -> DataFrame:
    """One row per path of keys and type: ``path``, ``type``, ``rows``, ``share``, ``min_value``, ``max_value``.

    The empty path stands for the whole text; it also has type ``missing`` for nulls and
    ``invalid`` for text that isn't JSON or repeats a key within an object.  Objects within
    objects are entered, arrays aren't.  ``share`` is that of all rows of ``df``.  Objects are
    opened level by level, and only those that hold objects are stored for the next one.
    """
    spark = df.sparkSession
    folder = run_path(spark, "json_profile")
    counted = {"rows": F.count(F.lit(1))}
    counted |= {name: function(F.when(F.col("type") == "number", F.try_variant_get("value", "$", "double"))) for name, function in (("min_value", F.min), ("max_value", F.max))}
    counted = [column.alias(name) for name, column in counted.items()]

    value = df.select(F.col(text).alias("text")).select("text", parsed("text").alias("value"))
    whole = F.when(F.col("text").isNull(), "missing").when(F.col("value").isNull(), "invalid").otherwise(json_type(F.col("value")))
    level = value.select(F.array().cast("array<string>").alias("path"), whole.alias("type"), "value")
    depth = 0
    while True:
        level.groupBy("path", "type").agg(*counted).write.parquet(f"{folder}/counts/level={depth}")
        inner = level.where("type = 'object'")
        inner.select("path", "value").write.parquet(f"{folder}/objects-{depth}")
        objects = spark.read.schema("path array<string>, value variant").parquet(f"{folder}/objects-{depth}")
        if objects.isEmpty():
            break
        inside = objects.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).select("key", F.col("value").alias("held")))
        level = inside.select(F.array_append("path", F.col("key")).alias("path"), json_type(F.col("held")).alias("type"), F.col("held").alias("value"))
        depth += 1
    counts = spark.read.schema("path array<string>, type string, rows long, min_value double, max_value double").parquet(f"{folder}/counts")
    total = counts.where(F.size("path") == 0).agg(F.sum("rows")).first()[0]
    return counts.select("path", "type", "rows", (F.col("rows") / F.lit(total)).alias("share"), "min_value", "max_value")
