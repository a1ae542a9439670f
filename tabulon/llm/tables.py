"""Small helpers that the corpus operators share: stored steps and text batches."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabulon.sources.storage import passing_run, run_path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it read back.

    What follows then reads a table instead of repeating the work, and goes on
    after lost executors without going back to the corpus.
    """
    path = run_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """Like ``stored``, but the table's files go at the end of the block.

    What has to outlast the block must be stored by then.
    """
    with passing_run(df.sparkSession, job) as path:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)


def clear_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps whose results are stored.

    Spark does so when the driver's garbage is collected, which on an idle driver may be
    long after; meanwhile the files take up the executors' disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from all columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def record_batch(rows: Sequence[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    """An Arrow batch of ``rows`` with the named columns."""
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def map_texts(
    docs: DataFrame,
    function: Callable[[str], tuple],
    schema: str,
    carry: Iterable[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: the ``carry`` columns, then what ``function`` gives for its text.

    A null text is passed as an empty one.  ``schema`` describes the columns
    that ``function`` adds.  Texts travel to Python in Arrow batches and are
    handled one by one, so memory holds one text's words at a time.
    """
    carry = list(carry)
    kept = docs.select(*carry, text)
    added = [part.split() for part in schema.split(",")]
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    kinds = {name: types[kind] for name, kind in added}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = record_batch([function(value.as_py() or "") for value in batch.column(len(carry))], **kinds)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(carry)], *made.columns], [*carry, *kinds])

    head = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[: len(carry)])
    return kept.mapInArrow(run, f"{head}, {schema}")


def filter_texts(docs: DataFrame, make_test: Callable[[], Callable[[str], bool]], text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text passes the test that ``make_test`` makes for each task."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = make_test()
        for batch in batches:
            yield batch.filter(pa.array([passes(value.as_py() or "") for value in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
