"""A keyed table on plain files: one row per primary key, upserted by batches.

Each write produces a new immutable Parquet version folder under the table
root; a version counts once Spark's commit marker ``_SUCCESS`` is in it.  A
merge reads the latest version and writes the next one, so a table is never
rewritten while it is being read, a failed write leaves the previous version
in place, and re-running a merge for the same version number reproduces the
same folder.

Versions are hash-bucketed on the key (Spark's bucketed Parquet layout; the
bucket count is part of the folder name, ``v<number>-b<buckets>``).  A merge
shuffles only the batch into the table's buckets: the stored side is read
bucket by bucket and joined in place, so the cost of a merge's shuffle grows
with the batch, not with the table.

Rows carry a version column (by default the file they were loaded from).
Within one key the row with the greatest version wins, ties broken by the
greatest remaining values, so loading the same files in any order, or twice,
gives the same table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import SALES_KEYS, SALES_NAMES, SALES_SCHEMA
from tabulon.sources.storage import list_subfolders, path_exists

_FOLDER = re.compile(r"^v(\d{12})(?:-b(\d+))?$")
CATALOG_NAMESPACE = "tabulon_keyed"
# Session setting naming the bucket count of new keyed tables.
BUCKETS_SETTING = "spark.tabulon.keyedTable.buckets"


def pick_winners(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``order`` tuple, compared column by column (nulls lowest).

    Written as ``row_number() = 1`` over a per-key window, which Spark plans
    with a map-side ``WindowGroupLimit``: every task keeps one row per key
    before the shuffle, so a key repeated by millions of rows ships one row
    per task.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return rows.withColumn("_winner", F.row_number().over(w)).where(F.col("_winner") == 1).drop("_winner")


class KeyedTable:
    """A versioned table keyed on ``keys``, stored under ``root``.

    ``buckets`` sets the bucket count of a new table; by default it is the
    session setting :data:`BUCKETS_SETTING` or, failing that, the shuffle
    partition count.  An existing table keeps the count it was written with.
    ``buckets=0`` stores plain, unbucketed Parquet.  ``schema`` declares the
    stored columns (the table's columns plus the version column) so versions
    are read without inference, an empty version included.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = SALES_KEYS,
        columns: Sequence[str] = SALES_NAMES,
        version_col: str = "source_file",
        tie_order: Sequence[str] = ("quantity", "unit_price", "description", "invoice_date", "customer_id", "country"),
        buckets: int | None = None,
        schema: str = SALES_SCHEMA + ", source_file string",
    ):
        self.spark = spark
        self.schema = schema
        self.root = root.rstrip("/")
        self.keys = tuple(keys)
        self.columns = tuple(columns)
        self.version_col = version_col
        self.order = (version_col, *tie_order)
        if buckets is None:
            buckets = int(spark.conf.get(BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")))
        self.buckets = buckets

    # ------------------------------------------------------------ layout

    def _folders(self) -> dict[int, tuple[str, int]]:
        found = {}
        for name in list_subfolders(self.spark, self.root):
            m = _FOLDER.match(name)
            if m:
                found[int(m.group(1))] = (name, int(m.group(2) or 0))
        return found

    def _folder_name(self, version: int, buckets: int) -> str:
        return f"v{version:012d}" + (f"-b{buckets}" if buckets else "")

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        return sorted(
            v for v, (name, _) in self._folders().items() if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS")
        )

    def latest(self, below: int | None = None) -> int | None:
        """The newest committed version, optionally only among those below ``below``."""
        vs = [v for v in self.versions() if below is None or v < below]
        return vs[-1] if vs else None

    def path(self, version: int) -> str:
        """Folder of a stored version."""
        name, _ = self._folders()[version]
        return f"{self.root}/{name}"

    def bucket_count(self, version: int | None = None) -> int:
        """Buckets of a stored version, or of new versions when none is stored."""
        version = self.latest() if version is None else version
        if version is None:
            return self.buckets
        return self._folders()[version][1]

    def _catalog_name(self, path: str) -> str:
        digest = hashlib.sha1(path.encode()).hexdigest()[:20]
        return f"spark_catalog.{CATALOG_NAMESPACE}.kt_{digest}"

    def _ensure_namespace(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS spark_catalog.{CATALOG_NAMESPACE} "
            f"LOCATION '{self.root}/_catalog/{CATALOG_NAMESPACE}.db'"
        )

    # ------------------------------------------------------------ reads

    def read(self, version: int | None = None, columns: Sequence[str] | None = None) -> DataFrame:
        """The stored rows of a version (the latest by default); no rows before the first.

        A bucketed version is declared in the session catalog with its bucket
        layout, so joins and aggregations on the key use it without a shuffle.
        """
        version = self.latest() if version is None else version
        if version is None:
            df = self.spark.createDataFrame([], self.schema)
            return df.select(*columns) if columns else df
        path = self.path(version)
        buckets = self.bucket_count(version)
        if buckets:
            name = self._catalog_name(path)
            self._ensure_namespace()
            cluster = ", ".join(f"`{k}`" for k in self.keys)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({self.schema}) USING parquet "
                f"CLUSTERED BY ({cluster}) INTO {buckets} BUCKETS LOCATION '{path}'"
            )
            df = self.spark.table(name)
        else:
            df = self.spark.read.schema(self.schema).parquet(path)
        return df.select(*columns) if columns else df

    def rows(self, version: int | None = None) -> DataFrame:
        """The table's own columns, without the version column."""
        return self.read(version, self.columns)

    # ------------------------------------------------------------ writes

    def _stored(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns, self.version_col)

    def _write(self, df: DataFrame, version: int, buckets: int) -> int:
        path = f"{self.root}/{self._folder_name(version, buckets)}"
        rows = self._stored(df)
        if buckets:
            self._ensure_namespace()
            name = self._catalog_name(path)
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            (
                rows.write.mode("overwrite")
                .format("parquet")
                .bucketBy(buckets, *self.keys)
                .option("path", path)
                .saveAsTable(name)
            )
        else:
            rows.write.mode("overwrite").parquet(path)
        return version

    def winners(self, batch: DataFrame) -> DataFrame:
        """The row of ``batch`` each key would keep (null keys dropped), in stored layout."""
        return self._winners(batch)

    def _winners(self, batch: DataFrame) -> DataFrame:
        keyed = batch
        for k in self.keys:
            keyed = keyed.where(F.col(k).isNotNull())
        return pick_winners(self._stored(keyed), self.keys, self.order)

    def _bucketed(self, df: DataFrame, buckets: int) -> DataFrame:
        return df.repartition(buckets, *self.keys) if buckets else df

    def load(self, rows: DataFrame, version: int | None = None) -> int:
        """Replace the table by the winners among ``rows``; return the version."""
        base = self.latest()
        version = (base or 0) + 1 if version is None else version
        buckets = self.bucket_count(base)
        return self._write(self._bucketed(self._winners(rows), buckets), version, buckets)

    def _upsert(self, batch: DataFrame, version: int | None, batch_wins: bool) -> int:
        base = self.latest(below=version)
        version = (base or 0) + 1 if version is None else version
        buckets = self.bucket_count(base)
        winners = self._bucketed(self._winners(batch), buckets)
        if base is None:
            return self._write(winners, version, buckets)
        stored = self.read(base)
        # The batch's winners feed the joins and the union: keep them (batch-sized)
        # for the duration of the write instead of recomputing them from the source.
        winners = winners.persist()
        try:
            keys = winners.select(*self.keys)
            untouched = stored.join(keys, list(self.keys), "left_anti")
            if batch_wins:
                fresh = winners
            else:
                rivals = stored.join(keys, list(self.keys), "left_semi")
                fresh = self._bucketed(pick_winners(rivals.unionByName(winners), self.keys, self.order), buckets)
            return self._write(untouched.unionByName(fresh), version, buckets)
        finally:
            winners.unpersist()

    def merge(self, batch: DataFrame, version: int | None = None) -> int:
        """Upsert ``batch``: its row replaces the stored row of every key it holds.

        Keys outside the batch keep their stored row untouched.  Only the
        batch is shuffled (into the table's buckets); when the batch's keys
        are small, adaptive execution broadcasts them after measuring them.
        """
        return self._upsert(batch, version, batch_wins=True)

    def absorb(self, batch: DataFrame, version: int | None = None) -> int:
        """Upsert ``batch`` where the greatest version wins, whatever the arrival order.

        Only the stored rows of keys in the batch compete with it, under the
        same rule as a full load, so absorbing files in any order, or the same
        file twice, ends in the table a full load of all files gives.
        """
        return self._upsert(batch, version, batch_wins=False)

    def register(
        self, catalog: str = "spark_catalog", namespace: str = "sales", table: str = "sales_keyed", version: int | None = None
    ) -> str:
        """Expose a version as ``catalog.namespace.table`` (an external table); return the name."""
        version = self.latest() if version is None else version
        if version is None:
            raise ValueError("the table has no committed version")
        name = f"`{catalog}`.`{namespace}`.`{table}`"
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{catalog}`.`{namespace}` LOCATION '{self.root}/_catalog/{namespace}.db'"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({self.schema}) USING parquet LOCATION '{self.path(version)}'")
        return f"{catalog}.{namespace}.{table}"
