"""Run folders and small file-system helpers.

Jobs that write (score snapshots, saved models, text exports, keyed-table
versions) put their output under the cluster's shared folder, the one named by
``spark.checkpoint.dir``.  On a local session without that setting a private
temporary folder is used instead; on a cluster the setting is required, because
a machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder of this application, setting it up if needed.

    The folder is Spark's checkpoint folder, so ``DataFrame.checkpoint()`` and
    the jobs' own outputs live side by side.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabulon-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    return sc.getCheckpointDir()


def new_run_id() -> str:
    """A sortable, unique run id: UTC time plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def tables_run_id(tables_dir: str) -> str:
    """A run name tied to a tables folder, so jobs over the same tables share a run."""
    return "tables-" + hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def job_path(spark: SparkSession, job: str) -> str:
    """Folder holding the runs of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tabulon/{job}"


def run_path(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """Folder for one run of ``job`` under the shared root."""
    return f"{job_path(spark, job)}/{run_id or new_run_id()}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


@contextmanager
def passing_run(spark: SparkSession, job: str) -> Iterator[str]:
    """A new run folder of ``job`` that goes, with what was written there, at the end of the block."""
    path = run_path(spark, job)
    try:
        yield path
    finally:
        fs, hpath = _fs_and_path(spark, path)
        fs.delete(hpath, True)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
