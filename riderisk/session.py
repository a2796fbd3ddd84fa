"""Session settings and shared storage locations.

Every job in this package runs on a plain ``SparkSession``.  The helpers here
pin the settings the jobs rely on (ANSI SQL, UTC wall-clock time, adaptive
execution) and locate the shared folder where jobs cut lineage or store their
tables.  That folder is the one the cluster names in ``spark.checkpoint.dir``;
only when it is unset (a laptop or a test) does the package pick a fresh local
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs assume.  Wall-clock timestamps are never shifted, so the
# session zone is pinned to UTC; ANSI mode keeps bad casts loud, and every
# tolerant parse goes through try_* functions instead.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

STORE_CONF_KEY = "spark.riderisk.store"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "riderisk", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs assume to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing a local one only if unset."""
    context = spark.sparkContext
    current = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="riderisk-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(current)
    return context.getCheckpointDir().rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Folder under which jobs store their tables and reports.

    ``spark.riderisk.store`` names it explicitly; otherwise it lives inside the
    shared checkpoint folder.
    """
    root = spark.conf.get(STORE_CONF_KEY, None)
    if not root:
        root = checkpoint_dir(spark) + "/riderisk-store"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, unique across runs."""
    return f"{store_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder of a job's tables.

    With ``spark.riderisk.store`` set it is the same in every run, so each run
    replaces or continues the last; otherwise it is a fresh one.
    """
    if spark.conf.get(STORE_CONF_KEY, None):
        return f"{store_root(spark)}/{job}"
    return new_run_dir(spark, job)


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to a run folder of their own and read them back.

    For what several later steps read: unlike a cached table it outlives lost
    executors and takes no memory once the result has been used.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "steps")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def computed_once(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns that are dear to compute and that a filter reads next.

    Spark moves a filter in front of a plain selection and computes its columns
    there again, once for every mention; it doesn't move one in front of an ``inline``.
    """
    return rows.select(F.inline(F.array(F.struct(*columns))))


@contextmanager
def compiled_in_parts(spark: SparkSession) -> Iterator[None]:
    """For writing rows with many computed columns: keep the code that Spark generates for them fast.

    The JVM interprets methods of more than 8000 bytes instead of compiling them.
    Below that limit Spark puts the columns of a wide row into several methods.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, "8000")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be inspected with ``os``."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a folder or file exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if os.path.isdir(local_path(base)) and not os.path.exists(local_path(candidate)):
        return f"{base}/{name}"
    return candidate
