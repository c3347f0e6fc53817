"""Where jobs keep their outputs, checkpoints and intermediate tables.

On a cluster, ``spark.checkpoint.dir`` names a folder that every executor can reach
(HDFS, S3, a shared mount). Written outputs, snapshots and lineage checkpoints all go
below it, so a lost executor never takes finished work with it. A session without
that setting gets a fresh private folder only when it runs in local mode; a cluster
session without it is a configuration error.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
OUTPUT_DIR_CONF = "bidlens.output.dir"
SUCCESS_MARKER = "_SUCCESS"
#: Rows of narrow tables that go into one file, where their number is known.
ROWS_PER_FILE = 250_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _configured_dir(spark: SparkSession) -> str | None:
    return spark.conf.get(CHECKPOINT_DIR_CONF, None) or None


def _context_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir``, else from a folder already given to
    ``SparkContext.setCheckpointDir``. A local session with neither gets a fresh private
    folder; a cluster session with neither is refused.
    """
    configured = _configured_dir(spark)
    if configured:
        if _context_dir(spark) is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = _context_dir(spark)
    if existing:
        return existing.rstrip("/")
    if not _is_local(spark):
        raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bidlens-"))
    return _context_dir(spark).rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a single file rather than a folder."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def list_folder(spark: SparkSession, path: str) -> list[tuple[str, str, bool]]:
    """``(name, full path, is folder)`` of the entries directly inside ``path``."""
    fs, hpath = _hadoop_path(spark, path)
    return [
        (st.getPath().getName(), st.getPath().toString(), st.isDirectory())
        for st in fs.listStatus(hpath)
    ]


def complete_runs(spark: SparkSession, folder: str) -> dict[str, str]:
    """For each ``<name>=<value>`` in ``folder``, by its value: one run in it whose write was completed.

    Runs of the same value hold the same rows, since each repeats a write that may have failed.
    """
    found = {}
    for name, path, _ in list_folder(spark, folder) if path_exists(spark, folder) else []:
        runs = [run for _, run, _ in list_folder(spark, path) if path_exists(spark, f"{run}/{SUCCESS_MARKER}")]
        if runs:
            found[name.split("=", 1)[1]] = min(runs)
    return found


def new_output_path(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, under the output root, for one sink run."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/bidlens-output"
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root.rstrip('/')}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, most_rows: int | None = None) -> DataFrame:
    """``df`` written once as Parquet below the output root and read back.

    The copy outlives lost executors and is computed once however often it is used. Spark knows its
    size, so it broadcasts a small table and splits hot keys when it joins a large one. The write's shuffle
    files are removed as soon as it ends, so a job of many steps only holds those of one.

    ``most_rows`` bounds the rows that the last shuffle delivers. With it the number of files follows the rows;
    otherwise a table of a few rows can become a file for each shuffle partition.
    """
    spark = df.sparkSession
    if most_rows is not None:
        df = df.coalesce(most_rows // ROWS_PER_FILE + 1)
    path = new_output_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)
