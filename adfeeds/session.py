"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Whole files and response bodies are single cells. By default Spark hands a Python worker 64 MB of them at a time,
# which it holds beside what it makes of them.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Settings every job expects: UTC time, adaptive execution with skew handling, little data at a time in Python workers.
SESSION_CONF = {
    **SMALL_ARROW_BATCHES,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "adfeeds", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``, which a cluster sets to shared storage. Only a
    session whose executors run in this process may do without: it gets a new folder of its
    own.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", context.master):
        root = tempfile.mkdtemp(prefix="adfeeds-checkpoints-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system. Storage errors are raised, not taken for absence."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` on its own file system, local or not; an existing folder stays."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(found)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(found, True)
