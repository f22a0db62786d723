"""Session and storage helpers.

Derived tables, models and stream checkpoints are written below a shared folder that every
executor can reach. On a cluster that folder is the one named by ``spark.checkpoint.dir``; the
library reads it from the session. Only a session with a local master, where all tasks run on one
machine, gets a temporary folder when none is set.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "tidemark",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on: UTC time, AQE, no web UI.

    The number of shuffle partitions stays as configured unless one is given.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()

# Rows pass between the JVM and Python in batches of about this size. Each task holds a batch several times
# over, and rows of megabytes fill whatever size is allowed.
BATCH_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 6_000_000


def prepare(spark: SparkSession) -> None:
    """What every job needs of its session: months, days and ticks in UTC, small batches, and the package on workers.

    A size of batches that the session sets itself is kept.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, str(BATCH_BYTES))
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Make ``tidemark`` importable in Python workers (as ``--py-files`` would), once per context.

    Vectorised UDFs and grouped-map functions are pickled by reference to their module, so
    executors need the package. The package folder is zipped on the driver and added with
    ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tidemark-pkg-"), "tidemark.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for derived tables: ``spark.checkpoint.dir`` of the session."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.split("[")[0] == "local":
        # One machine runs everything, so its own temporary folder is shared by all of it.
        value = tempfile.mkdtemp(prefix="tidemark-shared-")
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job (never reused or cleared)."""
    return f"{shared_dir(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """``df`` written once to the shared folder and read back, with a short lineage.

    It is stored by column, so steps that go through it again and again read only what they need.
    """
    path = new_run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
