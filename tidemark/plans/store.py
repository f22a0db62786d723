"""Derived tables written once per session and reused by later jobs.

The offline build writes the observation table, the baselines and the zone history once; the
serving jobs share one table of scored readings. Each is stored as Parquet below the session's
shared folder and read back, which also cuts the lineage of long plans (a lost executor re-reads
the stored files instead of recomputing the whole chain).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_run_dir

_STORED: dict[tuple[str, str, str], str] = {}


def input_state(spark: SparkSession, data_dir: str) -> str:
    """Names, sizes and times of the folder's table files, so that changed input is built anew."""
    root = spark._jvm.org.apache.hadoop.fs.Path(data_dir.rstrip("/"))
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    seen = []
    for table in fs.listStatus(root):
        for f in fs.listStatus(table.getPath()) if table.isDirectory() else [table]:
            seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return f"{root} {hash(tuple(sorted(seen)))}"


def _key(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    return (spark.sparkContext.applicationId, input_state(spark, data_dir), name)


def register(spark: SparkSession, data_dir: str, name: str, path: str) -> None:
    """Record that ``name`` for ``data_dir`` is stored at ``path`` for the rest of the session."""
    _STORED[_key(spark, data_dir, name)] = path


def lookup(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Where ``name`` for ``data_dir`` was stored in this session, if it was."""
    return _STORED.get(_key(spark, data_dir, name))


def materialized(spark: SparkSession, data_dir: str, name: str,
                 build: Callable[[], DataFrame]) -> DataFrame:
    """The stored copy of ``name`` derived from ``data_dir``, building and writing it on first use."""
    key = _key(spark, data_dir, name)
    path = _STORED.get(key)
    if path is None:
        path = new_run_dir(spark, name)
        build().write.mode("error").parquet(path)
        _STORED[key] = path
    return spark.read.parquet(path)
