"""Append-only logs written by streaming micro-batches, exactly once.

Every micro-batch writes its rows into its own ``epoch=<id>`` folder of each table, then commits all of
them at once with one small manifest file. A manifest names the segments that make up each log up to
its batch, so

* readers see whole batches only, and all tables of a stream as of the same batch;
* a batch finds what the one before it left behind (``state``) in one file, however long the log is;
* a batch that was committed before a failure is not done again.

Small epochs are merged as they pile up: ten segments of one size become one of the next. A log of
a million batches is then read from a few dozen folders.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFESTS, MERGED = "_manifests", "_merged"
SEGMENTS_TO_MERGE = 10
# Segments of ten to the power of this many epochs are large enough to stay as they are.
LARGEST_MERGE = 3


def _file(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _manifest(log_dir: str, epoch: int) -> str:
    return f"{log_dir}/{MANIFESTS}/{epoch:012d}.json"


def read_manifest(spark: SparkSession, log_dir: str, epoch: int | None = None) -> dict | None:
    """The manifest of a batch (by default the newest): ``epoch``, ``tables`` and ``state``; None if there is none."""
    if epoch is None:
        fs, folder = _file(spark, f"{log_dir}/{MANIFESTS}")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        known = [n for n in names if n.endswith(".json") and not n.startswith(".")]
        if not known:
            return None
        epoch = int(max(known).removesuffix(".json"))
    fs, path = _file(spark, _manifest(log_dir, epoch))
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def commit(spark: SparkSession, log_dir: str, epoch: int, tables: dict[str, dict], state: dict | None = None) -> None:
    """Adds this batch's folders to the logs. ``tables`` maps names to the options they are written with.

    The manifest is written aside and renamed, so it appears whole.
    """
    before = (read_manifest(spark, log_dir, epoch - 1) or read_manifest(spark, log_dir) or {}).get("tables", {})
    now = {}
    for name, options in tables.items():
        segments = before.get(name, []) + [{"path": f"{name}/epoch={epoch}", "first": epoch, "last": epoch, "size": 0}]
        now[name] = _merge(spark, log_dir, name, segments, **options)
    fs, path = _file(spark, _manifest(log_dir, epoch))
    _, aside = _file(spark, f"{log_dir}/{MANIFESTS}/.{epoch}.tmp")
    stream = fs.create(aside, True)
    stream.write(bytearray(json.dumps({"epoch": epoch, "tables": now, "state": state or {}}).encode()))
    stream.close()
    if not fs.rename(aside, path):
        raise OSError(f"could not publish {path}")


def _merge(spark: SparkSession, log_dir: str, name: str, segments: list[dict], fmt: str = "parquet", partition_by=()) -> list[dict]:
    """Replaces the newest segments of equal size by one, where there are enough of them."""
    while fmt == "parquet" and segments[-1]["size"] < LARGEST_MERGE:
        size = segments[-1]["size"]
        last = [s for s in segments if s["size"] == size]
        if len(last) < SEGMENTS_TO_MERGE:
            break
        path = f"{MERGED}/{name}/{last[0]['first']}-{last[-1]['last']}"
        _read_segments(spark, log_dir, name, last, None).write.mode("overwrite").partitionBy(*partition_by).parquet(
            f"{log_dir}/{path}")
        segments = segments[:-len(last)] + [{"path": path, "first": last[0]["first"], "last": last[-1]["last"], "size": size + 1}]
    return segments


def _read_segments(spark: SparkSession, log_dir: str, name: str, segments: list[dict], schema: T.StructType | None) -> DataFrame:
    """Rows of the segments. Single epochs have their number in the folder's name, merged ones in the rows."""
    reader = lambda: spark.read.option("mergeSchema", "true") if schema is None else spark.read.schema(schema)
    single = [f"{log_dir}/{s['path']}" for s in segments if not s["size"]]
    parts = [reader().option("basePath", f"{log_dir}/{name}").parquet(*single)] if single else []
    parts += [reader().parquet(f"{log_dir}/{s['path']}") for s in segments if s["size"]]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        p.withColumn("epoch", F.col("epoch").cast("long")) for p in parts])


def write_epoch(df: DataFrame, table_dir: str, epoch: int, fmt: str = "parquet", partition_by=()) -> None:
    """Replace this epoch's slice of ``table_dir`` with ``df`` (idempotent on replay)."""
    df.write.mode("overwrite").partitionBy(*partition_by).format(fmt).save(f"{table_dir}/epoch={int(epoch)}")


def read_log(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame | None:
    """All committed epochs of a log; ``None`` when there are none.

    A table whose stream doesn't commit its batches is read as it lies there.
    """
    log_dir, name = table_dir.rstrip("/").rsplit("/", 1)
    manifest = read_manifest(spark, log_dir)
    if manifest is not None and name in manifest["tables"]:
        return _read_segments(spark, log_dir, name, manifest["tables"][name], schema)
    try:
        reader = spark.read.option("mergeSchema", "true")
        return reader.parquet(table_dir) if schema is None else reader.schema(schema).parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # an unreadable log is not an empty one
        return None


def latest_per_key(df: DataFrame, keys) -> DataFrame:
    """Rows of the highest epoch per key: the final state of an upserting log."""
    keys = list(keys)
    cols = [c for c in df.columns if c not in keys and c != "epoch"]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("_r"))
    return best.select(*keys, "_r.*")
