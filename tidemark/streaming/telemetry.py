"""Device telemetry as a stream.

Each micro-batch is parsed and typed as in the batch job. The stored telemetry is the stream's memory.
A small table of the days on which each device measured turbulence tells which stored days a batch
needs: those of its own readings, and the nearest measured day on either side. That is enough to
recognise resent lines and to compare each reading with the device's previous one by event time,
however late a line arrives or how long a device was silent. A stored reading whose flag changes is
written again; the newest version of a line counts, so the table's content equals the batch result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.operators import telemetry as tm
from tidemark.operators.joins import broadcast_if_small
from tidemark.sources import logs
from tidemark.sources.tables import SCHEMAS

BUFFER_SIZE = 10
MEASURED_DAYS = "measured_days"

STORED_SCHEMA = ("line_id long, device_id string, boot_at timestamp, payload string, event_time timestamp, "
                 "ts_ms long, temp double, distance_mm double, accel_x double, accel_y double, accel_z double, "
                 "reported_turbulence double, turbulence double, threshold_anomaly boolean, spike boolean, "
                 "deleted boolean, epoch long, day date")
DAY_SCHEMA = "device_id string, day date, epoch long"


def stored_telemetry(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """All stored versions of the stream's telemetry rows."""
    return logs.read_log(spark, out_dir + "/telemetry", T._parse_datatype_string(STORED_SCHEMA))


def current_telemetry(versions: DataFrame) -> DataFrame:
    """The newest version of each line, without replaced resends."""
    return logs.latest_per_key(versions, ["line_id"]).where(~F.col("deleted"))


def measured_days(readings: DataFrame) -> DataFrame:
    """(device_id, day) of every day with a turbulence.

    A resend has the payload of the line it replaces, so a day that was measured once stays measured.
    """
    return readings.where(F.col("turbulence").isNotNull()).select(
        "device_id", F.to_date("event_time").alias("day")).distinct()


def days_to_read(measured: DataFrame, new: DataFrame) -> DataFrame:
    """The stored days that a batch needs: (device_id, day, open).

    For each day with new readings, these are the day itself and the nearest measured days before and
    after it. Flags can change on ``open`` days; the others only tell what came before.
    """
    touched = new.select("device_id", F.to_date("event_time").alias("day"), F.lit(True).alias("touched"))
    known = measured.unionByName(measured_days(new)).withColumn("measured", F.lit(True))
    days = known.unionByName(touched, allowMissingColumns=True).groupBy("device_id", "day").agg(
        F.max("measured").alias("measured"), F.max("touched").alias("touched"))
    in_order = Window.partitionBy("device_id").orderBy("day")
    measured_day = F.when(F.col("measured"), F.col("day"))
    before = F.last(measured_day, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(measured_day, ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    entry = lambda day, is_open: F.struct(day.alias("day"), F.lit(is_open).alias("open"))
    near = days.select("device_id", "day", "touched", before.alias("before"), after.alias("after")).where("touched")
    return near.select("device_id", F.explode(F.array(
        entry(F.col("day"), True), entry(F.col("before"), False), entry(F.col("after"), True))).alias("d")).where(
        "d.day is not null").groupBy("device_id", F.col("d.day").alias("day")).agg(F.max("d.open").alias("open"))


def neighbouring_rows(stored: DataFrame, measured: DataFrame, new: DataFrame) -> DataFrame:
    """Stored versions of the lines on the days that ``new`` needs, with ``open`` as in ``days_to_read``."""
    needed = days_to_read(measured, new)
    # Calendar days, whatever the number of devices: the scan opens only their folders.
    dates = [r.day for r in needed.select("day").distinct().collect()]
    return stored.where(F.col("day").isin(dates)).join(broadcast_if_small(needed), ["device_id", "day"]).drop("day")


def merge_telemetry(new: DataFrame, near: DataFrame | None) -> DataFrame:
    """The rows to store for a batch: new readings, stored ones whose flag changes, and replaced resends.

    ``near`` holds the stored versions around ``new`` (see ``neighbouring_rows``).
    """
    if near is None:
        return tm.with_spikes(new).withColumn("deleted", F.lit(False))
    new = new.withColumns({"_was": F.lit(None).cast("boolean"), "open": F.lit(True)})
    old = current_telemetry(near).withColumnRenamed("spike", "_was").select(*new.columns)
    kept = tm.without_resends(old.unionByName(new))
    flagged = tm.with_spikes(kept).where(F.col("open") & ~F.col("_was").eqNullSafe(F.col("spike")))
    replaced = old.join(kept.select("line_id"), "line_id", "left_anti")
    return flagged.withColumn("deleted", F.lit(False)).drop("_was", "open").unionByName(
        replaced.withColumnRenamed("_was", "spike").withColumn("deleted", F.lit(True)).drop("open"))


def _line_stream(spark, source, max_files_per_trigger):
    r = spark.readStream.schema(SCHEMAS["device_lines"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def telemetry_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger=None):
    """Typed telemetry (``telemetry``, newest version per line wins) and ``quarantine`` tables."""
    def store(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        if logs.read_manifest(session, out_dir, epoch) is not None:
            return  # stored before a failure
        parsed = tm.parse_lines(batch).persist()
        new = tm.typed_readings(parsed).persist()
        try:
            stored = stored_telemetry(session, out_dir) if logs.read_manifest(session, out_dir) else None
            near = None if stored is None or new.isEmpty() else neighbouring_rows(
                stored, logs.read_log(session, f"{out_dir}/{MEASURED_DAYS}", DAY_SCHEMA).drop("epoch"), new)
            rows = merge_telemetry(new, near).withColumn("day", F.to_date("event_time"))
            logs.write_epoch(rows, f"{out_dir}/telemetry", epoch, partition_by=["day"])
            logs.write_epoch(measured_days(new), f"{out_dir}/{MEASURED_DAYS}", epoch)
            logs.write_epoch(tm.quarantine(parsed), f"{out_dir}/quarantine", epoch)
            logs.commit(session, out_dir, epoch, {"telemetry": {"partition_by": ["day"]}, MEASURED_DAYS: {}, "quarantine": {}})
        finally:
            new.unpersist()
            parsed.unpersist()

    return (_line_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _us(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def _plain(v):
    """NumPy/pandas scalars -> plain Python values for the state encoder (NaN -> None)."""
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v != v:
        return None
    return v


BUFFER_OUT = T.StructType([T.StructField("device_id", T.StringType()),
                           T.StructField("emitted_at", T.TimestampType()),
                           T.StructField("readings", T.ArrayType(T.StructType([
                               T.StructField("event_time", T.TimestampType()),
                               T.StructField("temp", T.DoubleType()),
                               T.StructField("distance_mm", T.DoubleType()),
                               T.StructField("turbulence", T.DoubleType())])))])
BUFFER_STATE = T.StructType([T.StructField("readings", BUFFER_OUT["readings"].dataType)])


def _buffer_update(key, pdfs, state, timeout_ms: int | None):
    old = [r.asDict() if hasattr(r, "asDict") else dict(r) for r in (state.get[0] if state.exists else [])]
    if state.hasTimedOut:
        new = []
    else:
        new = [r for p in pdfs for r in p[["event_time", "temp", "distance_mm", "turbulence"]].to_dict("records")]
    merged = {(_us(r["event_time"]), r["temp"], r["distance_mm"]): r for r in old + new}  # resends once
    buf = sorted(merged.values(), key=lambda r: _us(r["event_time"]))[-BUFFER_SIZE:]
    buf = [{k: _plain(v) for k, v in r.items()} for r in buf]
    state.update((buf,))
    if timeout_ms:
        state.setTimeoutDuration(timeout_ms)
    if buf:
        yield pd.DataFrame([{"device_id": key[0], "emitted_at": pd.Timestamp.now(tz="UTC"), "readings": buf}])


def buffer_snapshot_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           interval_ms: int = 30_000, available_now: bool = True,
                           max_files_per_trigger=None):
    """Every ``interval_ms`` of processing time, each device's last 10 readings (if it has any).

    Devices without new lines are emitted again by a timer in their state. It is set to half the
    interval, so that it has always run out by the next trigger.
    """
    typed = tm.typed_lines(tm.parse_lines(_line_stream(spark, source, max_files_per_trigger)))
    # Run-to-completion (available-now) runs have no idle timeout, so that they end.
    timeout_ms = None if available_now else interval_ms // 2
    snap = typed.groupBy("device_id").applyInPandasWithState(
        lambda k, p, s: _buffer_update(k, p, s, timeout_ms), BUFFER_OUT, BUFFER_STATE, "append",
        GroupStateTimeout.NoTimeout if available_now else GroupStateTimeout.ProcessingTimeTimeout)

    def sink(batch: DataFrame, epoch: int):
        logs.write_epoch(batch, out_dir, epoch)

    w = snap.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{interval_ms} milliseconds")
    return w.start()
