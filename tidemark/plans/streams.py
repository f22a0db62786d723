"""Streaming jobs run to completion over a table folder, returning their final output.

Each job reads its input table as a file stream (new files in the folder are new micro-batches),
writes to fresh output and checkpoint folders below the shared folder, and returns what its
sinks hold once every available file has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import readings as rd
from tidemark.operators.telemetry import TELEMETRY_COLUMNS
from tidemark.plans import models, offline
from tidemark.session import new_run_dir
from tidemark.sources import logs
from tidemark.streaming import alerts as sa
from tidemark.streaming import readings as sr
from tidemark.streaming import telemetry as st


def stream_source(data_dir: str, name: str) -> str:
    """File-stream path of a table: the glob matches ``<name>.parquet`` whether it is one file or a
    folder of files (a streaming source needs a folder or a pattern, not a bare file)."""
    return f"{data_dir.rstrip('/')}/{name}.parq[u]et"


def run_scoring(spark: SparkSession, data_dir: str, mode: str = "zone", scorer=None, source: str | None = None,
                out_dir: str | None = None, max_files_per_trigger=None) -> str:
    """Run the scoring stream over all available readings; returns its output folder."""
    out_dir = out_dir or new_run_dir(spark, f"live-{mode}")
    q = sr.score_stream(spark, source or stream_source(data_dir, "sensor_readings"), out_dir,
                        out_dir + "/_checkpoint", offline.zone_baselines(spark, data_dir),
                        offline.global_baselines(spark, data_dir), mode=mode, scorer=scorer,
                        max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return out_dir


def _scored(spark, out_dir, extra=()):
    return sr.scored_readings(spark, out_dir).select(*rd.SCORED_COLUMNS, *extra)


def stream_score_readings(spark: SparkSession, data_dir: str, mode: str = "zone") -> DataFrame:
    """Scored readings of the live stream (redeliveries once, bad rows diverted to rejects)."""
    return _scored(spark, run_scoring(spark, data_dir, mode))


def stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return logs.read_log(spark, f"{out_dir}/{sr.REJECTS}")


def stream_score_readings_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that the scoring stream rejected, and late arrivals per zone."""
    return sr.turned_away_or_late(spark, run_scoring(spark, data_dir))


def readings_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The durable readings log written by the live stream."""
    out = run_scoring(spark, data_dir)
    return logs.read_log(spark, f"{out}/{sr.READINGS_LOG}").select(*sr.LOG_COLUMNS)


def alerts_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The durable alerts log (with JSON payloads) written by the live stream."""
    out = run_scoring(spark, data_dir)
    return logs.read_log(spark, f"{out}/{sr.ALERTS_LOG}").select(*sr.ALERT_LOG_COLUMNS)


def stream_forest_score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_scoring(spark, data_dir, "zone", scorer=models.forest_scorer(spark, data_dir))
    return _scored(spark, out, ["model_key"])


LATEST_STATE_SOURCE = "live-readings"


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scored state per zone (and of the global series) maintained by a stateful stream."""
    out = run_scoring(spark, data_dir)
    dest = out + "/latest_state"
    q = sr.latest_state_stream(spark, f"{out}/{sr.SCORED_TABLE}", dest, out + "/_checkpoint_latest",
                               LATEST_STATE_SOURCE)
    q.awaitTermination()
    final = logs.latest_per_key(logs.read_log(spark, dest), ["zone_key"])
    return final.select("zone_key", "reading_id", "ts", *rd.MEASURE_COLUMNS, "anomaly_score", "anomaly_label",
                        "is_anomaly", "source")


def _run_ticks(spark, data_dir, delay_minutes=10):
    out = run_scoring(spark, data_dir)
    q = sr.worst_zone_stream(spark, f"{out}/{sr.SCORED_TABLE}", out + "/ticks", out + "/_checkpoint_ticks",
                             delay_minutes)
    q.awaitTermination()
    sr.close_ticks(spark, f"{out}/{sr.SCORED_TABLE}", out + "/ticks", delay_minutes)
    return out


def stream_worst_zone(spark: SparkSession, data_dir: str, delay_minutes: int = 10) -> DataFrame:
    """Each closed tick's lowest-scoring zone state; readings that came too late are counted in metrics."""
    out = _run_ticks(spark, data_dir, delay_minutes)
    return sr.published_ticks(spark, out + "/ticks").select(
        "tick", "w.zone_key", "w.reading_id", "w.anomaly_score", "w.anomaly_label", "w.is_anomaly", "zones_in_tick")


ALERT_STATE_SCHEMA = ("tick timestamp, active boolean, ts timestamp, location struct<lat:double,lon:double>, "
                      "narrative string, urgency string, threat string, zone string, zone_key string")


def stream_alert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current alert of each closed tick, and the last anomaly of the global series (null tick)."""
    out = _run_ticks(spark, data_dir)
    dest = out + "/global_alert"
    sr.global_alert_stream(spark, f"{out}/{sr.SCORED_TABLE}", dest, out + "/_checkpoint_global").awaitTermination()
    zones = sr.tick_alert_rows(sr.published_ticks(spark, out + "/ticks"))
    last = logs.read_log(spark, dest)
    if last is None:  # no anomalous reading without a zone arrived
        last = spark.createDataFrame([], ALERT_STATE_SCHEMA + ", epoch long")
    return zones.unionByName(last.join(last.agg(F.max("epoch").alias("epoch")), "epoch").drop("epoch"))


def stream_alert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "spoken-alerts")
    q = sa.spoken_alert_stream(spark, stream_source(data_dir, "alert_texts"), out, out + "/_checkpoint")
    q.awaitTermination()
    return logs.read_log(spark, f"{out}/{sa.SPOKEN}").drop("epoch")


def stream_telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed telemetry as the stream has stored it once all lines were processed."""
    out = new_run_dir(spark, "telemetry-stream")
    st.telemetry_stream(spark, stream_source(data_dir, "device_lines"), out, out + "/_checkpoint").awaitTermination()
    return st.current_telemetry(st.stored_telemetry(spark, out)).select(*TELEMETRY_COLUMNS)


def stream_buffer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffered last-10 snapshots per device; the latest snapshot of each device is returned."""
    out = new_run_dir(spark, "buffer-snapshots")
    q = st.buffer_snapshot_stream(spark, stream_source(data_dir, "device_lines"), out + "/snapshots",
                                  out + "/_checkpoint")
    q.awaitTermination()
    snaps = logs.read_log(spark, out + "/snapshots")
    return logs.latest_per_key(snaps, ["device_id"]).select("device_id", "emitted_at", "readings")


# --- Result-stating SQL (DuckDB) for stream results that equal a batch result -----------------------

def _live_sql():
    from tidemark.plans import live as lv
    return lv


STREAM_SCORE_READINGS_SQL = _live_sql().compose(*_live_sql()._ZONE_BASE, select="""
SELECT * EXCLUDE (arrived_at, baseline_source) FROM sz WHERE anomaly_score IS NOT NULL""")
STREAM_SCORE_READINGS_LATE_SQL = _live_sql().compose(_live_sql().READINGS_SQL, select="""
SELECT 'reject' AS kind, zone_key, reading_id, ts,
       list_filter([CASE WHEN temp_c IS NULL THEN 'temp_c' END, CASE WHEN salinity IS NULL THEN 'salinity' END,
                    CASE WHEN dissolved_oxygen IS NULL THEN 'dissolved_oxygen' END], lambda c: c IS NOT NULL) AS missing,
       1 AS n
FROM rdg WHERE temp_c IS NULL OR salinity IS NULL OR dissolved_oxygen IS NULL
UNION ALL
SELECT 'late', zone_key, NULL, NULL, NULL, count(*) FROM rdg WHERE arrived_at > ts + INTERVAL 10 MINUTES
GROUP BY zone_key""")
STREAM_LATEST_STATE_SQL = _live_sql().compose(*_live_sql()._ZONE_BASE, select=f"""
SELECT zone_key, reading_id, ts, temp_c, salinity, dissolved_oxygen, station_lat, station_lon, anomaly_score,
       anomaly_label, is_anomaly, '{LATEST_STATE_SOURCE}' AS source
FROM sz WHERE anomaly_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_key ORDER BY arrived_at DESC, reading_id DESC) = 1""")
STREAM_ALERT_DEDUP_SQL = r"""
WITH nn AS (
  SELECT alert_id, zone_key, narrative,
         lag(narrative) OVER (PARTITION BY zone_key ORDER BY raised_at, alert_id) AS prev
  FROM alert_texts WHERE narrative IS NOT NULL
)
SELECT alert_id, zone_key,
       regexp_replace(split_part(narrative, 'Action:', 1), '^\s+|\s+$', '', 'g') AS spoken
FROM nn WHERE prev IS NULL OR prev <> narrative"""
