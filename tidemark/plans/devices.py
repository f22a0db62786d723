"""Device telemetry, float profiles and alert-text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import alert_texts as at
from tidemark.operators import profiles as pf
from tidemark.operators import telemetry as tm
from tidemark.plans import store
from tidemark.plans.live import DEFAULT_AGENCY
from tidemark.plans.sqltext import compose
from tidemark.session import new_run_dir
from tidemark.sources import documents
from tidemark.sources.tables import Tables


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed telemetry rows (stored once per session for the buffer and prompt jobs)."""
    return store.materialized(spark, data_dir, "telemetry",
                              lambda: tm.ingest(Tables(spark, data_dir).device_lines)[0])


def ingest_telemetry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse device lines; write typed telemetry and the quarantine of bad lines as tables."""
    out_dir = out_dir or new_run_dir(spark, "telemetry")
    # Parse once: both outputs come from the same parsed lines (recomputable if an executor is lost).
    parsed = tm.parse_lines(Tables(spark, data_dir).device_lines).persist()
    try:
        tm.with_spikes(tm.typed_readings(parsed)).select(*tm.TELEMETRY_COLUMNS) \
            .write.mode("error").parquet(out_dir + "/telemetry")
        tm.quarantine(parsed).write.mode("error").parquet(out_dir + "/quarantine")
    finally:
        parsed.unpersist()
    store.register(spark, data_dir, "telemetry", out_dir + "/telemetry")
    return spark.read.parquet(out_dir + "/telemetry")


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.ingest(Tables(spark, data_dir).device_lines)[1]


def device_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device's health per boot."""
    return tm.device_fleet_report(Tables(spark, data_dir).device_lines)


def trailing_buffer(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    return tm.trailing_buffer(telemetry(spark, data_dir), size)


def profile_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.flatten_levels(pf.select_profiles(Tables(spark, data_dir).float_profiles))


def build_point_cloud(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Capped point cloud of selected float profiles, also written as one JSON document."""
    pts = pf.point_cloud(pf.select_profiles(Tables(spark, data_dir).float_profiles))
    documents.write_json_array(pts, out_path or new_run_dir(spark, "point-cloud"), ["profile_id", "level"])
    return pts


def alert_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.alert_fields(Tables(spark, data_dir).alert_texts)


def zone_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.zone_alert_summary(Tables(spark, data_dir).alert_texts)


def agency_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each agency was told, day by day and zone by zone."""
    t = Tables(spark, data_dir)
    return at.agency_alert_digest(t.alert_texts, t.zone_agencies, DEFAULT_AGENCY)


def spoken_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the spoken-alert stream: repeats of the previous narrative suppressed."""
    return at.dedup_spoken(Tables(spark, data_dir).alert_texts)


# --- Result-stating SQL (DuckDB) -----------------------------------------------------------------

_URG = ("CASE WHEN contains(upper(coalesce(narrative, '')), 'CRITICAL') THEN 'CRITICAL' "
        "WHEN contains(upper(coalesce(narrative, '')), 'HIGH') THEN 'HIGH' "
        "WHEN contains(upper(coalesce(narrative, '')), 'MEDIUM') THEN 'MEDIUM' "
        "WHEN contains(upper(coalesce(narrative, '')), 'LOW') THEN 'LOW' ELSE 'HIGH' END")
_THR = ("CASE WHEN contains(lower(coalesce(narrative, '')), 'marine heatwave') THEN 'Marine Heatwave' "
        "WHEN contains(lower(coalesce(narrative, '')), 'urchin barren formation') THEN 'Urchin Barren Formation' "
        "WHEN contains(lower(coalesce(narrative, '')), 'ocean acidification') THEN 'Ocean Acidification' "
        "WHEN contains(lower(coalesce(narrative, '')), 'low oxygen zone') THEN 'Low Oxygen Zone' "
        "WHEN contains(lower(coalesce(narrative, '')), 'salinity shift') THEN 'Salinity Shift' "
        "ELSE 'Kelp stress anomaly' END")
ALERT_FIELDS_SQL = f"SELECT alert_id, zone_key, {_URG} AS urgency, {_THR} AS threat FROM alert_texts"
ZONE_ALERT_SUMMARY_SQL = f"""
SELECT zone_key, CAST(timezone('UTC', raised_at) AS DATE) AS day, {_URG} AS urgency, {_THR} AS threat,
       count(*) AS n_alerts, count(DISTINCT narrative) AS n_texts
FROM alert_texts GROUP BY ALL"""
AGENCY_ALERT_DIGEST_SQL = f"""
WITH fields AS (
  SELECT zone_key, CAST(timezone('UTC', raised_at) AS DATE) AS day, {_URG} AS urgency, {_THR} AS threat
  FROM alert_texts
),
names AS (SELECT zone_key, list_distinct(flatten(list(agencies))) AS names FROM zone_agencies GROUP BY zone_key),
sent AS (
  SELECT f.*, unnest(CASE WHEN n.zone_key IS NULL THEN ['General Environmental Agency']
                          WHEN len(coalesce(n.names, [])) = 0 THEN [NULL] ELSE n.names END) AS agency
  FROM fields f LEFT JOIN names n ON n.zone_key = f.zone_key
)
SELECT agency, day, zone_key, count(*) AS n_alerts,
       ['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'][min(list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], urgency))]
         AS top_urgency, list_sort(list(DISTINCT threat)) AS threats
FROM sent GROUP BY agency, day, zone_key"""
PROFILE_FLATTEN_SQL_CTE = """
sel AS (
  SELECT * FROM float_profiles
  WHERE longitude BETWEEN -135 AND -110 AND latitude BETWEEN 20 AND 50
    AND juld >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND juld < TIMESTAMPTZ '2024-01-01 00:00:00+00'
),
lv AS (
  SELECT profile_id, CAST(i - 1 AS INTEGER) AS level, longitude, latitude, juld,
         CASE WHEN isnan(pres[i]) THEN NULL ELSE pres[i] END AS pres,
         CASE WHEN isnan(temp[i]) THEN NULL ELSE temp[i] END AS temp,
         CASE WHEN isnan(psal[i]) THEN NULL ELSE psal[i] END AS psal
  FROM sel, range(1, len(pres) + 1) r(i)
),
lvk AS (SELECT * FROM lv WHERE pres <= 2000 AND temp IS NOT NULL)"""
PROFILE_FLATTEN_SQL = compose(PROFILE_FLATTEN_SQL_CTE, select="""
SELECT profile_id, level, longitude, latitude, timezone('UTC', juld) AS juld, pres, temp, psal FROM lvk""")
BUILD_POINT_CLOUD_SQL = compose(PROFILE_FLATTEN_SQL_CTE, select="""
SELECT profile_id, level,
       round_even(((longitude + 180) / 360 * 2 - 1) * 1e5, 0) / 1e5 AS x,
       round_even(((latitude + 90) / 180 * 2 - 1) * 1e5, 0) / 1e5 AS y,
       round_even((-pres / 2000) * 1e5, 0) / 1e5 AS z,
       round_even(temp * 1e2, 0) / 1e2 AS temp, round_even(psal * 1e2, 0) / 1e2 AS sal,
       round_even(least(greatest((temp - 15) / 5, -1.0e0), 1.0e0) * 1e4, 0) / 1e4 AS anomaly,
       round_even((0.004e0 + 0.01e0 / greatest(sqrt((SELECT count(*) FROM sel)), 1.0e0)) * 1e5, 0) / 1e5 AS scale
FROM lvk ORDER BY profile_id, level LIMIT 30000""")
