"""Serving jobs over buoy readings: scoring, alerts, ticks and the current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import precise_avg
from tidemark.functions.scoring import z_struct, zone_display_name
from tidemark.functions.text import alert_narrative, threat_of, urgency_of
from tidemark.operators import readings as rd
from tidemark.operators import reports as rp
from tidemark.operators.baselines import STAT_COLUMNS
from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.sequencing import even_buckets, positions
from tidemark.plans import offline, store
from tidemark.plans.offline import (GLOBAL_BASELINES_SQL, NORMALISED_GLOBAL_SQL, OBSERVATIONS_SQL,
                                    ZONE_BASELINES_SQL)
from tidemark.plans.sqltext import compose
from tidemark.sources.tables import Tables

# --- Result-stating SQL (DuckDB) stating what the jobs below return ------------------------------

READINGS_SQL = r"""
rdg_first AS (
  SELECT reading_id, timezone('UTC', min(arrived_at)) AS arrived_at, arg_min(r, arrived_at) AS r
  FROM sensor_readings r GROUP BY reading_id
),
rdg AS (
  SELECT reading_id, r.buoy_id AS buoy_id, r.zone_key AS zone_key, timezone('UTC', r.ts) AS ts, arrived_at,
         CASE WHEN NOT isnan(r.temp_c) THEN r.temp_c END AS temp_c,
         CASE WHEN NOT isnan(r.salinity) THEN r.salinity END AS salinity,
         CASE WHEN NOT isnan(r.dissolved_oxygen) THEN r.dissolved_oxygen END AS dissolved_oxygen,
         CASE WHEN NOT isnan(r.station_lat) THEN r.station_lat END AS station_lat,
         CASE WHEN NOT isnan(r.station_lon) THEN r.station_lon END AS station_lon
  FROM rdg_first
)
"""

# Zone key -> display name: hyphens to spaces, each word capitalised.
_DISPLAY = ("array_to_string(list_transform(string_split(lower(replace({k}, '-', ' ')), ' '), "
            "lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")

_SCORE_COLUMNS = """
  CASE WHEN temp_z IS NULL OR sal_z IS NULL OR oxygen_z IS NULL THEN NULL
       ELSE 0.3e0 - 0.2e0 * greatest(abs(temp_z), abs(sal_z), abs(oxygen_z)) END"""

SCORED_GLOBAL_SQL = r"""
sg_z AS (
  SELECT r.*, (r.temp_c - b.temp_mean) / b.temp_std AS temp_z, (r.salinity - b.sal_mean) / b.sal_std AS sal_z,
         (r.dissolved_oxygen - b.oxygen_mean) / b.oxygen_std AS oxygen_z
  FROM rdg r LEFT JOIN gbn b ON b.month = month(r.ts)
),
sg_s AS (SELECT *, """ + _SCORE_COLUMNS + r""" AS anomaly_score FROM sg_z),
sg AS (
  SELECT reading_id, zone_key, """ + _DISPLAY.format(k="zone_key") + r""" AS zone, ts, temp_c, salinity,
         dissolved_oxygen, station_lat, station_lon, temp_z, sal_z, oxygen_z, anomaly_score,
         CASE WHEN anomaly_score IS NULL THEN NULL WHEN anomaly_score < -0.115e0 THEN 'CRITICAL'
              WHEN anomaly_score < -0.09e0 THEN 'ALERT' WHEN anomaly_score < -0.05e0 THEN 'WATCH'
              ELSE 'NORMAL' END AS anomaly_label,
         anomaly_score < -0.05e0 AS is_anomaly, arrived_at
  FROM sg_s
)
"""

SCORED_ZONE_SQL = r"""
zbn AS (
  SELECT zone_key, month, coalesce(temp_mean, 0.0e0) AS temp_mean, greatest(coalesce(temp_std, 1.0e0), 1e-6) AS temp_std,
         coalesce(sal_mean, 33.5e0) AS sal_mean, greatest(coalesce(sal_std, 0.3e0), 1e-6) AS sal_std,
         coalesce(oxygen_mean, 6.2e0) AS oxygen_mean, greatest(coalesce(oxygen_std, 0.7e0), 1e-6) AS oxygen_std
  FROM zb
),
sz_b AS (
  SELECT r.*, z.zone_key IS NOT NULL AS use_zone,
         CASE WHEN z.zone_key IS NOT NULL THEN z.temp_mean ELSE g.temp_mean END AS tm,
         CASE WHEN z.zone_key IS NOT NULL THEN z.temp_std ELSE g.temp_std END AS tsd,
         CASE WHEN z.zone_key IS NOT NULL THEN z.sal_mean ELSE g.sal_mean END AS sm,
         CASE WHEN z.zone_key IS NOT NULL THEN z.sal_std ELSE g.sal_std END AS ssd,
         CASE WHEN z.zone_key IS NOT NULL THEN z.oxygen_mean ELSE g.oxygen_mean END AS om,
         CASE WHEN z.zone_key IS NOT NULL THEN z.oxygen_std ELSE g.oxygen_std END AS osd
  FROM rdg r LEFT JOIN zbn z ON z.zone_key = r.zone_key AND z.month = month(r.ts)
  LEFT JOIN gbn g ON g.month = month(r.ts)
),
sz_z AS (
  SELECT *, (temp_c - tm) / tsd AS temp_z, (salinity - sm) / ssd AS sal_z, (dissolved_oxygen - om) / osd AS oxygen_z
  FROM sz_b
),
sz_s AS (SELECT *, """ + _SCORE_COLUMNS + r""" AS anomaly_score FROM sz_z),
sz AS (
  SELECT reading_id, zone_key, """ + _DISPLAY.format(k="zone_key") + r""" AS zone, ts, temp_c, salinity,
         dissolved_oxygen, station_lat, station_lon, temp_z, sal_z, oxygen_z, anomaly_score,
         CASE WHEN anomaly_score IS NULL THEN NULL WHEN anomaly_score < -0.115e0 THEN 'CRITICAL'
              WHEN anomaly_score < -0.09e0 THEN 'ALERT' WHEN anomaly_score < -0.05e0 THEN 'WATCH'
              ELSE 'NORMAL' END AS anomaly_label,
         anomaly_score < -0.05e0 AS is_anomaly,
         CASE WHEN use_zone THEN 'zone' ELSE 'global' END AS baseline_source, arrived_at
  FROM sz_s
)
"""

_BASE = (OBSERVATIONS_SQL, GLOBAL_BASELINES_SQL, NORMALISED_GLOBAL_SQL, READINGS_SQL)
_ZONE_BASE = (OBSERVATIONS_SQL, GLOBAL_BASELINES_SQL, NORMALISED_GLOBAL_SQL, ZONE_BASELINES_SQL,
              READINGS_SQL, SCORED_ZONE_SQL)

# Narrative template and keyword classification in SQL form (same texts as functions.text).
_NARRATIVE = ("'Threat: Marine heatwave risk.' || chr(10) || 'Urgency: HIGH.' || chr(10) || "
              "'Action: Review this station' || CASE WHEN zone_key IS NOT NULL THEN ' in the ' || zone || ' zone' "
              "ELSE '' END || ' and consider dispatching kelp monitoring or urchin response teams.'")
_URGENCY = ("CASE WHEN contains(upper(coalesce({t}, '')), 'CRITICAL') THEN 'CRITICAL' "
            "WHEN contains(upper(coalesce({t}, '')), 'HIGH') THEN 'HIGH' "
            "WHEN contains(upper(coalesce({t}, '')), 'MEDIUM') THEN 'MEDIUM' "
            "WHEN contains(upper(coalesce({t}, '')), 'LOW') THEN 'LOW' ELSE 'HIGH' END")
_THREAT = ("CASE WHEN contains(lower(coalesce({t}, '')), 'marine heatwave') THEN 'Marine Heatwave' "
           "WHEN contains(lower(coalesce({t}, '')), 'urchin barren formation') THEN 'Urchin Barren Formation' "
           "WHEN contains(lower(coalesce({t}, '')), 'ocean acidification') THEN 'Ocean Acidification' "
           "WHEN contains(lower(coalesce({t}, '')), 'low oxygen zone') THEN 'Low Oxygen Zone' "
           "WHEN contains(lower(coalesce({t}, '')), 'salinity shift') THEN 'Salinity Shift' "
           "ELSE 'Kelp stress anomaly' END")

SCORE_READINGS_SQL = compose(*_BASE, SCORED_GLOBAL_SQL, select="SELECT * EXCLUDE (arrived_at) FROM sg")
SCORE_ZONE_READINGS_SQL = compose(*_ZONE_BASE, select="SELECT * EXCLUDE (arrived_at) FROM sz")
ALERT_RECORDS_SQL = compose(*_ZONE_BASE, "al AS (SELECT *, " + _NARRATIVE + " AS narrative FROM sz WHERE is_anomaly)",
                            select="""
SELECT reading_id, true AS active, ts, struct_pack(lat := station_lat, lon := station_lon) AS location, narrative,
       """ + _URGENCY.format(t="narrative") + """ AS urgency, """ + _THREAT.format(t="narrative") + """ AS threat,
       zone, zone_key
FROM al""")
ANOMALY_EPISODES_SQL = compose(*_ZONE_BASE, """
es AS (SELECT *, count(*) FILTER (WHERE NOT is_anomaly) OVER w AS run, lead(reading_id) OVER w AS next_id
       FROM sz WHERE anomaly_score IS NOT NULL WINDOW w AS (PARTITION BY zone_key ORDER BY ts, reading_id))""", select="""
SELECT arg_min(reading_id, (ts, reading_id)) AS first_reading_id, zone_key, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS readings, arg_min(reading_id, (anomaly_score, ts, reading_id)) AS peak_reading_id,
       min(anomaly_score) AS min_score, arg_min(anomaly_label, (anomaly_score, ts, reading_id)) AS peak_label,
       bool_or(next_id IS NULL) AS ongoing
FROM es WHERE is_anomaly GROUP BY zone_key, run""")
WORST_ZONE_PER_TICK_SQL = compose(*_ZONE_BASE, """
wt AS (
  SELECT *, to_timestamp(floor(epoch_us(ts) / 600000000) * 600)::TIMESTAMPTZ AS tick_tz FROM sz
  WHERE zone_key IS NOT NULL AND anomaly_score IS NOT NULL
),
wt_n AS (SELECT tick_tz, count(DISTINCT zone_key) AS zones_in_tick FROM wt GROUP BY tick_tz)""", select="""
SELECT timezone('UTC', w.tick_tz) AS tick, w.zone_key, w.reading_id, w.anomaly_score, w.anomaly_label, w.is_anomaly,
       n.zones_in_tick
FROM wt w JOIN wt_n n USING (tick_tz)
QUALIFY row_number() OVER (PARTITION BY w.tick_tz ORDER BY w.anomaly_score, w.zone_key, w.reading_id) = 1""")
ZONE_TICK_ALIGN_SQL = compose(READINGS_SQL, """
zr AS (SELECT * FROM rdg WHERE zone_key IN (SELECT zone_key FROM sea_zones)),
zp AS (SELECT zone_key, reading_id, ts,
              row_number() OVER (PARTITION BY zone_key ORDER BY ts, reading_id) - 1 AS tick_index FROM zr),
zm AS (SELECT min(n) AS m FROM (SELECT zone_key, count(*) AS n FROM zr GROUP BY zone_key))""", select="""
SELECT tick_index, zone_key, reading_id, ts FROM zp, zm WHERE tick_index < m""")
DAILY_ZONE_SUMMARY_SQL = compose(*_ZONE_BASE, select="""
SELECT zone_key, CAST(ts AS DATE) AS day, count(*) AS readings, count(anomaly_score) AS scored,
       count(*) FILTER (WHERE is_anomaly) AS anomalies,
       count(*) FILTER (WHERE anomaly_label = 'CRITICAL') AS n_critical,
       count(*) FILTER (WHERE anomaly_label = 'ALERT') AS n_alert,
       count(*) FILTER (WHERE anomaly_label = 'WATCH') AS n_watch,
       count(*) FILTER (WHERE anomaly_label = 'NORMAL') AS n_normal,
       min(anomaly_score) AS min_score, (CAST(sum(CAST(temp_c AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(temp_c), 0)) AS mean_temp
FROM sz GROUP BY ALL""")
READINGS_LOG_SQL_CTE = """
rlog AS (
  SELECT row_number() OVER (ORDER BY arrived_at, reading_id) AS seq, reading_id, zone_key, ts, temp_c, salinity,
         dissolved_oxygen, station_lat, station_lon, temp_z, sal_z, oxygen_z, anomaly_score, anomaly_label, is_anomaly
  FROM sz WHERE anomaly_score IS NOT NULL
)"""
READINGS_LOG_SQL = compose(*_ZONE_BASE, READINGS_LOG_SQL_CTE, select="SELECT * FROM rlog")
RECENT_HISTORY_SQL = compose(*_ZONE_BASE, READINGS_LOG_SQL_CTE, select="""
SELECT CAST(row_number() OVER (ORDER BY seq DESC) AS INTEGER) AS rank, seq, zone_key, ts, temp_c, salinity,
       dissolved_oxygen, station_lat, station_lon,
       struct_pack(temp := temp_z, salinity := sal_z, oxygen := oxygen_z) AS z_scores,
       anomaly_score, anomaly_label, is_anomaly
FROM rlog ORDER BY seq DESC LIMIT 100""")
_LATEST = """
lz AS (
  SELECT * FROM sz WHERE anomaly_score IS NOT NULL AND zone_key IN (SELECT zone_key FROM sea_zones)
  QUALIFY row_number() OVER (PARTITION BY zone_key ORDER BY arrived_at DESC, reading_id DESC) = 1
),
worst AS (SELECT * FROM lz WHERE temp_c IS NOT NULL ORDER BY anomaly_score, zone_key LIMIT 1)"""
TRIGGER_ALERT_SQL = compose(*_ZONE_BASE, _LATEST, "tw AS (SELECT *, " + _NARRATIVE + " AS narrative FROM worst)",
                            select="""
SELECT true AS active, ts, struct_pack(lat := station_lat, lon := station_lon) AS location, narrative,
       """ + _URGENCY.format(t="narrative") + """ AS urgency, """ + _THREAT.format(t="narrative") + """ AS threat,
       zone, zone_key, anomaly_score
FROM tw""")
ALERT_DISPATCH_REPORT_SQL = compose(*_ZONE_BASE, _LATEST, select="""
SELECT w.zone_key, 'Hard-Data Report: ' || upper(w.zone) AS title, w.ts, w.station_lat, w.station_lon, w.temp_c,
       w.salinity, w.dissolved_oxygen, w.anomaly_score,
       struct_pack(temp := w.temp_z, salinity := w.sal_z, oxygen := w.oxygen_z) AS z_scores,
       coalesce(a.agencies, ['General Environmental Agency']) AS agencies
FROM worst w LEFT JOIN zone_agencies a ON a.zone_key = w.zone_key""")

# Recipient used when a zone has no agency list.
DEFAULT_AGENCY = "General Environmental Agency"
REPORT_TITLE_PREFIX = "Hard-Data Report: "
# Readings history page size.
HISTORY_PAGE = 100


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with redeliveries dropped (earliest arrival kept), stored once per session."""
    return store.materialized(spark, data_dir, "first-arrivals",
                              lambda: rd.first_arrivals(Tables(spark, data_dir).sensor_readings))


def score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading rule-scored against the global baseline of its month."""
    scored = rd.score_global(readings(spark, data_dir), offline.global_baselines(spark, data_dir))
    return scored.select(*rd.SCORED_COLUMNS)


def scored_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-scored readings keeping ``arrived_at`` for arrival-ordered consumers (stored once)."""
    return store.materialized(spark, data_dir, "scored-by-zone", lambda: rd.score_by_zone(
        readings(spark, data_dir), offline.zone_baselines(spark, data_dir),
        offline.global_baselines(spark, data_dir)))


def score_zone_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_by_zone(spark, data_dir).drop("arrived_at")


def alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    a = rd.alert_records(scored_by_zone(spark, data_dir))
    return a.select("reading_id", "active", "ts", "location", "narrative", "urgency", "threat",
                    "zone", "zone_key")


def alert_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence and request for the alert text of every anomalous reading."""
    alerts = scored_by_zone(spark, data_dir).where("is_anomaly").drop("baseline_source")
    return rp.alert_prompts(rd.with_month_baseline(alerts, offline.zone_baselines(spark, data_dir),
                                                   offline.global_baselines(spark, data_dir)))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents instead of single alerts: each zone's runs of anomalous readings."""
    return rd.anomaly_episodes(scored_by_zone(spark, data_dir))


def worst_zone_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.worst_zone_per_tick(scored_by_zone(spark, data_dir))


def zone_tick_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone reading series aligned by position in time order, cut to the shortest series."""
    t = Tables(spark, data_dir)
    r = readings(spark, data_dir).join(broadcast_if_small(t.sea_zones.select("zone_key")), "zone_key",
                                       "left_semi")
    p = positions(r, ["zone_key"], ["ts", "reading_id"], even_buckets(r, "ts"), "tick_index")
    m = r.groupBy("zone_key").count().agg(F.min("count").alias("m"))
    return (p.crossJoin(F.broadcast(m)).where(F.col("tick_index") < F.col("m"))
            .select("tick_index", "zone_key", "reading_id", "ts"))


def trigger_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """On demand: an alert for the worst current zone with a temperature, even when normal."""
    t = Tables(spark, data_dir)
    w = rd.worst_current_zone(scored_by_zone(spark, data_dir), t.sea_zones)
    n = alert_narrative(F.col("zone_key"), zone_display_name("zone_key"))
    return w.select(F.lit(True).alias("active"), "ts",
                    F.struct(F.col("station_lat").alias("lat"), F.col("station_lon").alias("lon"))
                    .alias("location"), n.alias("narrative"), urgency_of(n).alias("urgency"),
                    threat_of(n).alias("threat"), zone_display_name("zone_key").alias("zone"),
                    "zone_key", "anomaly_score")


def alert_dispatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch report for the worst current zone with the agencies to notify."""
    t = Tables(spark, data_dir)
    w = rd.worst_current_zone(scored_by_zone(spark, data_dir), t.sea_zones)
    ag = t.zone_agencies.select("zone_key", "agencies")
    df = w.join(broadcast_if_small(ag), "zone_key", "left")
    return df.select(
        "zone_key",
        F.concat(F.lit(REPORT_TITLE_PREFIX), F.upper(zone_display_name("zone_key"))).alias("title"),
        "ts", "station_lat", "station_lon", "temp_c", "salinity", "dissolved_oxygen", "anomaly_score",
        z_struct().alias("z_scores"),
        F.coalesce(F.col("agencies"), F.array(F.lit(DEFAULT_AGENCY))).alias("agencies"))


def current_baseline(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The baseline in force at clock time ``as_of`` (default: the latest arrival).

    The live state is the worst zone state of the latest tick among readings that had arrived by
    then; its zone and month select a row of the serving lookup. Without a state, the global row
    for the month of ``as_of``.
    """
    from tidemark.plans.baseline_docs import serving_lookup
    scored = scored_by_zone(spark, data_dir)
    if as_of is None:
        clock = scored.agg(F.max("arrived_at").alias("_clock"))
    else:
        clock = spark.range(1).select(F.lit(as_of).cast("timestamp").alias("_clock"))
    arrived = scored.crossJoin(F.broadcast(clock)).where(F.col("arrived_at") <= F.col("_clock"))
    ticks = rd.worst_zone_per_tick(arrived)
    state = (ticks.orderBy(F.col("tick").desc()).limit(1)
             .join(arrived.select("reading_id", "ts"), "reading_id", "inner")
             .select("zone_key", F.month("ts").alias("month"), F.lit(True).alias("_has")))
    lookup = serving_lookup(spark, data_dir)  # bounded: (zones + 1) x 12 rows
    cols = ["zone_key", "month", *STAT_COLUMNS]
    zone_rows = lookup.where(F.col("zone_key").isNotNull()).select(
        "zone_key", "month", F.struct(*STAT_COLUMNS).alias("_z"))
    global_rows = lookup.where(F.col("zone_key").isNull()).select("month", F.struct(*STAT_COLUMNS).alias("_g"))
    # A zone outside the lookup's keys is served the global row of the month.
    with_state = (state.join(broadcast_if_small(zone_rows), ["zone_key", "month"], "left")
                  .join(F.broadcast(global_rows), "month", "left")
                  .withColumn("_s", F.coalesce("_z", "_g"))
                  .select("zone_key", "month", *[F.col("_s." + c).alias(c) for c in STAT_COLUMNS]))
    has_state = state.agg((F.count(F.lit(1)) > 0).alias("has_state"))
    fallback = (lookup.where(F.col("zone_key").isNull()).crossJoin(F.broadcast(clock))
                .where(F.col("month") == F.month("_clock")).crossJoin(F.broadcast(has_state))
                .where(~F.col("has_state")).select(*cols))
    return with_state.unionByName(fallback)


def readings_log_rows(scored: DataFrame) -> DataFrame:
    """Scored readings (with a score) numbered by arrival: ``seq`` from 1 by (arrived_at, reading_id)."""
    s = scored.where(F.col("anomaly_score").isNotNull())
    s = positions(s, [], ["arrived_at", "reading_id"], even_buckets(s, "arrived_at"), "seq", 1)
    return s.select("seq", "reading_id", "zone_key", "ts", *rd.MEASURE_COLUMNS, "temp_z", "sal_z",
                    "oxygen_z", "anomaly_score", "anomaly_label", "is_anomaly")


def readings_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings_log_rows(scored_by_zone(spark, data_dir))


def recent_history(spark: SparkSession, data_dir: str, page: int = HISTORY_PAGE) -> DataFrame:
    """The newest ``page`` logged readings by arrival, z-scores nested again.

    Only the page is sorted out of the scored readings; its sequence numbers count down from their total.
    """
    logged = scored_by_zone(spark, data_dir).where(F.col("anomaly_score").isNotNull())
    newest = [F.col("arrived_at").desc(), F.col("reading_id").desc()]
    # The page is bounded by ``page`` rows, so ranking it in one partition is cheap.
    ranked = logged.orderBy(*newest).limit(page).withColumn("rank", F.row_number().over(Window.orderBy(*newest)))
    ranked = ranked.withColumn("seq", F.lit(logged.count()) - F.col("rank") + 1)
    return ranked.select("rank", F.col("seq").cast("long").alias("seq"), "zone_key", "ts", *rd.MEASURE_COLUMNS,
                         z_struct().alias("z_scores"), "anomaly_score", "anomaly_label", "is_anomaly")


def daily_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (zone_key as given, day of ts): counts by severity, lowest score, mean temperature."""
    s = score_zone_readings(spark, data_dir)
    lab = F.col("anomaly_label")
    return s.groupBy("zone_key", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("anomaly_score").alias("scored"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.count_if(lab == "CRITICAL").alias("n_critical"),
        F.count_if(lab == "ALERT").alias("n_alert"),
        F.count_if(lab == "WATCH").alias("n_watch"),
        F.count_if(lab == "NORMAL").alias("n_normal"),
        F.min("anomaly_score").alias("min_score"),
        precise_avg("temp_c").alias("mean_temp"))
