"""Offline build: observations, baselines, zone assignment and the history view."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import baselines as bl
from tidemark.operators import cleaning, history, zones
from tidemark.session import new_run_dir
from tidemark.sources import documents
from tidemark.plans import store
from tidemark.plans.sqltext import compose
from tidemark.sources.tables import Tables

# --- Result-stating SQL (DuckDB) stating what the jobs below return ------------------------------

OBSERVATIONS_SQL = r"""
first_casts AS (
  SELECT * FROM cast_headers QUALIFY row_number() OVER (PARTITION BY cast_id ORDER BY line_no) = 1
),
cast_rows AS (
  SELECT cast_id,
         CASE WHEN regexp_full_match(cast_date || ' ' || coalesce(cast_time, '00:00:00'),
                                     '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
              THEN try_strptime(cast_date || ' ' || coalesce(cast_time, '00:00:00'), '%m/%d/%Y %H:%M:%S')
         END AS ts,
         month AS cast_month,
         (CASE WHEN isnan(lat_dec) THEN NULL ELSE lat_dec END) AS station_lat, (CASE WHEN isnan(lon_dec) THEN NULL ELSE lon_dec END) AS station_lon
  FROM first_casts
),
sample_rows AS (
  SELECT btl_cnt, cast_id, station_id, (CASE WHEN isnan(depth_m) THEN NULL ELSE depth_m END) AS depth_m,
         (CASE WHEN isnan(t_degc) THEN NULL ELSE t_degc END) AS temp_c, (CASE WHEN isnan(salnty) THEN NULL ELSE salnty END) AS salinity,
         coalesce((CASE WHEN isnan(o2ml_l) THEN NULL ELSE o2ml_l END), (CASE WHEN isnan(oxy_umol_kg) THEN NULL ELSE oxy_umol_kg END)) AS dissolved_oxygen,
         coalesce((CASE WHEN isnan(ph1) THEN NULL ELSE ph1 END), (CASE WHEN isnan(ph2) THEN NULL ELSE ph2 END)) AS ph
  FROM bottle_samples
),
obs AS (
  SELECT s.btl_cnt, s.cast_id, s.station_id, c.ts, CAST(coalesce(c.cast_month, month(c.ts)) AS INTEGER) AS month,
         s.depth_m, s.temp_c, s.salinity, s.dissolved_oxygen, s.ph, c.station_lat, c.station_lon
  FROM sample_rows s LEFT JOIN cast_rows c USING (cast_id)
  WHERE s.depth_m < 200 AND c.ts IS NOT NULL AND s.temp_c IS NOT NULL AND s.salinity IS NOT NULL
)
"""

GLOBAL_BASELINES_SQL = r"""
gstats AS (
  SELECT month, (CAST(sum(CAST(temp_c AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(temp_c), 0)) AS tm, stddev_samp(temp_c) AS tsd, (CAST(sum(CAST(salinity AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(salinity), 0)) AS sm, stddev_samp(salinity) AS ssd,
         (CAST(sum(CAST(dissolved_oxygen AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(dissolved_oxygen), 0)) AS om, stddev_samp(dissolved_oxygen) AS osd, (CAST(sum(CAST(ph AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(ph), 0)) AS pm, stddev_samp(ph) AS psd
  FROM obs WHERE month BETWEEN 1 AND 12 GROUP BY month
),
gb AS (
  SELECT m.month,
         round_even(tm * 1e4, 0) / 1e4 AS temp_mean, round_even(tsd * 1e4, 0) / 1e4 AS temp_std,
         round_even(sm * 1e4, 0) / 1e4 AS sal_mean, round_even(ssd * 1e4, 0) / 1e4 AS sal_std,
         round_even(om * 1e4, 0) / 1e4 AS oxygen_mean, round_even(osd * 1e4, 0) / 1e4 AS oxygen_std,
         round_even(pm * 1e4, 0) / 1e4 AS ph_mean, round_even(psd * 1e4, 0) / 1e4 AS ph_std
  FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m LEFT JOIN gstats USING (month)
)
"""

ZONE_BASELINES_SQL = r"""
zobs AS (SELECT * FROM obs WHERE dissolved_oxygen BETWEEN 0 AND 15),
zoffs AS (SELECT * FROM (VALUES (0, 0.0e0), (1, 0.05e0), (2, 0.10e0), (3, 0.15e0), (4, 0.20e0)) t(offset_idx, off)),
zsq AS (SELECT z.zone_key, o.offset_idx, z.radius_deg + o.off AS r, z.box_lat, z.box_lon FROM sea_zones z, zoffs o),
zm AS (
  SELECT q.zone_key, q.offset_idx, q.r, CAST(month(o.ts) AS INTEGER) AS month,
         count(temp_c) AS nt, count(salinity) AS ns, count(dissolved_oxygen) AS no2,
         (CAST(sum(CAST(temp_c AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(temp_c), 0)) AS tm, stddev_samp(temp_c) AS tsd, (CAST(sum(CAST(salinity AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(salinity), 0)) AS sm, stddev_samp(salinity) AS ssd,
         (CAST(sum(CAST(dissolved_oxygen AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(dissolved_oxygen), 0)) AS om, stddev_samp(dissolved_oxygen) AS osd
  FROM zsq q JOIN zobs o ON o.station_lat BETWEEN q.box_lat - q.r AND q.box_lat + q.r
                        AND o.station_lon BETWEEN q.box_lon - q.r AND q.box_lon + q.r
  GROUP BY ALL
),
zbest AS (
  SELECT * FROM zm WHERE nt > 0 AND ns > 0 AND no2 > 0
  QUALIFY row_number() OVER (PARTITION BY zone_key, month ORDER BY offset_idx) = 1
),
zb AS (
  SELECT z.zone_key, m.month,
         CASE WHEN b.zone_key IS NULL THEN g.temp_mean ELSE round_even(b.tm * 1e4, 0) / 1e4 END AS temp_mean,
         CASE WHEN b.zone_key IS NULL THEN g.temp_std ELSE round_even(coalesce(nullif(b.tsd, 0), 1e-6) * 1e4, 0) / 1e4 END AS temp_std,
         CASE WHEN b.zone_key IS NULL THEN g.sal_mean ELSE round_even(b.sm * 1e4, 0) / 1e4 END AS sal_mean,
         CASE WHEN b.zone_key IS NULL THEN g.sal_std ELSE round_even(coalesce(nullif(b.ssd, 0), 1e-6) * 1e4, 0) / 1e4 END AS sal_std,
         CASE WHEN b.zone_key IS NULL THEN g.oxygen_mean ELSE round_even(b.om * 1e4, 0) / 1e4 END AS oxygen_mean,
         CASE WHEN b.zone_key IS NULL THEN g.oxygen_std ELSE round_even(coalesce(nullif(b.osd, 0), 1e-6) * 1e4, 0) / 1e4 END AS oxygen_std,
         CASE WHEN b.zone_key IS NULL THEN 'global' WHEN b.offset_idx = 0 THEN 'zone' ELSE 'expanded-zone' END AS source,
         round_even(b.r * 1e3, 0) / 1e3 AS radius_deg_used
  FROM sea_zones z CROSS JOIN (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
  LEFT JOIN zbest b ON b.zone_key = z.zone_key AND b.month = m.month
  LEFT JOIN gb g ON g.month = m.month
)
"""

NEAREST_ZONE_SQL = r"""
nz_all AS (
  SELECT o.btl_cnt, z.zone_key, z.zone_order,
         sqrt((o.station_lat - z.near_lat) * (o.station_lat - z.near_lat)
              + (o.station_lon - z.near_lon) * (o.station_lon - z.near_lon)) AS distance
  FROM obs o, sea_zones z WHERE o.station_lat IS NOT NULL AND o.station_lon IS NOT NULL
),
nz AS (
  SELECT btl_cnt, zone_key, distance FROM nz_all WHERE distance < 0.35e0
  QUALIFY row_number() OVER (PARTITION BY btl_cnt ORDER BY distance, zone_order) = 1
)
"""

ZONE_HISTORY_SQL = r"""
hist AS (
  SELECT nz.zone_key, CAST(year(o.ts) AS INTEGER) AS year, o.month,
         count(o.temp_c) AS temp_count,
         (CAST(sum(CAST(o.temp_c AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(o.temp_c), 0)) AS temp_mean, coalesce(stddev_samp(o.temp_c), 1.0e0) AS temp_std,
         (CAST(sum(CAST(o.salinity AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(o.salinity), 0)) AS sal_mean, coalesce(stddev_samp(o.salinity), 0.3e0) AS sal_std,
         (CAST(sum(CAST(o.dissolved_oxygen AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(o.dissolved_oxygen), 0)) AS oxygen_mean, coalesce(stddev_samp(o.dissolved_oxygen), 0.7e0) AS oxygen_std
  FROM obs o JOIN nz USING (btl_cnt) GROUP BY ALL
)
"""

BUILD_OBSERVATIONS_SQL = compose(OBSERVATIONS_SQL, select="SELECT * FROM obs")
BUILD_GLOBAL_BASELINES_SQL = compose(OBSERVATIONS_SQL, GLOBAL_BASELINES_SQL, select="SELECT * FROM gb")
BUILD_ZONE_BASELINES_SQL = compose(OBSERVATIONS_SQL, GLOBAL_BASELINES_SQL, ZONE_BASELINES_SQL,
                                   select="SELECT * FROM zb")
STATION_MEANS_SQL = compose(OBSERVATIONS_SQL, select="""
SELECT ts, station_lat, station_lon, (CAST(sum(CAST(temp_c AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(temp_c), 0)) AS temp_c, (CAST(sum(CAST(salinity AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(salinity), 0)) AS salinity,
       (CAST(sum(CAST(dissolved_oxygen AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(dissolved_oxygen), 0)) AS dissolved_oxygen, count(*) AS n_rows
FROM obs WHERE dissolved_oxygen BETWEEN 0 AND 15
  AND ts IS NOT NULL AND station_lat IS NOT NULL AND station_lon IS NOT NULL
GROUP BY ALL""")
ZONE_BOX_MEMBERSHIP_SQL = compose(OBSERVATIONS_SQL, select="""
SELECT o.btl_cnt, z.zone_key, z.zone_order FROM obs o JOIN sea_zones z
  ON o.station_lat BETWEEN z.box_lat - z.radius_deg AND z.box_lat + z.radius_deg
 AND o.station_lon BETWEEN z.box_lon - z.radius_deg AND z.box_lon + z.radius_deg""")
NEAREST_ZONE_ASSIGNMENT_SQL = compose(OBSERVATIONS_SQL, NEAREST_ZONE_SQL, select="SELECT * FROM nz")
CLIMATE_TREND_SQL = compose(OBSERVATIONS_SQL, NEAREST_ZONE_SQL, ZONE_HISTORY_SQL, select="""
SELECT zone_key, month, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
       10 * regr_slope(temp_mean, year) AS temp_trend, 10 * regr_slope(sal_mean, year) AS sal_trend,
       10 * regr_slope(oxygen_mean, year) AS oxygen_trend
FROM hist GROUP BY zone_key, month""")
BUILD_ZONE_HISTORY_SQL = compose(OBSERVATIONS_SQL, NEAREST_ZONE_SQL, ZONE_HISTORY_SQL,
                                 select="SELECT * FROM hist")
HISTORY_YEAR_RANGE_SQL = compose(OBSERVATIONS_SQL, NEAREST_ZONE_SQL, ZONE_HISTORY_SQL, select="""
SELECT CAST(coalesce(min(year), 1949) AS INTEGER) AS min_year, CAST(coalesce(max(year), 2026) AS INTEGER) AS max_year
FROM hist""")
ZONE_ANOMALY_CALENDAR_SQL = compose(
    OBSERVATIONS_SQL, GLOBAL_BASELINES_SQL, ZONE_BASELINES_SQL, NEAREST_ZONE_SQL, ZONE_HISTORY_SQL, """
cal_z AS (
  SELECT h.zone_key, h.year, h.month, h.temp_count,
         (h.temp_mean - b.temp_mean) / greatest(b.temp_std, 1e-6) AS temp_z,
         (coalesce(h.sal_mean, b.sal_mean) - b.sal_mean) / greatest(b.sal_std, 1e-6) AS sal_z,
         (coalesce(h.oxygen_mean, b.oxygen_mean) - b.oxygen_mean) / greatest(b.oxygen_std, 1e-6) AS oxygen_z
  FROM hist h LEFT JOIN zb b ON b.zone_key = h.zone_key AND b.month = h.month
  WHERE h.temp_mean IS NOT NULL
),
cal_s AS (SELECT *, 0.3e0 - 0.2e0 * greatest(abs(temp_z), abs(sal_z), abs(oxygen_z)) AS anomaly_score FROM cal_z)""",
    select="""
SELECT zone_key, year, month, temp_z, sal_z, oxygen_z, anomaly_score,
       CASE WHEN anomaly_score < -0.115e0 THEN 'CRITICAL' WHEN anomaly_score < -0.09e0 THEN 'ALERT'
            WHEN anomaly_score < -0.05e0 THEN 'WATCH' ELSE 'NORMAL' END AS anomaly_label,
       anomaly_score < -0.05e0 AS is_anomaly, temp_count
FROM cal_s""")

NORMALISED_GLOBAL_SQL = r"""
gbn AS (
  SELECT month, coalesce(temp_mean, 0.0e0) AS temp_mean, greatest(coalesce(temp_std, 1.0e0), 1e-6) AS temp_std,
         coalesce(sal_mean, 33.5e0) AS sal_mean, greatest(coalesce(sal_std, 0.3e0), 1e-6) AS sal_std,
         coalesce(oxygen_mean, 6.2e0) AS oxygen_mean, greatest(coalesce(oxygen_std, 0.7e0), 1e-6) AS oxygen_std
  FROM gb
)
"""

SCORE_SURVEY_OBSERVATIONS_SQL = compose(OBSERVATIONS_SQL, GLOBAL_BASELINES_SQL, NORMALISED_GLOBAL_SQL, """
so_z AS (
  SELECT o.btl_cnt, o.month, (o.temp_c - b.temp_mean) / b.temp_std AS temp_z,
         (o.salinity - b.sal_mean) / b.sal_std AS sal_z,
         (o.dissolved_oxygen - b.oxygen_mean) / b.oxygen_std AS oxygen_z
  FROM obs o LEFT JOIN gbn b USING (month)
),
so_s AS (
  SELECT *, CASE WHEN temp_z IS NULL OR sal_z IS NULL OR oxygen_z IS NULL THEN NULL
                 ELSE 0.3e0 - 0.2e0 * greatest(abs(temp_z), abs(sal_z), abs(oxygen_z)) END AS anomaly_score
  FROM so_z
)""", select="""
SELECT btl_cnt, month, temp_z, sal_z, oxygen_z, anomaly_score,
       CASE WHEN anomaly_score IS NULL THEN NULL WHEN anomaly_score < -0.115e0 THEN 'CRITICAL'
            WHEN anomaly_score < -0.09e0 THEN 'ALERT' WHEN anomaly_score < -0.05e0 THEN 'WATCH' ELSE 'NORMAL' END AS anomaly_label,
       anomaly_score < -0.05e0 AS is_anomaly
FROM so_s""")


def observation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned observation plan over the raw survey tables (not materialised)."""
    t = Tables(spark, data_dir)
    return cleaning.clean_observations(t.bottle_samples, t.cast_headers)


def _by_year(obs: DataFrame) -> DataFrameWriter:
    """Writes one folder per year; a year's rows are dealt to as many tasks as they fill."""
    return obs.withColumn("year", F.year("ts")).hint("rebalance", "year").write.partitionBy("year").mode("error")


def observations(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The observation table, written once per session and read back by every later job.

    With ``start`` and ``end``, only the rows between them; other years' files aren't read.
    """
    path = store.lookup(spark, data_dir, "observations")
    if path is None:
        path = new_run_dir(spark, "observations")
        _by_year(observation_plan(spark, data_dir)).parquet(path)
        store.register(spark, data_dir, "observations", path)
    obs = spark.read.parquet(path)
    if start and end:
        obs = cleaning.event_window(obs.where(F.col("year").between(int(start[:4]), int(end[:4]))), start, end)
    return obs.select(*cleaning.OBSERVATION_COLUMNS)


def build_observations(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean and join the survey export and write the observation table once for later jobs.

    Returns the table as read back from Parquet; later jobs of the session read the same files.
    """
    out_path = out_path or new_run_dir(spark, "observations")
    _by_year(observation_plan(spark, data_dir)).parquet(out_path)
    store.register(spark, data_dir, "observations", out_path)
    return observations(spark, data_dir)


def global_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.materialized(spark, data_dir, "global-baselines",
                              lambda: bl.global_baselines(observations(spark, data_dir)))


def build_global_baselines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The 12 monthly climatology rows, also written as one JSON array document."""
    rows = global_baselines(spark, data_dir)
    documents.write_json_array(rows, out_path or new_run_dir(spark, "global-baselines"), ["month"])
    return rows


def zone_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        t = Tables(spark, data_dir)
        return bl.zone_baselines(cleaning.oxygen_filter(observations(spark, data_dir)), t.sea_zones,
                                 global_baselines(spark, data_dir))
    return store.materialized(spark, data_dir, "zone-baselines", build)


def build_zone_baselines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Zone x month baselines, also written as one document mapping zone key to its 12 rows."""
    rows = zone_baselines(spark, data_dir)
    documents.write_keyed_document(rows, "zone_key", out_path or new_run_dir(spark, "zone-baselines"),
                                   ["month"])
    return rows


def station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-collapsed means per (ts, position) of oxygen-screened observations."""
    return cleaning.station_means(cleaning.oxygen_filter(observations(spark, data_dir)))


def zone_box_membership(spark: SparkSession, data_dir: str, extra: float = 0.0) -> DataFrame:
    t = Tables(spark, data_dir)
    return zones.zone_box_membership(observations(spark, data_dir), t.sea_zones, extra=extra)


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    obs = observations(spark, data_dir).select("btl_cnt", "station_lat", "station_lon")
    return zones.nearest_zone(obs, t.sea_zones).select("btl_cnt", "zone_key", "distance")


def zone_history_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return history.zone_history(observations(spark, data_dir), t.sea_zones)


def zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.materialized(spark, data_dir, "zone-history",
                              lambda: zone_history_plan(spark, data_dir))


def build_zone_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Materialise the zone x year x month history table for repeated historical queries."""
    out_path = out_path or new_run_dir(spark, "zone-history")
    zone_history_plan(spark, data_dir).write.mode("error").parquet(out_path)
    store.register(spark, data_dir, "zone-history", out_path)
    return spark.read.parquet(out_path)


def history_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_year_range(zone_history(spark, data_dir))


def climate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each zone has warmed, freshened or lost oxygen, by calendar month."""
    return history.climate_trend(zone_history(spark, data_dir))


def period_asof(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    t = Tables(spark, data_dir)
    return history.period_asof(requests, t.sea_zones, zone_history(spark, data_dir))


def historical_snapshot(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    t = Tables(spark, data_dir)
    return history.historical_snapshot(requests, t.sea_zones, zone_history(spark, data_dir),
                                       zone_baselines(spark, data_dir))


def zone_anomaly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.zone_anomaly_calendar(zone_history(spark, data_dir), zone_baselines(spark, data_dir))


def score_survey_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every observation against the normalised global baseline of its month column."""
    from tidemark.operators.readings import _apply_baseline, _prefixed
    obs = observations(spark, data_dir)
    g = _prefixed(bl.normalize_stats(global_baselines(spark, data_dir).select("month", *bl.STAT_COLUMNS)),
                  ["month"])
    df = _apply_baseline(obs.join(F.broadcast(g), "month", "left"))
    return df.select("btl_cnt", "month", "temp_z", "sal_z", "oxygen_z", "anomaly_score",
                     "anomaly_label", "is_anomaly")

PERIOD_ASOF_SQL_CTE = r"""
rq AS (
  SELECT DISTINCT CAST(req_year AS INTEGER) AS req_year, CAST(req_month AS INTEGER) AS req_month
  FROM requests WHERE req_month BETWEEN 1 AND 12 AND req_year <> 0
),
rz AS (SELECT r.*, z.zone_key, z.near_lat, z.near_lon FROM rq r CROSS JOIN sea_zones z),
cand AS (
  SELECT r.req_year, r.req_month, r.zone_key, h.year, h.month, o.rk
  FROM rz r
  JOIN (VALUES (0, 0), (1, 1), (2, -1), (3, 2), (4, -2)) o(rk, off) ON true
  JOIN hist h ON h.zone_key = r.zone_key AND h.month = r.req_month + o.off AND h.year <= r.req_year
             AND h.temp_mean IS NOT NULL
),
best AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY req_year, req_month, zone_key ORDER BY year DESC, rk) = 1
),
pa AS (
  SELECT r.req_year, r.req_month, r.zone_key, r.near_lat, r.near_lon, CAST(b.year AS INTEGER) AS matched_year,
         CAST(b.month AS INTEGER) AS matched_month, CAST(b.month - r.req_month AS INTEGER) AS month_offset,
         CAST(r.req_year - b.year AS INTEGER) AS years_back
  FROM rz r LEFT JOIN best b USING (req_year, req_month, zone_key)
)"""

SNAPSHOT_SQL_CTE = r"""
sn AS (
  SELECT p.*, h.temp_count, h.temp_mean AS t, coalesce(h.sal_mean, b.sal_mean) AS s,
         coalesce(h.oxygen_mean, b.oxygen_mean) AS o, b.temp_mean AS btm, greatest(b.temp_std, 1e-6) AS bts,
         b.sal_mean AS bsm, greatest(b.sal_std, 1e-6) AS bss, b.oxygen_mean AS bom, greatest(b.oxygen_std, 1e-6) AS bos
  FROM pa p LEFT JOIN hist h ON h.zone_key = p.zone_key AND h.year = p.matched_year AND h.month = p.matched_month
  LEFT JOIN zb b ON b.zone_key = p.zone_key AND b.month = p.req_month
),
snz AS (SELECT *, (t - btm) / bts AS tz, (s - bsm) / bss AS sz, (o - bom) / bos AS oz FROM sn),
sns AS (
  SELECT *, CASE WHEN tz IS NULL OR sz IS NULL OR oz IS NULL THEN NULL
                 ELSE 0.3e0 - 0.2e0 * greatest(abs(tz), abs(sz), abs(oz)) END AS score FROM snz
)"""

SNAPSHOT_SELECT = r"""
SELECT req_year, req_month, zone_key,
       array_to_string(list_transform(string_split(lower(replace(zone_key, '-', ' ')), ' '),
                       lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS zone,
       make_timestamp(req_year, req_month, 15, 12, 0, 0) AS ts,
       CASE WHEN matched_year IS NULL THEN NULL ELSE round_even(t * 1e2, 0) / 1e2 END AS temp_c,
       CASE WHEN matched_year IS NULL THEN NULL ELSE round_even(s * 1e3, 0) / 1e3 END AS salinity,
       CASE WHEN matched_year IS NULL THEN NULL ELSE round_even(o * 1e3, 0) / 1e3 END AS dissolved_oxygen,
       near_lat AS station_lat, near_lon AS station_lon,
       CASE WHEN matched_year IS NULL THEN 0.0e0 ELSE round_even(score * 1e4, 0) / 1e4 END AS anomaly_score,
       CASE WHEN matched_year IS NULL THEN 'NO DATA' WHEN score < -0.115e0 THEN 'CRITICAL' WHEN score < -0.09e0 THEN 'ALERT'
            WHEN score < -0.05e0 THEN 'WATCH' ELSE 'NORMAL' END AS anomaly_label,
       CASE WHEN matched_year IS NULL THEN false ELSE score < -0.05e0 END AS is_anomaly,
       struct_pack(temp := CASE WHEN matched_year IS NULL THEN 0.0e0 ELSE round_even(tz * 1e3, 0) / 1e3 END,
                   salinity := CASE WHEN matched_year IS NULL THEN 0.0e0 ELSE round_even(sz * 1e3, 0) / 1e3 END,
                   oxygen := CASE WHEN matched_year IS NULL THEN 0.0e0 ELSE round_even(oz * 1e3, 0) / 1e3 END) AS z_scores,
       matched_year, matched_month, CASE WHEN matched_year IS NULL THEN NULL ELSE temp_count END AS sample_count
FROM sns"""


def period_asof_sql(requests_cte: str) -> str:
    """Result-stating SQL for period_asof over a ``requests`` CTE (req_year, req_month)."""
    return compose(OBSERVATIONS_SQL, NEAREST_ZONE_SQL, ZONE_HISTORY_SQL, requests_cte, PERIOD_ASOF_SQL_CTE,
                   select="SELECT req_year, req_month, zone_key, matched_year, matched_month, month_offset, "
                          "years_back FROM pa")


def historical_snapshot_sql(requests_cte: str) -> str:
    """Result-stating SQL for historical_snapshot over a ``requests`` CTE (req_year, req_month)."""
    return compose(OBSERVATIONS_SQL, GLOBAL_BASELINES_SQL, ZONE_BASELINES_SQL, NEAREST_ZONE_SQL,
                   ZONE_HISTORY_SQL, requests_cte, PERIOD_ASOF_SQL_CTE, SNAPSHOT_SQL_CTE, select=SNAPSHOT_SELECT)


def observations_from_csv(spark: SparkSession, bottle_csv: str, cast_csv: str) -> DataFrame:
    """The observation table built straight from the survey's raw CSV exports."""
    from tidemark.sources import raw
    return cleaning.clean_observations(raw.read_bottle_csv(spark, bottle_csv), raw.read_cast_csv(spark, cast_csv))
