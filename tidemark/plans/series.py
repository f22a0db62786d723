"""Series jobs: station resampling, the hourly replay series and the per-zone event replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import precise_avg
from tidemark.operators import cleaning, readings as rd, series as sr
from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.zones import box_members
from tidemark.plans import offline, store
from tidemark.session import new_run_dir
from tidemark.sources import documents
from tidemark.plans.offline import GLOBAL_BASELINES_SQL, OBSERVATIONS_SQL, ZONE_BASELINES_SQL
from tidemark.plans.sqltext import compose
from tidemark.sources.tables import Tables

# Default windows: the dense autumn 2015 cruise for station resampling, and its three core days
# for the hourly replay series.
STATION_WINDOW = ("2015-10-01 00:00:00", "2015-12-31 23:59:59")
HOURLY_WINDOW = ("2015-10-29 00:00:00", "2015-10-31 23:59:59")


def station_series(spark: SparkSession, data_dir: str, start=STATION_WINDOW[0],
                   end=STATION_WINDOW[1]) -> DataFrame:
    obs = cleaning.oxygen_filter(cleaning.region_filter(offline.observations(spark, data_dir, start, end)))
    return sr.station_series(obs, ["station_id"])


def time_grid_union(spark: SparkSession, data_dir: str, start=STATION_WINDOW[0],
                    end=STATION_WINDOW[1]) -> DataFrame:
    """Per station, observed times united with its hourly grid, flagged."""
    s = station_series(spark, data_dir, start, end)
    return sr.grid_union(s, ["station_id"]).select("station_id", "ts", "is_grid", "is_observed")


def resample_interpolate(spark: SparkSession, data_dir: str, start=STATION_WINDOW[0],
                         end=STATION_WINDOW[1]) -> DataFrame:
    """Every station series resampled onto its hourly grid by time-linear interpolation."""
    return sr.resample(station_series(spark, data_dir, start, end), ["station_id"])


def hourly_series(spark: SparkSession, data_dir: str, start=HOURLY_WINDOW[0],
                  end=HOURLY_WINDOW[1]) -> DataFrame:
    """The single hourly series of station means inside the event window (error when empty)."""
    obs = cleaning.oxygen_filter(cleaning.region_filter(offline.observations(spark, data_dir, start, end)))
    means = cleaning.station_means(obs, with_count=False)
    if means.isEmpty():
        raise ValueError(f"no station means between {start} and {end}")
    one = means.groupBy("ts").agg(*[F.avg(c).alias(c) for c in sr.VALUE_COLUMNS])
    return sr.finalize_series(sr.resample(one, []))


def build_hourly_series(spark: SparkSession, data_dir: str, start=HOURLY_WINDOW[0],
                        end=HOURLY_WINDOW[1], out_path: str | None = None) -> DataFrame:
    """Hourly replay series, also written as a headed CSV with ISO-second times."""
    rows = hourly_series(spark, data_dir, start, end)
    documents.write_series_csv(rows, out_path or new_run_dir(spark, "hourly-series"))
    return rows


def series_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly series as text and read it back with declared types."""
    path = new_run_dir(spark, "hourly-series-csv")
    documents.write_series_csv(hourly_series(spark, data_dir), path)
    return documents.read_series_csv(spark, path)


def zone_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oxygen-screened observations in every zone square that holds them, depth-collapsed."""
    t = Tables(spark, data_dir)
    obs = cleaning.oxygen_filter(offline.observations(spark, data_dir))
    m = box_members(obs, t.sea_zones, zone_cols=("zone_key",))
    keys = ["zone_key", "ts", "station_lat", "station_lon"]
    return (m.where(F.col("ts").isNotNull()).groupBy(*keys)
            .agg(*[precise_avg(c).alias(c) for c in sr.MEASURES]))


def stress_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.materialized(spark, data_dir, "stress-index", lambda: sr.stress_table(
        zone_station_means(spark, data_dir), offline.zone_baselines(spark, data_dir)))


def top_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.top_stress(stress_index(spark, data_dir))


def peak_event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.materialized(spark, data_dir, "peak-event-window",
                              lambda: sr.peak_event_window(stress_index(spark, data_dir)))


def shared_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.shared_timeline(peak_event_window(spark, data_dir))


def event_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.event_extremes(peak_event_window(spark, data_dir), offline.zone_baselines(spark, data_dir))


def pulse_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.pulse_overlay(shared_timeline(spark, data_dir), event_extremes(spark, data_dir))


def zone_series_document(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes the zone series as the one document that the live service loads; returns its lines."""
    order = Tables(spark, data_dir).sea_zones.select("zone_key", "zone_order")
    lines = documents.zone_series_lines(pulse_overlay(spark, data_dir).join(broadcast_if_small(order), "zone_key"))
    out_path = out_path or new_run_dir(spark, "zone-series-document")
    documents.write_lines(lines, out_path)
    return lines


def zone_event_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's peak event, through all its observations, replayed and scored as live readings."""
    timeline = sr.shared_timeline(peak_event_window(spark, data_dir), all_knots=True)
    steps = sr.pulse_overlay(timeline, event_extremes(spark, data_dir)).join(
        timeline.select("zone_key", "ts", "i"), ["zone_key", "ts"])
    scored = rd.score_by_zone(steps.withColumnRenamed("i", "reading_id"), offline.zone_baselines(spark, data_dir),
                              offline.global_baselines(spark, data_dir)).withColumnRenamed("reading_id", "i")
    return sr.mark_worst(scored).select("zone_key", "i", "ts", *sr.VALUE_COLUMNS, "temp_z", "sal_z", "oxygen_z",
                                        "anomaly_score", "anomaly_label", "is_anomaly", "is_worst")


def build_zone_series(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Per-zone replay series; also written as one document mapping zone key to its rows."""
    rows = pulse_overlay(spark, data_dir)
    doc = rows.select("zone_key", "zone", F.date_format("ts", documents.ISO_SECONDS).alias("ts"),
                      *sr.VALUE_COLUMNS)
    documents.write_keyed_document(doc, "zone_key", out_path or new_run_dir(spark, "zone-series"), ["ts"])
    return rows


# --- Result-stating SQL (DuckDB) stating what the jobs above return -------------------------------

_COLS = ["temp_c", "salinity", "dissolved_oxygen", "station_lat", "station_lon"]


def _pavg(c: str) -> str:
    return f"(CAST(sum(CAST({c} AS DECIMAL(18,6))) AS DOUBLE) / nullif(count({c}), 0))"


def _interp_sql(src: str, keys: str, cols=_COLS) -> str:
    """Nearest non-null neighbours per column by window functions, then linear interpolation."""
    part = f"PARTITION BY {keys} " if keys else ""
    nb = []
    for c in cols:
        obs = f"CASE WHEN {c} IS NOT NULL THEN struct_pack(t := epoch_us(ts)::DOUBLE, v := {c}) END"
        nb.append(f"last_value({obs} IGNORE NULLS) OVER ({part}ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}_p")
        nb.append(f"first_value({obs} IGNORE NULLS) OVER ({part}ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS {c}_n")
    vals = []
    for c in cols:
        p, n = f"{c}_p", f"{c}_n"
        vals.append(f"CASE WHEN {p} IS NULL THEN NULL WHEN {p}.t = epoch_us(ts)::DOUBLE THEN {p}.v "
                    f"WHEN {n} IS NULL THEN {p}.v ELSE ({n}.v - {p}.v) / ({n}.t - {p}.t) * "
                    f"(epoch_us(ts)::DOUBLE - {p}.t) + {p}.v END AS {c}")
    key_sel = f"{keys}, " if keys else ""
    return (f"(SELECT {key_sel}ts, {', '.join(vals)} FROM (SELECT *, {', '.join(nb)} FROM {src}) WHERE is_grid)")


def _grid_sql(name: str, src: str, keys: str) -> str:
    """CTEs ``{name}_b`` (bounds), ``{name}_g`` (grid) and ``{name}_u`` (union with values)."""
    k = f"{keys}, " if keys else ""
    grp = f"GROUP BY {keys}" if keys else ""
    on = " AND ".join([f"g.{x.strip()} = s.{x.strip()}" for x in keys.split(",")] if keys else []) 
    on = (on + " AND " if on else "") + "g.ts = s.ts"
    ksel = ", ".join([f"coalesce(g.{x.strip()}, s.{x.strip()}) AS {x.strip()}" for x in keys.split(",")]) + ", " if keys else ""
    return f"""
{name}_b AS (
  SELECT {k}date_trunc('hour', min(ts)) AS lo,
         CASE WHEN date_trunc('hour', max(ts)) = max(ts) THEN max(ts)
              ELSE date_trunc('hour', max(ts)) + INTERVAL 1 HOUR END AS hi
  FROM {src} {grp}
),
{name}_g AS (SELECT {k}unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM {name}_b),
{name}_u AS (
  SELECT {ksel}coalesce(g.ts, s.ts) AS ts, g.ts IS NOT NULL AS is_grid, s.ts IS NOT NULL AS is_observed,
         {', '.join('s.' + c for c in _COLS)}
  FROM {name}_g g FULL OUTER JOIN {src} s ON {on}
)"""


def _station_series_sql(start: str, end: str) -> str:
    return f"""
ss AS (
  SELECT station_id, ts, {', '.join(_pavg(c) + ' AS ' + c for c in _COLS)}
  FROM obs
  WHERE ts BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
    AND station_lat BETWEEN 27 AND 38 AND station_lon BETWEEN -125 AND -115
    AND dissolved_oxygen BETWEEN 0 AND 15
  GROUP BY station_id, ts
)"""


TIME_GRID_UNION_SQL = compose(OBSERVATIONS_SQL, _station_series_sql(*STATION_WINDOW),
                              _grid_sql("st", "ss", "station_id"),
                              select="SELECT station_id, ts, is_grid, is_observed FROM st_u")
RESAMPLE_INTERPOLATE_SQL = compose(OBSERVATIONS_SQL, _station_series_sql(*STATION_WINDOW),
                                   _grid_sql("st", "ss", "station_id"),
                                   select="SELECT * FROM " + _interp_sql("st_u", "station_id"))

HOURLY_SERIES_SQL_CTE = f"""
hm AS (
  SELECT ts, station_lat, station_lon, {', '.join(_pavg(c) + ' AS ' + c for c in _COLS[:3])}
  FROM obs
  WHERE station_lat BETWEEN 27 AND 38 AND station_lon BETWEEN -125 AND -115
    AND dissolved_oxygen BETWEEN 0 AND 15 AND ts IS NOT NULL
  GROUP BY ts, station_lat, station_lon
),
h1 AS (
  SELECT ts, {', '.join('avg(' + c + ') AS ' + c for c in _COLS)} FROM hm
  WHERE ts BETWEEN TIMESTAMP '{HOURLY_WINDOW[0]}' AND TIMESTAMP '{HOURLY_WINDOW[1]}' GROUP BY ts
),
{_grid_sql("hr", "h1", "").strip()},
hi AS {_interp_sql("hr_u", "")},
hourly AS (
  SELECT ts, round_even(temp_c * 1e3, 0) / 1e3 AS temp_c, round_even(salinity * 1e3, 0) / 1e3 AS salinity,
         round_even(dissolved_oxygen * 1e3, 0) / 1e3 AS dissolved_oxygen,
         round_even(station_lat * 1e5, 0) / 1e5 AS station_lat, round_even(station_lon * 1e5, 0) / 1e5 AS station_lon
  FROM hi
  WHERE temp_c IS NOT NULL AND salinity IS NOT NULL AND dissolved_oxygen IS NOT NULL
    AND station_lat IS NOT NULL AND station_lon IS NOT NULL
)"""
BUILD_HOURLY_SERIES_SQL = compose(OBSERVATIONS_SQL, HOURLY_SERIES_SQL_CTE, select="SELECT * FROM hourly")

STRESS_SQL = f"""
zsm AS (
  SELECT z.zone_key, o.ts, o.station_lat, o.station_lon, {', '.join(_pavg('o.' + c) + ' AS ' + c for c in _COLS[:3])}
  FROM obs o JOIN sea_zones z
    ON o.station_lat BETWEEN z.box_lat - z.radius_deg AND z.box_lat + z.radius_deg
   AND o.station_lon BETWEEN z.box_lon - z.radius_deg AND z.box_lon + z.radius_deg
  WHERE o.dissolved_oxygen BETWEEN 0 AND 15 AND o.ts IS NOT NULL
  GROUP BY ALL
),
stz AS (
  SELECT m.*,
    CASE WHEN m.temp_c IS NULL THEN NULL WHEN b.temp_mean IS NULL OR b.temp_std IS NULL OR b.temp_std = 0 THEN 0.0e0
         ELSE (m.temp_c - b.temp_mean) / b.temp_std END AS temp_z,
    CASE WHEN m.salinity IS NULL THEN NULL WHEN b.sal_mean IS NULL OR b.sal_std IS NULL OR b.sal_std = 0 THEN 0.0e0
         ELSE (m.salinity - b.sal_mean) / b.sal_std END AS sal_z,
    CASE WHEN m.dissolved_oxygen IS NULL THEN NULL WHEN b.oxygen_mean IS NULL OR b.oxygen_std IS NULL OR b.oxygen_std = 0 THEN 0.0e0
         ELSE (m.dissolved_oxygen - b.oxygen_mean) / b.oxygen_std END AS oxygen_z
  FROM zsm m LEFT JOIN zb b ON b.zone_key = m.zone_key AND b.month = month(m.ts)
),
sti AS (
  SELECT *, CASE WHEN temp_z IS NULL OR sal_z IS NULL OR oxygen_z IS NULL THEN NULL
                 ELSE greatest(temp_z, 0.0e0) + greatest(-oxygen_z, 0.0e0) + 0.5e0 * abs(sal_z) END AS stress
  FROM stz
)"""
_ZB = (OBSERVATIONS_SQL, GLOBAL_BASELINES_SQL, ZONE_BASELINES_SQL, STRESS_SQL)
STRESS_INDEX_SQL = compose(*_ZB, select="SELECT * FROM sti")
TOP_STRESS_SQL_CTE = """
tk AS (
  SELECT * FROM sti WHERE stress IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY zone_key ORDER BY stress DESC, ts, station_lat, station_lon) <= 8
)"""
TOP_STRESS_SQL = compose(*_ZB, TOP_STRESS_SQL_CTE, select="""
SELECT *, CAST(row_number() OVER (PARTITION BY zone_key ORDER BY ts, station_lat, station_lon) AS INTEGER) AS time_rank
FROM tk""")
_SCOLS = "zone_key, ts, station_lat, station_lon, temp_c, salinity, dissolved_oxygen, temp_z, sal_z, oxygen_z, stress"
PEAK_SQL_CTE = f"""
pn AS (SELECT *, row_number() OVER (PARTITION BY zone_key ORDER BY ts, station_lat, station_lon) - 1 AS row_no FROM sti),
pk AS (
  SELECT zone_key, row_no AS peak FROM pn WHERE stress IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY zone_key ORDER BY stress DESC, row_no) = 1
),
pz AS (SELECT zone_key, count(*) AS n FROM pn GROUP BY zone_key),
pw AS (
  SELECT pn.*, pk.peak, least(pk.peak, 4) + least(pz.n - 1 - pk.peak, 4) + 1 < 5 AS fb
  FROM pn JOIN pk USING (zone_key) JOIN pz USING (zone_key)
),
pe AS (
  SELECT {_SCOLS}, CAST(row_no AS INTEGER) AS row_no, false AS fallback FROM pw
  WHERE NOT fb AND abs(row_no - peak) <= 4
  UNION ALL
  SELECT {_SCOLS}, CAST(row_no AS INTEGER) AS row_no, true AS fallback FROM pw
  WHERE fb AND stress IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY zone_key ORDER BY stress DESC, ts, station_lat, station_lon) <= 8
)"""
PEAK_EVENT_WINDOW_SQL = compose(*_ZB, PEAK_SQL_CTE, select="SELECT * FROM pe")


def _timeline_sql() -> str:
    win_p = "PARTITION BY zone_key ORDER BY t ASC, kind ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    win_n = "PARTITION BY zone_key ORDER BY t DESC, kind ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    nb, vals = [], []
    for c in _COLS:
        k = f"CASE WHEN kind = 0 AND {c} IS NOT NULL THEN struct_pack(t := t, v := {c}) END"
        nb.append(f"last_value({k} IGNORE NULLS) OVER ({win_p}) AS {c}_p")
        nb.append(f"last_value({k} IGNORE NULLS) OVER ({win_n}) AS {c}_n")
        p, n = f"{c}_p", f"{c}_n"
        vals.append(f"CASE WHEN {p} IS NULL THEN NULL WHEN {p}.t = t THEN {p}.v WHEN {n} IS NULL THEN {p}.v "
                    f"ELSE ({n}.v - {p}.v) / ({n}.t - {p}.t) * (t - {p}.t) + {p}.v END AS {c}")
    return f"""
ev AS (SELECT zone_key, ts, {', '.join('avg(' + c + ') AS ' + c for c in _COLS)} FROM pe GROUP BY zone_key, ts),
ev0 AS (
  SELECT zone_key, min(ts) AS t0, greatest(epoch_us(max(ts)) - epoch_us(min(ts)), 3600000000) AS span
  FROM ev GROUP BY zone_key
),
kn AS (
  SELECT e.zone_key, CAST(epoch_us(e.ts) - epoch_us(z.t0) AS DOUBLE) AS t, 0 AS kind, NULL::INTEGER AS i,
         {', '.join('e.' + c for c in _COLS)}
  FROM ev e JOIN ev0 z USING (zone_key) WHERE ((epoch_us(e.ts) - epoch_us(z.t0)) * 35) % z.span = 0
),
tg AS (
  SELECT zone_key, i * span / 35 AS t, 1 AS kind, CAST(i AS INTEGER) AS i,
         {', '.join('NULL::DOUBLE AS ' + c for c in _COLS)}
  FROM ev0, range(0, 36) r(i)
),
tl AS (
  SELECT zone_key, i, TIMESTAMP '2024-04-01 09:00:00' + i * INTERVAL 10 MINUTE AS ts, {', '.join(vals)}
  FROM (SELECT *, {', '.join(nb)} FROM (SELECT * FROM kn UNION ALL SELECT * FROM tg)) WHERE kind = 1
)"""


TIMELINE_SQL_CTE = _timeline_sql()
SHARED_TIMELINE_SQL = compose(*_ZB, PEAK_SQL_CTE, TIMELINE_SQL_CTE, select="SELECT * FROM tl")
EXTREMES_SQL_CTE = """
xh AS (SELECT zone_key, ts AS hot_ts, temp_c AS hv FROM pe WHERE temp_z IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY zone_key ORDER BY temp_z DESC, ts, station_lat, station_lon) = 1),
xl AS (SELECT zone_key, ts AS low_ts, dissolved_oxygen AS lv FROM pe WHERE oxygen_z IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY zone_key ORDER BY oxygen_z, ts, station_lat, station_lon) = 1),
xs AS (SELECT zone_key, ts AS sal_ts, salinity AS sv FROM pe WHERE sal_z IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY zone_key ORDER BY abs(sal_z) DESC, ts, station_lat, station_lon) = 1),
ex AS (
  SELECT z.zone_key, xh.hot_ts, xl.low_ts, xs.sal_ts,
         greatest(xh.hv - b.temp_mean, 0.0e0) AS temp_delta, least(xl.lv - b.oxygen_mean, 0.0e0) AS oxygen_delta,
         xs.sv - b.sal_mean AS sal_delta
  FROM (SELECT DISTINCT zone_key FROM pe) z LEFT JOIN xh USING (zone_key) LEFT JOIN xl USING (zone_key)
  LEFT JOIN xs USING (zone_key) LEFT JOIN zb b ON b.zone_key = z.zone_key AND b.month = 4
)"""
EVENT_EXTREMES_SQL = compose(*_ZB, PEAK_SQL_CTE, EXTREMES_SQL_CTE, select="SELECT * FROM ex")
PULSE_SQL_CTE = """
pl AS (
  SELECT t.*, exp(-0.5e0 * pow((t.i - (n.n - 1) / 2) / greatest(n.n / 7, 2.0e0), 2)) AS w,
         x.temp_delta, x.oxygen_delta, x.sal_delta
  FROM tl t JOIN (SELECT zone_key, count(*) AS n FROM tl GROUP BY zone_key) n USING (zone_key)
  LEFT JOIN ex x USING (zone_key)
),
po AS (
  SELECT zone_key, ts, temp_c + w * temp_delta * 0.9e0 AS temp_c, salinity + w * sal_delta * 0.7e0 AS salinity,
         dissolved_oxygen + w * oxygen_delta * 1.1e0 AS dissolved_oxygen, station_lat, station_lon
  FROM pl
)"""
_DISPLAY = ("array_to_string(list_transform(string_split(lower(replace(zone_key, '-', ' ')), ' '), "
            "lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")
PULSE_OVERLAY_SQL = compose(*_ZB, PEAK_SQL_CTE, TIMELINE_SQL_CTE, EXTREMES_SQL_CTE, PULSE_SQL_CTE, select=f"""
SELECT zone_key, {_DISPLAY} AS zone, ts, round_even(temp_c * 1e3, 0) / 1e3 AS temp_c,
       round_even(salinity * 1e3, 0) / 1e3 AS salinity, round_even(dissolved_oxygen * 1e3, 0) / 1e3 AS dissolved_oxygen,
       round_even(station_lat * 1e5, 0) / 1e5 AS station_lat, round_even(station_lon * 1e5, 0) / 1e5 AS station_lon
FROM po
WHERE temp_c IS NOT NULL AND salinity IS NOT NULL AND dissolved_oxygen IS NOT NULL
  AND station_lat IS NOT NULL AND station_lon IS NOT NULL""")
