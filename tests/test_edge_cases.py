"""Hand-worked edge cases with small rows built here (values worked out from the stated rules)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.functions.numeric import precise_avg
from tidemark.functions.scoring import is_anomaly, rule_score, severity_label
from tidemark.functions.text import spoken_text, threat_of, urgency_of
from tidemark.operators import baselines as bl
from tidemark.operators import cleaning, history, series, telemetry, zones
from tidemark.operators.baselines_io import baseline_lookup
from tidemark.operators.readings import first_arrivals
from tidemark.operators.telemetry import parse_lines
from tidemark.sources.tables import SCHEMAS

CAST = "cast_id long, line_no long, station_id string, cast_date string, cast_time string, month int, lat_dec double, lon_dec double"
SAMPLE = ("btl_cnt long, cast_id long, station_id string, depth_m double, t_degc double, salnty double, "
          "o2ml_l double, oxy_umol_kg double, ph1 double, ph2 double")
ZONES = [(1, "del-mar", "Del Mar", 32.96, -117.28, 0.08, 32.96, -117.27),
         (2, "point-loma", "Point Loma", 32.66, -117.25, 0.12, 32.67, -117.24),
         (3, "south-bay", "South Bay", 32.56, -117.17, 0.15, 32.58, -117.17)]
ZONE_SCHEMA = ("zone_order int, zone_key string, label string, box_lat double, box_lon double, radius_deg double, "
               "near_lat double, near_lon double")


def test_cast_time_parsing(spark):
    rows = [("3/1/1949", None), ("02/30/1949", "00:00:00"), ("1959-05-30", "21:18:19"), (" 1/6/1958", "20:38:00"),
            ("5/22/1982", "16:53"), ("13/1/2000", "00:00:00"), ("04/02/1999", "23:26:00"), (None, "10:00:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(cleaning.parse_cast_time(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(1949, 3, 1), None, None, None, None, None, dt.datetime(1999, 4, 2, 23, 26), None]


def test_observation_rules(spark):
    casts = spark.createDataFrame([(1, 1, "S", "3/1/1949", None, None, 32.0, -117.0),
                                   (1, 2, "S", "4/1/1949", None, 4, 33.0, -118.0)], CAST)
    samples = spark.createDataFrame([
        (10, 1, "S", 199.0, 12.0, 33.0, None, 210.0, None, 8.1),
        (11, 1, "S", 200.0, 12.0, 33.0, 5.0, None, None, None),
        (12, 9, "S", 10.0, 12.0, 33.0, 5.0, None, None, None),
        (13, 1, "S", 10.0, float("nan"), 33.0, 5.0, None, None, None)], SAMPLE)
    rows = cleaning.clean_observations(samples, casts).collect()
    assert [r.btl_cnt for r in rows] == [10]
    r = rows[0]
    assert r.dissolved_oxygen == 210.0 and r.ph == 8.1 and r.month == 3 and r.station_lat == 32.0


def test_monthly_baseline_rules(spark):
    obs = spark.createDataFrame([(1, 10.0), (1, 12.0), (1, 14.0), (2, 9.0)], "month int, temp_c double")
    obs = obs.select("month", "temp_c", *[F.lit(None).cast("double").alias(c)
                                          for c in ["salinity", "dissolved_oxygen", "ph"]])
    rows = {r.month: r for r in bl.global_baselines(obs).collect()}
    assert len(rows) == 12 and rows[1].temp_mean == 12.0 and rows[1].temp_std == 2.0
    assert rows[2].temp_mean == 9.0 and rows[2].temp_std is None and rows[3].temp_mean is None


def test_expanded_zone_square(spark):
    z = spark.createDataFrame([(1, "z", "Z", 32.0, -117.0, 0.08, 32.0, -117.0)], ZONE_SCHEMA)
    obs = spark.createDataFrame([(dt.datetime(2000, 5, 1), 32.10, -117.0, 11.0, 33.0, 5.0)],
                                "ts timestamp_ntz, station_lat double, station_lon double, temp_c double, "
                                "salinity double, dissolved_oxygen double")
    g = bl.global_baselines(obs.withColumn("month", F.lit(5)).withColumn("ph", F.lit(None).cast("double")))
    row = [r for r in bl.zone_baselines(obs, z, g).collect() if r.month == 5][0]
    assert row.source == "expanded-zone" and row.radius_deg_used == 0.13 and row.temp_std == 0.0
    other = [r for r in bl.zone_baselines(obs, z, g).collect() if r.month == 6][0]
    assert other.source == "global" and other.radius_deg_used is None


def optimized(df):
    """The optimized plan's text, which shows how often a costly step runs for each row."""
    return df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_cast_time_is_taken_apart_once(spark):
    casts = spark.createDataFrame([("3/1/1949", "10:20:30")], "d string, t string").repartition(2)
    parsed = casts.select(cleaning.parse_cast_time(F.col("d"), F.col("t")).alias("ts")).where("ts is not null")
    # Once for the filter and once for the result.
    assert sum(optimized(parsed).count(name) for name in ("rlike", "regexp_extract(", "split(")) <= 4
    assert parsed.first().ts == dt.datetime(1949, 3, 1, 10, 20, 30)


def test_nearest_zone_is_searched_for_once(spark):
    points = spark.createDataFrame([(1, 32.66, -117.24), (2, 50.0, -117.24)], "btl_cnt long, station_lat double, station_lon double")
    near = zones.nearest_zone(points, spark.createDataFrame(ZONES, ZONE_SCHEMA))
    assert optimized(near).count("array_min(") == 1
    assert [(r.btl_cnt, r.zone_key) for r in near.collect()] == [(1, "point-loma")]


def test_box_and_nearest_zone(spark):
    z = spark.createDataFrame(ZONES, ZONE_SCHEMA)
    pt = spark.createDataFrame([(1, 32.60, -117.20), (2, None, -117.2), (3, 40.0, -120.0)],
                               "btl_cnt long, station_lat double, station_lon double")
    boxes = sorted(r.zone_key for r in zones.zone_box_membership(pt, z).collect())
    assert boxes == ["point-loma", "south-bay"]
    near = [(r.btl_cnt, r.zone_key) for r in zones.nearest_zone(pt, z).collect()]
    assert near == [(1, "south-bay")]


@pytest.mark.parametrize("zmax,score,label", [(1.0, 0.1, "NORMAL"), (1.8, -0.06, "WATCH"), (2.0, -0.1, "ALERT"),
                                              (2.5, -0.2, "CRITICAL")])
def test_rule_score_labels(spark, zmax, score, label):
    r = spark.range(1).select(rule_score(F.lit(zmax), F.lit(0.0), F.lit(-0.5)).alias("s")).select(
        "s", severity_label("s").alias("l"), is_anomaly("s").alias("a")).first()
    assert math.isclose(r.s, score, abs_tol=1e-12) and r.l == label and r.a == (score < -0.05)


def test_label_thresholds_are_strict(spark):
    got = [r.l for r in spark.createDataFrame([(-0.05,), (-0.09,), (-0.115,)], "s double")
           .select(severity_label("s").alias("l")).collect()]
    assert got == ["NORMAL", "WATCH", "ALERT"]


def test_interpolation_edges(spark):
    s = spark.createDataFrame([("k", dt.datetime(2000, 1, 1, 0, 30), 10.0), ("k", dt.datetime(2000, 1, 1, 2, 30), 14.0)],
                              "station_id string, ts timestamp_ntz, temp_c double")
    for c in ["salinity", "dissolved_oxygen", "station_lat", "station_lon"]:
        s = s.withColumn(c, F.lit(1.0))
    got = {r.ts.hour: r.temp_c for r in series.resample(s, ["station_id"]).collect()}
    assert got[0] is None and got[1] == 11.0 and got[2] == 13.0 and got[3] == 14.0


def test_peak_window_and_fallback(spark):
    def rows(key, peak, n):
        return [(key, dt.datetime(2000, 1, 1, i), 30.0, -117.0, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0,
                 10.0 if i == peak else float(i) / 100) for i in range(n)]
    data = rows("a", 1, 12) + rows("b", 6, 12) + rows("c", 0, 3)
    df = spark.createDataFrame(data, "zone_key string, ts timestamp_ntz, station_lat double, station_lon double, "
                                     "temp_c double, salinity double, dissolved_oxygen double, temp_z double, "
                                     "sal_z double, oxygen_z double, stress double")
    got = {}
    for r in series.peak_event_window(df).collect():
        got.setdefault(r.zone_key, []).append((r.row_no, r.fallback))
    assert sorted(n for n, _ in got["a"]) == list(range(0, 6))
    assert sorted(n for n, _ in got["b"]) == list(range(2, 11))
    assert sorted(got["c"]) == [(0, True), (1, True), (2, True)]


def test_timeline_knots_and_weights(spark):
    ev = spark.createDataFrame([("z", dt.datetime(2000, 1, 1, 0), 0.0), ("z", dt.datetime(2000, 1, 1, 10, 30), 100.0),
                                ("z", dt.datetime(2000, 1, 2, 11), 35.0)], "zone_key string, ts timestamp_ntz, temp_c double")
    for c in ["salinity", "dissolved_oxygen", "station_lat", "station_lon"]:
        ev = ev.withColumn(c, F.lit(1.0))
    tl = {r.i: r.temp_c for r in series.shared_timeline(ev).collect()}
    assert all(math.isclose(tl[i], float(i)) for i in range(36))
    w = [math.exp(-0.5 * ((i - 17.5) / max(36 / 7, 2)) ** 2) for i in range(36)]
    assert round(w[17], 5) == 0.99529 and round(w[0], 5) == 0.00306


def test_period_substitution(spark):
    hist = spark.createDataFrame([("z", 2000, 5, 1.0), ("z", 2000, 7, 1.0), ("z", 1999, 6, 1.0)],
                                 "zone_key string, year int, month int, temp_mean double")
    req = spark.createDataFrame([(2000, 6)], "req_year int, req_month int")
    r = history.period_asof(req, spark.createDataFrame([("z",)], "zone_key string"), hist).first()
    assert (r.matched_year, r.matched_month, r.month_offset, r.years_back) == (2000, 7, 1, 0)


def test_lookup_fallbacks(spark):
    stats = ["temp_mean", "temp_std", "sal_mean", "sal_std", "oxygen_mean", "oxygen_std"]
    zr = spark.createDataFrame([("z", m, *[float(m)] * 6) for m in (2, 5)], "zone_key string, month int, " +
                               ", ".join(f"{c} double" for c in stats))
    gr = spark.createDataFrame([(m, *[float(m)] * 6) for m in (1, 4)], "month int, " +
                               ", ".join(f"{c} double" for c in stats))
    zs = spark.createDataFrame([("z",), ("other",)], "zone_key string")
    got = {(r.zone_key, r.month): r.used_month for r in baseline_lookup(zr, gr, zs).collect()}
    assert got[("z", 7)] == 2 and got[("other", 7)] == 4 and got[(None, 1)] == 1


def test_text_rules(spark):
    df = spark.createDataFrame([("oxygen below normal",), ("low risk, not critical",), ("",), (None,)], "t string")
    got = [(r.u, r.h) for r in df.select(urgency_of("t").alias("u"), threat_of("t").alias("h")).collect()]
    assert got == [("LOW", "Kelp stress anomaly"), ("CRITICAL", "Kelp stress anomaly"),
                   ("HIGH", "Kelp stress anomaly"), ("HIGH", "Kelp stress anomaly")]
    sp = spark.createDataFrame([("Threat: A.\nAction: go",)], "t string").select(spoken_text("t")).first()[0]
    assert sp == "Threat: A."


def test_turbulence_and_spikes(spark):
    df = spark.createDataFrame([(0.0, 0.0, 9.0), (0.0, 0.0, 11.0)], "x double, y double, z double")
    got = [r[0] for r in df.select(telemetry.turbulence(F.col("x"), F.col("y"), F.col("z"))).collect()]
    assert got[0] == 0.0 and round(got[1], 2) == 1.19
    rows = spark.createDataFrame([(i, "d", dt.datetime(2024, 1, 1, 0, 0, i), v) for i, v in
                                  enumerate([0.3, 0.4, 0.1, 0.5])],
                                 "line_id long, device_id string, event_time timestamp, turbulence double")
    spikes = [r.spike for r in telemetry.with_spikes(rows).orderBy("line_id").collect()]
    assert spikes == [True, False, False, True]


def test_earliest_delivery_counts_as_a_whole_row(spark):
    # A made-up redelivery that names another zone and another temperature.
    rows = spark.createDataFrame([
        (1, "b", "late-zone", dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 2), 9.0, None, None, None, None),
        (1, "b", "first-zone", dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 1), None, 33.0, None, None, None),
    ], SCHEMAS["sensor_readings"])
    got = first_arrivals(rows).collect()
    assert [(r.zone_key, r.temp_c, r.salinity) for r in got] == [("first-zone", None, 33.0)]


def test_mean_with_a_very_large_value(spark):
    df = spark.createDataFrame([(1e12,), (1.0,)], "v double")
    assert df.agg(precise_avg("v")).first()[0] == (1e12 + 1) / 2


def test_payload_is_one_json_object_and_nothing_else(spark):
    # Deliberately damaged device lines, made up for this test.
    payloads = {'{"ts":1}{"ts":2}': False, "{'ts':1}": False, '{"ts":1} junk}': False, '{"ts":1},{"ts":2}': False,
                '{"temp":"x","ts":1}': True, ' {"ts":1,"temp":2.5}\r': True, '{"temp":nan,"ts":1}': False,
                '{"ts":1.5}': False, "": False}
    rows = [(i, "d", dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 1), p) for i, p in enumerate(payloads)]
    parsed = parse_lines(spark.createDataFrame(rows, SCHEMAS["device_lines"])).collect()
    assert {r.payload: r.valid for r in parsed} == payloads
