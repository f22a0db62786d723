"""Jobs run on the small tables with nulls, repeated rows and repeated keys, and keep their keys
unique where they promise to."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import baselines_io, cleaning, telemetry
from tidemark.plans import devices, live, offline, series
from tidemark.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def odd_dir():
    from tests.conftest import data_root
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("job,keys", [
    (offline.observations, ["btl_cnt"]),
    (offline.global_baselines, ["month"]),
    (offline.zone_baselines, ["zone_key", "month"]),
    (offline.zone_history, ["zone_key", "year", "month"]),
    (live.score_zone_readings, ["reading_id"]),
    (live.worst_zone_per_tick, ["tick"]),
    (live.readings_log, ["seq"]),
    (series.resample_interpolate, ["station_id", "ts"]),
    (series.peak_event_window, ["zone_key", "ts", "station_lat", "station_lon"]),
    (devices.telemetry, ["line_id"]),
    (devices.profile_flatten, ["profile_id", "level"]),
], ids=lambda v: getattr(v, "__name__", None))
def test_keys_unique_on_odd_rows(spark, odd_dir, job, keys):
    df = job(spark, odd_dir)
    assert df.count() == df.select(*keys).distinct().count()


def test_global_baselines_always_twelve_months(spark, odd_dir):
    rows = offline.global_baselines(spark, odd_dir).collect()
    assert [r.month for r in rows] == list(range(1, 13))


def test_readings_scoring_keeps_every_reading(spark, odd_dir):
    from tidemark.sources.tables import read_table
    n = read_table(spark, odd_dir, "sensor_readings").select("reading_id").distinct().count()
    assert live.score_zone_readings(spark, odd_dir).count() == n
    assert live.score_readings(spark, odd_dir).where(F.col("temp_c").isNull()).where(
        F.col("anomaly_score").isNotNull()).isEmpty()


def test_a_line_whose_time_cannot_be_shown_is_quarantined(spark):
    # Made-up device lines; the first two lie beyond what a timestamp holds.
    boot = dt.datetime(2024, 7, 1)
    payloads = ['{"ts": 9223372036854775807}', '{"ts": 253402300800000}', '{"ts": 1000}', '{"ts": -1000}']
    lines = spark.createDataFrame([(i, "moor", boot, boot, p) for i, p in enumerate(payloads)], SCHEMAS["device_lines"])
    good, bad = telemetry.ingest(lines)
    assert {r.line_id: r.event_time.second for r in good.collect()} == {2: 1, 3: 59}
    assert {(r.line_id, r.reason) for r in bad.collect()} == {(0, "ts out of range"), (1, "ts out of range")}
    assert telemetry.device_fleet_report(lines).first().invalid == 2


def test_one_bad_baseline_document_does_not_stop_the_others(spark):
    # Made-up documents; each but the last two has something that no month row can hold.
    row = '{"month": %s, "temp_mean": %s}'
    bodies = {"infinite": f"[{row % ('Infinity', 1)}]", "huge month": f"[{row % (99999999999, 1)}]",
              "deep": "[" * 100_000, "huge mean": f"[{row % (3, '9' * 400)}]", "good": f"[{row % (4, 12.5)}]"}
    files = spark.createDataFrame([(n, "global-array", b) for n, b in bodies.items()], SCHEMAS["baseline_files"])
    assert {(r.file_name, r.month, r.temp_mean) for r in baselines_io.normalize_baselines(files).collect()} == {
        ("huge mean", 3, 0.0), ("good", 4, 12.5)}
    assert [r.file_name for r in baselines_io.unparsable_files(files).collect()] == ["deep"]


def test_a_line_feed_behind_a_time_is_no_time(spark):
    rows = spark.createDataFrame([("7/1/2024", "10:00:00"), ("7/1/2024", "10:00:00\n")], "d string, t string")
    assert [r[0] is None for r in rows.select(cleaning.parse_cast_time(F.col("d"), F.col("t"))).collect()] == [False, True]
