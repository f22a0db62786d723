"""Streams equal their batch form across micro-batch boundaries and a restart.

Input tables are split into files in arrival order; each run processes one file per trigger, and
the second run resumes from the first run's checkpoint after more files have landed.
"""

import datetime as dt
import glob
import os
import tempfile
import time

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tidemark.operators import alert_texts as at
from tidemark.operators import readings as rd
from tidemark.operators import telemetry as tm
from tidemark.plans import devices, live, offline, streams
from tidemark.sources import logs
from tidemark.sources.tables import SCHEMAS, read_table
from tidemark.streaming import alerts as sa
from tidemark.streaming import readings as sr
from tidemark.streaming import telemetry as st


def _split(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files, in ``order_col`` order, named so they sort in that order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    files = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:03d}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _land(files, landing):
    """Move written parts into the watched folder (one parquet file per part)."""
    for f in files:
        for name in sorted(os.listdir(f)):
            if name.endswith(".parquet"):
                os.replace(os.path.join(f, name), os.path.join(landing, os.path.basename(f) + ".parquet"))


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="tidemark-stream-test-")


@pytest.fixture(scope="module")
def live_run(spark, small_dir, scratch):
    readings = read_table(spark, small_dir, "sensor_readings")
    files = _split(spark, readings, F.col("arrived_at"), 4, os.path.join(scratch, "r-parts"))
    landing = os.path.join(scratch, "r-landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch, "live"), os.path.join(scratch, "live-ck")
    zb, gb = offline.zone_baselines(spark, small_dir), offline.global_baselines(spark, small_dir)
    _land(files[:2], landing)
    sr.score_stream(spark, landing, out, ck, zb, gb, max_files_per_trigger=1).awaitTermination()
    _land(files[2:], landing)  # restart from the checkpoint with new files
    sr.score_stream(spark, landing, out, ck, zb, gb, max_files_per_trigger=1).awaitTermination()
    return out


def test_scored_stream_equals_batch(spark, small_dir, live_run):
    got = sr.scored_readings(spark, live_run).select(*rd.SCORED_COLUMNS)
    want = live.score_zone_readings(spark, small_dir).where(F.col("anomaly_score").isNotNull()) \
        .select(*rd.SCORED_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    rejects = logs.read_log(spark, f"{live_run}/{sr.REJECTS}")
    n_all = live.score_zone_readings(spark, small_dir).count()
    assert rejects.count() + got.count() == n_all


def test_a_batch_stores_the_changes_of_its_state_only(live_run, scratch):
    state = os.path.join(scratch, "live-ck", "state")
    assert glob.glob(f"{state}/0/*/1*.changelog") and not glob.glob(f"{state}/0/*/1*.zip")


def test_rejects_and_late_counts_match_sql(spark, small_dir, live_run):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql(f"CREATE VIEW sensor_readings AS SELECT * FROM read_parquet('{small_dir}/sensor_readings.parquet')")
    assert_same_rows(sr.turned_away_or_late(spark, live_run), con, streams.STREAM_SCORE_READINGS_LATE_SQL)


def test_readings_and_alerts_logs_equal_batch(spark, small_dir, live_run):
    got = logs.read_log(spark, f"{live_run}/{sr.READINGS_LOG}").select(*sr.LOG_COLUMNS)
    want = live.readings_log(spark, small_dir)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    alerts = logs.read_log(spark, f"{live_run}/{sr.ALERTS_LOG}")
    want_alerts = live.alert_records(spark, small_dir)
    assert alerts.count() == want_alerts.count()
    payload = alerts.select("reading_id", F.from_json("raw_payload", "zone string, timestamp string, "
                            "station_lat double, station_lon double, urgency string, threat string, "
                            "narrative string").alias("p"), "zone_key", "narrative", "urgency")
    assert payload.where(~F.col("p.zone").eqNullSafe(F.col("zone_key"))
                         | (F.col("p.narrative") != F.col("narrative"))).isEmpty()
    keys = alerts.select(F.json_object_keys("raw_payload").alias("k")).distinct().collect()
    assert {tuple(sorted(r.k)) for r in keys} == {tuple(sorted(["zone", "timestamp", "station_lat", "station_lon",
                                                                "urgency", "threat", "narrative"]))}


def test_latest_state_and_ticks(spark, small_dir, live_run, scratch):
    scored = f"{live_run}/{sr.SCORED_TABLE}"
    dest = os.path.join(scratch, "latest")
    sr.latest_state_stream(spark, scored, dest, os.path.join(scratch, "latest-ck"), "test",
                           max_files_per_trigger=1).awaitTermination()
    got = {r.zone_key: r.reading_id for r in logs.latest_per_key(logs.read_log(spark, dest), ["zone_key"]).collect()}
    s = live.scored_by_zone(spark, small_dir).where(F.col("anomaly_score").isNotNull())
    want = {r.zone_key: r.reading_id for r in s.groupBy("zone_key").agg(
        F.max_by("reading_id", F.struct("arrived_at", "reading_id")).alias("reading_id")).collect()}
    assert got == want


def _reading(reading_id, minute, zone="a", temp=12.0, arrived=None):
    """A made-up reading ``minute`` minutes after midnight, delivered at ``arrived`` (or at once)."""
    at = dt.datetime(2024, 7, 1) + dt.timedelta(minutes=minute)
    return (reading_id, "buoy", zone, at, at if arrived is None else dt.datetime(2024, 7, 1) + dt.timedelta(minutes=arrived),
            temp, 33.5, 6.0, 33.0, -119.0)


def _score_batches(spark, small_dir, folder, batches):
    """Scores each batch in a run of its own; returns the stream's output folder."""
    landing, out = os.path.join(folder, "in"), os.path.join(folder, "out")
    os.makedirs(landing)
    zb, gb = offline.zone_baselines(spark, small_dir), offline.global_baselines(spark, small_dir)
    for i, rows in enumerate(batches):
        part = os.path.join(folder, f"part-{i}")
        spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).coalesce(1).write.parquet(part)
        _land([part], landing)
        sr.score_stream(spark, landing, out, os.path.join(folder, "ck"), zb, gb).awaitTermination()
    return out


def test_redeliveries_of_any_age_count_once(spark, small_dir, scratch):
    out = _score_batches(spark, small_dir, os.path.join(scratch, "again"), [
        [_reading(1, 0), _reading(1, 0, temp=20.0, arrived=5), _reading(2, 1, temp=None)], [_reading(3, 2)],
        [_reading(1, 0, temp=30.0, arrived=4000), _reading(2, 1, arrived=4000), _reading(4, 4000)]])
    assert {r.reading_id: r.temp_c for r in sr.scored_readings(spark, out).collect()} == {1: 12.0, 3: 12.0, 4: 12.0}
    assert sorted(r.seq for r in logs.read_log(spark, f"{out}/{sr.READINGS_LOG}").collect()) == [1, 2, 3]


def test_a_rejected_reading_is_the_newest(spark, small_dir, scratch):
    # The newest reading has no temperature. It closes the tick at minute 0, but has no tick of its own.
    folder = os.path.join(scratch, "newest")
    out = _score_batches(spark, small_dir, folder, [[_reading(1, 0)], [_reading(2, 45, temp=None)], [_reading(3, 3)]])
    ticks = os.path.join(folder, "ticks")
    for _ in range(2):
        sr.worst_zone_stream(spark, f"{out}/{sr.SCORED_TABLE}", ticks, os.path.join(folder, "ticks-ck"),
                             max_files_per_trigger=1).awaitTermination()
    sr.close_ticks(spark, f"{out}/{sr.SCORED_TABLE}", ticks)
    assert [(r.tick.minute, r.w.reading_id) for r in sr.published_ticks(spark, ticks).collect()] == [(0, 1)]


def test_small_epochs_are_merged_and_half_an_epoch_is_not_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(logs, "SEGMENTS_TO_MERGE", 3)
    root = os.path.join(scratch, "merged")
    rows = lambda e: spark.range(e, e + 1).coalesce(1).withColumn("day", F.lit("x"))
    for epoch in range(14):
        logs.write_epoch(rows(epoch), f"{root}/t", epoch, partition_by=["day"])
        logs.commit(spark, root, epoch, {"t": {"partition_by": ["day"]}}, {"next": epoch + 1})
    logs.write_epoch(rows(999), f"{root}/t", 14, partition_by=["day"])  # written, but not committed
    manifest = logs.read_manifest(spark, root)
    assert manifest["state"] == {"next": 14}
    assert [(s["first"], s["last"]) for s in manifest["tables"]["t"]] == [(0, 8), (9, 11), (12, 12), (13, 13)]
    assert sorted((r.id, r.epoch, r.day) for r in logs.read_log(spark, f"{root}/t").collect()) == [
        (e, e, "x") for e in range(14)]


def _tick_run(spark, scratch, name, batches):
    """Ticks and late count after (minute, score) readings came in batches, with a restart for each."""
    scored, out = os.path.join(scratch, name, "scored"), os.path.join(scratch, name, "ticks")
    schema = sr.scored_schema()
    start = dt.datetime(2024, 7, 1)
    for epoch, rows in enumerate(batches):
        values = [{"reading_id": 100 * epoch + i, "zone_key": zone, "ts": start + dt.timedelta(minutes=minute),
                   "anomaly_score": score, "is_anomaly": score < 0, "epoch": epoch}
                  for i, (minute, zone, score) in enumerate(rows)]
        full = [tuple(v.get(f.name) for f in schema.fields) for v in values]
        spark.createDataFrame(full, schema).drop("epoch").coalesce(1).write.parquet(f"{scored}/epoch={epoch}")
        sr.worst_zone_stream(spark, scored, out, os.path.join(scratch, name, "ck")).awaitTermination()
    sr.close_ticks(spark, scored, out)
    ticks = {(r.tick - start).total_seconds() / 60: (r.w.anomaly_score, r.zones_in_tick)
             for r in sr.published_ticks(spark, out).collect()}
    return ticks, spark.read.parquet(out + "/metrics").first()[0]


def test_ticks_count_readings_that_are_not_too_late(spark, scratch):
    # The reading at minute 9 comes when the newest is 12 minutes ahead, so it must count. The one at
    # minute 3 comes 47 minutes behind and is dropped.
    ticks, late = _tick_run(spark, scratch, "late", [
        [(1, "a", 0.2), (21, "a", 0.1)], [(9, "b", -0.5)], [(50, None, 0.3)], [(3, "b", -0.9), (52, "a", 0.4)]])
    assert ticks == {0: (-0.5, 2), 20: (0.1, 1)}
    assert late == 1


def test_ticks_of_a_finished_stream_equal_batch(spark, small_dir, live_run, scratch):
    scored, tdir = f"{live_run}/{sr.SCORED_TABLE}", os.path.join(scratch, "ticks")
    sr.worst_zone_stream(spark, scored, tdir, os.path.join(scratch, "ticks-ck")).awaitTermination()
    sr.close_ticks(spark, scored, tdir)
    got = sr.published_ticks(spark, tdir).select("tick", "w.zone_key", "w.reading_id", "zones_in_tick")
    newest = logs.read_log(spark, scored).agg(F.max("ts")).first()[0]
    want = live.worst_zone_per_tick(spark, small_dir).where(
        F.col("tick") + F.expr("INTERVAL 20 MINUTES") < F.lit(newest)).select(*got.columns)
    assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_spoken_alert_stream_equals_batch(spark, small_dir, scratch):
    texts = read_table(spark, small_dir, "alert_texts")
    files = _split(spark, texts, F.col("raised_at"), 3, os.path.join(scratch, "a-parts"))
    landing = os.path.join(scratch, "a-landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch, "spoken"), os.path.join(scratch, "spoken-ck")
    _land(files[:1], landing)
    sa.spoken_alert_stream(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    _land(files[1:], landing)
    sa.spoken_alert_stream(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    got = logs.read_log(spark, f"{out}/{sa.SPOKEN}").drop("epoch")
    want = at.dedup_spoken(texts)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_telemetry_stream_equals_batch_with_out_of_order_arrival(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "device_lines")
    # Deliver out of event-time order: every 7th line is held back by an hour.
    order = F.unix_micros("received_at") + F.when(F.col("line_id") % 7 == 0, F.lit(3_600_000_000)).otherwise(0)
    files = _split(spark, lines, order, 4, os.path.join(scratch, "t-parts"))
    landing = os.path.join(scratch, "t-landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch, "telemetry"), os.path.join(scratch, "telemetry-ck")
    _land(files[:2], landing)
    st.telemetry_stream(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    _land(files[2:], landing)
    st.telemetry_stream(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    got = st.current_telemetry(st.stored_telemetry(spark, out))
    want = devices.telemetry(spark, small_dir)
    got = got.select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    bad = logs.read_log(spark, out + "/quarantine").select("line_id")
    want_bad = devices.telemetry_quarantine(spark, small_dir).select("line_id")
    assert bad.exceptAll(want_bad).isEmpty() and want_bad.exceptAll(bad).isEmpty()


def test_telemetry_lines_that_come_days_late(spark, scratch):
    # Made-up lines of one device that booted on July 1: (line_id, days since boot, upward acceleration).
    boot = dt.datetime(2024, 7, 1)

    def line(line_id, days, accel):
        payload = f'{{"ts": {days * 86_400_000}, "accel_x": 0.0, "accel_y": 0.0, "accel_z": {accel}}}'
        return (line_id, "moor", boot, boot, payload)

    batches = [[line(10, 0, 9.9), line(11, 30, 10.9)],
               [line(12, 30, 10.9), line(13, 20, 10.8)],  # a resend and a line between the stored ones
               [line(5, 0, 9.9), line(14, 31, 10.0)],     # the original of line 10, a month later
               [line(15, 32, 10.3)]]
    landing, out, ck = (os.path.join(scratch, "late-" + n) for n in ("lines", "out", "ck"))
    os.makedirs(landing)
    for i, rows in enumerate(batches):
        lines = spark.createDataFrame(rows, SCHEMAS["device_lines"])
        lines.coalesce(1).write.parquet(os.path.join(scratch, f"late-part-{i}"))
        _land([os.path.join(scratch, f"late-part-{i}")], landing)
        st.telemetry_stream(spark, landing, out, ck).awaitTermination()
    got = {r.line_id: r.spike for r in st.current_telemetry(st.stored_telemetry(spark, out)).collect()}
    assert got == {5: False, 13: True, 11: False, 14: False, 15: True}
    everything = spark.createDataFrame([r for rows in batches for r in rows], SCHEMAS["device_lines"])
    assert got == {r.line_id: r.spike for r in tm.ingest(everything)[0].collect()}


def test_a_batch_reads_the_nearest_measured_days_only(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    measured = spark.createDataFrame([("a", day(n)) for n in (0, 3, 90, 200, 300)] + [("b", day(5))], "device_id string, day date")
    # Readings on two days far apart; the later day has no turbulence.
    new = spark.createDataFrame([("a", dt.datetime(2024, 1, 11), 0.1), ("a", dt.datetime(2024, 7, 29), None)],
                                "device_id string, event_time timestamp, turbulence double")
    got = {(r.device_id, r.day): r.open for r in st.days_to_read(measured, new).collect()}
    assert got == {("a", day(3)): False, ("a", day(10)): True, ("a", day(90)): True,
                   ("a", day(200)): False, ("a", day(210)): True, ("a", day(300)): True}


class Clock:
    """State of one device under a clock that the test sets."""

    def __init__(self):
        self.now, self.value, self.due = 0, None, None

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)
    hasTimedOut = property(lambda self: self.due is not None and self.due < self.now)

    def update(self, value):
        self.value = value

    def setTimeoutDuration(self, ms):
        self.due = self.now + ms


def test_idle_device_is_emitted_again_when_its_timer_runs_out():
    state, rows = Clock(), pd.DataFrame({"event_time": pd.to_datetime(["2024-07-01", "2024-07-02"]), "temp": [4.0, 5.0],
                                         "distance_mm": [1.0, 2.0], "turbulence": [0.1, None]})
    first = [f.readings[0] for f in st._buffer_update(("moor",), [rows], state, 15_000)]
    state.now = 14_000
    assert not state.hasTimedOut
    for state.now in (30_000, 60_000):
        assert state.hasTimedOut
        again = [f.readings[0] for f in st._buffer_update(("moor",), [], state, 15_000)]
        assert again == first and len(first[0]) == 2 and not state.hasTimedOut


def test_running_stream_emits_idle_devices(spark, scratch):
    # Made-up line of a device that then falls silent.
    boot = dt.datetime(2024, 7, 1)
    landing, out, ck = (os.path.join(scratch, "idle-" + n) for n in ("lines", "out", "ck"))
    spark.createDataFrame([(1, "moor", boot, boot, '{"ts": 1000, "temp": 4.0}')], SCHEMAS["device_lines"]).write.parquet(landing)
    query = st.buffer_snapshot_stream(spark, landing, out, ck, interval_ms=1000, available_now=False)
    try:
        end = time.monotonic() + 90
        emitted = 0
        while emitted < 3 and time.monotonic() < end and query.isActive:
            time.sleep(1)
            written = logs.read_log(spark, out) if glob.glob(out + "/epoch=*/_SUCCESS") else None
            emitted = 0 if written is None else written.where("device_id = 'moor' and size(readings) = 1").count()
    finally:
        query.stop()
    assert emitted >= 3
