"""Telemetry, profile and alert-text jobs: SQL where it can state the result, otherwise a
brute-force Python version over the same rows."""

import json
import math

import duckdb
import pytest

from tests.frames import _canon, _close, assert_same_rows
from tidemark.plans import devices

SQL_CASES = [
    (devices.profile_flatten, devices.PROFILE_FLATTEN_SQL, ["profile_id", "level"]),
    (devices.build_point_cloud, devices.BUILD_POINT_CLOUD_SQL, ["profile_id", "level"]),
    (devices.alert_fields, devices.ALERT_FIELDS_SQL, ["alert_id"]),
    (devices.agency_alert_digest, devices.AGENCY_ALERT_DIGEST_SQL, None),
    (devices.zone_alert_summary, devices.ZONE_ALERT_SUMMARY_SQL, None),
]


@pytest.mark.parametrize("job,sql,keys", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_devices_match_sql(spark, sf_dir, duck, job, sql, keys):
    assert_same_rows(job(spark, sf_dir), duck, sql, keys=keys)


def _lines(sf_dir):
    return duckdb.sql(f"SELECT line_id, device_id, epoch_us(boot_at) AS boot_us, payload "
                      f"FROM read_parquet('{sf_dir}/device_lines.parquet')").fetchall()


def brute_force_telemetry(sf_dir):
    """Line-by-line check: strict JSON object with an integer ts, resends collapsed."""
    valid, bad = {}, set()
    for line_id, device, boot_us, payload in _lines(sf_dir):
        text = payload.strip() if payload is not None else ""
        try:
            obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or not isinstance(obj.get("ts"), int) or isinstance(obj.get("ts"), bool):
            bad.add(line_id)
            continue
        key = (device, boot_us, payload)
        if key not in valid or line_id < valid[key][0]:
            valid[key] = (line_id, device, boot_us, obj)
    rows = []
    for line_id, device, boot_us, obj in valid.values():
        f = {k: (float(obj[k]) if isinstance(obj.get(k), int | float) else None)
             for k in ["temp", "distance_mm", "accel_x", "accel_y", "accel_z", "turbulence"]}
        acc = [f["accel_x"], f["accel_y"], f["accel_z"]]
        turb = None if None in acc else max(math.sqrt(sum(a * a for a in acc)) - 9.81, 0.0)
        hot = f["temp"] is not None and abs(f["temp"] - 14.2) > 3.6
        rough = turb is not None and turb > 1.0
        rows.append({"line_id": line_id, "device": device, "t": boot_us + obj["ts"] * 1000, "turb": turb,
                     "temp": f["temp"], "dist": f["distance_mm"], "anomaly": hot or rough})
    rows.sort(key=lambda r: (r["device"], r["t"], r["line_id"]))
    prev = {}
    for r in rows:
        p = prev.get(r["device"], 0.0)
        r["spike"] = r["turb"] is not None and r["turb"] - p > 0.2
        if r["turb"] is not None:
            prev[r["device"]] = r["turb"]
    return rows, bad


def test_ingest_telemetry_matches_brute_force(spark, sf_dir):
    rows, bad = brute_force_telemetry(sf_dir)
    got = {r.line_id: r for r in devices.telemetry(spark, sf_dir).collect()}
    assert set(got) == {r["line_id"] for r in rows}
    for r in rows:
        g = got[r["line_id"]]
        assert _close(_canon(g.turbulence), r["turb"], 1e-12, 1e-12)
        assert g.threshold_anomaly == r["anomaly"] and g.spike == r["spike"], (g, r)
    quarantined = {r.line_id for r in devices.telemetry_quarantine(spark, sf_dir).collect()}
    assert quarantined == bad


def test_trailing_buffer_matches_brute_force(spark, sf_dir):
    rows, _ = brute_force_telemetry(sf_dir)
    for size in (10, 36):
        got = {r.line_id: r.buffer for r in devices.trailing_buffer(spark, sf_dir, size).collect()}
        hist = {}
        for r in rows:
            h = hist.setdefault(r["device"], [])
            h.append((r["temp"], r["dist"], r["turb"]))
            want = h[-size:]
            have = [(b.temp, b.distance_mm, b.turbulence) for b in got[r["line_id"]]]
            assert _close(_canon(have), _canon(want), 1e-12, 1e-12), (r["line_id"], have, want)


def test_spoken_alerts_match_brute_force(spark, sf_dir):
    texts = duckdb.sql(f"SELECT alert_id, zone_key, narrative FROM read_parquet('{sf_dir}/alert_texts.parquet') "
                       "ORDER BY raised_at, alert_id").fetchall()
    last, want = {}, {}
    for alert_id, zone, narrative in texts:
        if narrative is None:
            continue
        if last.get(zone) != narrative:
            want[alert_id] = (zone, narrative.split("Action:", 1)[0].strip())
        last[zone] = narrative
    got = {r.alert_id: (r.zone_key, r.spoken) for r in devices.spoken_alerts(spark, sf_dir).collect()}
    assert got == want


def test_spoken_text_strips_unicode_space(spark):
    from pyspark.sql import functions as F
    from tidemark.functions.text import spoken_text
    df = spark.createDataFrame([("  Threat: x\r\n Action: go",), ("no marker\n",)], "n string")
    assert [r[0] for r in df.select(spoken_text(F.col("n"))).collect()] == ["Threat: x", "no marker"]


def test_payload_rules(spark):
    from tidemark.operators.telemetry import parse_lines
    # Made-up device lines covering the malformed shapes seen in telemetry feeds.
    rows = [('{"temp":1.0,"ts":5}',), ('  {"temp":1.0,"ts":5}\r',), ('{"temp":nan,"ts":5}',), ('{"temp":1.0}',),
            ('{"temp":1.0,"ts":5.5}',), ('ERR: sensor',), ('',), ('\x00{"temp":',), ('[1]',)]
    df = spark.createDataFrame([(i, "d", r[0]) for i, r in enumerate(rows)], "line_id long, device_id string, payload string")
    valid = [r.valid for r in parse_lines(df).orderBy("line_id").collect()]
    assert valid == [True, True, False, False, False, False, False, False, False]
