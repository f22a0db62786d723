"""Published serving data, loading with fallbacks, and the series document."""

import datetime as dt
import json

import pytest

from tidemark.operators import readings as rd
from tidemark.plans import live, reports, serving
from tidemark.session import new_run_dir
from tidemark.sources import documents

DOWN = "unreachable://serving"


@pytest.fixture(scope="module")
def saved(spark, small_dir):
    place = new_run_dir(spark, "resources")
    serving.save_resources(spark, small_dir, place)
    return place


def test_next_place_is_used_when_the_store_is_down(spark, small_dir, saved):
    loaded = serving.load_resources(spark, {"store": DOWN, "local": saved})
    assert loaded.zone_mode and {line[1] for line in loaded.report} == {"local"}
    assert all(line[2] > 0 and line[3].startswith("store: ") for line in loaded.report)
    readings = live.readings(spark, small_dir)
    scored = loaded.score(readings)
    assert scored.count() == readings.count() and "model_key" in scored.columns


def test_defaults_still_score(spark, small_dir):
    loaded = serving.load_resources(spark, {"store": DOWN})
    assert {line[0]: line[1:3] for line in loaded.report} == {
        "baselines": ("default", 12), "replay": ("default", 60), "model": ("default", 1),
        "zone_baselines": ("unavailable", 0), "zone_replays": ("unavailable", 0), "zone_models": ("unavailable", 0)}
    assert not loaded.zone_mode
    assert loaded.score(live.readings(spark, small_dir)).select(*rd.SCORED_COLUMNS).count() > 0


def test_source_fallback_reports_the_error(spark, small_dir):
    rows = {r.table: r for r in reports.source_fallback(spark, small_dir, DOWN).collect()}
    assert all(r.source == "local-file" and r.last_error.startswith("object-store") for r in rows.values())


def test_a_failed_run_leaves_the_published_set(spark, small_dir, monkeypatch):
    place = new_run_dir(spark, "published")

    def build(n):
        return lambda *_: {"build_observations": spark.range(n)}

    monkeypatch.setattr(serving, "_build_artifacts", build(3))
    assert serving.rebuild_serving_data(spark, small_dir, place).collect() == [("build_observations", 3, None)]

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(serving, "_build_artifacts", fail)
    with pytest.raises(OSError):
        serving.rebuild_serving_data(spark, small_dir, place)
    assert serving.published_set(spark, place).first().n_rows == 3
    monkeypatch.setattr(serving, "_build_artifacts", build(4))
    assert serving.rebuild_serving_data(spark, small_dir, place).collect() == [("build_observations", 4, None)]


def test_series_document_is_indented_json(spark):
    steps = [(2, "b-é", "B É", 10.0, 33.5, 6.125, 34.00001, -120.5), (1, "a", "A", 9.75, 33.0, 6.0, 34.0, -121.0),
             (1, "a", "A", 9.5, 33.0, 6.0, 34.0, -121.0)]
    start = dt.datetime(2024, 4, 1, 9)
    rows = [(*s, start + dt.timedelta(minutes=10 * i)) for i, s in enumerate(steps)]
    df = spark.createDataFrame(rows, "zone_order int, zone_key string, zone string, temp_c double, salinity double, "
                                     "dissolved_oxygen double, station_lat double, station_lon double, "
                                     "ts timestamp_ntz")
    fields = ["temp_c", "salinity", "dissolved_oxygen", "station_lat", "station_lon"]
    want = {}
    for r in sorted(rows, key=lambda r: (r[0], r[-1])):
        want.setdefault(r[1], []).append(
            dict(zip(fields, r[3:8])) | {"timestamp": r[-1].isoformat(), "zone": r[2]})
    lines = documents.zone_series_lines(df)
    path = new_run_dir(spark, "document")
    documents.write_lines(lines, path)
    assert "\n".join(r.text for r in lines.orderBy("line_no").collect()) == json.dumps(want, indent=2)
    assert spark.read.text(path, wholetext=True).first().value.rstrip("\n") == json.dumps(want, indent=2)
