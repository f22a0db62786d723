"""Report jobs on small hand-worked rows, and on the small tables where they sum up other jobs."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import alert_texts as at
from tidemark.operators import history
from tidemark.operators import readings as rd
from tidemark.operators import reports as rp
from tidemark.operators import telemetry as tm
from tidemark.operators.sequencing import even_buckets, positions
from tidemark.plans import devices, live, models, offline, reports, series, streams

START = dt.datetime(2024, 7, 1)


def _scored(spark, rows):
    """(reading_id, zone_key, minute, score) as scored readings."""
    data = [(i, zone, zone, START + dt.timedelta(minutes=m), score, "ALERT" if score < -0.05 else "NORMAL",
             score < -0.05, 34.0, -120.0) for i, zone, m, score in rows]
    return spark.createDataFrame(data, "reading_id long, zone_key string, zone string, ts timestamp, "
                                       "anomaly_score double, anomaly_label string, is_anomaly boolean, "
                                       "station_lat double, station_lon double")


def test_episodes_end_only_at_a_normal_reading(spark):
    rows = [(1, "a", 0, -0.1), (2, "a", 9000, -0.3), (3, "a", 9001, 0.1), (4, "a", 9002, -0.3), (5, "a", 9002, -0.3),
            (6, None, 5, 0.2), (7, None, 6, -0.2), (8, None, 7, 0.2), (9, "A", 1, 0.2)]
    got = {r.first_reading_id: (r.zone_key, r.readings, r.peak_reading_id, r.ongoing)
           for r in rd.anomaly_episodes(_scored(spark, rows)).collect()}
    assert got == {1: ("a", 2, 2, False), 4: ("a", 2, 4, True), 7: (None, 1, 7, False)}


def test_alert_records_take_a_narrative(spark):
    # The narrative is made up for the test.
    own = F.when(F.col("reading_id") == 1, F.lit("Threat: Salinity shift. Urgency: LOW."))
    a, b = rd.alert_records(_scored(spark, [(1, "a", 0, -0.1), (2, "a", 1, -0.1)]), own).orderBy("reading_id").collect()
    assert (a.urgency, a.threat) == ("LOW", "Salinity Shift")
    assert (b.urgency, b.threat) == ("HIGH", "Marine Heatwave")


def test_agency_digest(spark):
    alerts = spark.createDataFrame(
        [(1, "a", START, "urgency low"), (2, "a", START, "critical salinity shift"), (3, "b", START, None),
         (4, "c", START, "low"), (5, None, START, "low")],
        "alert_id long, zone_key string, raised_at timestamp, narrative string")
    agencies = spark.createDataFrame([("a", ["X", "Y", "X", None]), ("b", []), ("B", ["Z"])],
                                     "zone_key string, agencies array<string>")
    got = {(r.agency, r.zone_key): (r.n_alerts, r.top_urgency, r.threats)
           for r in at.agency_alert_digest(alerts, agencies, "General").collect()}
    both = (2, "CRITICAL", ["Kelp stress anomaly", "Salinity Shift"])
    assert got == {("X", "a"): both, ("Y", "a"): both, (None, "b"): (1, "HIGH", ["Kelp stress anomaly"]),
                   ("General", "c"): (1, "LOW", ["Kelp stress anomaly"]),
                   ("General", None): (1, "LOW", ["Kelp stress anomaly"])}


def test_fleet_report(spark):
    # Made-up device lines: a reading, its resend, a later reading, a broken line, and a boot with only a broken one.
    later = START + dt.timedelta(days=1)
    lines = [(1, "m", START, START, '{"ts": 1000, "temp": 30.0}'), (2, "m", START, START, '{"ts": 1000, "temp": 30.0}'),
             (3, "m", START, START, '{"ts": 9000, "temp": 14.0}'), (4, "m", START, START, "err"),
             (5, "m", later, later, "err")]
    df = spark.createDataFrame(lines, "line_id long, device_id string, boot_at timestamp, received_at timestamp, "
                                      "payload string")
    first, second = [tuple(r)[2:] for r in tm.device_fleet_report(df).orderBy("boot_at").collect()]
    assert first == (4, 1, 1, 2, START + dt.timedelta(seconds=1), START + dt.timedelta(seconds=9), 8000, 1, 0)
    assert second == (1, 1, 0, 0, None, None, None, 0, 0)


def test_climate_trend_per_decade(spark):
    rows = [("a", 1, 1950, 10.0, 33.0, None), ("a", 1, 1960, 11.0, None, None), ("a", 1, 2000, 15.0, None, 6.0)]
    h = spark.createDataFrame(rows, "zone_key string, month int, year int, temp_mean double, sal_mean double, "
                                    "oxygen_mean double")
    r = history.climate_trend(h).first()
    assert (r.years, r.first_year, r.last_year) == (3, 1950, 2000)
    assert abs(r.temp_trend - 1.0) < 1e-9 and r.sal_trend is None and r.oxygen_trend is None


def test_zone_risk_weights(spark):
    inputs = spark.createDataFrame([("a", 1.0, 0.0, 0.5, 0.0), ("a", 3.0, 2.0, 0.5, 1.0), (None, 9.0, 9.0, 9.0, 1.0)],
                                   "zone_key string, heat double, oxygen double, salinity double, severity double")
    r = rp.zone_risk(inputs).collect()
    assert len(r) == 1 and r[0].readings == 2
    assert abs(r[0].health - (100 - 18 * 2 - 11 * 1 - 4 * 0.5 - 22 * 0.5)) < 1e-9
    assert abs(r[0].pressure - (12 * 2 + 18 * 0.5 - 8 * 1)) < 1e-9


def test_positions_in_even_buckets(spark):
    times = [START + dt.timedelta(seconds=i * i % 97) for i in range(100)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, t timestamp")
    bucket = even_buckets(df, "t", rows=10)
    sizes = [r["count"] for r in df.groupBy(bucket.alias("b")).count().collect()]
    assert len(sizes) >= 8 and max(sizes) <= 20
    got = {r.id: r.pos for r in positions(df, [], ["t", "id"], bucket).collect()}
    assert got == {i: n for n, (_, i) in enumerate(sorted((t, i) for i, t in enumerate(times)))}


def test_even_buckets_are_found_by_a_binary_search(spark):
    df = spark.range(64).select(F.timestamp_seconds("id").alias("t"))
    bucket = even_buckets(df, "t", rows=1)
    assert "lambda" not in str(bucket)  # no comparison with every bound
    rows = df.unionByName(spark.sql("select cast(null as timestamp) as t")).select("t", bucket.alias("b")).collect()
    found = [r.b for r in sorted(rows, key=lambda r: (r.t is not None, r.t))]
    assert found == sorted(found) and found[0] == 0 and len(set(found)) >= 60  # no time comes first
    assert [r.b for r in rows if r.t is None] == [0]


def test_prompts_hold_their_evidence(spark, small_dir):
    prompts = live.alert_prompts(spark, small_dir)
    assert prompts.count() == live.alert_records(spark, small_dir).count() > 0
    for part in (F.col("temp_sigma"), F.col("oxygen_mean").cast("string"), F.lit("Threat, Urgency")):
        assert prompts.where(~F.col("prompt").contains(part) | F.col("prompt").isNull()).isEmpty()
    kinds = {r.kind: r["count"] for r in reports.prompt_table(spark, small_dir).groupBy("kind").count().collect()}
    assert kinds["alert"] == prompts.count()
    assert kinds["insight"] == devices.telemetry(spark, small_dir).select("device_id").distinct().count()


def test_row_funnel_counts_each_stage(spark, small_dir):
    rows = {r.zone_key: r for r in reports.row_funnel(spark, small_dir).collect()}
    total = rows.pop(None)
    assert total.observations == offline.observations(spark, small_dir).count()
    assert total.features == models.training_features(spark, small_dir).count()
    assert total.raw >= total.observations >= total.features >= total.core > 0
    assert total.series == series.hourly_series(spark, small_dir).count()
    assert all(r.raw >= r.features >= r.core for r in rows.values()) and len(rows) == 40


def test_forests_of_all_zones_and_their_copies(spark, small_dir):
    meta = models.zone_models(spark, small_dir)[1].collect()
    cores = {r.zone_key: r["count"] for r in models.normal_core_by_zone(spark, small_dir).groupBy("zone_key")
             .count().collect()}
    assert {m.model_key: m.n_train for m in meta} == cores
    assert all(m.n_trees == models.ZONE_TREES for m in meta)
    copies = models.model_io(spark, small_dir).collect()
    assert len(copies) == len(meta) + 1 and all(c.scores_equal for c in copies)


def test_evaluation_summarises_the_replay(spark, small_dir):
    r = models.evaluate_global_forest(spark, small_dir).first()
    assert r.rows == series.hourly_series(spark, small_dir).count()
    assert r.min_score <= r.max_score and (r.n_flagged > 0) == (r.min_score < models.EVALUATION_FLAG_BELOW)
    assert [p.ts for p in r.preview] == sorted(p.ts for p in r.preview) and len(r.preview) == min(r.rows, 8)


def test_scorer_agreement_with_the_rule_itself(spark, small_dir):
    rows = reports.scorer_agreement(spark, small_dir, scorer=lambda df: df).collect()
    assert rows and all(r["forest_" + r.rule_label.lower()] == r.readings for r in rows)


def test_forests_get_only_the_columns_they_need(spark, small_dir, monkeypatch):
    seen = []

    def scorer(df):
        seen.append(set(df.columns))
        return df

    monkeypatch.setattr(models, "forest_scorer", lambda spark, data_dir: scorer)
    own = reports.scorer_agreement(spark, small_dir)
    assert sorted(map(str, own.collect())) == sorted(map(str, reports.scorer_agreement(spark, small_dir, scorer).collect()))
    assert {"temp_z", "sal_z", "oxygen_z"} < seen[0] and not {"zone", "station_lat", "arrived_at"} & seen[0]
    assert {"zone", "station_lat", "arrived_at"} < seen[1]


def test_buffer_snapshots_hold_the_latest_readings(spark, small_dir):
    got = {r.device_id: [x.event_time for x in r.readings] for r in streams.stream_buffer_snapshot(spark, small_dir)
           .collect()}
    want = {}
    for r in devices.telemetry(spark, small_dir).select("device_id", "event_time").orderBy("event_time").collect():
        want.setdefault(r.device_id, []).append(r.event_time)
    assert got == {device: times[-10:] for device, times in want.items()}
