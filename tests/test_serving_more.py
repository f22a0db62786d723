"""Forest-scored stream and the current baseline."""

from pyspark.sql import functions as F

from tidemark.operators import forest as fr
from tidemark.operators import readings as rd
from tidemark.plans import baseline_docs, live, models, streams


def test_forest_scored_stream_equals_batch_scoring(spark, small_dir):
    got = streams.stream_forest_score_readings(spark, small_dir)
    nodes, meta = models.all_models(spark, small_dir)
    feats = got.select("reading_id", "zone_key", "temp_z", "sal_z", "oxygen_z")
    want = fr.score_rows(spark, nodes, meta, feats).select("reading_id", "model_key",
                                                          F.col("anomaly_score").alias("want"))
    j = got.join(want, ["reading_id", "model_key"])
    assert j.count() == got.count() > 0
    assert j.where(~F.col("anomaly_score").eqNullSafe(F.col("want"))).isEmpty()
    zone_models = {r.model_key for r in meta.collect()}
    assert got.where(~F.col("model_key").isin(list(zone_models))).isEmpty()
    assert got.where(F.col("zone_key").isin(list(zone_models)) & (F.col("model_key") != F.col("zone_key"))).isEmpty()


def test_forests_do_not_move_the_scores_that_they_replace(spark, monkeypatch):
    seen, raw_scores = [], fr.raw_scores

    def scores(forests, rows):
        seen.append(set(rows.columns))
        return raw_scores(forests, rows)

    rows = spark.range(50).select(
        F.lit("global").alias("model_key"), F.col("id").alias("row_key"),
        *[(F.pmod(F.xxhash64("id", F.lit(c)), F.lit(1000)) / 1000).alias(c) for c in fr.FEATURES])
    scorer = models.scorer_of(spark, *fr.fit_forests(rows, 3, 0.25))
    monkeypatch.setattr(fr, "raw_scores", scores)
    ruled = rows.select("row_key", F.lit("a").alias("zone_key"), *fr.FEATURES, F.lit(9.0).alias("anomaly_score"),
                        F.lit("none").alias("anomaly_label"), F.lit(None).cast("boolean").alias("is_anomaly"))
    got = scorer(ruled).collect()
    assert not {"anomaly_score", "anomaly_label", "is_anomaly", "offset"} & seen[0]
    assert len(got) == 50 and all(r.anomaly_score < 1 and r.anomaly_label != "none" and r.model_key == "global" for r in got)
    assert all(r.is_anomaly == (r.anomaly_score < -0.05) for r in got)


def test_current_baseline_without_state_uses_clock_month(spark, small_dir):
    row = live.current_baseline(spark, small_dir, as_of="2000-03-15 12:00:00").collect()
    assert len(row) == 1 and row[0].zone_key is None and row[0].month == 3
    lookup = baseline_docs.serving_lookup(spark, small_dir).where(F.col("zone_key").isNull() & (F.col("month") == 3))
    assert lookup.first().temp_mean == row[0].temp_mean


def test_current_baseline_follows_latest_tick(spark, small_dir):
    row = live.current_baseline(spark, small_dir).collect()
    assert len(row) == 1
    ticks = rd.worst_zone_per_tick(live.scored_by_zone(spark, small_dir))
    last = ticks.orderBy(F.col("tick").desc()).first()
    assert row[0].zone_key == last.zone_key


def test_global_alert_state_keeps_last_anomaly(spark, small_dir):
    got = streams.stream_alert_state(spark, small_dir).where("tick is null").collect()
    s = live.scored_by_zone(spark, small_dir).where(F.col("zone_key").isNull() & F.col("is_anomaly"))
    last = s.orderBy(F.col("arrived_at").desc(), F.col("reading_id").desc()).first()
    if last is None:
        assert got == []
    else:
        assert len(got) == 1 and got[0].active and got[0].tick is None
        assert got[0].ts == last.ts and got[0].zone_key is None
        assert got[0].narrative.startswith("Threat: Marine heatwave risk.")
