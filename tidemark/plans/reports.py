"""Report jobs: zone risk, generation prompts, the row funnel, source fallback, log layouts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleaning, reports as rp
from tidemark.operators import telemetry as tm
from tidemark.operators.baselines_io import load_zone_baselines, normalize_baselines
from tidemark.operators.forest import FEATURES
from tidemark.operators.zones import box_members
from tidemark.plans import devices, live, models, offline, series, serving
from tidemark.sources.tables import Tables


def zone_risk(spark: SparkSession, data_dir: str, base_health: float = 100.0,
              base_pressure: float = 0.0) -> DataFrame:
    return rp.zone_risk(rp.risk_inputs(live.score_zone_readings(spark, data_dir)), base_health, base_pressure)


def scorer_agreement(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Where another scorer (the stored forests by default) labels live readings otherwise than the rule.

    A caller's scorer gets the readings with all their columns, the forests only those that they need.
    """
    scored = live.scored_by_zone(spark, data_dir)
    if scorer is None:
        scored = scored.select("reading_id", "zone_key", *FEATURES, "anomaly_score", "anomaly_label")
        scorer = models.forest_scorer(spark, data_dir)
    return rp.scorer_agreement(scored, scorer)


def prompt_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-generation inputs as one column: alert, dispatch and insight prompts."""
    a = live.alert_prompts(spark, data_dir).select(
        F.lit("alert").alias("kind"), F.col("reading_id").cast("string").alias("key"), "prompt")
    d = rp.dispatch_prompts(live.alert_dispatch_report(spark, data_dir))
    i = rp.insight_prompts(tm.trailing_buffer(devices.telemetry(spark, data_dir)))
    return a.unionByName(d).unionByName(i)


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept at each stage of the offline build, globally (NULL zone) and per sea zone."""
    t = Tables(spark, data_dir)
    obs = offline.observations(spark, data_dir)
    event = offline.observations(spark, data_dir, *series.HOURLY_WINDOW)
    g_means = cleaning.station_means(cleaning.oxygen_filter(cleaning.region_filter(event)), with_count=False)
    glob = (t.bottle_samples.agg(F.count(F.lit(1)).alias("raw"))
            .crossJoin(obs.agg(F.count(F.lit(1)).alias("observations")))
            .crossJoin(models.training_features(spark, data_dir).agg(F.count(F.lit(1)).alias("features")))
            .crossJoin(models.normal_core(spark, data_dir).agg(F.count(F.lit(1)).alias("core")))
            .crossJoin(g_means.agg(F.count(F.lit(1)).alias("station_means")))
            .crossJoin(series.hourly_series(spark, data_dir).agg(F.count(F.lit(1)).alias("series")))
            .select(F.lit(None).cast("string").alias("zone_key"), "raw", "observations", "features", "core",
                    "station_means", "series"))

    def per_zone(df, name):
        return df.groupBy("zone_key").agg(F.count(F.lit(1)).alias(name))

    raw = per_zone(box_members(cleaning.oxygen_filter(obs), t.sea_zones, zone_cols=("zone_key",)), "raw")
    zones = t.sea_zones.select("zone_key")
    for df in [raw, per_zone(models.zone_training_features(spark, data_dir), "features"),
               per_zone(models.normal_core_by_zone(spark, data_dir), "core"),
               per_zone(series.stress_index(spark, data_dir), "station_means"),
               per_zone(series.pulse_overlay(spark, data_dir), "series")]:
        zones = zones.join(df, "zone_key", "left")
    z = zones.select("zone_key", F.coalesce("raw", F.lit(0)).alias("raw"),
                     F.lit(None).cast("long").alias("observations"),
                     *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["features", "core", "station_means",
                                                                                "series"]])
    return glob.unionByName(z)


def source_fallback(spark: SparkSession, data_dir: str, object_store_uri: str | None = None) -> DataFrame:
    """Load each serving baseline table from the first working source and report the choice.

    Sources in order: an object-store copy (``object_store_uri``, when configured), all stored
    baseline documents of ``data_dir``, and the built-in defaults.
    """
    files = Tables(spark, data_dir).baseline_files

    def object_store(name):
        if not object_store_uri:
            raise ValueError("no object store configured")
        return spark.read.parquet(f"{object_store_uri.rstrip('/')}/{name}")

    sources = {
        "global_baselines": [("local-file", lambda: normalize_baselines(files)),
                             ("defaults", lambda: serving.default_baselines(spark))],
        "zone_baselines": [("local-file", lambda: load_zone_baselines(files))]}
    rows = []
    for table, others in sources.items():
        _, source, n, error = serving.load_with_fallback([("object-store", partial(object_store, table)), *others])
        rows.append((table, source, n, error))
    return spark.createDataFrame(rows, "table string, source string, rows long, last_error string")


def read_log_layouts(spark: SparkSession, paths, columns) -> DataFrame:
    """Read log folders written with older and newer layouts in one scan; columns missing from an
    older layout (such as ``zone_key``) read as NULL."""
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns])
