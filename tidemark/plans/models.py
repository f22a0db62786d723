"""Training tables, isolation-forest fitting, scoring, evaluation and model storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import round_even
from tidemark.functions.scoring import is_anomaly, severity_label
from tidemark.operators import cleaning, features as ft, forest as fr
from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.zones import box_members
from tidemark.plans import offline, series, sqltext, store
from tidemark.session import cut_lineage, new_run_dir
from tidemark.sources.tables import Tables

# Global model: trees, contamination. Zone models: trees, contamination. Shared seed.
GLOBAL_TREES, GLOBAL_CONTAMINATION = 300, 0.25
ZONE_TREES, ZONE_CONTAMINATION = 250, 0.2
SEED = 42
# Evaluation flags scores below this value and previews this many rows.
EVALUATION_FLAG_BELOW = -0.1
PREVIEW_ROWS = 8


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = cleaning.oxygen_filter(cleaning.region_filter(offline.observations(spark, data_dir)))
    return ft.global_features(obs, offline.global_baselines(spark, data_dir))


def zone_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    obs = cleaning.oxygen_filter(offline.observations(spark, data_dir))
    members = box_members(obs, t.sea_zones, zone_cols=("zone_key",))
    return ft.zone_features(members, offline.zone_baselines(spark, data_dir))


def normal_core(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.normal_core(training_features(spark, data_dir))


def normal_core_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.normal_core_by_zone(zone_training_features(spark, data_dir))


def _write_model(nodes: DataFrame, meta: DataFrame, out_dir: str) -> None:
    nodes.write.mode("error").parquet(out_dir + "/nodes")
    meta.write.mode("error").parquet(out_dir + "/meta")


def _fit_global(spark, data_dir, out_dir):
    core = normal_core(spark, data_dir)
    f = core.select(F.lit("global").alias("model_key"), F.col("btl_cnt").alias("row_key"), *ft.Z_COLUMNS)
    nodes, meta = fr.fit_forests(f, GLOBAL_TREES, GLOBAL_CONTAMINATION, SEED)
    _write_model(nodes, meta, out_dir)


def _fit_zones(spark, data_dir, out_dir):
    core = normal_core_by_zone(spark, data_dir)
    f = core.select(F.col("zone_key").alias("model_key"), F.col("btl_cnt").alias("row_key"), *ft.Z_COLUMNS)
    nodes, meta = fr.fit_forests(f, ZONE_TREES, ZONE_CONTAMINATION, SEED)
    _write_model(nodes, meta, out_dir)


def _stored_model(spark, data_dir, name, fit) -> tuple[DataFrame, DataFrame]:
    """Node and metadata tables of a model fitted once per session."""
    path = store.lookup(spark, data_dir, name)
    if path is None:
        path = new_run_dir(spark, name)
        fit(spark, data_dir, path)
        store.register(spark, data_dir, name, path)
    return spark.read.parquet(path + "/nodes"), spark.read.parquet(path + "/meta")


def global_model(spark, data_dir):
    return _stored_model(spark, data_dir, "global-forest", _fit_global)


def zone_models(spark, data_dir):
    return _stored_model(spark, data_dir, "zone-forests", _fit_zones)


def train_global_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the global forest on the normal core; write node and metadata tables; return metadata."""
    out_dir = out_dir or new_run_dir(spark, "global-forest")
    _fit_global(spark, data_dir, out_dir)
    store.register(spark, data_dir, "global-forest", out_dir)
    return spark.read.parquet(out_dir + "/meta").select(*fr.META_COLUMNS)


def train_zone_forests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit every zone's forest in one job; write node and metadata tables; return metadata."""
    out_dir = out_dir or new_run_dir(spark, "zone-forests")
    _fit_zones(spark, data_dir, out_dir)
    store.register(spark, data_dir, "zone-forests", out_dir)
    return spark.read.parquet(out_dir + "/meta").select(*fr.META_COLUMNS)


def all_models(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    gn, gm = global_model(spark, data_dir)
    zn, zm = zone_models(spark, data_dir)
    return gn.unionByName(zn), gm.unionByName(zm)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone training rows plus global training rows (NULL zone), the rows the models describe."""
    z = zone_training_features(spark, data_dir).select("zone_key", "btl_cnt", *ft.Z_COLUMNS)
    g = training_features(spark, data_dir).select(F.lit(None).cast("string").alias("zone_key"), "btl_cnt",
                                                  *ft.Z_COLUMNS)
    return z.unionByName(g)


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feature rows with the zone's stored model, else the global one."""
    nodes, meta = all_models(spark, data_dir)
    # Scoring counts the rows of each model first, so they are computed once and stored.
    s = fr.score_rows(spark, nodes, meta, cut_lineage(scoring_features(spark, data_dir)))
    return s.select("zone_key", "btl_cnt", "model_key", "anomaly_score")


def scorer_of(spark: SparkSession, nodes: DataFrame, meta: DataFrame):
    """A scorer that replaces the rule score with the forests' score (zone model, else global).

    The models are packed once per scorer and read from the shared folder by every batch.
    """
    path = new_run_dir(spark, "packed-forests")
    fr.pack_models(nodes, meta).write.parquet(path)
    forests = spark.read.parquet(path)
    keys = meta.select("model_key", "offset")

    def score(df: DataFrame) -> DataFrame:
        zones = broadcast_if_small(keys.select(F.col("model_key").alias("_mk")))
        r = df.drop("anomaly_score", "anomaly_label", "is_anomaly")  # all replaced
        r = r.join(zones, F.col("zone_key") == F.col("_mk"), "left")
        r = r.withColumn("model_key", F.coalesce(F.col("_mk"), F.lit("global"))).drop("_mk")
        scored = fr.raw_scores(forests, r).join(broadcast_if_small(keys), "model_key", "left")
        s = scored.withColumn("anomaly_score", F.col("raw_score") - F.col("offset")).drop("raw_score", "offset")
        return (s.withColumn("anomaly_label", severity_label("anomaly_score"))
                 .withColumn("is_anomaly", is_anomaly("anomaly_score")))

    return score


def forest_scorer(spark: SparkSession, data_dir: str):
    """The scorer of the forests fitted on ``data_dir``."""
    return scorer_of(spark, *all_models(spark, data_dir))


def evaluate_global_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the hourly replay series with the global forest and summarise it."""
    from tidemark.functions.scoring import training_z
    from tidemark.operators.baselines import STAT_COLUMNS
    s = series.hourly_series(spark, data_dir).withColumn("month", F.month("ts").cast("int"))
    g = offline.global_baselines(spark, data_dir).select("month", *[F.col(c).alias("b_" + c) for c in STAT_COLUMNS])
    s = s.join(F.broadcast(g), "month", "left")
    s = (s.withColumn("temp_z", training_z("temp_c", "b_temp_mean", "b_temp_std"))
          .withColumn("sal_z", training_z("salinity", "b_sal_mean", "b_sal_std"))
          .withColumn("oxygen_z", training_z("dissolved_oxygen", "b_oxygen_mean", "b_oxygen_std"))
          .withColumn("zone_key", F.lit(None).cast("string")))
    nodes, meta = global_model(spark, data_dir)
    scored = cut_lineage(fr.score_rows(spark, nodes, meta, cut_lineage(s)).select("ts", "temp_c", "anomaly_score"))
    first = scored.orderBy("ts", "temp_c", "anomaly_score").limit(PREVIEW_ROWS).agg(
        F.array_sort(F.collect_list(F.struct("ts", "temp_c", "anomaly_score"))).alias("preview"))
    summary = scored.agg(F.count(F.lit(1)).alias("rows"),
                         round_even(F.min("anomaly_score"), 4).alias("min_score"),
                         round_even(F.max("anomaly_score"), 4).alias("max_score"),
                         F.count_if(F.col("anomaly_score") < EVALUATION_FLAG_BELOW).alias("n_flagged"))
    return summary.crossJoin(F.broadcast(first))  # one row each


def model_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every model as node and metadata tables, load them back and compare.

    One row per model: model_key, n_nodes, n_trees and whether the reloaded model gives the same
    metadata, nodes and scores as the original.
    """
    nodes, meta = all_models(spark, data_dir)
    out = new_run_dir(spark, "model-copy")
    _write_model(nodes, meta, out)
    nodes2, meta2 = spark.read.parquet(out + "/nodes"), spark.read.parquet(out + "/meta")
    feats = cut_lineage(scoring_features(spark, data_dir))  # read by both scorings
    a = fr.score_rows(spark, nodes, meta, feats).select("zone_key", "btl_cnt", "model_key",
                                                          F.col("anomaly_score").alias("a"))
    b = fr.score_rows(spark, nodes2, meta2, feats).select("zone_key", "btl_cnt", "model_key",
                                                          F.col("anomaly_score").alias("b"))
    key = [F.col("a.zone_key").eqNullSafe(F.col("b.zone_key")), F.col("a.btl_cnt") == F.col("b.btl_cnt")]
    same_scores = (a.alias("a").join(b.alias("b"), key[0] & key[1], "full")
                   .groupBy(F.coalesce(F.col("a.model_key"), F.col("b.model_key")).alias("model_key"))
                   .agg(F.bool_and(F.col("a.a").eqNullSafe(F.col("b.b"))).alias("_s")))
    node_cols = [c for c in nodes.columns]
    diff_nodes = nodes.select(*node_cols).exceptAll(nodes2.select(*node_cols)).unionByName(
        nodes2.select(*node_cols).exceptAll(nodes.select(*node_cols)))
    bad_nodes = diff_nodes.groupBy("model_key").agg(F.count(F.lit(1)).alias("_bad"))
    diff_meta = meta.select(*fr.META_COLUMNS).exceptAll(meta2.select(*fr.META_COLUMNS)).select(
        "model_key", F.lit(1).alias("_mbad"))
    counts = nodes2.groupBy("model_key").agg(F.count(F.lit(1)).alias("n_nodes"))
    return (meta2.select("model_key", F.col("n_trees").cast("int")).join(counts, "model_key")
            .join(same_scores, "model_key", "left").join(bad_nodes, "model_key", "left")
            .join(diff_meta, "model_key", "left")
            .select("model_key", "n_nodes", "n_trees",
                    (F.coalesce(F.col("_s"), F.lit(True)) & F.col("_bad").isNull() & F.col("_mbad").isNull())
                    .alias("scores_equal")))


# --- Result-stating SQL (DuckDB) -----------------------------------------------------------------

def _z(v: str, b: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN b.{b}_mean IS NULL OR b.{b}_std IS NULL OR b.{b}_std <= 0 "
            f"THEN 0.0e0 ELSE ({v} - b.{b}_mean) / b.{b}_std END")


_FINITE = " AND ".join(f"{z} IS NOT NULL AND NOT isnan({z}) AND NOT isinf({z})" for z in ft.Z_COLUMNS)
TRAINING_SQL_CTE = f"""
tf_all AS (
  SELECT o.btl_cnt, CAST(month(o.ts) AS INTEGER) AS month, {_z('o.temp_c', 'temp')} AS temp_z,
         {_z('o.salinity', 'sal')} AS sal_z, {_z('o.dissolved_oxygen', 'oxygen')} AS oxygen_z
  FROM obs o LEFT JOIN gb b ON b.month = month(o.ts)
  WHERE o.station_lat BETWEEN 27 AND 38 AND o.station_lon BETWEEN -125 AND -115
    AND o.dissolved_oxygen BETWEEN 0 AND 15 AND o.ts IS NOT NULL AND o.temp_c IS NOT NULL AND o.salinity IS NOT NULL
),
tf AS (SELECT * FROM tf_all WHERE {_FINITE}),
ztf_all AS (
  SELECT z.zone_key, o.btl_cnt, CAST(month(o.ts) AS INTEGER) AS month, {_z('o.temp_c', 'temp')} AS temp_z,
         {_z('o.salinity', 'sal')} AS sal_z, {_z('o.dissolved_oxygen', 'oxygen')} AS oxygen_z
  FROM obs o JOIN sea_zones z
    ON o.station_lat BETWEEN z.box_lat - z.radius_deg AND z.box_lat + z.radius_deg
   AND o.station_lon BETWEEN z.box_lon - z.radius_deg AND z.box_lon + z.radius_deg
  LEFT JOIN zb b ON b.zone_key = z.zone_key AND b.month = month(o.ts)
  WHERE o.dissolved_oxygen BETWEEN 0 AND 15
),
ztf AS (SELECT * FROM ztf_all WHERE {_FINITE})"""
def _CORE(k):
    return " AND ".join(f"abs({z}) <= {k}e0" for z in ft.Z_COLUMNS)


_BASE = (offline.OBSERVATIONS_SQL, offline.GLOBAL_BASELINES_SQL, offline.ZONE_BASELINES_SQL, TRAINING_SQL_CTE)
TRAINING_FEATURES_SQL = sqltext.compose(*_BASE, select="SELECT * FROM tf")
ZONE_TRAINING_FEATURES_SQL = sqltext.compose(*_BASE, select="SELECT * FROM ztf")
NORMAL_CORE_SQL = sqltext.compose(*_BASE, select=f"SELECT * FROM tf WHERE {_CORE(0.65)}")
NORMAL_CORE_BY_ZONE_SQL = sqltext.compose(*_BASE, f"""
zc AS (SELECT *, {_CORE(0.9)} AS core FROM ztf),
zh AS (SELECT zone_key, bool_or(core) AS has FROM zc GROUP BY zone_key)""", select="""
SELECT zc.zone_key, btl_cnt, month, temp_z, sal_z, oxygen_z FROM zc JOIN zh USING (zone_key) WHERE core OR NOT has""")
