"""Training tables of seasonal z-scores and their trimmed normal cores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scoring import training_z
from tidemark.operators.baselines import STAT_COLUMNS
from tidemark.operators.joins import broadcast_if_small
from tidemark.session import cut_lineage

Z_COLUMNS = ["temp_z", "sal_z", "oxygen_z"]
# Absolute z-score limits of the normal core: global model and zone models.
GLOBAL_CORE_LIMIT = 0.65
ZONE_CORE_LIMIT = 0.9


def _with_z(df: DataFrame) -> DataFrame:
    df = (df.withColumn("temp_z", training_z("temp_c", "b_temp_mean", "b_temp_std"))
            .withColumn("sal_z", training_z("salinity", "b_sal_mean", "b_sal_std"))
            .withColumn("oxygen_z", training_z("dissolved_oxygen", "b_oxygen_mean", "b_oxygen_std")))
    inf = F.lit(float("inf"))
    ok = None
    for z in Z_COLUMNS:
        c = F.col(z).isNotNull() & ~F.isnan(z) & (F.abs(z) != inf)
        ok = c if ok is None else ok & c
    return df.where(ok)


def _b(rows: DataFrame, keys) -> DataFrame:
    return rows.select(*keys, *[F.col(c).alias("b_" + c) for c in STAT_COLUMNS])


def global_features(obs: DataFrame, global_rows: DataFrame) -> DataFrame:
    """z-scores of region- and oxygen-screened observations against the month (of ts) baseline."""
    o = obs.where(F.col("ts").isNotNull() & F.col("temp_c").isNotNull() & F.col("salinity").isNotNull())
    o = o.withColumn("month", F.month("ts").cast("int"))
    df = _with_z(o.join(F.broadcast(_b(global_rows, ["month"])), "month", "left"))
    return df.select("btl_cnt", "month", *Z_COLUMNS)


def zone_features(members: DataFrame, zone_rows: DataFrame) -> DataFrame:
    """z-scores of zone-square members against their zone's month baseline (stored stds)."""
    m = members.withColumn("month", F.month("ts").cast("int"))
    df = _with_z(m.join(broadcast_if_small(_b(zone_rows, ["zone_key", "month"])), ["zone_key", "month"], "left"))
    return df.select("zone_key", "btl_cnt", "month", *Z_COLUMNS)


def _in_core(limit: float):
    c = None
    for z in Z_COLUMNS:
        t = F.abs(F.col(z)) <= F.lit(limit)
        c = t if c is None else c & t
    return c


def normal_core(features: DataFrame, limit: float = GLOBAL_CORE_LIMIT, check: bool = True) -> DataFrame:
    """Rows whose absolute z-scores are all within ``limit``; an empty core is an error."""
    core = features.where(_in_core(limit))
    if check and core.isEmpty():
        raise ValueError(f"no training rows with all |z| <= {limit}")
    return core


def normal_core_by_zone(features: DataFrame, limit: float = ZONE_CORE_LIMIT) -> DataFrame:
    """Per zone, its core (all |z| within ``limit``); a zone with an empty core keeps all rows.

    The features are stored first, since they are read twice and take long to compute.
    """
    f = cut_lineage(features).withColumn("_core", _in_core(limit))
    has = cut_lineage(f.groupBy("zone_key").agg(F.bool_or("_core").alias("_has")))  # one row per zone
    return (f.join(broadcast_if_small(has), "zone_key").where(F.col("_core") | ~F.col("_has"))
            .drop("_core", "_has"))
