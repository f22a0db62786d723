"""Monthly climatologies: global (12 rows) and per zone with a widening search square.

All statistics are sample standard deviations. Outputs are tiny (12 or zones x 12 rows), so they
are safe to broadcast into later joins; the heavy work is one partial aggregation over the
observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import nan_to_null, precise_avg, round_even
from tidemark.functions.scoring import BASELINE_DEFAULTS, STD_FLOOR

STAT_COLUMNS = ["temp_mean", "temp_std", "sal_mean", "sal_std", "oxygen_mean", "oxygen_std"]
GLOBAL_COLUMNS = ["month"] + STAT_COLUMNS + ["ph_mean", "ph_std"]
ZONE_COLUMNS = ["zone_key", "month"] + STAT_COLUMNS + ["source", "radius_deg_used"]

# Offsets added to a zone's radius, in order, when its square holds no data for a month.
ZONE_RADIUS_OFFSETS = (0.0, 0.05, 0.10, 0.15, 0.20)


def months(spark: SparkSession) -> DataFrame:
    return spark.range(1, 13).select(F.col("id").cast("int").alias("month"))


def global_baselines(obs: DataFrame, places: int = 4) -> DataFrame:
    """12 rows: mean and sample std of each measure per ``month`` column, rounded half-even.

    A month without values gets NULLs; one value gives a NULL std.
    """
    spark = obs.sparkSession
    stats = obs.where(F.col("month").between(1, 12)).groupBy("month").agg(
        precise_avg("temp_c").alias("temp_mean"), F.stddev_samp("temp_c").alias("temp_std"),
        precise_avg("salinity").alias("sal_mean"), F.stddev_samp("salinity").alias("sal_std"),
        precise_avg("dissolved_oxygen").alias("oxygen_mean"),
        F.stddev_samp("dissolved_oxygen").alias("oxygen_std"),
        precise_avg("ph").alias("ph_mean"), F.stddev_samp("ph").alias("ph_std"))
    out = months(spark).join(F.broadcast(stats), "month", "left")
    return out.select("month", *[round_even(nan_to_null(c), places).alias(c)
                                 for c in GLOBAL_COLUMNS[1:]]).orderBy("month")


def normalize_stats(df: DataFrame, with_ph: bool = False) -> DataFrame:
    """Fill NULL/NaN statistics with defaults and floor stds at 1e-6 (serving form)."""
    cols = []
    for prefix, (mean_default, std_default) in BASELINE_DEFAULTS.items():
        mean = F.coalesce(nan_to_null(f"{prefix}_mean"), F.lit(mean_default))
        std = F.coalesce(nan_to_null(f"{prefix}_std"), F.lit(std_default))
        cols += [mean.alias(f"{prefix}_mean"), F.greatest(std, F.lit(STD_FLOOR)).alias(f"{prefix}_std")]
    keep = [c for c in df.columns if c not in STAT_COLUMNS + ["ph_mean", "ph_std"]]
    extra = [nan_to_null("ph_mean").alias("ph_mean"), nan_to_null("ph_std").alias("ph_std")] if with_ph else []
    return df.select(*keep, *cols, *extra)


def zone_baselines(obs: DataFrame, zones: DataFrame, global_rows: DataFrame,
                   offsets=ZONE_RADIUS_OFFSETS, places: int = 4) -> DataFrame:
    """Per zone and calendar month (of ``ts``): statistics from the smallest widened square with data.

    Only rows with all three measures count. Each is matched once per zone, with the smallest square
    that holds it (see ``zones``), so the rows of a zone's first square with data form one group and
    no row is copied for the wider squares. Months without data take the global month's statistics.
    """
    from tidemark.operators.zones import box_members

    spark = obs.sparkSession
    rows = obs.select(F.month("ts").cast("int").alias("ts_month"), "station_lat", "station_lon", "temp_c", "salinity",
                      "dissolved_oxygen").dropna(subset=["temp_c", "salinity", "dissolved_oxygen"])
    m = box_members(rows, zones, offsets=offsets, zone_cols=("zone_key", "radius_deg"))
    per = m.groupBy("zone_key", "offset_idx", "ts_month").agg(
        F.first("radius_used").alias("radius_used"),
        precise_avg("temp_c").alias("temp_mean"), F.stddev_samp("temp_c").alias("temp_std"),
        precise_avg("salinity").alias("sal_mean"), F.stddev_samp("salinity").alias("sal_std"),
        precise_avg("dissolved_oxygen").alias("oxygen_mean"),
        F.stddev_samp("dissolved_oxygen").alias("oxygen_std"))
    best = per.groupBy("zone_key", F.col("ts_month").alias("month")).agg(
        F.min_by(F.struct("offset_idx", "radius_used", *STAT_COLUMNS), F.col("offset_idx")).alias("b"))

    def std_fix(c):
        s = nan_to_null(c)
        return round_even(F.when(s.isNull() | (s == 0), F.lit(STD_FLOOR)).otherwise(s), places)

    zone_rows = best.select(
        "zone_key", "month",
        round_even(F.col("b.temp_mean"), places).alias("temp_mean"), std_fix("b.temp_std").alias("temp_std"),
        round_even(F.col("b.sal_mean"), places).alias("sal_mean"), std_fix("b.sal_std").alias("sal_std"),
        round_even(F.col("b.oxygen_mean"), places).alias("oxygen_mean"),
        std_fix("b.oxygen_std").alias("oxygen_std"),
        F.when(F.col("b.offset_idx") == 0, "zone").otherwise("expanded-zone").alias("source"),
        round_even(F.col("b.radius_used"), 3).alias("radius_deg_used"))
    grid = zones.select("zone_key").join(F.broadcast(months(spark)), how="cross")
    g = global_rows.select("month", *[F.col(c).alias("g_" + c) for c in STAT_COLUMNS])
    out = (grid.join(zone_rows, ["zone_key", "month"], "left")
           .join(F.broadcast(g), "month", "left"))
    use_zone = F.col("source").isNotNull()
    return out.select(
        "zone_key", "month",
        *[F.when(use_zone, F.col(c)).otherwise(F.col("g_" + c)).alias(c) for c in STAT_COLUMNS],
        F.coalesce(F.col("source"), F.lit("global")).alias("source"),
        F.col("radius_deg_used"))
