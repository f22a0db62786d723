"""Float depth profiles: region/period selection, per-level rows and a normalised point cloud."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import nan_to_null, round_even

# Default selection: longitude, latitude (inclusive) and profile time [start, end).
PROFILE_LON = (-135.0, -110.0)
PROFILE_LAT = (20.0, 50.0)
PROFILE_PERIOD = ("2020-01-01 00:00:00", "2024-01-01 00:00:00")
MAX_PRESSURE = 2000.0
# Point cloud: number of points kept (first by profile and level) and the temperature anomaly centre and scale.
POINT_CAP = 30000
ANOMALY_CENTER = 15.0
ANOMALY_SCALE = 5.0


def select_profiles(profiles: DataFrame, lon=PROFILE_LON, lat=PROFILE_LAT,
                    period=PROFILE_PERIOD) -> DataFrame:
    """Profiles with a position inside the box and a time in [start, end) (UTC)."""
    start = F.to_timestamp(F.lit(period[0]))
    end = F.to_timestamp(F.lit(period[1]))
    return profiles.where(F.col("longitude").between(*lon) & F.col("latitude").between(*lat)
                          & (F.col("juld") >= start) & (F.col("juld") < end))


def flatten_levels(selected: DataFrame, max_pressure: float = MAX_PRESSURE) -> DataFrame:
    """One row per level with pressure <= ``max_pressure`` and a temperature."""
    lv = selected.select("profile_id", "longitude", "latitude", "juld", "temp", "psal",
                         F.posexplode("pres").alias("level", "p"))
    lv = lv.select("profile_id", F.col("level").cast("int").alias("level"), "longitude", "latitude", "juld",
                   nan_to_null(F.col("p")).alias("pres"),
                   nan_to_null(F.get(F.col("temp"), F.col("level"))).alias("t"),
                   nan_to_null(F.get(F.col("psal"), F.col("level"))).alias("s"))
    lv = lv.where((F.col("pres") <= max_pressure) & F.col("t").isNotNull())
    return lv.select("profile_id", "level", "longitude", "latitude", "juld", "pres",
                     F.col("t").alias("temp"), F.col("s").alias("psal"))


def point_cloud(selected: DataFrame, cap: int = POINT_CAP) -> DataFrame:
    """Normalised 3D points: x, y from position, z from pressure, a clipped temperature anomaly
    and a marker scale shrinking with the number of selected profiles; the first ``cap`` points
    by profile and level are kept (the cap is the renderer's budget)."""
    n = selected.agg(F.count(F.lit(1)).alias("_n"))  # one row
    lv = flatten_levels(selected).crossJoin(F.broadcast(n))
    anomaly = F.least(F.greatest((F.col("temp") - ANOMALY_CENTER) / ANOMALY_SCALE, F.lit(-1.0)), F.lit(1.0))
    scale = F.lit(0.004) + F.lit(0.01) / F.greatest(F.sqrt(F.col("_n").cast("double")), F.lit(1.0))
    pts = lv.select(
        "profile_id", "level",
        round_even((F.col("longitude") + 180.0) / 360.0 * 2.0 - 1.0, 5).alias("x"),
        round_even((F.col("latitude") + 90.0) / 180.0 * 2.0 - 1.0, 5).alias("y"),
        round_even(-F.col("pres") / MAX_PRESSURE, 5).alias("z"),
        round_even("temp", 2).alias("temp"), round_even("psal", 2).alias("sal"),
        round_even(anomaly, 4).alias("anomaly"), round_even(scale, 5).alias("scale"))
    return pts.orderBy("profile_id", "level").limit(cap)
