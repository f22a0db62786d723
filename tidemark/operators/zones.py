"""Spatial matching of observations to zones.

Two geometries are used: inclusive squares (centre +/- radius) for baselines and training, and
nearest centre within a distance for the history view. Both are range joins; instead of a nested
loop over rows x zones, each zone is registered in the grid cells its shape touches, rows are
equi-joined on their own cell, and the exact test runs on the few candidates. The zone side is a
dimension table; it is broadcast only after its row count is checked, otherwise the join shuffles
on the cell key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import broadcast_if_small

# Grid cell edge in degrees for the cell equi-join.
DEFAULT_CELL_DEG = 0.5
# Distance limit (degrees) for nearest-zone assignment.
NEAREST_MAX_DEG = 0.35


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a zone-cell table only when its size is proven small."""
    return broadcast_if_small(df)


def _cells(lo, hi, cell: float):
    return F.sequence(F.floor(lo / F.lit(cell)), F.floor(hi / F.lit(cell)))


def box_members(df: DataFrame, zones: DataFrame, offsets=(0.0,), extra: float = 0.0,
                cell: float = DEFAULT_CELL_DEG,
                zone_cols=("zone_key", "zone_order")) -> DataFrame:
    """Rows of ``df`` x zones whose square ``box +/- (radius + extra + offset)`` holds the row.

    Adds ``zone_cols`` and, for the smallest of the ascending ``offsets`` whose square holds the row,
    ``offset_idx`` and ``radius_used``. A row can match several zones, as squares overlap.
    """
    radii = [F.col("radius_deg") + F.lit(float(extra)) + F.lit(float(o)) for o in offsets]
    z = (zones.select(*set(zone_cols) | {"zone_key", "box_lat", "box_lon", "radius_deg"})
         .withColumn("_clat", F.explode(_cells(F.col("box_lat") - radii[-1], F.col("box_lat") + radii[-1], cell)))
         .withColumn("_clon", F.explode(_cells(F.col("box_lon") - radii[-1], F.col("box_lon") + radii[-1], cell))))
    z = _maybe_broadcast(z)
    rows = (df.where(F.col("station_lat").isNotNull() & F.col("station_lon").isNotNull())
            .withColumn("_clat", F.floor(F.col("station_lat") / F.lit(cell)))
            .withColumn("_clon", F.floor(F.col("station_lon") / F.lit(cell))))

    def holds(r):
        return (F.col("station_lat").between(F.col("box_lat") - r, F.col("box_lat") + r)
                & F.col("station_lon").between(F.col("box_lon") - r, F.col("box_lon") + r))

    j = rows.join(z, ["_clat", "_clon"], "inner").where(holds(radii[-1])).withColumn(
        "offset_idx", F.coalesce(*[F.when(holds(r), F.lit(i)) for i, r in enumerate(radii)])).withColumn(
        "radius_used", F.coalesce(*[F.when(F.col("offset_idx") == i, r) for i, r in enumerate(radii)]))
    drop = ["_clat", "_clon", "box_lat", "box_lon"]
    if "radius_deg" not in zone_cols:
        drop.append("radius_deg")
    return j.drop(*drop)


def zone_box_membership(obs: DataFrame, zones: DataFrame, extra: float = 0.0,
                        cell: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per (observation, zone) whose square contains it: btl_cnt, zone_key, zone_order."""
    return box_members(obs.select("btl_cnt", "station_lat", "station_lon"), zones, extra=extra,
                       cell=cell).select("btl_cnt", "zone_key", "zone_order")


def nearest_zone(df: DataFrame, zones: DataFrame, max_dist: float = NEAREST_MAX_DEG,
                 cell: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Adds ``zone_key`` and ``distance`` of the nearest (near_lat, near_lon) centre within
    ``max_dist`` (strict); ties go to the lowest ``zone_order``; rows without a zone drop.

    Each grid cell carries the array of zones whose disc touches it; a row is joined to its cell
    (no shuffle of rows when the cell table is broadcast) and the arg-min runs over that short
    array with ``transform``/``filter``/``array_min``.
    """
    d = float(max_dist)
    zc = (zones.select("zone_order", "zone_key", "near_lat", "near_lon")
          .withColumn("_clat", F.explode(_cells(F.col("near_lat") - d, F.col("near_lat") + d, cell)))
          .withColumn("_clon", F.explode(_cells(F.col("near_lon") - d, F.col("near_lon") + d, cell)))
          .groupBy("_clat", "_clon")
          .agg(F.collect_list(F.struct("zone_order", "zone_key", "near_lat", "near_lon")).alias("_zs")))
    zc = _maybe_broadcast(zc)
    rows = (df.where(F.col("station_lat").isNotNull() & F.col("station_lon").isNotNull())
            .withColumn("_clat", F.floor(F.col("station_lat") / F.lit(cell)))
            .withColumn("_clon", F.floor(F.col("station_lon") / F.lit(cell))))
    lat, lon = F.col("station_lat"), F.col("station_lon")

    def dist(z):
        dl, dn = lat - z["near_lat"], lon - z["near_lon"]
        return F.sqrt(dl * dl + dn * dn)

    cands = F.transform(F.col("_zs"), lambda z: F.struct(dist(z).alias("distance"),
                                                         z["zone_order"].alias("zone_order"),
                                                         z["zone_key"].alias("zone_key")))
    best = F.array_min(F.filter(cands, lambda s: s["distance"] < F.lit(d)))
    # Exploding drops rows without a zone; a filter would search for each row's zone a second time.
    out = rows.join(zc, ["_clat", "_clon"], "inner").withColumn("_best", F.explode(F.array_compact(F.array(best))))
    return out.withColumn("zone_key", F.col("_best.zone_key")) \
              .withColumn("distance", F.col("_best.distance")) \
              .drop("_clat", "_clon", "_zs", "_best")
