"""Zone monthly history and point-in-time snapshots of any past month.

The history is one aggregation (zone x year x month) over observations assigned to their nearest
zone; snapshots answer a whole table of requested months in one plan, substituting the latest
earlier-or-same year and then the nearest month offset when a month has no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import precise_avg, round_even
from tidemark.functions.scoring import (STD_FLOOR, is_anomaly, rule_score, severity_label,
                                        zone_display_name, z_struct)
from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.zones import nearest_zone

# Month offsets tried, in order, when the requested month has no data in a year.
MONTH_OFFSETS = (0, 1, -1, 2, -2)
# Stds used when a month holds one value: temperature, salinity, oxygen.
HISTORY_STD_DEFAULTS = (1.0, 0.3, 0.7)
# Year range reported for an empty history.
EMPTY_YEAR_RANGE = (1949, 2026)


def zone_history(obs: DataFrame, zones: DataFrame) -> DataFrame:
    """Per (zone_key, year of ts, month column): temperature count, means and sample stds.

    Partial aggregation runs before the shuffle, so a station that holds a large share of the rows
    is reduced map-side to one row per group.
    """
    assigned = nearest_zone(obs, zones)
    t_d, s_d, o_d = HISTORY_STD_DEFAULTS
    return (assigned.groupBy("zone_key", F.year("ts").alias("year"), F.col("month"))
            .agg(F.count("temp_c").alias("temp_count"),
                 precise_avg("temp_c").alias("temp_mean"),
                 F.coalesce(F.stddev_samp("temp_c"), F.lit(t_d)).alias("temp_std"),
                 precise_avg("salinity").alias("sal_mean"),
                 F.coalesce(F.stddev_samp("salinity"), F.lit(s_d)).alias("sal_std"),
                 precise_avg("dissolved_oxygen").alias("oxygen_mean"),
                 F.coalesce(F.stddev_samp("dissolved_oxygen"), F.lit(o_d)).alias("oxygen_std"))
            .select("zone_key", F.col("year").cast("int").alias("year"),
                    F.col("month").cast("int").alias("month"), "temp_count", "temp_mean", "temp_std",
                    "sal_mean", "sal_std", "oxygen_mean", "oxygen_std"))


def history_year_range(history: DataFrame) -> DataFrame:
    lo, hi = EMPTY_YEAR_RANGE
    return history.agg(F.coalesce(F.min("year"), F.lit(lo)).cast("int").alias("min_year"),
                       F.coalesce(F.max("year"), F.lit(hi)).cast("int").alias("max_year"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Distinct (req_year, req_month) with month 1..12 and a non-zero year."""
    return (requests.select(F.col("req_year").cast("int").alias("req_year"),
                            F.col("req_month").cast("int").alias("req_month"))
            .where(F.col("req_month").between(1, 12) & (F.col("req_year") != 0))
            .distinct())


def period_asof(requests: DataFrame, zones: DataFrame, history: DataFrame) -> DataFrame:
    """Per request and zone, the history period that stands in for it.

    For each of the five month offsets, an as-of lookup finds the latest year <= the requested
    year with data in that (zone, month): requests and history rows are unioned and a running
    ``last(ignorenulls)`` over each (zone, month) ordered by year carries the latest data year
    forward. The best candidate is then the latest year, and the first offset within it.
    """
    req = valid_requests(requests)
    offs = F.array(*[F.lit(o) for o in MONTH_OFFSETS])
    zone_keys = zones.select("zone_key")
    req_z = req.crossJoin(broadcast_if_small(zone_keys))  # output grain: one row per request and zone
    probes = (req_z.select("*", F.posexplode(offs).alias("rank", "month_offset"))
              .withColumn("month", F.col("req_month") + F.col("month_offset"))
              .where(F.col("month").between(1, 12)))
    h = history.where(F.col("temp_mean").isNotNull()).select("zone_key", "year", "month")
    u = (h.select("zone_key", "month", F.col("year").alias("y"), F.col("year").alias("data_year"),
                  F.lit(0).alias("_kind"), F.lit(None).cast("int").alias("req_year"),
                  F.lit(None).cast("int").alias("req_month"), F.lit(None).cast("int").alias("rank"),
                  F.lit(None).cast("int").alias("month_offset"))
         .unionByName(probes.select("zone_key", "month", F.col("req_year").alias("y"),
                                    F.lit(None).cast("int").alias("data_year"), F.lit(1).alias("_kind"),
                                    "req_year", "req_month", "rank", "month_offset")))
    w = (Window.partitionBy("zone_key", "month").orderBy("y", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (u.withColumn("asof_year", F.last("data_year", ignorenulls=True).over(w))
             .where(F.col("_kind") == 1))
    best = found.where(F.col("asof_year").isNotNull()).groupBy("req_year", "req_month", "zone_key").agg(
        F.min(F.struct((-F.col("asof_year")).alias("ny"), "rank", "month", "asof_year")).alias("b"))
    out = req_z.join(best, ["req_year", "req_month", "zone_key"], "left")
    return out.select(
        "req_year", "req_month", "zone_key",
        F.col("b.asof_year").cast("int").alias("matched_year"),
        F.col("b.month").cast("int").alias("matched_month"),
        (F.col("b.month") - F.col("req_month")).cast("int").alias("month_offset"),
        (F.col("req_year") - F.col("b.asof_year")).cast("int").alias("years_back"))


def _score_against(df: DataFrame, temp, sal, oxy) -> DataFrame:
    """Serving z-scores against columns b_* (std floored), rule score, label and flag."""
    def z(v, m, s):
        return (v - F.col(m)) / F.greatest(F.col(s), F.lit(STD_FLOOR))
    return (df.withColumn("temp_z", z(temp, "b_temp_mean", "b_temp_std"))
              .withColumn("sal_z", z(sal, "b_sal_mean", "b_sal_std"))
              .withColumn("oxygen_z", z(oxy, "b_oxygen_mean", "b_oxygen_std"))
              .withColumn("anomaly_score", rule_score("temp_z", "sal_z", "oxygen_z"))
              .withColumn("anomaly_label", severity_label("anomaly_score"))
              .withColumn("is_anomaly", is_anomaly("anomaly_score")))


def _b(baselines: DataFrame) -> DataFrame:
    return baselines.select("zone_key", "month", *[F.col(c).alias("b_" + c) for c in
                            ["temp_mean", "temp_std", "sal_mean", "sal_std", "oxygen_mean", "oxygen_std"]])


def historical_snapshot(requests: DataFrame, zones: DataFrame, history: DataFrame,
                        zone_baselines: DataFrame) -> DataFrame:
    """Every zone's scored state for each requested month, from the monthly history.

    Missing salinity or oxygen take the zone baseline mean of the requested month; a request with
    no stand-in period reports ``NO DATA`` with zero score and z-scores.
    """
    p = period_asof(requests, zones, history)
    h = history.select("zone_key", F.col("year").alias("matched_year"),
                       F.col("month").alias("matched_month"), "temp_count", "temp_mean",
                       "sal_mean", "oxygen_mean")
    b = broadcast_if_small(_b(zone_baselines).withColumnRenamed("month", "req_month"))
    z = broadcast_if_small(zones.select("zone_key", "near_lat", "near_lon"))
    df = (p.join(h, ["zone_key", "matched_year", "matched_month"], "left")
          .join(b, ["zone_key", "req_month"], "left").join(z, "zone_key", "left"))
    temp = F.col("temp_mean")
    sal = F.coalesce(F.col("sal_mean"), F.col("b_sal_mean"))
    oxy = F.coalesce(F.col("oxygen_mean"), F.col("b_oxygen_mean"))
    df = _score_against(df.withColumn("_t", temp).withColumn("_s", sal).withColumn("_o", oxy),
                        F.col("_t"), F.col("_s"), F.col("_o"))
    matched = F.col("matched_year").isNotNull()

    def pick(c, zero=False):
        return F.when(matched, c).otherwise(F.lit(0.0) if zero else F.lit(None).cast("double"))

    return df.select(
        "req_year", "req_month", "zone_key",
        zone_display_name("zone_key").alias("zone"),
        F.make_timestamp_ntz(F.col("req_year"), F.col("req_month"), F.lit(15), F.lit(12), F.lit(0),
                             F.lit(0)).alias("ts"),
        pick(round_even("_t", 2)).alias("temp_c"),
        pick(round_even("_s", 3)).alias("salinity"),
        pick(round_even("_o", 3)).alias("dissolved_oxygen"),
        F.col("near_lat").alias("station_lat"), F.col("near_lon").alias("station_lon"),
        pick(round_even("anomaly_score", 4), zero=True).alias("anomaly_score"),
        F.when(matched, F.col("anomaly_label")).otherwise(F.lit("NO DATA")).alias("anomaly_label"),
        F.when(matched, F.col("is_anomaly")).otherwise(F.lit(False)).alias("is_anomaly"),
        z_struct(pick(round_even("temp_z", 3), True), pick(round_even("sal_z", 3), True),
                 pick(round_even("oxygen_z", 3), True)).alias("z_scores"),
        "matched_year", "matched_month",
        F.when(matched, F.col("temp_count")).alias("sample_count"))


def zone_anomaly_calendar(history: DataFrame, zone_baselines: DataFrame) -> DataFrame:
    """Score every zone-month of the history against that zone's baseline for the month."""
    h = history.where(F.col("temp_mean").isNotNull())
    df = h.join(broadcast_if_small(_b(zone_baselines)), ["zone_key", "month"], "left")
    sal = F.coalesce(F.col("sal_mean"), F.col("b_sal_mean"))
    oxy = F.coalesce(F.col("oxygen_mean"), F.col("b_oxygen_mean"))
    df = _score_against(df, F.col("temp_mean"), sal, oxy)
    return df.select("zone_key", "year", "month", "temp_z", "sal_z", "oxygen_z", "anomaly_score",
                     "anomaly_label", "is_anomaly", "temp_count")


def climate_trend(history: DataFrame) -> DataFrame:
    """Per zone and calendar month, the change per decade of each yearly mean (least-squares line).

    Every year weighs the same; a measure with fewer than two years has no trend.
    """
    def per_decade(mean):
        return F.lit(10.0) * F.regr_slope(F.col(mean), F.col("year").cast("double"))

    return history.groupBy("zone_key", "month").agg(
        F.count(F.lit(1)).alias("years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        per_decade("temp_mean").alias("temp_trend"), per_decade("sal_mean").alias("sal_trend"),
        per_decade("oxygen_mean").alias("oxygen_trend"))
