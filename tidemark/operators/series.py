"""Regular time series from irregular station data, and the per-zone event replay.

Resampling interpolates every grid point linearly in time between its nearest non-null
observations. Neighbours are found per (series, day) with running windows, and carried across
days through a per-day summary (see ``sequencing``), so one very long or very dense series never
lands in a single task.

The zone replay picks, per zone, the peak-stress station mean and its neighbours, stretches that
event onto a shared 36-step timeline and overlays a Gaussian anomaly pulse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import precise_avg, round_even
from tidemark.functions.scoring import training_z, zone_display_name
from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.sequencing import even_buckets, interpolate_linear, neighbours, positions

VALUE_COLUMNS = ["temp_c", "salinity", "dissolved_oxygen", "station_lat", "station_lon"]
MEASURES = ["temp_c", "salinity", "dissolved_oxygen"]
HOUR_US = 3_600_000_000

# Shared replay timeline: number of points, spacing, start time.
TIMELINE_POINTS = 36
TIMELINE_STEP_MINUTES = 10
TIMELINE_START = "2024-04-01 09:00:00"
# Pulse gains per measure and the month whose zone means the event is compared with.
PULSE_GAINS = {"temp_c": 0.9, "dissolved_oxygen": 1.1, "salinity": 0.7}
PULSE_TARGET_MONTH = 4
# Event window half-width (rows), minimum size before falling back, and top-k size.
EVENT_HALF_WIDTH = 4
EVENT_MIN_ROWS = 5
TOP_STRESS_K = 8


def micros(ts) -> Column:
    """TIMESTAMP_NTZ -> microseconds since the epoch (exact integer arithmetic)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def ceil_hour(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    floor = F.date_trunc("hour", ts)
    return F.when(floor == ts, floor).otherwise(floor + F.expr("INTERVAL 1 HOUR"))


def station_series(obs: DataFrame, keys=("station_id",)) -> DataFrame:
    """Per (keys, ts): the mean of each value column over its non-null values."""
    keys = list(keys)
    return obs.groupBy(*keys, "ts").agg(*[precise_avg(c).alias(c) for c in VALUE_COLUMNS])


def hourly_grid(series: DataFrame, keys) -> DataFrame:
    """Per key: every whole hour from the floor of its first ts to the ceiling of its last."""
    keys = list(keys)
    b = series.groupBy(*keys).agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    return b.select(*keys, F.explode(F.sequence(F.date_trunc("hour", "_lo").cast("timestamp_ntz"),
                                                ceil_hour("_hi").cast("timestamp_ntz"),
                                                F.expr("INTERVAL 1 HOUR"))).alias("ts"))


def grid_union(series: DataFrame, keys, values=()) -> DataFrame:
    """Observed times united with the hourly grid: keys, ts, is_grid, is_observed (+ values)."""
    keys, values = list(keys), list(values)
    obs = series.select(*keys, "ts", *values, F.lit(False).alias("g"), F.lit(True).alias("o"))
    grid = hourly_grid(series, keys).select(
        *keys, "ts", *[F.lit(None).cast("double").alias(v) for v in values],
        F.lit(True).alias("g"), F.lit(False).alias("o"))
    u = obs.unionByName(grid)
    # At most one observed row per (keys, ts), so max() picks its value.
    return u.groupBy(*keys, "ts").agg(F.max("g").alias("is_grid"), F.max("o").alias("is_observed"),
                                      *[F.max(v).alias(v) for v in values])


def resample(series: DataFrame, keys, values=VALUE_COLUMNS) -> DataFrame:
    """Grid rows with each value interpolated linearly in time (unrounded, nothing dropped)."""
    keys, values = list(keys), list(values)
    u = grid_union(series, keys, values).withColumn("_t", micros("ts").cast("double"))
    n = neighbours(u, keys, "_t", F.date_trunc("day", "ts"), values)
    n = n.where(F.col("is_grid"))
    t = F.col("_t")
    out = [interpolate_linear(t, F.col(f"{v}__pt"), F.col(f"{v}__pv"), F.col(f"{v}__nt"),
                              F.col(f"{v}__nv")).alias(v) for v in values]
    return n.select(*keys, "ts", *out)


def finalize_series(df: DataFrame, keys=()) -> DataFrame:
    """Drop rows with any NULL value; measures to 3 places and positions to 5 (half-even)."""
    keys = list(keys)
    cond = None
    for v in VALUE_COLUMNS:
        cond = F.col(v).isNotNull() if cond is None else cond & F.col(v).isNotNull()
    places = {"temp_c": 3, "salinity": 3, "dissolved_oxygen": 3, "station_lat": 5, "station_lon": 5}
    return df.where(cond).select(*keys, "ts", *[round_even(v, places[v]).alias(v) for v in VALUE_COLUMNS])


def stress_table(zone_means: DataFrame, zone_rows: DataFrame) -> DataFrame:
    """Training z-scores of zone station means against their zone's month, and the stress index
    ``max(temp_z, 0) + max(-oxygen_z, 0) + 0.5 |sal_z|`` (NULL if any z is NULL)."""
    b = zone_rows.select("zone_key", "month", *[F.col(c).alias("b_" + c) for c in
                         ["temp_mean", "temp_std", "sal_mean", "sal_std", "oxygen_mean", "oxygen_std"]])
    df = zone_means.withColumn("month", F.month("ts").cast("int")).join(
        broadcast_if_small(b), ["zone_key", "month"], "left")
    df = (df.withColumn("temp_z", training_z("temp_c", "b_temp_mean", "b_temp_std", False))
            .withColumn("sal_z", training_z("salinity", "b_sal_mean", "b_sal_std", False))
            .withColumn("oxygen_z", training_z("dissolved_oxygen", "b_oxygen_mean", "b_oxygen_std", False)))
    any_null = F.col("temp_z").isNull() | F.col("sal_z").isNull() | F.col("oxygen_z").isNull()
    stress = (F.greatest(F.col("temp_z"), F.lit(0.0)) + F.greatest(-F.col("oxygen_z"), F.lit(0.0))
              + F.lit(0.5) * F.abs(F.col("sal_z")))
    df = df.withColumn("stress", F.when(any_null, F.lit(None).cast("double")).otherwise(stress))
    return df.select("zone_key", "ts", "station_lat", "station_lon", *MEASURES, "temp_z", "sal_z",
                     "oxygen_z", "stress")


_ORDER = ["ts", "station_lat", "station_lon"]


def top_stress(stress: DataFrame, k: int = TOP_STRESS_K) -> DataFrame:
    """Per zone the ``k`` highest-stress rows (earliest first on ties), numbered in time order.

    ``row_number() <= k`` is planned with a partial per-partition group limit before the shuffle,
    so a zone with many rows sends at most ``k`` rows per task.
    """
    s = stress.where(F.col("stress").isNotNull())
    w = Window.partitionBy("zone_key").orderBy(F.col("stress").desc(), *_ORDER)
    top = s.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
    wt = Window.partitionBy("zone_key").orderBy(*_ORDER)  # at most k rows per zone
    return top.withColumn("time_rank", F.row_number().over(wt).cast("int"))


def peak_event_window(stress: DataFrame, half: int = EVENT_HALF_WIDTH,
                      min_rows: int = EVENT_MIN_ROWS, k: int = TOP_STRESS_K) -> DataFrame:
    """Per zone the earliest maximum-stress row and ``half`` rows on each side (by time order).

    Row numbers come from bucketed positions; the peak is an aggregate per zone, so no task holds
    a whole zone. Zones with fewer than ``min_rows`` rows in the window take ``top_stress`` rows.
    """
    numbered = positions(stress, ["zone_key"], _ORDER, even_buckets(stress, "ts"), "row_no")
    peaks = (numbered.where(F.col("stress").isNotNull()).groupBy("zone_key")
             .agg(F.max_by("row_no", F.struct(F.col("stress"), -F.col("row_no"))).alias("_peak")))
    sizes = numbered.groupBy("zone_key").agg(F.count(F.lit(1)).alias("_n"))
    info = peaks.join(sizes, "zone_key")
    # One row per zone with data.
    j = numbered.join(broadcast_if_small(info), "zone_key", "inner")
    kept = F.least(F.col("_peak"), F.lit(half)) + F.least(F.col("_n") - 1 - F.col("_peak"), F.lit(half)) + 1
    j = j.withColumn("fallback", kept < min_rows)
    window_rows = j.where(~F.col("fallback") & (F.abs(F.col("row_no") - F.col("_peak")) <= half))
    fb_zones = j.where(F.col("fallback"))
    fb = top_stress(fb_zones.drop("row_no", "_peak", "_n", "fallback"), k).drop("time_rank")
    fb = fb.join(fb_zones.select("zone_key", *_ORDER, "row_no"), ["zone_key", *_ORDER], "inner") \
           .withColumn("fallback", F.lit(True))
    cols = ["zone_key", *_ORDER, *MEASURES, "temp_z", "sal_z", "oxygen_z", "stress"]
    return (window_rows.select(*cols, F.col("row_no").cast("int").alias("row_no"), "fallback")
            .unionByName(fb.select(*cols, F.col("row_no").cast("int").alias("row_no"), "fallback")))


def shared_timeline(event: DataFrame, points: int = TIMELINE_POINTS,
                    start: str = TIMELINE_START, step_minutes: int = TIMELINE_STEP_MINUTES,
                    all_knots: bool = False) -> DataFrame:
    """Stretch each zone's event onto ``points`` targets, interpolating only through knots.

    With h the offset from the zone's first time (microseconds) and span = max(last h, 1 hour),
    target i lies at i * span / (points - 1); an event row is a knot when its h equals a target
    exactly, or always with ``all_knots``. Each target interpolates linearly between the knots around it and holds the last
    knot's value beyond it. Events are at most a few rows per zone, so windows per zone are small.
    """
    e = event.groupBy("zone_key", "ts").agg(*[F.avg(c).alias(c) for c in VALUE_COLUMNS])
    first = e.groupBy("zone_key").agg(F.min("ts").alias("_t0"), F.max("ts").alias("_t1"))
    e = e.join(first, "zone_key")
    span = F.greatest(micros("_t1") - micros("_t0"), F.lit(HOUR_US))
    last_i = points - 1
    e = e.withColumn("_h", micros("ts") - micros("_t0")).withColumn("_span", span)
    on_target = (F.col("_h") * last_i) % F.col("_span") == 0
    knots = e.where(F.lit(all_knots) | on_target).select(
        "zone_key", F.col("_h").cast("double").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("int").alias("i"), *VALUE_COLUMNS)
    targets = (first.withColumn("_span", span)
               .select("zone_key", "_span", F.explode(F.sequence(F.lit(0), F.lit(last_i))).alias("i"))
               .select("zone_key", (F.col("i") * F.col("_span") / F.lit(last_i)).alias("_t"),
                       F.lit(1).alias("_kind"), F.col("i").cast("int").alias("i"),
                       *[F.lit(None).cast("double").alias(c) for c in VALUE_COLUMNS]))
    u = knots.unionByName(targets)
    wp = Window.partitionBy("zone_key").orderBy(F.col("_t").asc(), F.col("_kind").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wn = Window.partitionBy("zone_key").orderBy(F.col("_t").desc(), F.col("_kind").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in VALUE_COLUMNS:
        knot = F.when((F.col("_kind") == 0) & F.col(c).isNotNull(), F.struct(F.col("_t").alias("t"),
                                                                             F.col(c).alias("v")))
        u = u.withColumn(f"_{c}_p", F.last(knot, ignorenulls=True).over(wp)) \
             .withColumn(f"_{c}_n", F.last(knot, ignorenulls=True).over(wn))
    u = u.where(F.col("_kind") == 1)
    t = F.col("_t")
    vals = [interpolate_linear(t, F.col(f"_{c}_p.t"), F.col(f"_{c}_p.v"), F.col(f"_{c}_n.t"),
                               F.col(f"_{c}_n.v")).alias(c) for c in VALUE_COLUMNS]
    ts = (F.lit(start).cast("timestamp_ntz")
          + F.make_dt_interval(F.lit(0), F.lit(0), F.col("i") * F.lit(step_minutes)))
    return u.select("zone_key", "i", ts.alias("ts"), *vals)


def event_extremes(event: DataFrame, zone_rows: DataFrame, month: int = PULSE_TARGET_MONTH) -> DataFrame:
    """Per zone event: raw values at the hottest, lowest-oxygen and most salinity-shifted rows,
    as deltas from the target month's zone means (temperature floored at 0, oxygen capped at 0)."""
    tie = [F.col(c) for c in _ORDER]
    hot = F.min(F.when(F.col("temp_z").isNotNull(), F.struct((-F.col("temp_z")).alias("k"), *tie,
                                                             F.col("temp_c").alias("v"))))
    low = F.min(F.when(F.col("oxygen_z").isNotNull(), F.struct(F.col("oxygen_z").alias("k"), *tie,
                                                               F.col("dissolved_oxygen").alias("v"))))
    sal = F.min(F.when(F.col("sal_z").isNotNull(), F.struct((-F.abs(F.col("sal_z"))).alias("k"), *tie,
                                                            F.col("salinity").alias("v"))))
    ext = event.groupBy("zone_key").agg(hot.alias("hot"), low.alias("low"), sal.alias("sal"))
    b = zone_rows.where(F.col("month") == month).select("zone_key", "temp_mean", "sal_mean", "oxygen_mean")
    ext = ext.join(broadcast_if_small(b), "zone_key", "left")
    return ext.select(
        "zone_key", F.col("hot.ts").alias("hot_ts"), F.col("low.ts").alias("low_ts"),
        F.col("sal.ts").alias("sal_ts"),
        F.greatest(F.col("hot.v") - F.col("temp_mean"), F.lit(0.0)).alias("temp_delta"),
        F.least(F.col("low.v") - F.col("oxygen_mean"), F.lit(0.0)).alias("oxygen_delta"),
        (F.col("sal.v") - F.col("sal_mean")).alias("sal_delta"))


def pulse_overlay(timeline: DataFrame, extremes: DataFrame) -> DataFrame:
    """Add ``w_i * delta * gain`` to each measure, w_i Gaussian around the series centre, then
    drop incomplete rows and round (measures 3 places, positions 5)."""
    n = timeline.groupBy("zone_key").agg(F.count(F.lit(1)).alias("_n"))
    df = timeline.join(n, "zone_key").join(extremes, "zone_key", "left")
    c = (F.col("_n") - 1) / 2.0
    sigma = F.greatest(F.col("_n") / 7.0, F.lit(2.0))
    w = F.exp(F.lit(-0.5) * F.pow((F.col("i") - c) / sigma, 2))
    df = df.withColumn("_w", w)
    deltas = {"temp_c": "temp_delta", "dissolved_oxygen": "oxygen_delta", "salinity": "sal_delta"}
    for col, d in deltas.items():
        df = df.withColumn(col, F.col(col) + F.col("_w") * F.col(d) * F.lit(PULSE_GAINS[col]))
    out = finalize_series(df, ["zone_key"])
    return out.select("zone_key", zone_display_name("zone_key").alias("zone"), "ts", *VALUE_COLUMNS)


def mark_worst(scored: DataFrame) -> DataFrame:
    """Adds ``is_worst``: the zone with the lowest score at each step ``i`` (a row per zone and step)."""
    worst = F.min_by("zone_key", F.struct(F.col("anomaly_score").isNull(), "anomaly_score", "zone_key")).over(
        Window.partitionBy("i"))
    return scored.withColumn("is_worst", F.col("zone_key") == worst)
