"""Live buoy readings: de-duplication, baseline lookup, rule scoring and alert records.

Readings are the largest live table. They are shuffled once, by ``reading_id``, to drop
redeliveries; every baseline they meet afterwards is a bounded dimension (12 or zones x 12 rows)
joined by broadcast, so scoring itself never moves readings between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import nan_to_null
from tidemark.functions.scoring import (is_anomaly, rule_score, serving_z, severity_label,
                                        zone_display_name)
from tidemark.functions.text import alert_narrative, threat_of, urgency_of
from tidemark.operators.baselines import STAT_COLUMNS, normalize_stats
from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.sequencing import carry_previous, even_buckets

MEASURE_COLUMNS = ["temp_c", "salinity", "dissolved_oxygen", "station_lat", "station_lon"]
SCORED_COLUMNS = ["reading_id", "zone_key", "zone", "ts", *MEASURE_COLUMNS, "temp_z", "sal_z",
                  "oxygen_z", "anomaly_score", "anomaly_label", "is_anomaly"]


def first_arrivals(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id`` with its earliest ``arrived_at``; NaN measures become NULL.

    The earliest delivery counts as a whole row, since a later one may carry other values; the
    aggregation is partial (map-side) before the shuffle.
    """
    return _deliveries(readings)


def _deliveries(readings: DataFrame, *extra: Column) -> DataFrame:
    others = ["buoy_id", "zone_key", "ts", *MEASURE_COLUMNS]
    first = readings.groupBy("reading_id").agg(F.min(F.struct("arrived_at", *others)).alias("r"), *extra)
    first = first if not extra else first.where("_first_batch = _last_batch")
    return first.select("reading_id", "r.buoy_id", "r.zone_key", "r.ts", "r.arrived_at",
                        *[nan_to_null(F.col("r." + c)).alias(c) for c in MEASURE_COLUMNS])


def new_arrivals(readings: DataFrame) -> DataFrame:
    """As ``first_arrivals`` for a stream: readings none of which arrived in an earlier micro-batch.

    The state store is a keyed index of all readings so far. A batch looks up its own readings only, so
    its cost doesn't depend on the length of the log, and a redelivery of any age is recognised. All rows
    of a batch carry the batch's time, which a replay repeats.
    """
    return _deliveries(readings.withColumn("_batch", F.current_timestamp()), F.min("_batch").alias("_first_batch"),
                       F.max("_batch").alias("_last_batch"))


def _apply_baseline(df: DataFrame) -> DataFrame:
    return (df.withColumn("temp_z", serving_z("temp_c", "b_temp_mean", "b_temp_std"))
              .withColumn("sal_z", serving_z("salinity", "b_sal_mean", "b_sal_std"))
              .withColumn("oxygen_z", serving_z("dissolved_oxygen", "b_oxygen_mean", "b_oxygen_std"))
              .withColumn("anomaly_score", rule_score("temp_z", "sal_z", "oxygen_z"))
              .withColumn("anomaly_label", severity_label("anomaly_score"))
              .withColumn("is_anomaly", is_anomaly("anomaly_score")))


def _prefixed(b: DataFrame, keys) -> DataFrame:
    return b.select(*keys, *[F.col(c).alias("b_" + c) for c in STAT_COLUMNS])


def score_global(readings: DataFrame, global_rows: DataFrame) -> DataFrame:
    """Rule-score readings against the normalised global baseline of their month (UTC)."""
    g = _prefixed(normalize_stats(global_rows.select("month", *STAT_COLUMNS)), ["month"])
    df = readings.withColumn("month", F.month("ts")).join(F.broadcast(g), "month", "left")
    df = _apply_baseline(df).withColumn("zone", zone_display_name("zone_key"))
    return df.select(*SCORED_COLUMNS, *[c for c in ("arrived_at",) if c in readings.columns])


def serving_baselines(zone_rows: DataFrame, global_rows: DataFrame):
    """Normalised (zone, month) and (month) tables used by serving, in prefixed form."""
    z = _prefixed(normalize_stats(zone_rows.select("zone_key", "month", *STAT_COLUMNS)),
                  ["zone_key", "month"])
    g = _prefixed(normalize_stats(global_rows.select("month", *STAT_COLUMNS)), ["month"])
    return z, g


def with_month_baseline(readings: DataFrame, zone_rows: DataFrame, global_rows: DataFrame) -> DataFrame:
    """Adds the normalised baseline row in force for each reading, as ``b_*`` columns.

    That is its zone's row of the month (exact, case-sensitive key), else the global one;
    ``baseline_source`` says which ('zone' or 'global'). Both tables are bounded and broadcast.
    """
    z, g = serving_baselines(zone_rows, global_rows)
    zs = [F.col(c).alias("z_" + c) for c in z.columns if c.startswith("b_")]
    z = z.select("zone_key", "month", *zs, F.lit(True).alias("_has_zone"))
    df = (readings.withColumn("month", F.month("ts"))
          .join(broadcast_if_small(z), ["zone_key", "month"], "left")
          .join(F.broadcast(g), "month", "left"))
    use_zone = F.col("_has_zone").isNotNull()
    for c in STAT_COLUMNS:
        df = df.withColumn("b_" + c, F.when(use_zone, F.col("z_b_" + c)).otherwise(F.col("b_" + c)))
    return df.withColumn("baseline_source", F.when(use_zone, "zone").otherwise("global")).drop(
        "_has_zone", *["z_b_" + c for c in STAT_COLUMNS])


def score_by_zone(readings: DataFrame, zone_rows: DataFrame, global_rows: DataFrame, scorer=None) -> DataFrame:
    """Score readings against their zone's month, else the global month (see ``with_month_baseline``).

    ``scorer`` takes the rule-scored rows and returns them with its own ``anomaly_score``,
    ``anomaly_label`` and ``is_anomaly``; further columns that it adds are kept.
    """
    df = _apply_baseline(with_month_baseline(readings, zone_rows, global_rows)).withColumn(
        "zone", zone_display_name("zone_key"))
    df = df.select(*SCORED_COLUMNS, "baseline_source", *[c for c in ("arrived_at",) if c in readings.columns])
    return df if scorer is None else scorer(df)


def alert_records(scored: DataFrame, narrative: Column | None = None) -> DataFrame:
    """One alert per anomalous scored reading (no cooldown): narrative, and its urgency and threat.

    ``narrative`` is the caller's own text, over the scored columns; where it is null or not given,
    the template is used.
    """
    a = scored.where(F.col("is_anomaly"))
    template = alert_narrative(F.col("zone_key"), F.col("zone"))
    a = a.withColumn("narrative", template if narrative is None else F.coalesce(narrative, template))
    return a.select("reading_id", F.lit(True).alias("active"), "ts",
                    F.struct(F.col("station_lat").alias("lat"), F.col("station_lon").alias("lon"))
                    .alias("location"),
                    "narrative", urgency_of("narrative").alias("urgency"),
                    threat_of("narrative").alias("threat"), "zone", "zone_key",
                    *[c for c in ("arrived_at", "anomaly_score", "station_lat", "station_lon")
                      if c in scored.columns])


def ten_minute_tick(ts) -> "F.Column":
    """Start of the 10-minute window holding ``ts`` (UTC)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(600_000_000)) * F.lit(600))


def worst_zone_per_tick(scored: DataFrame) -> DataFrame:
    """Per 10-minute tick, the zone state with the lowest score (ties: zone_key, reading_id)."""
    s = scored.where(F.col("zone_key").isNotNull() & F.col("anomaly_score").isNotNull())
    s = s.withColumn("tick", ten_minute_tick("ts"))
    best = F.min(F.struct("anomaly_score", "zone_key", "reading_id", "anomaly_label", "is_anomaly"))
    return s.groupBy("tick").agg(best.alias("w"), F.count_distinct("zone_key").alias("zones_in_tick")) \
        .select("tick", "w.zone_key", "w.reading_id", "w.anomaly_score", "w.anomaly_label",
                "w.is_anomaly", "zones_in_tick")


def latest_zone_states(scored: DataFrame, zones: DataFrame) -> DataFrame:
    """Per sea zone, the scored row with a score that arrived last (arrived_at, then reading_id)."""
    s = scored.where(F.col("anomaly_score").isNotNull()).join(
        broadcast_if_small(zones.select("zone_key")), "zone_key", "left_semi")
    cols = [c for c in s.columns if c != "zone_key"]
    latest = s.groupBy("zone_key").agg(
        F.max_by(F.struct(*cols), F.struct("arrived_at", "reading_id")).alias("s"))
    return latest.select("zone_key", "s.*")


def worst_current_zone(scored: DataFrame, zones: DataFrame) -> DataFrame:
    """Zero or one row: the lowest-scoring latest zone state that has a temperature."""
    latest = latest_zone_states(scored, zones).where(F.col("temp_c").isNotNull())
    return latest.orderBy(F.col("anomaly_score").asc(), F.col("zone_key").asc()).limit(1)


def anomaly_episodes(scored: DataFrame) -> DataFrame:
    """Each zone's unbroken runs of anomalous readings in time order, with start, end and peak.

    A run is identified by the last normal reading before it, which is carried over time buckets, so
    a zone with many readings is never sorted in one task. The null zone is a series of its own.
    """
    s = scored.where(F.col("anomaly_score").isNotNull())
    s = s.withColumn("_normal", F.when(~F.col("is_anomaly"), F.col("reading_id")))
    s = carry_previous(s, ["zone_key"], ["ts", "reading_id"], even_buckets(s, "ts"), "_normal", "_since",
                       null_keys=True)
    at = F.struct("ts", "reading_id")
    runs = s.where(F.col("is_anomaly")).groupBy("zone_key", "_since").agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("readings"),
        F.min(F.struct("anomaly_score", "ts", "reading_id", "anomaly_label")).alias("_peak"))
    newest = s.groupBy(F.col("zone_key").alias("_zone")).agg(F.max(at).alias("_newest"))
    runs = runs.join(broadcast_if_small(newest), F.col("zone_key").eqNullSafe(F.col("_zone")))
    return runs.select(
        F.col("_first.reading_id").alias("first_reading_id"), "zone_key", F.col("_first.ts").alias("start_ts"),
        F.col("_last.ts").alias("end_ts"), "readings", F.col("_peak.reading_id").alias("peak_reading_id"),
        F.col("_peak.anomaly_score").alias("min_score"), F.col("_peak.anomaly_label").alias("peak_label"),
        (F.col("_last") == F.col("_newest")).alias("ongoing"))
