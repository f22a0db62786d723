"""Past alert narratives: keyword classification and recurrence summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import URGENCY_LEVELS, spoken_text, threat_of, urgency_of
from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.sequencing import carry_previous, even_buckets


def alert_fields(alerts: DataFrame) -> DataFrame:
    """alert_id, zone_key, urgency and threat of every narrative (NULL counts as empty)."""
    return alerts.select("alert_id", "zone_key", urgency_of("narrative").alias("urgency"),
                         threat_of("narrative").alias("threat"))


def zone_alert_summary(alerts: DataFrame) -> DataFrame:
    """Alerts per (zone_key, UTC day, urgency, threat) and the distinct narrative texts among them."""
    f = alerts.select("zone_key", F.to_date("raised_at").alias("day"), "narrative",
                      urgency_of("narrative").alias("urgency"), threat_of("narrative").alias("threat"))
    return f.groupBy("zone_key", "day", "urgency", "threat").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count_distinct("narrative").alias("n_texts"))


def agency_alert_digest(alerts: DataFrame, agencies: DataFrame, default_agency: str) -> DataFrame:
    """Per agency, UTC day and zone: its alerts, their highest urgency and their threats.

    A zone without an entry in ``agencies`` reports to ``default_agency``; an entry without names gives a
    null agency, so that alerts nobody receives stay visible. Alerts are summed up per zone and day
    before they meet the agencies.
    """
    levels = F.array(*[F.lit(level) for level in URGENCY_LEVELS])
    daily = alerts.groupBy("zone_key", F.to_date("raised_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.element_at(levels, F.min(F.array_position(levels, urgency_of("narrative"))).cast("int")).alias("top_urgency"),
        F.sort_array(F.collect_set(threat_of("narrative"))).alias("threats"))
    names = agencies.groupBy("zone_key").agg(
        F.array_distinct(F.array_compact(F.flatten(F.collect_list("agencies")))).alias("_names"))
    df = daily.join(broadcast_if_small(names.withColumn("_listed", F.lit(True))), "zone_key", "left")
    names = F.when(F.col("_listed"), F.col("_names")).otherwise(F.array(F.lit(default_agency)))
    return df.select(F.explode_outer(names).alias("agency"), "day", "zone_key", "n_alerts", "top_urgency", "threats")


SPOKEN_COLUMNS = ["alert_id", "zone_key", "spoken"]


def changed_narratives(alerts: DataFrame) -> DataFrame:
    """Alerts whose narrative differs from the previous non-null narrative of the same zone
    (NULL zone as its own group), in (raised_at, alert_id) order, with the spoken text."""
    a = alerts.where(F.col("narrative").isNotNull())
    p = carry_previous(a, ["zone_key"], ["raised_at", "alert_id"], even_buckets(a, "raised_at"),
                       "narrative", "_prev", null_keys=True)
    keep = p.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("narrative")))
    return keep.drop("_prev").withColumn("spoken", spoken_text("narrative"))


def dedup_spoken(alerts: DataFrame) -> DataFrame:
    """The texts to speak: repeats of a zone's previous narrative are left out."""
    return changed_narratives(alerts).select(*SPOKEN_COLUMNS)
