"""Reports over scored data: zone risk, generation prompts and the offline row funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scoring import zone_display_name

# Zone risk weights: health loses per unit of heat, oxygen stress, salinity departure and
# model severity; urchin pressure gains with heat and severity and loses with oxygen stress.
HEALTH_WEIGHTS = {"heat": 18.0, "oxygen": 11.0, "salinity": 4.0, "severity": 22.0}
PRESSURE_WEIGHTS = {"heat": 12.0, "severity": 18.0, "oxygen": -8.0}
# Severity of each label on a 0..1 scale (the model-severity input).
LABEL_SEVERITY = {"NORMAL": 0.0, "WATCH": 1.0 / 3.0, "ALERT": 2.0 / 3.0, "CRITICAL": 1.0}


def risk_inputs(scored: DataFrame) -> DataFrame:
    """Per reading: heat = max(temp_z, 0), oxygen = max(-oxygen_z, 0), salinity = |sal_z| and the
    label's severity. These four inputs are this library's choice; callers may supply their own."""
    sev = F.lit(None).cast("double")
    for label, v in LABEL_SEVERITY.items():
        sev = F.when(F.col("anomaly_label") == label, F.lit(v)).otherwise(sev)
    return scored.select("zone_key", F.greatest(F.col("temp_z"), F.lit(0.0)).alias("heat"),
                         F.greatest(-F.col("oxygen_z"), F.lit(0.0)).alias("oxygen"),
                         F.abs(F.col("sal_z")).alias("salinity"), sev.alias("severity"))


def zone_risk(inputs: DataFrame, base_health: float = 100.0, base_pressure: float = 0.0) -> DataFrame:
    """Per zone: mean inputs, kelp health and urchin pressure as weighted sums."""
    m = inputs.where(F.col("zone_key").isNotNull()).groupBy("zone_key").agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(c).alias(c) for c in ["heat", "oxygen", "salinity", "severity"]])
    health = F.lit(base_health)
    for k, w in HEALTH_WEIGHTS.items():
        health = health - F.lit(w) * F.col(k)
    pressure = F.lit(base_pressure)
    for k, w in PRESSURE_WEIGHTS.items():
        pressure = pressure + F.lit(w) * F.col(k)
    return m.select("zone_key", "readings", "heat", "oxygen", "salinity", "severity",
                    health.alias("health"), pressure.alias("pressure"))


def alert_prompts(alerts: DataFrame) -> DataFrame:
    """The evidence and the request for each anomalous reading's alert text.

    ``alerts`` are scored anomalous readings with their month's baseline (``b_*`` columns). The sigma
    texts have one decimal and always a sign.
    """
    sigma = {c: F.format_string("%+.1f", F.col(f"{z}_z")) for c, z in
             (("temp_sigma", "temp"), ("sal_sigma", "sal"), ("oxygen_sigma", "oxygen"))}
    df = alerts.select("*", *[text.alias(name) for name, text in sigma.items()])
    zone = F.coalesce(F.concat(F.lit(" in the "), zone_display_name("zone_key"), F.lit(" zone")), F.lit(""))
    place = F.coalesce(F.concat(F.lit(" at latitude "), F.col("station_lat").cast("string"), F.lit(", longitude "),
                                F.col("station_lon").cast("string")), F.lit(""))

    def listed(temp, salinity, oxygen):
        return [F.lit("temperature "), F.col(temp).cast("string"), F.lit(", salinity "),
                F.col(salinity).cast("string"), F.lit(", oxygen "), F.col(oxygen).cast("string"), F.lit(". ")]

    prompt = F.concat(
        F.lit("A buoy"), zone, place, F.lit(" reports an anomaly. Values (C, PSU, mL/L): "),
        *listed("temp_c", "salinity", "dissolved_oxygen"), F.lit("Sigmas from the seasonal mean: "),
        *listed("temp_sigma", "sal_sigma", "oxygen_sigma"), F.lit("Means of the month: "),
        *listed("b_temp_mean", "b_sal_mean", "b_oxygen_mean"),
        F.lit("Write an alert of three lines, labelled Threat, Urgency (LOW, MEDIUM, HIGH or CRITICAL) and Action."))
    return df.select("reading_id", "zone_key", F.col("b_temp_mean").alias("temp_mean"),
                     F.col("b_sal_mean").alias("sal_mean"), F.col("b_oxygen_mean").alias("oxygen_mean"),
                     *sigma, prompt.alias("prompt"))


def dispatch_prompts(report: DataFrame) -> DataFrame:
    text = F.format_string(
        "Summarise for field teams: %s. Reading at %s with score %.4f; z-scores temperature %+.1f, "
        "salinity %+.1f, oxygen %+.1f. Notify: %s.",
        F.col("title"), F.date_format("ts", "yyyy-MM-dd HH:mm"), F.col("anomaly_score"),
        F.col("z_scores.temp"), F.col("z_scores.salinity"), F.col("z_scores.oxygen"),
        F.array_join(F.col("agencies"), ", "))
    return report.select(F.lit("dispatch").alias("kind"), F.col("zone_key").alias("key"), text.alias("prompt"))


def insight_prompts(buffers: DataFrame) -> DataFrame:
    """One prompt per device from its latest trailing buffer of (temp, distance, turbulence)."""
    latest = buffers.groupBy("device_id").agg(F.max_by("buffer", F.struct("event_time", "line_id")).alias("b"))
    text = F.concat(F.lit("Give a one-sentence oceanographic insight from these consecutive readings "
                          "(temperature C, distance mm, turbulence m/s2): "), F.to_json(F.col("b")))
    return latest.select(F.lit("insight").alias("kind"), F.col("device_id").alias("key"), text.alias("prompt"))


def scorer_agreement(scored: DataFrame, scorer) -> DataFrame:
    """Per zone and rule label, how many readings get each label from another ``scorer``."""
    rows = scored.where(F.col("anomaly_score").isNotNull()).withColumn("rule_label", F.col("anomaly_label"))
    label = F.col("anomaly_label")
    return scorer(rows).groupBy("zone_key", "rule_label").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count_if(label == name).alias("forest_" + name.lower()) for name in reversed(LABEL_SEVERITY)])
