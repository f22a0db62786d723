"""Moored device telemetry: JSON lines -> typed readings with turbulence and spike flags.

Payloads are parsed against a declared schema with ``from_json``; lines that do not parse as a
JSON object with an integer ``ts`` are quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.sequencing import carry_previous, trailing_list

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("temp", T.DoubleType()), T.StructField("distance_mm", T.DoubleType()),
    T.StructField("accel_x", T.DoubleType()), T.StructField("accel_y", T.DoubleType()),
    T.StructField("accel_z", T.DoubleType()), T.StructField("turbulence", T.DoubleType()),
    T.StructField("ts", T.LongType()), T.StructField("_corrupt", T.StringType())])
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

# Microseconds since 1970 of the first and last instant that timestamps can show.
YEARS_1_TO_9999 = (-62_135_596_800_000_000, 253_402_300_799_999_999)
GRAVITY = 9.81
# Threshold rule: temperature far from its nominal value, or strong turbulence.
NOMINAL_TEMP = 14.2
TEMP_TOLERANCE = 3.6
TURBULENCE_LIMIT = 1.0
# A rise in turbulence above this since the device's previous reading is a spike.
SPIKE_RISE = 0.2

TELEMETRY_COLUMNS = ["line_id", "device_id", "event_time", "ts_ms", "temp", "distance_mm", "accel_x",
                     "accel_y", "accel_z", "reported_turbulence", "turbulence", "threshold_anomaly", "spike"]


def event_micros(boot_at, ts_ms) -> Column:
    """Microseconds of ``boot_at`` plus ``ts_ms`` milliseconds; NULL beyond the years 1 to 9999."""
    at = F.try_add(F.unix_micros(boot_at), F.try_multiply(ts_ms, F.lit(1000)))
    return F.when(at.between(*YEARS_1_TO_9999), at)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``j`` (parsed payload), ``valid`` and ``reason`` (NULL when valid).

    A payload is one JSON object and nothing else: as the only element of an array it must leave the
    array well-formed. A field of another type than declared reads as NULL and doesn't spoil the rest.
    """
    text = F.regexp_replace(F.col("payload"), r"(?U)^\s+|\s+$", "")
    j = F.from_json(text, PAYLOAD_SCHEMA, JSON_OPTIONS)
    df = lines.withColumn("_text", text).withColumn("j", j)
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<ts: string>>", JSON_OPTIONS)
    shaped = F.col("_text").startswith("{") & F.coalesce(F.size(alone) == 1, F.lit(False))
    reason = (F.when(F.col("_text").isNull() | (F.col("_text") == ""), F.lit("empty line"))
              .when(~shaped | F.col("j").isNull(), F.lit("not a JSON object"))
              .when(F.col("j.ts").isNull(), F.lit("missing or non-integer ts")))
    if "boot_at" in lines.columns:
        shown = F.col("boot_at").isNull() | event_micros(F.col("boot_at"), F.col("j.ts")).isNotNull()
        reason = reason.when(~shown, F.lit("ts out of range"))
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_text")


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select("line_id", "device_id", "received_at", "payload", "reason")


def turbulence(ax, ay, az) -> Column:
    """max(|a| - g, 0); NULL when any component is NULL."""
    mag = F.sqrt(ax * ax + ay * ay + az * az)
    return F.greatest(mag - F.lit(GRAVITY), F.lit(0.0))


def threshold_anomaly(temp, turb) -> Column:
    hot = F.coalesce(F.abs(temp - F.lit(NOMINAL_TEMP)) > F.lit(TEMP_TOLERANCE), F.lit(False))
    rough = F.coalesce(turb > F.lit(TURBULENCE_LIMIT), F.lit(False))
    return hot | rough


def typed_lines(parsed: DataFrame) -> DataFrame:
    """Valid lines as typed readings (no spike yet), with the boot and payload that tell resends apart."""
    ax, ay, az = F.col("j.accel_x"), F.col("j.accel_y"), F.col("j.accel_z")
    event_time = F.timestamp_micros(event_micros(F.col("boot_at"), F.col("j.ts")))
    turb = F.when(ax.isNull() | ay.isNull() | az.isNull(), F.lit(None).cast("double")).otherwise(
        turbulence(ax, ay, az))
    out = parsed.where(F.col("valid")).select(
        "line_id", "device_id", "boot_at", "payload", event_time.alias("event_time"), F.col("j.ts").alias("ts_ms"),
        F.col("j.temp").alias("temp"), F.col("j.distance_mm").alias("distance_mm"),
        ax.alias("accel_x"), ay.alias("accel_y"), az.alias("accel_z"),
        F.col("j.turbulence").alias("reported_turbulence"), turb.alias("turbulence"))
    return out.withColumn("threshold_anomaly", threshold_anomaly(F.col("temp"), F.col("turbulence")))


def without_resends(lines: DataFrame) -> DataFrame:
    """Lines of the same device, boot and payload collapsed to the smallest line_id."""
    keep = lines.groupBy("device_id", "boot_at", "payload").agg(F.min("line_id").alias("line_id"))
    return lines.join(keep, ["device_id", "boot_at", "payload", "line_id"], "left_semi")


def typed_readings(parsed: DataFrame) -> DataFrame:
    """Valid lines, each payload once, as typed readings (no spike yet)."""
    return without_resends(typed_lines(parsed))


def with_spikes(readings: DataFrame, bucket: str = "hour") -> DataFrame:
    """Spike: turbulence rose by more than 0.2 over the device's previous non-null turbulence
    (by event_time, line_id; 0 before the first). Carried across hour buckets per device."""
    p = carry_previous(readings, ["device_id"], ["event_time", "line_id"],
                       F.date_trunc(bucket, "event_time"), "turbulence", "_prev")
    spike = F.when(F.col("turbulence").isNull(), F.lit(False)).otherwise(
        (F.col("turbulence") - F.coalesce(F.col("_prev"), F.lit(0.0))) > F.lit(SPIKE_RISE))
    return p.withColumn("spike", spike).drop("_prev")


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed telemetry with flags, quarantined lines with reasons)."""
    parsed = parse_lines(lines)
    return with_spikes(typed_readings(parsed)).select(*TELEMETRY_COLUMNS), quarantine(parsed)


def trailing_buffer(telemetry: DataFrame, size: int = 10, bucket: str = "hour") -> DataFrame:
    """Each reading with its device's last ``size`` (temp, distance_mm, turbulence), oldest first."""
    v = F.struct(F.col("temp").alias("temp"), F.col("distance_mm").alias("distance_mm"),
                 F.col("turbulence").alias("turbulence"))
    out = trailing_list(telemetry.withColumn("_v", v), ["device_id"], ["event_time", "line_id"],
                        F.date_trunc(bucket, "event_time"), "_v", size, "buffer")
    return out.select("line_id", "device_id", "event_time", "buffer")


def device_fleet_report(lines: DataFrame) -> DataFrame:
    """Per device and boot: lines sent, broken and resent, the longest silence, and the flags raised.

    ``lines`` = ``invalid`` + ``resent`` + ``readings``.
    """
    parsed = parse_lines(lines)
    keys = ["device_id", "boot_at"]
    sent = parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("invalid"))
    r = carry_previous(with_spikes(typed_readings(parsed)), keys, ["event_time", "line_id"],
                       F.date_trunc("hour", "event_time"), "event_time", "_before")
    gap = F.unix_millis("event_time") - F.unix_millis("_before")
    kept = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"), F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"), F.max(gap).alias("longest_gap_ms"),
        F.count_if(F.col("threshold_anomaly")).alias("anomalies"), F.count_if(F.col("spike")).alias("spikes"))
    df = sent.join(kept, keys, "left").fillna(0, ["readings", "anomalies", "spikes"])
    return df.select(*keys, "lines", "invalid", (F.col("lines") - F.col("invalid") - F.col("readings")).alias("resent"),
                     "readings", "first_event", "last_event", "longest_gap_ms", "anomalies", "spikes")
