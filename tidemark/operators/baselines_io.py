"""Stored baseline documents -> normalised month rows, and the serving lookup table.

Documents come in three shapes: a global array of month rows, a global object keyed by month
number text, and a zone object mapping zone key -> list of month rows. Parsing uses a small
vectorised helper with standard JSON semantics (``NaN`` tokens allowed, every repeated key kept
in text order so that the last entry wins); everything after parsing is Spark expressions.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.numeric import nan_to_null
from tidemark.functions.scoring import BASELINE_DEFAULTS, STD_FLOOR
from tidemark.operators.baselines import STAT_COLUMNS, months

# Statistic fields read from a document row; oxygen also accepts the dissolved_oxygen_* spelling.
_FIELDS = ["temp_mean", "temp_std", "sal_mean", "sal_std", "oxygen_mean", "oxygen_std",
           "dissolved_oxygen_mean", "dissolved_oxygen_std", "ph_mean", "ph_std", "radius_deg_used"]
# Month used when a key has no row for the requested month and no zone applies.
FALLBACK_MONTH = 4

ENTRY = T.StructType([T.StructField("zone", T.StringType()), T.StructField("pos", T.IntegerType()),
                      T.StructField("month", T.IntegerType()),
                      *[T.StructField(f, T.DoubleType()) for f in _FIELDS],
                      T.StructField("source", T.StringType())])
PARSED = T.StructType([T.StructField("error", T.StringType()),
                       T.StructField("entries", T.ArrayType(ENTRY))])


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        f = float(v)
    except (TypeError, ValueError, OverflowError):  # no number, or one of more than 308 digits
        return None
    return None if math.isnan(f) else f


def _month(v):
    """The month number, or None for anything that isn't a whole number within 32 bits."""
    try:
        month = int(v)
    except (TypeError, ValueError, OverflowError):
        return None
    return month if abs(month) < 2**31 else None


def _entry(zone, pos, month, row):
    row = row if isinstance(row, dict) else {}
    out = {"zone": zone, "pos": pos, "month": _month(month)}
    for f in _FIELDS:
        out[f] = _num(row.get(f))
    src = row.get("source")
    out["source"] = src if isinstance(src, str) else None
    return out


def _pairs(pairs):
    return pairs  # keep every key in text order, repeated keys included


def parse_document(body: str, shape: str):
    """Parse one document into (error, entries); entries keep their text position."""
    try:
        doc = json.loads(body, object_pairs_hook=_pairs)
    except (ValueError, TypeError, RecursionError) as exc:
        return {"error": f"invalid JSON: {exc}", "entries": []}
    entries, pos = [], 0

    def as_dict(obj):
        return dict(obj) if isinstance(obj, list) and all(isinstance(p, tuple) for p in obj) else obj

    if shape == "global-array":
        if not isinstance(doc, list) or (doc and isinstance(doc[0], tuple)):
            return {"error": "expected a JSON array", "entries": []}
        for row in doc:
            row = as_dict(row)
            if isinstance(row, dict):
                entries.append(_entry(None, pos, row.get("month"), row))
                pos += 1
    elif shape == "global-object":
        if not (isinstance(doc, list) and all(isinstance(p, tuple) for p in doc)):
            return {"error": "expected a JSON object", "entries": []}
        for key, row in doc:
            entries.append(_entry(None, pos, key, as_dict(row)))
            pos += 1
    elif shape == "zone-object":
        if not (isinstance(doc, list) and all(isinstance(p, tuple) for p in doc)):
            return {"error": "expected a JSON object", "entries": []}
        for zone, rows in doc:
            for row in rows if isinstance(rows, list) and not (rows and isinstance(rows[0], tuple)) else []:
                row = as_dict(row)
                if isinstance(row, dict):
                    entries.append(_entry(zone, pos, row.get("month"), row))
                    pos += 1
    else:
        return {"error": f"unknown shape {shape!r}", "entries": []}
    return {"error": None, "entries": entries}


@F.pandas_udf(PARSED)
def _parse_udf(body: pd.Series, shape: pd.Series) -> pd.DataFrame:
    parsed = [parse_document(b, s) for b, s in zip(body, shape)]
    return pd.DataFrame({"error": [p["error"] for p in parsed],
                         "entries": [p["entries"] for p in parsed]})


def parse_baseline_files(files: DataFrame) -> DataFrame:
    """file_name, shape, error (NULL when parsed) and the parsed entries."""
    return files.select("file_name", "shape", _parse_udf("body", "shape").alias("p")) \
                .select("file_name", "shape", "p.error", "p.entries")


def unparsable_files(files: DataFrame) -> DataFrame:
    """Files whose body could not be parsed, with the reason."""
    return parse_baseline_files(files).where(F.col("error").isNotNull()).select("file_name", "shape", "error")


def _normalised_stats():
    cols = []
    alias = {"oxygen": "dissolved_oxygen"}
    for prefix, (mean_default, std_default) in BASELINE_DEFAULTS.items():
        mean = F.col(f"e.{prefix}_mean")
        std = F.col(f"e.{prefix}_std")
        if prefix in alias:
            mean = F.coalesce(mean, F.col(f"e.{alias[prefix]}_mean"))
            std = F.coalesce(std, F.col(f"e.{alias[prefix]}_std"))
        cols += [F.coalesce(mean, F.lit(mean_default)).alias(f"{prefix}_mean"),
                 F.greatest(F.coalesce(std, F.lit(std_default)), F.lit(STD_FLOOR)).alias(f"{prefix}_std")]
    return cols


def _last_per(entries: DataFrame, keys) -> DataFrame:
    return (entries.groupBy(*keys).agg(F.max_by(F.col("e"), F.col("e.pos")).alias("e")))


def normalize_baselines(files: DataFrame) -> DataFrame:
    """Global documents -> one normalised row per file and month (the last entry wins)."""
    p = parse_baseline_files(files.where(F.col("shape").isin("global-array", "global-object")))
    e = p.select("file_name", F.explode("entries").alias("e")).where(F.col("e.month").isNotNull())
    e = _last_per(e.withColumn("month", F.col("e.month")), ["file_name", "month"])
    return e.select("file_name", F.col("month").cast("int"), *_normalised_stats(),
                    nan_to_null(F.col("e.ph_mean")).alias("ph_mean"),
                    nan_to_null(F.col("e.ph_std")).alias("ph_std"))


def load_zone_baselines(files: DataFrame) -> DataFrame:
    """Zone documents -> one normalised row per file, zone (the map key) and month."""
    p = parse_baseline_files(files.where(F.col("shape") == "zone-object"))
    e = p.select("file_name", F.explode("entries").alias("e")).where(F.col("e.month").isNotNull())
    e = _last_per(e.withColumn("zone_key", F.col("e.zone")).withColumn("month", F.col("e.month")),
                  ["file_name", "zone_key", "month"])
    return e.select("file_name", "zone_key", F.col("month").cast("int"), *_normalised_stats(),
                    F.col("e.source").alias("source"), F.col("e.radius_deg_used").alias("radius_deg_used"))


def baseline_lookup(zone_rows: DataFrame, global_rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Dense (zone_key, month) -> baseline table with every serving fallback resolved.

    Keys are every sea zone, every zone with rows, and NULL (no zone). A zone with rows uses its
    month, else its lowest month; any other key uses the global month, else month 4, else the
    lowest global month. Bounded by (zones + 1) x 12 rows.
    """
    spark = zone_rows.sparkSession
    m = months(spark)
    stats = [F.struct(F.col("month").alias("used_month"), *[F.col(c) for c in STAT_COLUMNS])]
    zr = zone_rows.select("zone_key", "month", stats[0].alias("s"))
    gr = global_rows.select("month", stats[0].alias("s"))
    keys = (zones.select("zone_key").unionByName(zone_rows.select("zone_key")).distinct()
            .unionByName(spark.range(1).select(F.lit(None).cast("string").alias("zone_key"))))
    grid = keys.crossJoin(F.broadcast(m))  # bounded: keys x 12
    zlow = zr.groupBy("zone_key").agg(F.min_by("s", "month").alias("zlow"))
    g4 = gr.where(F.col("month") == FALLBACK_MONTH).select(F.col("s").alias("g4"))
    glow = gr.agg(F.min_by("s", "month").alias("glow"))
    df = (grid.join(zr.withColumnRenamed("s", "zs"), ["zone_key", "month"], "left")
          .join(zlow, "zone_key", "left")
          .join(gr.withColumnRenamed("s", "gs"), "month", "left")
          .crossJoin(F.broadcast(g4.unionByName(spark.range(1).select(F.lit(None).alias("g4")))
                                 .agg(F.max("g4").alias("g4"))))
          .crossJoin(F.broadcast(glow)))
    used_zone = F.col("zlow").isNotNull()
    s = F.when(used_zone, F.coalesce(F.col("zs"), F.col("zlow"))).otherwise(
        F.coalesce(F.col("gs"), F.col("g4"), F.col("glow")))
    df = df.withColumn("_s", s)
    return df.select("zone_key", "month", used_zone.alias("used_zone"),
                     F.col("_s.used_month").cast("int").alias("used_month"),
                     *[F.col("_s." + c).alias(c) for c in STAT_COLUMNS])
