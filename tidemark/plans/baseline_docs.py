"""Stored baseline documents: parsing, normalising and the serving lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import baselines_io as bio
from tidemark.operators.baselines import STAT_COLUMNS, normalize_stats
from tidemark.plans import offline
from tidemark.sources.tables import Tables


def normalize_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global documents of either shape -> normalised month rows per file."""
    return bio.normalize_baselines(Tables(spark, data_dir).baseline_files)


def unparsable_baseline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that could not be parsed, with the reason (they contribute no rows)."""
    return bio.unparsable_files(Tables(spark, data_dir).baseline_files)


def load_zone_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return bio.load_zone_baselines(Tables(spark, data_dir).baseline_files)


def _one_file(rows: DataFrame, file_name: str | None) -> DataFrame:
    if file_name is not None:
        return rows.where(F.col("file_name") == file_name)
    first = rows.agg(F.min("file_name").alias("file_name"))  # one row
    return rows.join(F.broadcast(first), "file_name", "left_semi")


def baseline_lookup(spark: SparkSession, data_dir: str, zone_file: str | None = None,
                    global_file: str | None = None) -> DataFrame:
    """Dense serving lookup from one zone document and one global document (by default the
    first of each by file name)."""
    t = Tables(spark, data_dir)
    z = _one_file(bio.load_zone_baselines(t.baseline_files), zone_file)
    g = _one_file(bio.normalize_baselines(t.baseline_files), global_file)
    return bio.baseline_lookup(z.select("zone_key", "month", *STAT_COLUMNS),
                               g.select("month", *STAT_COLUMNS), t.sea_zones)


def serving_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup built from the baselines this build computed (normalised)."""
    t = Tables(spark, data_dir)
    z = normalize_stats(offline.zone_baselines(spark, data_dir).select("zone_key", "month", *STAT_COLUMNS))
    g = normalize_stats(offline.global_baselines(spark, data_dir).select("month", *STAT_COLUMNS))
    return bio.baseline_lookup(z, g, t.sea_zones)
