"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (rather than inferring one) keeps types stable across files and
lets Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import prepare

D = T.DoubleType()
L = T.LongType()
S = T.StringType()
I = T.IntegerType()
TS = T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bottle_samples": _schema(("btl_cnt", L), ("cast_id", L), ("station_id", S), ("depth_m", D),
                              ("t_degc", D), ("salnty", D), ("o2ml_l", D), ("oxy_umol_kg", D),
                              ("ph1", D), ("ph2", D)),
    "cast_headers": _schema(("cast_id", L), ("line_no", L), ("station_id", S), ("cast_date", S),
                            ("cast_time", S), ("month", I), ("lat_dec", D), ("lon_dec", D)),
    "sensor_readings": _schema(("reading_id", L), ("buoy_id", S), ("zone_key", S), ("ts", TS),
                               ("arrived_at", TS), ("temp_c", D), ("salinity", D),
                               ("dissolved_oxygen", D), ("station_lat", D), ("station_lon", D)),
    "device_lines": _schema(("line_id", L), ("device_id", S), ("boot_at", TS), ("received_at", TS),
                            ("payload", S)),
    "float_profiles": _schema(("profile_id", L), ("platform_code", S), ("cycle_number", I),
                              ("juld", TS), ("latitude", D), ("longitude", D),
                              ("pres", T.ArrayType(D)), ("temp", T.ArrayType(D)),
                              ("psal", T.ArrayType(D))),
    "alert_texts": _schema(("alert_id", L), ("zone_key", S), ("raised_at", TS), ("narrative", S)),
    "sea_zones": _schema(("zone_order", I), ("zone_key", S), ("label", S), ("box_lat", D),
                         ("box_lon", D), ("radius_deg", D), ("near_lat", D), ("near_lon", D)),
    "zone_agencies": _schema(("zone_key", S), ("agencies", T.ArrayType(S))),
    "baseline_files": _schema(("file_name", S), ("shape", S), ("body", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables that grow with the data; their scans are spread over all cores when the files are few.
FACT_TABLES = {"bottle_samples", "cast_headers", "sensor_readings", "device_lines", "float_profiles",
               "alert_texts"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    Large inputs come as many file splits and are left untouched (no extra shuffle); a table stored
    as one small file would otherwise run every downstream narrow step in a single task.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    prepare(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if name in FACT_TABLES else df


class Tables:
    """Lazy accessors for the input tables in one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
