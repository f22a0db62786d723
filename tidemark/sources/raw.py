"""The survey's raw CSV exports (Latin-1, headed) -> the bottle and cast tables.

Columns are selected by header name (never by position) and converted with ``try_cast``, so a
malformed value becomes NULL instead of failing the scan; empty fields read as NULL. The header names below are the export's
own spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Export header -> (table column, type) for the bottle file.
BOTTLE_COLUMNS = {
    "Btl_Cnt": ("btl_cnt", "bigint"), "Cst_Cnt": ("cast_id", "bigint"), "Sta_ID": ("station_id", "string"),
    "Depthm": ("depth_m", "double"), "T_degC": ("t_degc", "double"), "Salnty": ("salnty", "double"),
    "O2ml_L": ("o2ml_l", "double"), "Oxy_µmol/Kg": ("oxy_umol_kg", "double"), "pH1": ("ph1", "double"),
    "pH2": ("ph2", "double"),
}
# Export header -> (table column, type) for the cast file.
CAST_COLUMNS = {
    "Cst_Cnt": ("cast_id", "bigint"), "Sta_ID": ("station_id", "string"), "Date": ("cast_date", "string"),
    "Time": ("cast_time", "string"), "Month": ("month", "int"), "Lat_Dec": ("lat_dec", "double"),
    "Lon_Dec": ("lon_dec", "double"),
}
ENCODING = "ISO-8859-1"


def _read(spark: SparkSession, path: str, columns: dict) -> DataFrame:
    raw = (spark.read.option("header", True).option("encoding", ENCODING).option("inferSchema", False)
           .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    missing = [h for h in columns if h not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    out = [F.col(f"`{h}`").try_cast(t).alias(name) for h, (name, t) in columns.items()]
    return raw.select(*out)


def read_bottle_csv(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, BOTTLE_COLUMNS)


def read_cast_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cast rows with ``line_no`` increasing in scan order; for one export file that is file order,
    which the first-line-wins rule for repeated cast ids relies on."""
    df = _read(spark, path, CAST_COLUMNS).withColumn("line_no", F.monotonically_increasing_id())
    return df.select("cast_id", "line_no", "station_id", "cast_date", "cast_time", "month", "lat_dec", "lon_dec")
