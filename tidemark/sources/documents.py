"""Baseline and series documents: JSON and headed CSV writers and readers.

Documents that hold a bounded number of rows (12 months, zones x 12 months, zones x 36 steps) are
assembled as one JSON text by an aggregation and written as a single text file; fact-sized
outputs are written as partitioned files instead.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERIES_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampNTZType()), T.StructField("temp_c", T.DoubleType()),
    T.StructField("salinity", T.DoubleType()), T.StructField("dissolved_oxygen", T.DoubleType()),
    T.StructField("station_lat", T.DoubleType()), T.StructField("station_lon", T.DoubleType())])

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def write_json_array(rows: DataFrame, path: str, order_by=None) -> None:
    """Write a bounded table as one JSON array document (NULLs kept as ``null``)."""
    order_by = order_by or rows.columns[:1]
    doc = rows.agg(F.to_json(F.transform(
        F.array_sort(F.collect_list(F.struct(F.struct(*order_by).alias("_k"),
                                             F.struct(*rows.columns).alias("_v")))),
        lambda e: e["_v"]), {"ignoreNullFields": "false"}).alias("value"))
    doc.coalesce(1).write.mode("error").text(path)


def write_keyed_document(rows: DataFrame, key: str, path: str, order_by) -> None:
    """Write ``{key value: [rows...]}`` as one JSON document, rows sorted by ``order_by``."""
    value_cols = [c for c in rows.columns]
    per_key = rows.groupBy(key).agg(F.transform(
        F.array_sort(F.collect_list(F.struct(F.struct(*order_by).alias("_k"),
                                             F.struct(*value_cols).alias("_v")))),
        lambda e: e["_v"]).alias("rows"))
    doc = per_key.agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct(F.col(key), F.col("rows"))))), {"ignoreNullFields": "false"}).alias("value"))
    doc.coalesce(1).write.mode("error").text(path)


def _number_text(c: str) -> Column:
    """Shortest decimal text of a value with at most five places, with a digit after the point."""
    return F.regexp_replace(F.col(c).cast("decimal(30,5)").cast("string"), r"(\.\d+?)0+$", "$1")


@F.pandas_udf(T.StringType())
def _string_text(values: pd.Series) -> pd.Series:
    return values.map(json.dumps)


def zone_series_lines(rows: DataFrame) -> DataFrame:
    """The lines of the document that maps each zone key to its replay rows (``line_no``, ``text``).

    ``rows`` holds a few dozen steps per zone with the zone's ``zone_order``, so one task may number them.
    """
    fields = [(c, _number_text(c)) for c in ("temp_c", "salinity", "dissolved_oxygen", "station_lat", "station_lon")]
    fields += [("timestamp", F.concat(F.lit('"'), F.date_format("ts", ISO_SECONDS), F.lit('"'))),
               ("zone", _string_text("zone"))]
    order = Window.orderBy("zone_order", "ts")
    before, after = F.lag("zone_key").over(order), F.lead("zone_key").over(order)
    r = rows.withColumns({"_key": _string_text("zone_key"), "_before": before, "_after": after})
    ends_zone = F.col("_after").isNull() | (F.col("_after") != F.col("zone_key"))
    starts_zone = F.col("_before").isNull() | (F.col("_before") != F.col("zone_key"))

    def only(condition, text):
        return F.when(condition, text)

    lines = [only(F.col("_before").isNull(), F.lit("{")),
             only(starts_zone, F.concat(F.lit("  "), F.col("_key"), F.lit(": ["))), F.lit("    {")]
    for i, (name, text) in enumerate(fields):
        lines.append(F.concat(F.lit(f'      "{name}": '), text, F.lit("," if i < len(fields) - 1 else "")))
    lines += [F.when(ends_zone, F.lit("    }")).otherwise(F.lit("    },")),
              only(ends_zone, F.when(F.col("_after").isNull(), F.lit("  ]")).otherwise(F.lit("  ],"))),
              only(F.col("_after").isNull(), F.lit("}"))]
    e = r.select("zone_order", "ts", F.posexplode(F.array_compact(F.array(*lines))).alias("_pos", "text"))
    return e.select(F.row_number().over(Window.orderBy("zone_order", "ts", "_pos")).alias("line_no"), "text")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a document's lines, in order, as a single text file."""
    lines.repartition(1).sortWithinPartitions("line_no").select("text").write.mode("error").text(path)


def write_series_csv(series: DataFrame, path: str) -> None:
    """Headed CSV with ISO-second times, one file per partition."""
    (series.select(F.date_format("ts", ISO_SECONDS).alias("ts"),
                   *[c for c in series.columns if c != "ts"])
     .write.mode("error").option("header", True).csv(path))


def read_series_csv(spark: SparkSession, path: str, schema: T.StructType = SERIES_SCHEMA) -> DataFrame:
    """Read a headed series CSV back with declared types (ISO-second times)."""
    return (spark.read.schema(schema).option("header", True)
            .option("timestampNTZFormat", ISO_SECONDS).csv(path))


def read_keyed_document(spark: SparkSession, path: str, row_schema: T.StructType, key: str = "zone_key") -> DataFrame:
    """Read a ``{key: [rows...]}`` document back into rows; the map key becomes ``key`` and keys
    with an empty list give no rows."""
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.explode(F.from_json("value", T.MapType(T.StringType(), T.ArrayType(row_schema))))
                         .alias(key, "rows"))
    return parsed.select(key, F.inline("rows")) if row_schema.fieldNames() else parsed
