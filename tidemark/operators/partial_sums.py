"""Baselines and zone history kept as sums that merge exactly, one set for each survey year.

Counts, sums and sums of squares are whole numbers or decimals, so adding the sums of two sets of
observations gives those of both together, in any order. A new year costs one pass over its own
observations; every statistic then comes from a few rows for each year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.baselines import GLOBAL_COLUMNS, ZONE_RADIUS_OFFSETS, months
from tidemark.operators.cleaning import oxygen_filter
from tidemark.operators.zones import box_members, nearest_zone

# Column, prefix of its statistics, and a typical value. Squares are taken of the distance from it, which
# keeps them small, so that variances lose no digits.
MEASURES = [("temp_c", "temp", 15), ("salinity", "sal", 33), ("dissolved_oxygen", "oxygen", 5), ("ph", "ph", 8)]
KEYS = ["year", "scope", "zone_key", "square", "month"]
SUMS = ["n_rows"] + [f"{prefix}_{part}" for _, prefix, _ in MEASURES for part in ("n", "sum", "squares")]


def _sums() -> list[Column]:
    found = [F.count(F.lit(1)).alias("n_rows")]
    for column, prefix, typical in MEASURES:
        distance = (F.col(column).cast("decimal(15,9)") - F.lit(typical)).cast("decimal(15,9)")
        found += [F.count(column).alias(f"{prefix}_n"), F.sum(distance).cast("decimal(38,9)").alias(f"{prefix}_sum"),
                  F.sum(distance * distance).cast("decimal(38,18)").alias(f"{prefix}_squares")]
    return found


def yearly_sums(obs: DataFrame, zones: DataFrame) -> DataFrame:
    """Sums of ``obs`` by year of ts: for each month column; for each zone's nearest observations; and for the
    complete observations in each of a zone's widening squares, by month of ts."""
    by_year = obs.withColumn("year", F.year("ts").cast("int"))
    squares = box_members(oxygen_filter(by_year).dropna(subset=["temp_c", "salinity"]).withColumn(
        "month", F.month("ts")), zones, offsets=ZONE_RADIUS_OFFSETS, zone_cols=("zone_key",))
    parts = [("all", by_year, F.lit(None).cast("string"), F.lit(None)), ("nearest", nearest_zone(by_year, zones), F.col("zone_key"), F.lit(None)),
             ("square", squares, F.col("zone_key"), F.col("offset_idx"))]
    found = [df.withColumns({"zone_key": zone, "square": square.cast("int"), "scope": F.lit(scope)}).groupBy(*KEYS).agg(*_sums())
             for scope, df, zone, square in parts]
    return found[0].unionByName(found[1]).unionByName(found[2]).withColumn("month", F.col("month").cast("int"))


def merged(sums: DataFrame, *keys: str) -> DataFrame:
    """The sums of all rows with the same ``keys``."""
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS])


def statistics() -> list[Column]:
    """Mean and sample standard deviation of each measure: NULL without values, or with one for the latter."""
    found = []
    for _, prefix, typical in MEASURES:
        n, total, squares = (F.col(f"{prefix}_{part}") for part in ("n", "sum", "squares"))
        mean = (total + n * F.lit(typical)).cast("double") / n
        spread = squares.cast("double") - total.cast("double") * total.cast("double") / n
        found += [F.when(n > 0, mean).alias(f"{prefix}_mean"),
                  F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (n - 1))).alias(f"{prefix}_std")]
    return found


def baseline_editions(sums: DataFrame) -> DataFrame:
    """The global baselines after each year that has observations: twelve unrounded rows for each."""
    own = merged(sums.where("scope = 'all' and month between 1 and 12"), "year", "month")
    years = sums.where("scope = 'all'").select("year").distinct()
    grid = years.crossJoin(F.broadcast(months(sums.sparkSession)))  # one row for each year and month: the result's rows
    upto = Window.partitionBy("month").orderBy("year")
    every = grid.join(own, ["year", "month"], "left").withColumn("n_new", F.coalesce("n_rows", F.lit(0))).withColumns(
        {c: F.coalesce(F.sum(c).over(upto), F.lit(0)) for c in SUMS})
    return every.select("year", "month", "n_new", F.col("n_rows").alias("n_total"), *statistics()).select(
        "year", "month", "n_new", "n_total", *GLOBAL_COLUMNS[1:])
