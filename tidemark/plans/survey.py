"""The survey's baselines and zone history, brought up to date with each year that arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import partial_sums as ps
from tidemark.operators.baselines import ZONE_RADIUS_OFFSETS
from tidemark.plans import offline
from tidemark.plans.sqltext import compose
from tidemark.session import new_run_dir
from tidemark.sources import logs
from tidemark.sources.tables import Tables

TABLE = "yearly_sums"


def add_years(spark: SparkSession, survey_dir: str, obs: DataFrame, zones: DataFrame) -> None:
    """Takes the observations of one or more whole years in; a year that arrives again replaces itself.

    Only ``obs`` is read. The new sums count once they are complete; if that fails, the state before stays.
    """
    known = logs.read_manifest(spark, survey_dir)
    number = 0 if known is None else known["epoch"] + 1
    logs.write_epoch(ps.yearly_sums(obs, zones).coalesce(1), f"{survey_dir}/{TABLE}", number)
    logs.commit(spark, survey_dir, number, {TABLE: {}})


def current_sums(spark: SparkSession, survey_dir: str) -> DataFrame:
    """The newest sums of every year."""
    sums = logs.read_log(spark, f"{survey_dir}/{TABLE}")
    newest = sums.groupBy("year").agg(F.max("epoch").alias("epoch"))
    return sums.join(F.broadcast(newest), ["year", "epoch"]).select(*ps.KEYS, *ps.SUMS)  # a row for each year


def zone_month_statistics(sums: DataFrame) -> DataFrame:
    """Statistics of each zone and month from its smallest square with data, and which square that is."""
    by_square = ps.merged(sums.where("scope = 'square'"), "zone_key", "month", "square")
    best = by_square.groupBy("zone_key", "month").agg(F.min("square").alias("square"))
    offset = F.element_at(F.array(*[F.lit(o) for o in ZONE_RADIUS_OFFSETS]), F.col("square") + 1)
    return by_square.join(best, ["zone_key", "month", "square"]).select(
        "zone_key", "month", offset.alias("widened_by"), "n_rows", *ps.statistics()[:6])


def zone_year_statistics(sums: DataFrame) -> DataFrame:
    """Statistics of the observations nearest to each zone, by year and month."""
    return ps.merged(sums.where("scope = 'nearest'"), "zone_key", "year", "month").select(
        "zone_key", "year", "month", "n_rows", *ps.statistics()[:6])


def survey_year_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edition of the global baselines: what they were after each survey year."""
    survey_dir = new_run_dir(spark, "survey")
    add_years(spark, survey_dir, offline.observations(spark, data_dir), Tables(spark, data_dir).sea_zones)
    return ps.baseline_editions(current_sums(spark, survey_dir))


SURVEY_YEAR_UPDATE_SQL = compose(offline.OBSERVATIONS_SQL, select="""
SELECT CAST(y.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month,
       count(*) FILTER (WHERE year(o.ts) = y.year) AS n_new, count(o.btl_cnt) AS n_total,
       avg(temp_c) AS temp_mean, stddev_samp(temp_c) AS temp_std, avg(salinity) AS sal_mean, stddev_samp(salinity) AS sal_std,
       avg(dissolved_oxygen) AS oxygen_mean, stddev_samp(dissolved_oxygen) AS oxygen_std,
       avg(ph) AS ph_mean, stddev_samp(ph) AS ph_std
FROM (SELECT DISTINCT year(ts) AS year FROM obs) y CROSS JOIN (SELECT range AS month FROM range(1, 13)) m
LEFT JOIN obs o ON o.month = m.month AND year(o.ts) <= y.year GROUP BY ALL""")
