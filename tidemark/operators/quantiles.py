"""Exact quantiles of many groups in constant memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import broadcast_if_small
from tidemark.session import cut_lineage

BUCKETS = 4096


def exact_quantiles(values: DataFrame, key: str, value: str, share: float, name: str) -> DataFrame:
    """(key, name): the ``share`` quantile of each group, interpolated between the two values next to it.

    A round counts the values of each group in BUCKETS equal steps of its range and keeps the bucket that
    holds the wanted rank, until a range is a single value. Rounds are few, and memory depends on the number
    of groups only, not on their values. ``values`` is read once a round, so pass a stored table. Null
    values don't count; NaN and infinite ones aren't allowed.
    """
    values = values.select(F.col(key).alias("_key"), F.col(value).alias("_x")).where(F.col("_x").isNotNull())
    every = values.groupBy("_key").agg(F.count("_x").alias("_n"), F.min("_x").alias("_low"), F.max("_x").alias("_high"))
    place = F.lit(float(share)) * (F.col("_n") - 1)
    ranges = cut_lineage(every.select("_key", "_low", "_high", place.alias("_place"), F.lit(0).cast("long").alias("_below")))
    while not (wide := ranges.where("_low < _high")).isEmpty():
        step = F.floor((F.col("_x") - F.col("_low")) / (F.col("_high") - F.col("_low")) * BUCKETS)
        counts = values.join(broadcast_if_small(wide), "_key").where("_x between _low and _high").groupBy(
            "_key", "_place", "_below", F.least(step, F.lit(BUCKETS - 1)).alias("_bucket")).agg(
            F.count("_x").alias("_n"), F.min("_x").alias("_low"), F.max("_x").alias("_high"))
        upto = F.sum("_n").over(Window.partitionBy("_key").orderBy("_bucket"))
        held = counts.withColumn("_before", F.col("_below") + upto - F.col("_n")).where(
            "_before <= floor(_place) and _before + _n > floor(_place)")
        ranges = cut_lineage(ranges.where("_low = _high").unionByName(
            held.select("_key", "_low", "_high", "_place", F.col("_before").alias("_below"))))
    # The value at the rank is known; the next one is the same or the smallest above it.
    found = ranges.select("_key", "_place", F.col("_low").alias("_at"))
    last = values.join(broadcast_if_small(found), "_key").groupBy("_key", "_place", "_at").agg(
        F.count_if(F.col("_x") <= F.col("_at")).alias("_upto"), F.min(F.when(F.col("_x") > F.col("_at"), F.col("_x"))).alias("_next"))
    low, high = F.floor("_place"), F.ceil("_place")
    following = F.when(F.col("_upto") > high, F.col("_at")).otherwise(F.col("_next"))
    between = (high - F.col("_place")) * F.col("_at") + (F.col("_place") - low) * following
    return last.select(F.col("_key").alias(key), F.when((low == high) | (following == F.col("_at")), F.col("_at"))
                       .otherwise(between).alias(name))
