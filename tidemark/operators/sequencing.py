"""Order-dependent helpers that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key into one task. Here each
key's rows are split into ordered buckets (for example days of ``t``): the window runs per
(key, bucket), and a small per-bucket summary carries counts or boundary values across buckets
through a second window over the summaries only (one row per bucket). With no key at all, only
the summary window is unpartitioned, and it is bounded by the number of buckets.

The bucket column must be monotone in the ordering (``bucket(t1) <= bucket(t2)`` when
``t1 <= t2``), which holds for time truncations of the first order column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNB = Window.unboundedPreceding
CUR = Window.currentRow


# Rows that one task sorts at most, unless more of them share a single instant.
BUCKET_ROWS = 1_000_000


def even_buckets(df: DataFrame, time: str, rows: int = BUCKET_ROWS) -> Column:
    """A bucket column over ``time`` with about ``rows`` rows of ``df`` in each bucket.

    Its bounds are quantiles of the data, so buckets keep their size as the data grow denser.
    """
    t = F.unix_micros(F.col(time).cast("timestamp"))
    n = df.count()
    if n <= rows:
        return F.lit(0)
    parts = -(-n // rows)
    bounds = df.agg(F.percentile_approx(t, [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    bounds = sorted(set(bounds))

    def passed(first: int, last: int) -> Column:
        """How many bounds ``t`` has reached, if they are ``first`` to ``last``: a binary search."""
        if first == last:
            return F.lit(first)
        middle = (first + last) // 2
        return F.when(t >= bounds[middle], passed(middle + 1, last)).otherwise(passed(first, middle))

    return passed(0, len(bounds))


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], null_keys: bool = False) -> DataFrame:
    """Left equi-join on ``keys``. A plain equi-join keeps the left side's hash partitioning from
    the per-bucket window, so only the small summary side moves; ``null_keys`` switches to a
    null-safe join for keys that can be NULL."""
    if not null_keys:
        return left.join(right, keys, "left")
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, "_r_" + k)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r["_r_" + k]) for k in keys])
    return left.join(r, cond, "left").drop(*["_r_" + k for k in keys])


def positions(df: DataFrame, keys, order_cols, bucket: Column, name: str = "pos",
              start: int = 0, null_keys: bool = False) -> DataFrame:
    """Adds ``name``: the row's position within ``keys`` by ``order_cols`` (``start``-based).

    ``order_cols`` must be a total order within each key.
    """
    keys = list(keys)
    b = df.withColumn("_bk", bucket)
    w = Window.partitionBy(*keys, "_bk").orderBy(*order_cols)
    b = b.withColumn("_local", F.row_number().over(w))
    counts = b.groupBy(*keys, "_bk").agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(UNB, -1)
    counts = counts.select(*keys, "_bk", F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_off"))
    out = _join_keys(b, counts, keys + ["_bk"], null_keys)
    return (out.withColumn(name, (F.col("_off") + F.col("_local") - 1 + F.lit(start)).cast("long"))
            .drop("_bk", "_local", "_off"))


def carry_previous(df: DataFrame, keys, order_cols, bucket: Column, value: str, name: str,
                   include_current: bool = False, null_keys: bool = False) -> DataFrame:
    """Adds ``name``: the latest non-null ``value`` of the same key before the row
    (at or before it when ``include_current``), in ``order_cols`` order."""
    keys = list(keys)
    b = df.withColumn("_bk", bucket)
    hi = CUR if include_current else -1
    w = Window.partitionBy(*keys, "_bk").orderBy(*order_cols).rowsBetween(UNB, hi)
    b = b.withColumn("_within", F.last(value, ignorenulls=True).over(w))
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    # One summary row per (key, bucket), also for buckets without a non-null value, so that the
    # carry passes through them.
    summ = b.groupBy(*keys, "_bk").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order_struct)).alias("_blast"))
    ws = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(UNB, -1)
    summ = summ.select(*keys, "_bk", F.last("_blast", ignorenulls=True).over(ws).alias("_carry"))
    out = _join_keys(b, summ, keys + ["_bk"], null_keys)
    return out.withColumn(name, F.coalesce(F.col("_within"), F.col("_carry"))) \
              .drop("_bk", "_within", "_carry")


def neighbours(df: DataFrame, keys, t: str, bucket: Column, values) -> DataFrame:
    """For each row and each column ``v`` in ``values``: the nearest non-null observation at or
    before ``t`` (``v__pt``, ``v__pv``) and at or after ``t`` (``v__nt``, ``v__nv``) within ``keys``.

    Rows are ordered by ``t`` only; ties in ``t`` must already be collapsed.
    """
    keys = list(keys)
    b = df.withColumn("_bk", bucket)
    wp = Window.partitionBy(*keys, "_bk").orderBy(F.col(t).asc()).rowsBetween(UNB, CUR)
    wn = Window.partitionBy(*keys, "_bk").orderBy(F.col(t).desc()).rowsBetween(UNB, CUR)
    aggs = []
    for v in values:
        obs = F.when(F.col(v).isNotNull(), F.struct(F.col(t).alias("t"), F.col(v).alias("v")))
        b = b.withColumn(f"_{v}_wp", F.last(obs, ignorenulls=True).over(wp))
        b = b.withColumn(f"_{v}_wn", F.last(obs, ignorenulls=True).over(wn))
        aggs += [F.max(obs).alias(f"_{v}_blast"), F.min(obs).alias(f"_{v}_bfirst")]
    allb = b.groupBy(*keys, "_bk").agg(*aggs)
    wsp = Window.partitionBy(*keys).orderBy(F.col("_bk").asc()).rowsBetween(UNB, -1)
    wsn = Window.partitionBy(*keys).orderBy(F.col("_bk").desc()).rowsBetween(UNB, -1)
    carries = []
    for v in values:
        carries += [F.last(f"_{v}_blast", ignorenulls=True).over(wsp).alias(f"_{v}_cp"),
                    F.last(f"_{v}_bfirst", ignorenulls=True).over(wsn).alias(f"_{v}_cn")]
    summ = allb.select(*keys, "_bk", *carries)
    out = _join_keys(b, summ, keys + ["_bk"])
    for v in values:
        p = F.coalesce(F.col(f"_{v}_wp"), F.col(f"_{v}_cp"))
        n = F.coalesce(F.col(f"_{v}_wn"), F.col(f"_{v}_cn"))
        out = (out.withColumn(f"{v}__pt", p["t"]).withColumn(f"{v}__pv", p["v"])
                  .withColumn(f"{v}__nt", n["t"]).withColumn(f"{v}__nv", n["v"])
                  .drop(f"_{v}_wp", f"_{v}_wn", f"_{v}_cp", f"_{v}_cn"))
    return out.drop("_bk")


def interpolate_linear(t: Column, pt: Column, pv: Column, nt: Column, nv: Column) -> Column:
    """Linear interpolation in ``t`` between (pt, pv) and (nt, nv) given as numbers.

    An exact hit takes the observed value, no later observation holds the last value, and no
    earlier observation gives NULL.
    """
    slope = (nv - pv) / (nt - pt)
    return (F.when(pv.isNull(), F.lit(None).cast("double"))
            .when(pt == t, pv)
            .when(nv.isNull(), pv)
            .otherwise(slope * (t - pt) + pv))


def _last_k(arr: Column, k: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(k - 1), F.lit(1)), k)


def trailing_list(df: DataFrame, keys, order_cols, bucket: Column, value: str, size: int,
                  name: str) -> DataFrame:
    """Adds ``name``: the ``value`` of the last ``size`` rows of the key up to and including this
    one, oldest first. Each bucket passes its last ``size - 1`` values to the next buckets."""
    keys = list(keys)
    b = df.withColumn("_bk", bucket)
    w = Window.partitionBy(*keys, "_bk").orderBy(*order_cols)
    b = (b.withColumn("_local", F.collect_list(value).over(w.rowsBetween(-(size - 1), CUR)))
          .withColumn("_li", F.row_number().over(w)))
    tails = b.groupBy(*keys, "_bk").agg(F.max_by("_local", "_li").alias("_tail"))
    tails = tails.withColumn("_tail", _last_k(F.col("_tail"), max(size - 1, 1)))
    # Every bucket holds at least one row, so the previous size - 1 buckets cover the carry.
    ws = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(-(max(size - 1, 1)), -1)
    carry = tails.select(*keys, "_bk", F.flatten(F.collect_list("_tail").over(ws)).alias("_carry"))
    out = _join_keys(b, carry, keys + ["_bk"])
    empty = F.filter(F.col("_local"), lambda x: F.lit(False))  # typed empty array
    carried = F.coalesce(F.col("_carry"), empty)
    need = F.greatest(F.lit(size) - F.col("_li"), F.lit(0))
    prefix = F.when(need > 0, F.slice(carried, F.greatest(F.size(carried) - need + 1, F.lit(1)), need))
    full = F.concat(F.coalesce(prefix, empty), F.col("_local"))
    if size - 1 == 0:
        full = F.col("_local")
    return out.withColumn(name, _last_k(full, size)).drop("_bk", "_local", "_li", "_carry")
