"""Numeric helpers: half-even rounding and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(c: Column | str, places: int) -> Column:
    """Round half to even on the scaled binary value, ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal text of the double;
    scaling and ``rint`` gives the same result as rounding a float array in NumPy or pandas.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL, so that aggregates and comparisons skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(c: Column | str) -> Column:
    """NaN and +/-infinity become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    inf = F.lit(float("inf"))
    return F.when(F.isnan(c) | (c == inf) | (c == -inf), F.lit(None).cast("double")).otherwise(c)


def precise_avg(c: Column | str, scale: int = 6) -> Column:
    """Mean computed from an exact decimal sum where every value fits it, else the plain mean.

    Values fit with at most ``scale`` decimals and 18 digits, which measures do.
    Summing doubles in task order makes the last bits of a mean depend on the partitioning, which
    can flip a half-even rounding of the mean; an exact decimal sum does not.
    """
    c = F.col(c) if isinstance(c, str) else c
    n = F.count(c)
    exact = c.try_cast(f"decimal(18,{scale})")
    fitting = F.count(F.when(exact.cast("double") == c, F.lit(1)))
    return F.when(fitting == n, F.when(n > 0, F.sum(exact).cast("double") / n)).otherwise(F.avg(c))
