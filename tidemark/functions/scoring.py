"""Scoring formulas shared by batch and streaming jobs.

The rule scorer maps the largest absolute z-score to ``0.3 - 0.2 * max|z|``; severity labels use
strict thresholds on that score. Serving z-scores divide by a floored std; training z-scores are
zero when the baseline is missing or degenerate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity thresholds on the anomaly score (strict "below"): CRITICAL, ALERT, WATCH.
CRITICAL_BELOW = -0.115
ALERT_BELOW = -0.09
WATCH_BELOW = -0.05
# A reading is anomalous when its score is below this value.
ANOMALY_BELOW = -0.05

# Default baseline statistics used when a stored value is absent, null or NaN:
# measure -> (mean, std).
BASELINE_DEFAULTS = {"temp": (0.0, 1.0), "sal": (33.5, 0.3), "oxygen": (6.2, 0.7)}
STD_FLOOR = 1e-6

MEASURES = (("temp_c", "temp"), ("salinity", "sal"), ("dissolved_oxygen", "oxygen"))
Z_NAMES = ("temp_z", "sal_z", "oxygen_z")


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def serving_z(value, mean, std) -> Column:
    """(value - mean) / std with a std already floored; NULL when any input is NULL."""
    return (_c(value) - _c(mean)) / _c(std)


def training_z(value, mean, std, zero_if_std_nonpositive: bool = True) -> Column:
    """z for training tables: 0 when the mean or std is missing or the std is not positive."""
    value, mean, std = _c(value), _c(mean), _c(std)
    degenerate = mean.isNull() | std.isNull()
    degenerate = degenerate | (std <= 0) if zero_if_std_nonpositive else degenerate | (std == 0)
    return (F.when(value.isNull(), F.lit(None).cast("double"))
            .when(degenerate, F.lit(0.0))
            .otherwise((value - mean) / std))


def rule_score(temp_z, sal_z, oxygen_z) -> Column:
    """0.3 - 0.2 * max(|z|); NULL if any z is NULL (greatest() alone would skip NULLs)."""
    zs = [_c(temp_z), _c(sal_z), _c(oxygen_z)]
    any_null = zs[0].isNull() | zs[1].isNull() | zs[2].isNull()
    return F.when(any_null, F.lit(None).cast("double")).otherwise(
        F.lit(0.3) - F.lit(0.2) * F.greatest(*[F.abs(z) for z in zs]))


def severity_label(score) -> Column:
    score = _c(score)
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score < CRITICAL_BELOW, "CRITICAL")
            .when(score < ALERT_BELOW, "ALERT")
            .when(score < WATCH_BELOW, "WATCH")
            .otherwise("NORMAL"))


def is_anomaly(score) -> Column:
    return _c(score) < F.lit(ANOMALY_BELOW)


def zone_display_name(key) -> Column:
    """Zone key to display name: hyphens become spaces and each word is capitalised."""
    return F.initcap(F.regexp_replace(_c(key), "-", " "))


def z_struct(temp_z="temp_z", sal_z="sal_z", oxygen_z="oxygen_z") -> Column:
    return F.struct(_c(temp_z).alias("temp"), _c(sal_z).alias("salinity"),
                    _c(oxygen_z).alias("oxygen"))
