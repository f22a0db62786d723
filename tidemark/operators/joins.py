"""Broadcast joins behind a size check.

Dimension-like inputs (zones, zone x month baselines, agencies, per-zone summaries) are usually
tiny, but their size is a property of the data, not of the code. They are broadcast only after
their rows and their estimated bytes are checked; beyond the limit the join is left to the planner, which shuffles both
sides on the join key (with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limits for broadcasting a checked dimension table: its rows, and rows times the width of its columns.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 << 20


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``limit`` rows and is light enough, else ``df`` unchanged."""
    width = df._jdf.schema().defaultSize()
    return F.broadcast(df) if df.count() <= min(limit, BROADCAST_BYTE_LIMIT // max(width, 1)) else df
