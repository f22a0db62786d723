"""Labelled documents for the classifiers, and the split that keeps a fifth of them for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """True for a document whose label no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents outside the test split, in one partition.

    The sample is the ``limit`` lowest hashes of the document id, so it is uniform and repeatable.
    Rows without label or text are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull() & ~is_held_out(F.col("doc_id")))
              .select("doc_id", F.col(label).alias("label"), F.xxhash64("doc_id").alias("_order"))
              .orderBy("_order").limit(limit))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return rows.repartition(1).sortWithinPartitions("_order", "text").select("text", "label")
