"""Quality classifier: logistic regression on hashed word n-grams, trained by FTRL-proximal.

An n-gram is hashed to one of 2^18 weights. Besides words and word pairs, the features hold triples
of word classes (its last character, where that isn't a letter, and whether it repeats the word
before), which carry over to words never seen in training. A document is scored as the sparse dot
product of its n-gram frequencies with the weights.
"""

from __future__ import annotations

from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import blocks, map_arrow, read_corpus
from tidemark.llm.labelled import is_held_out, training_sample

BUCKETS = 1 << 18
TRAINING_ROWS = 6_000  # bound of the labelled sample that the model is fitted on
SCALE = 12.0  # factor on n-gram frequencies, so that the weights stay near one


def ngram_buckets(text: str | None) -> np.ndarray:
    """The bucket of every word, word pair and triple of word classes, repeats included."""
    words = (text or "").lower().encode().split()
    if not words:
        return np.zeros(0, np.int64)
    word = np.fromiter(map(crc32, words), np.uint64, len(words))
    last = np.fromiter([w[-1] for w in words], np.uint64, len(words))
    last[((last >= 97) & (last <= 122)) | (last >= 128)] = 0
    same = np.concatenate([[False], word[1:] == word[:-1]])
    padded = np.concatenate([np.full(2, 300, np.uint64), last + np.uint64(256) * same])
    kind = (padded[:-2] * np.uint64(1000) + padded[1:-1]) * np.uint64(1000) + padded[2:]
    pair = word[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[1:]
    grams = np.concatenate([word, pair, kind * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(7)])
    grams ^= grams >> np.uint64(33)
    return ((grams * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(46)).astype(np.int64)


def train_ftrl(rows: Iterable[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 0.5, beta: float = 1.0,
               l1: float = 0.002, l2: float = 0.02) -> np.ndarray:
    """Weights after ``epochs`` passes over (buckets, label); the last weight is the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    sparse = []
    for buckets, label in rows:
        at, times = np.unique(buckets, return_counts=True)
        x = np.append(SCALE * times / max(1, len(buckets)), 1.0)
        sparse.append((np.append(at, BUCKETS).astype(np.int32), x.astype(np.float32), label))
    for _ in range(epochs):
        for at, x, label in sparse:
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(np.arange(BUCKETS + 1)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> bytes:
    """The weights, fitted in one task on at most ``limit`` labelled documents; all zero without any."""
    def fit(batches):
        rows = ((ngram_buckets(text.as_py()), label.as_py()) for b in batches
                for text, label in zip(b.column("text"), b.column("label")))  # one text in Python at a time
        yield pa.RecordBatch.from_arrays([pa.array([train_ftrl(rows).tobytes()], pa.binary())], names=["weights"])

    fitted = training_sample(docs, labels, "quality", limit).mapInArrow(fit, "weights binary").collect()
    return bytes(fitted[0]["weights"]) if fitted else np.zeros(BUCKETS + 1, np.float32).tobytes()


def score_quality(docs: DataFrame, weights: bytes) -> DataFrame:
    """doc_id and score of every row, from 0 to 1; a text without words gets the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batch: pa.RecordBatch):
        w = np.frombuffer(shared.value, np.float32)
        for block in blocks(batch):
            totals = []
            for text in block.column("text").to_pylist():
                at = ngram_buckets(text)
                totals.append(w[-1] + SCALE * (w[at].mean(dtype=np.float64) if len(at) else 0.0))
            scores = 1 / (1 + np.exp(-np.clip(np.array(totals, np.float64), -35, 35)))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return map_arrow(docs.select("doc_id", "text"), score, "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, from a model trained on the labelled ones."""
    docs, labels = read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
