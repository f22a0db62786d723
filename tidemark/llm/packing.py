"""Packing of tokenized documents into training sequences of a fixed capacity.

Documents are tokenized, ended with a separator and cut only where they exceed the capacity. The
pieces are packed by minimum bin slack: for each bin, subset sums over the lengths still in stock
(a bitset) find the fullest feasible combination, which is then removed.

A plan needs only how many pieces there are of each length: at most ``capacity`` counts, whatever
the size of the corpus. A combination is removed as often as the stock allows, so the plan has a
few thousand entries at most. Pieces are then numbered within their length and look their place up.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import SpeculativeEncoder
from tidemark.llm.corpus import blocks, map_arrow, once, read_corpus, read_vocabulary
from tidemark.session import new_run_dir

CAPACITY = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, separator: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` tokens, the separator included.

    A null or empty text is the separator alone. ``with_ids`` adds the token ids of each piece.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([separator], "<u4").tobytes()
    key = ("speculative encoder", zlib.crc32(vocabulary))

    def tokenize(batch: pa.RecordBatch):
        encoder = once(key, lambda: SpeculativeEncoder(shared.value))
        for block in blocks(batch):
            rows, ids = [], []
            texts = [t or "" for t in block.column("text").to_pylist()]
            for doc_id, raw in zip(block.column("doc_id").to_pylist(), encoder.encode(texts)):
                raw += end
                for piece, at in enumerate(range(0, len(raw), 4 * capacity)):
                    part = raw[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<u4").astype(np.int32))
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns + ([pa.array(ids, pa.list_(pa.int32()))] if with_ids else []),
                                             names=[str(i) for i in range(len(columns) + with_ids)])

    return map_arrow(docs.select("doc_id", "text"), tokenize, PIECES + (", ids array<int>" if with_ids else ""))


def fullest_bin(stock: dict[int, int], capacity: int) -> dict[int, int]:
    """The fullest combination of lengths in stock that fits a bin and holds the longest of them."""
    longest = max(stock)
    room = capacity - longest
    reached, steps = 1, []  # bit s of ``reached``: the sum s is feasible
    limit = (1 << (room + 1)) - 1
    for length in sorted(stock, reverse=True):
        left, times = min(stock[length] - (length == longest), room // length), 1
        while left > 0 and not reached >> room & 1:
            take = min(times, left)
            steps.append((reached, length, take))
            reached |= reached << (length * take) & limit
            left, times = left - take, times * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {longest: 1}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(number of bins, pieces of each length in one such bin) until the stock is used up."""
    stock, plan = dict(counts), []
    while stock:
        chosen = fullest_bin(stock, capacity)
        times = min(stock[length] // n for length, n in chosen.items())
        plan.append((times, chosen))
        for length, n in chosen.items():
            stock[length] -= times * n
            if not stock[length]:
                del stock[length]
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to a stored table of pieces, leaving no gaps in a sequence.

    ``pieces`` must give the same rows each time it is read, so pass a written table. Pieces of one
    length are interchangeable: they are numbered in buckets, so that a length shared by a third
    of all pieces doesn't meet in one task.
    """
    counted = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    plan = plan_bins({r["length"]: r["count"] for r in counted}, capacity)
    shift, used, first, slots = 40, {}, 0, []
    for times, chosen in plan:
        offset = 0
        for length, n in chosen.items():
            slots.append(((length << shift) + used.get(length, 0), n, first, offset))
            used[length] = used.get(length, 0) + times * n
            offset += length * n
        first += times
    keys, per_bin, bins, offsets = np.array(sorted(slots) or np.zeros((0, 4)), np.int64).T

    spread_over = max(16, sum(r["count"] for r in counted) // 50_000)
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread_over)))
    before = bucketed.groupBy("length", "_bucket").count().select(
        "length", "_bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("count"))
        .alias("_before"))
    ranked = bucketed.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")) - 1).join(before, ["length", "_bucket"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        slot = np.searchsorted(keys, (length << shift) + rank, "right") - 1
        within = (length << shift) + rank - keys[slot]
        return pd.DataFrame({"sequence_id": bins[slot] + within // per_bin[slot],
                             "offset": offsets[slot] + within % per_bin[slot] * length})

    placed = ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenizes and packs ``docs``; one row per piece with its sequence and place there.

    The pieces are written to the shared folder first: their numbering then survives the loss of
    an executor. No documents give no pieces.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "token-pieces")
    token_pieces(docs, vocabulary, capacity, with_ids=with_ids).write.parquet(path)
    return pack(spark.read.parquet(path), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_corpus(spark, sf_dir, "documents"), read_vocabulary("word_bpe_49k.json"))
