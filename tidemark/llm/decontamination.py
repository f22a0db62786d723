"""Benchmark decontamination over a distributed positional index.

The index is partitioned by document: each row is a segment of whole documents with the sorted
positions of every term in it, so building it needs no shuffle and a search reads each segment once.
A phrase is found by intersecting the position lists of its terms, each shifted by the term's
offset, from the rarest term to the commonest. Most phrases end at their rarest term, which a
segment doesn't hold. A proximity match is a phrase whose every term lies at most ``tolerance`` words
from its place, so that it bridges a word put in, left out or swapped with its neighbour.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import blocks, map_arrow, read_corpus
from tidemark.llm.similarity import stored

WINDOW = 10
SEGMENT_BYTES = 2_000_000
WORDS_PER_BROADCAST = 500_000
# Free positions behind each document; a proximity match can't reach over twice its tolerance.
GAP = 8
NEAR = 1
# Words are runs of digits, letters and all characters beyond ASCII, with A-Z lower-cased.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

INDEX = "segment long, doc_ids array<long>, ends array<int>, terms array<string>, term_ends array<int>, positions array<int>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def build_index(docs: DataFrame) -> DataFrame:
    """One row per segment of documents (doc_id, text).

    ``ends[i]`` is the position after the last word of document i; GAP positions are left free behind
    it. ``positions`` holds the lists of all terms one after the other, up to ``term_ends``.
    """
    def index(batch: pa.RecordBatch):
        for block in blocks(batch, size=SEGMENT_BYTES):
            number = defaultdict(count().__next__)
            numbers, ends, at = [], [], 0
            for text in block.column("text").cast(pa.binary()).to_pylist():
                words = words_of(text)
                numbers.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                at += len(words)
                ends.append(at)
                at += GAP
            sizes = [len(n) for n in numbers]
            where = np.arange(sum(sizes), dtype=np.int32) + np.repeat(np.arange(len(sizes), dtype=np.int32) * GAP, sizes)
            terms = np.concatenate(numbers) if numbers else np.zeros(0, np.int32)
            order = np.argsort(terms, kind="stable")
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays([
                block.column("row").slice(0, 1), whole(block.column("doc_id")), whole(pa.array(ends, pa.int32())),
                whole(pa.array(list(number), pa.binary()).cast(pa.string())),
                whole(pa.array(np.cumsum(np.bincount(terms, minlength=len(number))), pa.int32())),
                whole(pa.array(where[order], pa.int32()))], names=["0", "1", "2", "3", "4", "5"])

    return map_arrow(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), index, INDEX)


def phrase_table(items: list[tuple[str | None, list[bytes]]], window: int) -> tuple:
    """(item of each phrase, length of each phrase, term numbers padded with -1, terms)."""
    number = defaultdict(count().__next__)
    owners, lengths, rows = [], [], []
    for item, words in items:
        size = min(window, len(words))
        ids = [number[w] for w in words]
        for start in range(len(ids) - size + 1 if size else 0):
            owners.append(item)
            lengths.append(size)
            rows.append(ids[start:start + size] + [-1] * (window - size))
    return owners, lengths, np.array(rows, np.int32).reshape(-1, window), pa.array(list(number), pa.binary())


def phrase_tables(items: DataFrame, window: int) -> Iterator[tuple]:
    """The phrases of ``items``, in tables of bounded size; at least one."""
    pending, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if size >= WORDS_PER_BROADCAST:
            yield phrase_table(pending, window)
            pending, size = [], 0
        pending.append((row[0], words_of((row[1] or "").encode())))
        size += len(pending[-1][1])
    yield phrase_table(pending, window)


def phrase_places(lists: list[np.ndarray], order: list[int], tolerance: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase starts, and a position of its rarest term there.

    ``lists`` holds the sorted positions of each term, and ``order`` the terms from the rarest on. The
    phrase starts at s if each term i occurs within ``tolerance`` of s + i.
    """
    anchors = lists[order[0]]
    starts = anchors - order[0]
    if tolerance:
        starts = (starts[:, None] + np.arange(-tolerance, tolerance + 1)).ravel()
        anchors = np.repeat(anchors, 2 * tolerance + 1)
    for i in order[1:]:
        if not len(starts):
            break
        lowest = starts + (i - tolerance)
        at = np.searchsorted(lists[i], lowest)
        there = lists[i][np.minimum(at, len(lists[i]) - 1)]
        found = (there >= lowest) & (there <= lowest + 2 * tolerance)
        starts, anchors = starts[found], anchors[found]
    return starts, anchors


FOUND = ("segment long, place int, doc_id long, n_words long, n_hit long, item_ids array<string>, "
         "stretches array<struct<first: int, last: int>>, near_ids array<string>")


def search_index(index: DataFrame, table: tuple, tolerance: int) -> DataFrame:
    """The phrases of one table in every indexed document, which ``segment`` and ``place`` identify."""
    shared = index.sparkSession.sparkContext.broadcast(table)

    def search(batch: pa.RecordBatch):
        owners, lengths, phrases, wanted = shared.value
        for k in range(batch.num_rows):
            doc_ids, ends, terms, term_ends, positions = (c.slice(k, 1).flatten() for c in batch.columns[1:])
            ends, positions = ends.to_numpy(), positions.to_numpy()
            term_ends = np.concatenate([[0], term_ends.to_numpy()])
            firsts = np.concatenate([[0], ends[:-1] + GAP])
            edges = np.zeros((ends[-1] if len(ends) else 0) + 2, np.int32)
            found, near = defaultdict(set), defaultdict(set)
            if len(owners):
                here = pc.fill_null(pc.index_in(wanted.cast(pa.string()), value_set=terms), -1).to_numpy()
                local = np.where(phrases < 0, -2, here[phrases])
                present = np.flatnonzero((local != -1).all(axis=1))
                local = local[present]
                frequency = np.where(local < 0, len(positions) + 1, np.diff(term_ends)[local])
                rarest_first = np.argsort(frequency, axis=1, kind="stable")
                for p, numbers, order in zip(present.tolist(), local.tolist(), rarest_first.tolist()):
                    n = lengths[p]
                    lists = [positions[term_ends[t]:term_ends[t + 1]] for t in numbers[:n]]
                    starts, anchors = phrase_places(lists, order[:n], tolerance)
                    if tolerance and len(starts):
                        doc = np.searchsorted(ends, anchors, "right")
                        inside = (starts >= firsts[doc] - tolerance) & (starts + n <= ends[doc] + tolerance)
                        for d in np.unique(doc[inside]).tolist():
                            near[d].add(owners[p])
                        starts, anchors = phrase_places(lists, order[:n], 0)
                    doc = np.searchsorted(ends, anchors, "right")
                    inside = (starts >= firsts[doc]) & (starts + n <= ends[doc])
                    starts, doc = starts[inside], doc[inside]
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + n, -1)
                    for d in np.unique(doc).tolist():
                        found[d].add(owners[p])
            hit = np.cumsum(edges) > 0
            before = np.concatenate([[0], np.cumsum(hit)])
            named = lambda of: pa.array([sorted(i for i in of[d] if i is not None) if d in of else []
                                         for d in range(len(ends))], pa.list_(pa.string()))
            stretches = []
            for d, (a, b) in enumerate(zip(firsts.tolist(), ends.tolist())):
                change = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]))) if d in found else []
                stretches.append([{"first": int(x), "last": int(y)} for x, y in zip(change[::2], change[1::2])])
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column(0)[k].as_py()] * len(ends), pa.int64()), pa.array(range(len(ends)), pa.int32()),
                doc_ids, pa.array(ends - firsts, pa.int64()), pa.array(before[ends] - before[firsts], pa.int64()),
                named(found), pa.array(stretches, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                named(near if tolerance else found)], names=[str(i) for i in range(8)])

    return map_arrow(index, search, FOUND)


def joined_findings(parts: list[DataFrame]) -> DataFrame:
    """What several searches of the same index found, as one search for all their phrases would."""
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    united = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    joined = every.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), united("item_ids"), united("stretches"),
        united("near_ids"))
    return joined.withColumn("stretches", F.expr("""
        aggregate(stretches, slice(stretches, 1, 0), (runs, s) -> if(
            size(runs) > 0 and element_at(runs, -1).last >= s.first,
            concat(slice(runs, 1, size(runs) - 1), array(named_struct(
                'first', element_at(runs, -1).first, 'last', greatest(element_at(runs, -1).last, s.last)))),
            concat(runs, array(s))))""")).withColumn(
        "n_hit", F.expr("aggregate(stretches, 0L, (n, s) -> n + s.last - s.first)")).select(*every.columns)


def find_phrases(index: DataFrame, items: DataFrame, window: int = WINDOW, tolerance: int = 0) -> DataFrame:
    """Every indexed document with the words and items of the phrases it holds.

    ``items`` (item_id, text) is the benchmark: its phrases are all windows of ``window`` words, or
    the whole item where it has fewer. They are broadcast in tables of bounded size. A benchmark of
    several tables is searched for one table at a time, so memory doesn't grow with it.

    Returns doc_id, n_words, n_hit (words inside any found phrase), item_ids (sorted strings; an item
    without id adds hits only), stretches (first and last + 1 word of each run of hit words) and
    near_ids: the items with a proximity match, exact ones included.
    """
    if not 0 <= 2 * tolerance <= GAP:
        raise ValueError(f"tolerance must be from 0 to {GAP // 2}")
    tables = phrase_tables(items, window)
    first, second = next(tables), next(tables, None)
    found = search_index(index, first, tolerance) if second is None else joined_findings(
        [stored(search_index(index, table, tolerance), "findings") for table in chain([first, second], tables)])
    return found.drop("segment", "place")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, tolerance: int = 0) -> DataFrame:
    """Indexes ``docs`` in the shared folder and finds the benchmark's phrases in them.

    A null or empty text has no words and no hits; repeated rows are each searched.
    """
    return find_phrases(stored(build_index(docs), "word-index", large_rows=True), benchmark, window, tolerance)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items.

    ``near_items`` names the items of which a passage occurs with words up to one place off.
    """
    found = contaminated_documents(read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "benchmark"),
                                   tolerance=NEAR)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.col("near_ids").alias("near_items"))
