"""Exact near-duplicate join: documents whose word shingle sets reach a Jaccard similarity of 0.8.

A link needs a required overlap T of common shingles, so the join is a T-occurrence search over
inverted lists, done in steps that keep only what can still reach T:

1. Shared shingles. A document can link only if at least 80 % of its shingles occur in another
   document. Sorted blocks of hashes, dealt by hash range, count that for the whole corpus without
   a row for each shingle. Most documents end here. Equal shingle sets become one class.
2. DivideSkip. A class's inverted lists are divided into its shortest, just enough that every
   partner is in one of them, and the long rest. The short lists are merged by their shingle, and
   the occurrences of each candidate in them counted. The long lists are not merged: only where the
   count and all long lists together could reach T is the candidate's sorted set probed by binary search.
3. Components. Large groups of copies would make a pair for every two members. So each class is
   first compared with one centre of its lists only; the links join most of a group into one
   component. After that, only candidates from different components are compared.

The shuffle's sort takes the place of a heap when short lists are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import blocks, map_arrow, read_corpus
from tidemark.operators.joins import broadcast_if_small
from tidemark.session import new_run_dir

SHINGLE = 5
BLOCK_BYTES = 6_000_000
# Text for each range of hashes: one task counts a range, and holds about a byte for each byte of text.
RANGE_BYTES, LEAST_RANGES = 64_000_000, 64
SHARED_HERE = 65535  # owner of a hash that several documents of a block have; no block has that many
FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                  0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of five words.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    words = (text or b"").translate(FOLD).split()
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(ids) - SHINGLE + 1
    mixed = ids[:n] * FACTORS[0]
    for k in range(1, SHINGLE):
        mixed ^= mixed >> np.uint64(32)
        mixed = (mixed + ids[k:n + k]) * FACTORS[k]
    mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def shared_shingles(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, signature of the set, and how many of its shingles another document may have.

    ``shared`` is never too low. It can be too high, by hash collisions and by copies.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(LEAST_RANGES, n_bytes // RANGE_BYTES)
    schema = ("part int, block long, hashes binary, owners binary, doc_ids array<long>, sizes array<long>, "
              "signatures array<binary>, shared array<long>")

    def deal(batch: pa.RecordBatch):
        for block in blocks(batch, size=BLOCK_BYTES):
            sets = [shingle_set(t) for t in block.column("text").cast(pa.binary()).to_pylist()]
            sizes = np.array([len(s) for s in sets])
            hashes = np.concatenate(sets)
            owners = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
            order = np.argsort(hashes)
            hashes, owners = hashes[order], owners[order]
            first = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]
            several = np.zeros(len(hashes), bool)
            several[1:] |= ~first[1:]
            several[:-1] |= ~first[1:]
            here = np.bincount(owners[several], minlength=len(sets))
            hashes, owners = hashes[first], np.where(several, np.uint16(SHARED_HERE), owners)[first]
            # Equal slices of the hash space are neighbours in the sorted block.
            edges = [(i << 64) // ranges for i in range(1, ranges)]
            cuts = np.concatenate([[0], np.searchsorted(hashes, np.array(edges, np.uint64)), [len(hashes)]])
            low = (hashes >> np.uint64(8)).astype(np.uint32)
            doc_ids = block.column("doc_id").to_pylist()
            uid = block.column("row")[0].as_py()  # rows may repeat, so their contents don't tell blocks apart
            empty = [[], [], [], []]
            rows = [(i, uid, low[a:b].tobytes(), owners[a:b].tobytes(), *empty)
                    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            rows.append((xxhash.xxh3_64_intdigest(str(uid)) % ranges, uid, b"", b"", doc_ids, sizes.tolist(),
                         [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], here.tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [
                pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                pa.list_(pa.binary()), pa.list_(pa.int64())])], names=[str(i) for i in range(8)])

    result = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n", pa.int64()),
                        ("signature", pa.binary()), ("shared", pa.int64())])

    def count(table: pa.Table) -> pa.Table:
        blobs = [(u, np.frombuffer(h, np.uint32), np.frombuffer(o, np.uint16)) for u, h, o in
                 zip(*(table.column(c).to_pylist() for c in ("block", "hashes", "owners"))) if h]
        parts = []
        if blobs:
            hashes = np.concatenate([h for _, h, _ in blobs])
            order = np.argsort(hashes)
            again = hashes[order][1:] == hashes[order][:-1]
            shared = np.zeros(len(hashes), bool)
            shared[order[1:][again]] = True
            shared[order[:-1][again]] = True
            at = 0
            for uid, h, owners in blobs:
                counts = np.bincount(owners[shared[at:at + len(h)] & (owners != SHARED_HERE)])
                at += len(h)
                places = np.flatnonzero(counts)
                nothing = pa.nulls(len(places))
                parts.append(pa.table([pa.array(np.full(len(places), uid), pa.int64()), pa.array(places, pa.int32()),
                                       nothing.cast(pa.int64()), nothing.cast(pa.int64()), nothing.cast(pa.binary()),
                                       pa.array(counts[places], pa.int64())], schema=result))
        for uid, *columns in zip(*(table.column(c).to_pylist() for c in (
                "block", "doc_ids", "sizes", "signatures", "shared"))):
            n = len(columns[0])
            if n:
                parts.append(pa.Table.from_arrays([
                    pa.array([uid] * n, pa.int64()), pa.array(range(n), pa.int32()),
                    *(pa.array(c, result.field(2 + i).type) for i, c in enumerate(columns))], schema=result))
        return pa.concat_tables(parts) if parts else result.empty_table()

    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    dealt = map_arrow(numbered, deal, schema)
    counted = dealt.groupBy("part").applyInArrow(
        count, "block long, place int, doc_id long, n long, signature binary, shared long")
    return counted.groupBy("block", "place").agg(
        F.max("doc_id").alias("doc_id"), F.max("n").alias("n_shingles"), F.max("signature").alias("signature"),
        F.sum("shared").alias("shared")).drop("block", "place")


def short_parts(sets: DataFrame) -> DataFrame:
    """Each set's shingles with short inverted lists: (id, n, alone, short), the rarest first.

    A partner shares at least 80 % of the set, hence one of the remaining 20 % + 1 rarest. ``alone`` of
    those are in no other set; they come first and are left out.
    """
    lists = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    lengths = lists.groupBy("shingle").agg(F.count("*").alias("length")).where("length > 1")
    ranked = lists.join(lengths, "shingle").groupBy("id", "n").agg(
        F.array_sort(F.collect_list(F.struct("length", "shingle"))).alias("known"))
    alone = F.col("n") - F.size("known")
    room = F.expr(f"n - {long_part('n')}") - alone
    return ranked.where(room > 0).select(
        "id", "n", alone.alias("alone"), F.slice("known.shingle", F.lit(1), room.cast("int")).alias("short"))


def long_part(n: str) -> str:
    """How many of a set's n shingles have long lists: one fewer than a partner must share."""
    return f"((4 * {n} + 4) div 5 - 1)"


def short_lists(parts: DataFrame) -> DataFrame:
    """The short inverted lists: (shingle, id, n, place), ``place`` being the shingle's rank in its set."""
    return parts.select("id", "n", "alone", F.posexplode("short").alias("pos", "shingle")).select(
        "shingle", "id", "n", (F.col("alone") + F.col("pos")).alias("place"))


def often_enough(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """The pairs (a, b) that occur together in so many short lists that they can reach the required overlap.

    All sets rank shingles alike. So what the set whose short part ends first shares beyond the counted
    occurrences lies in its long part.
    """
    side = lambda name: parts.select(F.col("id").alias(name), F.col("n").alias("n_" + name), F.col("short").alias("short_" + name))
    most = f"least(n_a, n_b, size(array_intersect(short_a, short_b)) + greatest({long_part('n_a')}, {long_part('n_b')}))"
    return pairs.join(side("a"), "a").join(side("b"), "b").where(f"9 * {most} >= 4 * (n_a + n_b)").select("a", "b")


def can_link(a: str, b: str) -> str:
    """Whether two sets can still reach the required overlap, given the places of a common shingle."""
    need = f"4 * ({a}.n + {b}.n)"
    return f"9 * ({a}.n - {a}.place) >= {need} and 9 * ({b}.n - {b}.place) >= {need}"


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that link: 100 * common shingles >= 80 * all shingles."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias("set_" + name))

    def probe(batch: pa.RecordBatch):
        keep = []
        for k in range(batch.num_rows):
            small, large = sorted((batch.column(i).slice(k, 1).flatten().to_numpy() for i in (2, 3)), key=len)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int((large[at] == small).sum())
            keep.append(100 * common >= 80 * (len(small) + len(large) - common))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(
            pa.array(keep, pa.bool_()))

    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b")
    return map_arrow(both, probe, "a long, b long")


# Rows of megabytes: Parquet measures a row group after each row, not after a hundred, and ends it early.
# Writers and readers hold a row group in memory.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1,
              "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps don't recompute it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return df.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked id, the component being its smallest id.

    Alternates two steps: each id hands its larger, then its smaller neighbours to the smallest id it
    knows. Chains shorten to a fraction each time. It ends when every id is linked to its smallest one only.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        if ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")


def joined_further(known: DataFrame, links: DataFrame) -> DataFrame:
    """``known`` components (id, component) after more links; only the components that these join change."""
    if links.isEmpty():
        return known
    of = lambda name: known.select(F.col("id").alias(name), F.col("component").alias("of_" + name))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left")
    merged = stored(components(between.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
                               .where("a <> b")), "joined-components")
    every = known.unionByName(merged.join(known, "id", "left_anti").select("id", F.col("id").alias("component")))
    return every.join(merged.select(F.col("id").alias("component"), F.col("component").alias("_least")), "component", "left").select(
        "id", F.coalesce("_least", "component").alias("component"))


def link_classes(sets: DataFrame) -> DataFrame:
    """(id, component) of every set of ``sets`` (id, n, shingles) that links with another."""
    parts = stored(short_parts(sets), "short-parts")
    lists = short_lists(parts)
    # One centre for each list: the set in which its shingle ranks first has the fewest of its own.
    centre = lists.groupBy("shingle").agg(F.min(F.struct("place", "id", "n")).alias("c")).select(
        "shingle", F.col("c.place").alias("place"), F.col("c.id").alias("id"), F.col("c.n").alias("n"))
    pairs = lists.alias("x").join(centre.alias("y"), "shingle").where(f"x.id <> y.id and {can_link('x', 'y')}").groupBy(
        F.col("x.id").alias("a")).agg(F.min(F.struct("y.place", "y.id")).alias("y")).select("a", F.col("y.id").alias("b"))
    links = stored(verify(often_enough(pairs, parts), sets), "links")
    joined = stored(components(links), "components")

    placed = stored(lists.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id")), "short-lists")
    sizes = placed.groupBy("shingle", "component").count()
    main = sizes.groupBy("shingle").agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
    open_lists = main.where("parts > 1").select("shingle", F.col("main.component").alias("main"))
    left = placed.join(open_lists, "shingle")
    # Every pair from different components has a member outside the list's largest component.
    rest = left.where("component <> main").alias("x").join(left.alias("y"), "shingle").where(
        f"x.component <> y.component and {can_link('x', 'y')}").select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    more = stored(verify(often_enough(rest, parts), sets), "links")
    return joined_further(joined, more)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row: the smallest doc_id that links lead to.

    Texts without words link with nothing and are components of their own, as are null texts.
    Repeated rows are copies of each other. Rows without an id link with exact copies only. Different
    texts must not share an id.
    """
    known = stored(shared_shingles(docs), "shingle-counts")
    classes = known.where("n_shingles > 0").groupBy("signature").agg(
        F.min("doc_id").alias("id"), F.max("n_shingles").alias("n"), F.max("shared").alias("shared"))
    open_ids = stored(classes.where("5 * shared >= 4 * n").select(F.col("id").alias("doc_id")), "open-classes")

    def collect(batch: pa.RecordBatch):
        for block in blocks(batch, size=BLOCK_BYTES):
            sets = [shingle_set(t).view(np.int64) for t in block.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([np.sort(s) for s in sets], pa.list_(pa.int64()))], names=["id", "n", "shingles"])

    chosen = docs.select("doc_id", "text").join(broadcast_if_small(open_ids), "doc_id", "left_semi")
    sets = stored(map_arrow(chosen, collect, "id long, n long, shingles array<long>").dropDuplicates(["id"]), "shingle-sets")
    linked = link_classes(sets)
    of_class = classes.select("signature", "id").join(linked, "id", "left").select(
        "signature", F.coalesce("component", "id").alias("component"))
    return known.join(of_class, "signature", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_corpus(spark, sf_dir, "documents"))
