"""Phrase collocations of a corpus, counted over a prefix-free parse.

Texts repeat themselves, so they are parsed into chunks that the words themselves trigger: a window of
``max_words - 1`` words whose hash is a multiple of CHUNK_WORDS ends a chunk and starts the next one. Equal
passages get equal chunks wherever they stand. The parse is kept as a dictionary of distinct chunks with
their frequencies, and phrases are counted inside the dictionary only, weighted by these. Neighbouring
chunks share a window; phrases that start in it belong to the second one, so each is counted once.

Most phrases are too rare to matter. Blocks of the dictionary first deal out hashes of their phrases, which
takes five bytes for each, and learn which of them may be frequent enough. Only those are then counted as
text. Hash collisions can't change a result: they only let a rare phrase through to the exact count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import blocks, map_arrow, packed, read_corpus, unpacked
from tidemark.operators.joins import broadcast_if_small
from tidemark.session import new_run_dir

CHUNK_WORDS = 16
PARSE_BYTES = 8_000_000  # text that is parsed at once
BLOCK_BYTES = 8_000_000  # text for each block of the dictionary
LEAST_BLOCKS = 64
# A-Z in lower case, all marks that end a piece as a comma, and tabs as spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else 44 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))
PIECE_END, CONTINUES = b",", b";"  # neither can be part of a word
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit hashes of pairs of hashes, in order."""
    h = (a ^ (a >> np.uint64(29))) * MIX + b
    return (h ^ (h >> np.uint64(32))) * MIX


def numbered(words: list[bytes]) -> tuple[np.ndarray, dict[bytes, int], np.ndarray]:
    """The numbers of words and marks, the number of each distinct one, and the hashes of these."""
    number = defaultdict(count().__next__)
    number[PIECE_END], number[CONTINUES]  # are 0 and 1
    ids = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
    return ids, number, np.fromiter(map(xxhash.xxh3_64_intdigest, number), np.uint64, len(number))


def parse(texts: list[bytes], max_words: int) -> Counter:
    """Chunks of the texts with their frequencies. One that another chunk follows ends with CONTINUES."""
    text = PIECE_END.join(texts).translate(FOLD) + PIECE_END
    words = text.replace(PIECE_END, b" , ").split()
    ids, _, hashes = numbered(words)
    is_word = ids > 1
    ends = np.flatnonzero(~is_word)
    overlap = max_words - 1
    first = is_word.copy()
    first[1:] &= ~is_word[:-1]
    window = hashes[ids]
    whole = is_word & ~first
    for k in range(1, overlap):
        window[:-k] = mixed(window[:-k], hashes[ids[k:]])
        whole[:-k] &= is_word[k:]
        whole[-k:] = False
    triggered = whole & (window % np.uint64(CHUNK_WORDS) == 0)
    starts = np.flatnonzero(first | triggered)
    stops = ends[np.searchsorted(ends, starts)]
    continues = np.append(triggered[starts[1:]], False)[:len(starts)]
    stops[continues] = starts[1:][continues[:-1]] + overlap
    return Counter(b" ".join(words[a:b]) + (b" ;" if more else b"")
                   for a, b, more in zip(starts.tolist(), stops.tolist(), continues.tolist()))


def parse_documents(docs: DataFrame, max_words: int) -> DataFrame:
    """The dictionary in blocks: lang, part, chunks (one a line) and their frequencies."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_BLOCKS, n_bytes // BLOCK_BYTES)

    def deal(batch: pa.RecordBatch):
        for block in blocks(batch, size=PARSE_BYTES):
            by_lang = defaultdict(list)
            for lang, text in zip(block.column("lang").to_pylist(), block.column("text").cast(pa.binary()).to_pylist()):
                if text:
                    by_lang[lang].append(text)
            rows = []
            for lang, found in by_lang.items():
                parsed = parse(found, max_words)
                chunks, counts = list(parsed), np.fromiter(parsed.values(), np.int64, len(parsed))
                part = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                edges = np.flatnonzero(np.diff(part[order], prepend=parts, append=parts))
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    rows.append((lang, int(part[order[a]]), pa.compress(b"\n".join([chunks[i] for i in order[a:b].tolist()]),
                                                                        "zstd", asbytes=True),
                                 sum(len(chunks[i]) + 1 for i in order[a:b].tolist()) - 1, packed(counts[order[a:b]], "<i8")))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [
                    pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.binary()])], names=[str(i) for i in range(5)])

    def merge(table: pa.Table) -> pa.Table:
        total = defaultdict(int)
        for chunks, size, counts in zip(*(table.column(c).to_pylist() for c in ("chunks", "size", "counts"))):
            for chunk, n in zip(pa.decompress(chunks, size, "zstd", asbytes=True).split(b"\n"), unpacked(counts, "<i8").tolist()):
                total[chunk] += n
        text = b"\n".join(total)
        return pa.table([table.column("lang")[:1], table.column("part")[:1], [pa.compress(text, "zstd", asbytes=True)],
                         [len(text)], [packed(np.fromiter(total.values(), np.int64, len(total)), "<i8")]],
                        names=table.column_names)

    schema = "lang string, part long, chunks binary, size long, counts binary"
    return map_arrow(texts, deal, schema).groupBy("lang", "part").applyInArrow(merge, schema)


class Phrases:
    """All distinct phrases of up to ``max_words`` words in a block of the dictionary, in the order of their hashes."""

    def __init__(self, lang: str, chunks: bytes, size: int, counts: bytes, max_words: int):
        # The list of all words is large, so it isn't kept.
        ids, number, hashes = numbered((pa.decompress(chunks, size, "zstd", asbytes=True).replace(b"\n", b" , ") + b" , ").split())
        self.words = list(number)
        weights = unpacked(counts, "<i8")[np.cumsum(ids == 0) - (ids == 0)]
        starts = ids > 1
        for at in range(1, max_words):  # phrases that start in the shared window belong to the next chunk
            starts[:-at] &= ids[at:] != 1
        self.n_words = int(weights[starts].sum())
        at, group = np.flatnonzero(starts), ids[starts].astype(np.int64)
        found = []  # for each length: words, hashes and counts of its distinct phrases
        key = np.full(len(hashes), xxhash.xxh3_64_intdigest(lang), np.uint64)
        members = np.zeros((len(hashes), 0), np.int32)
        for length in range(1, max_words + 1):
            if length > 1:
                inside = ids[np.minimum(at + length - 1, len(ids) - 1)] > 1
                at, group = at[inside], group[inside]
                pairs, group = np.unique(group * len(hashes) + ids[at + length - 1], return_inverse=True)
                before, last = np.divmod(pairs, len(hashes))
            else:
                before = last = np.arange(len(hashes))
            members = np.column_stack([members[before], last.astype(np.int32)])
            key = mixed(key[before], hashes[last])
            n = np.zeros(len(last), np.int64)
            np.add.at(n, group, weights[at])
            found.append((np.column_stack([members, np.full((len(last), max_words - length), -1, np.int32)]), key, n))
        members, self.hashes, self.counts = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(self.hashes, kind="stable")
        order = order[self.counts[order] > 0]
        self.members, self.hashes, self.counts = members[order], self.hashes[order], self.counts[order]

    def rows(self, chosen: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Text, length and count of the chosen phrases."""
        members, words = self.members[chosen], self.words
        text = [b" ".join([words[i] for i in row if i >= 0]).decode() for row in members.tolist()]
        return text, (members >= 0).sum(axis=1), self.counts[chosen]


def frequent_phrases(dictionary: DataFrame, least: int, max_words: int) -> DataFrame:
    """(lang, phrase, words, n) of every phrase with ``n >= least``, and each lang's number of words as phrase ''.

    ``dictionary`` must be a stored table, since it is read twice.
    """
    ranges = max(LEAST_BLOCKS, (dictionary.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES)
    top = min(least, 255)
    key = ["lang", "part"]

    def deal(batch: pa.RecordBatch):
        for lang, part, *block in zip(*(c.to_pylist() for c in batch.columns)):
            phrases = Phrases(lang, *block, max_words)
            cuts = np.searchsorted(phrases.hashes, np.array([(i << 64) // ranges for i in range(ranges)], np.uint64))
            cuts = [*cuts.tolist(), len(phrases.hashes)]
            low, counts = phrases.hashes.astype(np.uint32), np.minimum(phrases.counts, top).astype(np.uint8)
            rows = [(lang, part, i, low[a:b].tobytes(), counts[a:b].tobytes())
                    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, [
                pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.binary()])], names=[str(i) for i in range(5)])

    def judge(table: pa.Table) -> pa.Table:
        hashes, counts = (table.column(c).to_pylist() for c in ("hashes", "counts"))
        sizes = [len(c) for c in counts]
        _, which = np.unique(np.frombuffer(b"".join(hashes), np.uint32), return_inverse=True)
        total = np.bincount(which, weights=np.frombuffer(b"".join(counts), np.uint8))
        frequent, edges = (total >= top)[which], np.cumsum([0, *sizes])
        return table.select(["lang", "part", "range"]).append_column("n", pa.array(sizes, pa.int64())).append_column(
            "frequent", pa.array([np.packbits(frequent[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()))

    dealt = map_arrow(dictionary.select(*key, "chunks", "size", "counts"), deal,
                      "lang string, part long, range int, hashes binary, counts binary")
    answers = dealt.groupBy("range").applyInArrow(judge, "lang string, part long, range int, n long, frequent binary").groupBy(
        *key).agg(F.array_sort(F.collect_list(F.struct("range", "n", "frequent"))).alias("answers"))

    def write(batch: pa.RecordBatch):
        for row in batch.to_pylist():
            phrases = Phrases(row["lang"], row["chunks"], row["size"], row["counts"], max_words)
            chosen = np.concatenate([np.unpackbits(np.frombuffer(a["frequent"], np.uint8), count=a["n"])
                                     for a in row["answers"]])
            text, words, n = phrases.rows(np.flatnonzero(chosen))
            yield pa.RecordBatch.from_arrays([
                pa.array([row["lang"]] * (len(text) + 1)), pa.array([*text, ""]), pa.array(np.append(words, 0)),
                pa.array(np.append(n, phrases.n_words))], names=["0", "1", "2", "3"])

    counted = map_arrow(dictionary.join(answers, key), write, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= least) | (F.col("words") == 0))


def part_of(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(phrases: DataFrame, drop_pct: int, top: int) -> DataFrame:
    """Each lang's best collocations among ``phrases`` (see ``frequent_phrases``), which must be stored.

    A phrase is worth its worst cut into two parts: floor(10^6 a^2 / (l r)), a, l and r being the counts of
    the phrase and its parts. It is dropped where a longer one holds it in ``drop_pct`` % of its places or more.
    """
    known = phrases.select("lang", "phrase", "n")
    candidates = phrases.where("words > 1").withColumn("_w", F.split("phrase", " "))
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "_w", "words",
                             F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    sides = cuts.select("lang", "phrase", "a", "words", "cut", part_of(F.col("_w"), F.lit(1), F.col("cut")).alias("_left"),
                        part_of(F.col("_w"), F.col("cut") + 1, F.col("words") - F.col("cut")).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        sides = sides.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Products may pass 64 bits, so they are decimals.
    score = F.expr("1000000 * cast(a as decimal(16,0)) * cast(a as decimal(15,0)) "
                   "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    worst = sides.groupBy("lang", "phrase", "a", "words").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("c"))
    # Shorter phrases inside each candidate, with the count of the commonest one around them.
    inner = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), "
                   "i -> array_join(slice(_w, i, n), ' '))))")
    around = candidates.where("words > 2").select("lang", "n", F.explode(inner).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("n").alias("around"))
    kept = worst.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < drop_pct * F.col("a")))
    totals = phrases.where("words = 0").select("lang", F.col("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.select("lang", "phrase", "a", "c.l", "c.r", "c.score").withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(broadcast_if_small(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_collocations(docs: DataFrame, max_words: int = 3, least: int = 10, drop_pct: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each lang, by how much more often than by chance they occur.

    Words are compared with A-Z in lower case, and phrases don't cross marks or line ends. Texts without
    lang count as ``und``; null and empty texts have no words; repeated rows count each.
    """
    path = new_run_dir(docs.sparkSession, "collocations")
    parse_documents(docs, max_words).write.parquet(path + "/dictionary")
    read = docs.sparkSession.read.parquet
    frequent_phrases(read(path + "/dictionary"), least, max_words).write.parquet(path + "/phrases")
    return score_phrases(read(path + "/phrases"), drop_pct, top)


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return mine_collocations(read_corpus(spark, sf_dir, "documents"))
