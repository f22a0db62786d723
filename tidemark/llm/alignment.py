"""Alignment of two tokenizers' tokens over the same texts, and how often their tokens meet in a corpus.

A and B cut the same bytes. Where tokens of both end together, a group ends; the tokens of A and B that
overlap inside a group are linked. A pair's count is the number of documents that link it.

* Groups are found by skipping along the diagonal: while both arrays of token ends agree at the current
  index shift, growing stretches are compared and jumped at once. Where they part, the shorter end
  advances until both meet again, and the shift is updated.
* Both tokenizers always part a word from the white space after it. So each distinct word, with the white
  space before it, is encoded and aligned once for each block of documents.
* A block is stored with its words by number. Its distinct pairs are counted over the corpus by a
  plain aggregation, and only their counts return to the block. Neither counts nor texts pass the driver.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import byte_characters
from tidemark.llm.corpus import blocks, map_arrow, once, packed, read_corpus, read_vocabulary, spans, unpacked
from tidemark.session import new_run_dir

BLOCK_BYTES = 12_000_000
WORDS_AT_ONCE = 1000
# White space and a word, up to white space that is a space or a line feed. Where none follows, the rest.
WORD = re.compile(r"(?:\s*+\S++)+?(?=[ \n]|\Z)|.+", re.S)
SPACE = "▁"  # how B writes a space

BLOCKS = ("block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
          "n_links array<long>, digests array<string>, words binary, doc_ends binary, links binary, word_ends binary, "
          "pairs binary, documents binary")


def group_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of A and of B lie before each common end of the sorted end offsets ``a`` and ``b``.

    Both must cover the same bytes, that is, end at the same offset.
    """
    runs = []  # tokens of A and of B before the first end of a run, and its number of ends
    i, j, n = 0, 0, len(a)
    while i < n:
        if a[i] == b[j]:
            first, shift, step = i, j - i, 1
            while i < n and a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
                step *= 2
            while step > 1 and i < n:  # the run ends within this step: halve it
                step //= 2
                if a[i:i + step] == b[i + shift:i + shift + step]:
                    i += step
            i = min(i, n)
            j = i + shift
            runs += first + 1, first + shift + 1, i - first
            if i == n:
                break
        while (x := a[i]) != (y := b[j]):
            if x < y:
                i += 1
            else:
                j += 1
        i += 1
        j += 1
        runs += i, j, 1
    in_a, in_b, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    return spans(lengths, in_a), spans(lengths, in_b)


class TokenizerPair:
    """Both tokenizers, with the bytes that each token stands for."""

    def __init__(self, vocabulary: bytes, model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_str(vocabulary.decode())
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        to_byte = {ord(c): b for b, c in enumerate(byte_characters())}
        names = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = np.full(max(names.values()) + 1, b"", object)
        for name, i in names.items():
            self.bytes_a[i] = name.translate(to_byte).encode("latin-1")
        self.bytes_b = np.array([self._piece_bytes(i) for i in range(self.b.get_piece_size())], object)
        self.size_a, self.size_b = (np.array([len(t) for t in table], np.int64) for table in (self.bytes_a, self.bytes_b))
        text = lambda n, end: np.array([f"{i}{end}" for i in range(n)], object)
        self.text_a = text(len(self.bytes_a), ","), text(len(self.bytes_a), "|")
        self.text_b = text(len(self.bytes_b), ","), text(len(self.bytes_b), ";")

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()

    def encode(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], list[bool]]:
        """Ids by A and by B of the words in order, and of which words both give back the bytes.

        Other words get no ids. Words are encoded many at a time; one that ends in white space ends a text.
        """
        text = "".join(words)
        a = np.array(self.a.encode(text, add_special_tokens=False).ids, np.int64)
        # In mid-text, B puts no space of its own before a word; the line feed's two tokens are taken off.
        b = np.array(self.b.encode("\n" + text)[2:], np.int64)
        if b"".join(self.bytes_a[a].tolist()) == b"".join(self.bytes_b[b].tolist()) == text.encode():
            return [a], [b], [True] * len(words)
        if len(words) == 1:
            return [], [], [False]
        half = len(words) // 2
        return tuple(x + y for x, y in zip(self.encode(words[:half]), self.encode(words[half:])))

    def align(self, words: list[str]) -> dict[str, np.ndarray | list[str]]:
        """Per word: token, group and link numbers, the groups as text, and its links as pairs of ids."""
        a, b, same, first = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], 0
        cuts = {i + 1 for i, w in enumerate(words) if w[-1].isspace()} | {*range(WORDS_AT_ONCE, len(words), WORDS_AT_ONCE)}
        for cut in sorted(cuts | {len(words)}):
            if cut > first:
                for known, new in zip((a, b, same), self.encode(words[first:cut])):
                    known += new
                first = cut
        a, b, same = np.concatenate(a), np.concatenate(b), np.array(same, bool)
        word_ends = np.cumsum(np.fromiter((len(w.encode()) for w in words), np.int64, len(words)) * same)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        in_a, in_b = group_ends(ends_a.tolist(), ends_b.tolist())
        # Every stretch between two ends of any kind lies in one token of each: it is their link.
        ends = np.union1d(ends_a, ends_b)
        pairs = a[np.searchsorted(ends_a, ends)] * len(self.bytes_b) + b[np.searchsorted(ends_b, ends)]
        # Tokens as text in the order of the groups, those of A first, each with the mark behind it.
        text = np.empty(len(a) + len(b), object)
        before_a, before_b = np.concatenate([[0], in_a]), np.concatenate([[0], in_b])
        closes_a, closes_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        closes_a[in_a - 1] = closes_b[in_b - 1] = True
        text[np.arange(len(a)) + np.repeat(before_b[:-1], np.diff(before_a))] = np.where(
            closes_a, self.text_a[1][a], self.text_a[0][a])
        text[np.arange(len(b)) + np.repeat(in_a, np.diff(before_b))] = np.where(
            closes_b, self.text_b[1][b], self.text_b[0][b])
        per_word = lambda ends: np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0)
        n_a, n_b = per_word(ends_a), per_word(ends_b)
        text, edges = text.tolist(), [0, *np.cumsum(n_a + n_b).tolist()]
        return {"same": same, "n_a": n_a, "n_b": n_b, "n_groups": per_word(ends_a[in_a - 1]), "n_links": per_word(ends),
                "text": ["".join(text[s:e]) for s, e in zip(edges[:-1], edges[1:])], "pairs": pairs}


def align_blocks(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """Blocks of aligned documents (BLOCKS): what is known of each document, and the block's pairs.

    ``words`` numbers the words of all documents in order, ``links`` the pairs of each distinct word, and
    ``documents`` counts the documents with each pair.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    key = ("tokenizer pair", zlib.crc32(vocabulary), zlib.crc32(model))

    def align(batch: pa.RecordBatch):
        both = once(key, lambda: TokenizerPair(*shared.value))
        for block in blocks(batch, size=BLOCK_BYTES):
            number = defaultdict(count().__next__)
            found = [np.fromiter(map(number.__getitem__, WORD.findall(" " + t) if t else []), np.int32)
                     for t in block.column("text").to_pylist()]
            got = both.align(list(number))
            if not got["same"].all():
                found = [w if got["same"][w].all() else w[:0] for w in found]
            words, sizes = np.concatenate(found), np.array([len(w) for w in found])
            doc_ends = np.cumsum(sizes)
            total = lambda name: np.diff(np.concatenate([[0], np.cumsum(got[name][words])])[doc_ends], prepend=0)
            digests = ["".join(map(got["text"].__getitem__, w.tolist()))[:-1] for w in found]
            digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in digests]
            pairs, links = np.unique(got["pairs"], return_inverse=True)
            # Each document's distinct words, then the distinct pairs of these.
            owners = np.repeat(np.arange(len(found)), sizes)
            once_each = np.unique(owners * max(len(number), 1) + words)
            owners, distinct = np.divmod(once_each, max(len(number), 1))
            n = got["n_links"]
            held = links[spans(n[distinct], (np.cumsum(n) - n)[distinct])]
            held = np.unique(np.repeat(owners, n[distinct]) * max(len(pairs), 1) + held) % max(len(pairs), 1)
            documents = np.bincount(held, minlength=len(pairs))
            row = [[block.column("row")[0].as_py()], [block.column("doc_id").to_pylist()],
                   *([total(name)] for name in ("n_a", "n_b", "n_groups", "n_links")), [digests],
                   [packed(words, "<i4")], [packed(doc_ends, "<i8")], [packed(links, "<i4")],
                   [packed(np.cumsum(n), "<i8")], [packed(pairs, "<i8")], [packed(documents, "<i4")]]
            types = [pa.int64()] + [pa.list_(pa.int64())] * 5 + [pa.list_(pa.string())] + [pa.binary()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, types)],
                                             names=[str(i) for i in range(13)])

    return map_arrow(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), align, BLOCKS)


def pair_rows(aligned: DataFrame) -> DataFrame:
    """(block, pair, n): in how many documents of a block a pair is linked."""
    def rows(batch: pa.RecordBatch):
        for block, pairs, documents in zip(*(c.to_pylist() for c in batch.columns)):
            pairs, documents = unpacked(pairs, "<i8"), unpacked(documents, "<i4")
            kept = np.flatnonzero(documents)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kept), block)), pa.array(pairs[kept]),
                                              pa.array(documents[kept])], names=["0", "1", "2"])

    return map_arrow(aligned.select("block", "pairs", "documents"), rows, "block long, pair long, n long")


def count_pairs(rows: DataFrame, size_b: int) -> DataFrame:
    """(pair, count, best): documents of the corpus that link a pair; best where no pair of its A token has more."""
    counts = rows.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("a", F.floor(F.col("pair") / size_b))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def align_tokens(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """One row per document: tokens, groups and links, and how common its links are in the corpus.

    ``vocabulary`` is a byte-level BPE file (A), ``model`` a byte-fallback one that puts a space before each
    text (B), so A gets that space too. A text that is null or empty, or that a tokenizer alters, has no
    tokens. Repeated rows count as documents of their own; extra columns are ignored.
    """
    import sentencepiece
    spark = docs.sparkSession
    size_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    path = new_run_dir(spark, "token-alignment")
    align_blocks(docs, vocabulary, model).write.parquet(path + "/blocks")
    aligned = spark.read.parquet(path + "/blocks")
    pair_rows(aligned).write.parquet(path + "/pairs")
    rows = spark.read.parquet(path + "/pairs")

    def gather(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("pair").to_numpy())
        values = [packed(table.column(c).to_numpy()[order], t) for c, t in (("pair", "<i8"), ("count", "<i8"), ("best", "i1"))]
        return pa.table([table.column("block")[:1], *([v] for v in values)], names=["block", "known", "counts", "best"])

    answers = rows.select("block", "pair").join(count_pairs(rows, size_b), "pair").groupBy("block").applyInArrow(
        gather, "block long, known binary, counts binary, best binary")

    def finish(batch: pa.RecordBatch):
        for row in batch.to_pylist():
            sums = []
            for name, dtype in (("best", "i1"), ("counts", "<i8")):
                if row[name] is None:  # no document of the block has tokens
                    sums.append(np.zeros(len(row["doc_ids"]), np.int64))
                    continue
                values = np.zeros(len(unpacked(row["pairs"], "<i8")), np.int64)
                values[np.searchsorted(unpacked(row["pairs"], "<i8"), unpacked(row["known"], "<i8"))] = unpacked(row[name], dtype)
                upto = np.concatenate([[0], np.cumsum(values[unpacked(row["links"], "<i4")])])
                of_word = np.diff(upto[unpacked(row["word_ends"], "<i8")], prepend=0)
                upto = np.concatenate([[0], np.cumsum(of_word[unpacked(row["words"], "<i4")])])
                sums.append(np.diff(upto[unpacked(row["doc_ends"], "<i8")], prepend=0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[c], pa.int64()) for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
                + [pa.array(s) for s in sums] + [pa.array(row["digests"], pa.string())], names=[str(i) for i in range(8)])

    return map_arrow(aligned.drop("documents").join(answers, "block", "left"), finish,
                     "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                     "groups_sha256 string")


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How all documents' tokens by a byte-level and a byte-fallback vocabulary correspond."""
    return align_tokens(read_corpus(spark, sf_dir, "documents"), read_vocabulary("byte_bpe_50k.json"),
                        read_vocabulary("piece_bpe_32k.model"))
