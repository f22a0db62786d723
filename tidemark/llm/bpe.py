"""Byte-pair encoding of whole texts, and decoding, for vocabularies that mark the ends of words.

Encoding speculates and verifies. A greedy longest match cuts every new word into tokens at once. A
sequence of tokens is the word's true encoding exactly when no merge could have crossed the border
between any two neighbours, so all neighbours of all words are checked together, with a few NumPy
steps over the merge tables. Only words with a failing pair are merged exactly.

Words repeat, so each worker keeps the encodings of words it has seen, within a bounded number of bytes.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.corpus import blocks, map_arrow, once, read_corpus, read_vocabulary

WORD_END = "</w>"
END = "\n"  # stands for WORD_END in the text that is matched; no word holds it
CACHE_BYTES = 64_000_000
ENTRY_BYTES = 150  # what an entry takes beside its own characters
# Characters for which the patterns below are the tokenizer's own rules: white space, ASCII without
# control characters, and Latin letters up to U+017F apart from the dotted capital I.
NOT_PLAIN = re.compile("[^\t-\r -~\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017f]")
PLAIN_WORD = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-z\xdf-\u017f]+|[0-9]|[!-/:-@\\[-`{-~]+")
CHUNK = re.compile("[^\t-\r ]+")


def byte_characters() -> str:
    """The character that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves; the others get the characters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class MergeTables:
    """The merges as arrays by token id: left and right part and rank; -1 for tokens that no merge makes."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable):
        size = max(vocabulary.values()) + 1
        self.left, self.right, self.rank = (np.full(size, -1, np.int64) for _ in range(3))
        pairs = np.zeros((0, 2), np.int64)
        parts = [m.split(" ") if isinstance(m, str) else m for m in merges]
        if parts:
            pairs = np.array([(vocabulary[a], vocabulary[b]) for a, b in parts], np.int64)
            made = np.array([vocabulary[a + b] for a, b in parts], np.int64)
            if len(np.unique(made)) != len(made):
                raise ValueError("two merges of this vocabulary make the same token")
            self.left[made], self.right[made], self.rank[made] = pairs[:, 0], pairs[:, 1], np.arange(len(made))
        keys = pairs[:, 0] * size + pairs[:, 1]
        self.order = np.append(np.argsort(keys), len(keys))
        self.keys = np.append(keys[self.order[:-1]], np.iinfo(np.int64).max)
        self.size = size

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of a and b; higher than any where there is none."""
        wanted = a * self.size + b
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.order[at], len(self.keys))

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether a stays beside b: no merge crosses their border while both are put together.

        Both tokens are taken apart at the border, the latest merge first. In each state the parts that
        touch must not merge before the merge that ended the state. Of equal merges, the left one comes first.
        """
        good = self.merge_rank(a, b) == len(self.keys)
        open_ = np.flatnonzero(good)
        a, b = a[open_], b[open_]
        while len(open_):
            rank_a, rank_b = self.rank[a], self.rank[b]
            apart = np.maximum(rank_a, rank_b) >= 0
            open_, a, b, rank_a, rank_b = (v[apart] for v in (open_, a, b, rank_a, rank_b))
            split_a = rank_a > rank_b
            a, b = np.where(split_a, self.right[a], a), np.where(split_a, b, self.left[b])
            crossing = self.merge_rank(a, b)
            fits = np.where(split_a, crossing >= rank_a, crossing > rank_b)
            good[open_[~fits]] = False
            open_, a, b = open_[fits], a[fits], b[fits]
        return good


class SpeculativeEncoder:
    """Encodes texts as the tokenizer file states, with ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, vocabulary: bytes, cache_bytes: int = CACHE_BYTES):
        import ahocorasick
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        model = json.loads(vocabulary)["model"]
        if model.get("end_of_word_suffix") != WORD_END:
            raise ValueError("this encoder needs a vocabulary that marks the ends of words with " + WORD_END)
        tokens = model["vocab"]
        self.tables = MergeTables(tokens, model["merges"])
        self.ends_word = np.zeros(self.tables.size + 1, bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith(WORD_END)] + [-1]] = True
        self.matcher = ahocorasick.Automaton()
        for token, i in tokens.items():
            self.matcher.add_word(token.removesuffix(WORD_END) + END if token.endswith(WORD_END) else token, i)
        self.matcher.add_word(END, -1)  # an end that no token covers: the proposal fails
        self.matcher.make_automaton()
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.bytes_as_text = dict(enumerate(byte_characters()))
        self.cache_bytes, self.used = cache_bytes, 0
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, list[str]] = {}

    def propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches: the tokens of all words in one array, and where each word ends in it."""
        text = END.join(words) + END
        tokens = np.array([i for _, i in self.matcher.iter_long(text)], np.int64)
        return tokens, np.flatnonzero(self.ends_word[tokens]) + 1

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, which are written in the vocabulary's characters."""
        if not words:
            return []
        tokens, ends = self.propose(words)
        pairs = tokens[:-1] * (self.tables.size + 1) + tokens[1:]
        inside = ~self.ends_word[tokens[:-1]] & (tokens[1:] >= 0)
        distinct, which = np.unique(pairs[inside], return_inverse=True)
        fails = np.append(tokens < 0, False)
        fails[np.flatnonzero(inside)] |= ~self.tables.compatible(
            distinct // (self.tables.size + 1), distinct % (self.tables.size + 1))[which]
        failed = np.add.reduceat(fails[:-1], np.concatenate([[0], ends[:-1]]), dtype=np.int64) > 0
        raw = tokens.astype("<u4").tobytes()
        edges = [0, *(ends * 4).tolist()]
        exact = self.tokenizer.model.tokenize
        return [np.array([t.id for t in exact(word)], "<u4").tobytes() if bad else raw[a:b]
                for word, bad, a, b in zip(words, failed.tolist(), edges[:-1], edges[1:], strict=True)]

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens.

        A stretch with characters that the plain patterns don't cover is split by the tokenizer's own rules.
        """
        if not NOT_PLAIN.search(text):
            return PLAIN_WORD.findall(text.lower())
        words = []
        for chunk in CHUNK.findall(text):
            if not NOT_PLAIN.search(chunk):
                words += PLAIN_WORD.findall(chunk.lower())
                continue
            if chunk not in self.chunks:
                normal = self.tokenizer.normalizer.normalize_str(chunk)
                # These are in the vocabulary's characters already; the mark tells them from plain words.
                self.chunks[chunk] = [END + w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
                self.used += ENTRY_BYTES + 10 * len(chunk)
            words += self.chunks[chunk]
        return words

    def written(self, word: str) -> str:
        if word[0] == END:
            return word[1:]
        return word if word.isascii() else word.encode().decode("latin-1").translate(self.bytes_as_text)

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.used > self.cache_bytes:
            self.words.clear()
            self.chunks.clear()
            self.used = 0
        split = []
        for text in texts:
            parts = self.special_pattern.split(text) if self.special_pattern else [text]
            split.append([w for part in parts for w in ([part] if part in self.special else self.split(part))]
                         if len(parts) > 1 else self.split(text))
        new = [w for w in set().union(*split) if w not in self.words and w not in self.special]
        self.words.update(zip(new, self.encode_words([self.written(w) for w in new])))
        self.used += sum(map(len, new)) + ENTRY_BYTES * len(new)
        known = self.words | self.special if any(s in t for t in texts for s in self.special) else self.words
        return [b"".join(map(known.__getitem__, words)) for words in split]


class Decoder:
    """Texts from token ids, special tokens included, as the tokenizer file states.

    Without a decoder of its own the file joins tokens by spaces; a byte-level one gives back bytes.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.full(max(tokens.values()) + 1, "", object)
        self.tokens[list(tokens.values())] = list(tokens)
        kind = (spec.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"no decoding for {kind}")
        self.to_bytes = {ord(c): b for b, c in enumerate(byte_characters())} if kind else None

    def decode(self, ids: bytes) -> str:
        tokens = self.tokens[np.frombuffer(ids, "<u4")].tolist()
        if self.to_bytes is None:
            return " ".join(tokens)
        return "".join(tokens).translate(self.to_bytes).encode("latin-1").decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id and the token ids of every text (4 bytes each, little-endian); null and empty texts have none.

    Special tokens written in a text become that token. Repeated rows are encoded each; extra columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = ("speculative encoder", zlib.crc32(vocabulary))

    def encode(batch: pa.RecordBatch):
        encoder = once(key, lambda: SpeculativeEncoder(shared.value))
        for block in blocks(batch):
            ids = encoder.encode([t or "" for t in block.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(ids, pa.binary())], names=["0", "1"])

    return map_arrow(docs.select("doc_id", "text"), encode, "doc_id long, ids binary")


def round_trip_digests(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Decodes ``encoded`` (doc_id, ids); returns doc_id, n_tokens, and digests of the ids and of the decoded text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    key = ("token decoder", zlib.crc32(vocabulary))

    def decode(batch: pa.RecordBatch):
        decoder = once(key, lambda: Decoder(shared.value))
        for block in blocks(batch, "ids"):
            ids = block.column("ids").to_pylist()
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                pa.array([hashlib.sha256(decoder.decode(i).encode()).hexdigest() for i in ids], pa.string())],
                names=["0", "1", "2", "3"])

    return map_arrow(encoded, decode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all documents' ids and decoded texts, to compare tokenizer versions by."""
    vocabulary = read_vocabulary("word_bpe_49k.json")
    return round_trip_digests(encode_documents(read_corpus(spark, sf_dir, "documents"), vocabulary), vocabulary)
