"""Line-first quality rules: clean a text line by line, then judge what is left.

Every line is tested for punctuation, navigation and boilerplate. Failing lines are removed; a text
that loses too much of itself is rejected. Two rules on the whole text come before: it must have
enough words, and not too many of them may lie in repeated five-word windows.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import blocks, map_arrow, read_corpus

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
SENTENCE_END = re.compile(rb"[.!?:;\"')\]]$|\xe2\x80\xa6$|\xe2\x80\x9d$|\xc2\xbb$|\xe3\x80\x82$|\xef\xbc[\x81\x9f]$")
BOILERPLATE = re.compile(
    rb"all rights reserved|licensed under|terms of (use|service)|privacy policy|cookie (policy|settings)"
    rb"|accept (all )?cookies|subscribe to our newsletter|enable javascript|click here|lorem ipsum", re.I)

LICENCE = re.compile(rb"all rights reserved|licensed under", re.I)


def line_fails(line: bytes) -> str | None:
    """The rule that a line with at least one word breaks, or None.

    navigation: three separators or more, and one for every four words; boilerplate: a stock phrase
    in a line of at most 30 words; punctuation: more than one symbol for every three words, or a
    short line of more than one word that doesn't end like a sentence.
    """
    n = len(line.split())
    separators = sum(line.count(bytes([c])) for c in b"|>") + line.count(b"\xc2\xbb")
    if separators >= 3 and 4 * separators >= n:
        return "navigation"
    if n <= 30 and BOILERPLATE.search(line):
        return "boilerplate"
    if 3 * (len(line) - len(line.translate(None, SYMBOLS))) > n:
        return "punctuation"
    if 1 < n < 5 and not SENTENCE_END.search(line.rstrip()):
        return "punctuation"
    return None


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside windows of ``size`` words that occur at least twice in the text."""
    if len(words) <= size:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + ids[k:len(ids) - size + 1 + k]
        windows ^= windows >> np.uint64(31)
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def judge_lines(docs: DataFrame, min_words: int = 10, max_repeated_pct: int = 20, max_lost_pct: int = 50,
                with_text: bool = False) -> DataFrame:
    """Counts and verdict of every document; with ``with_text`` also its cleaned text.

    ``kept`` is false when the text has fewer than ``min_words`` words, when more than
    ``max_repeated_pct`` per cent of its words repeat, or when cleaning removes more than
    ``max_lost_pct`` per cent of its word characters. One removed licence line doesn't count there, so
    that a short text isn't rejected for it. A null or empty text has no words.
    """
    def judge(batch: pa.RecordBatch):
        for block in blocks(batch):
            rows, cleaned = [], []
            characters = pc.fill_null(pc.utf8_length(block.column("text")), 0).to_pylist()
            for n_chars, text in zip(characters, block.column("text").cast(pa.binary()).to_pylist()):
                text = text or b""
                words = text.split()
                lines = [line for line in text.split(b"\n") if line.strip()]
                bare = len(text.translate(None, WHITE_SPACE))
                good = [line for line in lines if not line_fails(line)]
                left = sum(len(line.translate(None, WHITE_SPACE)) for line in good)
                licence = next((line for line in lines if LICENCE.search(line) and line_fails(line)), b"") if left else b""
                judged_size = bare - len(licence.translate(None, WHITE_SPACE))
                rows.append((len(words), n_chars - len(text) + bare, len(text) - len(text.translate(None, SYMBOLS)),
                             len(lines) - len(set(lines)), repeated_words(words), 100 * (judged_size - left)
                             <= max_lost_pct * judged_size))
                cleaned.append(b"\n".join(good).decode() if with_text else None)
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *map(pa.array, columns), pa.array(cleaned, pa.string())],
                names=[str(i) for i in range(8)])

    judged = map_arrow(docs.select("doc_id", "text"), judge,
                       "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                       "n_repeat_words long, enough_left boolean, clean_text string")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_pct * F.col("n_words"))
    result = judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("enough_left"))
    return result.drop("enough_left", *([] if with_text else ["clean_text"]))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return judge_lines(read_corpus(spark, sf_dir, "documents"))
