"""Token counts of whole texts under a byte-fallback BPE model, without encoding every text.

No piece of such a model joins a character to a following space or to a line feed, so a text falls
into pre-tokens (spaces with the word after them; line feeds) that are encoded independently. The
vocabulary strings that encode alone as exactly one token are found once, on the driver. Counting
then looks pre-tokens up in that set and runs the merges only for the rest, once per distinct one.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import blocks, map_arrow, once, read_corpus, read_vocabulary

PRE_TOKEN = re.compile(r" *[^ \n]+|\n| +")
CACHE_ENTRIES = 600_000
SPACE = "▁"  # how the model writes a space


def load_model(model: bytes):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def merge_counts(processor, pre_tokens: list[str]) -> list[int]:
    """Tokens of each pre-token in mid-text: encoded after a line feed, whose two tokens are taken off."""
    return [len(ids) - 2 for ids in processor.encode(["\n" + p for p in pre_tokens], num_threads=1)]


def whole_tokens(model: bytes) -> list[str]:
    """The vocabulary strings that encode alone as one token.

    Raises ValueError when a piece of the model spans a pre-token boundary, since counts of
    pre-tokens would then not add up to the count of the text.
    """
    processor = load_model(model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())
              if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    strings = [p.replace(SPACE, " ") for p in pieces]
    if any("\n" in s or re.search("[^ ] ", s) for s in strings):
        raise ValueError("a piece of this model spans a space or line feed inside a text")
    return [s for s, n in zip(strings, merge_counts(processor, strings)) if n == 1]


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every document; a null text is empty.

    Repeated rows are counted each; extra columns are ignored; an empty text has no tokens.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model, dict.fromkeys(whole_tokens(model) + ["\n"], 1)))
    key = ("token counts", zlib.crc32(model))

    def count(batch: pa.RecordBatch):
        whole = shared.value[1]
        processor, counts = once(key, lambda: (load_model(shared.value[0]), dict(whole)))
        for block in blocks(batch):
            texts = [t or "" for t in block.column("text").to_pylist()]
            split = [PRE_TOKEN.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
            if len(counts) > CACHE_ENTRIES:
                counts.clear()
                counts.update(whole)
            rest = [p for p in set().union(*split) if p not in counts]
            counts.update(zip(rest, merge_counts(processor, rest)))
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"),
                pc.fill_null(pc.binary_length(block.column("text")), 0),
                pa.array([sum(map(counts.__getitem__, words)) for words in split], pa.int64()),
            ], names=["doc_id", "n_bytes", "n_tokens"])

    return map_arrow(docs.select("doc_id", "text"), count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, to budget training and to find texts over the context limit."""
    return count_tokens(read_corpus(spark, sf_dir, "documents"), read_vocabulary("piece_bpe_32k.model"))
