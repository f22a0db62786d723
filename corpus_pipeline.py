"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and read
back as the next stage's documents. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, packing, quality, secret_scan, similarity
from tidemark.llm.corpus import read_corpus, read_vocabulary
from tidemark.operators.joins import broadcast_if_small

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_QUALITY = 0.3


# What decisions on a document are filed under: its id, or a hash of the text where it has none.
KEY = "coalesce(doc_id, xxhash64('text', text))"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.expr(KEY).alias("doc_id"), "text")


def _filed(ids: DataFrame, name: str) -> DataFrame:
    """Ids stored once, so that they aren't found again, and broadcast where they are few."""
    return broadcast_if_small(similarity.stored(ids.select(F.col("doc_id").alias("_key")), name))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is rejected."""
    return docs.select(*COLUMNS).join(_filed(rejected, "rejected"), F.expr(KEY + " = _key"), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and empty texts are scored like any other; without labels the classifier accepts all.
    """
    weights = quality.fit_quality(read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels"))
    return _without(docs, quality.score_quality(_keyed(docs), weights).where(F.col("score") < LEAST_QUALITY))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of rows that repeat both id and text, one stays. Texts without words are in no group and stay.
    """
    groups = similarity.stored(similarity.near_duplicates(_keyed(docs)), "groups")
    kept = _without(docs, groups.where("doc_id <> component_id"))
    repeated = _filed(groups.groupBy("doc_id").count().where("count > 1"), "repeated")
    return kept.join(repeated, F.expr(KEY + " = _key"), "left_anti").unionByName(
        kept.join(repeated, F.expr(KEY + " = _key"), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; an empty benchmark keeps all."""
    found = decontamination.contaminated_documents(_keyed(docs), read_corpus(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a placeholder for each secret; a null text stays null."""
    return secret_scan.redact_documents(docs).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in training sequences of 2048 tokens.

    A null or empty text is a piece that holds the separator alone.
    """
    return packing.pack_documents(docs, read_vocabulary("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = similarity.stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
