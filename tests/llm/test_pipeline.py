"""The corpus pipeline, stage by stage, on small tables with odd rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.corpus import blocks

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
WORDS = "the river runs past old mills and quiet farms toward a cold grey sea where boats wait for spring".split()
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=60):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(90)) * r.randrange(2) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents: prose is good, lists of bars are not."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, prose(i) if i % 2 else " | ".join(prose(i, 30).split())) for i in range(600)]
    documents(spark, texts).write.parquet(path + "/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i, _ in texts] + [(None, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(path + "/labels.parquet")
    spark.createDataFrame([(1, prose(7001, 12)), (2, None), (None, "")], "item_id long, text string").write.parquet(
        path + "/benchmark.parquet")
    return path


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], DOCUMENT)


@pytest.fixture(scope="module")
def odd(spark):
    base = prose(8001)
    rows = [(1, base), (2, base + " end"), (3, prose(8002)), (3, prose(8002)), (None, prose(8003)), (None, prose(8003)),
            (None, prose(8004)), (4, None), (5, ""), (6, prose(8005, 20000)), (7, "x " + prose(7001, 12) + " y " + prose(8006))]
    return documents(spark, rows).withColumns({"_key": F.lit(1), "score": F.lit(2)}).repartition(3)


def lengths(df):
    return sorted((r.doc_id or 0, len(r.text or "")) for r in df.collect())


def test_one_of_each_group_stays(spark, odd, folder):
    kept = corpus_pipeline.keep_one_of_each_group(spark, odd, folder)
    expected = [(0, len(prose(8003))), (0, len(prose(8004))), (1, len(prose(8001))), (3, len(prose(8002))), (4, 0), (5, 0),
                (6, len(prose(8005, 20000))), (7, len("x  y ") + len(prose(7001, 12)) + len(prose(8006)))]
    assert kept.columns == corpus_pipeline.COLUMNS and lengths(kept) == sorted(expected)


def test_only_benchmark_texts_go(spark, odd, folder):
    kept = corpus_pipeline.drop_benchmark_texts(spark, odd, folder)
    assert lengths(kept) == lengths(odd.where("doc_id is null or doc_id <> 7"))


def test_rejected_quality_goes(spark, odd, folder):
    bad = " | ".join(prose(9001, 30).split())
    more = odd.select(*corpus_pipeline.COLUMNS).unionByName(documents(spark, [(8, bad), (None, bad)]))
    kept = corpus_pipeline.keep_good_quality(spark, more, folder)
    assert lengths(kept.where("length(text) > 0")) == lengths(odd.where("length(text) > 0"))


def test_all_stages(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == set(range(1, 600, 2))
    assert pieces.where("size(ids) <> length or offset + length > 2048").isEmpty()


def test_stages_without_documents(spark, odd, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.where("false"), folder).isEmpty()


def test_blocks_hold_all_rows():
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"text": [None] * 120_000 + ["a" * 900_000] * 3 + ["b"]})
    sizes = [b.num_rows for b in blocks(batch)]
    assert sum(sizes) == batch.num_rows and max(sizes) == 50_000
