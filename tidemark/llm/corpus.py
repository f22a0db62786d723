"""The corpus tables and small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import prepare
from tidemark.sources.tables import spread, table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}

# Characters of text that a Python worker turns into words at a time; bounds its memory.
BLOCK_CHARS = 1_000_000
BLOCK_ROWS = 50_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table with its declared schema, spread over the cores when it is a single file."""
    prepare(spark)
    return spread(spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)))


def map_arrow(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` of a function over single batches, with the result cast to ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    target = to_arrow_schema(T._parse_datatype_string(schema))
    prepare(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for out in fn(batch):
                yield pa.RecordBatch.from_arrays(
                    [column.cast(field.type) for column, field in zip(out.columns, target)], schema=target)
        pa.default_memory_pool().release_unused()  # the worker stays while other steps need the memory

    return df.mapInArrow(run, schema)


_WORKER: dict = {}


def once(key: tuple, build: Callable):
    """``build()``, kept for the life of this Python worker, which runs many tasks."""
    if key not in _WORKER:
        _WORKER[key] = build()
    return _WORKER[key]


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_CHARS) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text and at most BLOCK_ROWS rows each.

    A longer text gets its own slice.
    """
    start, total = 0, 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
        if total and total + n > size or i - start == BLOCK_ROWS:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if batch.num_rows > start:
        yield batch.slice(start)


def packed(values: np.ndarray, dtype: str) -> bytes:
    """An array as compressed bytes, with its length before them; ``unpacked`` gives it back."""
    data = np.asarray(values).astype(dtype).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), dtype)


def spans(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one stretch after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer file in ``folder`` (by default the one TOKENIZER_DIR names).

    The driver reads the file and ships its bytes, so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
