"""Helpers shared by the operators that read texts in Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.workspace import Workspace, checkpoint_root

SLICE_BYTES = 8 << 20


def packed_rows(rows: DataFrame, text: str = "text") -> DataFrame:
    """The text of each row as ``text`` and the whole row as the struct ``row``.

    Operators add their columns beside the struct, so no column of the
    input can clash with one of theirs.
    """
    return rows.select(F.col(text).cast("string").alias("text"), F.struct("*").alias("row"))


def content_key(document: str, text: str) -> list[Column]:
    """A 128-bit key of a document's id and text as two longs, never null.

    Rows that repeat both id and text share a key and are one document.
    """
    return [
        F.xxhash64(F.col(document), F.col(text)).alias("key_a"),
        F.xxhash64(F.lit(1), F.col(text), F.lit(2), F.col(document)).alias("key_b"),
    ]


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, under a name used once."""
    spark = rows.sparkSession
    folder = Workspace(spark, f"{checkpoint_root(spark)}/llm")
    return folder.table(f"{name}-{uuid.uuid4().hex}", lambda: rows)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes; a longer text stands alone."""
    texts = batch.column(column)
    lengths = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def byte_texts(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
