"""Small helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, without copying, and the n + 1
    offsets between them. Nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[ends[0]:ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, most_bytes: int):
    """Ranges of rows that hold about ``most_bytes`` each (one row at least)."""
    start, n = 0, len(offsets) - 1
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        stop = min(max(stop, start + 1), n)
        yield start, stop
        start = stop


def in_parts(batches: Iterator[pa.Array], most_bytes: int) -> Iterator[pa.Array]:
    """The rows of batches of texts, or of lists of 32-bit integers, in parts of
    about ``most_bytes`` (one row at least).

    A worker that hands on the result of each part needs memory for one part,
    whatever the size of a batch.
    """
    for batch in batches:
        if pa.types.is_list(batch.type):
            sizes = np.asarray(batch.value_lengths().fill_null(0), np.int64) * 4
        else:
            sizes = np.asarray(pc.binary_length(batch).fill_null(0), np.int64)
        for start, stop in slices(np.concatenate([[0], np.cumsum(sizes)]), most_bytes):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def broadcast_if_small(rows: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Marks a written, narrow table for broadcasting if it has few enough rows.

    Joining whole texts with a short list of ids then needs no shuffle of the
    texts; a longer list is joined by sorting both sides.
    """
    return F.broadcast(rows) if rows.count() <= most_rows else rows
