"""Shared helpers: table reading, byte views of Arrow text, word hashing, samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Text handled at once inside a task.  Working arrays take up to about 60
# bytes per text byte, so this bounds a task's memory; a single longer
# document is handled alone.
SLICE_BYTES = 2 << 20

# Parts of a class that are sampled apart at first; a power of two.
SAMPLE_PARTS = 256

# The six ASCII white-space bytes that separate words.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_bytes(column: str) -> Column:
    """The text as UTF-8 bytes; a null text is empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def id_fold(column: str, folds: int) -> Column:
    """crc32 of the id written as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches so that the binary ``column`` holds about ``max_bytes`` each.

    Yields (batch, data, bounds): document i is ``data[bounds[i]:bounds[i + 1]]``.
    """
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        if pa.types.is_large_binary(values.type):
            kind = np.int64
        else:
            kind = np.int32
        n = len(values)
        if n == 0:
            continue
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, kind)[values.offset:values.offset + n + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < n:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1)
            end = min(end, n)
            low, high = bounds[at], bounds[end]
            yield batch.slice(at, end - at), data[low:high], bounds[at:end + 1] - low
            at = end


def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each document and one past the last) of all words.

    Words are runs of bytes other than ASCII white space; they never cross documents.
    """
    inside = np.ones(256, bool)
    inside[list(SPACES)] = False
    inside = inside[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    start[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (splitmix64's finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHasher:
    """64-bit hashes of many spans of one buffer, from one running sum.

    A span's hash is the polynomial of its bytes (each first mapped to a
    random value) in an odd base modulo 2**64, scrambled with its length.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, data: np.ndarray, seed: int = 1):
        n = len(data) + 1
        base = np.uint64(self.BASE)
        inverse = np.uint64(pow(self.BASE, -1, 1 << 64))
        values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.inverse = np.full(n, inverse, np.uint64)
        self.inverse[0] = 1
        np.cumprod(self.inverse, out=self.inverse)
        self.total = np.zeros(n, np.uint64)
        np.cumsum(values[data] * powers[:-1], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = (self.total[ends] - self.total[starts]) * self.inverse[starts]
        return mix(spans + (ends - starts).astype(np.uint64))


def bounded_sample(rows: DataFrame, id_column: str, class_column: str, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each class, chosen by a hash of the id.

    For fitting classifiers only: everything that is scored is scored whole.
    Many tasks each choose from a part of a class before one chooses from
    what they kept, so a large class meets in no single task.
    """
    rows = rows.withColumn("_draw", F.xxhash64(id_column)).withColumn("_part", F.col("_draw").bitwiseAND(SAMPLE_PARTS - 1))
    for group in ([class_column, "_part"], [class_column]):
        order = Window.partitionBy(*group).orderBy("_draw", id_column)
        rows = rows.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= per_class)
    return rows.drop("_rank", "_draw", "_part")
