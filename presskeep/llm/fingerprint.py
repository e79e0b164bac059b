"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash of the last seven bytes decides where a piece ends, so an
edit changes only the pieces it touches.  Each piece adds one character to
the signature.  The piece length doubles until a text has at most 64
pieces; a fingerprint holds the signature at that length and at the next,
so texts of somewhat different sizes still share one, and likeness is one
minus the edit distance of the signatures at a shared length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presskeep.llm.common import SpanHasher, mix, read_table, text_bytes

WINDOW = 7
MAX_PIECES = 64
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
CHUNK_BYTES = 1 << 21


def fingerprints(texts: list[bytes]) -> list[str]:
    """``level:signature:signature`` of each text; equal texts have equal fingerprints."""
    out: list[str] = []
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= CHUNK_BYTES):
            size += len(texts[end])
            end += 1
        out += _fingerprints(texts[at:end])
        at = end
    return out


def _fingerprints(texts: list[bytes]) -> list[str]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)
    wide = np.zeros(len(data) + 8, np.uint64)
    wide[:len(data)] = data
    two = (wide[:-1] << np.uint64(8)) | wide[1:]
    four = (two[:-2] << np.uint64(16)) | two[2:]
    seven = mix((four[:-4] << np.uint64(24)) | (four[4:] >> np.uint64(8)))
    # A run of one byte would end a piece everywhere; only its first window in a text may.
    first = np.r_[True, seven[1:] != seven[:-1]]
    first[bounds[:-1][bounds[:-1] < len(first)]] = True
    ends = np.flatnonzero(((seven & np.uint64(3)) == 0) & first)
    hashed = seven[ends]
    low = hashed & (~hashed + np.uint64(1))
    levels = np.where(low > 0, np.log2(np.maximum(low, 1).astype(np.float64)), 63).astype(np.int64)
    firsts, lasts = np.searchsorted(ends, bounds[:-1]), np.searchsorted(ends, bounds[1:] - WINDOW, "right")
    hasher = SpanHasher(data)
    cuts, kinds = [], []
    for i in range(len(texts)):
        own_ends, own = ends[firsts[i]:lasts[i]] + WINDOW, levels[firsts[i]:lasts[i]]
        reach = np.bincount(own, minlength=64)[::-1].cumsum()[::-1]
        level = 2 + int(np.argmax(reach[2:] < MAX_PIECES))
        kinds.append(level)
        for k in (level, level + 1):
            inner = own_ends[own >= k]
            cuts.append(np.unique(np.r_[bounds[i], inner, bounds[i + 1]]))
    starts = np.concatenate([c[:-1] for c in cuts])
    codes = hasher(starts, np.concatenate([c[1:] for c in cuts])) & np.uint64(63) if len(starts) else starts
    letters = np.frombuffer(ALPHABET.encode(), np.uint8)[codes.astype(np.int64)].tobytes().decode()
    at = np.r_[0, np.cumsum([len(c) - 1 for c in cuts])]
    return [f"{kinds[i]}:{letters[at[2 * i]:at[2 * i + 1]]}:{letters[at[2 * i + 1]:at[2 * i + 2]]}"
            for i in range(len(texts))]


def edit_distances(left: list[str], right: list[str]) -> np.ndarray:
    """Levenshtein distances of many pairs of short strings at once."""
    def padded(strings: list[str], filler: int) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(s) for s in strings])
        out = np.full((len(strings), max(1, int(sizes.max(initial=0)))), filler, np.uint8)
        out[np.arange(out.shape[1]) < sizes[:, None]] = np.frombuffer("".join(strings).encode(), np.uint8)
        return out, sizes

    a, a_sizes = padded(left, 0)
    b, b_sizes = padded(right, 1)
    steps = np.arange(b.shape[1] + 1, dtype=np.int16)
    row = np.tile(steps, (len(left), 1))
    found = np.where(a_sizes == 0, b_sizes, 0)
    for i in range(a.shape[1]):
        following = row + 1
        np.minimum(following[:, 1:], row[:, :-1] + (b != a[:, i:i + 1]), out=following[:, 1:])
        row = np.minimum.accumulate(following - steps, axis=1) + steps
        done = a_sizes == i + 1
        found[done] = row[done, b_sizes[done]]
    return found


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """From 0 (no shared piece length, or nothing in common) to 1 (equal) for each pair of fingerprints."""
    out = np.zeros(len(left))
    pairs: list[tuple[int, str, str]] = []
    for i, (x, y) in enumerate(zip(left, right)):
        if x == y:
            out[i] = 1
            continue
        x_level, x_low, x_high = x.split(":")
        y_level, y_low, y_high = y.split(":")
        gap = int(x_level) - int(y_level)
        if gap == 0:
            pairs += [(i, x_low, y_low), (i, x_high, y_high)]
        elif gap == -1:
            pairs.append((i, x_high, y_low))
        elif gap == 1:
            pairs.append((i, x_low, y_high))
    for at in range(0, len(pairs), 2048):
        where, a, b = map(list, zip(*pairs[at:at + 2048]))
        longest = np.array([max(len(x), len(y), 1) for x, y in zip(a, b)])
        np.maximum.at(out, where, np.minimum(1 - edit_distances(a, b) / longest, 1 - 1e-9))
    return out


COLUMNS = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def compare_with_next(ids: list, texts: list[bytes], following: list[bytes]) -> pa.RecordBatch:
    """Fingerprint each text, its edited form and the next text, and compare the first with both."""
    sizes, edited = [], []
    for own, other in zip(texts, following):
        own = own.decode("utf-8", "replace")
        swapped = len(own) // 3
        sizes.append(len(own))
        edited.append((own[:len(own) - swapped] + other.decode("utf-8", "replace")[:swapped]).encode())
    # Consecutive rows share a text: the next one of a row is the row after it.
    distinct = list({t: None for t in (*texts, *following)})
    known = dict(zip(distinct, fingerprints(distinct)))
    prints, edited_prints = [known[t] for t in texts], fingerprints(edited)
    return pa.record_batch([
        pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
        pa.array([hashlib.sha256(t).hexdigest() for t in edited]), pa.array(prints), pa.array(edited_prints),
        pa.array(likeness(prints, edited_prints)), pa.array(likeness(prints, [known[t] for t in following])),
    ], names=["doc_id", *(c.split()[0] for c in COLUMNS.split(", "))])


def _groups(rows: Iterator[tuple], limit: int = CHUNK_BYTES) -> Iterator[list[tuple]]:
    """Consecutive rows in lists of about ``limit`` bytes of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1])
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns)))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and compare it with an edited copy and with the next document.

    The next document is the one with the next smaller doc_id (null ids come
    last, repeated ids by a hash of the text), and after the last the first.
    The edited copy has its last third replaced by the start of the next
    document.  Null texts are empty.

    Documents are dealt by ranges of doc_id, so a task finds a row's next
    document beside it; only the last row of each range needs a text from
    another, and those few pairs are joined apart.
    """
    spark = documents.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes("text").alias("bytes"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("tie")]
    dealt = (rows.withColumn("tie", F.xxhash64("bytes"))
             .repartitionByRange(n, *order).sortWithinPartitions(*order)
             .select("doc_id", "bytes", F.spark_partition_id().alias("range")))

    def inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for group in _groups(_rows(batches)):
            held = ([last] if last else []) + group
            last = held[-1]
            if len(held) > 1:
                yield compare_with_next([r[0] for r in held[:-1]], [r[1] for r in held[:-1]], [r[1] for r in held[1:]])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for last in _rows(batches):
            first = first or last
        if first:
            yield pa.record_batch([pa.array([last[2]], pa.int32()), pa.array([last[0]], pa.int64()),
                                   pa.array([last[1]], pa.binary()), pa.array([first[1]], pa.binary())],
                                  names=["range", "doc_id", "last", "first"])

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(_rows(batches)):
            yield compare_with_next(*map(list, zip(*group)))

    schema = f"doc_id long, {COLUMNS}"
    ends = dealt.mapInArrow(edges, "range int, doc_id long, last binary, first binary")
    # One row for each range: what follows it, by number alone.
    ranges = ends.select("range")
    by_range = Window.orderBy("range")
    follows = ranges.select("range", F.coalesce(F.lead("range").over(by_range),
                                                F.first("range").over(by_range)).alias("after"))
    joints = (ends.select("range", "doc_id", "last").join(follows, "range")
              .join(ends.select(F.col("range").alias("after"), "first"), "after")
              .select("doc_id", "last", "first"))
    return dealt.mapInArrow(inner, schema).unionByName(joints.mapInArrow(outer, schema))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return fingerprint_documents(read_table(spark, tables_dir, "documents"))
