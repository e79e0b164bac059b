"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles.  Under each of 32 random
permutations both the smallest and the largest shingle are kept, so 32
hash evaluations give 64 signature values.  Sixteen bands of four values
name buckets; documents with a similarity of 0.85 share none of them about
once in a hundred thousand times.  A lower limit takes more bands for the
same certainty.  Every link is confirmed on the full sets before components
are formed.

Copies with equal sets are one set from the start.  The first bands find
most links; the others then only have to be searched where a bucket still
holds several components.  A crowded bucket is compared in blocks by many
tasks, and a task returns only links that connect its documents, never all
similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presskeep.llm.common import SpanHasher, lower_ascii, mix, read_table, slices, text_bytes, word_spans
from presskeep.llm.components import connected_components
from presskeep.operators.common import stage

SHINGLE_WORDS = 5
# Documents are linked from this many hundredths of shared shingles, unless told otherwise.
SIMILAR_PERCENT = 85
BAND_VALUES = 4
# Chance that two documents just similar enough share no bucket.
MISSED = 1e-5
FIRST_BANDS = 3
# Shingles in a block of a crowded bucket; a small document counts as 256.
BLOCK_SHINGLES = 1 << 18
LIGHTEST = 256


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each document, as one array each."""
    data = lower_ascii()[data]
    starts, ends, firsts = word_spans(data, bounds)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * (len(bounds) - 1)
    words = SpanHasher(data)(starts, ends)
    places = np.random.default_rng(11).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
    padded = np.r_[words, np.zeros(SHINGLE_WORDS, np.uint64)]
    sums = sum(padded[i:len(words) + i] * places[i] for i in range(SHINGLE_WORDS))
    shingles = mix(sums)
    out = []
    for first, last in zip(firsts[:-1], firsts[1:]):
        if last - first >= SHINGLE_WORDS:
            out.append(np.unique(shingles[first:last - SHINGLE_WORDS + 1]))
        elif last > first:
            out.append(mix((words[first:last] * places[:last - first]).sum(keepdims=True, dtype=np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def bands_for(percent: int) -> int:
    """Bands that let documents of this similarity miss each other no more often than ``MISSED``."""
    return max(FIRST_BANDS + 1, ceil(log(MISSED) / log(1 - (percent / 100) ** BAND_VALUES)))


def least_shingles(percent: int) -> int:
    """Below this many shingles only equal sets are similar enough: one more shingle already parts them."""
    return ceil(percent / (100 - percent))


def band_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The bucket of one document in each band."""
    low, high = np.full(len(factors), ~np.uint64(0)), np.zeros(len(factors), np.uint64)
    for at in range(0, len(shingles), 1 << 15):
        permuted = shingles[at:at + (1 << 15)] * factors
        low, high = np.minimum(low, permuted.min(axis=1)), np.maximum(high, permuted.max(axis=1))
    values = np.r_[low, high].reshape(-1, BAND_VALUES)
    keys = np.arange(1, len(values) + 1, dtype=np.uint64)
    for i in range(BAND_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, i])
    return keys.view(np.int64)


def signatures(documents: DataFrame, row_id: str, text: str, n_bands: int) -> DataFrame:
    """Per row its id, number of shingles, 128-bit name of the set and buckets."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each permutation gives two values.
        permutations = n_bands * BAND_VALUES // 2
        factors = np.random.default_rng(5).integers(1, 1 << 63, (permutations, 1), dtype=np.uint64) | np.uint64(1)
        for batch, data, bounds in slices(batches, "_bytes"):
            sets = shingle_sets(data, bounds)
            names = np.array([[s.sum(dtype=np.uint64), mix(s + np.uint64(77)).sum(dtype=np.uint64)] for s in sets])
            bands = np.concatenate([band_keys(s, factors) for s in sets])
            yield pa.record_batch([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(names[:, 0].view(np.int64)), pa.array(names[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * n_bands, pa.int32()), pa.array(bands)),
            ], names=["id", "n_shingles", "name", "name2", "bands"])

    rows = documents.select(F.col(row_id).cast("long").alias("id"), text_bytes(text).alias("_bytes"))
    return rows.mapInArrow(sign, "id long, n_shingles long, name long, name2 long, bands array<long>")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys, from batches sorted by them."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = np.stack([batch.column(k).to_numpy() for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            key = tuple(values[start].tolist())
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
            last = key
    if held:
        yield pa.concat_tables(held)


def connecting_links(ids: np.ndarray, components: np.ndarray, sets: list[np.ndarray],
                     percent: int) -> list[tuple[int, int]]:
    """Links that join the different components among these documents, each checked on the full sets."""
    sizes = np.array([len(s) for s in sets])
    if len(ids) == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        similar = 100 * shared >= percent * (sizes.sum() - shared)
        return [(int(ids[0]), int(ids[1]))] if similar and components[0] != components[1] else []
    # Those of the most common component need not be compared with each other.
    names, place, counts = np.unique(components, return_inverse=True, return_counts=True)
    rows = np.flatnonzero(place != counts.argmax()) if counts.max() > 1 else np.arange(len(ids))
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    several = np.bincount(column) > 1
    number = np.cumsum(several) - 1
    kept = several[column]
    column, owner = number[column[kept]], owner[kept]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(rows), len(ids)), np.float32)
    step = 4096
    for at in range(0, int(several.sum()), step):
        low, high = np.searchsorted(column, [at, at + step])
        present = np.zeros((len(ids), step), np.float32)
        present[owner[low:high], column[low:high] - at] = 1
        shared += present[rows] @ present.T
    similar = 100 * shared >= percent * (sizes[rows, None] + sizes - shared)
    similar[np.arange(len(rows)), rows] = False
    label = np.arange(len(ids))
    while True:
        before = label.copy()
        label[rows] = np.minimum(label[rows], np.where(similar, label, len(ids)).min(axis=1))
        np.minimum(label, np.where(similar, label[rows, None], len(ids)).min(axis=0), out=label)
        if (label == before).all():
            return [(int(ids[a]), int(ids[b])) for a, b in enumerate(label) if a != b]


def bucket_links(members: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different components that meet in a bucket.

    ``members`` are (bucket, id, n_shingles, component).
    """
    weight = F.sum(F.greatest("n_shingles", F.lit(LIGHTEST)))
    mixed = (members.groupBy("bucket")
             .agg(F.min("component").alias("least"), F.max("component").alias("most"),
                  F.ceil(weight / BLOCK_SHINGLES).cast("int").alias("blocks"))
             .filter("least < most").select("bucket", "blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (members.join(mixed, "bucket").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", "id", "component", F.least("own", "other").alias("left"),
                     F.greatest("own", "other").alias("right")))
    keys = ["bucket", "left", "right"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            if len(sets) > 1:
                found = connecting_links(group["id"].to_numpy(), group["component"].to_numpy(), sets, percent)
                if found:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    return (dealt.join(shingles, "id").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(documents: DataFrame, row_id: str = "doc_id", text: str = "text",
                    percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Every row's id, n_shingles and component_id, the smallest id it is linked with directly or through others.

    Documents are linked if they share ``percent`` hundredths of their
    shingles or more; it lies between 1 and 99.
    A text of fewer than five words is one shingle; one without words, or
    null, has none and is linked with nothing.  Ids should be unique.  Rows
    that repeat an id are returned each and share its smallest component;
    rows without an id join others only through an equal set of shingles.
    """
    signed = stage(signatures(documents, row_id, text, bands_for(percent)), "shingle-signatures")
    names = ["name", "name2", "n_shingles"]
    sets = stage(signed.filter("n_shingles > 0").groupBy(*names)
                 .agg(F.min("id").alias("id"), F.any_value("bands").alias("bands")), "shingle-sets")
    members = stage(sets.filter((F.col("n_shingles") >= least_shingles(percent)) & F.col("id").isNotNull())
                    .select("id", "name", "n_shingles", F.posexplode("bands").alias("band", "bucket")), "shingle-buckets")
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    wanted = members.join(shared, "bucket").select("id", "name").distinct()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in slices(batches, "_bytes"):
            found = shingle_sets(data, bounds)
            yield pa.record_batch([batch.column("id"), batch.column("name"),
                                   pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in found], pa.int64()),
                                   pa.array([s.tobytes() for s in found], pa.binary())],
                                  names=["id", "name", "found", "shingles"])

    texts = documents.select(F.col(row_id).cast("long").alias("id"), text_bytes(text).alias("_bytes"))
    # An id given to several texts is checked against the set it stands for.
    shingles = stage(texts.join(wanted, "id").mapInArrow(extract, "id long, name long, found long, shingles binary")
                     .filter("name = found").dropDuplicates(["id", "name"]).select("id", "shingles"), "shingles")

    alone = members.withColumn("component", F.col("id"))
    links = stage(bucket_links(alone.filter(F.col("band") < FIRST_BANDS), shingles, percent), "near-links")
    found = connected_components(links)
    joined = (members.filter(F.col("band") >= FIRST_BANDS).join(found, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    more = stage(bucket_links(joined, shingles, percent), "near-links")
    final = connected_components(links.unionByName(more))
    # Equal sets follow the row that stands for them.
    labelled = (sets.select(*names, "id").join(final, "id", "left")
                .select(*names, F.coalesce("component", "id").alias("component_id")))
    return (signed.select("id", *names).join(labelled, names, "left")
            .select(F.col("id").alias(row_id), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def drop_near_duplicates(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents that have the smallest id of their group; rows without an id stay.

    Of rows that repeat both id and text one stays; different texts under
    one id all stay.
    """
    groups = stage(near_duplicates(documents, percent=percent).filter("doc_id is not null"), "near-groups")
    dropped = groups.filter("doc_id != component_id").select("doc_id")
    repeated = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("doc_id")
    once = documents.join(dropped.unionByName(repeated), "doc_id", "left_anti")
    again = documents.join(repeated.join(dropped, "doc_id", "left_anti"), "doc_id", "left_semi")
    return once.unionByName(again.dropDuplicates(["doc_id", "text"])).select(documents.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; ``kept`` marks the one that stands for its group."""
    return (near_duplicates(read_table(spark, tables_dir, "documents"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
