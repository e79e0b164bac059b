"""Removal of byte strings that repeat earlier text, by suffix arrays.

Every byte covered by a 100-byte string that also starts earlier in the
corpus is removed.  Sorting all suffixes of a corpus in one array does not
scale, so equal strings are first brought together by content:

* Each 100-byte string has an anchor, its 32-byte substring of smallest
  hash.  Equal strings have equal anchors, so only strings of one anchor
  need comparing.  Neighbouring strings mostly share an anchor occurrence;
  together they form a segment.
* Equal segments of one anchor repeat each other as a whole: all but the
  first are removed.
* Where an anchor has different segments, as at the edges of a repeated
  passage, one of each kind goes into a shard.  The shard's suffix array,
  built by induced sorting, puts equal strings side by side; permuted
  common prefixes of 100 bytes or more confirm them byte by byte.
* An anchor with more different segments than a shard holds, as of a short
  line that many documents have between other text, is crowded.  Its strings
  are dealt out by their own bytes instead, and Spark sorts them, on disk if
  need be; equal ones then pass one after the other.

Copies within a task are settled there, so a passage that a large share of
all documents hold sends only a few rows of its anchor through the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presskeep.llm.common import SpanHasher, mix, read_table, slices, text_bytes
from presskeep.llm.suffix_array import common_prefixes, suffix_array
from presskeep.operators.common import stage

LENGTH = 100
ANCHOR = 32
# Bytes of segments whose suffixes are sorted together.
SHARD_BYTES = 1 << 20
SEGMENTS = "anchor long, content long, id long, tag int, start int, strings int, repeats boolean"
SETTLED = SEGMENTS + ", crowded boolean"


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, first string's place, number of strings, anchor hash, content hash) of all segments."""
    n = len(data)
    empty = tuple(np.zeros(0, np.int64) for _ in range(5))
    if n < LENGTH:
        return empty
    hasher = SpanHasher(data)
    starts = np.arange(n - ANCHOR + 1)
    anchors = hasher(starts, starts + ANCHOR)
    # The place in the low bits breaks ties and tells where the smallest hash is.
    bits = np.uint64(max(1, n.bit_length()))
    least = ((anchors >> bits) << bits) | starts.astype(np.uint64)
    width, reach = LENGTH - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n - LENGTH + 1], least[width - reach:width - reach + n - LENGTH + 1])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Only strings within one document count.
    sizes = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
    inside = np.arange(sizes.sum()) + np.repeat(bounds[:-1] - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
    if not len(inside):
        return empty
    document, place = np.repeat(np.arange(len(sizes)), sizes), place[inside]
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (document[1:] != document[:-1])])
    count = np.diff(np.r_[first, len(inside)])
    begin, at = inside[first], place[first]
    content = mix(hasher(begin, begin + count + LENGTH - 1) + (at - begin).astype(np.uint64))
    return document[first], begin - bounds[document[first]], count, anchors[at].view(np.int64), content.view(np.int64)


def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of every text; those equal to an earlier one of the same slice are marked as repeats."""
    for batch, data, bounds in slices(batches, "bytes"):
        document, start, count, anchor, content = segments(data, bounds)
        ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
        order = np.lexsort((start, tags[document], ids[document], content, anchor))
        before, after = order[:-1], order[1:]
        repeats = np.zeros(len(order), bool)
        repeats[after] = (anchor[after] == anchor[before]) & (content[after] == content[before])
        # A row given twice is one document, so its segments count once.
        kept = np.ones(len(order), bool)
        kept[after] = ((ids[document[after]] != ids[document[before]]) | (tags[document[after]] != tags[document[before]])
                       | (start[after] != start[before]))
        yield pa.record_batch([
            # Settled repeats only travel on; a hash of their place spreads them.
            pa.array(np.where(repeats, mix((ids[document] * 31 + start).view(np.uint64)).view(np.int64), anchor)[kept]),
            pa.array(content[kept]), pa.array(ids[document][kept]), pa.array(tags[document][kept], pa.int32()),
            pa.array(start[kept], pa.int32()), pa.array(count[kept], pa.int32()), pa.array(repeats[kept]),
        ], names=[c.split()[0] for c in SEGMENTS.split(", ")])


def settle_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From segments sorted by anchor, content and place: the repeats, and one of each kind where kinds differ.

    Rows come in batches; the last first-of-its-kind row and its place are
    carried over, so a group of any size passes in bounded memory.  Kinds are
    marked as crowded once those of their anchor exceed a shard.
    """
    names = [c.split()[0] for c in SEGMENTS.split(", ")]
    held: dict | None = None

    def record(rows: dict, chosen: np.ndarray | slice, crowded: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(rows[name][chosen]) for name in names] + [pa.array(crowded)],
                               names=[*names, "crowded"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in names}
        settled = rows["repeats"]
        yield record(rows, settled, np.zeros(np.count_nonzero(settled), bool))
        rows = {name: values[~settled] for name, values in rows.items()}
        if held is not None:
            rows = {name: np.r_[held[name], values] for name, values in rows.items()}
            carried = bool(held["differs"])
        else:
            carried = False
        n = len(rows["anchor"])
        if not n:
            continue
        new_anchor = np.r_[True, rows["anchor"][1:] != rows["anchor"][:-1]]
        new_kind = new_anchor | np.r_[True, rows["content"][1:] != rows["content"][:-1]]
        first = np.maximum.accumulate(np.where(new_kind, np.arange(n), 0))
        twin = np.ones(n, bool)
        for name in ("id", "tag", "start"):
            twin &= rows[name] == rows[name][first]
        repeats = ~new_kind & ~twin
        # A kind needs comparing if its anchor has another kind before or after it.
        kinds = np.flatnonzero(new_kind)
        differs = np.zeros(len(kinds), bool)
        together = ~new_anchor[kinds[1:]]
        differs[1:] |= together
        differs[:-1] |= together
        differs[0] |= carried
        rows["repeats"] = repeats
        # Bytes of the anchor's kinds up to each one, with those of earlier batches.
        sizes = rows["strings"][kinds].astype(np.int64) + LENGTH - 1
        opening = np.maximum.accumulate(np.where(new_anchor[kinds], np.arange(len(kinds)), 0))
        before = np.cumsum(sizes) - sizes
        before = before - before[opening] + np.where(opening == 0, held["before"] if held is not None else 0, 0)
        crowded = np.zeros(n, bool)
        crowded[kinds] = before + sizes > SHARD_BYTES
        # The last kind may still meet another in the next batch.
        out = np.sort(np.r_[np.flatnonzero(repeats), kinds[:-1][differs[:-1]]])
        yield record(rows, out, crowded[out])
        held = {name: values[kinds[-1:]] for name, values in rows.items()} | {
            "differs": differs[-1], "before": before[-1], "crowded": crowded[kinds[-1:]]}
    if held is not None and held["differs"]:
        yield record(held, slice(None), held["crowded"])


def repeated_strings(texts: list[bytes], counts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For all strings of all segments, in order: does an equal string start earlier?

    ``places`` rank the segments by document and start.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.r_[0, np.cumsum([len(t) for t in texts])[:-1]]
    total = int(counts.sum())
    offset = np.arange(total) - np.repeat(np.r_[0, np.cumsum(counts)[:-1]], counts)
    starts = np.repeat(begins, counts) + offset
    number = np.full(len(data) + 1, -1)
    number[starts] = np.arange(total)
    order = suffix_array(data)
    order = order[number[order] >= 0]
    # The common prefix of each string with the one before it in suffix order, kept in text order.
    prefixes = np.zeros(total, np.int64)
    prefixes[number[order[1:]]] = common_prefixes(data, order[1:], order[:-1], LENGTH)
    new = prefixes[number[order]] < LENGTH
    group = np.cumsum(new) - 1
    rank = np.repeat(places, counts)[number[order]] * (1 << 20) + offset[number[order]]
    earliest = np.minimum.reduceat(rank, np.flatnonzero(new))
    repeated = np.zeros(total, bool)
    repeated[number[order]] = rank > earliest[group]
    return repeated


def repeats_in_order(rows: pa.Table, last: pa.Table | None) -> tuple[pa.RecordBatch, pa.Table]:
    """Repeated strings among single ones sorted by bytes and place, and the first one equal to the last row.

    ``last`` is that first one of the rows before these.
    """
    if last is not None:
        rows = pa.concat_tables([last, rows])
    text = np.frombuffer(b"".join(rows["text"].to_pylist()), np.uint8).reshape(-1, LENGTH)
    new = np.r_[True, (text[1:] != text[:-1]).any(axis=1)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    # A row given twice is one document, so its strings do not repeat themselves.
    places = np.stack([rows[c].to_numpy().astype(np.int64) for c in ("id", "tag", "start")], axis=1)
    repeated = pa.array((places != places[first]).any(axis=1))
    found = rows.select(["id", "tag", "start", "strings"]).filter(repeated).combine_chunks()
    batch = pa.record_batch([pa.array(found[c].to_numpy()) for c in found.column_names], names=found.column_names)
    return batch, rows.slice(int(first[-1]), 1)


def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among segments sorted by anchor, as (id, tag, start, strings).

    After them come the single strings of crowded anchors, sorted by their bytes and place.
    """
    def settle(rows: pa.Table) -> pa.RecordBatch:
        counts = rows["strings"].to_numpy().astype(np.int64)
        ids, tags, starts = (rows[c].to_numpy() for c in ("id", "tag", "start"))
        # A row given twice has each segment twice, in one place.
        places = np.unique(np.stack([ids, tags, starts], axis=1), axis=0, return_inverse=True)[1].ravel()
        repeated = np.r_[False, repeated_strings(rows["text"].to_pylist(), counts, places), False]
        owner = np.repeat(np.arange(len(ids)), counts)
        edge = np.r_[True, owner[1:] != owner[:-1], True]
        inner = repeated[1:-1]
        opens = np.flatnonzero(inner & (~repeated[:-2] | edge[:-1]))
        closes = np.flatnonzero(inner & (~repeated[2:] | edge[1:]))
        at = owner[opens]
        begin = opens - np.r_[0, np.cumsum(counts)[:-1]][at]
        return pa.record_batch([pa.array(ids[at]), pa.array(tags[at], pa.int32()),
                                pa.array(starts[at] + begin, pa.int32()), pa.array(closes - opens + 1, pa.int32())],
                               names=["id", "tag", "start", "strings"])

    held: list[pa.Table] = []
    size = 0
    last: pa.Table | None = None
    for batch in batches:
        single = batch.column("crowded").to_numpy(zero_copy_only=False)
        whole = len(single) - int(np.count_nonzero(single))
        for at in range(whole, len(single), 1 << 14):
            found, last = repeats_in_order(pa.Table.from_batches([batch.slice(at, 1 << 14)]), last)
            yield found
        batch = batch.slice(0, whole)
        for at in range(0, batch.num_rows, 2048):
            held.append(pa.Table.from_batches([batch.slice(at, 2048)]))
            size += held[-1]["text"].nbytes
            if size >= SHARD_BYTES:
                rows = pa.concat_tables(held)
                anchors = rows["anchor"].to_numpy()
                # The last anchor's segments may go on.
                cut = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if anchors[0] != anchors[-1] else 0
                if cut:
                    yield settle(rows.slice(0, cut))
                held, size = [rows.slice(cut)], rows.slice(cut)["text"].nbytes if cut else size
    if held:
        rows = pa.concat_tables(held)
        if rows.num_rows:
            yield settle(rows)


def deal_shards(settled: DataFrame, texts: DataFrame) -> DataFrame:
    """Segments to compare with their text, by anchor; those of crowded anchors string by string, by a hash of each."""
    crowded = stage(settled.filter("crowded").select("anchor", "crowded").distinct(), "crowded-anchors")
    unsure = (settled.filter("not repeats").select("anchor", "id", "tag", "start", "strings")
              .join(crowded, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False))))
    # Only the segment's own text goes on, so that no document is copied for each string.
    cut = F.substring("bytes", F.col("start") + 1, F.col("strings") + LENGTH - 1)
    segment = unsure.join(texts, ["id", "tag"]).select("anchor", "id", "tag", "start", "strings", "crowded", cut.alias("text"))
    places = F.when(F.col("crowded"), F.sequence(F.lit(0), F.col("strings") - 1)).otherwise(F.array(F.lit(0)))
    text = F.when(F.col("crowded"), F.substring("text", F.col("at") + 1, LENGTH)).otherwise(F.col("text"))
    return (segment.withColumn("at", F.explode(places)).withColumn("text", text)
            .select(F.when(F.col("crowded"), F.xxhash64("text")).otherwise(F.col("anchor")).alias("anchor"), "id", "tag",
                    (F.col("start") + F.col("at")).alias("start"),
                    F.when(F.col("crowded"), 1).otherwise(F.col("strings")).alias("strings"), "text", "crowded"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Per document (id, tag) of ``texts`` the array ``spans`` of (start, strings) that repeat earlier text."""
    found = texts.mapInArrow(find_segments, SEGMENTS)
    settled = stage(found.repartition("anchor").sortWithinPartitions("anchor", "content", "id", "tag", "start")
                    .mapInArrow(settle_segments, SETTLED), "text-segments")
    single = F.when(F.col("crowded"), F.col("text"))
    shards = (deal_shards(settled, texts).repartition("anchor")
              .sortWithinPartitions("crowded", "anchor", single, "id", "tag", "start"))
    compared = shards.mapInArrow(sort_shards, "id long, tag int, start int, strings int")
    spans = settled.filter("repeats").select("id", "tag", "start", "strings").unionByName(compared)
    return spans.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "strings")).alias("spans"))


def remove_repeats(documents: DataFrame, keep: list[str], row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``keep`` columns of every row with ``kept_bytes``, n_bytes, n_removed and n_spans.

    Earlier means in a document of smaller id, or earlier in the same one.
    Null texts are empty, and documents under 100 bytes stay whole.  Null
    ids come last.  Rows of one id and text are one document and all keep
    what it keeps; different texts of one id come in order of a text hash.
    """
    last = F.lit((1 << 63) - 1)
    rows = documents.withColumn("_id", F.coalesce(F.col(row_id).cast("long"), last)).withColumn("_bytes", text_bytes(text))
    rows = rows.withColumn("_tag", F.hash("_bytes"))
    spans = repeated_spans(rows.select(F.col("_id").alias("id"), F.col("_tag").alias("tag"), F.col("_bytes").alias("bytes")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in slices(batches, "_bytes"):
            texts, removed, runs = [], [], []
            lists = batch.column("_spans")
            for i in range(len(bounds) - 1):
                own = data[bounds[i]:bounds[i + 1]]
                found = lists[i].values
                if found is None or not len(found):
                    texts.append(own.tobytes())
                    removed.append(0)
                    runs.append(0)
                    continue
                start, strings = (found.field(k).to_numpy() for k in (0, 1))
                depth = np.zeros(len(own) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + strings + LENGTH - 1, -1)
                gone = np.cumsum(depth[:-1]) > 0
                texts.append(own[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0]))
            yield pa.record_batch([batch.column(name) for name in keep]
                                  + [pa.array(texts, pa.binary()), pa.array(np.diff(bounds)),
                                     pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                  names=[*keep, "kept_bytes", "n_bytes", "n_removed", "n_spans"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*keep).schema)
    found = spans.select(F.col("id").alias("_id"), F.col("tag").alias("_tag"), F.col("spans").alias("_spans"))
    return (rows.select(*keep, "_id", "_tag", "_bytes").join(found, ["_id", "_tag"], "left").select(*keep, "_bytes", "_spans")
            .mapInArrow(remove, f"{kinds}, kept_bytes binary, n_bytes long, n_removed long, n_spans long"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document after removing strings that repeat earlier text."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
