"""Language-model scoring by prediction by partial matching.

The model is a trie of byte contexts of up to five bytes with the counts
of the bytes that follow them.  A byte is predicted from its longest known
context; if it never followed there, an escape passes to the next shorter
one, in which the bytes already ruled out are excluded.  Since the trie is
fixed once counted, a byte's probability depends only on itself and the
five bytes before it, so probabilities are worked out once for each
six-byte string of the corpus and looked up for every position.

Documents are dealt into chunks of bounded size.  A chunk sends each
distinct string and word once, with its count, and gets back their values,
so what is shuffled grows with the distinct strings of the chunks and not
with all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presskeep.llm.common import SpanHasher, id_fold, lower_ascii, read_table, slices, text_bytes, word_spans
from presskeep.operators.common import stage

ORDER = 5
# Stands before and after each text; it is no byte of UTF-8.
BORDER = 255
CHUNK_TEXT_BYTES = 12 << 20
# Text handled at once within a chunk.
SLICE = 1 << 20
# Strings that a task works out at once, or all of one context if those are more.
STRINGS_AT_ONCE = 1 << 18
FOLDS = 10
SMOOTHING = 0.1
WORD_BIT = np.int64(np.iinfo(np.int64).min)


def strings(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(each position's byte with the five before it, bounds by document); the end counts as a position."""
    n = len(bounds) - 1
    sizes = np.diff(bounds)
    text = np.full(len(data) + (ORDER + 1) * n, BORDER, np.int64)
    text[np.arange(len(data)) + np.repeat(np.arange(n) * (ORDER + 1) + ORDER, sizes)] = data
    packed = text[:len(text) - ORDER].copy()
    for i in range(1, ORDER + 1):
        packed = (packed << 8) | text[i:len(text) - ORDER + i]
    starts = np.arange(len(data) + n) + np.repeat(np.arange(n) * ORDER, sizes + 1)
    return packed[starts], bounds + np.arange(n + 1)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key of each word in lower case, bounds by document); keys of words are negative, those of strings are not."""
    data = lower_ascii()[data]
    starts, ends, firsts = word_spans(data, bounds)
    return SpanHasher(data)(starts, ends).view(np.int64) | WORD_BIT, firsts


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    return keys[firsts], np.add.reduceat(counts[order], firsts) if len(keys) else counts


def chunk_counts(table: pa.Table, with_strings: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a chunk, each with its count in the documents that teach."""
    found = []
    for batch, data, bounds in slices(table.to_batches(), "bytes", SLICE):
        teaches = batch.column("teaches").to_numpy(zero_copy_only=False)
        for keys, firsts in ([strings(data, bounds)] if with_strings else []) + [words(data, bounds)]:
            taught = np.repeat(teaches, np.diff(firsts))
            own, n = np.unique(keys[taught], return_counts=True)
            others = np.unique(keys[~taught])
            found += [(own, n), (others, np.zeros(len(others), np.int64))]
    return add_up(*(np.concatenate(c) for c in zip(*found)))


def log_probabilities(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of each string's last byte given those before it.

    ``keys`` hold all strings that share the two bytes before the last;
    ``pairs`` counts every byte after every other in the whole corpus.
    """
    result = np.zeros(len(keys))
    open_ = np.ones(len(keys), bool)
    # What the next longer context has seen: number of bytes, and their count in the present context.
    seen_longer = np.zeros(len(keys))
    followed_longer = np.zeros(len(keys), bool)
    known = counts > 0
    longer: tuple[np.ndarray, np.ndarray] | None = None
    singles = pairs.sum(axis=0)
    for order in range(ORDER, -1, -1):
        short = keys & ((1 << (8 * (order + 1))) - 1)
        symbol = short & 255
        if order >= 2:
            tokens, n = add_up(short[known], counts[known])
        elif order == 1:
            before = np.unique((keys >> 8) & 255)
            tokens = ((before[:, None] << 8) | np.arange(256)).ravel()
            n = pairs[before].ravel()
            tokens, n = tokens[n > 0], n[n > 0]
        else:
            tokens, n = np.flatnonzero(singles), singles[singles > 0]

        def look(where: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            if not len(where):
                return np.zeros(len(wanted))
            at = np.minimum(np.searchsorted(where, wanted), len(where) - 1)
            return np.where(where[at] == wanted, values[at], 0)

        contexts, total = add_up(tokens >> 8, n)
        _, distinct = add_up(tokens >> 8, np.ones(len(tokens), np.int64))
        own_total, own_distinct = look(contexts, total, short >> 8), look(contexts, distinct, short >> 8)
        excluded = np.zeros(len(keys))
        if longer is not None:
            # Count, in this context, of the bytes that the longer context knows.
            cut = longer[0] & ((1 << (8 * (order + 1))) - 1)
            where, known_count = add_up(longer[0] >> 8, look(tokens, n, cut))
            excluded = look(where, known_count, (keys & ((1 << (8 * (order + 2))) - 1)) >> 8)
        left, kinds = own_total - excluded, own_distinct - seen_longer
        count = look(tokens, n, short)
        usable = open_ & (left > 0)
        hit = usable & (count > 0)
        # Each kind of byte gives half a count to the escape.
        result[hit] += np.log10((count[hit] - 0.5) / left[hit])
        miss = usable & ~hit
        result[miss] += np.log10(kinds[miss] / 2 / left[miss])
        open_ &= ~hit
        seen_longer, longer = own_distinct, (tokens, n)
    result[open_] -= np.log10(np.maximum(256 - seen_longer[open_], 1))
    return result


class Lookup:
    """Values by 64-bit key, for many lookups at once; unknown keys give ``missing``."""

    FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float):
        self.bits = max(4, int(4 * max(1, len(keys)) - 1).bit_length())
        self.keys, self.values = np.r_[keys, 0], np.r_[values.astype(np.float64), missing]
        self.slots = np.full(1 << self.bits, len(keys), np.int32)
        waiting = np.arange(len(keys))
        for factor in self.FACTORS:
            at = self.place(keys[waiting], factor)
            free = self.slots[at] == len(keys)
            self.slots[at[free]] = waiting[free]
            waiting = waiting[self.slots[at] != waiting]
        order = np.argsort(keys[waiting])
        self.rest = waiting[order]

    def place(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(factor)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        out = np.full(len(wanted), self.values[-1])
        waiting = np.arange(len(wanted))
        for factor in self.FACTORS:
            slot = self.slots[self.place(wanted[waiting], factor)]
            found = (self.keys[slot] == wanted[waiting]) & (slot < len(self.keys) - 1)
            out[waiting[found]] = self.values[slot[found]]
            # An empty slot proves that the key is unknown.
            waiting = waiting[~found & (slot < len(self.keys) - 1)]
        if len(self.rest) and len(waiting):
            at = np.minimum(np.searchsorted(self.keys[self.rest], wanted[waiting]), len(self.rest) - 1)
            found = self.keys[self.rest[at]] == wanted[waiting]
            out[waiting[found]] = self.values[self.rest[at[found]]]
        return out


def score_texts(documents: DataFrame, teaches, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's score under a model of the rows where the column ``teaches`` is true.

    Returns the id, n_tokens, n_known, train_tokens, base_score (smoothed
    word frequencies) and score (the model's log10 probability of the whole
    text and its end).  A null or empty text has only its end.  Repeated
    rows each teach and are scored each.
    """
    rows = documents.select(F.col(row_id).alias("id"), text_bytes(text).alias("bytes"),
                            F.coalesce(teaches, F.lit(False)).alias("teaches"))
    size, taught = rows.agg(F.sum(F.octet_length("bytes")), F.count_if("teaches")).first()
    chunks = max(1, -(-(size or 0) // CHUNK_TEXT_BYTES))
    spread = F.pmod(F.xxhash64("id", F.octet_length("bytes")), F.lit(chunks)).cast("int")
    dealt = rows.withColumn("chunk", spread).repartition("chunk")

    def count(table: pa.Table) -> pa.Table:
        keys, counts = chunk_counts(table)
        chunk = np.full(len(keys), table["chunk"][0].as_py(), np.int32)
        return pa.table({"chunk": chunk, "key": keys, "n": counts})

    counted = stage(dealt.groupBy("chunk").applyInArrow(count, "chunk int, key long, n long")
                    .groupBy("key").agg(F.sum("n").alias("n"), F.collect_list("chunk").alias("chunks")), "model-counts")
    is_string = F.col("key") >= 0
    known_words = counted.filter(~is_string & (F.col("n") > 0)).agg(F.sum("n"), F.count(F.lit(1))).first()
    train_tokens, distinct = (known_words[0] or 0) + taught, known_words[1] + (taught > 0)
    # At most 65,536 rows, whatever the corpus.
    pair_rows = (counted.filter(is_string & (F.col("n") > 0)).groupBy((F.col("key") % 65536).cast("int").alias("pair"))
                 .agg(F.sum("n").alias("n")).collect())
    pairs = np.zeros(65536, np.int64)
    pairs[[r["pair"] for r in pair_rows]] = [r["n"] for r in pair_rows]
    pairs = pairs.reshape(256, 256)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chances(table: pa.Table) -> Iterator[pa.RecordBatch]:
            found = log_probabilities(table["key"].to_numpy(), table["n"].to_numpy(), pairs)
            yield from pa.table([table["key"], pa.array(found), table["chunks"]], names=["key", "value", "chunks"]).to_batches()

        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= STRINGS_AT_ONCE:
                table = pa.Table.from_batches(held)
                contexts = (table["key"].to_numpy() >> 8) & 65535
                # The last context's strings may go on.
                cut = int(np.searchsorted(contexts, contexts[-1]))
                if cut:
                    yield from chances(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                rows = len(table) - cut
        if rows:
            yield from chances(pa.Table.from_batches(held))

    # All strings whose contexts share their last two bytes meet in one partition, one such context after the other.
    context = F.shiftright(F.col("key"), 8) % 65536
    predicted = (counted.filter(is_string).repartition(context).sortWithinPartitions(context)
                 .mapInArrow(predict, "key long, value double, chunks array<int>"))
    # A word that only one chunk has needs no answer: that chunk knows its count.
    shared = (counted.filter(~is_string & (F.size("chunks") > 1))
              .select("key", F.col("n").cast("double").alias("value"), "chunks"))
    answers = predicted.unionByName(shared).select(F.explode("chunks").alias("chunk"), "key", "value")
    columns = ("n_tokens long, n_known long, train_tokens long, base_score double, score double")
    unit = train_tokens + SMOOTHING * (distinct + 1)

    def score(texts: pa.Table, values: pa.Table) -> pa.Table:
        keys, found = values["key"].to_numpy(), values["value"].to_numpy()
        chances = Lookup(keys[keys >= 0], found[keys >= 0], 0.0)
        own_keys, own_counts = chunk_counts(texts, with_strings=False)
        # Answers come last, so they replace the chunk's own counts.
        both, n = np.r_[own_keys, keys[keys < 0]], np.r_[own_counts, found[keys < 0]]
        last = np.r_[False, True]
        order = np.argsort(both, kind="stable")
        last = np.r_[both[order][1:] != both[order][:-1], True] if len(both) else np.zeros(0, bool)
        counts = Lookup(both[order][last], n[order][last], 0.0)
        out = []
        for batch, data, bounds in slices(texts.to_batches(), "bytes", SLICE):
            keys, firsts = strings(data, bounds)
            model = np.diff(np.r_[0.0, np.cumsum(chances(keys))][firsts])
            keys, firsts = words(data, bounds)
            n = counts(keys)
            base = np.diff(np.r_[0.0, np.cumsum(np.log10((n + SMOOTHING) / unit))][firsts])
            known = np.diff(np.r_[0, np.cumsum(n > 0)][firsts])
            base += np.log10((taught + SMOOTHING) / unit)
            out.append(pa.record_batch([
                batch.column("id"), pa.array(np.diff(firsts) + 1), pa.array(known + int(taught > 0)),
                pa.array(np.full(len(base), train_tokens, np.int64)), pa.array(base), pa.array(model),
            ], names=["id", *(c.split()[0] for c in columns.split(", "))]))
        return pa.Table.from_batches(out)

    kind = dict(rows.dtypes)["id"]
    return (dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, f"id {kind}, {columns}")
            .withColumnRenamed("id", row_id))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model of nine in ten of them; ``held_out`` marks the others."""
    held_out = id_fold("doc_id", FOLDS) == 0
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
