"""Benchmark passages in documents, found by a suffix automaton of the benchmark's items.

Words are runs of digits, ASCII letters (case ignored) and characters
beyond ASCII.  A window is ten successive words of an item, or all words of
a shorter item.  Every occurrence of a window in a document is found, and
the words it covers are hit.

The automaton holds a shard of the items, of about ``SHARD_WORDS`` words;
a larger benchmark is searched shard by shard while the documents pass
once.  Documents are never shuffled.  Only stretches whose successive words
also stand side by side in some item are walked through the automaton;
elsewhere no window fits.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presskeep.llm.common import read_table, slices, text_bytes
from presskeep.llm.suffix_automaton import SuffixAutomaton
from presskeep.llm.words import split_words, word_bytes
from presskeep.operators.common import stage

WINDOW = 10
# Words of items that one automaton takes; it needs a few hundred bytes for each.
SHARD_WORDS = 100_000
# Longer items are cut into pieces of so many words, which overlap so that no window is lost.
PIECE_WORDS = 1_000
# Documents of which a larger share of words is hit are dropped as a whole.
MAX_SHARE = 0.5

WORD_TABLE = word_bytes(b"0123456789abcdefghijklmnopqrstuvwxyz")

SPANS = "array<struct<first:int,last:int,start:bigint,stop:bigint>>"


def item_pieces(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Words of the items as (item, piece, words); an item without words gives no row.

    ``item`` is the id as text, '' for a null one.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in slices(batches, "_bytes"):
            words, _, _, firsts = split_words(data, bounds, WORD_TABLE)
            yield pa.record_batch([batch.column("item"), pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), words)],
                                  names=["item", "words"])

    named = F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item")
    split_items = items.select(named, text_bytes(text).alias("_bytes")).mapInArrow(split, "item string, words array<binary>")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)), F.lit(PIECE_WORDS - WINDOW + 1))
    return (split_items.filter(F.size("words") > 0).select("item", "words", F.explode(starts).alias("piece"))
            .select("item", "piece", F.slice("words", F.col("piece") + 1, PIECE_WORDS).alias("words")))


class BenchmarkShard:
    """Some items' vocabulary, pairs of neighbouring words and automaton."""

    def __init__(self, pieces: pa.Table):
        lists = pieces["words"].combine_chunks()
        if isinstance(lists, pa.ChunkedArray):
            lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], pa.list_(pa.binary()))
        coded = lists.flatten().dictionary_encode()
        self.vocabulary, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(int)
        texts = np.split(codes, ends[:-1]) if len(ends) else []
        pairs = [self.pair(t[:-1], t[1:]) for t in texts]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        self.automaton = SuffixAutomaton(zip(pieces["item"].to_pylist(), [t.tolist() for t in texts]), WINDOW)

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * len(self.vocabulary) + right

    def stretches(self, words: pa.Array, firsts: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """(first word, word numbers) of the stretches in which a window may occur; none crosses a document's end."""
        if not len(self.vocabulary) or not len(words):
            return
        codes = pc.fill_null(pc.index_in(words, self.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        joined = np.zeros(len(codes) + 1, bool)
        if len(self.pairs):
            keys = self.pair(codes[:-1], codes[1:])
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            joined[1:-1] = (self.pairs[at] == keys) & (codes[:-1] >= 0) & (codes[1:] >= 0)
        joined[firsts] = False
        edges = np.flatnonzero(~joined)
        likely = (np.diff(edges) >= self.automaton.shortest) & (codes[edges[:-1]] >= 0)
        for start, end in zip(edges[:-1][likely].tolist(), edges[1:][likely].tolist()):
            yield start, codes[start:end].tolist()


def benchmark_shards(items: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[BenchmarkShard]:
    """The items in shards of about ``SHARD_WORDS`` words; one empty shard if there are no words."""
    pieces = stage(item_pieces(items, item_id, text), "benchmark-pieces")
    total = pieces.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_WORDS))
    for shard in range(shards):
        yield BenchmarkShard(pieces.filter(F.pmod(F.xxhash64("item", "piece"), F.lit(shards)) == shard).toArrow())


def _runs(hit: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, one past the last) of the runs of hit words, none across a document's end."""
    before, after = np.r_[False, hit], np.r_[hit, False]
    start, end = after & ~before, before & ~after
    inner = firsts[1:-1]
    both = inner[before[inner] & after[inner]]
    start[both] = end[both] = True
    return np.flatnonzero(start), np.flatnonzero(end)


def _search(documents: DataFrame, shard: BenchmarkShard, keep: list[str]) -> DataFrame:
    """``keep`` columns, text bytes, number of words, hit spans and items: those found before and in this shard."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in slices(batches, "_bytes"):
            words, starts, ends, firsts = split_words(data, bounds, WORD_TABLE)
            cover = np.zeros(len(words) + 1, np.int64)
            items = defaultdict(set)
            for i, (spans, known) in enumerate(zip(batch.column("spans"), batch.column("items"))):
                items[i].update(known.as_py())
                for span in spans.as_py():
                    cover[firsts[i] + span["first"]] += 1
                    cover[firsts[i] + span["last"]] -= 1
            for at, codes in shard.stretches(words, firsts):
                document = int(np.searchsorted(firsts, at, "right")) - 1
                for first, last, owners in shard.automaton.find(codes):
                    cover[at + first] += 1
                    cover[at + last] -= 1
                    items[document] |= owners
            first, last = _runs(np.cumsum(cover[:-1]) > 0, firsts)
            document = np.searchsorted(firsts, first, "right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(first - firsts[document], pa.int32()), pa.array(last - firsts[document], pa.int32()),
                 pa.array(starts[first] - bounds[document]), pa.array(ends[last - 1] - bounds[document])],
                names=["first", "last", "start", "stop"])
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(document, np.arange(len(bounds))), pa.int32()), spans)
            yield pa.record_batch([*[batch.column(name) for name in [*keep, "_bytes"]], pa.array(np.diff(firsts), pa.int64()),
                                   spans, pa.array([sorted(items[i]) for i in range(len(bounds) - 1)], pa.list_(pa.string()))],
                                  names=[*keep, "_bytes", "n_words", "spans", "items"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*keep).schema)
    return documents.mapInArrow(search, f"{kinds}, _bytes binary, n_words bigint, spans {SPANS}, items array<string>")


def find_benchmark_text(documents: DataFrame, items: DataFrame, keep: list[str], text: str = "text",
                        item_id: str = "item_id") -> DataFrame:
    """``keep`` columns of every row with n_words, ``spans`` and ``items``.

    ``spans`` are the runs of hit words in order, as word numbers (first,
    one past the last) and byte places (start, stop); ``items`` the sorted
    ids, as text, of all items with a window in the document.  A null text
    has no words.  Repeated rows are searched each; items that share an id
    count as one item of several texts, those without an id as item ''.
    """
    rows = documents.select(*keep, text_bytes(text).alias("_bytes"), F.array().cast(SPANS).alias("spans"),
                            F.array().cast("array<string>").alias("items"))
    for shard in benchmark_shards(items, item_id):
        rows = _search(rows, shard, keep)
    return rows


def words_hit(spans: str = "spans") -> "F.Column":
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, span: n + span["last"] - span["first"])


def remove_benchmark_text(documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                          max_share: float = MAX_SHARE) -> DataFrame:
    """``documents`` without benchmark passages: hit spans are cut out of the text.

    A document of which more than ``max_share`` of the words is hit goes as
    a whole.  Texts without a hit stay as they are, null ones included.
    """
    packed = documents.select(text, F.struct(*[F.col(c) for c in documents.columns]).alias("_row"))
    found = find_benchmark_text(packed, items, ["_row"], text, item_id).filter(words_hit() <= max_share * F.col("n_words"))
    starts = F.concat(F.array(F.lit(0).cast("bigint")), F.col("spans.stop"))
    stops = F.concat(F.col("spans.start"), F.array(F.octet_length("_bytes").cast("bigint")))
    left = F.array_join(F.zip_with(starts, stops, lambda a, b: F.substring(
        F.col("_bytes"), (a + 1).cast("int"), (b - a).cast("int")).cast("string")), "")
    cut = F.when(F.size("spans") > 0, left).otherwise(F.col("_row")[text])
    return found.select(*[cut.alias(c) if c == text else F.col("_row")[c].alias(c) for c in documents.columns])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document.

    Returns doc_id, n_words, n_hit (words inside a window), n_items (items
    with a window in the text), items_sha256 (of their sorted ids, joined by
    commas) and contaminated.
    """
    found = find_benchmark_text(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    hit = words_hit()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
