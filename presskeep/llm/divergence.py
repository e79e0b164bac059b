"""How far the sources of each language differ in their words.

A language keeps the terms that at least three of its documents hold.
Every source gives each kept term a rate, in parts per thousand million and
smoothed by one: 1 + floor(10^9 * (count + 1) / (N + V)), for N occurrences
of V kept terms.  The divergence of rate p from rate q is
floor((p - q)^2 / q).

All pairs of sources are compared at once.  A source's rate depends only on
a term's count there, its level, so the terms are dealt to blocks, and a
block becomes a matrix with one row for each term and one indicator column
for each source and level.  The matrix's transpose times itself holds, for
any two sources, how many terms stand at each pair of levels.  Pricing each
pair of levels once and weighing it by that number gives the block's share
of every divergence; the shares are summed.  All of it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presskeep.llm.common import read_table, slices
from presskeep.llm.words import split_words, word_bytes
from presskeep.operators.common import stage

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
PARTS = 1_000_000_000
# Terms of a block.  Below 2^24 a product of 32-bit indicators counts them exactly.
BLOCK_TERMS = 1_024
# Columns multiplied at once; bounds a task's memory whatever the number of sources.
BLOCK_COLUMNS = 2_048
# Distinct (language, source, term) a task gathers before it passes them on.
GATHERED_TERMS = 500_000

WORD_TABLE = word_bytes(b"abcdefghijklmnopqrstuvwxyz")


def term_counts(documents: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, term, n, documents): occurrences of each term and documents that hold it, nulls as ''."""
    def merge(parts: list[pa.Table]) -> pa.Table:
        summed = pa.concat_tables(parts).group_by(["lang", "source", "term"], use_threads=False).aggregate(
            [("n", "sum"), ("documents", "sum")])
        return summed.rename_columns({"n_sum": "n", "documents_sum": "documents"})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch, data, bounds in slices(batches, "_bytes"):
            words, _, _, firsts = split_words(data, bounds, WORD_TABLE)
            coded = words.dictionary_encode()
            n_terms = max(1, len(coded.dictionary))
            document = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
            held, n = np.unique(document * n_terms + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
            document = pa.array(held // n_terms)
            part = pa.table({
                "lang": batch.column("lang").dictionary_encode().take(document).cast(pa.string()),
                "source": batch.column("source").dictionary_encode().take(document).cast(pa.string()),
                "term": coded.dictionary.take(pa.array(held % n_terms)), "n": n, "documents": np.ones(len(n), np.int64)})
            waiting.append(merge([part]))
            rows += len(waiting[-1])
            if rows > GATHERED_TERMS:
                waiting = [merge(waiting)]
                rows = len(waiting[0])
                if rows > GATHERED_TERMS // 2:
                    yield from waiting.pop().to_batches()
                    rows = 0
        if waiting:
            yield from merge(waiting).to_batches()

    def named(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    rows = documents.select(named(language).alias("lang"), named(source).alias("source"),
                            named(text).cast("binary").alias("_bytes"))
    counted = rows.mapInArrow(count, "lang string, source string, term binary, n bigint, documents bigint")
    return (counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .withColumn("term", F.col("term").cast("string")))


def kept_terms(counts: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Counts of the terms that enough documents of a language hold, with ``total``, the language's own count."""
    everywhere = Window.partitionBy("lang", "term")
    return (counts.withColumn("total", F.sum("n").over(everywhere)).withColumn("held", F.sum("documents").over(everywhere))
            .withColumn("is_first", F.min("source").over(everywhere) == F.col("source"))
            .filter(F.col("held") >= least_documents).select("lang", "source", "term", "n", "total", "is_first"))


def rate(count: Column, occurrences: Column, vocabulary: Column) -> Column:
    """1 + floor(10^9 * (count + 1) / (occurrences + vocabulary)), with no rounding on the way; null without a vocabulary."""
    def whole(value: Column) -> Column:
        return value.cast("decimal(19,0)")

    scaled, divisor = whole(count + 1) * whole(F.lit(PARTS)), whole(occurrences + vocabulary)
    return F.when(vocabulary > 0, 1 + F.call_function("div", scaled, F.nullif(divisor, F.lit(0))))


def divergence(p, q):
    """floor((p - q)^2 / q) of whole numbers up to 10^9 + 1, which stays within 64 bits."""
    return (p - q) * (p - q) // q


def pair_shares(rates: pa.Table, sources: pa.Table) -> pa.Table:
    """One block's share of the divergence of each source from each other one.

    ``rates`` holds (source, term, p) where a source has the term; elsewhere
    the source has its least rate, ``floor`` in ``sources``.
    """
    sources = sources.sort_by("source")
    names, floors = sources["source"].combine_chunks(), sources["floor"].to_numpy()
    if not len(rates):
        own, other = np.divmod(np.arange(len(names) ** 2), max(1, len(names)))
        value = np.zeros(len(own), np.int64)
        return _named_pairs(names, own[own != other], other[own != other], value[own != other])
    term = rates["term"].combine_chunks().dictionary_encode()
    n_terms = len(term.dictionary)
    # Rate of every term in every source; each source's distinct rates become its columns.
    levels = np.repeat(floors[:, None], n_terms, axis=1)
    levels[pc.index_in(rates["source"].combine_chunks(), names).to_numpy(), term.indices.to_numpy()] = rates["p"].to_numpy()
    own_levels, places = zip(*[np.unique(row, return_inverse=True) for row in levels])
    width = np.array([len(own) for own in own_levels])
    # Neighbouring sources together fill about BLOCK_COLUMNS columns.
    groups = np.split(np.arange(len(names)), np.flatnonzero(np.diff(np.cumsum(width) // BLOCK_COLUMNS)) + 1)

    def indicators(group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.r_[0, np.cumsum(width[group])]
        matrix = np.zeros((n_terms, starts[-1]), np.float32)
        for i, start in zip(group, starts):
            matrix[np.arange(n_terms), start + places[i]] = 1
        return matrix, np.concatenate([own_levels[i] for i in group]), starts[:-1]

    found = []
    for left in groups:
        left_matrix, p, left_starts = indicators(left)
        for right in groups:
            right_matrix, q, right_starts = indicators(right)
            joint = (left_matrix.T @ right_matrix).astype(np.int64)
            row, column = np.nonzero(joint)
            priced = np.zeros_like(joint)
            priced[row, column] = joint[row, column] * divergence(p[row], q[column])
            value = np.add.reduceat(np.add.reduceat(priced, left_starts, axis=0), right_starts, axis=1)
            own, other = np.repeat(left, len(right)), np.tile(right, len(left))
            found.append(_named_pairs(names, own[own != other], other[own != other], value.ravel()[own != other]))
    return pa.concat_tables(found)


def _named_pairs(names: pa.Array, own: np.ndarray, other: np.ndarray, value: np.ndarray) -> pa.Table:
    return pa.table({"source": names.take(pa.array(own)), "item": names.take(pa.array(other)), "value": value})


def source_divergence(documents: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """Each source's divergence from the others of its language, and the terms it uses more than the language does.

    Part ``pair`` has one row for every other source, with the divergence
    summed over all kept terms.  Part ``term`` has the ``top_terms`` terms
    whose rate exceeds the language's most, by their divergence from it.
    ``rank`` counts from 1 by falling value, ties by item in byte order.
    Null texts, languages and sources count as empty text; a source without
    any kept term still is compared, and without documents there are no
    rows.  Repeated rows count as often as they stand there.
    """
    counts = stage(kept_terms(stage(term_counts(documents, text, language, source), "terms")), "kept-terms")
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.sum(F.col("is_first").cast("int")).alias("v"))
    occurring = documents.select(F.coalesce(F.col(language).cast("string"), F.lit("")).alias("lang"),
                                 F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")).distinct()
    zero = F.lit(0).cast("bigint")
    whole = Window.partitionBy("lang")
    sources = stage(occurring.join(sums, ["lang", "source"], "left")
                    .select("lang", "source", F.coalesce("n", zero).alias("occurrences"),
                            F.sum(F.coalesce("v", zero)).over(whole).alias("vocabulary"),
                            F.sum(F.coalesce("n", zero)).over(whole).alias("total_occurrences"))
                    .withColumn("floor", F.coalesce(rate(zero, F.col("occurrences"), F.col("vocabulary")), zero))
                    .withColumn("blocks", F.greatest(F.ceil(F.col("vocabulary") / BLOCK_TERMS), F.lit(1)).cast("int")), "sources")
    rated = counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "blocks", rate(F.col("n"), F.col("occurrences"), F.col("vocabulary")).alias("p"),
        rate(F.col("total"), F.col("total_occurrences"), F.col("vocabulary")).alias("q"))

    blocks = rated.select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "p")
    rosters = sources.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "floor")

    def compare(key: tuple, rates: pa.Table, roster: pa.Table) -> pa.Table:
        shares = pair_shares(rates, roster)
        return shares.add_column(0, "lang", pa.repeat(key[0].as_py(), len(shares)).cast(pa.string()))

    pairs = (blocks.groupBy("lang", "block").cogroup(rosters.groupBy("lang", "block"))
             .applyInArrow(compare, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    p, q = F.col("p"), F.col("q")
    terms = (rated.filter(p > q).select("lang", "source", F.col("term").alias("item"),
                                        F.call_function("div", (p - q) * (p - q), q).alias("value"))
             .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top_terms))
    pairs = pairs.withColumn("rank", F.row_number().over(ranked))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(columns)
            .unionByName(terms.withColumn("part", F.lit("term")).select(columns)))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence between the sources of each language over all documents: lang, source, part, item, value, rank."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
