"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are hashed by a few random projections cut into intervals; the
intervals of all projections together name a bucket.  A query visits
buckets in the order of their estimated chance to hold a near vector,
given where the query itself falls, until that chance adds up to the
wanted share and the buckets hold enough vectors.  The candidates of several tables are merged, and scores are
exact inner products.

For inner products the vectors are scaled to a length of at most one and
given one more component that brings them to one; the nearest vectors are
then those of largest inner product, whatever their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presskeep.llm.common import read_table

TABLES = 2
# Interval bounds of a projection, whose values have a standard deviation of one.
CUTS = (-1.0, 0.0, 1.0)
# Vectors a bucket holds on average; more vectors take more projections.
BUCKET_ROWS = 16384
# Estimated chance, in each table, that a visited bucket holds a given near vector.
# Two tables miss it together about once in twenty times.
VISIT_SHARE = 0.8
# Cosine of the neighbours for which chances are estimated; nearer ones are found more surely.
NEAR_COSINE = 0.2
# Vectors or queries of a bucket that one task compares at once.
BLOCK_ROWS = 16384
# Chances of a bucket for a query that a task holds at once.
CHANCES = 1 << 20


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0))


class Hashing:
    """Random projections of one table, and the order in which a query visits its buckets."""

    def __init__(self, table: int, dimension: int, projections: int, longest: float):
        rng = np.random.default_rng([table, projections])
        self.directions = rng.normal(size=(dimension + 1, projections))
        self.cuts = np.array(CUTS) + rng.uniform(-0.25, 0.25, (projections, 1))
        self.longest, self.base = longest, len(CUTS) + 1
        self.place = self.base ** np.arange(projections)
        self.cells = (np.arange(self.base ** projections)[:, None] // self.place) % self.base

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        rest = np.sqrt(np.clip(1 - (scaled ** 2).sum(axis=1), 0, 1))
        found = np.c_[scaled, rest] @ self.directions
        return ((found[:, :, None] >= self.cuts).sum(axis=2) * self.place).sum(axis=1)

    def probes(self, queries: np.ndarray, sizes: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each query the buckets to visit, likeliest first, until they hold ``wanted`` vectors or none are left."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        found = unit @ self.directions[:-1]
        normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))))
        below = normal((self.cuts - NEAR_COSINE * found[:, :, None]) / sqrt(1 - NEAR_COSINE ** 2))
        share = np.diff(below, axis=2, prepend=0.0, append=1.0)
        chance = np.ones((len(queries), len(self.cells)))
        for i in range(self.cells.shape[1]):
            chance *= share[:, i, self.cells[:, i]]
        order = np.argsort(-chance, axis=1, kind="stable")
        reached = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
        met = np.cumsum(sizes[order], axis=1)
        return [o[:1 + max(int(np.searchsorted(r, VISIT_SHARE)), int(np.searchsorted(m, min(wanted, m[-1]))))]
                for o, r, m in zip(order, reached, met)]


def best_of_block(query_ids, queries, ids, vectors, k):
    """The ``k`` best (query, vector, score) of each query against one block, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    out = []
    for at in range(0, len(queries), 256):
        rough = queries[at:at + 256] @ vectors.T
        rough[query_ids[at:at + 256, None] == ids] = -np.inf
        least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        for i, scores in enumerate(rough):
            # The matrix product may round equal vectors apart, so scores near the last place are taken anew.
            near = np.flatnonzero((scores >= least[i] - 1e-9 * max(1.0, abs(least[i]))) & np.isfinite(scores)
                                  if np.isfinite(least[i]) else np.isfinite(scores))
            exact = (vectors[near] * queries[at + i]).sum(axis=1)
            kept = np.lexsort((ids[near], -exact))[:k]
            out.append((np.full(len(kept), query_ids[at + i]), ids[near][kept], exact[kept]))
    return [np.concatenate(c) for c in zip(*out)]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, row_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product with each query: query_id, rank, vec_id, score.

    A row is no neighbour of its own id.  Vectors that are null, zero or
    hold null or non-finite components take no part, nor do those without
    an id or of another length than the longest; an id given twice counts
    once for each different vector.  A crowded bucket is compared in
    blocks by many tasks, so all its rows are candidates.
    """
    rows = usable(vectors, vector).filter(F.col(row_id).isNotNull())
    squares = F.aggregate(vector, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    n, dimension, longest = rows.agg(F.count(F.lit(1)), F.max(F.size(vector)), F.sqrt(F.max(squares))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    projections = max(1, ceil(log(max(1.0, n / BUCKET_ROWS), len(CUTS) + 1)))
    hashings = [Hashing(t, dimension, projections, longest) for t in range(TABLES)]

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)

    # Queries are weighed against all buckets, so fewer are taken at once where these are many.
    step = max(1, min(1024, CHANCES // len(hashings[0].cells)))

    def deal(choose):
        """A function that lists each row under the buckets that ``choose`` names in each table."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, step):
                    part = batch.slice(at, step)
                    values = matrix(part)
                    for table, hashing in enumerate(hashings):
                        found = choose(table, hashing, values)
                        own = np.repeat(np.arange(len(found)), [len(f) for f in found])
                        buckets = np.concatenate(found) + table * len(hashing.cells)
                        yield pa.record_batch([pa.array(buckets.astype(np.int64)), part.column(0).take(pa.array(own)),
                                               part.column(1).take(pa.array(own))], names=["bucket", "id", "vector"])
        return run

    def listed(source: DataFrame, choose) -> DataFrame:
        whole = usable(source, vector).filter(F.col(row_id).isNotNull() & (F.size(vector) == dimension))
        kind = dict(source.dtypes)[vector]
        return (whole.select(F.col(row_id).cast("long").alias("id"), F.col(vector).alias("vector"))
                .mapInArrow(deal(choose), f"bucket long, id long, vector {kind}"))

    index = listed(vectors, lambda t, h, x: h.buckets(x)[:, None])
    # One number for each bucket, of which there are far fewer than vectors.
    held = np.zeros((TABLES, len(hashings[0].cells)), np.int64)
    for row in index.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect():
        held.flat[row.bucket] = row.n
    # A query is none of its own candidates.
    probes = listed(queries, lambda t, h, x: h.probes(x, held[t], k + 1))

    def parts(dealt: DataFrame, name: str) -> DataFrame:
        return dealt.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    sizes = parts(index, "index_parts").join(parts(probes, "probe_parts"), "bucket")

    def blocks(dealt: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part of the bucket, once for each part of the other side."""
        return (dealt.join(sizes, "bucket")
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            values = table["vector"].combine_chunks()
            return table["id"].to_numpy(), values.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)

        if left.num_rows and right.num_rows:
            found = best_of_block(*columns(right), *columns(left), k)
        else:
            found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ["bucket", "index_parts", "probe_parts"]
    candidates = (blocks(index, "index_parts", "probe_parts").groupBy(*keys)
                  .cogroup(blocks(probes, "probe_parts", "index_parts").groupBy(*keys))
                  .applyInArrow(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (candidates.distinct().withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
