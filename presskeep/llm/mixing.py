"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a row of slots.  The multiples of the golden ratio, taken modulo
one, fall through the sources' cumulative weights and so give each slot a
source, with every stretch of the mix close to the weights.  A source's
documents are shuffled into one stream of words, which is cut into equal
blocks, and its n-th slot takes its n-th block.  A source whose target
exceeds its size starts its stream again.

All of it is DataFrame operations.  Running sums over a whole source are
taken in two steps, within buckets and over them, so that a source with a
large share of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presskeep.llm.common import read_table
from presskeep.operators.common import stage

# Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
# Words in the mix for each word in the documents.
MIX_SHARE = 1.5
# A source gives at most so many times its size.
MOST_REPEATS = 2
# Words that a slot holds, about.
SLOT_WORDS = 1000
GOLDEN = 0.6180339887498949
# Cells of the unit interval by which slots and sources are matched.
CELLS = 1024


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_total(rows: DataFrame, group: str, bucket: str, order: list[str], value: Column, out: str) -> DataFrame:
    """``rows`` with the sum ``out`` of ``value`` over the earlier rows of their group.

    Earlier means a smaller bucket, or the same one and earlier by ``order``.
    """
    rows = rows.withColumn("_value", value)
    over_buckets = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(group, bucket).agg(F.sum("_value").alias("_sum"))
              .select(group, bucket, F.coalesce(F.sum("_sum").over(over_buckets), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(before, [group, bucket])
            .withColumn(out, F.col("_before") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .drop("_before", "_value"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: its rank by code point (null last), size, weight and target.

    Targets share the mix by weight but stop at a source's largest share;
    what exceeds it goes to the others by weight, until none is above.
    That is one level of words per weight, at which the sources that reach
    it soonest are full.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    ranked = (sources.withColumn("source_rank", F.row_number().over(everything) - 1)
              .withColumn("weight", F.element_at(weights, F.col("source_rank") % len(WEIGHTS) + 1))
              .withColumn("most", F.col("source_size") * float(MOST_REPEATS))
              .withColumn("full_at", F.col("most") / F.col("weight")))
    by_fullness = Window.orderBy("full_at", "source_rank")
    total = F.sum("source_size").over(Window.partitionBy()) * MIX_SHARE
    earlier = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = ranked.withColumn("level", level)
    reached = F.min_by(F.when(F.col("full_at") >= F.col("level"), F.col("level")),
                       F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "source_rank")))
    return (levels.withColumn("level", reached.over(Window.partitionBy()))
            .withColumn("target", F.least(F.col("most"), F.col("weight") * F.col("level")))
            .select("source", "source_rank", "source_size", "target"))


def schedule(spark: SparkSession, sources: DataFrame, total: float) -> DataFrame:
    """The slots of the mix: slot, source_rank and the slot's place among its source's slots."""
    n = max(1, round(total / SLOT_WORDS))
    by_rank = Window.orderBy("source_rank")
    shares = (sources.filter("target > 0")
              .withColumn("high", F.sum("target").over(by_rank) / total)
              .withColumn("low", F.coalesce(F.lag("high").over(by_rank), F.lit(0.0)))
              .withColumn("high", F.when(F.lead("high").over(by_rank).isNull(), F.lit(1.0)).otherwise(F.col("high")))
              .select("source_rank", "low", "high",
                      F.explode(F.sequence(F.floor(F.col("low") * CELLS),
                                           F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell")))
    # The multiple is taken in two steps, each small enough to keep its fraction exact.
    step = 1 << 20
    point = (F.floor(F.col("id") / step) * ((GOLDEN * step) % 1) + (F.col("id") % step) * GOLDEN) % 1
    slots = (spark.range(n).select(F.col("id").alias("slot"), point.alias("point"))
             .withColumn("cell", F.floor(F.col("point") * CELLS)))
    given = (slots.join(shares, "cell").filter("point >= low and point < high")
             .select("slot", "source_rank", F.floor(F.col("slot") / 65536).alias("stretch")))
    return (running_total(given, "source_rank", "stretch", ["slot"], F.lit(1), "place")
            .select("slot", "source_rank", "place"))


def mix_sources(documents: DataFrame, row_id: str = "doc_id", text: str = "text",
                source: str = "source") -> tuple[DataFrame, DataFrame]:
    """The mix's pieces, and the documents' sizes with their sources' targets.

    Pieces are (slot, row, from_word, words): in slot order they are the
    mix, and ``row`` points to the second table's (row, id, size,
    source_size, target).  Every row of ``documents`` is a document of its
    own, repeated rows too.  A null source is a source; a text without
    words takes no part and has size 0.
    """
    spark = documents.sparkSession
    sizes = stage(documents.select(F.col(row_id).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"))
                  .withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    sources = stage(source_targets(sizes), "mix-sources")
    sized = (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
             .select("row", "id", "size", "source_rank", "source_size", "target"))
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    if total == 0:
        return sized.select(F.lit(0).cast("long").alias("slot"), "row", F.lit(0).cast("long").alias("from_word"),
                            F.lit(0).cast("long").alias("words")).limit(0), sized.drop("source_rank")
    slots = stage(schedule(spark, sources, total), "mix-slots")
    counts = slots.groupBy("source_rank").agg(F.count(F.lit(1)).alias("slots"))
    # A source too small for any slot of its own gets one at the end.
    blocks = (sources.filter("target > 0").join(counts, "source_rank", "left")
              .select("source_rank", F.round("target").cast("long").alias("words_wanted"),
                      F.ceil(F.round("target") / F.coalesce("slots", F.lit(1))).alias("block"), F.col("slots").isNull().alias("late")))
    extra = blocks.filter("late").select((F.lit(1 << 60) + F.col("source_rank")).alias("slot"), "source_rank",
                                         F.lit(0).cast("long").alias("place"))
    shuffled = (sized.filter("size > 0").withColumn("draw", F.xxhash64(F.lit("mix"), "id"))
                .withColumn("bucket", F.shiftright("draw", 52)))
    placed = running_total(shuffled, "source_rank", "bucket", ["draw", "id", "size", "row"], F.col("size"), "start")
    passes = (placed.join(blocks, "source_rank")
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
              .withColumn("from", F.col("start") + F.col("turn") * F.col("source_size"))
              .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("words_wanted")))
              .filter("from < to")
              .withColumn("place", F.explode(F.sequence(F.floor(F.col("from") / F.col("block")),
                                                        F.floor((F.col("to") - 1) / F.col("block"))))))
    begins = F.greatest("from", F.col("place") * F.col("block"))
    ends = F.least("to", (F.col("place") + 1) * F.col("block"))
    pieces = (passes.join(slots.unionByName(extra), ["source_rank", "place"])
              .select("slot", "row", (begins - F.col("from")).alias("from_word"), (ends - begins).alias("words")))
    return pieces, sized.drop("source_rank")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns doc_id, size, source_size, target (of its source) and taken,
    in which repeats count.
    """
    pieces, sized = mix_sources(read_table(spark, tables_dir, "documents"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return (sized.join(taken, "row", "left")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
