"""Near-duplicate headlines: short ones by leaving out a word, long ones by MinHash.

Headlines become sets of lower-cased words split on Unicode white space
(full-width spaces included).  Identical sets are grouped first (their
pairs have similarity 1), so only distinct sets are compared.

Two different sets with fewer than ``LONG_PAIR_WORDS`` words together have a
Jaccard similarity of 0.8 or more only if one is the other and one word
more.  So each such set is looked up without each of its words in turn,
which finds every similar pair and no other, however few words all
headlines are made of.

Longer pairs are found by locality-sensitive hashing.  Each
long set gets ``BANDS x ROWS`` MinHash values -- per seed, the least
seeded xxhash64 of its words, computed as plain columns over one row per
word and reduced by a hash aggregate -- and sets sharing a band's values
become candidates, kept only when their exact Jaccard
similarity reaches the threshold, so every reported pair is exact.

A band whose rows all came from the same word says only that the set holds
that word; a common word ("the") would gather a large share of all sets in
one bucket and make its pairs the bulk of the work.  Such bands are
skipped.  With 20 bands of 5 rows a pair of similarity 0.9 still becomes a
candidate with probability above 1 - (1 - 0.9^5)^19 > 0.99999, and one of
0.8 with more than 0.999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS = 20
ROWS = 5
MIN_WORDS = 3
THRESHOLD = 0.8
# Pairs of sets with fewer words in all differ by one word if they reach the threshold.
LONG_PAIR_WORDS = 18
# The shorter set of a similar pair that long has at least so many words.
LONG_SET_WORDS = 8
# Low bits of a MinHash value that hold the word's position in its set.
POSITION_BITS = 16


def headline_words(stored_content: DataFrame) -> DataFrame:
    """(article_no, words, set_key): distinct lower-cased words of headlines with three or more."""
    words = F.array_distinct(F.filter(F.split(F.lower(F.col("headline")), r"(?U)\s+"), lambda w: F.length(w) > 0))
    return (stored_content.filter(F.col("headline").isNotNull())
            .select("article_no", F.sort_array(words).alias("words"))
            .filter(F.size("words") >= MIN_WORDS)
            .withColumn("set_key", F.concat_ws("\u0001", "words")))


def _jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return inter / union


def band_keys(sets: DataFrame) -> DataFrame:
    """(set_key, band, bucket) for every informative band of every distinct word set.

    Relational MinHash: one row per (set, word) with every seeded hash as a
    plain column, then per-set minimums in a hash aggregate.  The word's
    position sits in the low bits, so a minimum also tells which word gave
    it; the hash proper is the remaining high bits.
    """
    seeds = range(BANDS * ROWS)
    high = F.lit(-(1 << POSITION_BITS))
    low = F.lit((1 << POSITION_BITS) - 1)
    words = sets.select("set_key", F.posexplode("words").alias("pos", "word"))
    hashed = words.select("set_key", *[
        F.xxhash64(F.lit(s), F.col("word")).bitwiseAND(high).bitwiseOR(F.col("pos").cast("long")).alias(f"v{s}")
        for s in seeds])
    mins = hashed.groupBy("set_key").agg(*[F.min(f"v{s}").alias(f"m{s}") for s in seeds])

    def band(b: int):
        rows = [F.col(f"m{b * ROWS + r}") for r in range(ROWS)]
        positions = [r.bitwiseAND(low) for r in rows]
        one_word = F.lit(True)
        for p in positions[1:]:
            one_word = one_word & (p == positions[0])
        return F.struct(F.lit(b).alias("band"),
                        F.xxhash64(*[F.shiftright(r, POSITION_BITS) for r in rows]).alias("bucket"),
                        (~one_word).alias("informative"))
    bands = F.array(*[band(b) for b in range(BANDS)])
    return (mins.select("set_key", F.explode(bands).alias("k"))
            .filter(F.col("k.informative")).select("set_key", "k.band", "k.bucket"))


def one_word_more(sets: DataFrame) -> DataFrame:
    """(set_a, set_b, similarity): similar sets of a short pair, where set_b is set_a and one word more."""
    def without(word: Column) -> Column:
        return F.concat_ws("\u0001", F.filter("words", lambda other: other != word))

    n_words = F.size("words")
    similarity = (n_words - 1) / n_words
    longer = (sets.filter((2 * n_words - 1 < LONG_PAIR_WORDS) & (similarity >= THRESHOLD))
              .select(F.explode(F.transform("words", without)).alias("set_a"), F.col("set_key").alias("set_b"),
                      similarity.alias("similarity")))
    return longer.join(sets.select(F.col("set_key").alias("set_a")), "set_a")


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """(set_a, set_b), set_a < set_b: distinct word sets sharing a band bucket."""
    keyed = band_keys(sets)
    left = keyed.withColumnRenamed("set_key", "set_a")
    right = keyed.withColumnRenamed("set_key", "set_b")
    return (left.join(right, ["band", "bucket"]).filter(F.col("set_a") < F.col("set_b"))
            .select("set_a", "set_b").distinct())


def near_duplicate_headlines(stored_content: DataFrame) -> DataFrame:
    """Unordered pairs of stored articles whose headline word sets have Jaccard >= 0.8."""
    arts = headline_words(stored_content)
    sets = arts.select("set_key", "words").dropDuplicates(["set_key"])
    long_sets = sets.filter(F.size("words") >= LONG_SET_WORDS)
    words_a = long_sets.select(F.col("set_key").alias("set_a"), F.col("words").alias("wa"))
    words_b = long_sets.select(F.col("set_key").alias("set_b"), F.col("words").alias("wb"))
    similar_sets = (candidate_pairs(long_sets).join(words_a, "set_a").join(words_b, "set_b")
                    .withColumn("similarity", _jaccard(F.col("wa"), F.col("wb")))
                    .filter((F.col("similarity") >= THRESHOLD) & (F.size("wa") + F.size("wb") >= LONG_PAIR_WORDS))
                    .select("set_a", "set_b", "similarity")
                    .unionByName(one_word_more(sets)))
    a = arts.select(F.col("article_no").alias("x"), F.col("set_key").alias("set_a"))
    b = arts.select(F.col("article_no").alias("y"), F.col("set_key").alias("set_b"))
    across = similar_sets.join(a, "set_a").join(b, "set_b").select("x", "y", "similarity")
    same = (a.join(b, F.col("set_a") == F.col("set_b")).filter(F.col("x") < F.col("y"))
            .select("x", "y", F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(same)
    return pairs.select(F.least("x", "y").alias("article_no_a"), F.greatest("x", "y").alias("article_no_b"),
                        F.col("similarity").cast("double").alias("similarity"))


def identical_headline_groups(stored_content: DataFrame) -> DataFrame:
    """Stored articles that share all their headline words with others, one row each.

    ``group_id`` is the least article number of the group and ``size`` its
    number of articles, so the result grows with the articles, not with
    their pairs.
    """
    arts = headline_words(stored_content).select("article_no", "set_key")
    groups = (arts.groupBy("set_key").agg(F.min("article_no").alias("group_id"), F.count(F.lit(1)).alias("size"))
              .filter(F.col("size") >= 2))
    return arts.join(groups, "set_key").select("article_no", "group_id", "size")
