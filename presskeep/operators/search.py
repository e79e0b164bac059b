"""Full-text search of stored articles: an index of terms, and relevance scores from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_BREAK = r"[^\p{L}\p{Nd}]+"
# Chinese and Japanese text has no spaces between words, so its pairs of characters are the terms.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]"
# Partitions of the index, by a hash of the term.
TERM_BUCKETS = 64
# How fast repeats of a term stop counting, and how far long articles are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75

POSTINGS_SCHEMA = "term string, article_no string, n bigint, length int, bucket int"


def search_terms(text: Column) -> Column:
    """The text's terms in order, repeats kept: lower-cased words, or pairs of characters of unspaced ones."""
    def split(piece: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.length(piece) - 1), lambda at: F.substring(piece, at, F.lit(2)))
        return F.when((F.length(piece) >= 2) & piece.rlike(UNSPACED), pairs).otherwise(F.array(piece))

    return F.flatten(F.transform(F.filter(F.split(F.lower(text), WORD_BREAK), lambda piece: piece != ""), split))


def term_bucket(term: str) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_BUCKETS)).cast("int")


def write_search_index(stored_metadata: DataFrame, stored_content: DataFrame, path: str) -> None:
    """Write the terms of every article in both store tables, and the articles' number and mean length."""
    text = F.concat_ws(" ", F.coalesce("headline", F.lit("")), F.coalesce("text", F.lit("")))
    articles = (stored_content.join(stored_metadata, "article_no", "left_semi").select("article_no", search_terms(text).alias("terms"))
                .withColumn("length", F.size("terms")))
    articles.agg(F.count(F.lit(1)).alias("articles"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")
    postings = (articles.select("article_no", "length", F.explode("terms").alias("term"))
                .groupBy("term", "article_no", "length").agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", term_bucket("term")))
    # A range of terms and articles goes to each task, so a common term is written by several.
    (postings.repartitionByRange("bucket", "term", "article_no").sortWithinPartitions("bucket", "term")
     .write.partitionBy("bucket").parquet(f"{path}/postings"))


def search_articles(spark: SparkSession, path: str, searches: list[str]) -> DataFrame:
    """(search, article_no, score) of the articles that hold any term of a search, by the index alone.

    A term weighs more the fewer articles hold it; its repeats in an article
    count less and less, and less in a long article than in a short one.
    """
    asked = (spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
             .select("search", F.explode(F.array_distinct(search_terms(F.col("search")))).alias("term"))
             .withColumn("bucket", term_bucket("term")))
    wanted = asked.select("term", "bucket").distinct().collect()
    found = (spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings")
             .filter(F.col("bucket").isin({row.bucket for row in wanted}) & F.col("term").isin({row.term for row in wanted})))
    total, mean_length = spark.read.parquet(f"{path}/totals").first()
    held = found.groupBy("term").agg(F.count(F.lit(1)).alias("held"))
    rarity = F.log1p((F.lit(total) - F.col("held") + 0.5) / (F.col("held") + 0.5))
    slowed = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean_length or 1.0))
    score = rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + slowed)
    return (asked.select("search", "term").join(held, "term").join(found, "term")
            .groupBy("search", "article_no").agg(F.sum(score).alias("score")))
