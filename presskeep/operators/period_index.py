"""Stored articles by time: an index partitioned by month, and lists of any period from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Update times are written yyyyMMddHHmmss.
MONTH, DAY = 10**8, 10**6

INDEX_SCHEMA = "category_id bigint, article_no string, update_time bigint, headline string, month bigint"


def write_time_index(stored_metadata: DataFrame, stored_content: DataFrame, path: str) -> None:
    """Write the complete articles that have a category and an update time, one partition for each month.

    Files are sorted by category and time, so a search for one category
    skips the others' row groups.  A month with very many articles is
    written by several tasks.
    """
    articles = (stored_metadata.filter("category_id IS NOT NULL AND update_time IS NOT NULL")
                .select("category_id", "article_no", "update_time")
                .join(stored_content.select("article_no", "headline"), "article_no")
                .withColumn("month", F.call_function("div", "update_time", F.lit(MONTH))))
    (articles.repartitionByRange("month", "update_time", "article_no").sortWithinPartitions("month", "category_id", "update_time")
     .write.partitionBy("month").parquet(path))


def articles_in_period(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Articles updated from ``start`` up to but not including ``end``, ranked by category, most recent first.

    Only the period's months are read.  Articles are ranked within their day
    and days by their counts, so a large category is not ordered by one task.
    """
    found = (spark.read.schema(INDEX_SCHEMA).parquet(path)
             .filter(F.col("month").between(start // MONTH, (end - 1) // MONTH))
             .filter((F.col("update_time") >= start) & (F.col("update_time") < end))
             .withColumn("day", F.call_function("div", "update_time", F.lit(DAY))))
    later_days = Window.partitionBy("category_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = (found.groupBy("category_id", "day").agg(F.count(F.lit(1)).alias("n"))
            .select("category_id", "day", F.coalesce(F.sum("n").over(later_days), F.lit(0)).alias("later")))
    within = Window.partitionBy("category_id", "day").orderBy(F.col("update_time").desc(), F.col("article_no").desc())
    return (found.withColumn("place", F.row_number().over(within)).join(days, ["category_id", "day"])
            .select("category_id", (F.col("later") + F.col("place")).cast("int").alias("rank"), "article_no", "update_time", "headline"))
