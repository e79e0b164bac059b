"""Questions of time over listing crawls and downloads: what was valid, what overlapped, what lasted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presskeep.operators.listing import explode_items, latest_parsed_pages, parse_pages

DAY_SECONDS = 86_400
# Length of the time bins in which overlapping runs meet; about as long as a usual run.
BIN_SECONDS = 3_600


def time_bin(instant: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(instant) / seconds)


def download_listing_versions(asset_ledger: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """For each download attempt, the article's listing record that was valid at that moment.

    An as-of join: attempts and listings of an article stand in one order of
    time, and each attempt takes the last listing at or before it.  As one
    pinned article is listed on every page, the order is kept day by day;
    an attempt without an earlier listing on its day takes the last one of
    the days before.
    """
    wanted = ["article_no", "update_time", "short_title"]
    items = explode_items(parse_pages(listing_pages, wanted), wanted).filter(F.col("article_no").isNotNull())
    record = F.struct(F.col("fetched_at").alias("listed_at"), "page_key", "pos", "run_id", "update_time", "short_title")
    listings = items.select("article_no", F.col("fetched_at").alias("at"), record.alias("record"))
    attempts = asset_ledger.select("article_no", F.col("attempted_at").alias("at"), "attempt_id")
    events = (listings.unionByName(attempts, allowMissingColumns=True)
              .withColumn("day", time_bin(F.col("at"), DAY_SECONDS)))

    # At the same instant a listing comes before an attempt.
    order = Window.partitionBy("article_no", "day").orderBy(
        "at", F.col("attempt_id").isNotNull(), "record.page_key", "record.pos", "attempt_id").rowsBetween(Window.unboundedPreceding, 0)
    same_day = (events.withColumn("valid", F.last("record", ignorenulls=True).over(order)).filter(F.col("attempt_id").isNotNull())
                .select("attempt_id", "article_no", "day", "valid"))
    earlier_days = Window.partitionBy("article_no").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("article_no", "day").agg(F.max("record").alias("last"))
               .select("article_no", "day", F.last("last", ignorenulls=True).over(earlier_days).alias("carried")))
    valid = F.coalesce("valid", "carried")
    return (same_day.join(carried, ["article_no", "day"], "left")
            .select("attempt_id", "article_no", *[valid[c].alias(c) for c in ("listed_at", "run_id", "update_time", "short_title")]))


def overlapping_crawls(listing_pages: DataFrame) -> DataFrame:
    """Pairs of crawl runs with at least one instant in common, and when the overlap began and ended.

    Of two overlapping runs, the later one starts while the earlier one is
    under way.  So a run is compared, by bins of time, with the runs that
    start in the bins it lasts through, and every pair meets once.
    """
    runs = (listing_pages.groupBy("run_id").agg(F.min("fetched_at").alias("start"), F.max("fetched_at").alias("end"))
            .withColumn("bin", time_bin(F.col("start"), BIN_SECONDS)))
    lasting = runs.select(F.struct("start", "run_id").alias("earlier"), F.col("end").alias("earlier_end"),
                          F.explode(F.sequence("bin", time_bin(F.col("end"), BIN_SECONDS))).alias("bin"))
    starting = runs.select(F.struct("start", "run_id").alias("later"), F.col("end").alias("later_end"), "bin")
    met = (lasting.join(starting, "bin")
           .filter((F.col("earlier") < F.col("later")) & (F.col("later.start") <= F.col("earlier_end"))))
    return met.select(F.least("earlier.run_id", "later.run_id").alias("run_a"), F.greatest("earlier.run_id", "later.run_id").alias("run_b"),
                      F.col("later.start").alias("overlap_start"), F.least("earlier_end", "later_end").alias("overlap_end"))


def front_page_periods(listing_pages: DataFrame) -> DataFrame:
    """The periods during which an article stayed on the first listing page of its category.

    A category's usable first pages are numbered in order of time.  Pages of
    an article whose numbers rise as fast as their count belong together.
    """
    pages = latest_parsed_pages(listing_pages.filter(F.col("page") == 1), ["article_no"]).filter("usable")
    numbered = pages.withColumn("number", F.row_number().over(Window.partitionBy("category").orderBy("fetched_at", "run_id")))
    listed = (numbered.select("category", "run_id", "fetched_at", "number",
                              F.explode(F.array_distinct(F.transform("items", lambda i: i["article_no"]))).alias("article_no"))
              .filter(F.col("article_no").isNotNull()))
    order = Window.partitionBy("category", "article_no").orderBy("number")
    return (listed.withColumn("period", F.col("number") - F.row_number().over(order))
            .groupBy("category", "article_no", "period")
            .agg(F.min(F.struct("number", "run_id")).alias("first"), F.min("fetched_at").alias("started_at"),
                 F.max("fetched_at").alias("ended_at"), F.count(F.lit(1)).alias("n_runs"))
            .select("category", "article_no", F.col("first.run_id").alias("first_run_id"), "started_at", "ended_at", "n_runs"))
