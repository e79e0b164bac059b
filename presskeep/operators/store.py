"""Reads of the store tables: lookups, JSON documents and reports.

"Stored" means present in both tables; an article in only one of them is
half-written and counts as not stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presskeep.functions.text import iso_instant, parse_long
from presskeep.operators.extract import ARTICLE_COLUMNS, page_extracts
from presskeep.operators.ingest import METADATA_TEXT_COLUMNS
from presskeep.operators.snapshot import merged_records


def _without_stored_at(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "stored_at"]


def complete_articles(stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Articles in both tables: metadata columns as ``m``, content columns as ``c``."""
    meta = stored_metadata.select("article_no", F.struct(*[F.col(c) for c in stored_metadata.columns]).alias("m"))
    content = stored_content.select("article_no", F.struct(*[F.col(c) for c in stored_content.columns]).alias("c"))
    return meta.join(content, "article_no")


def article_document(stored_metadata: DataFrame, stored_content: DataFrame, pretty: bool = False) -> Column:
    """JSON text ``{"metadata": {...}, "article": {...}}`` without stored_at.

    Nulls are written as JSON null, integers stay integers and non-ASCII
    text is written as is.  ``pretty`` indents the document for reading.
    """
    meta = F.struct(*[F.col("m")[c].alias(c) for c in _without_stored_at(stored_metadata)])
    art = F.struct(*[F.col("c")[c].alias(c) for c in _without_stored_at(stored_content)])
    options = {"ignoreNullFields": "false", "pretty": "true" if pretty else "false"}
    return F.to_json(F.struct(meta.alias("metadata"), art.alias("article")), options)


def _lookup_ids(ids: DataFrame) -> DataFrame:
    return ids.select("article_no").where(F.col("article_no").isNotNull()).distinct()


def fetch_article(ids: DataFrame, stored_metadata: DataFrame, stored_content: DataFrame,
                  pretty: bool = False) -> DataFrame:
    """Per requested id: ``found`` and the article's JSON document when found."""
    docs = complete_articles(stored_metadata, stored_content).select(
        "article_no", article_document(stored_metadata, stored_content, pretty).alias("json"))
    return (_lookup_ids(ids).join(docs, "article_no", "left")
            .select("article_no", F.col("json").isNotNull().alias("found"), "json"))


def article_lookup(ids: DataFrame, stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Per requested id: both halves, or not found when either half is missing."""
    both = complete_articles(stored_metadata, stored_content).select(
        "article_no", F.col("m.category_id").alias("category_id"), F.col("m.update_time").alias("update_time"),
        F.col("c.headline").alias("headline"), F.col("c.text").alias("text"), F.lit(True).alias("_hit"))
    return (_lookup_ids(ids).join(both, "article_no", "left")
            .select("article_no", F.coalesce("_hit", F.lit(False)).alias("found"),
                    "category_id", "update_time", "headline", "text"))


def article_find(ids: DataFrame, stored_metadata: DataFrame) -> DataFrame:
    """Metadata-only lookup of each requested id."""
    meta = stored_metadata.select("article_no", "short_title", "update_time", F.lit(True).alias("_hit"))
    return (_lookup_ids(ids).join(meta, "article_no", "left")
            .select("article_no", F.coalesce("_hit", F.lit(False)).alias("found"), "short_title", "update_time"))


def article_json_export(stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Every complete article as (article_no, json)."""
    return complete_articles(stored_metadata, stored_content).select(
        "article_no", article_document(stored_metadata, stored_content).alias("json"))


def store_integrity_report(stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """One-row summary: rows per table, complete and half-written articles, missing fields."""
    meta = stored_metadata.select("article_no", F.lit(1).alias("_m"),
                                  F.col("update_time").isNull().cast("int").alias("_nu"))
    content = stored_content.select("article_no", F.lit(1).alias("_c"),
                                    F.col("headline").isNull().cast("int").alias("_nh"))
    both = meta.join(content, "article_no", "full")
    return both.agg(
        F.count("_m").alias("n_metadata"),
        F.count("_c").alias("n_content"),
        F.count(F.when(F.col("_m").isNotNull() & F.col("_c").isNotNull(), 1)).alias("n_complete"),
        F.count(F.when(F.col("_c").isNull(), 1)).alias("n_metadata_only"),
        F.count(F.when(F.col("_m").isNull(), 1)).alias("n_content_only"),
        F.coalesce(F.sum("_nh"), F.lit(0)).cast("bigint").alias("n_null_headline"),
        F.coalesce(F.sum("_nu"), F.lit(0)).cast("bigint").alias("n_null_update_time"),
    )


def half_stored_articles(stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Articles present in exactly one store table; in_metadata tells which."""
    meta = stored_metadata.select("article_no", F.lit(True).alias("_m"))
    content = stored_content.select("article_no", F.lit(True).alias("_c"))
    both = meta.join(content, "article_no", "full")
    return (both.filter(F.col("_m").isNull() | F.col("_c").isNull())
            .select("article_no", F.col("_m").isNotNull().alias("in_metadata")))


def stale_store_rows(stored_metadata: DataFrame, snapshot_items: DataFrame) -> DataFrame:
    """Stored articles whose later listings showed a newer update_time.

    Listings are reduced to one row per (article, run) before the join, so
    a pinned article listed on every page costs one row per run.
    """
    stored = stored_metadata.filter(F.col("update_time").isNotNull()).select(
        "article_no", F.col("update_time").alias("stored_update_time"))
    listed = (snapshot_items.select("article_no", "run_id", parse_long(F.col("update_time")).alias("u"))
              .filter(F.col("u").isNotNull())
              .groupBy("article_no", "run_id").agg(F.max("u").alias("u")))
    newer = listed.join(stored, "article_no").filter(F.col("u") > F.col("stored_update_time"))
    return (newer.groupBy("article_no", "stored_update_time")
            .agg(F.max("u").alias("newest_listed"), F.countDistinct("run_id").alias("n_newer_runs")))


def image_reuse(stored_content: DataFrame) -> DataFrame:
    """Image URLs held by two or more stored_content rows."""
    return (stored_content.filter(F.col("image").isNotNull())
            .groupBy("image").agg(F.count(F.lit(1)).alias("n_articles"))
            .filter(F.col("n_articles") >= 2))


def headline_search(stored_content: DataFrame, term: str) -> DataFrame:
    """Stored articles whose headline contains ``term``, case ignored (Unicode lower case)."""
    hit = F.lower(F.col("headline")).contains(F.lower(F.lit(term)))
    return stored_content.filter(F.col("headline").isNotNull() & hit).select("article_no", "headline")


def date_consistency_check(stored_content: DataFrame) -> DataFrame:
    """Stored articles with a missing or unparsable date, or modified before published."""
    pub, mod = iso_instant(F.col("date_published")), iso_instant(F.col("date_modified"))
    issue = (F.when(F.col("date_published").isNull() | F.col("date_modified").isNull(), F.lit("missing"))
             .when(pub.isNull() | mod.isNull(), F.lit("unparsable"))
             .when(mod < pub, F.lit("modified_before_published")))
    return stored_content.select("article_no", issue.alias("issue")).filter(F.col("issue").isNotNull())


def published_articles(stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Complete articles with a category and a parsable date_published (``published`` instant)."""
    meta = stored_metadata.filter(F.col("category_id").isNotNull()).select("article_no", "category_id")
    content = stored_content.select("article_no", "date_published", "headline", "stored_at",
                                    iso_instant(F.col("date_published")).alias("published"))
    return meta.join(content.filter(F.col("published").isNotNull()), "article_no")


def latest_articles_per_category(stored_metadata: DataFrame, stored_content: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recently published complete articles of each category.

    A top-k report: each task keeps its own k best per category before the
    shuffle (window with a rank limit), so a large category costs k rows
    per partition, not all of its rows.
    """
    arts = published_articles(stored_metadata, stored_content)
    w = Window.partitionBy("category_id").orderBy(F.col("published").desc(), F.col("article_no").desc())
    return (arts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("category_id", F.col("rank").cast("int"), "article_no", "date_published", "headline"))


def daily_category_counts(stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Complete articles per category and publication date (in the date's own offset)."""
    arts = published_articles(stored_metadata, stored_content)
    day = F.to_date(F.substring("date_published", 1, 10))
    return arts.groupBy("category_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))


def trending_words(stored_metadata: DataFrame, stored_content: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` headline words that gained most articles in each week over the week before.

    A week starts on Monday, by the publication date in its own offset.
    Every word counts once per article, for its week and, as the figure to
    compare with, for the week after; one aggregate then holds both counts.
    """
    arts = (stored_content.filter(F.col("headline").isNotNull() & iso_instant(F.col("date_published")).isNotNull())
            .join(stored_metadata.select("article_no"), "article_no", "left_semi"))
    week = F.date_trunc("week", F.to_date(F.substring("date_published", 1, 10))).cast("date")
    words = F.array_distinct(F.split(F.lower("headline"), r"[^\p{L}\p{Nd}]+"))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    counted = (arts.select(week.alias("week"), F.explode(words).alias("word")).filter(F.col("word") != "")
               .select("word", F.explode(F.array(
                   F.struct(F.col("week"), one.alias("n"), none.alias("n_before")),
                   F.struct(F.date_add("week", 7).alias("week"), none.alias("n"), one.alias("n_before")))).alias("c"))
               .groupBy("c.week", "word").agg(F.sum("c.n").alias("n"), F.sum("c.n_before").alias("n_before")))
    best = Window.partitionBy("week").orderBy((F.col("n") - F.col("n_before")).desc(), "word")
    return (counted.filter(F.col("n") > F.col("n_before"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("week", "rank", "word", "n", "n_before"))


def missing_halves(stored_metadata: DataFrame, stored_content: DataFrame, snapshot_items: DataFrame,
                   article_html: DataFrame) -> DataFrame:
    """Articles in one store table only, with the half they lack where it can be made.

    ``missing`` names the absent half.  ``content`` is taken from the
    article's latest usable page of any category, ``metadata`` from its
    merged snapshot record.  ``status`` is 'repaired', or why not: no_html,
    no_article or bad_article for content, not_listed or bad_metadata for
    metadata.
    """
    half = half_stored_articles(stored_metadata, stored_content)
    pages = (page_extracts(article_html).filter("usable")
             .select("article_no", "fetched_at", "fetch_id",
                     F.struct(*[F.col("x.article")[c].alias(c) for c in ("status", *ARTICLE_COLUMNS)]).alias("article"))
             .groupBy("article_no").agg(F.max_by("article", F.struct("fetched_at", "fetch_id")).alias("content")))
    records = merged_records(snapshot_items, ["category_id", "update_time", *METADATA_TEXT_COLUMNS])
    typed = records.select("article_no", F.struct(
        parse_long(F.col("category_id")).alias("category_id"), parse_long(F.col("update_time")).alias("update_time"),
        *METADATA_TEXT_COLUMNS).alias("metadata"))
    content_status = (F.when(F.col("content").isNull(), F.lit("no_html"))
                      .when(F.col("content.status") != "ok", F.col("content.status")).otherwise(F.lit("repaired")))
    metadata_status = (F.when(F.col("metadata").isNull(), F.lit("not_listed"))
                       .when(F.col("metadata.category_id").isNull() | F.col("metadata.update_time").isNull(),
                             F.lit("bad_metadata")).otherwise(F.lit("repaired")))
    lacks_content = (half.filter("in_metadata").join(pages, "article_no", "left")
                     .select("article_no", F.lit("content").alias("missing"), content_status.alias("status"), "content"))
    lacks_metadata = (half.filter("NOT in_metadata").join(typed, "article_no", "left")
                      .select("article_no", F.lit("metadata").alias("missing"), metadata_status.alias("status"), "metadata"))
    return lacks_content.unionByName(lacks_metadata, allowMissingColumns=True)
