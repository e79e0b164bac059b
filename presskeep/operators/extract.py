"""Article pages: choose the latest usable fetch and extract its JSON-LD.

Extraction runs map-side on every usable fetch (HTTP 200, non-null HTML)
before any shuffle, so raw HTML never crosses the network; only the small
per-page summaries are aggregated by (category, article_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presskeep.functions.jsonld import article_fields, parse_blocks

ARTICLE_COLUMNS = ("headline", "date_published", "date_modified", "image", "text")


def usable_fetch() -> "F.Column":
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def page_extracts(article_html: DataFrame) -> DataFrame:
    """Per fetch: ``usable`` and, for usable fetches, the extraction ``x``.

    ``x`` holds fetch_id, fetched_at, n_chars (code points), ``article``
    (see :func:`presskeep.functions.jsonld.article_fields`) and ``blocks``,
    whether each script block is a JSON object, and its type.
    """
    blocks = parse_blocks(F.col("html"))
    base = article_html.select(
        "category", "article_no", "fetch_id", "fetched_at", usable_fetch().alias("usable"),
        F.length("html").cast("bigint").alias("n_chars"),
        F.when(usable_fetch(), blocks).alias("blocks"))
    kinds = F.transform("blocks", lambda b: F.struct(b["is_object"].alias("is_object"), b["type"].alias("type")))
    return base.select(
        "category", "article_no", "fetch_id", "fetched_at", "usable",
        F.when(F.col("usable"), F.struct("fetch_id", "fetched_at", "n_chars", article_fields(F.col("blocks")).alias("article"),
                                         kinds.alias("blocks"))).alias("x"))


def first_and_latest_articles(article_html: DataFrame, fields: list[str]) -> DataFrame:
    """(category, article_no, n_usable, first, latest) of articles with two or more usable fetches.

    ``first`` and ``latest`` hold ``fields`` of the extractions of the
    earliest and the latest one; nothing else is shuffled.
    """
    order, article = F.struct("fetched_at", "fetch_id"), F.struct(*[F.col("x.article")[name].alias(name) for name in fields])
    return (page_extracts(article_html).filter("usable")
            .select("category", "article_no", "fetched_at", "fetch_id", article.alias("article"))
            .groupBy("category", "article_no")
            .agg(F.min_by("article", order).alias("first"), F.max_by("article", order).alias("latest"), F.count(F.lit(1)).alias("n_usable"))
            .filter(F.col("n_usable") >= 2))


def latest_page_articles(article_html: DataFrame, fields: list[str]) -> DataFrame:
    """Per (category, article_no) with a usable fetch: ``article`` with ``fields`` of the latest one's extraction.

    Only those fields are shuffled, so a caller that needs no text moves none.
    """
    wanted = F.struct(*[F.col("x.article")[name].alias(name) for name in fields])
    return (page_extracts(article_html).filter("usable")
            .select("category", "article_no", "fetched_at", "fetch_id", wanted.alias("article"))
            .groupBy("category", "article_no")
            .agg(F.max_by("article", F.struct("fetched_at", "fetch_id")).alias("article")))


def html_corpus_scan(article_html: DataFrame) -> DataFrame:
    """The latest usable page of each (category, article_no), its size and fetch count.

    A page's size is worked out in the scan and also breaks ties; as it is
    used twice, the optimizer leaves it there, and no HTML is sorted.
    """
    size = F.when(F.col("http_status") == 200, F.length("html").cast("bigint"))
    page = F.when(F.col("n_chars").isNotNull(), F.struct("fetched_at", "fetch_id", "n_chars"))
    return (article_html.select("category", "article_no", "fetch_id", "fetched_at", size.alias("n_chars"))
            .groupBy("category", "article_no")
            .agg(F.max(page).alias("p"), F.count(F.lit(1)).alias("n_fetches"))
            .filter(F.col("p").isNotNull())
            .select("category", "article_no", "p.fetch_id", "p.fetched_at", "p.n_chars", "n_fetches"))


def jsonld_blocks(article_html: DataFrame) -> DataFrame:
    """Script blocks in the head of each chosen page, in order, with JSON object test and @type."""
    pages = (page_extracts(article_html).filter("usable")
             .select("category", "article_no", "fetched_at", "fetch_id", F.col("x.blocks").alias("blocks"))
             .groupBy("category", "article_no").agg(F.max_by("blocks", F.struct("fetched_at", "fetch_id")).alias("blocks")))
    return (pages.select("category", "article_no", F.posexplode("blocks").alias("block_pos", "b"))
            .select("category", "article_no", F.col("block_pos").cast("int").alias("block_pos"), "b.is_object", "b.type"))


def article_extract(article_html: DataFrame) -> DataFrame:
    """Status and content of the first NewsArticle block of each chosen page."""
    return (latest_page_articles(article_html, ["status", *ARTICLE_COLUMNS])
            .select("category", "article_no", "article.status", *[f"article.{c}" for c in ARTICLE_COLUMNS]))


def extract_status_report(article_html: DataFrame) -> DataFrame:
    """Pages per category by extraction outcome; pairs without a usable fetch count as no_html."""
    order = F.when(F.col("usable"), F.struct("fetched_at", "fetch_id"))
    pages = (page_extracts(article_html)
             .select("category", "article_no", "usable", "fetched_at", "fetch_id", F.col("x.article.status").alias("status"))
             .groupBy("category", "article_no").agg(F.max_by("status", order).alias("status")))
    return pages.groupBy("category", F.coalesce("status", F.lit("no_html")).alias("status")).agg(F.count(F.lit(1)).alias("n"))


def decoy_article_pages(article_html: DataFrame) -> DataFrame:
    """Chosen pages with two or more NewsArticle blocks in the head."""
    pages = latest_page_articles(article_html, ["n_article_blocks", "first_headline"])
    return (pages.filter(F.col("article.n_article_blocks") >= 2)
            .select("category", "article_no", F.col("article.n_article_blocks").alias("n_article_blocks"),
                    F.col("article.first_headline").alias("first_headline")))


def html_refetch_changes(article_html: DataFrame) -> DataFrame:
    """Pairs fetched usably twice or more: did status, headline or dateModified change?"""
    pages = first_and_latest_articles(article_html, ["status", "headline", "date_modified"])

    def changed(name: str) -> Column:
        return ~F.col("first")[name].eqNullSafe(F.col("latest")[name])

    return pages.select("category", "article_no", F.col("n_usable").alias("n_fetches"), changed("status").alias("status_changed"),
                        changed("headline").alias("headline_changed"), changed("date_modified").alias("modified_changed"))


def cross_category_articles(article_html: DataFrame) -> DataFrame:
    """Articles fetched under two or more categories: the store row is decided by the last write."""
    return (article_html.groupBy("article_no")
            .agg(F.sort_array(F.collect_set("category")).alias("categories"), F.count(F.lit(1)).alias("n_fetches"))
            .filter(F.size("categories") >= 2))
