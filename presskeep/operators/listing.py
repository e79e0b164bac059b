"""Listing pages: parse, flatten, prune against the store and cut off.

A listing page is the JSON ``{"article_count", "max_page", "item": [...]}``
a category's paginated listing returns, newest first.  A discovery run
(one ``run_id``) reads pages 1..max_page of one category and keeps the
articles that are not stored yet, up to and including the first page that
already holds a stored article.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presskeep.functions.jsonld import once, parse_json_object
from presskeep.functions.text import fill_template, page_number_text
from presskeep.operators.common import known_articles, latest_by, stage

PAGE_SCHEMA = "array<struct<article_count: variant, max_page: variant, item: variant>>"

# The record keys a listing item is known to carry; other keys go to extra_json.
RECORD_FIELDS = (
    "article_no", "category_id", "geo_flg", "img_update_time", "img_view_flag", "movie",
    "movie_android", "notable_news_flg", "owned_flg", "player_id", "short_title",
    "thumbnail", "update_time",
)

# Everything kept of a listing item: the known keys, and the others as one JSON object.
ITEM_FIELDS = (*RECORD_FIELDS, "extra_json")

PAGE_STATUSES = ("ok", "empty", "malformed", "bad_json", "http_error")


def record_struct(elem, fields=ITEM_FIELDS):
    """The wanted ``fields`` of a listing item (VARIANT), as a struct."""
    members = F.try_variant_get(elem, "$", "map<string,variant>")
    extra = F.map_filter(members, lambda k, v: ~k.isin(*RECORD_FIELDS))
    others = once(extra, lambda extra: F.when(F.size(extra) > 0, F.to_json(extra)))
    return F.struct(*[others.alias(name) if name == "extra_json"
                      else F.try_variant_get(elem, f"$.{name}", "string").alias(name) for name in fields])


def _json_integer(v):
    kind = F.schema_of_variant(v)
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", "bigint"))


def parse_pages(pages: DataFrame, fields=ITEM_FIELDS) -> DataFrame:
    """Add the parsed envelope and a status to each listing page row.

    status, first that applies: http_error (not 200), bad_json (no JSON
    object), empty (article_count 0 or no item member), malformed (page 1
    without max_page), ok.  ``usable`` pages are 200, a JSON object,
    article_count not 0 and an item array; ``items`` is that array, each
    item a struct of ``fields``.
    """
    env = parse_json_object(F.col("body"), PAGE_SCHEMA)
    parsed = pages.withColumn("_env", env)
    e = F.col("_env")
    is_obj = e.isNotNull()
    article_count = _json_integer(e["article_count"])
    raw_items = F.try_variant_get(e["item"], "$", "array<variant>")
    items = F.transform(raw_items, lambda item: record_struct(item, fields))
    ok_http = F.col("http_status") == 200
    empty = F.coalesce(article_count == 0, F.lit(False)) | e["item"].isNull()
    status = (F.when(~ok_http, F.lit("http_error"))
              .when(~is_obj, F.lit("bad_json"))
              .when(empty, F.lit("empty"))
              .when((F.col("page") == 1) & e["max_page"].isNull(), F.lit("malformed"))
              .otherwise(F.lit("ok")))
    usable = ok_http & is_obj & ~F.coalesce(article_count == 0, F.lit(False)) & raw_items.isNotNull()
    return (parsed
            .withColumn("status", status)
            .withColumn("article_count", article_count)
            .withColumn("max_page", _json_integer(e["max_page"]).try_cast("int"))
            .withColumn("has_max_page", F.coalesce(is_obj & e["max_page"].isNotNull(), F.lit(False)))
            .withColumn("items", items)
            .withColumn("n_items", F.when(raw_items.isNotNull(), F.size(raw_items)))
            .withColumn("usable", F.coalesce(usable, F.lit(False)))
            .drop("_env"))


def listing_page_scan(listing_pages: DataFrame) -> DataFrame:
    """Every listing page row with its status, article count, last page and item count."""
    return parse_pages(listing_pages.select("page_key", "run_id", "page", "http_status", "body")).select(
        "page_key", "run_id", "page", "status", "article_count", "max_page", "n_items")


def latest_parsed_pages(listing_pages: DataFrame, fields=ITEM_FIELDS) -> DataFrame:
    """One row per (run_id, page), parsed: the copy with the greatest fetched_at, then page_key.

    Copies are parsed where they are read, so the wanted fields are shuffled
    and the raw bodies are not.
    """
    return latest_by(parse_pages(listing_pages, fields), ["run_id", "page"], ["fetched_at", "page_key"],
                     ["page_key", "category", "fetched_at", "status", "usable", "has_max_page", "max_page", "n_items",
                      "items"])


def explode_items(parsed_pages: DataFrame, fields=ITEM_FIELDS) -> DataFrame:
    """One row per item of each usable page, with its 0-based position ``pos``."""
    # Not a filter: Spark would move it below the parsing and parse each page several times for it.
    exploded = parsed_pages.select("*", F.posexplode(F.when(F.col("usable"), F.col("items"))).alias("pos", "_elem"))
    return exploded.select(
        "run_id", "category", "page", F.col("pos").cast("int").alias("pos"), "page_key", "fetched_at",
        *[F.col("_elem")[c].alias(c) for c in fields])


def listed_items(listing_pages: DataFrame, fields: list[str]) -> DataFrame:
    """Items of the latest copy of every usable page with the wanted ``fields``, repeats kept."""
    return explode_items(latest_parsed_pages(listing_pages, fields), fields)


def listing_flatten(listing_pages: DataFrame) -> DataFrame:
    """Items of every usable page in page order, the envelope dropped."""
    return listed_items(listing_pages, ["article_no", "update_time", "category_id"]).select(
        "run_id", "category", "page", "pos", "article_no", "update_time", "category_id")


def marked_listing(listing_pages: DataFrame, stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Run, page, position and number of every listed item, and whether it is new.

    Several branches read the items, so they are staged once.
    """
    items = listed_items(listing_pages, ["article_no"]).select("run_id", "page", "pos", "article_no")
    return mark_new(stage(items, "listed_items"), stored_metadata, stored_content)


def mark_new(items: DataFrame, stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Add ``is_new``: the item's article is not stored in both store tables.

    The store is reduced to the distinct ids the items list before the
    join, so a long store history is probed only for the listed ids.
    """
    known = known_articles(stored_metadata, stored_content)
    listed = items.select("article_no").where(F.col("article_no").isNotNull()).distinct()
    listed_known = listed.join(known, "article_no", "left_semi").withColumn("_known", F.lit(True))
    return (items.join(listed_known, "article_no", "left")
            .withColumn("is_new", F.col("_known").isNull())
            .drop("_known"))


def new_articles(listing_pages: DataFrame, stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Listed items whose article is not stored in both tables, repeats kept."""
    return marked_listing(listing_pages, stored_metadata, stored_content).filter("is_new").select("run_id", "page", "pos", "article_no")


def stop_pages(marked_items: DataFrame) -> DataFrame:
    """Per run, the least page holding an item that is not new."""
    return (marked_items.filter(~F.col("is_new"))
            .groupBy("run_id").agg(F.min("page").alias("stop_page")))


def apply_cutoff(marked_items: DataFrame) -> DataFrame:
    """New items at or before their run's stop page (all when it has none)."""
    with_stop = marked_items.join(stop_pages(marked_items), "run_id", "left")
    keep = F.col("is_new") & (F.col("stop_page").isNull() | (F.col("page") <= F.col("stop_page")))
    return with_stop.filter(keep)


def incremental_cutoff(listing_pages: DataFrame, stored_metadata: DataFrame,
                       stored_content: DataFrame) -> DataFrame:
    """Per run, new items up to and including the first page holding a stored article."""
    marked = marked_listing(listing_pages, stored_metadata, stored_content)
    return apply_cutoff(marked).select("run_id", "page", "pos", "article_no", "stop_page")


def page_overlap(listing_pages: DataFrame, stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Per run, the distinct stored articles on the page that stopped the crawl."""
    return stop_page_articles(marked_listing(listing_pages, stored_metadata, stored_content))


def stop_page_articles(marked: DataFrame) -> DataFrame:
    """The stored ones among marked items that stand on their run's stop page."""
    stops = stop_pages(marked)
    stored = marked.filter(~F.col("is_new")).select("run_id", "page", "article_no")
    return (stored.join(stops, "run_id")
            .filter(F.col("page") == F.col("stop_page"))
            .select("run_id", "page", "article_no")
            .distinct())


def category_resolve(listing_pages: DataFrame, categories: DataFrame, strict: bool = False) -> DataFrame:
    """Each run's category name mapped to its id; ``known`` flags configured names.

    Names match exactly: case, white space and Unicode form all count.  With
    ``strict`` the job fails, naming every unknown category.
    """
    runs = listing_pages.select("run_id", "category").distinct()
    dim = categories.select("category", "category_id")
    resolved = (runs.join(dim, "category", "left")
                .select("run_id", "category", "category_id", F.col("category_id").isNotNull().alias("known")))
    if strict:
        unknown = sorted(r.category for r in resolved.filter(~F.col("known")).select("category").distinct().collect())
        if unknown:
            raise ValueError(f"unknown categories: {unknown}")
    return resolved


def number_rows(items: DataFrame, run_key: str = "run_id") -> DataFrame:
    """Add ``seq``, numbering each run's rows from 0 in (page, pos) order.

    Done without gathering a run in one task: rows per page are counted,
    page offsets come from a running sum over the (much smaller) page
    counts, and each row adds its rank within its page.
    """
    per_page = items.groupBy(run_key, "page").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_page.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.partitionBy(run_key).orderBy("page")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    in_page = F.row_number().over(Window.partitionBy(run_key, "page").orderBy("pos")) - 1
    return (items.withColumn("_rank", in_page)
            .join(offsets.select(run_key, "page", "_offset"), [run_key, "page"])
            .withColumn("seq", (F.col("_offset") + F.col("_rank")).cast("bigint"))
            .drop("_offset", "_rank"))


def accepted_run_items(listing_pages: DataFrame, categories: DataFrame) -> DataFrame:
    """Items of runs whose category is configured and whose page 1 is usable with max_page.

    Returns the items (latest copy per page, usable pages only) plus the
    run's ``max_page`` from page 1.
    """
    # Staged, as discovery reads the parsed pages in several branches: they are parsed once.
    pages = stage(latest_parsed_pages(listing_pages), "listing_parsed")
    dim = categories.select("category")
    first = (pages.filter((F.col("page") == 1) & F.col("usable") & F.col("has_max_page"))
             .join(dim, "category", "left_semi")
             .select("run_id", F.col("max_page").alias("run_max_page")))
    items = explode_items(pages)
    return items.join(first, "run_id", "left_semi"), pages, first


# A snapshot record: its run, place in the run and every record field.
SNAPSHOT_RECORD_COLUMNS = ("run_id", "category", "seq", *RECORD_FIELDS, "extra_json")


def snapshot_records(df: DataFrame) -> DataFrame:
    """Numbered items as complete snapshot records (the snapshot_items layout)."""
    return df.select(*SNAPSHOT_RECORD_COLUMNS)


def snapshot_columns(df: DataFrame) -> DataFrame:
    return df.select("run_id", "category", "seq", "page", "article_no", "update_time", "short_title", "movie")


def full_listing_crawl(listing_pages: DataFrame, categories: DataFrame) -> DataFrame:
    """Every item of every usable page of each accepted run, numbered by ``seq``."""
    items, _, _ = accepted_run_items(listing_pages, categories)
    return number_rows(items)


def listing_page_urls(listing_pages: DataFrame, categories: DataFrame) -> DataFrame:
    """Pages 2..max_page of every run of a configured category, with request URLs and fetch state."""
    dim = categories.select("category", "category_id", "listing_url")
    # The latest page-1 copy among those that state an integer max_page.
    first_pages = parse_pages(
        listing_pages.filter((F.col("page") == 1) & (F.col("http_status") == 200))
        .select("page_key", "run_id", "category", "page", "fetched_at", "http_status", "body"))
    page1 = latest_by(first_pages.filter(F.col("max_page").isNotNull()),
                      ["run_id"], ["fetched_at", "page_key"], ["category", "max_page"])
    # A run's one row becomes a row for each of its pages, so few rows must not mean few tasks.
    n_tasks = max(listing_pages.sparkSession.sparkContext.defaultParallelism,
                  int(listing_pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    plan = (page1.filter(F.col("max_page") >= 2)
            .join(dim, "category").repartition(n_tasks, "run_id")
            .select("run_id", "category", "category_id", "listing_url",
                    F.explode(F.sequence(F.lit(2), F.col("max_page"))).alias("page")))
    fetched = (listing_pages.filter(F.col("http_status") == 200).select("run_id", "page").distinct()
               .withColumn("fetched", F.lit(True)))
    return (plan.join(fetched, ["run_id", "page"], "left")
            .select("run_id", "category", "page",
                    fill_template(F.col("listing_url"), F.col("category_id"), page_number_text(F.col("page"))).alias("url"),
                    F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched")))


def duplicate_listing_items(listing_pages: DataFrame) -> DataFrame:
    """Articles listed at least twice within one run, with the sorted pages holding them."""
    items = listed_items(listing_pages, ["article_no"]).filter(F.col("article_no").isNotNull())
    return (items.groupBy("run_id", "article_no")
            .agg(F.count(F.lit(1)).alias("n_listed"), F.sort_array(F.collect_set("page")).alias("pages"))
            .filter(F.col("n_listed") >= 2))


def listing_health_report(listing_pages: DataFrame) -> DataFrame:
    """Per category and UTC day: pages by status and rows fetched over an hour after their run began."""
    from presskeep.functions.text import utc_day
    scanned = parse_pages(listing_pages.select("run_id", "category", "page", "fetched_at", "http_status", "body"))
    run_start = listing_pages.groupBy("run_id").agg(F.min("fetched_at").alias("_start"))
    rows = scanned.join(run_start, "run_id")
    late = (F.unix_micros(F.col("fetched_at")) - F.unix_micros(F.col("_start"))) > 3600 * 1_000_000
    counts = [F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}") for s in PAGE_STATUSES]
    return (rows.groupBy("category", utc_day(F.col("fetched_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_pages"), *counts, F.count(F.when(late, 1)).alias("n_late"))
            .select("category", "day", "n_pages", "n_ok", "n_empty", "n_malformed", "n_bad_json",
                    "n_http_error", "n_late"))
