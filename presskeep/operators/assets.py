"""Asset planning and the download ledger.

An asset's identity is its destination path: ``html/<category>/<id>.html``,
``img/<category>/<URL basename>`` or ``video/<category>/<URL basename>``.
The basename keeps any query string or fragment, so two URLs can share a
destination (the first one wins) and a URL ending in '/' names a folder and
is never fetched.  A destination counts as present when the file listing
holds it with more than zero bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presskeep.functions.text import basename, fill_template, url_host, utc_day
from presskeep.operators.common import stage
from presskeep.operators.extract import latest_page_articles
from presskeep.operators.snapshot import latest_run_records


def _concat_path(*parts: Column | str) -> Column:
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def present_files(asset_files: DataFrame) -> DataFrame:
    """Paths on disk with more than zero bytes (zero-byte files are fetched again)."""
    return asset_files.filter(F.col("n_bytes") > 0).select(F.col("path").alias("dst_path")).distinct()


def listed_articles(snapshot_items: DataFrame) -> DataFrame:
    return snapshot_items.select("category", "article_no").distinct()


def html_manifest(snapshot_items: DataFrame, categories: DataFrame) -> DataFrame:
    """Page URL and destination of each listed article of a configured category."""
    dim = categories.select("category", "article_url")
    return (listed_articles(snapshot_items).join(dim, "category")
            .select("category", "article_no",
                    fill_template(F.col("article_url"), F.col("category"), F.col("article_no")).alias("url"),
                    _concat_path("html/", F.col("category"), "/", F.col("article_no"), ".html").alias("dst_path")))


def _media_path(prefix: str, url: Column) -> Column:
    return F.when(url.isNotNull(), _concat_path(prefix, F.col("category"), "/", basename(url)))


def video_manifest(snapshot_items: DataFrame) -> DataFrame:
    """Video URL (the movie field of the latest record) and destination per listed article."""
    recs = latest_run_records(snapshot_items)
    url = F.when(F.col("movie") != "", F.col("movie"))
    return recs.select("category", "article_no", url.alias("url")).select(
        "category", "article_no", "url", _media_path("video/", F.col("url")).alias("dst_path"),
        F.when(F.col("url").isNull(), F.lit("no_url")).otherwise(F.lit("planned")).alias("status"))


def image_manifest(snapshot_items: DataFrame, article_html: DataFrame) -> DataFrame:
    """Lead image URL from each listed article's extracted page, with its destination."""
    pages = latest_page_articles(article_html, ["status", "image"]).select(
        "category", "article_no", F.when(F.col("article.status") == "ok", F.col("article.image")).alias("url"))
    return (listed_articles(snapshot_items).join(pages, ["category", "article_no"], "left")
            .select("category", "article_no", "url", _media_path("img/", F.col("url")).alias("dst_path")))


def pending_assets(snapshot_items: DataFrame, categories: DataFrame, article_html: DataFrame,
                   asset_files: DataFrame) -> DataFrame:
    """One row per destination still to download, from all three manifests.

    Rows without URL, folder destinations and present files are dropped;
    when several rows share a destination the least (kind, category,
    article_no) wins.
    """
    manifests = (
        html_manifest(snapshot_items, categories).select(F.lit("html").alias("kind"), "category", "article_no", "url", "dst_path")
        .unionByName(image_manifest(snapshot_items, article_html).select(F.lit("image").alias("kind"), "category", "article_no", "url", "dst_path"))
        .unionByName(video_manifest(snapshot_items).select(F.lit("video").alias("kind"), "category", "article_no", "url", "dst_path")))
    todo = (manifests.filter(F.col("url").isNotNull() & ~F.col("dst_path").endswith("/"))
            .join(present_files(asset_files), "dst_path", "left_anti"))
    return (todo.groupBy("dst_path").agg(F.min(F.struct("kind", "category", "article_no", "url")).alias("w"))
            .select("dst_path", "w.kind", "w.category", "w.article_no", "w.url"))


def _plan_actions(plan: DataFrame, asset_files: DataFrame) -> DataFrame:
    """Add ``action``: no_url, exists, fetch (least article_no per destination) or duplicate.

    Rows without a URL have no destination; the article number stands in as
    their join key, so that they do not all meet in one task.
    """
    present = present_files(asset_files).select(F.col("dst_path").alias("_key"), F.lit(True).alias("_present"))
    # Staged, as the winners are picked from the same rows: article pages are parsed once.
    with_files = stage(plan.withColumn("_key", F.coalesce("dst_path", "article_no")).join(present, "_key", "left"), "asset_plan")
    exists = basename(F.col("url")).eqNullSafe("") | F.col("_present").isNotNull()
    candidates = with_files.filter(F.col("url").isNotNull() & ~exists)
    winners = candidates.groupBy("_key").agg(F.min("article_no").alias("_winner"))
    out = with_files.join(winners, "_key", "left")
    action = (F.when(F.col("url").isNull(), F.lit("no_url"))
              .when(exists, F.lit("exists"))
              .when(F.col("article_no") == F.col("_winner"), F.lit("fetch"))
              .otherwise(F.lit("duplicate")))
    return out.withColumn("action", action).drop("_key", "_present", "_winner")


def download_article_pages(snapshot_items: DataFrame, categories: DataFrame, asset_files: DataFrame) -> DataFrame:
    """HTML download plan: 'exists' when the page is on disk with bytes, else 'fetch'."""
    plan = html_manifest(snapshot_items, categories)
    present = present_files(asset_files).withColumn("_present", F.lit(True))
    return (plan.join(present, "dst_path", "left")
            .select("category", "article_no", "url", "dst_path",
                    F.when(F.col("_present").isNotNull(), F.lit("exists")).otherwise(F.lit("fetch")).alias("action")))


def download_article_images(snapshot_items: DataFrame, article_html: DataFrame, asset_files: DataFrame) -> DataFrame:
    """Image download plan from the first NewsArticle block of each listed article's latest page."""
    pages = latest_page_articles(article_html, ["first_image_url"]).select(
        "category", "article_no", F.col("article.first_image_url").alias("url"))
    plan = (listed_articles(snapshot_items).join(pages, ["category", "article_no"], "left")
            .select("category", "article_no", "url", _media_path("img/", F.col("url")).alias("dst_path")))
    return _plan_actions(plan, asset_files).select("category", "article_no", "url", "dst_path", "action")


def download_article_videos(snapshot_items: DataFrame, asset_files: DataFrame) -> DataFrame:
    """Video download plan from the movie field of each listed article's latest record."""
    plan = video_manifest(snapshot_items).drop("status")
    return _plan_actions(plan, asset_files).select("category", "article_no", "url", "dst_path", "action")


def legacy_content_download(snapshot_items: DataFrame, categories: DataFrame, asset_files: DataFrame) -> DataFrame:
    """Legacy bundles: an article's page and video planned together, skipped if either file exists."""
    dim = categories.select("category", "article_url")
    recs = latest_run_records(snapshot_items).join(dim, "category")
    html_path = _concat_path("html/", F.col("category"), "/", F.col("article_no"), ".html")
    video_path = _concat_path("video/", F.col("category"), "/", F.col("article_no"), ".mp4")
    files = asset_files.select(F.col("path")).distinct()
    arts = recs.select("category", "article_no", "article_url", "movie",
                       html_path.alias("html_path"), video_path.alias("video_path"))
    skip_html = arts.join(files, F.col("html_path") == F.col("path"), "left_semi")
    skip_video = arts.join(files, F.col("video_path") == F.col("path"), "left_semi")
    todo = arts.join(skip_html.select("category", "article_no"), ["category", "article_no"], "left_anti") \
               .join(skip_video.select("category", "article_no"), ["category", "article_no"], "left_anti")
    html_row = F.struct(F.lit("html").alias("kind"),
                        fill_template(F.col("article_url"), F.col("category"), F.col("article_no")).alias("url"),
                        F.col("html_path").alias("dst_path"))
    video_row = F.struct(F.lit("video").alias("kind"), F.col("movie").alias("url"), F.col("video_path").alias("dst_path"))
    rows = F.when(F.col("movie").isNotNull() & (F.col("movie") != ""), F.array(html_row, video_row)) \
            .otherwise(F.array(html_row))
    return (todo.select("category", "article_no", F.explode(rows).alias("r"))
            .select("category", "article_no", "r.kind", "r.url", "r.dst_path"))


def pending_bundles(snapshot_items: DataFrame, categories: DataFrame, asset_files: DataFrame) -> DataFrame:
    """The legacy bundle plan without URLs."""
    return legacy_content_download(snapshot_items, categories, asset_files).select(
        "category", "article_no", "kind", "dst_path")


def asset_path_collisions(asset_ledger: DataFrame) -> DataFrame:
    """Destinations reached from two or more distinct URLs."""
    rows = asset_ledger.filter(F.col("url").isNotNull() & F.col("dst_path").isNotNull())
    return (rows.groupBy("dst_path")
            .agg(F.sort_array(F.collect_set("url")).alias("urls"), F.countDistinct("article_no").alias("n_articles"))
            .withColumn("n_urls", F.size("urls").cast("bigint"))
            .filter(F.col("n_urls") >= 2)
            .select("dst_path", "n_urls", "urls", "n_articles"))


def _latest_attempts(asset_ledger: DataFrame) -> DataFrame:
    rows = asset_ledger.filter(F.col("dst_path").isNotNull())
    latest = F.max_by(F.struct("status", "n_bytes", "attempted_at", "url", "kind", "error", "category", "article_no"),
                      F.struct("attempted_at", "attempt_id"))
    return (rows.groupBy("dst_path")
            .agg(latest.alias("l"), F.count(F.lit(1)).alias("n_attempts"),
                 F.count(F.when(F.col("status") == "failed", 1)).alias("n_failures")))


def ledger_latest_status(asset_ledger: DataFrame) -> DataFrame:
    """Each destination's latest attempt (by attempted_at, then attempt_id) and attempt count."""
    return _latest_attempts(asset_ledger).select(
        "dst_path", "l.status", "l.n_bytes", "l.attempted_at", "n_attempts")


def retry_failed_downloads(asset_ledger: DataFrame) -> DataFrame:
    """Destinations whose latest attempt failed: what the next run retries."""
    return (_latest_attempts(asset_ledger).filter(F.col("l.status") == "failed")
            .select("dst_path", "l.kind", "l.url", "n_failures", F.col("l.error").alias("last_error")))


def archive_file_audit(asset_files: DataFrame, asset_ledger: DataFrame) -> DataFrame:
    """Files and ledger rows that disagree, with the first issue that applies."""
    done = asset_ledger.filter((F.col("status") == "done") & F.col("dst_path").isNotNull()) \
        .select(F.col("dst_path").alias("path")).distinct().withColumn("_rec", F.lit(True))
    files = asset_files.select("path", "n_bytes").join(done, "path", "left")
    issue = (F.when(basename(F.col("path")).startswith("."), F.lit("temporary"))
             .when(F.col("n_bytes") == 0, F.lit("zero_bytes"))
             .when(F.col("_rec").isNull(), F.lit("no_record")))
    file_issues = files.select("path", issue.alias("issue")).filter(F.col("issue").isNotNull())
    latest_done = (_latest_attempts(asset_ledger).filter(F.col("l.status") == "done")
                   .select(F.col("dst_path").alias("path")))
    missing = (latest_done.join(asset_files.select("path"), "path", "left_anti")
               .select("path", F.lit("missing_file").alias("issue")))
    return file_issues.unionByName(missing)


def download_run_report(asset_ledger: DataFrame) -> DataFrame:
    """Per run, kind and status: attempts and, for failures, the sorted failed ids (uncapped)."""
    failed = F.sort_array(F.collect_set(F.when(F.col("status") == "failed", F.col("article_no"))))
    return (asset_ledger.groupBy("run_id", "kind", "status")
            .agg(F.count(F.lit(1)).alias("n"), failed.alias("_ids"))
            .select("run_id", "kind", "status", "n",
                    F.when(F.col("status") == "failed", F.col("_ids")).alias("failed_ids")))


def failed_downloads(asset_ledger: DataFrame) -> DataFrame:
    """Per run and kind, each article with a failed attempt: how many failed, and the last one's error."""
    last_error = F.max_by("error", F.struct("attempted_at", "attempt_id"))
    return (asset_ledger.filter(F.col("status") == "failed")
            .groupBy("run_id", "kind", "article_no")
            .agg(F.count(F.lit(1)).alias("n_failed"), last_error.alias("last_error")))


def host_download_volume(asset_ledger: DataFrame) -> DataFrame:
    """Per remote host and UTC day: done files and bytes, and failures."""
    rows = asset_ledger.filter(F.col("url").isNotNull())
    done = F.col("status") == "done"
    return (rows.groupBy(url_host(F.col("url")).alias("host"), utc_day(F.col("attempted_at")).alias("day"))
            .agg(F.count(F.when(done, 1)).alias("n_done"),
                 F.count(F.when(F.col("status") == "failed", 1)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(done, F.col("n_bytes"))), F.lit(0)).cast("bigint").alias("bytes")))


def download_outcome_totals(asset_ledger: DataFrame) -> DataFrame:
    """Attempts, articles and bytes by remote host, kind and status, with every subtotal and the grand total.

    ``all_hosts``, ``all_kinds`` and ``all_statuses`` are true where a column
    is taken together; a null host beside a false ``all_hosts`` stands for
    attempts without one.  Attempts are first summed by article, so that
    the eight groupings take in small rows.
    """
    keys = {"host": "all_hosts", "kind": "all_kinds", "status": "all_statuses"}
    articles = (asset_ledger.groupBy(url_host(F.col("url")).alias("host"), "kind", "status", "article_no")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("n_bytes", F.lit(0))).alias("bytes")))
    return (articles.cube(*keys)
            .agg(*[(F.grouping(key) == 1).alias(name) for key, name in keys.items()], F.sum("n").alias("n"),
                 F.countDistinct("article_no").alias("n_articles"), F.sum("bytes").cast("bigint").alias("bytes"))
            .select(*keys.values(), *keys, "n", "n_articles", "bytes"))


def asset_coverage(stored_metadata: DataFrame, stored_content: DataFrame, asset_ledger: DataFrame,
                   asset_files: DataFrame) -> DataFrame:
    """Per category: complete stored articles and how many have page, image and video on disk."""
    arts = (stored_metadata.filter(F.col("category_id").isNotNull()).select("article_no", "category_id")
            .join(stored_content.select("article_no"), "article_no", "left_semi"))
    on_disk = (asset_ledger.filter(F.col("status") == "done")
               .join(present_files(asset_files), "dst_path", "left_semi")
               .groupBy("article_no")
               .agg(*[F.max((F.col("kind") == k).cast("int")).alias(f"_{k}") for k in ("html", "image", "video")]))
    joined = arts.join(on_disk, "article_no", "left")
    return joined.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n_articles"),
        *[F.count(F.when(F.col(f"_{k}") == 1, 1)).alias(f"n_{k}") for k in ("html", "image", "video")])


def refetch_plan(asset_ledger: DataFrame, asset_files: DataFrame) -> DataFrame:
    """Destinations to download again: latest attempt failed, or done but the file is gone or empty."""
    latest = _latest_attempts(asset_ledger).filter(F.col("l.url").isNotNull())
    present = present_files(asset_files).withColumn("_present", F.lit(True))
    rows = latest.join(present, "dst_path", "left")
    again = (F.col("l.status") == "failed") | ((F.col("l.status") == "done") & F.col("_present").isNull())
    return rows.filter(again & ~F.col("dst_path").endswith("/")).select(
        F.col("l.kind").alias("kind"), F.col("l.category").alias("category"),
        F.col("l.article_no").alias("article_no"), F.col("l.url").alias("url"), "dst_path")
