"""Jobs that crawl and download: plan, fetch, record every attempt, store.

Each job works in an archive root, which keeps

* ``files``     -- the downloaded files, at the destinations of the plans;
* ``ledger``    -- one row per download attempt;
* ``failed``    -- the articles whose download failed, per run and kind.

A job given the root of an earlier run fetches only what that left missing.
Over a tables folder the jobs ask its mirrors instead of remote hosts;
:func:`download` without a mirror uses the network.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presskeep.functions.text import basename, fill_template, parse_long
from presskeep.operators import assets, fetch, ingest, listing, snapshot, store
from presskeep.operators.common import stage
from presskeep.operators.extract import ARTICLE_COLUMNS, page_extracts
from presskeep.plans import crawl, discovery
from presskeep.plans.jobs import WAVE_SIZE, store_from_tables
from presskeep.session import new_work_dir
from presskeep.sources.tables import Archive

# Pause between two requests to one remote host, and to a host that a mirror stands in for.
HOST_PAUSE_SECONDS = 5.0
MIRROR_PAUSE_SECONDS = 0.001


def _now() -> datetime:
    return datetime.now(timezone.utc)


def download(plan: DataFrame, archive_root: str, run_id: str, pause_seconds: float = HOST_PAUSE_SECONDS,
             transport: fetch.Transport | None = None, mirror: DataFrame | None = None) -> DataFrame:
    """Fetch the plan's rows into the archive, record attempts and failures; return the attempts."""
    attempts = fetch.fetch_assets(fetch.fetch_rows_of(plan), f"{archive_root}/files", run_id, pause_seconds, transport, mirror)
    attempts = fetch.record_attempts(attempts, f"{archive_root}/ledger")
    assets.failed_downloads(attempts).write.mode("append").parquet(f"{archive_root}/failed")
    return attempts


def _download_from_mirror(a: Archive, plan: DataFrame, archive_root: str) -> DataFrame:
    run_id = "download_" + _now().isoformat(timespec="seconds")
    return download(plan, archive_root, run_id, MIRROR_PAUSE_SECONDS, mirror=a.asset_mirror)


def _carry_out(a: Archive, plan: DataFrame, kind: str | None, archive_root: str | None) -> DataFrame:
    """Download the rows of a plan and return the plan."""
    plan = stage(plan, "download_plan")
    rows = plan.withColumn("kind", F.lit(kind)) if kind else plan
    _download_from_mirror(a, rows, archive_root or new_work_dir(a.spark, "downloads"))
    return plan


def download_article_pages(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Download listed articles' pages that are not on disk; return the plan (fetch or exists)."""
    a = Archive(spark, tables_dir)
    return _carry_out(a, assets.download_article_pages(a.snapshot_items, a.categories, a.asset_files), "html", archive_root)


def download_article_images(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Download listed articles' lead images that are not on disk; return the plan."""
    a = Archive(spark, tables_dir)
    return _carry_out(a, assets.download_article_images(a.snapshot_items, a.article_html, a.asset_files), "image",
                      archive_root)


def download_article_videos(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Download listed articles' videos that are not on disk; return the plan."""
    a = Archive(spark, tables_dir)
    return _carry_out(a, assets.download_article_videos(a.snapshot_items, a.asset_files), "video", archive_root)


def legacy_content_download(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Download page and video of articles that have neither on disk; return the plan."""
    a = Archive(spark, tables_dir)
    return _carry_out(a, assets.legacy_content_download(a.snapshot_items, a.categories, a.asset_files), None, archive_root)


def download_pending_assets(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Download every page, image and video the archive lacks; return each destination's outcome.

    A row is 'done' with the length and SHA-256 digest of its file, or
    'failed' with neither and no file.
    """
    a = Archive(spark, tables_dir)
    plan = assets.pending_assets(a.snapshot_items, a.categories, a.article_html, a.asset_files)
    attempts = _download_from_mirror(a, plan, archive_root or new_work_dir(spark, "downloads"))
    status = F.when(F.col("status") == "exists", F.lit("done")).otherwise(F.col("status"))
    return attempts.select("dst_path", "kind", "category", "article_no", "url", status.alias("status"), "n_bytes", "sha256")


def asset_fetch(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Retry the downloads the ledger says failed or whose files are gone; return the new attempts."""
    a = Archive(spark, tables_dir)
    return _download_from_mirror(a, assets.refetch_plan(a.asset_ledger, a.asset_files),
                                 archive_root or new_work_dir(spark, "downloads"))


def listing_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl every active category's listing in waves of three pages; return the pages fetched.

    Articles stored in both store tables stop a run after the wave that
    reaches them.
    """
    a = Archive(spark, tables_dir)
    return crawl.crawl_listings(spark, a.categories, a.stored_metadata, a.stored_content,
                                new_work_dir(spark, "listing_crawl"), wave=WAVE_SIZE,
                                pause_seconds=MIRROR_PAUSE_SECONDS, mirror=a.listing_mirror)


def _fetch_and_classify(a: Archive, records: DataFrame, archive_root: str) -> DataFrame:
    """Download the records' pages and pair each record with its content, or the reason it can't be stored."""
    plan = assets.html_manifest(records, a.categories).withColumn("kind", F.lit("html"))
    attempts = _download_from_mirror(a, plan, archive_root)
    return stage(ingest.classify_records(records, fetch.saved_pages(attempts, f"{archive_root}/files")), "classified")


def media_plan(accepted: DataFrame) -> DataFrame:
    """Every image and video URL of accepted records, once per category, with a destination of its own.

    Where several URLs of a category end in one name, the first in text
    order gets it; the others, and a URL that ends in '/', get their hash added.
    """
    media = F.array(F.struct(F.lit("image").alias("kind"), F.lit("img/").alias("folder"), F.col("article.image").alias("url")),
                    F.struct(F.lit("video").alias("kind"), F.lit("video/").alias("folder"), F.col("movie").alias("url")))
    urls = (accepted.select("category", "article_no", F.explode(media).alias("m")).filter(F.col("m.url") != "")
            .groupBy("m.kind", "m.folder", "category", "m.url").agg(F.min("article_no").alias("article_no"))
            .withColumn("name", F.concat("folder", "category", F.lit("/"), basename(F.col("url")))))
    first = urls.groupBy("name").agg(F.min("url").alias("first"))
    own = (F.col("url") == F.col("first")) & ~F.col("name").endswith("/")
    hashed = F.concat("name", F.lit("-"), F.lower(F.hex(F.xxhash64("url"))))
    return urls.join(first, "name").select("kind", "category", "article_no", "url",
                                           F.when(own, F.col("name")).otherwise(hashed).alias("dst_path"))


def _media_status(url: Column, status: Column) -> Column:
    return (F.when(url.isNull() | (url == ""), F.lit("no_url"))
            .when(status.isin("done", "exists"), F.lit("done")).otherwise(F.lit("failed")))


def archive_update(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """One archiving run: crawl, keep what is new, download pages and media, extract and store.

    Returns every new article with its outcome.  The archive root also gets
    the pages crawled (``listing_pages``), each run's new items
    (``snapshots``) and the articles not stored with their reason (``rejects``).
    """
    a = Archive(spark, tables_dir)
    root = archive_root or new_work_dir(spark, "archive_update")
    archive = store_from_tables(spark, a)
    pages = crawl.crawl_listings(spark, a.categories, archive.metadata(), archive.content(), f"{root}/listing_pages",
                                 wave=WAVE_SIZE, pause_seconds=MIRROR_PAUSE_SECONDS, mirror=a.listing_mirror)
    found = stage(discovery.discovered_records(pages, a.categories, archive.metadata(), archive.content()), "discovered")
    discovery.write_snapshots(found, f"{root}/snapshots")

    records = snapshot.load_snapshot(found.filter(F.col("article_no").isNotNull()))
    classified = _fetch_and_classify(a, records, root)
    accepted = classified.filter(F.col("status") == "accepted")
    media = _download_from_mirror(a, media_plan(accepted), root)

    batch = stage(ingest.store_batch(classified).withColumn("stored_at", F.lit(_now())), "batch")
    archive.upsert(batch, batch)
    (classified.filter(F.col("status") != "accepted").select("run_id", "category", "article_no", "status")
     .write.mode("append").parquet(f"{root}/rejects"))

    images, videos = [media.filter(F.col("kind") == kind).select("category", F.col("url").alias(url), F.col("status").alias(f"_{kind}"))
                      for kind, url in (("image", "image"), ("video", "movie"))]
    out = (accepted.select("category", "article_no", "status", "movie", *[f"article.{c}" for c in ARTICLE_COLUMNS])
           .join(images, ["category", "image"], "left").join(videos, ["category", "movie"], "left")
           .select("category", "article_no", "status", "headline", "date_published", "image", "text",
                   _media_status(F.col("image"), F.col("_image")).alias("image_status"),
                   _media_status(F.col("movie"), F.col("_video")).alias("video_status")))
    rejected = classified.filter(F.col("status") != "accepted").select("category", "article_no", "status")
    return out.unionByName(rejected, allowMissingColumns=True)


def refresh_stale_articles(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Fetch stored articles again that a later listing shows updated; return each with its outcome.

    Refreshed articles are replaced in both store tables as one version; all
    others stay as they were, and are returned as stored.
    """
    a = Archive(spark, tables_dir)
    archive = store_from_tables(spark, a)
    stale = (store.stale_store_rows(a.stored_metadata, a.snapshot_items)
             .join(a.stored_content.select("article_no"), "article_no", "left_semi").select("article_no"))
    updated = parse_long(F.col("update_time"))
    row = F.struct(*[c for c in a.snapshot_items.columns if c != "article_no"])
    newest = (a.snapshot_items.filter(updated.isNotNull()).groupBy("article_no")
              .agg(F.max_by(row, F.struct(updated, "run_id", "seq")).alias("r")))
    records = stage(stale.join(newest, "article_no").select("article_no", "r.*"), "stale_records")
    classified = _fetch_and_classify(a, records, archive_root or new_work_dir(spark, "refresh"))
    batch = stage(ingest.store_batch(classified).withColumn("stored_at", F.lit(_now())), "batch")
    archive.upsert(batch, batch)
    status = F.when(F.col("status") == "accepted", F.lit("refreshed")).otherwise(F.col("status"))
    return (classified.select("article_no", status.alias("status"))
            .join(archive.metadata().select("article_no", "update_time"), "article_no")
            .join(archive.content().select("article_no", "headline", "date_modified", "image", "text"), "article_no"))


def recover_lost_articles(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Fetch and store the articles that incremental crawls passed over for good; return each with its outcome.

    An article's record is the one that the latest full crawl gives.
    Recovered articles go into both store tables as one version, the others
    are written to ``rejects`` in the archive root with the reason.
    """
    a = Archive(spark, tables_dir)
    root = archive_root or new_work_dir(spark, "recovery")
    lost = stage(discovery.cutoff_loss_audit(a.listing_pages, a.categories, a.stored_metadata, a.stored_content)
                 .select("article_no"), "lost_articles")
    listed = listing.snapshot_records(listing.full_listing_crawl(a.listing_pages, a.categories))
    fields = ["run_id", "category", *[c for c in (*listing.RECORD_FIELDS, "extra_json") if c != "article_no"]]
    records = stage(snapshot.merged_records(listed.join(lost, "article_no", "left_semi"), fields)
                    .withColumn("seq", F.lit(0).cast("bigint")), "lost_records")
    classified = _fetch_and_classify(a, records, root)
    batch = stage(ingest.store_batch(classified).withColumn("stored_at", F.lit(_now())), "batch")
    store_from_tables(spark, a).upsert(batch, batch)
    (classified.filter(F.col("status") != "accepted").select("run_id", "category", "article_no", "status")
     .write.mode("append").parquet(f"{root}/rejects"))
    status = F.when(F.col("status") == "accepted", F.lit("recovered")).otherwise(F.col("status"))
    return (classified.select("article_no", "category", status.alias("status"))
            .join(batch.select("article_no", "category_id", "update_time", "headline", "date_published", "image", "text"), "article_no", "left"))


def store_site_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read every stored article's page again and report what the publisher changed or took down.

    The store stays as it is.
    """
    a = Archive(spark, tables_dir)
    known = (a.categories.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"), F.first(F.struct("category", "article_url")).alias("c"))
             .filter("n = 1").select("category_id", "c.*"))
    stored = stage(a.stored_metadata.select("article_no", "category_id").join(a.stored_content, "article_no").join(known, "category_id", "left")
                   .withColumn("url", F.when(F.col("article_url").isNotNull(), fill_template(F.col("article_url"), F.col("category"), F.col("article_no")))),
                   "site_articles")
    requests = (stored.filter(F.col("url").isNotNull()).dropDuplicates(["url"])
                .select(F.lit("site_comparison").alias("run_id"), "category", F.lit(0).alias("page"), "url"))
    answers = stage(fetch.fetch_pages(requests, MIRROR_PAUSE_SECONDS, mirror=a.asset_mirror), "site_answers")
    now = page_extracts(answers.select("category", F.col("url").alias("article_no"), F.lit(0).alias("fetch_id"), "fetched_at", "http_status",
                                       F.col("body").alias("html"))).select(F.col("article_no").alias("url"), "x.article")
    pages = answers.select("url", "http_status", "error").join(now, "url")
    gone = (F.col("http_status") == 404) | F.col("error").contains(fetch.UNKNOWN_URL)
    status = (F.when(F.col("url").isNull(), F.lit("no_category")).when(gone, F.lit("gone"))
              .when(F.col("article").isNull(), F.lit("unavailable")).otherwise(F.col("article.status")))

    def changed(name: str) -> Column:
        return F.when(F.col("status") == "ok", ~F.col(name).eqNullSafe(F.col("article")[name]))

    return (stored.join(pages, "url", "left").withColumn("status", status)
            .select("article_no", "status", changed("headline").alias("headline_changed"), changed("text").alias("text_changed"),
                    changed("image").alias("image_changed"), changed("date_modified").alias("modified_changed")))
