"""The archive's jobs, one function per job, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the archive tables as Parquet datasets
(see :mod:`presskeep.sources.tables`).  Jobs that write (snapshots, store
versions, exports) write under a fresh folder inside the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presskeep.operators import assets, extract, ingest, listing, period_index, search, snapshot, store, timeline
from presskeep.operators.common import stage
from presskeep.plans import discovery
from presskeep.session import new_work_dir
from presskeep.sources.store import ArchiveStore
from presskeep.sources.tables import Archive

HEADLINE_TERM = "council"
WAVE_SIZE = 3
SEARCHES = ["Council vote", "museum", "予算案"]
# Update times from and up to which articles_by_time lists articles.
PERIOD = (20240301000000, 20240401000000)


# --- listing and discovery -------------------------------------------------

def listing_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, article count, last page and item count of every fetched listing page."""
    return listing.listing_page_scan(Archive(spark, tables_dir).listing_pages)


def listing_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of every usable listing page in page order."""
    return listing.listing_flatten(Archive(spark, tables_dir).listing_pages)


def listing_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages 2..max_page each run must request, and whether they were fetched."""
    a = Archive(spark, tables_dir)
    return listing.listing_page_urls(a.listing_pages, a.categories)


def category_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's category name resolved to its id; unknown names flagged."""
    a = Archive(spark, tables_dir)
    return listing.category_resolve(a.listing_pages, a.categories)


def new_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed items whose article is not stored in both store tables."""
    a = Archive(spark, tables_dir)
    return listing.new_articles(a.listing_pages, a.stored_metadata, a.stored_content)


def incremental_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New items up to and including each run's stop page."""
    a = Archive(spark, tables_dir)
    return listing.incremental_cutoff(a.listing_pages, a.stored_metadata, a.stored_content)


def page_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles on the page that stopped each run."""
    a = Archive(spark, tables_dir)
    return listing.page_overlap(a.listing_pages, a.stored_metadata, a.stored_content)


def duplicate_listing_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles listed more than once within a run."""
    return listing.duplicate_listing_items(Archive(spark, tables_dir).listing_pages)


def listing_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily listing fetch health per category."""
    return listing.listing_health_report(Archive(spark, tables_dir).listing_pages)


def discover_new_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's snapshot, written and returned: its new items up to the stop page."""
    a = Archive(spark, tables_dir)
    return discovery.run_discovery(a.listing_pages, a.categories, a.stored_metadata, a.stored_content,
                                   new_work_dir(spark, "discovery"))


def full_listing_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy full crawl: every item of every usable page of accepted runs, written as snapshots."""
    a = Archive(spark, tables_dir)
    return discovery.run_full_crawl(a.listing_pages, a.categories, new_work_dir(spark, "full_crawl"))


def discovery_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per listing run to watch the incremental crawl."""
    a = Archive(spark, tables_dir)
    return discovery.discovery_run_summary(a.listing_pages, a.categories, a.stored_metadata, a.stored_content)


def wave_listing_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing requests per run when pages are fetched in waves of three."""
    a = Archive(spark, tables_dir)
    return discovery.wave_listing_crawl(a.listing_pages, a.categories, a.stored_metadata, a.stored_content,
                                        wave=WAVE_SIZE)


def cutoff_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unstored listed articles the incremental cutoff never keeps."""
    a = Archive(spark, tables_dir)
    return discovery.cutoff_loss_audit(a.listing_pages, a.categories, a.stored_metadata, a.stored_content)


def snapshot_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each run's discovered records as a snapshot partition and count them back."""
    a = Archive(spark, tables_dir)
    records = discovery.discovered_records(a.listing_pages, a.categories, a.stored_metadata, a.stored_content)
    path = f"{new_work_dir(spark, 'snapshots')}/records"
    discovery.write_snapshots(records, path)
    return discovery.snapshot_partition_counts(discovery.read_snapshots(spark, path))


def overlapping_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of crawl runs that were under way at the same time."""
    return timeline.overlapping_crawls(Archive(spark, tables_dir).listing_pages)


def front_page_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods during which each article stayed on the first listing page of its category."""
    return timeline.front_page_periods(Archive(spark, tables_dir).listing_pages)


# --- snapshot records ------------------------------------------------------

def load_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per run and article (last copy's values at the first copy's position)."""
    recs = snapshot.load_snapshot(Archive(spark, tables_dir).snapshot_items)
    return recs.select("run_id", "category", "seq", "article_no", "category_id", "update_time", "movie",
                       "short_title", "extra_json")


def metadata_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per run and article with its first and last position."""
    return snapshot.metadata_dedup(Archive(spark, tables_dir).snapshot_items).select(
        "run_id", "article_no", "first_seq", "last_seq", "update_time", "short_title")


def metadata_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated records that name a video."""
    return snapshot.metadata_filter(Archive(spark, tables_dir).snapshot_items)


def metadata_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows with integer category_id and update_time and a validity flag."""
    return snapshot.metadata_cast(Archive(spark, tables_dir).snapshot_items)


def metadata_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All snapshots merged into one record per article, later runs winning."""
    return snapshot.metadata_merge(Archive(spark, tables_dir).snapshot_items)


def article_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct update times seen per article across snapshots."""
    return snapshot.article_revision_history(Archive(spark, tables_dir).snapshot_items)


# --- pages and extraction --------------------------------------------------

def html_corpus_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest usable page per category and article."""
    return extract.html_corpus_scan(Archive(spark, tables_dir).article_html)


def jsonld_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head script blocks of each chosen page."""
    return extract.jsonld_blocks(Archive(spark, tables_dir).article_html)


def article_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline, dates, image and text from each chosen page's NewsArticle block."""
    return extract.article_extract(Archive(spark, tables_dir).article_html)


def extract_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per category by extraction outcome."""
    return extract.extract_status_report(Archive(spark, tables_dir).article_html)


def decoy_article_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with more than one NewsArticle block."""
    return extract.decoy_article_pages(Archive(spark, tables_dir).article_html)


def html_refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refetched pages and whether their extracted content changed."""
    return extract.html_refetch_changes(Archive(spark, tables_dir).article_html)


def page_text_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-level changes of headline and text between an article's first and latest page."""
    from presskeep.operators import text_changes
    return text_changes.page_text_changes(Archive(spark, tables_dir).article_html)


def cross_category_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles fetched under more than one category."""
    return extract.cross_category_articles(Archive(spark, tables_dir).article_html)


# --- ingest and store ------------------------------------------------------

def article_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshot records paired with their extracted content."""
    a = Archive(spark, tables_dir)
    return ingest.article_ingest(a.snapshot_items, a.article_html)


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot records that cannot be stored, with the reason."""
    a = Archive(spark, tables_dir)
    return ingest.ingest_rejects(a.snapshot_items, a.article_html)


def ingest_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest outcome counts per category."""
    a = Archive(spark, tables_dir)
    return ingest.ingest_status_counts(a.snapshot_items, a.article_html)


def store_from_tables(spark: SparkSession, a: Archive) -> ArchiveStore:
    """A new versioned store whose first version holds the given store tables."""
    st = ArchiveStore(spark, new_work_dir(spark, "store"))
    st.commit(a.stored_metadata, a.stored_content)
    return st


def ingest_into_store(spark: SparkSession, a: Archive, st: ArchiveStore, work: str) -> DataFrame:
    """Classify snapshot records, write rejects and outcome counts, upsert the accepted batch; return the batch."""
    # Classified once (pages parsed once), then split into rejects and the batch.
    classified = ingest.classified_snapshot(a.snapshot_items, a.article_html)
    classified.write.mode("overwrite").parquet(f"{work}/classified")
    classified = spark.read.parquet(f"{work}/classified")
    classified.filter(F.col("status") != "accepted").select("run_id", "article_no", "category", "status") \
        .write.mode("overwrite").parquet(f"{work}/rejects")
    classified.groupBy("status").count().write.mode("overwrite").parquet(f"{work}/outcome_counts")
    ingest.store_batch(classified).write.mode("overwrite").parquet(f"{work}/batch")
    batch = spark.read.parquet(f"{work}/batch")
    stored_at = F.lit(datetime.now(timezone.utc))
    st.upsert(batch.withColumn("stored_at", stored_at), batch.withColumn("stored_at", stored_at))
    return batch


def store_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest listed articles into a new store version; returns the accepted rows."""
    a = Archive(spark, tables_dir)
    st = store_from_tables(spark, a)
    batch = ingest_into_store(spark, a, st, new_work_dir(spark, "ingest"))
    return batch.select(*ingest.STORE_ARTICLES_COLUMNS)


def table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The content table after upserting the accepted batch, each row marked new or old."""
    a = Archive(spark, tables_dir)
    st = store_from_tables(spark, a)
    batch = ingest_into_store(spark, a, st, new_work_dir(spark, "ingest"))
    ids = batch.select("article_no", F.lit("new").alias("source"))
    return (st.content().join(ids, "article_no", "left")
            .select("article_no", *extract.ARTICLE_COLUMNS,
                    F.coalesce(F.col("source"), F.lit("old")).alias("source")))


def recreate_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop and recreate both store tables empty; report their row counts."""
    a = Archive(spark, tables_dir)
    st = store_from_tables(spark, a)
    st.create(reset=True)
    counts = [(name, st.table(name).count()) for name in ("stored_metadata", "stored_content")]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def fetch_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON documents of the listed ids found in the store."""
    a = Archive(spark, tables_dir)
    return store.fetch_article(a.snapshot_items, a.stored_metadata, a.stored_content)


def article_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both halves of each listed id, or not found."""
    a = Archive(spark, tables_dir)
    return store.article_lookup(a.snapshot_items, a.stored_metadata, a.stored_content)


def article_find(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata-only lookup of each listed id."""
    a = Archive(spark, tables_dir)
    return store.article_find(a.snapshot_items, a.stored_metadata)


def article_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every complete article as a JSON line and return the documents written."""
    a = Archive(spark, tables_dir)
    docs = store.article_json_export(a.stored_metadata, a.stored_content)
    path = new_work_dir(spark, "export")
    docs.select("json").write.mode("overwrite").text(path)
    back = spark.read.text(path).select(F.col("value").alias("json"))
    return back.select(F.get_json_object("json", "$.metadata.article_no").alias("article_no"), "json")


def store_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the store."""
    a = Archive(spark, tables_dir)
    return store.store_integrity_report(a.stored_metadata, a.stored_content)


def half_stored_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles in only one store table."""
    a = Archive(spark, tables_dir)
    return store.half_stored_articles(a.stored_metadata, a.stored_content)


def stale_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles later listed with a newer update time."""
    a = Archive(spark, tables_dir)
    return store.stale_store_rows(a.stored_metadata, a.snapshot_items)


def image_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image URLs shared by several stored articles."""
    return store.image_reuse(Archive(spark, tables_dir).stored_content)


def headline_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles whose headline mentions 'council', case ignored."""
    return store.headline_search(Archive(spark, tables_dir).stored_content, HEADLINE_TERM)


def article_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index headlines and texts of the whole archive and score the articles found by three searches."""
    a = Archive(spark, tables_dir)
    index = new_work_dir(spark, "search_index")
    search.write_search_index(a.stored_metadata, a.stored_content, index)
    return search.search_articles(spark, index, SEARCHES)


def date_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles with missing, unparsable or inverted dates."""
    return store.date_consistency_check(Archive(spark, tables_dir).stored_content)


def latest_articles_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most recently published complete articles per category."""
    a = Archive(spark, tables_dir)
    return store.latest_articles_per_category(a.stored_metadata, a.stored_content)


def daily_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete articles per category and publication date."""
    a = Archive(spark, tables_dir)
    return store.daily_category_counts(a.stored_metadata, a.stored_content)


def articles_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the complete articles by time and list those updated in March 2024, most recent first per category."""
    a = Archive(spark, tables_dir)
    index = f"{new_work_dir(spark, 'time_index')}/articles"
    period_index.write_time_index(a.stored_metadata, a.stored_content, index)
    return period_index.articles_in_period(spark, index, *PERIOD)


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten headline words that gained most articles in each week."""
    a = Archive(spark, tables_dir)
    return store.trending_words(a.stored_metadata, a.stored_content)


def repair_half_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete articles that are in only one store table; return each with its outcome.

    The halves made from saved pages and snapshots are added to the store as
    one version; the halves that were there stay as they are.
    """
    a = Archive(spark, tables_dir)
    st = store_from_tables(spark, a)
    halves = stage(store.missing_halves(a.stored_metadata, a.stored_content, a.snapshot_items, a.article_html), "repair")
    repaired = halves.filter(F.col("status") == "repaired").withColumn("stored_at", F.lit(datetime.now(timezone.utc)))
    st.upsert(repaired.filter(F.col("missing") == "metadata").select("article_no", "metadata.*", "stored_at"),
              repaired.filter(F.col("missing") == "content").select("article_no", "content.*", "stored_at"))
    complete = (st.metadata().select("article_no", "category_id", "update_time")
                .join(st.content().select("article_no", "headline", "text"), "article_no"))
    return (halves.select("article_no", "missing", "status").join(complete, "article_no", "left")
            .select("article_no", "missing", "status", "category_id", "update_time", "headline", "text"))


# --- assets and downloads --------------------------------------------------

def html_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page URL and destination per listed article."""
    a = Archive(spark, tables_dir)
    return assets.html_manifest(a.snapshot_items, a.categories)


def video_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video URL and destination per listed article."""
    return assets.video_manifest(Archive(spark, tables_dir).snapshot_items)


def image_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead image URL and destination per listed article."""
    a = Archive(spark, tables_dir)
    return assets.image_manifest(a.snapshot_items, a.article_html)


def pending_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations still to download, across all three manifests."""
    a = Archive(spark, tables_dir)
    return assets.pending_assets(a.snapshot_items, a.categories, a.article_html, a.asset_files)


def pending_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy page-and-video bundles still to download."""
    a = Archive(spark, tables_dir)
    return assets.pending_bundles(a.snapshot_items, a.categories, a.asset_files)


def asset_path_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations shared by several URLs."""
    return assets.asset_path_collisions(Archive(spark, tables_dir).asset_ledger)


def ledger_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest attempt per destination."""
    return assets.ledger_latest_status(Archive(spark, tables_dir).asset_ledger)


def retry_failed_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations whose latest attempt failed."""
    return assets.retry_failed_downloads(Archive(spark, tables_dir).asset_ledger)


def archive_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files on disk reconciled with the ledger."""
    a = Archive(spark, tables_dir)
    return assets.archive_file_audit(a.asset_files, a.asset_ledger)


def download_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts per download run, kind and status, with failed ids."""
    return assets.download_run_report(Archive(spark, tables_dir).asset_ledger)


def failed_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose download failed, one row per run and kind."""
    return assets.failed_downloads(Archive(spark, tables_dir).asset_ledger)


def host_download_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily download load per remote host."""
    return assets.host_download_volume(Archive(spark, tables_dir).asset_ledger)


def download_listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing record that was valid when each download was attempted."""
    a = Archive(spark, tables_dir)
    return timeline.download_listing_versions(a.asset_ledger, a.listing_pages)


def download_outcome_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download outcomes by host, kind and status with every subtotal."""
    return assets.download_outcome_totals(Archive(spark, tables_dir).asset_ledger)


def asset_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, complete articles with their files on disk."""
    a = Archive(spark, tables_dir)
    return assets.asset_coverage(a.stored_metadata, a.stored_content, a.asset_ledger, a.asset_files)


# --- streams ---------------------------------------------------------------

def listing_stream_new_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unstored articles with first listing time and listing count, from listing pages as a stream."""
    from presskeep.streaming import jobs as streaming_jobs
    return streaming_jobs.listing_stream_new_items_job(spark, tables_dir)


def ledger_stream_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly download outcome counts, from the ledger as a stream."""
    from presskeep.streaming import jobs as streaming_jobs
    return streaming_jobs.ledger_stream_status_job(spark, tables_dir)


def html_stream_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extraction of each fetched page, from fetched pages as a stream."""
    from presskeep.streaming import jobs as streaming_jobs
    return streaming_jobs.html_stream_extract_job(spark, tables_dir)


def incremental_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after continuous discovery and ingest of listing pages as a stream."""
    from presskeep.streaming import jobs as streaming_jobs
    return streaming_jobs.incremental_ingest_stream_job(spark, tables_dir)


def incremental_ingest_stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed articles that the continuous ingest could not store, with the reason."""
    from presskeep.streaming import jobs as streaming_jobs
    return streaming_jobs.incremental_ingest_stream_rejects_job(spark, tables_dir)


def silent_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories without a usable listing for seven days, from listing pages as a stream."""
    from presskeep.streaming import alerts
    return alerts.silent_categories_job(spark, tables_dir)


def unfetched_listed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed articles whose page was not fetched within a day, from both tables as streams."""
    from presskeep.streaming import alerts
    return alerts.unfetched_listed_articles_job(spark, tables_dir)


# --- analytics -------------------------------------------------------------

def related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five stored articles most like each one in headline and text."""
    from presskeep.operators import related
    a = Archive(spark, tables_dir)
    return related.related_articles(a.stored_metadata, a.stored_content)


def listed_articles_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct articles listed per category in every range of months, from stored daily summaries."""
    from presskeep.operators import sketches
    path = f"{new_work_dir(spark, 'listed_summaries')}/daily"
    sketches.daily_article_summaries(Archive(spark, tables_dir).listing_pages).write.parquet(path)
    monthly = stage(sketches.monthly_summaries(spark.read.parquet(path)), "listed_months")
    return (sketches.distinct_in_ranges(monthly, sketches.month_ranges(monthly), "1 month")
            .select("category", F.col("first_day").alias("from_month"), F.col("last_day").alias("to_month"), "n_distinct"))


def approx_daily_listed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listed articles per category and day."""
    from presskeep.operators import sketches
    return sketches.approx_daily_listed_articles(Archive(spark, tables_dir).listing_pages)


def approx_store_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of publication-to-store delay per category."""
    from presskeep.operators import sketches
    a = Archive(spark, tables_dir)
    return sketches.approx_store_lag_quantiles(a.stored_metadata, a.stored_content)


def frequent_listed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most listed articles with their counts."""
    from presskeep.operators import sketches
    return sketches.frequent_listed_articles(Archive(spark, tables_dir).listing_pages)


def near_duplicate_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stored articles with nearly the same headline."""
    from presskeep.operators import similarity
    return similarity.near_duplicate_headlines(Archive(spark, tables_dir).stored_content)


def identical_headline_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stored articles with the same headline words, one row per article."""
    from presskeep.operators import similarity
    return similarity.identical_headline_groups(Archive(spark, tables_dir).stored_content)


def shared_asset_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles grouped by shared image or video URLs."""
    from presskeep.operators import graph
    from presskeep.session import checkpoint_root
    checkpoint_root(spark)
    a = Archive(spark, tables_dir)
    return graph.shared_asset_clusters(a.stored_metadata, a.stored_content)


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted categories of held-out articles."""
    from presskeep.operators import classify
    a = Archive(spark, tables_dir)
    return classify.category_classifier(a.stored_metadata, a.stored_content)
