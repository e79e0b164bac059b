"""Crawling category listings over the network, in waves of pages.

A run reads one active category's listing.  Page 1 gives ``max_page``;
pages are requested in waves of ``wave`` consecutive numbers (wave k holds
pages (k-1)*wave+1 .. k*wave, the first wave completed after page 1), and
the run stops after the wave holding its stop page -- the first page that
lists an article already stored in both store tables -- or at max_page.
So a run requests min(max_page, wave * ceil(stop_page / wave)) pages, the
count the ``wave_listing_crawl`` job reports for pages already fetched.

One Spark job takes a run through many waves.  Its task knows the stored
articles from a small summary, which never misses one but sometimes takes a
new article for a stored one, and asks for nothing after the wave where it
seems to meet one.  The pages fetched are appended to a listing_pages table
and compared with the store itself; a run that met no stored article goes on
in the next job.  Between jobs the driver learns three page numbers for each
run; no page passes through it.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from presskeep.functions.text import fill_template, page_number_text
from presskeep.operators import fetch
from presskeep.operators.common import known_articles, stage
from presskeep.operators.listing import explode_items, latest_parsed_pages

# HTTP status written for a request that got no response at all.
NO_RESPONSE = 0

CRAWLED_PAGES_SCHEMA = (
    "page_key bigint, run_id string, category string, page int, url string, fetched_at timestamp, "
    "http_status int, body string, error string"
)


REQUESTS_SCHEMA = "run_id string, category string, category_id bigint, listing_url string, first int, last int"


# Bits of the summary of stored articles: for each article, and at most.
BITS_PER_ARTICLE = 32
MOST_BITS = 1 << 28
# Bits set for each article: so many that a listing of a million new articles meets about one mistake.
PLACES = 16
# Bits in one bitmap of Spark's bitmap functions.
BITMAP_BITS = 1 << 15

ARTICLE_NUMBER = re.compile(r'"article_no"\s*:\s*"([^"]*)"')


@dataclass
class Run:
    """One category's crawl: the pages asked for so far and where it ends, as far as that is known."""

    category: Row
    run_id: str
    last_page: int = 0
    max_page: int | None = None

    def request(self) -> tuple:
        """The pages still to ask for: page 1 alone at first, then up to the last one."""
        c = self.category
        return self.run_id, c.category, c.category_id, c.listing_url, self.last_page + 1, self.max_page or 1

    def goes_on(self, limits: Row, wave: int) -> bool:
        """Whether pages are left after those that gave these :func:`page_limits`.

        A run whose first page is unusable or gives no ``max_page`` ends
        there.  The rest of the first wave is fetched even if page 1 holds a
        stored article.
        """
        self.last_page = limits.last_page
        self.max_page = limits.max_page if self.max_page is None else self.max_page
        if self.max_page is None:
            return False
        if limits.stop_page is not None:
            self.max_page = min(self.max_page, -(-limits.stop_page // wave) * wave)
        return self.last_page < self.max_page


class StoredSummary:
    """Tells articles that are surely not stored from those that may be (a Bloom filter)."""

    def __init__(self, stored: DataFrame):
        n = min(MOST_BITS, max(BITMAP_BITS, BITS_PER_ARTICLE * stored.count()))
        self.n_bits = -(-n // BITMAP_BITS) * BITMAP_BITS
        digest = F.md5(F.col("article_no").cast("binary"))
        first, step = [F.conv(F.substring(digest, at, 12), 16, 10).cast("bigint") for at in (1, 13)]
        places = F.transform(F.sequence(F.lit(0), F.lit(PLACES - 1)), lambda i: (F.col("first") + i * F.col("step")) % self.n_bits)
        self.bits = np.zeros(self.n_bits // 8, np.uint8)
        part = F.floor(F.col("place") / BITMAP_BITS)
        for row in (stored.select(first.alias("first"), step.alias("step")).select(F.explode(places).alias("place")).groupBy(part.alias("part"))
                    .agg(F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bits")).toLocalIterator()):
            at = row.part * BITMAP_BITS // 8
            self.bits[at:at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)

    def may_hold(self, article_no: str) -> bool:
        digest = hashlib.md5(article_no.encode("utf-8", errors="replace")).hexdigest()
        first, step = int(digest[:12], 16), int(digest[12:24], 16)
        places = ((first + i * step) % self.n_bits for i in range(PLACES))
        return all(self.bits[place >> 3] >> (place & 7) & 1 for place in places)

    def may_be_listed(self, body: str) -> bool:
        """Whether a listing page may hold a stored article; true for a number that is not written as text."""
        try:
            page = json.loads(body)
            items = page.get("item") if isinstance(page, dict) else None
            numbers = [item.get("article_no") for item in items if isinstance(item, dict)] if isinstance(items, list) else []
        except ValueError:
            numbers = ARTICLE_NUMBER.findall(body)
        return any(not isinstance(number, str) or self.may_hold(number) for number in numbers if number is not None)


def _with_urls(requests: DataFrame) -> DataFrame:
    url = fill_template(F.col("listing_url"), F.col("category_id"), page_number_text(F.col("page")))
    return requests.select("run_id", "category", "page", url.alias("url"))


def _fetch_waves(requests: DataFrame, output: str, *fetching) -> DataFrame:
    """Fetch the requests once, as far as their runs go, append them to the listing table at ``output`` and return them."""
    fetched = fetch.fetch_page_waves(_with_urls(requests), *fetching)
    pages = stage(fetched.select(
        F.xxhash64("run_id", "page", "fetched_at").alias("page_key"), "run_id", "category", "page", "url", "fetched_at",
        F.coalesce("http_status", F.lit(NO_RESPONSE)).alias("http_status"), "body", "error"), "crawl_pages")
    pages.write.mode("append").parquet(output)
    return pages


def page_limits(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Per run, the last of ``pages``, the ``max_page`` its first page gives and the least page listing a ``stored`` article."""
    parsed = latest_parsed_pages(pages, ["article_no"])
    first = (F.col("page") == 1) & F.col("usable") & F.col("has_max_page")
    asked = parsed.select("run_id", F.col("page").alias("last_page"), F.when(first, F.col("max_page")).alias("max_page"))
    items = explode_items(parsed, ["article_no"]).select("run_id", F.col("page").alias("stop_page"), "article_no")
    stops = items.join(stored, "article_no").select("run_id", "stop_page")
    return (asked.unionByName(stops, allowMissingColumns=True).groupBy("run_id")
            .agg(F.max("last_page").alias("last_page"), F.min("max_page").alias("max_page"), F.min("stop_page").alias("stop_page")))


def crawl_listings(spark: SparkSession, categories: DataFrame, stored_metadata: DataFrame,
                   stored_content: DataFrame, output: str, wave: int = 3, pause_seconds: float = 5.0,
                   transport: fetch.Transport | None = None, mirror: DataFrame | None = None,
                   run_time: str | None = None) -> DataFrame:
    """Crawl every active category once; append its pages to ``output`` and return them.

    Run ids are ``<category>_<run_time>`` (default: now, UTC, ISO seconds).
    Rows follow the listing_pages layout, plus ``error`` for a request that
    got no response (its http_status is 0).
    """
    run_time = run_time or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    going = [Run(c, f"{c.category}_{run_time}") for c in categories.filter(F.col("active")).collect()]
    started = spark.createDataFrame([(run.run_id,) for run in going], "run_id string")
    stored = stage(known_articles(stored_metadata, stored_content), "stored_articles")
    summary = StoredSummary(stored)
    # An empty table first, so the output exists even when nothing is requested.
    spark.createDataFrame([], CRAWLED_PAGES_SCHEMA).write.mode("append").parquet(output)
    while going:
        requests = spark.createDataFrame([run.request() for run in going], REQUESTS_SCHEMA)
        requests = requests.withColumn("page", F.explode(F.sequence("first", "last")))
        pages = _fetch_waves(requests, output, wave, summary.may_be_listed, pause_seconds, transport, mirror)
        limits = {row.run_id: row for row in page_limits(pages, stored).collect()}
        going = [run for run in going if run.goes_on(limits[run.run_id], wave)]
    return spark.read.schema(CRAWLED_PAGES_SCHEMA).parquet(output).join(F.broadcast(started), "run_id", "left_semi")
