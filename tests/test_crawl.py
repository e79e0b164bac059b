"""Crawling listings in waves against a made-up listing site.

The site, its URLs and its articles are invented for the test; a fake
transport answers the requests, so nothing leaves the process.
"""

from __future__ import annotations

import io
import json
from datetime import datetime

import pytest

from presskeep.plans import crawl

CATEGORIES = "category string, category_id bigint, listing_url string, article_url string, active boolean"
LISTING_URL = "https://list.example.com/c%d/p%s.json"


def _page(category_id: int, page: int, max_page: int) -> bytes:
    items = [{"article_no": f"{category_id}{page:02d}{i:02d}", "category_id": str(category_id),
              "update_time": "20240101000000"} for i in range(3)]
    return json.dumps({"article_count": 3 * max_page, "max_page": max_page, "item": items}).encode()


# Made-up site: category 1 has five pages, category 2 three; page 2 of category 2 fails once with 503.
SITE = {
    **{LISTING_URL % (1, f"{p:04d}"): (200, _page(1, p, 5)) for p in range(1, 6)},
    **{LISTING_URL % (2, f"{p:04d}"): (200, _page(2, p, 3)) for p in (1, 3)},
    LISTING_URL % (2, "0002"): (503, b"<html>busy</html>"),
}


def site_transport(url: str) -> tuple[int, io.BytesIO]:
    if url not in SITE:
        raise OSError(f"unknown host for {url}")
    status, body = SITE[url]
    return status, io.BytesIO(body)


def _tables(spark):
    cats = spark.createDataFrame([("alpha", 1, LISTING_URL, "https://news.example.com/%s/%s.html", True),
                                  ("beta", 2, LISTING_URL, "https://news.example.com/%s/%s.html", True),
                                  ("gamma", 3, LISTING_URL, "https://news.example.com/%s/%s.html", False)],
                                 CATEGORIES)
    # Article 10401 (category 1, page 4) is stored in both tables; 20101 only in one, so it counts as new.
    meta = spark.createDataFrame([("10401",), ("20101",)], "article_no string")
    content = spark.createDataFrame([("10401",)], "article_no string")
    return cats, meta, content


def test_unreachable_listing_gives_one_failed_row_per_category(spark, tmp_path):
    cats, meta, content = _tables(spark)
    cats = cats.replace(LISTING_URL, "https://down.example.com/c%d/p%s.json", subset=["listing_url"])
    pages = crawl.crawl_listings(spark, cats, meta, content, str(tmp_path / "listing"), wave=2,
                                 pause_seconds=0.0, transport=site_transport, run_time="2024-05-01T00:00:00")
    rows = pages.collect()
    assert sorted((r.category, r.page, r.http_status) for r in rows) == [("alpha", 1, 0), ("beta", 1, 0)]
    assert all(r.error.startswith("OSError") and r.body is None for r in rows)


def _scenario_site(scenarios):
    """Made-up listings: per category id, (max_page, page holding the stored article or None, page 1 has max_page)."""
    pages = {}
    for cid, (max_page, stored_on, has_max) in scenarios.items():
        for p in range(1, max_page + 1):
            items = [{"article_no": f"{cid}{p:02d}{i:02d}", "category_id": str(cid), "update_time": "1"}
                     for i in range(2)]
            if p == stored_on:
                items.insert(1, {"article_no": "stored", "category_id": str(cid), "update_time": "1"})
            body = {"article_count": 2 * max_page, "item": items}
            if has_max or p > 1:
                body["max_page"] = max_page
            pages[LISTING_URL % (cid, f"{p:04d}")] = (200, json.dumps(body).encode())
    return pages


@pytest.mark.parametrize("sure", [True, False])
def test_one_job_takes_a_run_through_many_waves(spark, tmp_path, monkeypatch, sure):
    served = _scenario_site({1: (30, 21, True), 2: (25, None, True)})
    cats = spark.createDataFrame([(f"c{cid}", cid, LISTING_URL, "https://news.example.com/%s/%s.html", True) for cid in (1, 2)],
                                 CATEGORIES)
    stored = spark.createDataFrame([("stored",)], "article_no string")
    jobs, fetch_waves = [], crawl._fetch_waves
    monkeypatch.setattr(crawl, "_fetch_waves", lambda *args: jobs.append(1) or fetch_waves(*args))
    if not sure:
        # The summary takes a new article of the first listing's page 9 for a stored one.
        summarize, mistaken = crawl.StoredSummary.__init__, spark.createDataFrame([("10900",)], "article_no string")
        monkeypatch.setattr(crawl.StoredSummary, "__init__", lambda self, known: summarize(self, known.union(mistaken)))
    pages = crawl.crawl_listings(spark, cats, stored, stored, str(tmp_path / "listing"), wave=2, pause_seconds=0.0,
                                 transport=lambda url: (served[url][0], io.BytesIO(served[url][1])), run_time="2024-05-01T00:00:00")
    assert sorted((r.category, r.page) for r in pages.collect()) == [("c1", p) for p in range(1, 23)] + [("c2", p) for p in range(1, 26)]
    assert len(jobs) == (2 if sure else 3)


def test_the_summary_of_stored_articles_is_hardly_ever_mistaken(spark):
    stored = spark.range(20_000).selectExpr("format_string('%09d', id) AS article_no")
    summary = crawl.StoredSummary(stored)
    assert all(summary.may_hold(f"{i:09d}") for i in range(20_000))
    # A mistake costs another job over the whole listing.
    assert sum(summary.may_hold(f"{i:09d}") for i in range(20_000, 120_000)) <= 1
