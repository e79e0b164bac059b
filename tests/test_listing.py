"""Listing rules: page status, copies, the incremental cutoff and category checks.

Pages, runs and article numbers here are small made-up rows built for the test.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from presskeep.operators import listing

PAGE_SCHEMA = ("page_key bigint, run_id string, category string, page int, url string, "
               "fetched_at timestamp, http_status int, body string")
T0 = datetime(2024, 5, 1, 12, 0, 0)


def body(ids, max_page=None, article_count=None, item_key="item"):
    obj = {"article_count": len(ids) if article_count is None else article_count}
    if max_page is not None:
        obj["max_page"] = max_page
    obj[item_key] = [{"article_no": i, "update_time": "20240501120000", "category_id": "1"} for i in ids]
    return json.dumps(obj)


def pages_df(spark, rows):
    out = []
    for k, (run, page, b, status) in enumerate(rows):
        out.append((k, run, "politics", page, f"https://api.example.com/{run}/{page}", T0 + timedelta(minutes=k),
                    status, b))
    return spark.createDataFrame(out, PAGE_SCHEMA)


def store(spark, ids_meta, ids_content):
    meta = spark.createDataFrame([(i,) for i in ids_meta], "article_no string")
    content = spark.createDataFrame([(i,) for i in ids_content], "article_no string")
    return meta, content


def test_page_statuses(spark):
    rows = [
        ("r", 1, body(["a"], max_page=3), 503),
        ("r", 2, None, 200),
        ("r", 3, "{\"article_count\": 2, \"item\": [", 200),
        ("r", 4, body([], article_count=0), 200),
        ("r", 5, json.dumps({"article_count": 3}), 200),
        ("r", 1, body(["a"]), 200),
        ("r", 6, body(["b", "c"]), 200),
        ("r", 7, "[1, 2]", 200),
    ]
    got = listing.listing_page_scan(pages_df(spark, rows)).orderBy("page_key").collect()
    assert [r.status for r in got] == ["http_error", "bad_json", "bad_json", "empty", "empty", "malformed", "ok", "bad_json"]
    assert [r.n_items for r in got][5:7] == [1, 2]
    assert got[3].article_count == 0 and got[4].max_page is None and got[1].article_count is None


def sequential_cutoff(pages, stored):
    """The crawl as a sequential loop does it: page by page, stopping after the first overlap."""
    kept = []
    for page_no, ids in pages:
        new = [i for i in ids if i not in stored]
        kept.extend((page_no, i) for i in new)
        if len(new) < len(ids):
            break
    return kept


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.lists(st.sampled_from("abcdefghij"), min_size=1, max_size=4), min_size=1, max_size=5),
                min_size=1, max_size=6),
       st.sets(st.sampled_from("abcdefghij")))
def test_cutoff_matches_the_sequential_crawl(spark, runs, stored):
    rows = []
    for r, pages in enumerate(runs):
        for p, ids in enumerate(pages, start=1):
            rows.append((f"run{r}", p, body(ids, max_page=len(pages) if p == 1 else None), 200))
    meta, content = store(spark, sorted(stored), sorted(stored))
    got = listing.incremental_cutoff(pages_df(spark, rows), meta, content).collect()
    for r, pages in enumerate(runs):
        want = sequential_cutoff(list(enumerate(pages, start=1)), stored)
        mine = sorted((x.page, x.pos, x.article_no) for x in got if x.run_id == f"run{r}")
        assert [(p, a) for p, _, a in mine] == want


def test_half_stored_article_counts_as_new(spark):
    rows = [("r", 1, body(["a", "b"], max_page=2), 200), ("r", 2, body(["c"]), 200)]
    meta, content = store(spark, ["a", "b"], ["b"])
    got = listing.incremental_cutoff(pages_df(spark, rows), meta, content).collect()
    assert sorted(x.article_no for x in got) == ["a"]
    assert {x.stop_page for x in got} == {1}


def test_example_pages_9_8_then_7_6_5_then_4_with_6_stored(spark):
    rows = [("r", 1, body(["9", "8"], max_page=3), 200), ("r", 2, body(["7", "6", "5"]), 200),
            ("r", 3, body(["4"]), 200)]
    meta, content = store(spark, ["6"], ["6"])
    pages = pages_df(spark, rows)
    got = listing.incremental_cutoff(pages, meta, content).orderBy("page", "pos").collect()
    assert [x.article_no for x in got] == ["9", "8", "7", "5"]
    overlap = listing.page_overlap(pages, meta, content).collect()
    assert [(x.page, x.article_no) for x in overlap] == [(2, "6")]


def test_latest_copy_of_a_page_counts(spark):
    rows = [("r", 1, body(["a"], max_page=1), 200), ("r", 1, body(["b"], max_page=1), 200)]
    got = listing.listing_flatten(pages_df(spark, rows)).collect()
    assert [x.article_no for x in got] == ["b"]


def test_strict_category_check_names_unknown_names(spark):
    pages = pages_df(spark, [("r", 1, body(["a"], max_page=1), 200)]).withColumn(
        "category", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("Politics "))
    cats = spark.createDataFrame([("politics", 1)], "category string, category_id bigint")
    with pytest.raises(ValueError, match="Politics "):
        listing.category_resolve(pages, cats, strict=True)
    assert listing.category_resolve(pages, cats).first().known is False


def test_single_page_run_plans_no_more_requests(spark):
    pages = pages_df(spark, [("r", 1, body(["a"], max_page=1), 200)])
    cats = spark.createDataFrame([("politics", 1, "https://api.example.com/?c=%d&p=%s")],
                                 "category string, category_id bigint, listing_url string")
    assert listing.listing_page_urls(pages, cats).count() == 0


def test_page_numbers_keep_all_digits(spark):
    pages = pages_df(spark, [("r", 1, body(["a"], max_page=12345), 200)])
    cats = spark.createDataFrame([("politics", 1, "https://api.example.com/?c=%d&p=%s")],
                                 "category string, category_id bigint, listing_url string")
    urls = listing.listing_page_urls(pages, cats)
    assert urls.count() == 12344
    assert urls.filter("page = 12345").first().url == "https://api.example.com/?c=1&p=12345"
    assert urls.filter("page = 2").first().url == "https://api.example.com/?c=1&p=0002"


def test_planned_pages_of_few_runs_are_spread_over_tasks(spark):
    rows = [(i, f"c_{i}", "c", 1, datetime(2024, 1, 1), 200, '{"article_count": 1, "max_page": 500, "item": []}') for i in range(20)]
    pages = spark.createDataFrame(rows, "page_key bigint, run_id string, category string, page int, fetched_at timestamp, http_status int, body string")
    cats = spark.createDataFrame([("c", 1, "https://list.example.com/%d/%s")], "category string, category_id bigint, listing_url string")
    urls = listing.listing_page_urls(pages, cats).withColumn("task", F.spark_partition_id()).select("run_id", "page", "task").collect()
    assert len(urls) == 20 * 499 and len({u.task for u in urls}) > 1


def test_exploding_items_parses_no_page_for_a_filter(spark):
    from presskeep.operators.listing import explode_items, parse_pages
    pages = spark.createDataFrame([], "page_key bigint, run_id string, category string, page int, fetched_at timestamp, "
                                      "http_status int, body string")
    plan = explode_items(parse_pages(pages))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
