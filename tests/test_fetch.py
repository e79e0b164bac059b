"""Downloading a plan with an injected transport instead of the network.

The hosts and bytes below are made up for the test; no request leaves the
process.
"""

from __future__ import annotations

import hashlib
import io
import os

import pandas as pd
from pyspark.sql import functions as F

from presskeep.operators import assets, fetch
from presskeep.plans import archiving

PLAN = "kind string, category string, article_no string, url string, dst_path string"

# Made-up remote files served by the fake transport.
FILES = {
    "https://img.example.com/a/1.jpg": b"one",
    "https://img.example.com/b/2.jpg?w=640": b"two",
    "https://cdn.example.org/v/3.mp4": b"three",
}


def fake_transport(url: str) -> tuple[int, io.BytesIO]:
    if url not in FILES:
        return 404, io.BytesIO(b"not here")
    return 200, io.BytesIO(FILES[url])


def _plan(spark):
    rows = [
        ("image", "news", "001", "https://img.example.com/a/1.jpg", "img/news/1.jpg"),
        ("image", "news", "002", "https://img.example.com/b/2.jpg?w=640", "img/news/2.jpg?w=640"),
        ("video", "news", "003", "https://cdn.example.org/v/3.mp4", "video/news/3.mp4"),
        ("image", "news", "004", "https://img.example.com/gone.jpg", "img/news/gone.jpg"),
    ]
    return spark.createDataFrame(rows, PLAN)


def _ledger(plan, root, run_id, pause=0.0):
    got = archiving.download(plan, root, run_id, pause_seconds=pause, transport=fake_transport)
    return {r.article_no: r for r in got.collect()}


def test_files_written_failures_recorded_and_reruns_skip(spark, tmp_path):
    archive, root = str(tmp_path), str(tmp_path / "files")
    first = _ledger(_plan(spark), archive, "run-1")
    assert {k: r.status for k, r in first.items()} == {"001": "done", "002": "done", "003": "done", "004": "failed"}
    assert first["004"].error.startswith("OSError") and first["004"].n_bytes is None
    assert first["002"].n_bytes == 3 and first["002"].sha256 == hashlib.sha256(b"two").hexdigest()
    with open(os.path.join(root, "img/news/2.jpg?w=640"), "rb") as fh:
        assert fh.read() == b"two"
    assert not os.path.exists(os.path.join(root, "img/news/gone.jpg"))
    leftovers = [n for _, _, names in os.walk(root) for n in names if n.startswith(".")]
    assert leftovers == []

    second = _ledger(_plan(spark), archive, "run-2")
    assert {k: r.status for k, r in second.items()} == {"001": "exists", "002": "exists", "003": "exists",
                                                        "004": "failed"}
    assert spark.read.parquet(f"{archive}/ledger").count() == 8
    assert [r.dst_path for r in assets.retry_failed_downloads(spark.read.parquet(f"{archive}/ledger")).collect()] == \
        ["img/news/gone.jpg"]
    failed = {(r.run_id, r.article_no) for r in spark.read.parquet(f"{archive}/failed").collect()}
    assert failed == {("run-1", "004"), ("run-2", "004")}


def test_requests_to_one_host_are_paced(spark, tmp_path):
    rows = [("image", "news", f"00{i}", "https://img.example.com/a/1.jpg", f"img/news/{i}.jpg") for i in range(3)]
    plan = spark.createDataFrame(rows, PLAN)
    got = _ledger(plan, str(tmp_path), "run-1", pause=0.3)
    times = sorted(r.attempted_at for r in got.values())
    gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
    assert all(g >= 0.25 for g in gaps), gaps



def test_mirrored_host_is_served_by_many_tasks(spark):
    urls = [f"https://news.example.com/{i}.html" for i in range(200)]
    mirror = spark.createDataFrame([(url, 200, b"<p>") for url in urls], "url string, http_status int, body binary")
    requests = spark.createDataFrame([("run", "news", i, url) for i, url in enumerate(urls)],
                                     "run_id string, category string, page int, url string")
    pages = fetch.fetch_pages(requests, 0.001, mirror=mirror, n_tasks=4).withColumn("task", F.spark_partition_id()).collect()
    assert {(p.url, p.http_status, p.body) for p in pages} == {(url, 200, "<p>") for url in urls}
    assert len({p.task for p in pages}) == 4


def test_fetched_pages_are_handed_on_together_until_they_are_long():
    rows = pd.DataFrame({"run_id": "run", "category": "news", "page": range(6), "url": [f"https://news.example.com/{i}" for i in range(6)],
                         "_host": "news.example.com"})
    length = {"4": fetch.PAGE_BATCH_CHARS}
    hosts = fetch._Hosts(lambda url: (200, io.BytesIO(b"x" * length.get(url[-1], 1))), 0.0)
    batches = list(fetch.fetch_page_partition(iter([rows]), hosts))
    assert [list(batch["page"]) for batch in batches] == [[0, 1, 2, 3, 4], [5]]
