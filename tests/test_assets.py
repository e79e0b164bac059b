"""Download plans and the ledger on hand-made rows; all URLs and files are made up for the tests."""

from __future__ import annotations

from presskeep.operators import assets
from presskeep.operators.listing import SNAPSHOT_RECORD_COLUMNS


def _snapshot(spark, movies: dict[str, str | None]):
    kinds = ", ".join(f"{c} {'bigint' if c == 'seq' else 'string'}" for c in SNAPSHOT_RECORD_COLUMNS)
    known = {"run_id": "r1", "category": "news"}
    rows = [tuple({**known, "seq": i, "article_no": a, "movie": m}.get(c) for c in SNAPSHOT_RECORD_COLUMNS)
            for i, (a, m) in enumerate(movies.items())]
    return spark.createDataFrame(rows, kinds)


def _files(spark, sizes: dict[str, int]):
    return spark.createDataFrame(list(sizes.items()), "path string, n_bytes bigint")


def test_video_plan_says_what_happens_to_every_article(spark):
    listed = _snapshot(spark, {
        "001": "http://a.example/x.mp4", "002": "http://b.example/x.mp4",    # one destination
        "003": None, "004": "",
        "005": "http://a.example/folder/",
        "006": "http://a.example/stored.mp4", "007": "http://a.example/cut-off.mp4"})
    files = _files(spark, {"video/news/stored.mp4": 9, "video/news/cut-off.mp4": 0, "003": 5})
    plan = assets.download_article_videos(listed, files)
    assert {r.article_no: r.action for r in plan.collect()} == {
        "001": "fetch", "002": "duplicate", "003": "no_url", "004": "no_url", "005": "exists",
        "006": "exists", "007": "fetch"}
    assert {r.article_no: r.dst_path for r in plan.collect()}["003"] is None


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(i, "image", "news", a, u, d, at, s, 1, None if s == "ok" else "timeout") for i, a, u, d, at, s in rows],
        "attempt_id string, kind string, category string, article_no string, url string, dst_path string, "
        "attempted_at string, status string, n_bytes bigint, error string")


def test_latest_attempt_decides_whether_a_download_is_retried(spark):
    ledger = _ledger(spark, [
        ("1", "001", "u1", "img/a", "2024-01-01", "failed"), ("2", "001", "u1", "img/a", "2024-01-02", "ok"),
        ("4", "002", "u2", "img/b", "2024-01-02", "failed"), ("3", "002", "u2", "img/b", "2024-01-02", "ok"),
        ("5", "003", "u3", None, "2024-01-03", "failed")])
    assert [(r.dst_path, r.n_failures, r.last_error) for r in assets.retry_failed_downloads(ledger).collect()] == [
        ("img/b", 1, "timeout")]
    latest = {r.dst_path: (r.status, r.n_attempts) for r in assets.ledger_latest_status(ledger).collect()}
    assert latest == {"img/a": ("ok", 2), "img/b": ("failed", 2)}


def test_destinations_shared_by_urls(spark):
    ledger = _ledger(spark, [
        ("1", "001", "u1", "img/a", "2024-01-01", "ok"), ("2", "002", "u2", "img/a", "2024-01-02", "ok"),
        ("3", "003", "u3", "img/b", "2024-01-01", "ok"), ("4", "004", "u3", "img/b", "2024-01-01", "ok"),
        ("5", "005", None, "img/b", "2024-01-01", "failed")])
    assert [tuple(r) for r in assets.asset_path_collisions(ledger).collect()] == [("img/a", 2, ["u1", "u2"], 2)]


def test_image_plan_parses_pages_once(spark, tmp_path):
    head = '<head><script type="application/ld+json">{"@type": "NewsArticle", "image": {"url": "http://a.example/1.jpg"}}</script></head>'
    pages = spark.createDataFrame([("news", "001", 1, "2024-01-01", 200, head)],
                                  "category string, article_no string, fetch_id bigint, fetched_at string, http_status int, html string")
    plan = assets.download_article_images(_snapshot(spark, {"001": None}), pages, _files(spark, {"img/news/2.jpg": 1}))
    assert [(r.url, r.dst_path, r.action) for r in plan.collect()] == [("http://a.example/1.jpg", "img/news/1.jpg", "fetch")]
    assert "html" not in plan._jdf.queryExecution().optimizedPlan().toString()
