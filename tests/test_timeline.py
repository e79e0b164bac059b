"""As-of and interval joins, front-page periods, range summaries and text changes on small made-up tables."""

from __future__ import annotations

import json
import random
import shutil
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from presskeep.operators import assets, period_index, timeline
from presskeep.operators.text_changes import edit_script, pieces
from presskeep.plans import jobs
from presskeep.sources.tables import Archive

START = datetime(2024, 5, 1, 23, 0)
PAGES = "page_key long, run_id string, category string, page int, url string, fetched_at timestamp, http_status int, body string"


def listing_page(key: int, run: str, at: datetime, articles: list, page: int = 1, status: int = 200, category: str = "news") -> tuple:
    items = [{"article_no": a, "update_time": f"{key}", "short_title": f"title {key}.{i}"} for i, a in enumerate(articles)]
    return (key, run, category, page, "u", at, status, json.dumps({"article_count": 9, "max_page": 1, "item": items}))


def test_attempts_take_the_record_listed_last(spark):
    minutes = [timedelta(minutes=m) for m in (0, 30, 90, 90, 4_000)]
    pages = [listing_page(i, f"r{i}", START + m, ["a", "b", "a"] if i != 3 else ["a"]) for i, m in enumerate(minutes)]
    pages += [pages[0], listing_page(9, "broken", START + timedelta(minutes=40), ["a"], status=503)]
    attempts = [("a", -1), ("a", 0), ("a", 45), ("a", 90), ("b", 90), ("a", 3_999), ("a", 9_000), ("never", 50)]
    ledger = spark.createDataFrame([(i, a, START + timedelta(minutes=m)) for i, (a, m) in enumerate(attempts)],
                                   "attempt_id long, article_no string, attempted_at timestamp")
    got = timeline.download_listing_versions(ledger, spark.createDataFrame(pages, PAGES)).orderBy("attempt_id").collect()
    assert [(r.run_id, r.short_title) for r in got] == [
        (None, None), ("r0", "title 0.2"), ("r1", "title 1.2"), ("r3", "title 3.0"), ("r2", "title 2.1"),
        ("r3", "title 3.0"), ("r4", "title 4.2"), (None, None)]


@pytest.mark.parametrize("seed", range(3))
def test_each_overlapping_pair_once(spark, seed):
    rng = random.Random(seed)
    runs = {}
    for i in range(60):
        start = START + timedelta(minutes=rng.randrange(0, 3_000, 10))
        runs[f"run{i}"] = (start, start + timedelta(minutes=rng.choice([0, 10, 60, 600])))
    pages = [listing_page(i, run, at, []) for i, (run, span) in enumerate(runs.items()) for at in span]
    got = timeline.overlapping_crawls(spark.createDataFrame(pages, PAGES)).collect()
    want = {(a, b, max(runs[a][0], runs[b][0]), min(runs[a][1], runs[b][1])) for a in runs for b in runs
            if a < b and runs[a][0] <= runs[b][1] and runs[b][0] <= runs[a][1]}
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want)


def test_articles_that_leave_and_return_have_several_periods(spark):
    shown = [["a", "b"], ["a", "a", None], ["b"], ["a", "b"], ["a"]]
    pages = [listing_page(i, f"r{i}", START + timedelta(hours=i), articles) for i, articles in enumerate(shown)]
    pages += [listing_page(10, "failed", START + timedelta(minutes=90), [], status=503),
              listing_page(11, "other", START + timedelta(minutes=91), ["a"], category="sport")]
    got = timeline.front_page_periods(spark.createDataFrame(pages, PAGES)).collect()
    assert {(r.category, r.article_no, r.first_run_id, r.n_runs) for r in got} == {
        ("news", "a", "r0", 2), ("news", "a", "r3", 2), ("news", "b", "r0", 1), ("news", "b", "r2", 2), ("sport", "a", "other", 1)}


def test_groupings_each_sum_to_all_attempts(spark, sf001):
    ledger = Archive(spark, sf001).asset_ledger
    totals = defaultdict(int)
    for r in assets.download_outcome_totals(ledger).collect():
        totals[r.all_hosts, r.all_kinds, r.all_statuses] += r.n
    assert len(totals) == 8 and set(totals.values()) == {ledger.count()}


def test_adjoining_periods_make_the_joint_one_and_other_months_are_not_read(spark, sf001, tmp_path):
    a = Archive(spark, sf001)
    index = str(tmp_path / "index")
    period_index.write_time_index(a.stored_metadata, a.stored_content, index)

    def period(start, end):
        return period_index.articles_in_period(spark, index, start * 10**6, end * 10**6)

    halves = [{r.article_no for r in period(*span).collect()} for span in ((20240210, 20240305), (20240305, 20240420))]
    joint = period(20240210, 20240420).collect()
    assert halves[0] | halves[1] == {r.article_no for r in joint} and not halves[0] & halves[1]
    march = [r.article_no for r in period(20240301, 20240401).orderBy("category_id", "rank").collect()]
    # The same answer comes from an index that holds nothing but the months at the period's ends.
    for month in (202403, 202404):
        shutil.copytree(f"{index}/month={month}", tmp_path / "part" / f"month={month}")
    part = period_index.articles_in_period(spark, str(tmp_path / "part"), 20240301000000, 20240401000000)
    assert march == [r.article_no for r in part.orderBy("category_id", "rank").collect()] != []


def shared_length(a: list, b: list) -> int:
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
    return rows[-1][-1]


@pytest.mark.parametrize("seed", range(200))
def test_scripts_are_shortest_and_lead_from_old_to_new(seed):
    rng = random.Random(seed)
    old, new = ("".join(rng.choices(["a", "b", " ", "é", "1", "_", "²", "東", ".\n"], k=rng.randrange(25))) for _ in range(2))
    script = edit_script(old, new)
    assert "".join(p for op, p in script if op != "insert") == old
    assert "".join(p for op, p in script if op != "delete") == new
    assert sum(op == "keep" for op, _ in script) == shared_length(pieces(old), pieces(new))


def test_text_changes_of_refetched_pages(spark, sf001):
    rows = jobs.page_text_changes(spark, sf001).collect()
    refetched = {(r.category, r.article_no) for r in jobs.html_refetch_changes(spark, sf001).collect()}
    latest = {(r.category, r.article_no): r for r in jobs.article_extract(spark, sf001).collect()}
    assert rows and {(r.category, r.article_no) for r in rows} <= refetched
    assert len({(r.category, r.article_no, r.field) for r in rows}) == len(rows)
    for r in rows:
        now = latest[r.category, r.article_no]
        assert "".join(e.piece for e in r.script if e.op != "delete") == (now[r.field] or "")
        assert r.n_deleted == sum(e.op == "delete" for e in r.script) and r.n_inserted == sum(e.op == "insert" for e in r.script)
