"""Approximate and learned jobs checked against exact answers computed here.

Sketches against exact counts and ranks, near-duplicate pairs against an
all-pairs comparison, asset clusters against a union-find, and the
category model against its held-out accuracy.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from presskeep.operators import classify, graph, similarity
from presskeep.operators.store import published_articles
from presskeep.plans import jobs
from presskeep.sources.tables import Archive


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def _rank_distance(values: list[float], v: float, q: float) -> float:
    """How far, in rows, the nearest rank of ``v`` among ``values`` lies from the q-quantile rank."""
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    if at_most == below:
        return math.inf
    target = q * len(values)
    if below + 1 <= target <= at_most:
        return 0.0
    return min(abs(below + 1 - target), abs(at_most - target))


def test_store_lag_quantiles_hit_ranks_within_one_percent(spark, tables):
    a = Archive(spark, tables)
    arts = published_articles(a.stored_metadata, a.stored_content)
    lag = (F.unix_micros("stored_at") - F.unix_micros("published")) / F.lit(1_000_000.0)
    lags = defaultdict(list)
    for r in arts.select("category_id", lag.alias("lag")).collect():
        if r.lag is not None:
            lags[r.category_id].append(r.lag)
    got = jobs.approx_store_lag_quantiles(spark, tables).collect()
    assert {r.category_id for r in got} == set(lags)
    for r in got:
        values = lags[r.category_id]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_distance(values, v, q) <= 0.01 * len(values) + 1, (r.category_id, q, v)


def _words(headline: str) -> frozenset[str]:
    return frozenset(w for w in re.split(r"\s+", headline.lower()) if w)


def test_near_duplicate_headlines_against_all_pairs(spark, tables):
    rows = Archive(spark, tables).stored_content.select("article_no", "headline").collect()
    sets = [(r.article_no, _words(r.headline)) for r in rows if r.headline is not None]
    sets = [(a, w) for a, w in sets if len(w) >= similarity.MIN_WORDS]
    truth = {}
    for i in range(len(sets)):
        for j in range(i + 1, len(sets)):
            (a, wa), (b, wb) = sets[i], sets[j]
            sim = len(wa & wb) / len(wa | wb)
            if sim >= similarity.THRESHOLD:
                truth[(min(a, b), max(a, b))] = sim
    got = jobs.near_duplicate_headlines(spark, tables).collect()
    pairs = [(r.article_no_a, r.article_no_b) for r in got]
    assert len(pairs) == len(set(pairs))
    for r in got:
        assert r.article_no_a < r.article_no_b
        key = (r.article_no_a, r.article_no_b)
        assert key in truth, key
        assert abs(truth[key] - r.similarity) < 1e-9
    strong = [k for k, s in truth.items() if s >= 0.9]
    found = set(pairs)
    assert sum(1 for k in strong if k in found) >= 0.9 * len(strong)


def test_identical_headlines_pair_up_and_short_ones_do_not(spark):
    # Made-up headlines.
    rows = [("001", "Storm hits the coast"), ("002", "storm  HITS the coast"), ("003", "Storm hits the coast"),
            ("004", "Two words"), ("005", None), ("006", "Storm hits the coast today")]
    content = spark.createDataFrame(rows, "article_no string, headline string")
    got = {(r.article_no_a, r.article_no_b): r.similarity
           for r in similarity.near_duplicate_headlines(content).collect()}
    assert got == {("001", "002"): 1.0, ("001", "003"): 1.0, ("002", "003"): 1.0,
                   ("001", "006"): 0.8, ("002", "006"): 0.8, ("003", "006"): 0.8}


def _union_find_clusters(edges: list[tuple[str, str]]) -> dict[str, tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_asset = defaultdict(list)
    for article, asset in edges:
        by_asset[asset].append(article)
        find(article)
    for members in by_asset.values():
        for other in members[1:]:
            ra, rb = find(members[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for article in parent:
        groups[find(article)].append(article)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_shared_asset_clusters_against_union_find(spark, tables):
    a = Archive(spark, tables)
    edges = [(r.article_no, r.asset) for r in graph.asset_edges(a.stored_metadata, a.stored_content).collect()]
    want = _union_find_clusters(edges)
    got = {r.article_no: (r.cluster_id, r.size) for r in jobs.shared_asset_clusters(spark, tables).collect()}
    assert got == want


def test_a_shared_common_word_alone_makes_no_candidates(spark):
    # Made-up headlines: each is "the" plus two words of its own.
    rows = [(f"{i:05d}", f"the alpha{i} beta{i}") for i in range(3000)]
    content = spark.createDataFrame(rows, "article_no string, headline string")
    sets = similarity.headline_words(content).select("set_key", "words")
    assert similarity.candidate_pairs(sets).count() == 0
    assert similarity.near_duplicate_headlines(content).count() == 0


def test_headlines_of_few_words_in_all_are_not_compared_with_each_other(spark):
    # Made-up headlines: every choice of five out of twelve words, and one of them with a word more.
    words = "budget coast council delay election harbour market north rail school vote weather".split()
    rows = [(f"{i:05d}", " ".join(chosen)) for i, chosen in enumerate(itertools.combinations(words, 5))]
    content = spark.createDataFrame([*rows, ("99999", rows[0][1] + " tonight")], "article_no string, headline string")
    compared = similarity.near_duplicate_headlines(content)
    assert [tuple(r) for r in compared.collect()] == [("00000", "99999", 5 / 6)]
    sets = similarity.headline_words(content).select("set_key", "words")
    assert similarity.one_word_more(sets).count() == 1
    assert similarity.candidate_pairs(sets.filter(F.size("words") >= similarity.LONG_SET_WORDS)).count() == 0


def test_long_headlines_that_differ_by_two_words_pair_up(spark):
    # Made-up headlines of ten words; two have one word changed, one has two words more.
    base = [f"word{i}" for i in range(10)]
    rows = [("001", base), ("002", [*base[:9], "other"]), ("003", [*base, "and", "more"]), ("004", base[:8])]
    content = spark.createDataFrame([(no, " ".join(words)) for no, words in rows], "article_no string, headline string")
    got = {(r.article_no_a, r.article_no_b): r.similarity for r in similarity.near_duplicate_headlines(content).collect()}
    assert got == {("001", "002"): 9 / 11, ("001", "003"): 10 / 12, ("001", "004"): 0.8, ("002", "004"): 0.8}


def test_full_width_spaces_separate_words(spark):
    # Made-up headlines.
    rows = [("001", "Storm\u3000hits the coast"), ("002", "storm hits the coast")]
    content = spark.createDataFrame(rows, "article_no string, headline string")
    assert [(r.article_no_a, r.article_no_b) for r in similarity.near_duplicate_headlines(content).collect()] \
        == [("001", "002")]


def test_chains_join_one_cluster(spark):
    # Made-up articles and asset URLs.
    meta = spark.createDataFrame([("003", "v1"), ("004", "v1"), ("009", "")], "article_no string, movie string")
    content = spark.createDataFrame([("001", "i1"), ("002", "i1"), ("003", "i2"), ("002", None), ("005", "i2")],
                                    "article_no string, image string")
    got = {r.article_no: (r.cluster_id, r.size) for r in graph.shared_asset_clusters(meta, content).collect()}
    assert got == {"003": ("003", 3), "004": ("003", 3), "005": ("003", 3), "001": ("001", 2), "002": ("001", 2)}


def test_a_long_chain_is_one_cluster(spark):
    # Made-up chain: article i shares image i with article i + 1.
    n = 41
    content = spark.createDataFrame([(f"{i:03d}", f"https://img.example.com/{i}.jpg") for i in range(n - 1)]
                                    + [(f"{i + 1:03d}", f"https://img.example.com/{i}.jpg") for i in range(n - 1)],
                                    "article_no string, image string")
    meta = spark.createDataFrame([], "article_no string, movie string")
    got = {r.article_no: (r.cluster_id, r.size) for r in graph.shared_asset_clusters(meta, content).collect()}
    assert got == {f"{i:03d}": ("000", n) for i in range(n)}


def test_category_model_held_out_accuracy_and_repeatability(spark, sf001):
    a = Archive(spark, sf001)
    arts = classify.labelled_articles(a.stored_metadata, a.stored_content)
    truth = {r.article_no: r.category_id for r in arts.filter(classify.is_held_out()).collect()}
    first = {r.article_no: r.predicted_category_id for r in jobs.category_classifier(spark, sf001).collect()}
    second = {r.article_no: r.predicted_category_id for r in jobs.category_classifier(spark, sf001).collect()}
    assert set(first) == set(truth)
    assert first == second
    accuracy = sum(first[k] == v for k, v in truth.items()) / len(truth)
    majority = max(Counter(truth.values()).values()) / len(truth)
    assert accuracy >= 0.6
    assert accuracy > majority + 0.2
