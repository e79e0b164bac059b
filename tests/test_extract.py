"""JSON-LD extraction rules on small pages built here (all made up for the test)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from presskeep.functions.jsonld import article_fields, parse_blocks
from presskeep.functions.text import iso_instant

ARTICLE = {"@context": "https://schema.org", "@type": "NewsArticle", "headline": "Bridge reopens",
           "datePublished": "2024-03-01T09:00:00+09:00", "dateModified": "2024-03-01T10:00:00+09:00",
           "description": "Traffic resumed.", "image": {"@type": "ImageObject", "url": "https://img.example.com/1.jpg"}}
CRUMBS = {"@type": "BreadcrumbList", "itemListElement": []}


def page(head: str, body: str = "<p>x</p>") -> str:
    return f"<!DOCTYPE html><html><head><title>t</title>{head}</head><body>{body}</body></html>"


def script(obj, raw: str | None = None) -> str:
    return f'<script type="application/ld+json">{raw if raw is not None else json.dumps(obj, ensure_ascii=False)}</script>'


def extract(spark, html: str):
    df = spark.createDataFrame([(html,)], "html string")
    return df.select(article_fields(parse_blocks(F.col("html"))).alias("a")).select("a.*").first()


def blocks(spark, html: str):
    df = spark.createDataFrame([(html,)], "html string")
    return [(b.is_object, b.type) for b in df.select(F.explode(parse_blocks(F.col("html"))).alias("b")).select("b.*").collect()]


def test_first_article_after_empty_and_other_blocks(spark):
    html = page("<script></script>" + script(CRUMBS) + script(ARTICLE))
    a = extract(spark, html)
    assert (a.status, a.headline, a.image, a.text) == ("ok", "Bridge reopens", "https://img.example.com/1.jpg", "Traffic resumed.")
    assert blocks(spark, html) == [(True, "BreadcrumbList"), (True, "NewsArticle")]


def test_broken_json_is_skipped_and_first_of_two_articles_wins(spark):
    second = dict(ARTICLE, headline="Decoy")
    html = page(script(None, raw='{"@type": "NewsArticle", "headline": ') + script(ARTICLE) + script(second))
    a = extract(spark, html)
    assert (a.status, a.headline, a.n_article_blocks) == ("ok", "Bridge reopens", 2)
    assert blocks(spark, html)[0] == (False, None)


@pytest.mark.parametrize("head,body", [
    ("", script(ARTICLE)),                                             # article only in the body
    ("<!-- " + script(ARTICLE) + " -->", ""),                          # commented out
    (script([ARTICLE]), ""),                                           # top-level array
    (script({"@context": "https://schema.org", "@graph": [ARTICLE]}), ""),  # @graph wrapper
    (script(dict(ARTICLE, **{"@type": ["NewsArticle"]})), ""),         # list-valued @type
    (script(None, raw=json.dumps(ARTICLE).replace('"', "'")), ""),     # single quotes
    (script(dict(ARTICLE, **{"@type": "LiveBlogPosting"})), ""),       # another type
])
def test_no_article_cases(spark, head, body):
    assert extract(spark, page(head, body)).status == "no_article"


def test_trailing_text_makes_a_block_invalid(spark):
    html = page(script(None, raw=json.dumps(ARTICLE) + ";x"))
    assert extract(spark, html).status == "no_article"
    assert blocks(spark, html) == [(False, None)]


def test_upper_case_tags_and_no_type_attribute(spark):
    html = f"<HTML><HEAD><SCRIPT>{json.dumps(ARTICLE)}</SCRIPT></HEAD><BODY></BODY></HTML>"
    assert extract(spark, html).headline == "Bridge reopens"


def test_without_head_tags_the_part_before_body_is_the_head(spark):
    html = f"<html><meta charset='utf-8'>{script(ARTICLE)}<body><p>x</p></body></html>"
    assert extract(spark, html).status == "ok"


def test_raw_control_characters_entities_and_japanese_are_kept(spark):
    text = "line one\nline\ttwo &amp; 住民"
    raw = json.dumps(dict(ARTICLE, description="@@"), ensure_ascii=False).replace("@@", text)
    a = extract(spark, page(script(None, raw=raw)))
    assert (a.status, a.text) == ("ok", text)


def test_json_null_values_are_accepted(spark):
    a = extract(spark, page(script(dict(ARTICLE, headline=None, image={"url": None}))))
    assert (a.status, a.headline, a.image) == ("ok", None, None)


@pytest.mark.parametrize("change", [
    {"headline": "__absent__"},
    {"image": "https://img.example.com/1.jpg"},
    {"image": ["https://img.example.com/1.jpg"]},
    {"image": {"@type": "ImageObject"}},
])
def test_bad_article_cases(spark, change):
    obj = dict(ARTICLE)
    for k, v in change.items():
        if v == "__absent__":
            obj.pop(k)
        else:
            obj[k] = v
    a = extract(spark, page(script(obj)))
    assert a.status == "bad_article" and a.headline is None


def test_bad_article_stops_the_search(spark):
    bad = dict(ARTICLE)
    bad.pop("description")
    assert extract(spark, page(script(bad) + script(ARTICLE))).status == "bad_article"


def test_long_page(spark):
    filler = "<meta name='x' content='" + "y" * 2_000_000 + "'>"
    assert extract(spark, page(filler + script(ARTICLE))).status == "ok"


@pytest.mark.parametrize("html", [
    page(script({**ARTICLE, "headline": "What </head> and <body> mean"})),
    page("<!-- </head> -->" + script(ARTICLE)),
    page('<meta content="a > b </head>">' + script(ARTICLE)),
    page("<noscript>" + script({**ARTICLE, "headline": "Decoy"}) + "</noscript>" + script(ARTICLE)),
    page("<template>" + script({**ARTICLE, "headline": "Decoy"}) + "</template>" + script(ARTICLE)),
    "<title>t</title>" + script({**ARTICLE, "description": "about <body> tags"}) + "<body><p>x</p></body>",
    page(script(None, json.dumps(ARTICLE).replace('"url":', '"url": "https://img.example.com/0.jpg", "url":'))),
])
def test_markup_within_scripts_and_containers_misleads_nothing(spark, html):
    found = extract(spark, html)
    assert found.status == "ok" and found.n_article_blocks == 1
    assert found.headline != "Decoy" and found.image == "https://img.example.com/1.jpg"


@pytest.mark.parametrize("tail", ["] junk", "]", ",", ", {}", "; x"])
def test_text_after_the_json_value_is_not_allowed(spark, tail):
    assert extract(spark, page(script(None, json.dumps(ARTICLE) + tail))).status == "no_article"


@pytest.mark.parametrize("text, seconds", [
    ("2024-03-01T09:00:00+09:00", 0), ("2024-03-01T09:00:00+0900", 0), ("2024-03-01T09:00:00+09", 0),
    ("2024-03-01T09:00+09:00", 0), ("2024-03-01T00:00Z", 0), ("2024-03-01T00:00:07.1234567Z", 7),
    ("2024-03-01T09:00:00", None), ("2024-03-01", None), ("2024-13-01T09:00:00Z", None), ("", None),
])
def test_iso_times_with_any_offset_form(spark, text, seconds):
    found = spark.createDataFrame([(text,)], "t string").select(F.unix_seconds(iso_instant(F.col("t")))).first()[0]
    assert found == (None if seconds is None else 1709251200 + seconds)


def test_a_page_is_searched_and_its_scripts_are_parsed_once(spark):
    """Naming a value twice inside an array function would work it out twice."""
    pages = spark.createDataFrame([("<html></html>",)], "html string").select(parse_blocks(F.col("html")).alias("blocks"))
    plan = pages._jdf.queryExecution().analyzed().toString()
    assert (plan.count("regexp_extract_all("), plan.count("from_json(")) == (1, 1)
