"""JSON-LD extraction from article pages, as native Spark expressions.

One regular expression lists comments, whole scripts, containers whose
scripts do not count, and the tags that bound the head, so that none of
them is looked for inside another.  Each script of the head is parsed by
``from_json``, wrapped in an array with a last element of ours: text after
the JSON value then leaves the array incomplete.  The interesting members
are read as VARIANT so that an absent member (SQL NULL), a JSON null and
the JSON type stay distinct.
No Python runs per page.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attributes of a tag; a quoted value may hold '>'.
ATTRIBUTES = r"""(?:\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+)?"""
SCRIPT = rf"<script{ATTRIBUTES}>(.*?)</script\s*>"
PARTS = (rf"(?is)<!--.*?-->|{SCRIPT}|<(noscript|template){ATTRIBUTES}>.*?</\2\s*>"
         rf"|<(?:meta|link|base){ATTRIBUTES}>|<head{ATTRIBUTES}>|</head\s*>|<body{ATTRIBUTES}>")
HEAD_STARTS = r"(?i)^<head\b"
HEAD_ENDS = r"(?i)^(</head|<body)\b"

# Raw control characters inside strings are accepted; single quotes are not.
JSON_OPTIONS = {"allowUnquotedControlChars": "true", "allowSingleQuotes": "false"}

BLOCK_SCHEMA = (
    "array<struct<`@type`: variant, headline: variant, datePublished: variant, "
    "dateModified: variant, description: variant, image: variant>>"
)

ARTICLE_TYPE = "NewsArticle"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it.

    Spark does not look for repeated expressions inside array functions.
    """
    return F.get(F.transform(F.array(value), use), 0)


def _after_head_tag(parts: Column) -> Column:
    start = F.array_position(F.transform(parts, lambda p: p.rlike(HEAD_STARTS)), True)
    return F.slice(parts, start.cast("int") + 1, F.greatest(F.size(parts), F.lit(1)))


def _before_head_end(after: Column) -> Column:
    end = F.array_position(F.transform(after, lambda p: p.rlike(HEAD_ENDS)), True)
    return once(end, lambda end: F.when(end > 0, F.slice(after, 1, end.cast("int") - 1)).otherwise(after))


def head_scripts(html: Column) -> Column:
    """ARRAY<STRING>: non-empty texts of the scripts directly in the head, in order.

    The head runs to its end tag, else to the body, else to the end of the
    page; without head tags, what stands before the body is the head.
    """
    parts = F.regexp_extract_all(html, F.lit(PARTS), 0)
    head = once(once(parts, _after_head_tag), _before_head_end)
    scripts = F.filter(head, lambda p: p.rlike(r"(?i)^<script\b"))
    texts = F.transform(scripts, lambda p: F.regexp_extract(p, "(?is)^" + SCRIPT, 1))
    return F.filter(texts, lambda t: F.length(t) > 0)


# Marks the element put after a parsed text.
LAST = "presskeep:last"


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON object; null otherwise.

    ``schema`` is the struct type to read, given as ``array<struct<...>>``.
    """
    marked = schema.removesuffix(">>") + f", `{LAST}`: boolean>>"
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{LAST}":true}}]')), marked, JSON_OPTIONS)

    def whole(parsed: Column) -> Column:
        complete = (F.size(parsed) == 2) & F.coalesce(F.get(parsed, 1)[LAST], F.lit(False))
        return F.when(complete, F.get(parsed, 0))

    return once(parsed, whole)


def _variant_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _block_summary(text: Column) -> Column:
    obj = parse_json_object(text, BLOCK_SCHEMA)
    return F.struct(obj.alias("obj"))


def _block_fields(b: Column) -> Column:
    obj = b["obj"]
    is_object = obj.isNotNull()
    type_ = F.when(F.schema_of_variant(obj["@type"]) == "STRING", _variant_string(obj["@type"]))
    image = obj["image"]
    image_ok = F.schema_of_variant(image).startswith("OBJECT") & F.variant_get(image, "$.url", "variant").isNotNull()
    complete = (obj["headline"].isNotNull() & obj["datePublished"].isNotNull()
                & obj["dateModified"].isNotNull() & obj["description"].isNotNull() & image_ok)
    return F.struct(
        is_object.alias("is_object"),
        type_.alias("type"),
        (is_object & F.coalesce(type_ == ARTICLE_TYPE, F.lit(False))).alias("is_article"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
        _variant_string(obj["headline"]).alias("headline"),
        _variant_string(obj["datePublished"]).alias("date_published"),
        _variant_string(obj["dateModified"]).alias("date_modified"),
        F.try_variant_get(image, "$.url", "string").alias("image"),
        _variant_string(obj["description"]).alias("text"),
        F.when(F.schema_of_variant(F.variant_get(image, "$.url", "variant")) == "STRING",
               F.try_variant_get(image, "$.url", "string")).alias("image_url_text"),
    )


def parse_blocks(html: Column) -> Column:
    """ARRAY<STRUCT>: one summary per head script block, in order.

    Fields: is_object, type, is_article, complete, headline, date_published,
    date_modified, image, text.
    """
    parsed = F.transform(head_scripts(html), _block_summary)
    return F.transform(parsed, _block_fields)


def article_fields(blocks: Column) -> Column:
    """STRUCT(status, n_article_blocks, first_headline, content..., first_image_url).

    The article block is the first with ``is_article``; later blocks are never
    tried.  status is 'no_article' without one, 'bad_article' when it lacks a
    required member, else 'ok'.  Content is null unless status is 'ok';
    first_image_url is the article block's image.url when it is a JSON
    string, whatever the status.
    """
    articles = F.filter(blocks, lambda b: b["is_article"])
    first = F.get(articles, 0)
    status = (F.when(first.isNull(), F.lit("no_article"))
              .when(~first["complete"], F.lit("bad_article"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    return F.struct(
        status.alias("status"),
        F.size(articles).alias("n_article_blocks"),
        first["headline"].alias("first_headline"),
        F.when(ok, first["headline"]).alias("headline"),
        F.when(ok, first["date_published"]).alias("date_published"),
        F.when(ok, first["date_modified"]).alias("date_modified"),
        F.when(ok, first["image"]).alias("image"),
        F.when(ok, first["text"]).alias("text"),
        first["image_url_text"].alias("first_image_url"),
    )
