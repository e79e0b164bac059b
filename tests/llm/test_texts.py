"""Byte-pair codes, fingerprints, page text, source mixes and nearest neighbours."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from presskeep.llm import bpe
from presskeep.llm.fingerprint import edit_distances, fingerprint_documents, fingerprints, likeness
from presskeep.llm.html_text import extract_text, main_text
from presskeep.llm.mixing import mix_sources
from presskeep.llm.neighbours import nearest
from tests.llm.conftest import made_up_text


def test_joined_codes_equal_those_of_the_whole_text():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    codec = bpe.Codec(bpe.read_vocabulary(), leaf_chars=7)
    rng = random.Random(6)
    parts = ["a", " ", "  ", "\n", "'s", "'", "1", "é", "東京", "<|endoftext|>", "!!", "the", "ing", "😀", "\t", "aaaaaaa", "000"]
    for _ in range(800):
        text = "".join(rng.choice(parts[:rng.randint(1, len(parts))]) for _ in range(rng.randint(0, 100)))
        ids = codec.encode(text)
        assert ids == whole.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_odd_rows_decode_to_their_text(odd_documents, no_documents, odd_rows):
    found = bpe.encode_texts(odd_documents, bpe.read_vocabulary(), ["text"]).collect()
    assert len(found) == len(odd_rows) and all(r.decoded == (r.text or "") for r in found)
    assert bpe.encode_texts(no_documents, bpe.read_vocabulary(), ["text"]).count() == 0


def test_fingerprints_follow_likeness():
    text = made_up_text(1, 400).encode()
    near, far = text[:1000] + b"changed" + text[1000:], made_up_text(2, 400).encode()
    same, edited, other, again = fingerprints([text, near, far, text])
    assert same == again
    close, distant, equal = likeness([same] * 3, [edited, other, again])
    assert equal == 1 and close > 0.8 > 0.3 > distant


def test_each_document_is_compared_with_the_next(spark, odd_documents, no_documents, odd_rows):
    texts = {i: made_up_text(i, 50 + i) for i in range(60)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    found = {r.doc_id: r for r in fingerprint_documents(rows).collect()}
    assert len(found) == 60
    for i, row in found.items():
        following = texts[(i - 1) % 60]
        edited = texts[i][:len(texts[i]) - len(texts[i]) // 3] + following[:len(texts[i]) // 3]
        assert row.edited_fingerprint == fingerprints([edited.encode()])[0]
        assert row.near_next == likeness([row.fingerprint], fingerprints([following.encode()]))[0]
    assert fingerprint_documents(odd_documents).count() == len(odd_rows)
    assert fingerprint_documents(no_documents).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><ul><li>Home</ul></nav>
<div class="cookie-notice">We use cookies</div>%s<form>Search <input></form><footer>&copy; Us</footer>"""


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<nav>Only a menu</nav>", ""), ("Plain &amp; simple", "Plain & simple"),
    (PAGE % "<article><h1>Title</h1><p>One  <b>bold</b>\n word<p>Two<script>x('<p>')</script></p><aside>Ad</aside><p>End</article>",
     "Title\nOne bold word\nTwo\nEnd"),
    (PAGE % ("<div id=main><p>" + "Long text here. " * 10 + "</p><p>Short.</p><div class=comments><p>Nice read</p></div></div>"),
     ("Long text here. " * 10).strip() + "\nShort."),
])
def test_main_text_of_pages(html, text):
    assert main_text(html or "") == text


BODY = "<h1>Title</h1><p>First paragraph of some length.</p><p>End.</p>"
TEXT = "Title\nFirst paragraph of some length.\nEnd."
LINKS = "<ul>" + "".join(f"<li><a href=/{i}>Link {i}</a></li>" for i in range(5)) + "</ul>"


@pytest.mark.parametrize("html, text", [
    # Names that mention surroundings but hold the article.
    (f"<div class='site has-sidebar'><article>{BODY}</article><div class=sidebar>Aside</div></div>", TEXT),
    (f"<div class=no-sidebar>{BODY}</div><div class='cookie-notice'>{'We use cookies. ' * 9}</div>", TEXT),
    (f"<div class='content header-fixed'>{BODY}</div>", TEXT),
    (f"<form id=page><nav>Menu</nav><main>{BODY}</main></form>", TEXT),
    # Unmarked menus before, within and after the text; short lines around them stay.
    (f"<h1>Title</h1>{LINKS}{LINKS}<p>First paragraph of some length.</p>{LINKS}<p>End.</p>{LINKS}", TEXT),
    (f"<article>{BODY}</article><div class=ad>Buy</div><article><p>Another article.</p>{LINKS}</article>",
     TEXT + "\nAnother article.\n" + "\n".join(f"Link {i}" for i in range(5))),
    (f"{BODY}<section id=comments><article class=comment>{'Long praise. ' * 50}</article></section>", TEXT),
    (f"<div hidden>{'Unseen. ' * 50}</div>{BODY}<p>Said <span class=ad>Buy!</span>again", TEXT + "\nSaid again"),
    ("<div>" * 3_000 + BODY, TEXT),
])
def test_surroundings_are_told_from_the_article(html, text):
    assert main_text(html) == text


def test_fingerprints_do_not_depend_on_other_texts():
    texts = [b"-----" * n + t for n in (0, 1, 40) for t in (b"", b"-", b"a", made_up_text(3, 90).encode(), b"aaaaaaaa" * 30)]
    alone = {t: fingerprints([t])[0] for t in texts}
    for before in texts:
        for text in texts:
            assert fingerprints([before, text, before]) == [alone[before], alone[text], alone[before]]


def test_edit_distances_equal_a_plain_count():
    rng = random.Random(4)
    words = ["".join(rng.choices("AB+", k=rng.randrange(9))) for _ in range(120)]
    for left, right, found in zip(words, words[1:], edit_distances(words[:-1], words[1:])):
        row = list(range(len(right) + 1))
        for i, a in enumerate(left, 1):
            previous, row[0] = row[0], i
            for j, b in enumerate(right, 1):
                previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (a != b))
        assert found == row[-1]


def test_pages_of_any_kind_are_extracted(spark):
    rows = spark.createDataFrame([(1, None, "u"), (None, "<p>a</p>", None), (1, None, "u")], "page_id long, html string, text string")
    assert [(r.page_id, r.text, r.n_chars) for r in extract_text(rows, ["page_id"]).collect()] == [(1, "", 0), (None, "a", 1), (1, "", 0)]


def test_mix_meets_its_targets(spark, odd_documents, no_documents, odd_rows):
    rows = [(i, made_up_text(i, 20 + i % 50), f"s{i % 7}" if i % 7 else None) for i in range(600)]
    pieces, sized = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    joined = sized.join(taken, "row", "left").fillna({"taken": 0}).collect()
    targets = {r.source_size: r.target for r in joined}
    for size, target in targets.items():
        assert abs(sum(r.taken for r in joined if r.source_size == size) - target) <= 1 and target <= 2 * size
    assert all(r.taken <= 2 * r.size for r in joined)
    assert abs(sum(targets.values()) - 1.5 * sum(r.size for r in joined)) < 1
    # Every stretch of the mix is near the targets, too.
    half = pieces.filter(F.col("slot") < pieces.agg(F.max("slot")).first()[0] / 2).agg(F.sum("words")).first()[0]
    assert abs(half / sum(targets.values()) - 0.5) < 0.1
    assert mix_sources(odd_documents)[1].count() == len(odd_rows)
    assert [df.count() for df in mix_sources(no_documents)] == [0, 0]


def test_neighbours_are_the_nearest(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 16)) * 0.3
    vectors[:50] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(table, table.filter("vec_id % 20 = 0")).collect()
    hits = 0
    for query in range(0, 3000, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert all(r.score == scores[r.vec_id] for r in own)
        hits += len(set(order) & {r.vec_id for r in own})
    assert hits / (150 * 20) >= 0.9
    assert nearest(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("n, width", [(2, 64), (7, 3), (21, 64), (22, 16), (40, 64)])
def test_small_tables_are_searched_whole_where_needed(spark, n, width):
    vectors = np.random.default_rng(n).normal(size=(n, width))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(table, table).collect()
    for query in range(n):
        own = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        assert len(own) == min(20, n - 1)
        if n <= 21:
            scores = (vectors * vectors[query]).sum(axis=1)
            assert own == [i for i in np.lexsort((np.arange(n), -scores)) if i != query]
