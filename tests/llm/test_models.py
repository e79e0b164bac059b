"""Toxicity, language and language-model scores: held-out accuracy and an independent computation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from presskeep.llm import language, language_model, toxicity
from presskeep.llm.language_model import ORDER, score_texts
from tests.llm.conftest import made_up_text


def test_toxicity_of_unseen_texts_and_misspellings(spark, odd_documents, no_documents, odd_rows):
    # Invented insults in invented text.
    rng = random.Random(2)
    insults = ["blorgface", "snivelwart", "grumbletoad"]

    def text(seed: int, toxic: bool) -> str:
        words = made_up_text(seed, 60).split()
        for _ in range(4 * toxic):
            words.insert(rng.randrange(60), rng.choice(insults))
        return " ".join(words)

    rows = [(text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    unseen = [(i, text(1000 + i, i % 2 == 0)) for i in range(100)] + [(100, made_up_text(5, 30) + " blorgfase snivelwarts")]
    found = {r.id: r.score for r in toxicity.score_toxicity(
        spark.createDataFrame(unseen, "id long, text string"), model, ["id"]).collect()}
    assert sum((found[i] >= 0.5) == (i % 2 == 0) for i in range(100)) >= 95
    assert found[100] >= 0.5
    scored = toxicity.score_toxicity(odd_documents, model, ["doc_id"]).collect()
    assert len(scored) == len(odd_rows) and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.score_toxicity(no_documents, toxicity.fit(no_documents.withColumn("toxic", F.lit(1))), ["doc_id"]).count() == 0


def test_few_labels_teach_and_none_reject_nothing(spark):
    # Invented insults in invented text; each stands in four of 70 labelled texts only.
    insults = ["blorgface", "snivelwart", "grumbletoad"]

    def text(seed: int, toxic: bool) -> str:
        return made_up_text(seed, 40) + f" {insults[seed % 3]}" * (6 * toxic)

    rows = [(text(i, i < 12), int(i < 12)) for i in range(70)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    unseen = spark.createDataFrame([(i, text(1000 + i, i < 30)) for i in range(60)], "id long, text string")
    found = {r.id: r.score for r in toxicity.score_toxicity(unseen, toxicity.fit(labelled), ["id"]).collect()}
    assert sum((found[i] >= 0.5) == (i < 30) for i in range(60)) >= 54
    for untaught in (labelled.limit(0), labelled.filter("toxic = 1"), labelled.withColumn("text", F.lit("same words"))):
        assert toxicity.score_toxicity(unseen, toxicity.fit(untaught), ["id"]).filter("score >= 0.5").count() == 0


def test_languages_of_unseen_texts(spark, odd_documents, no_documents, odd_rows):
    rng = random.Random(3)
    syllables = {"xa": ["ka", "zu", "mo", "ri"], "xb": ["str", "eng", "ach", "ü"], "xc": ["ción", "que", "los", "ña"]}

    def text(name: str) -> str:
        return " ".join("".join(rng.choices(syllables[name], k=3)) for _ in range(30))

    model = language.fit(spark.createDataFrame([(text(n), n) for n in syllables for _ in range(40)], "text string, lang string"))
    unseen = [(n, text(n)) for n in syllables for _ in range(20)] + [("other", "ПРИВЕТ МИР " * 5)]
    found = language.identify_language(spark.createDataFrame(unseen, "wanted string, text string"), model, ["wanted"]).collect()
    assert all(r.lang_pred == r.wanted and not r.rejected for r in found if r.wanted != "other")
    assert [r.rejected for r in found if r.wanted == "other"] == [True]
    scored = language.identify_language(odd_documents, model, ["doc_id", "text"]).collect()
    assert len(scored) == len(odd_rows)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in scored)
    untaught = language.identify_language(odd_documents, language.fit(no_documents), ["doc_id"])
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


@pytest.mark.parametrize("at_once", [1 << 18, 100])
def test_scores_equal_a_plain_trie(spark, odd_documents, no_documents, odd_rows, monkeypatch, at_once):
    monkeypatch.setattr(language_model, "STRINGS_AT_ONCE", at_once)
    following = defaultdict(Counter)
    taught = [r[1] or "" for r in odd_rows if (r[0] or 0) % 2 == 0]
    border = b"\xff"

    def framed(text: str) -> bytes:
        return border * ORDER + text.encode() + border

    for data in map(framed, taught):
        for at in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                following[data[at - k:at]][data[at]] += 1

    def chance(text: str) -> float:
        data, total = framed(text), 0.0
        for at in range(ORDER, len(data)):
            excluded: set[int] = set()
            for k in range(ORDER, -1, -1):
                known = {b: n for b, n in following.get(data[at - k:at], {}).items() if b not in excluded}
                if known and data[at] in known:
                    total += math.log10((known[data[at]] - 0.5) / sum(known.values()))
                    break
                if known:
                    total += math.log10(len(known) / 2 / sum(known.values()))
                    excluded |= set(known)
            else:
                total -= math.log10(256 - len(excluded))
        return total

    teaches = F.coalesce("doc_id", F.lit(0)) % 2 == 0
    found = score_texts(odd_documents, teaches).collect()
    assert len(found) == len(odd_rows)
    texts = {r[0]: r[1] or "" for r in odd_rows if r[0] is not None}
    for row in found:
        if row.doc_id is not None:
            assert math.isclose(row.score, chance(texts[row.doc_id]), rel_tol=1e-9, abs_tol=1e-6)
            assert row.n_tokens == len(texts[row.doc_id].split()) + 1
    assert found[0].train_tokens == sum(len(t.split()) + 1 for t in taught)
    assert score_texts(no_documents, teaches).count() == 0
