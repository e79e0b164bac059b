"""The whole pipeline over made-up documents with toxic ones, copies and a shared passage among them."""

from __future__ import annotations

import os
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import made_up_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _times int, _copy string, _row string"
# Invented insults.
INSULTS = " grobnik vlatchead zoukwit"


def made_up_documents() -> list[tuple]:
    texts = {i: made_up_text(i, 120) for i in range(80)}
    texts |= {100 + i: made_up_text(500 + i, 20) + INSULTS * 4 for i in range(60)}
    texts |= {200: texts[0], 201: texts[1] + " and more", 202: None, 203: ""}
    passage = made_up_text(900, 60)
    texts |= {210: made_up_text(901, 60) + " " + passage, 211: passage + " " + made_up_text(902, 60)}
    return [(i, t, "en", f"s{i % 3}", len(t or ""), 7, "x", "y") for i, t in texts.items()]


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rows = made_up_documents()
    tables = str(tmp_path)
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tables}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 200)) for i, *_ in rows if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    documents, after = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, function in corpus_pipeline.STAGES:
        function(spark, documents, tables).write.parquet(f"{tables}/{name}")
        documents = spark.read.parquet(f"{tables}/{name}")
        after[name] = documents.collect()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert ", ".join(f"{c} {t.replace('bigint', 'long')}" for c, t in documents.dtypes) == COLUMNS

    texts = {r[0]: r[1] for r in rows}
    clean = {i for i in texts if not 100 <= i < 200}
    assert {r.doc_id for r in after["toxicity"]} == clean
    assert {r.doc_id for r in after["near duplicates"]} == clean - {200, 201}
    cut = {r.doc_id: r.text for r in after["repeated passages"]}
    assert set(cut) == clean - {200, 201}
    # The passage stays where it stands first; of the later copy less than a hundred bytes may be left.
    assert [i for i, text in cut.items() if text != texts[i]] == [211]
    assert len(texts[211]) - len(cut[211]) >= len(made_up_text(900, 60)) - 1
    times = Counter(r.doc_id for r in after["source mix"])
    assert times and max(times.values()) <= 2 and all(r.text == cut[r.doc_id] for r in after["source mix"])
    codec = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert Counter(r.doc_id for r in after["token ids"]) == times
    assert all(codec.decode(r.ids, skip_special_tokens=False) == cut[r.doc_id] for r in after["token ids"])
