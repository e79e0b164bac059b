"""Near duplicates and repeated passages against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from presskeep.llm.near_duplicates import drop_near_duplicates, near_duplicates
from presskeep.llm.substring_dedup import (
    SEGMENTS, SETTLED, SHARD_BYTES, deal_shards, find_segments, remove_repeats, settle_segments,
)
from presskeep.llm.suffix_array import common_prefixes, suffix_array
from tests.llm.conftest import made_up_text


def shingles(text: str | None) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def linked(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and sets[a]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return label


def test_components_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = {}
    for i in range(150):
        words = made_up_text(i % 12, 80).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"edit{rng.randint(0, 9)}"
        texts[i] = " ".join(words)
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == linked(texts)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in texts.items()}


def test_odd_rows_have_a_component(odd_documents, no_documents, odd_rows):
    found = near_duplicates(odd_documents).collect()
    assert len(found) == len(odd_rows)
    by_id = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert by_id == linked({r[0]: r[1] for r in odd_rows if r[0] is not None})
    assert sorted((r.component_id for r in found if r.doc_id is None), key=str) == [0, None]
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(i for i, c in by_id.items() if i == c)
    assert near_duplicates(no_documents).count() == 0


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    short, long = made_up_text(21, 8), made_up_text(22, 100).split()
    # Similarities of 0.8 (four of five shingles), 0.81 and 0.74 to the first of their kind.
    edits = [" ".join("edit" if i in places else w for i, w in enumerate(long)) for places in ((), (30, 60), (20, 40, 60))]
    texts = [short, short + " more", *edits]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 2, 4]


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0\1\xff", bytes(range(256))])
def test_suffix_array_sorts_all_suffixes(alphabet):
    rng = random.Random(len(alphabet))
    for size in range(70):
        text = bytes(rng.choice(alphabet) for _ in range(size)) * (1 + size % 3)
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        for a, b, n in zip(order[1:], order[:-1], common_prefixes(data, order[1:], order[:-1], 20)):
            wanted = next((k for k in range(20) if text[a + k:a + k + 1] != text[b + k:b + k + 1] or a + k >= len(text)), 20)
            assert n == wanted


def without_repeats(texts: list[tuple[int, str | None]]) -> dict[int, tuple[bytes, int]]:
    seen, out = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        out[i] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone))
    return out


def test_repeated_passages_are_removed_to_the_byte(spark):
    rng = random.Random(8)
    passages = [made_up_text(s, 25) for s in range(6)] + ["na " * 70, "z" * 150]
    texts = [(i, " ".join(rng.choice(passages)[rng.randint(0, 20):] if rng.random() < 0.4 else made_up_text(rng.random(), 12)
                          for _ in range(6))) for i in range(80)]
    found = remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id"]).collect()
    assert {r.doc_id: (bytes(r.kept_bytes), r.n_removed) for r in found} == without_repeats(texts)


def test_a_line_between_different_neighbours_is_spread(spark):
    # One line and its beginning, each between other text, in more documents than a shard holds.
    line = made_up_text(31, 60).encode()[:120].decode(errors="ignore")
    texts = [(i, f"{made_up_text(i, 9)} {line[:80 + 40 * (i % 2)]} {made_up_text(-i - 1, 9)}") for i in range(16_000)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    rows = documents.select(F.col("doc_id").alias("id"), F.lit(0).alias("tag"), F.col("text").cast("binary").alias("bytes"))
    settled = (rows.mapInArrow(find_segments, SEGMENTS).repartition("anchor")
               .sortWithinPartitions("anchor", "content", "id", "tag", "start").mapInArrow(settle_segments, SETTLED))
    dealt = deal_shards(settled, rows).cache()
    assert dealt.filter("crowded").count() > 0
    sizes = dealt.filter("not crowded").groupBy("anchor").agg(F.sum(F.length("text")).alias("size"))
    assert sizes.agg(F.max("size")).first()[0] <= SHARD_BYTES
    found = remove_repeats(documents, ["doc_id"]).collect()
    assert {r.doc_id: (bytes(r.kept_bytes), r.n_removed) for r in found} == without_repeats(texts)


def test_odd_rows_keep_their_first_occurrence(odd_documents, no_documents, odd_rows):
    found = remove_repeats(odd_documents, ["doc_id"]).collect()
    assert len(found) == len(odd_rows)
    wanted = without_repeats(list({r[0]: (r[0], r[1]) for r in odd_rows if r[0] is not None}.values()))
    assert {r.doc_id: (bytes(r.kept_bytes), r.n_removed) for r in found if r.doc_id is not None} == wanted
    assert all(not r.kept_bytes for r in found if r.doc_id is None)
    assert remove_repeats(no_documents, ["doc_id"]).count() == 0
