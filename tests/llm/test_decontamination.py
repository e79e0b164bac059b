"""Benchmark passages in documents against a search for every window by itself."""

from __future__ import annotations

import random
import re

import pytest

from presskeep.llm import decontamination
from presskeep.llm.decontamination import WINDOW, find_benchmark_text, remove_benchmark_text
from presskeep.llm.suffix_automaton import SuffixAutomaton

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def occurring(texts: list[tuple], own: list, width: int) -> dict[tuple[int, int], set]:
    """(first, one past the last) -> owners, for every window of the texts that stands in ``own``."""
    found = {}
    for owner, text in texts:
        size = min(width, len(text))
        windows = {tuple(text[i:i + size]) for i in range(len(text) - size + 1)} if size else set()
        for at in range(len(own) - size + 1):
            if tuple(own[at:at + size]) in windows:
                found.setdefault((at, at + size), set()).add(owner)
    return found


@pytest.mark.parametrize("seed", range(300))
def test_automaton_finds_every_window(seed):
    rng = random.Random(seed)
    letters, width = rng.choice([2, 3, 5]), rng.choice([1, 2, 3, 4])
    texts = [(i % 4, [rng.randrange(letters) for _ in range(rng.randrange(9))]) for i in range(rng.randrange(7))]
    own = [rng.randrange(letters + 1) for _ in range(30)]
    got = {}
    for first, last, owners in SuffixAutomaton(texts, width).find(own):
        got.setdefault((first, last), set()).update(owners)
    assert got == occurring(texts, own, width)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["The", "of", "ü", "7", "東京", "stone", "river"]) for _ in range(n))


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    """Items that share windows, repeat an id, are short, long, empty or null, and one without an id."""
    rng = random.Random(5)
    first = sentence(rng, 30)
    return [(1, first), (2, f"Before it: {first} - and after."), (10, "short item, NEVER long"), (3, sentence(rng, 45)),
            (3, sentence(rng, 12)), (4, ""), (5, None), (None, "no id but nine more words a b c d e"), (6, sentence(rng, 2_500))]


def made_up_documents(items: list[tuple], odd_rows: list[tuple]) -> list[tuple]:
    """Documents around the items' text: whole, cut short, at the very end or start, in other case and punctuation."""
    first = words(items[0][1])
    texts = ["x " + items[0][1].upper(), " ".join(first[:WINDOW]), " ".join(first[:WINDOW - 1]), "; ".join(first[3:25]) + "!",
             "a short item never enough short item never LONG", items[3][1], items[7][1] + " tail",
             " ".join(words(items[8][1])[995:1_020]), "nothing here at all", "short item", "never long"]
    return [*odd_rows, *[(100 + i, t, "en", "s", None, None, None) for i, t in enumerate(texts)]]


@pytest.mark.parametrize("shard_words", [100_000, 700])
def test_every_hit_word_and_item(spark, odd_documents, odd_rows, items, shard_words, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    rows = made_up_documents(items, odd_rows)
    documents = spark.createDataFrame(rows, odd_documents.schema)
    found = find_benchmark_text(documents, spark.createDataFrame(items, "item_id long, text string"), ["doc_id", "text"]).collect()
    assert len(found) == len(rows)
    texts = [("" if i is None else str(i), words(t)) for i, t in items]
    some = 0
    for row in found:
        own = words(row.text)
        want = occurring(texts, own, WINDOW)
        hit = sorted({i for first, last in want for i in range(first, last)})
        assert row.n_words == len(own)
        assert [i for span in row.spans for i in range(span["first"], span["last"])] == hit
        assert row["items"] == sorted(set().union(*want.values()))
        for span in row.spans:
            assert words(row.text.encode()[span["start"]:span["stop"]].decode()) == own[span["first"]:span["last"]]
        some += bool(hit)
    assert some >= 7


def test_removal_keeps_other_text_and_columns(spark, odd_documents, odd_rows, items):
    passage = items[0][1]
    extra = [(200, f"Keep this {'word ' * 40}, {passage}; yet ÄÖ this.", "en", "s", None, None, None),
             (201, f"Mostly benchmark: {passage}", "en", "s", None, None, None)]
    documents = spark.createDataFrame([*odd_rows, *extra], odd_documents.schema)
    left = remove_benchmark_text(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert left.columns == documents.columns
    rows = left.collect()
    assert [r.text for r in rows if r.doc_id == 200] == [f"Keep this {'word ' * 40}, ; yet ÄÖ this."]
    assert not [r for r in rows if r.doc_id == 201]
    assert sorted(map(repr, rows)) == sorted(map(repr, [*odd_documents.collect(), *[r for r in rows if r.doc_id == 200]]))


def test_without_items_or_documents(spark, odd_documents, no_documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert all(r.spans == [] and r["items"] == [] for r in find_benchmark_text(odd_documents, nothing, ["doc_id"]).collect())
    assert find_benchmark_text(no_documents, nothing, ["doc_id"]).collect() == []
