"""Source divergence against whole numbers summed term by term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from presskeep.llm import divergence
from presskeep.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def term_by_term(rows: list[tuple], top: int) -> set[tuple]:
    """Expected rows from (text, lang, source)."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        own = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(own)
        held[lang or ""].update(set(own))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 3]
        groups = {source: c for (name, source), c in counts.items() if name == lang}

        def rates(count: Counter) -> dict:
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p = {source: rates(c) for source, c in groups.items()}
        whole = rates(sum(groups.values(), Counter()))
        for own in groups:
            pairs = [(-sum((p[own][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in groups if o != own]
            terms = [(-((p[own][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept
                     if groups[own][t] and p[own][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, own, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("block_terms, block_columns, gathered", [(1_024, 2_048, 500_000), (7, 5, 3)])
def test_equals_term_by_term_sums(spark, odd_documents, odd_rows, monkeypatch, block_terms, block_columns, gathered):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(divergence, "BLOCK_COLUMNS", block_columns)
    monkeypatch.setattr(divergence, "GATHERED_TERMS", gathered)
    rng = random.Random(3)
    terms = [a + b for a in ("Ka", "lo", "ß", "東", "m", "re") for b in ("n", "ta", "é", "x")]
    rows = [*odd_rows]
    for i in range(90):
        # One source holds a third of the documents; each source favours some terms.
        source = "big" if i % 3 == 0 else f"s{i % 5}"
        text = " 1,".join(rng.choices(terms, [1 + (j * len(source) * (i % 5 + 1)) % 17 for j in range(len(terms))], k=40))
        rows.append((1_000 + i, text, "xx" if i % 2 else None, source, None, None, None))
    rows.append((2_000, "123 !?", "xx", "no words", None, None, None))
    rows += [(3_000 + i, "unique", "rare", f"s{i}", None, None, None) for i in range(2)]
    got = source_divergence(spark.createDataFrame(rows, odd_documents.schema), top_terms=6).collect()
    want = term_by_term([r[1:4] for r in rows], 6)
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want)
    assert ("rare", "s0", "pair", "s1", 0, 1) in want


def test_without_documents(spark, no_documents):
    assert source_divergence(no_documents).collect() == []
