"""The manifest against a plain Merkle tree over sorted ids."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from presskeep.llm.manifest import verify_documents

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, tree string, presented string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*fields) -> str:
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def merge(nodes: list[str]) -> list[str]:
    return [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]


def climb(nodes: list[str], place: int) -> tuple[str, list[tuple[str, str]]]:
    """The top of a tree, and what stands left and right of one leaf's ancestors."""
    path = []
    while len(nodes) > 1:
        run = place // 8 * 8
        path.append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 8])))
        nodes, place = merge(nodes), place // 8
    return nodes[0], path


def plain_manifest(rows: list[tuple]) -> dict[int, tuple]:
    """doc_id -> (leaf, subroot, root, proof, folded root) for rows with distinct ids."""
    trees = defaultdict(list)
    for doc_id, text, lang, source, n_chars, _, presented in rows:
        trees[lang is not None, (lang or "").encode()].append(
            (doc_id, leaf(doc_id, source, lang, n_chars, text), leaf(doc_id, source, lang, n_chars, presented)))
    names = sorted(trees)
    subroots = [climb([x[1] for x in sorted(trees[name])], 0)[0] for name in names]
    out = {}
    for k, name in enumerate(names):
        root, upper = climb(subroots, k)
        members = sorted(trees[name])
        for place, (doc_id, own, presented) in enumerate(members):
            path = climb([x[1] for x in members], place)[1] + upper
            folded = presented
            for left, right in path:
                folded = digest(left + folded + right)
            out[doc_id] = (own, subroots[k], root, digest("".join(a + b for a, b in path)), folded)
    return out


def test_equals_a_plain_tree_with_scattered_ids(spark):
    # 1,100 near ids and 600 scattered ones need more than one block of leaves.
    ids = [*range(-300, 800), *(i * i * i * 10**9 for i in range(10, 600)), 2**63 - 1, -2**63, 2**62, 63 - 2**40]
    rows = [(i, f"Text {i}", None if i % 11 == 0 else "de" if i % 7 else "zh-東", "s" if i % 3 else None, i % 5,
             "clashes", f"text {i}" if i % 4 == 0 else f"Text {i}") for i in ids]
    rows.append((5_000, None, "alone", None, None, None, None))
    got = verify_documents(spark.createDataFrame(rows, COLUMNS).repartition(5), {"text": "presented"}).collect()
    assert {r.doc_id: tuple(r)[1:-1] for r in got} == plain_manifest(rows)
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.verified} == {i for i in ids if i % 4 == 0}


def test_more_languages_than_one_run_holds(spark):
    rows = [(i, "t", f"l{i % 70}", None, None, None, "t") for i in range(150)]
    got = verify_documents(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.doc_id: tuple(r)[1:-1] for r in got} == plain_manifest(rows)
    assert all(r.verified for r in got)


def test_repeated_and_missing_ids(spark, odd_documents, odd_rows, no_documents):
    got = verify_documents(odd_documents).collect()
    assert len(got) == len(odd_rows)
    assert len({r.root for r in got}) == 1
    # Equal rows share a leaf, and every id stands for one content only.
    assert all(r.verified for r in got)
    clash = odd_documents.filter("doc_id = 1").withColumn("text", F.lit("another text"))
    doubled = verify_documents(odd_documents.unionByName(clash)).filter("doc_id = 1").collect()
    assert sorted(r.verified for r in doubled) == [False, True]
    assert min(doubled, key=lambda r: r.leaf).verified
    assert verify_documents(no_documents).collect() == []
