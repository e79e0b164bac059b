"""Word-level changes between two versions of a text: a shortest edit script."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presskeep.operators.extract import first_and_latest_articles

# A run of letters and digits, or any other character by itself.
PIECE = re.compile(r"[^\W_]+|[\W_]", re.DOTALL)

SCRIPT = "array<struct<op:string,piece:string>>"


def pieces(text: str) -> list[str]:
    """The text cut into words and single other characters; joined, they are the text."""
    found = []
    for piece in PIECE.findall(text):
        # Letters and digits only: other numerals and marks stand by themselves.
        start = 0
        for at, char in enumerate(piece):
            if not (char.isalpha() or char.isdecimal()):
                found += [part for part in (piece[start:at], char) if part]
                start = at + 1
        if start < len(piece):
            found.append(piece[start:])
    return found


def common_lengths(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``old`` and each beginning of ``new``."""
    row = np.zeros(len(new) + 1, np.int32)
    for piece in old:
        grown = row[:-1] + (new == piece)
        np.maximum(row[1:], grown, out=row[1:])
        np.maximum.accumulate(row, out=row)
    return row


def matches(old: np.ndarray, new: np.ndarray, old_at: int = 0, new_at: int = 0) -> Iterator[tuple[int, int]]:
    """Positions (in old, in new) of a longest common subsequence, in order.

    Divides the old text in halves and finds where the new one divides with
    the most in common, so memory grows with the texts and not with their product.
    """
    start = 0
    while start < min(len(old), len(new)) and old[start] == new[start]:
        yield old_at + start, new_at + start
        start += 1
    old, new, old_at, new_at = old[start:], new[start:], old_at + start, new_at + start
    end = 0
    while end < min(len(old), len(new)) and old[-1 - end] == new[-1 - end]:
        end += 1
    inner_old, inner_new = old[:len(old) - end], new[:len(new) - end]
    if len(inner_old) == 1:
        found = np.flatnonzero(inner_new == inner_old[0])
        if len(found):
            yield old_at, new_at + int(found[0])
    elif len(inner_old) and len(inner_new):
        half = len(inner_old) // 2
        split = int(np.argmax(common_lengths(inner_old[:half], inner_new)
                              + common_lengths(inner_old[half:][::-1], inner_new[::-1])[::-1]))
        yield from matches(inner_old[:half], inner_new[:split], old_at, new_at)
        yield from matches(inner_old[half:], inner_new[split:], old_at + half, new_at + split)
    for i in range(end):
        yield old_at + len(inner_old) + i, new_at + len(inner_new) + i


def edit_script(old: str, new: str) -> list[tuple[str, str]]:
    """(op, piece) entries that turn ``old`` into ``new`` with the fewest deletions and insertions."""
    old_pieces, new_pieces = pieces(old), pieces(new)
    numbers = {piece: i for i, piece in enumerate(dict.fromkeys(old_pieces + new_pieces))}
    old_numbers, new_numbers = (np.array([numbers[p] for p in side], np.int64) for side in (old_pieces, new_pieces))
    script, i, j = [], 0, 0
    for at_old, at_new in [*matches(old_numbers, new_numbers), (len(old_pieces), len(new_pieces))]:
        script += [("delete", p) for p in old_pieces[i:at_old]] + [("insert", p) for p in new_pieces[j:at_new]]
        if at_old < len(old_pieces) and at_new < len(new_pieces):
            script.append(("keep", old_pieces[at_old]))
        i, j = at_old + 1, at_new + 1
    return script


def page_text_changes(article_html: DataFrame) -> DataFrame:
    """Edit scripts of headline and text between an article's earliest and latest usable page.

    Takes articles of which two or more pages are usable and both of these
    hold an article; null values count as empty text.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scripts = [edit_script(old, new) for old, new in zip(batch["old"].to_pylist(), batch["new"].to_pylist())]
            entries = pa.array([[{"op": op, "piece": piece} for op, piece in s] for s in scripts],
                               pa.list_(pa.struct([("op", pa.string()), ("piece", pa.string())])))
            counts = [pa.array([sum(op == kind for op, _ in s) for s in scripts], pa.int64()) for kind in ("delete", "insert")]
            yield pa.record_batch([batch["category"], batch["article_no"], batch["field"], *counts, entries],
                                  names=["category", "article_no", "field", "n_deleted", "n_inserted", "script"])

    first, last = F.col("first"), F.col("latest")
    pages = (first_and_latest_articles(article_html, ["status", "headline", "text"])
             .filter((first["status"] == "ok") & (last["status"] == "ok")))
    versions = pages.select("category", "article_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.coalesce(first[c], F.lit("")).alias("old"), F.coalesce(last[c], F.lit("")).alias("new"))
        for c in ("headline", "text")])).alias("v")).select("category", "article_no", "v.*")
    return versions.mapInArrow(compare, f"category string, article_no string, field string, n_deleted bigint, n_inserted bigint, script {SCRIPT}")
