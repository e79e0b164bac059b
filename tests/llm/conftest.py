"""Made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, _bytes string"


def made_up_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    parts = ["ta", "ro", "mi", "ne", "ku", "sel", "vor", "ing", "é", "東"]
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(n_words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank and very long texts, exact and near copies, a repeated row."""
    base = made_up_text(1, 60)
    texts = [base, base, base + " extra", "", " \t\n", "one", None, made_up_text(2, 30_000), "x" * 5000, "!? 123",
             made_up_text(3, 40) + base, "Caps " + made_up_text(4, 9)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 4 else None, None, 0.5, "kept") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, base, "en", "s1", 1, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
