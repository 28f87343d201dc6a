"""Small made-up documents with the odd rows a crawl brings."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document string, size int, kept string"


def prose(seed: int, words: int) -> str:
    """Made-up words, a few of them common."""
    draw = random.Random(seed)
    common = ["the", "of", "and", "to"]
    return " ".join(
        draw.choice(common) if draw.random() < 0.3 else "".join(draw.choices("abcdefghij", k=draw.randint(2, 8)))
        for _ in range(words)
    )


def row(doc_id: int | None, text: str | None, source: str | None = "web", lang: str | None = "en") -> tuple:
    """A document with further columns whose names the operators use themselves."""
    return doc_id, text, lang, source, None, "clash", 1, None


def odd_rows() -> list[tuple]:
    base = prose(1, 120)
    near = base.replace(" ", "  ", 1)
    texts = [base, base, near, prose(2, 90), prose(3, 5), "", None, " \t\n", "é ñ ß", "a b", prose(4, 9000), prose(5, 60)]
    rows = [row(i, t, ["web", "books", None][i % 3]) for i, t in enumerate(texts)]
    shared = prose(6, 50)  # a passage that two documents share
    rows += [row(20, f"{prose(7, 40)} {shared} {prose(8, 30)}"), row(21, f"{shared} {prose(9, 20)}")]
    rows += [row(None, prose(10, 70)), row(30, prose(11, 80), None, None)]
    return rows + [rows[3]]  # one row twice


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
