"""Rows that the tests make up themselves, odd ones included."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ren", "tas", "vor", "el", "und", "pi", "shu"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: null, empty, blank and very long texts, copies,
    a repeated row, periodic text, and columns whose names operators use."""
    base, shared = prose(1, 300), prose(2, 40)
    texts = [base, base, base.replace("ka", "ko", 1), None, "", " \n\t ", "one", prose(3, 60) + shared + prose(4, 50),
             prose(5, 50) + shared, "ab" * 300, "é漢🎉 " * 60, prose(6, 20_000), "x  y\r\n  z <s> ▁", shared]
    rows = [(i, text, "xx", 1.0, f"row {i}") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[-1]], "doc_id long, text string, lang string, score double, ids string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
