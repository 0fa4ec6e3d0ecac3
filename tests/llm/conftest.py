"""Small documents that the tests build, with odd rows among them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, score string"


def made_up_words(n: int, seed: int, alphabet: str = "abcdefgh") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(alphabet, k=draw.randint(1, 5))) for _ in range(n)]


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: copies, near copies, a shared passage, nulls, empty and long texts, repeated rows.

    The columns ``id`` and ``score`` clash with names that operators use themselves.
    """
    base, passage = made_up_words(200, 1), made_up_words(40, 2)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:150], "changed", *base[151:]]), None, "", "  \n\t ",
             "One", "a b a b " * 30, "Ünïcode text\nin  lines 12 🙂 " * 3,
             " ".join(made_up_words(60, 3) + passage), "\n".join(made_up_words(50, 4) + passage + made_up_words(9, 5)),
             " ".join(made_up_words(20_000, 6)), "x" * 5_000]
    rows = [(i, text, None if i == 4 else "en", f"src{i % 2}" if i else None, 1, "clash", "clash")
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[9], (None, texts[0], None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def nothing(documents):
    """The same columns without rows."""
    return documents.where(F.lit(False))
