"""Documents with odd rows, made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, length string, rank int"


def make_rows(texts):
    """Rows of the given texts, with columns whose names clash with those that operators use."""
    return [(i, t, "en", "src0", len(t or ""), "x", "y", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_texts() -> list:
    pick = random.Random(7)
    words = [a + b for a in ("than", "er", "ou", "st", "in") for b in ("", "ed", "ly", "ea")] + ["don't", "Ünder", "42", "x,y."]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 120))) for _ in range(60)]
    return texts + [texts[0], f" {texts[0]}\n", None, "", " \t\n", "a", "é" * 5000, " ".join(pick.choices(words, k=12_000))]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = make_rows(odd_texts)
    # A row sent twice and a row without an id.
    return spark.createDataFrame([*rows, rows[3], (None, *rows[4][1:])], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
