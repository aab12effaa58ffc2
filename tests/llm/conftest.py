"""Helpers for small tables whose texts are made up for the tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts, with a column that clashes with
    names that operators add."""

    def build(texts: list[str | None], first: int = 0):
        rows = [(first + i, t, "en", "old") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, N_WORDS string").repartition(3)

    return build


@pytest.fixture()
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
