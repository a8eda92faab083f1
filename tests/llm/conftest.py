"""Small made-up tables. Every table of documents ends with odd rows."""

from __future__ import annotations

import pytest

# Invented for the tests: null and empty texts, spaces only, a repeated row and a row without an id.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one single row that comes twice"), (903, "one single row that comes twice"), (None, "a row without an id")]


@pytest.fixture
def documents(spark):
    """Makes a table of documents from (doc_id, text) rows, with extra columns whose names operators use themselves."""

    def make(rows, odd=True):
        rows = [(i, text, "x", 1.5, i) for i, text in [*rows, *(ODD if odd else [])]]
        return spark.createDataFrame(rows, "doc_id long, text string, spans string, importance double, row long")

    return make


@pytest.fixture
def none(documents):
    return documents([], odd=False)
