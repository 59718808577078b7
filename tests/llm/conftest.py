"""Documents made up for the tests, odd ones included."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, blank, repeated, spaced and long texts; an extra column whose name an operator might use."""
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", "  \n ", "one", passage, passage, f"before {passage} after", "=" * 700, "é" * 120, "a\tb  c <|endoftext|> ", "x " * 9000]
    return spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, row string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
