"""Shared helpers for the corpus operators' tests: small documents made up for them."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, score double, id string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table with extra columns whose names operators also use."""

    def build(texts):
        rows = [(k if isinstance(k, int) or k is None else int(k), t, 0.5, "x") for k, t in texts]
        return spark.createDataFrame(rows, DOCUMENT)

    return build
