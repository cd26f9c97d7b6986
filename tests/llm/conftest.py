"""Helpers for tests of the text operators; all texts in these tests are made up."""

from __future__ import annotations

import pytest


@pytest.fixture
def docs(spark):
    """Build a documents table from (doc_id, text, source) rows."""

    def build(rows):
        return spark.createDataFrame(rows, "doc_id long, text string, source string")

    return build


@pytest.fixture
def stored(spark, small_tables):
    """The stored documents."""
    return spark.read.parquet(f"{small_tables}/documents.parquet")
