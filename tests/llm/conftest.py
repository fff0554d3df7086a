"""Small tables for the tests of the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Build a documents table from (doc_id, text) rows, with columns that no
    operator knows and names that operators use inside."""
    def build(rows):
        table = spark.createDataFrame([(i, t, "en", "web", i) for i, t in rows], "doc_id long, text string, lang string, source string, row long")
        return table.selectExpr("*", "text AS text_key", "1 AS class", "doc_id AS score")

    return build
