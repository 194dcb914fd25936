"""Documents for the corpus operators, built from plain rows."""

from __future__ import annotations

import pytest


@pytest.fixture
def make_docs(spark):
    def make(rows, schema="doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"):
        width = len(schema.split(","))
        return spark.createDataFrame(
            [tuple(r) + (None,) * (width - len(r)) for r in rows], schema)
    return make
