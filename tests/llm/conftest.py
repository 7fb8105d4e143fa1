"""Small document tables for the corpus operators, with odd rows."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, size long"


@pytest.fixture
def docs(spark):
    """Build documents from (doc_id, text, lang, source); two more columns have names that operators use themselves."""
    def build(rows):
        return spark.createDataFrame([(*r, *[None] * (4 - len(r)), None, "own", 7) for r in rows], SCHEMA).repartition(3)

    return build
