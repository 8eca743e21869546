"""Small tables that the corpus tests build themselves."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts or (id, text) pairs, with columns that operators use as names of their own."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], SCHEMA)
        return docs.selectExpr("*", "'x' as size", "1 as kept", "'y' as keep_id", "0 as row", "'z' as print", "2 as doc")

    return make
